"""Approximate stay durations lie within their stated rank error."""

from moorline.plans import stay_table_jobs as jobs


def test_quantiles_are_within_the_rank_error(spark, sf001):
    stays = jobs.stored_stays(spark, sf001).select("ship_class", "threshold", "stay_time").toPandas()
    groups = dict(list(stays.groupby(["ship_class", "threshold"])["stay_time"]))
    rows = jobs.stay_time_quantiles(spark, sf001).collect()
    assert len(rows) == len(groups)
    for r in rows:
        times = groups[r.ship_class, r.threshold]
        assert r.n_rows == len(times)
        slack = 1 + len(times) / jobs.QUANTILE_ACCURACY
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (times < value).sum() <= share * len(times) + slack
            assert (times <= value).sum() >= share * len(times) - slack
