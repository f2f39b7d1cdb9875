"""Where a departing ship will stop next, learned from past trips.

Past trips are counted by what is known at departure: vessel, place left and declared destination. Each such
rule names its commonest next stop. The rule that was right most often for the case at hand decides, with
rare cases trusted less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moorline.operators.asof import last_before
from moorline.plans import track_jobs
from moorline.plans.lookback_jobs import declarations
from moorline.plans.traffic_jobs import trips
from moorline.sources.workspace import ensure_checkpoint_dir

#: 2024-03-22, 00:00 at UTC+8.
LEARN_UNTIL = 1711036800
LEFT = ["from_lat_cell", "from_lon_cell"]
RULES = (("mmsi", *LEFT), ("destid", *LEFT), ("mmsi", "destid"), ("destid",), tuple(LEFT))
#: Wrong trips that every rule is charged with beforehand.
DOUBT = 2.0


def _commonest(past: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Per key, the commonest next stop and the share of past trips that went there. Ties go to the smaller cell."""
    counts = past.dropna(subset=list(key)).groupBy(*key, "stop").agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct("n", (-F.col("stop.lat")).alias("lat"), (-F.col("stop.lon")).alias("lon")))
    return counts.groupBy(*key).agg(best.alias("best"), F.sum("n").alias("all")).select(
        *key, F.struct((F.col("best.n") / (F.col("all") + DOUBT)).alias("probability"),
                       (-F.col("best.lat")).alias("lat"), (-F.col("best.lon")).alias("lon")).alias("guess"))


def predicted_stops(made: DataFrame, reports: DataFrame, learn_until: int = LEARN_UNTIL) -> DataFrame:
    """Trips that departed from ``learn_until`` on, each with the predicted next stop.

    Only trips that arrived before that time are learned from, and only reports up to departure are used. Where no
    rule knows the case, the commonest stop of all is named, other than the place left.
    """
    made = made.withColumn("until", F.col("departed") + 1)
    known = last_before(made, "until", declarations(reports), ["last_destid"]).withColumns({
        "destid": F.col("last_destid.text"),
        "stop": F.struct(F.col("to_lat_cell").alias("lat"), F.col("to_lon_cell").alias("lon"))})
    past = known.where(F.col("arrived") < learn_until)
    found = known.where(F.col("departed") >= learn_until)
    for i, key in enumerate(RULES):
        found = found.join(_commonest(past, key).withColumnRenamed("guess", f"guess_{i}"), list(key), "left")

    def elsewhere(guess: str):
        here = (F.col(f"{guess}.lat") == F.col(LEFT[0])) & (F.col(f"{guess}.lon") == F.col(LEFT[1]))
        return F.when(~here, F.col(guess))

    best = F.array_max(F.array(*[elsewhere(f"guess_{i}") for i in range(len(RULES))]))
    # Two stops are enough to name one that is not the place left.
    common = past.groupBy("stop").count().orderBy(F.desc("count"), "stop").limit(2).collect()
    n_past = past.count()
    fallback = [F.when((F.col(LEFT[0]) != r.stop.lat) | (F.col(LEFT[1]) != r.stop.lon), F.struct(
        F.lit(r[1] / n_past).alias("probability"), F.lit(r.stop.lat).alias("lat"), F.lit(r.stop.lon).alias("lon"))) for r in common]
    # Nothing learned at all: the ship is expected back.
    nothing = F.struct(F.lit(1e-6).alias("probability"), F.col(LEFT[0]).alias("lat"), F.col(LEFT[1]).alias("lon"))
    return found.withColumn("guess", F.coalesce(best, *fallback, nothing)).select(
        "mmsi", "departed", *LEFT, "to_lat_cell", "to_lon_cell", F.col("guess.lat").alias("predicted_lat_cell"),
        F.col("guess.lon").alias("predicted_lon_cell"), F.col("guess.probability").alias("probability"))


def predict_next_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next stop of every ship that departed in the last days of the history."""
    ensure_checkpoint_dir(spark)
    return predicted_stops(trips(track_jobs.radius_stays_history(spark, tables_dir)).checkpoint(),
                           track_jobs.fixes(spark, tables_dir))
