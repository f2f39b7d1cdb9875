"""Predicted next stops: better than the commonest one, and blind to what comes later."""

from pyspark.sql import functions as F

from frames import data_dir
from moorline.plans import next_stop, track_jobs
from moorline.plans.traffic_jobs import PLACES, trips


def test_predictions_beat_the_commonest_destination(spark):
    folder = data_dir("sf0.1")
    made = trips(track_jobs.radius_stays_history(spark, folder)).checkpoint()
    found = next_stop.predicted_stops(made, track_jobs.fixes(spark, folder)).toPandas()
    past = made.where(F.col("arrived") < next_stop.LEARN_UNTIL).toPandas()
    assert len(found) == made.where(F.col("departed") >= next_stop.LEARN_UNTIL).count() >= 200
    assert found.notna().all(axis=None) and found["probability"].between(1e-9, 1).all()
    common = past.groupby(PLACES).size().reset_index(name="n").sort_values("n").groupby(PLACES[:2]).tail(1)
    plain = found.merge(common, on=PLACES)
    right = ((found["predicted_lat_cell"] == found["to_lat_cell"]) & (found["predicted_lon_cell"] == found["to_lon_cell"])).sum()
    assert right > len(plain)


def test_unknown_vessels_and_places_get_a_prediction(spark):
    start = next_stop.LEARN_UNTIL
    rows = [(1, 0, 0, 5, 5, start - 90, start - 50), (2, 9, 9, 5, 5, start - 80, start - 40), (1, 5, 5, 0, 0, start - 40, start - 9),
            (3, 7, 7, 8, 8, start, start + 5), (3, 5, 5, 8, 8, start + 6, start + 9)]
    made = spark.createDataFrame(rows, f"mmsi long, {', '.join(f'{c} int' for c in PLACES)}, departed long, arrived long")
    reports = spark.createDataFrame([], track_jobs.fixes(spark, data_dir("sf0.001")).schema)
    found = {r.departed - start: (r.predicted_lat_cell, r.predicted_lon_cell)
             for r in next_stop.predicted_stops(made, reports).collect()}
    assert found == {0: (5, 5), 6: (0, 0)}
    assert next_stop.predicted_stops(made, reports, 0).count() == 5
