"""Clustering stays into hotspots with MLlib k-means on the unit sphere.

Positions become 3-vectors so that distances are chordal and longitudes
+180 and -180 meet. Every stay has weight 1. Centres are reported as the
mean of their members' vectors (not put back on the sphere) and converted
back to degrees at the end; ``center_sse`` sums squared distances to that
unnormalised centre, so it is unitless.

Each fit is a distributed MLlib job over one ship class. Fits for several
classes and values of k are independent jobs and run concurrently from a
small thread pool, so small classes do not wait behind large ones.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from moorline.functions.geo import degrees_from_unit_vector, unit_vector
from moorline.sources.workspace import ensure_checkpoint_dir, stored_once

MAX_ITER = 100
SEED = 1
HOTSPOT_COLUMNS = [
    "center_id", "ship_class", "num_cluster", "center_latitude", "center_longitude",
    "center_point_num", "center_sse", "pday", "window_size",
]


def with_unit_vectors(stays: DataFrame, lat: str = "latitude_clean",
                      lon: str = "longitude_clean") -> DataFrame:
    x, y, z = unit_vector(lat, lon)
    return stays.withColumns({"x": x, "y": y, "z": z})


def _squared_error():
    return (
        F.pow(F.col("x") - F.col("cx"), 2)
        + F.pow(F.col("y") - F.col("cy"), 2)
        + F.pow(F.col("z") - F.col("cz"), 2)
    )


def assign_clusters(points: DataFrame, k: int, max_iter: int = MAX_ITER, seed: int = SEED,
                    by=(), distinct_points: int | None = None) -> DataFrame:
    """Label each point with its k-means cluster and that cluster's centre.

    ``points`` has ``x``, ``y``, ``z``. k-means cannot find more clusters
    than distinct points, so at most that many are asked for (counted here
    unless ``distinct_points`` is given, or ``by`` groups several fits). For
    ``k == 1`` the single cluster is the plain mean (MLlib needs k > 1). A fit
    ends when no centre moves any more, or after ``max_iter`` rounds. The
    reported centre is the mean of the members' vectors, computed by an
    aggregation whose result has at most ``k`` rows per group of ``by`` and
    is joined back with a broadcast.
    """
    by = list(by)
    if k < 1:
        raise ValueError("k must be at least 1")
    if k > 1 and not by:
        if distinct_points is None:
            distinct_points = points.select("x", "y", "z").distinct().count()
        k = max(1, min(k, distinct_points))
    if k == 1:
        labelled = points.withColumn("cluster", F.lit(0))
    else:
        feats = VectorAssembler(inputCols=["x", "y", "z"], outputCol="_features").transform(points)
        model = KMeans(k=k, maxIter=max_iter, tol=0.0, seed=seed, featuresCol="_features",
                       predictionCol="cluster").fit(feats)
        labelled = model.transform(feats).drop("_features")
    centres = labelled.groupBy(*by, "cluster").agg(
        F.avg("x").alias("cx"), F.avg("y").alias("cy"), F.avg("z").alias("cz")
    )
    # at most k rows, or k for each ship class: small whatever the input size
    return labelled.join(F.broadcast(centres), [*by, "cluster"])


def with_cluster_error(assigned: DataFrame) -> DataFrame:
    """``err``: squared 3-D distance from a point to its assigned centre."""
    return assigned.withColumn("err", _squared_error())


def nearest_centre(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign every point to the nearest of a small, fixed set of centres.

    ``centres`` has ``cluster``, ``cx``, ``cy``, ``cz``; ties go to the lower
    cluster number. The centres are collected as literals (their number is
    the caller's k), so the assignment is a projection with no join.
    """
    rows = sorted(centres.select("cluster", "cx", "cy", "cz").collect(), key=lambda r: r[0])
    if not rows:
        raise ValueError("no centres given")
    best = None
    for r in rows:
        d = (
            F.pow(F.col("x") - F.lit(r.cx), 2) + F.pow(F.col("y") - F.lit(r.cy), 2)
            + F.pow(F.col("z") - F.lit(r.cz), 2)
        )
        cand = F.struct(d.alias("d"), F.lit(int(r.cluster)).alias("c"),
                        F.lit(r.cx).alias("cx"), F.lit(r.cy).alias("cy"), F.lit(r.cz).alias("cz"))
        best = cand if best is None else F.least(best, cand)
    return points.withColumn("_best", best).withColumns({
        "cluster": F.col("_best.c"), "cx": F.col("_best.cx"), "cy": F.col("_best.cy"),
        "cz": F.col("_best.cz"),
    }).drop("_best")


def summarize_clusters(assigned: DataFrame, by=()) -> DataFrame:
    """Count and summed squared error of the points of each cluster."""
    with_err = assigned if "err" in assigned.columns else with_cluster_error(assigned)
    return with_err.groupBy(*by, "cluster").agg(
        F.count(F.lit(1)).alias("center_point_num"),
        F.sum("err").alias("center_sse"),
        F.first("cx").alias("cx"), F.first("cy").alias("cy"), F.first("cz").alias("cz"),
    )


def locate_centers(summary: DataFrame, day, window_size: int, k: int | None = None,
                   ship_class_col: str = "ship_class") -> DataFrame:
    """Centres in degrees with the run's day, window size, class, k and an id.

    Clusters are renumbered by centre position so that ids do not depend on
    MLlib's arbitrary numbering; the id hashes the class with the run's
    parameters, so it is distinct across classes. Without ``k``, ``summary``
    has it for each row in ``num_cluster``.
    """
    if k is not None:
        summary = summary.withColumn("num_cluster", F.lit(int(k)))
    lat, lon = degrees_from_unit_vector("cx", "cy", "cz")
    rank = F.row_number().over(
        Window.partitionBy(ship_class_col, "num_cluster").orderBy("cx", "cy", "cz")
    )
    day_col = F.lit(str(day)).cast("date")
    return summary.select(
        F.col(ship_class_col).cast("int").alias("ship_class"),
        "num_cluster",
        lat.alias("center_latitude"),
        lon.alias("center_longitude"),
        F.col("center_point_num").cast("long").alias("center_point_num"),
        F.col("center_sse").alias("center_sse"),
        day_col.alias("pday"),
        F.lit(int(window_size)).cast("int").alias("window_size"),
        rank.alias("_rank"),
    ).withColumn(
        "center_id",
        F.xxhash64("pday", "window_size", "ship_class", "num_cluster", "_rank"),
    ).select(*HOTSPOT_COLUMNS)


def distinct_points_by_class(points: DataFrame, ship_class_col: str = "ship_class") -> dict:
    """Number of distinct points of each non-NULL ship class.

    A short dictionary bounded by the class domain, collected to drive one
    fit per class. k-means cannot find more clusters than distinct points,
    so a fit asks for at most this many.
    """
    rows = (
        points.where(F.col(ship_class_col).isNotNull())
        .groupBy(ship_class_col)
        .agg(F.countDistinct("x", "y", "z").alias("n"))
        .collect()
    )
    return {r[0]: int(r[1]) for r in rows}


def _fitted_centres(points: DataFrame, k: int, max_iter: int, seed: int) -> list:
    """The centres of one fit as ``(cluster, (x, y, z))``; one cluster needs no fit."""
    if k == 1:
        return [(0, (0.0, 0.0, 0.0))]
    feats = VectorAssembler(inputCols=["x", "y", "z"], outputCol="_features").transform(points)
    model = KMeans(k=k, maxIter=max_iter, tol=0.0, seed=seed, featuresCol="_features").fit(feats)
    return [(i, tuple(map(float, c))) for i, c in enumerate(model.clusterCenters())]


def cluster_classes(stays: DataFrame, ks, classes=None, max_iter: int = MAX_ITER,
                    seed: int = SEED, parallelism: int = 4) -> DataFrame:
    """A separate clustering for every k and every ship class present.

    Returns ``ship_class``, ``num_cluster``, ``cluster``, the mean vector
    ``cx``, ``cy``, ``cz`` of its stays, ``center_point_num`` and
    ``center_sse``. The fitted centres of all classes make one small table.
    Two passes over the stays then assign and sum up every fit together. The
    result is written to the checkpoint folder before the persisted stays
    are released, so it survives the loss of an executor.
    """
    spark = stays.sparkSession
    ensure_checkpoint_dir(spark)
    # Every round of a fit sends a result from each partition to the driver. Stays are few beside the
    # fixes they were found in, so they are stored first and read back in as few partitions as their own
    # size needs. Rows persisted directly would keep the partitions of the fixes.
    points = stored_once(with_unit_vectors(stays).where(F.col("ship_class").isNotNull()).select(
        "ship_class", "x", "y", "z"), "stay_vectors").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_distinct = distinct_points_by_class(points)
        jobs = [(c, int(k)) for c in sorted(n_distinct if classes is None else classes)
                if n_distinct.get(c) for k in ks]

        def fit(job):
            c, k = job
            one = points.where(F.col("ship_class") == F.lit(c))
            return c, k, _fitted_centres(one, min(k, n_distinct[c]), max_iter, seed)

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            fits = spark.createDataFrame(
                list(pool.map(fit, jobs)),
                "ship_class int, num_cluster int, "
                "centres array<struct<cluster int, at struct<x double, y double, z double>>>")

        def distance(c):
            return F.struct(
                (F.pow(F.col("x") - c["at"]["x"], 2) + F.pow(F.col("y") - c["at"]["y"], 2)
                 + F.pow(F.col("z") - c["at"]["z"], 2)).alias("d"), c["cluster"].alias("cluster"))

        keys = ["ship_class", "num_cluster", "cluster"]
        assigned = points.join(F.broadcast(fits), "ship_class").select(
            "ship_class", "num_cluster", "x", "y", "z",
            F.array_min(F.transform("centres", distance))["cluster"].alias("cluster"))
        means = assigned.groupBy(*keys).agg(
            F.avg("x").alias("cx"), F.avg("y").alias("cy"), F.avg("z").alias("cz"))
        # at most k rows for each fit
        summary = summarize_clusters(assigned.join(F.broadcast(means), keys), keys[:2])
        return summary.checkpoint(eager=True)
    finally:
        points.unpersist()


def sweep_clusters(stays: DataFrame, ks, day, window_size: int, classes=None,
                   max_iter: int = MAX_ITER, seed: int = SEED, parallelism: int = 4) -> DataFrame:
    """Hotspot rows, one per non-empty cluster, for every k and ship class present."""
    found = cluster_classes(stays, ks, classes, max_iter, seed, parallelism)
    return locate_centers(found, day, window_size)
