"""Rolling mean and median filters over voyages, and outlier repair.

Frames count rows, not time: the centred frame of ``half_width`` rows on
each side shrinks at a voyage's ends and never crosses into another voyage.
Each coordinate is filtered on its own. The mean detects outliers, the
median replaces them.

Windows are partitioned by ``(mmsi, voyage_start)`` and ordered by
``fix_seq`` from :func:`moorline.operators.voyages.segment_voyages`, so they
reuse the vessel partitioning and need no shuffle of their own; all passes
share one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moorline.functions.geo import haversine_m

HALF_WIDTH = 4
PASSES = 5
# Window keys of a voyage; block-split tracks add their block (see hot_tracks).
VOYAGE_KEYS = ("mmsi", "voyage_start")


def voyage_frame(half_width: int = HALF_WIDTH, order_col: str = "fix_seq", keys=VOYAGE_KEYS):
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(-half_width, half_width)
    )


def _frame_values(col: str, half_width: int, order_col: str, keys=VOYAGE_KEYS):
    """The non-NULL values in a centred frame of rows, sorted."""
    return F.sort_array(F.collect_list(col).over(voyage_frame(half_width, order_col, keys)))


def _middle(values: str):
    """The average of the two middle values of a sorted list, which are one where its length is odd."""
    n = F.size(values)
    return F.get(values, F.floor((n - 1) / 2).cast("int")) * 0.5 + F.get(values, F.floor(n / 2).cast("int")) * 0.5


def rolling_mean(df: DataFrame, half_width: int = HALF_WIDTH, lat: str = "latitude",
                 lon: str = "longitude", out_lat: str = "lat_mean", out_lon: str = "lon_mean",
                 order_col: str = "fix_seq", keys=VOYAGE_KEYS) -> DataFrame:
    """One pass of the centred mean of each coordinate (NULLs ignored)."""
    w = voyage_frame(half_width, order_col, keys)
    return df.withColumns({out_lat: F.avg(lat).over(w), out_lon: F.avg(lon).over(w)})


def rolling_median(df: DataFrame, half_width: int = HALF_WIDTH, lat: str = "latitude",
                   lon: str = "longitude", out_lat: str = "lat_median", out_lon: str = "lon_median",
                   order_col: str = "fix_seq", keys=VOYAGE_KEYS) -> DataFrame:
    """One pass of the centred median of each coordinate (NULLs ignored).

    Frames are a few rows, so sorting them costs less than the aggregate ``percentile``,
    which counts every frame's distinct values in a hash table.
    """
    return df.withColumns({
        "_lats": _frame_values(lat, half_width, order_col, keys),
        "_lons": _frame_values(lon, half_width, order_col, keys),
    }).withColumns({out_lat: _middle("_lats"), out_lon: _middle("_lons")}).drop("_lats", "_lons")


def _repeat(df, one_pass, passes, lat, lon, out_lat, out_lon, half_width, order_col, keys):
    cur_lat, cur_lon = lat, lon
    tmp = []
    for p in range(1, passes + 1):
        nl, no = (out_lat, out_lon) if p == passes else (f"_{out_lat}_{p}", f"_{out_lon}_{p}")
        df = one_pass(df, half_width, cur_lat, cur_lon, nl, no, order_col, keys)
        if p < passes:
            tmp += [nl, no]
        cur_lat, cur_lon = nl, no
    return df.drop(*tmp)


def smooth_mean(df: DataFrame, half_width: int = HALF_WIDTH, passes: int = PASSES,
                lat: str = "latitude", lon: str = "longitude", out_lat: str = "lat_mean",
                out_lon: str = "lon_mean", order_col: str = "fix_seq", keys=VOYAGE_KEYS) -> DataFrame:
    """``passes`` centred means, each on the previous pass's output."""
    return _repeat(df, rolling_mean, passes, lat, lon, out_lat, out_lon, half_width, order_col,
                   keys)


def smooth_median(df: DataFrame, half_width: int = HALF_WIDTH, passes: int = PASSES,
                  lat: str = "latitude", lon: str = "longitude", out_lat: str = "lat_median",
                  out_lon: str = "lon_median", order_col: str = "fix_seq", keys=VOYAGE_KEYS) -> DataFrame:
    """``passes`` centred medians, each on the previous pass's output."""
    return _repeat(df, rolling_median, passes, lat, lon, out_lat, out_lon, half_width, order_col,
                   keys)


def smooth(df: DataFrame, half_width: int = HALF_WIDTH, passes: int = PASSES, keys=VOYAGE_KEYS) -> DataFrame:
    """``smooth_mean`` and ``smooth_median`` together.

    Their passes take turns, so that Spark computes one pass of each in the same window.
    """
    mean, median, done = ("latitude", "longitude"), ("latitude", "longitude"), []
    for p in range(1, passes + 1):
        tag = "" if p == passes else f"_{p}"
        new_mean, new_median = ([f"{c}_{kind}{tag}" for c in ("lat", "lon")] for kind in ("mean", "median"))
        df = rolling_mean(df, half_width, *mean, *new_mean, keys=keys)
        df = rolling_median(df, half_width, *median, *new_median, keys=keys)
        mean, median = new_mean, new_median
        done += [] if p == passes else [*mean, *median]
    return df.drop(*done)


def with_bias(df: DataFrame, lat: str = "latitude", lon: str = "longitude",
              lat_mean: str = "lat_mean", lon_mean: str = "lon_mean") -> DataFrame:
    """``bias_m``: great-circle distance from the raw to the mean-smoothed position."""
    return df.withColumn("bias_m", haversine_m(lat, lon, lat_mean, lon_mean))


def repair_outliers(df: DataFrame, max_bias_m: float, lat: str = "latitude", lon: str = "longitude",
                    lat_median: str = "lat_median", lon_median: str = "lon_median") -> DataFrame:
    """Clean position: raw if ``bias_m <= max_bias_m``, else (or if the bias is
    NULL) the median-smoothed one. Both coordinates change together, and
    ``repaired`` says which was taken. Rows are never dropped."""
    keep_raw = F.coalesce(F.col("bias_m") <= F.lit(float(max_bias_m)), F.lit(False))
    return df.withColumns({
        "repaired": ~keep_raw,
        "latitude_clean": F.when(keep_raw, F.col(lat)).otherwise(F.col(lat_median)),
        "longitude_clean": F.when(keep_raw, F.col(lon)).otherwise(F.col(lon_median)),
    })
