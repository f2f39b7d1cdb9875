"""Where jobs keep checkpoints and scratch tables.

On a cluster, ``spark.checkpoint.dir`` names a shared folder that every
executor can reach; it is read from the session, and a cluster without one
is an error. A local run or a test gets one under the warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one only if none is configured."""
    found = checkpoint_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return spark.sparkContext.getCheckpointDir() or found
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    spark.sparkContext.setCheckpointDir(f"{base}/_checkpoints")
    return spark.sparkContext.getCheckpointDir()


def scratch_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint folder for one run's tables."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame, name: str = "rows") -> DataFrame:
    """``df`` written to a new scratch folder and read back from there.

    A plan that reads one result several times, each time other columns of it,
    would otherwise compute it anew for every reading.
    """
    location = scratch_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def scratch_table_name(name: str) -> str:
    """A new, unused table name for one run."""
    return f"{name}_{uuid.uuid4().hex[:12]}"
