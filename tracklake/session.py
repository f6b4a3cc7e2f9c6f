"""Session settings the library relies on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings every job in this package assumes.  Timestamps in the
# payloads carry offsets and are stored as zone-less UTC, so the session zone
# must be UTC; AQE re-plans joins and coalesces partitions at runtime and splits
# skewed join partitions (one automation ticket can hold a large share of all
# child records).
_SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the package needs and return the session."""
    for key, value in _SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (the cluster's shared checkpoint
    folder).  A fresh sub-folder is returned on every call so concurrent jobs
    never write into each other's state.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return f"{base.rstrip('/')}/tracklake-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written as Parquet to the cluster's shared folder and read back.

    Cuts the lineage, so that a lost executor costs one re-read, and lets
    later steps read only the columns they need.
    """
    path = f"{scratch_root(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
