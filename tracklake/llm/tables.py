"""Reading the input tables, and writing the intermediate ones that a later step reads more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.session import stored

__all__ = ["bounded_sample", "fold", "read_table", "stored"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(column: str, folds: int):
    """Cross-validation fold of a row: crc32 of the id as text, modulo ``folds``. A null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds, F.lit(0))


def bounded_sample(rows: DataFrame, by: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows at most of each value of ``by``, chosen by a hash of ``key``.

    The share that a value may keep follows from its count, so no group is
    ever gathered or sorted, and the same rows are chosen on every run. ``by``
    is a label with few values: their shares, a row for each, go to every task.
    """
    shares = rows.groupBy(by).agg((F.lit(float(most)) / F.count(F.lit(1))).alias("_share"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.join(F.broadcast(shares), by).where(draw < F.col("_share")).drop("_share")
