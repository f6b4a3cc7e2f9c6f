"""Scanning all vectors with all queries, block by block.

Vectors travel as packed blocks: one row holds the ids and the raw numbers of
up to a few thousand vectors. Every block of queries meets every block of
vectors in one row of an ordinary join on the block number, so the work is
spread over tasks of equal size, whatever the number of queries, and a task
holds one pair of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 2048
VECTOR_BLOCK = 8192
_PACKED = "ids binary, numbers binary, width int"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the rows that can be compared: an id, and a vector of finite numbers."""
    x = F.col("embedding")
    broken = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), x.cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & x.isNotNull() & (F.size(x) > 0) & ~broken
    )


def one_of_each(queries: DataFrame) -> DataFrame:
    """One row for each ``vec_id``: of several vectors the least, compared number by number."""
    return queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _pack(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, len(whole), most):
                part = whole.slice(k, most)
                lists = part.column("embedding")
                lengths = np.diff(lists.offsets.to_numpy())
                width = int(lengths.max())
                numbers = np.zeros((len(part), width))
                numbers[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("vec_id").to_numpy().tobytes()]), pa.array([numbers.tobytes()]), pa.array([width], pa.int32())], names=["ids", "numbers", "width"]
                )

    return pack


def unpacked(ids: bytes, numbers: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(numbers).reshape(-1, width)


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shorter vectors get zeros at their end."""
    width = max(a.shape[1], b.shape[1])
    return tuple(x if x.shape[1] == width else np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def block_pairs(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """One row for each pair of a query block (columns ``q_...``) and a vector block (``v_...``).

    Packed blocks look small to the optimizer, so the join is told to shuffle them: sent
    to all executors, the copies of one side would pass through the driver.
    """

    def blocks(rows: DataFrame, size: int, prefix: str) -> tuple[DataFrame, int]:
        n = rows.agg(F.count(F.lit(1))).first()[0] // size + 1
        packed = rows.repartition(n).mapInArrow(_pack(size), _PACKED)
        return packed.select(*(F.col(c).alias(f"{prefix}_{c}") for c in ("ids", "numbers", "width")), F.pmod(F.xxhash64("ids"), F.lit(n)).alias(prefix)), n

    (q, q_blocks), (v, v_blocks) = blocks(queries, QUERY_BLOCK, "q"), blocks(vectors, VECTOR_BLOCK, "v")
    q = q.withColumn("v", F.explode(F.sequence(F.lit(0), F.lit(v_blocks - 1)).cast("array<long>")))
    v = v.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1)).cast("array<long>")))
    return q.join(v.hint("merge"), ["q", "v"]).drop("q", "v")


def top_of_row(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query by ``score``, ties to the smaller ``vec_id``, with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
