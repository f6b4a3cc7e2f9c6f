"""Exact top-k search by inner product in three phases with a uniform threshold.

Every vector is cut into slices of its dimensions, and each slice keeps a score
list of its own. First, the heads of the local lists are scored in full; the
k-th best of them is a safe cutoff, because k vectors are known to reach it.
The highest cutoff of each query is then sent to all blocks. A vector whose
total reaches the cutoff must reach the cutoff divided by the number of slices
in at least one slice, so collecting those entries of each list suffices.
Last, the collected entries alone are added up over all slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.tables import stored
from tracklake.llm.vector_blocks import best, block_pairs, one_of_each, same_width, top_of_row, unpacked, usable

SLICES = 4
#: Query vectors that a task multiplies at once.
AT_ONCE = 128


def _slice_scores(queries: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """For each slice of the dimensions the partial scores, a row for each query. All numbers are whole."""
    if max(np.abs(queries).max(), np.abs(vectors).max()) ** 2 * queries.shape[1] >= 2.0**53:
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
    return [queries[:, s] @ vectors[:, s].T for s in np.array_split(np.arange(queries.shape[1]), SLICES)]


def _pairs(batches: Iterator[pa.RecordBatch], extra: int) -> Iterator[tuple]:
    """Of each pair of blocks and run of queries: query ids, their ``extra`` leading numbers, vector ids, partial scores."""
    for batch in batches:
        for row in batch.to_pylist():
            q_ids, queries = unpacked(row["q_ids"], row["q_numbers"], row["q_width"])
            v_ids, vectors = unpacked(row["v_ids"], row["v_numbers"], row["v_width"])
            lead, (queries, vectors) = queries[:, :extra], same_width(queries[:, extra:], vectors)
            for k in range(0, len(q_ids), AT_ONCE):
                yield q_ids[k : k + AT_ONCE], lead[k : k + AT_ONCE], v_ids, _slice_scores(queries[k : k + AT_ONCE], vectors)


def _cutoffs(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for q_ids, _, v_ids, lists in _pairs(batches, 0):
            ids, cutoffs = [], []
            for row, query in enumerate(q_ids):
                others = np.flatnonzero(v_ids != query)
                if len(others) >= k:
                    heads = np.unique(np.concatenate([others[np.argpartition(x[row][others], len(others) - k)[len(others) - k :]] for x in lists]))
                    totals = sum(x[row][heads] for x in lists)
                    ids.append(query)
                    cutoffs.append(float(np.partition(totals, len(totals) - k)[len(totals) - k]))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(cutoffs, pa.float64())], names=["query_id", "cutoff"])

    return run


def _resolve(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for q_ids, cutoffs, v_ids, lists in _pairs(batches, 1):
            out = [(np.zeros(0, np.int64),) * 3]
            for row, (query, cutoff) in enumerate(zip(q_ids, cutoffs[:, 0])):
                enough = np.logical_or.reduce([x[row] >= cutoff / SLICES for x in lists]) & (v_ids != query)
                entries = np.flatnonzero(enough)
                totals = sum(x[row][entries] for x in lists)
                entries, totals = entries[totals >= cutoff], totals[totals >= cutoff]
                top = top_of_row(totals, v_ids[entries], k)
                out.append((np.full(len(top), query), v_ids[entries[top]], totals[top].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*out)], names=["query_id", "vec_id", "score"])

    return run


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the highest integer inner product for each query.

    Both tables have ``vec_id, embedding``; other columns are ignored. Every
    component x counts as floor(64 x). A vector is never compared with itself
    (the same ``vec_id``). Ties go to the smaller ``vec_id``; a query with fewer
    candidates gets them all. Vectors that are null or empty, or hold a null or
    a number that is not finite, take no part; the shorter of two vectors counts
    as filled up with zeros. A repeated row of ``vectors`` is a candidate each
    time; a repeated query is one query, with the least of its vectors.
    """
    whole = F.transform("embedding", lambda x: F.floor(x * 64).cast("double"))
    queries, vectors = (stored(x.select("vec_id", whole.alias("embedding"))) for x in (one_of_each(usable(queries)), usable(vectors)))
    found = block_pairs(queries, vectors).mapInArrow(_cutoffs(k), "query_id long, cutoff double")
    cutoffs = stored(found.groupBy("query_id").agg(F.max("cutoff").alias("cutoff")))
    lead = F.coalesce("cutoff", F.lit(-(2.0**62)))  # fewer than k candidates in every block: all are collected
    informed = queries.join(cutoffs, queries.vec_id == cutoffs.query_id, "left").select("vec_id", F.concat(F.array(lead), "embedding").alias("embedding"))
    return best(block_pairs(informed, vectors).mapInArrow(_resolve(k), "query_id long, vec_id long, score long"), k)
