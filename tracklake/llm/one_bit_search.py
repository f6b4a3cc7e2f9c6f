"""Approximate nearest neighbours with randomly rotated one-bit codes.

A vector is stored as the signs of its rotated components, one bit each, and
two numbers: a scale that makes the inner product with the signs an unbiased
estimate of the inner product with the vector, and the spread of that estimate.
Queries are compared with the codes first. Estimate plus and minus a multiple of
the spread bound the true value. Only vectors whose upper bound reaches the
k-th best lower bound are looked up and scored on their original numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.tables import stored
from tracklake.llm.vector_blocks import best, block_pairs, one_of_each, same_width, top_of_row, unpacked, usable

#: Standard deviations that the bounds lie from the estimate.
SPREADS = 2.5
AT_ONCE = 128


@cache
def rotation(width: int) -> np.ndarray:
    """A fixed random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, scales and spreads of vectors that aren't zero."""
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    turned = (vectors / norms[:, None]).astype(np.float32) @ rotation(vectors.shape[1])
    width = vectors.shape[1]
    share = np.abs(turned).sum(axis=1) / np.sqrt(width)  # cosine between a vector and its signs
    scales = norms / (share * np.sqrt(width))
    spreads = norms * np.sqrt(np.maximum(1 - share * share, 0)) / share / np.sqrt(max(width - 1, 1))
    return np.packbits(turned > 0, axis=1), scales.astype(np.float32), spreads.astype(np.float32)


def estimate(queries: np.ndarray, codes: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Estimated inner products, a row for each query."""
    signs = np.unpackbits(codes, axis=1, count=queries.shape[1]).astype(np.float32) * 2 - 1
    return (queries.astype(np.float32) @ rotation(queries.shape[1])) @ signs.T * scales


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            q_ids, queries = unpacked(row["q_ids"], row["q_numbers"], row["q_width"])
            v_ids, vectors = unpacked(row["v_ids"], row["v_numbers"], row["v_width"])
            queries, vectors = same_width(queries, vectors)
            codes, scales, spreads = encode(vectors)
            for begin in range(0, len(q_ids), AT_ONCE):
                part = queries[begin : begin + AT_ONCE]
                guesses = estimate(part, codes, scales)
                out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
                for query_id, query, guess in zip(q_ids[begin : begin + AT_ONCE], part, guesses):
                    reach = np.linalg.norm(query) * SPREADS * spreads
                    low = np.where(v_ids == query_id, -np.inf, guess - reach)
                    cutoff = np.partition(low, len(low) - k)[len(low) - k] if len(low) > k else -np.inf
                    close = np.flatnonzero((guess + reach >= cutoff) & (v_ids != query_id))
                    scores = (vectors[close] * query).sum(axis=1)
                    top = top_of_row(scores, v_ids[close], k)
                    out.append((np.full(len(top), query_id), v_ids[close[top]], scores[top]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names=["query_id", "vec_id", "score"])

    return run


def nearest(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors found nearest to each query, by inner product.

    Both tables have ``vec_id, embedding``; other columns are ignored. Scores are
    exact, in double precision on the original numbers; which vectors are scored
    rests on the codes. A vector is never compared with itself (the same
    ``vec_id``). Ties go to the smaller ``vec_id``. Vectors that are null, empty
    or zero, or hold a null or a number that is not finite, take no part; the
    shorter of two vectors counts as filled up with zeros. A repeated query is one
    query, with the least of its vectors.
    """
    queries, vectors = (usable(x).where(F.exists("embedding", lambda v: v != 0)) for x in (queries, vectors))
    return best(block_pairs(stored(one_of_each(queries)), stored(vectors)).mapInArrow(_search(k), "query_id long, vec_id long, score double"), k)
