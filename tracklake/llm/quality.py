"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader updates.

The features of a text are its words, its pairs of neighbouring words, and the
same n-grams over word shapes (which classes of characters a word has, how it
ends, whether it repeats the word before it), all hashed into one table of
weights. A text is scored as the sparse dot product of its features with the
weights.

Training reads a bounded sample of the labelled rows, spread over a fixed
number of shards. Each shard runs its own updates in a task; their weights are
averaged in Spark. What reaches the driver is one weight per table entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.tables import bounded_sample, stored
from tracklake.llm.wordhash import mix, slices, utf8, word_bounds, words

TABLE_BITS = 18
#: Rows that training may use of each label, at most (about).
SAMPLE_PER_LABEL = 6000
SHARDS = 4
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.1, 1.0, 0.2, 1.0

_KIND = np.full(256, 8, np.uint8)  # other ASCII characters
_KIND[97:123] = 1
_KIND[65:91] = 2
_KIND[48:58] = 4
_KIND[128:] = 16
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_PAIR, _SHAPE, _SHAPE_PAIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text: the table entries of its n-grams, and their values (damped counts, of length 1 together)."""
    data, at = utf8(texts)
    hashes, firsts, lengths = words(data, at)
    bounds = word_bounds(firsts, at)
    if len(firsts):
        kinds = np.bitwise_or.reduceat(_KIND[data], firsts).astype(np.uint64)
        last = data[firsts + lengths - 1].astype(np.uint64)
        last[_KIND[last.astype(np.uint8)] != 8] = 0
        again = np.append(False, hashes[1:] == hashes[:-1]).astype(np.uint64)
        shapes = mix(kinds | last << np.uint64(8) | again << np.uint64(16) | np.minimum(lengths, 3).astype(np.uint64) << np.uint64(17)) ^ _SHAPE
    for begin, end in zip(bounds[:-1], bounds[1:]):
        if begin == end:
            yield np.zeros(0, np.int64), np.zeros(0)
            continue
        own, shape = hashes[begin:end], shapes[begin:end]
        grams = np.concatenate([own, shape, mix(own[:-1] * _PAIR + own[1:]), mix(shape[:-1] * _SHAPE_PAIR + shape[1:])])
        entries, counts = np.unique((grams >> np.uint64(64 - TABLE_BITS)).astype(np.int64), return_counts=True)
        values = np.sqrt(counts)
        yield entries, values / np.sqrt((values * values).sum())


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept after a few passes of per-coordinate follow-the-regularised-leader updates."""
    size = (1 << TABLE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.abs(z[at]) - np.where(at == size - 1, 0, L1)
        return np.where(pull > 0, -np.sign(z[at]) * pull / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0.0)

    for _ in range(EPOCHS):
        for (entries, values), label in zip(rows, labels):
            at, x = np.append(entries, size - 1), np.append(values * 10, 1.0)
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    w = weights(np.arange(size))
    return w[:-1] * 10, float(w[-1])


def _train_shard(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["draw", "label"])
    weights, intercept = follow_the_leader(list(features(pa.array(rows["text"], pa.string()))), rows["label"].to_numpy())
    used = np.flatnonzero(weights)
    return pd.DataFrame({"entry": np.append(used, -1), "weight": np.append(weights[used], intercept)})


def train(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Weights and intercept from rows of ``text, label`` (0 or 1) and ``doc_id``; without rows all scores are 0.5."""
    shards = labelled.withColumn("draw", F.xxhash64("doc_id")).withColumn("shard", F.pmod("draw", F.lit(SHARDS)))
    found = shards.select("shard", "draw", "text", "label").groupBy("shard").applyInPandas(_train_shard, "entry long, weight double")
    rows = found.groupBy("entry").agg((F.sum("weight") / SHARDS).alias("weight")).toPandas()  # one row per table entry at most
    weights = np.zeros(1 << TABLE_BITS)
    entries, values = rows["entry"].to_numpy(np.int64), rows["weight"].to_numpy(float)
    weights[entries[entries >= 0]] = values[entries >= 0]
    return weights, float(values[entries < 0].sum())


def scorer(weights: np.ndarray, intercept: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds ``score`` to batches with a column ``_scored``, the text, which it drops."""
    weights = weights.astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "_scored")):
            sums = np.array([weights[entries] @ values for entries, values in features(batch.column("_scored"))], float) + intercept
            yield batch.drop_columns(["_scored"]).append_column("score", pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35)))))

    return score


def training_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The bounded sample that training uses: ``doc_id, text, label``.

    ``labels`` has ``doc_id, quality``. Its sample is small, so the texts are
    filtered where they are read. Rows without a label or an id are left out.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").alias("label")).dropDuplicates(["doc_id"])
    chosen = bounded_sample(known, "label", "doc_id", SAMPLE_PER_LABEL)
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")


def with_scores(documents: DataFrame, weights: np.ndarray, intercept: float) -> DataFrame:
    """``documents`` with ``score``, the likelihood of good quality; an existing column of that name is replaced."""
    rows = documents.drop("score").withColumn("_scored", F.col("text"))
    return rows.mapInArrow(scorer(weights, intercept), rows.drop("_scored").withColumn("score", F.lit(None).cast("double")).schema)


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score``: how likely a text is of good quality, for every row of ``documents``.

    Learns from ``labels`` (``doc_id, quality``). Null and empty texts get the
    score of a text without features. Labels that contradict each other for
    one id count once, as either.
    """
    weights, intercept = train(stored(training_rows(documents, labels)))
    return with_scores(documents.select("doc_id", "text"), weights, intercept).select("doc_id", "score")
