"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed character trigrams, weighted by TF-IDF and
normalised to length 1. The vectors of each language are clustered into a few
centroids, so that a language whose texts differ in style is not squeezed into
one average. A new text gets the language of the centroid with the highest
cosine. It is flagged as rejected when it lies farther from that centroid than
nearly all training texts lie from theirs.

Training reads a bounded sample of each language; each language is clustered in
a task of its own.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.tables import bounded_sample, stored
from tracklake.llm.wordhash import slices, utf8

DIMENSIONS = 4096
CENTROIDS = 4
ROUNDS = 8
#: Rows that training may use of each language, at most (about).
SAMPLE_PER_LANGUAGE = 1500
#: A text is rejected if its distance exceeds this share of the training distances.
REJECT_BEYOND = 0.999
UNDETERMINED = "und"

_LETTERS = re.compile(r"[^\W\d_]")  # and numbers such as one half
#: Letters as lower case, all else as a space; bytes of other alphabets stay.
_FOLD = np.full(256, 32, np.uint32)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """A row of hashed trigram counts for each text."""
    data, at = utf8(texts)
    out = np.zeros((len(at) - 1, DIMENSIONS), np.float32)
    for k, (begin, end) in enumerate(zip(at[:-1], at[1:])):
        for cut in range(begin, end, 1 << 20):  # a long text in parts, each with the first two bytes of the next
            own = _FOLD[data[max(begin, cut) : min(end, cut + (1 << 20) + 2)]]
            grams = own[:-2] << np.uint32(16) | own[1:-1] << np.uint32(8) | own[2:]
            grams = grams[(own[:-2] != 32) | (own[1:-1] != 32)]
            out[k] += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=DIMENSIONS)
    return out


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt((vectors * vectors).sum(axis=1, keepdims=True)), 1e-9)


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), 64):
            part = batch.slice(k, 64)
            rows = trigram_counts(part.column("text"))
            entries = [np.flatnonzero(x) for x in rows]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("lang"), pa.array(entries, pa.list_(pa.int64())), pa.array([x[e] for x, e in zip(rows, entries)], pa.list_(pa.float32()))],
                names=["doc_id", "lang", "entries", "counts"],
            )


def _clusters(idf: np.ndarray) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        """Spherical k-means over the texts of one language, begun from texts far from each other."""
        rows = rows.sort_values("doc_id")
        vectors = np.zeros((len(rows), DIMENSIONS), np.float32)
        for k, (entries, counts) in enumerate(zip(rows["entries"], rows["counts"])):
            vectors[k, entries] = np.log1p(counts)
        vectors = unit(vectors * idf)
        centres = unit(vectors.mean(axis=0, keepdims=True))
        while len(centres) < min(CENTROIDS, len(vectors)):
            centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
        for _ in range(ROUNDS):
            nearest = (vectors @ centres.T).argmax(axis=1)
            centres = unit(np.array([vectors[nearest == c].sum(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))]))
        least = float(np.quantile((vectors @ centres.T).max(axis=1), 1 - REJECT_BEYOND))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": list(centres.astype(float)), "least": least})

    return cluster


def train(labelled: DataFrame) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """Weights of the trigrams, and of each centroid: its language, its vector, the least cosine that it accepts."""
    rows = stored(labelled.select("doc_id", "lang", "text").mapInArrow(_sparse, "doc_id long, lang string, entries array<long>, counts array<float>"))
    n = max(rows.count(), 1)
    found = rows.select(F.explode("entries").alias("entry")).groupBy("entry").count().toPandas()  # one row per dimension at most
    idf = np.full(DIMENSIONS, np.log(n + 1) + 1, np.float32)
    idf[found["entry"].to_numpy(np.int64)] = np.log((n + 1) / (found["count"].to_numpy(float) + 1)) + 1
    centres = rows.groupBy("lang").applyInPandas(_clusters(idf), "lang string, centre array<double>, least double").orderBy("lang", "centre").toPandas()
    vectors = np.array(list(centres["centre"]), np.float32).reshape(-1, DIMENSIONS)
    return idf, list(centres["lang"]), vectors, centres["least"].to_numpy(float)


def predictor(idf: np.ndarray, names: list[str], centres: np.ndarray, least: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", 1 << 19)):
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                texts = part.column("text")
                lettered = np.array([any(y[0].isalpha() for y in _LETTERS.finditer(x or "")) for x in texts.to_pylist()], bool)
                if len(names):
                    cosines = unit(np.log1p(trigram_counts(texts)) * idf) @ centres.T
                    best = cosines.argmax(axis=1)
                    score = np.clip(cosines[np.arange(len(part)), best], 0, 1)
                    known = lettered
                else:
                    best, score, known = np.zeros(len(part), int), np.zeros(len(part)), np.zeros(len(part), bool)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([names[b] if ok else UNDETERMINED for b, ok in zip(best, known)], pa.string()), pa.array(np.where(known, score, 0.0), pa.float64()),
                     pa.array([not ok or s < least[b] for b, s, ok in zip(best, score, known)], pa.bool_())],
                    names=["doc_id", "lang_pred", "score", "rejected"],
                )

    return predict


def languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every row of ``documents``.

    Learns from ``labelled`` (``doc_id, text, lang``; rows with a null are left
    out). ``score`` is the cosine to the nearest centroid. A text that is null
    or has no letters is ``und``, with score 0 and rejected; so is every text
    if there is nothing to learn from. ``rejected`` also marks texts unlike all
    that was learned, which still get the nearest language.
    """
    known = labelled.where("lang is not null and text is not null and doc_id is not null")
    chosen = bounded_sample(known.select("doc_id", "lang", "text"), "lang", "doc_id", SAMPLE_PER_LANGUAGE)
    return documents.select("doc_id", "text").mapInArrow(predictor(*train(chosen)), "doc_id long, lang_pred string, score double, rejected boolean")
