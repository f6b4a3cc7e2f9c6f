"""Scores texts for toxicity after undoing leetspeak, spaced-out letters and repeated letters.

The disguise is taken for a noisy channel. A character model, counted over all
documents, says how likely a sequence of letters is; the channel says what each
sign can stand for (``1`` for i or l, a gap for nothing, a repeated letter for
one). Viterbi decoding finds the most likely letters behind what was written.

The restored text is scored by naive Bayes over the words that labelled documents
show to be toxic; all others count as one. Only words that could turn into one of these are decoded: those equal to one once signs are
replaced and repeated letters are merged, and runs of single letters. For other
words, decoding can't change the score.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.tables import bounded_sample, stored
from tracklake.llm.wordhash import slices, utf8, word_bounds, words

#: Rows that training may use of each label, at most (about).
SAMPLE_PER_LABEL = 6000
#: Toxic words that are kept, those with the clearest evidence first.
MOST_WORDS = 10_000
#: Least number of single letters in a row that may be one word.
SPACED = 3

#: Letters that a sign can stand for.
SIGNS = {"0": "o", "1": "il", "!": "i", "|": "il", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s", "7": "t", "+": "t", "8": "b", "9": "g"}
#: Costs in the channel, as negative logarithms: a sign for a letter, a letter written again, a gap within a word.
SIGN, AGAIN, GAP = 1.0, 2.0, 0.5

_SYMBOLS = 28  # word end, a to z, other letters
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:] = 27

_PLAIN = np.full(256, 32, np.uint8)  # letters in lower case and signs; all else is a gap
_PLAIN[97:123] = _PLAIN[65:91] = np.arange(97, 123)
_PLAIN[128:] = np.arange(128, 256)
for _sign in SIGNS:
    _PLAIN[ord(_sign)] = ord(_sign)
_PUNCTUATION = np.isin(np.arange(256), list(b"!|@$+"))
_MERGED = _PLAIN.copy()  # one letter for all that may be read as each other
for _sign, _letters in SIGNS.items():
    _MERGED[ord(_sign)] = ord(_letters[0])
_MERGED[ord("l")] = ord("i")

Batches = Iterator[pa.RecordBatch]


# ------------------------------------------------------- character model
def _count_symbols(batches: Batches) -> Batches:
    """How often each letter follows the three before it in its word."""
    total = np.zeros(_SYMBOLS**4, np.int64)
    for batch in (part for whole in batches for part in slices(whole, "text")):
        data, at = utf8(batch.column("text"))
        own = _SYMBOL[data[at[0] : at[-1]]]
        code, before = own.copy(), own
        for power in range(1, 4):
            before = np.append(np.int32(0), before[:-1])
            if power == 1:
                before[(at[:-1] - at[0])[np.diff(at) > 0]] = 0
                first = before
            else:
                before[last == 0] = 0
            last = before
            code += before * _SYMBOLS**power
        total += np.bincount(code[(own > 0) | (first > 0)], minlength=len(total))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["symbols", "count"])


def letter_costs(documents: DataFrame) -> np.ndarray:
    """Negative logarithm of the chance of each symbol (last axis) after three others, from the whole texts of all documents."""
    rows = documents.select("text").mapInArrow(_count_symbols, "symbols int, count long").groupBy("symbols").agg(F.sum("count").alias("count")).toPandas()
    counts = np.zeros(_SYMBOLS**4)
    counts[rows["symbols"]] = rows["count"]
    counts = counts.reshape([_SYMBOLS] * 4)
    chance = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for unknown in (3, 2, 1, 0):  # each order leans on the one below where it has seen little
        seen = counts.sum(axis=tuple(range(unknown)))
        chance = (seen + 5 * chance) / (seen.sum(axis=-1, keepdims=True) + 5)
    return -np.log(chance)


def _symbol(letter: str) -> int:
    return 0 if letter == " " else ord(letter) - 96 if letter <= "z" else 27


def restored(written: str, costs: np.ndarray) -> str:
    """The most likely letters behind lower-case letters, signs and gaps (spaces)."""
    paths = {(0, 0, 0): (0.0, None)}
    for k, x in enumerate(written + " "):
        if x == " ":
            readings = [(" ", 0.0)] + [("", GAP)] * (k < len(written))
        else:
            readings = [(letter, SIGN) for letter in SIGNS[x]] if x in SIGNS else [(x, 0.0)]
            if k and written[k - 1] == x:
                readings.append(("", AGAIN))
        reached = {}
        for context, (cost, path) in paths.items():
            for letter, extra in readings:
                after, total, symbol = context, cost + extra, _symbol(letter) if letter else None
                if letter and (symbol or context[2]):
                    total += costs[context][symbol]
                    after = (context[1], context[2], symbol) if symbol else (0, 0, 0)
                if after not in reached or total < reached[after][0]:
                    reached[after] = (total, (path, letter) if letter else path)
        paths = reached
    _, path = min(paths.values(), key=lambda x: x[0])
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters)).strip()


# ----------------------------------------------------------- toxic words
@dataclass(frozen=True)
class ToxicWords:
    """Log odds that a text is toxic: ``prior`` for any text, plus those of each word in it, ``other`` being that of words not listed."""

    words: dict[str, float]
    other: float
    prior: float


def toxic_words(documents: DataFrame, labels: DataFrame) -> ToxicWords:
    """The words that labelled documents show to be toxic.

    ``labels`` has ``doc_id, toxic`` (0 or 1); if rows of one id disagree, it is
    toxic. A word counts once for each pair of neighbours, so copies of a text
    say no more than the text. It is listed if it leans towards toxic texts more
    than chance would let any of so many words.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    prior = math.log((sizes.get(1, 0) + 1) / (sizes.get(0, 0) + 1))
    chosen = bounded_sample(known, "toxic", "doc_id", SAMPLE_PER_LABEL)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    own = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))
    places = texts.select("toxic", own.alias("w")).select("toxic", F.explode(F.arrays_zip(F.col("w").alias("word"), F.concat(F.array(F.lit("")), "w").alias("before"), F.slice("w", 2, F.greatest(F.size("w"), F.lit(1))).alias("after"))).alias("x"))
    places = places.select("x.*", "toxic").where("word is not null").groupBy("word", "before", "after").agg(F.max("toxic").alias("toxic"))
    counts = stored(places.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("places")))
    whole = counts.agg(F.sum("toxic"), F.sum("places"), F.count(F.lit(1))).first()
    if not whole[0] or whole[0] == whole[1]:
        return ToxicWords({}, 0.0, prior)
    usual, share = whole[0] / whole[1], F.col("toxic") / F.col("places")
    clean = F.col("places") - F.col("toxic")
    evidence = F.col("toxic") * F.log(share / usual) + F.when(clean > 0, clean * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    found = counts.where(share > max(0.5, usual)).withColumn("evidence", evidence).where(F.col("evidence") > math.log(whole[2]))
    rows = found.orderBy(F.desc("evidence"), "word").limit(MOST_WORDS).collect()
    shares = {r.word: ((r.toxic + 0.5) / (whole[0] + 1), (r.places - r.toxic + 0.5) / (whole[1] - whole[0] + 1)) for r in rows}
    others = [1 - sum(x[k] for x in shares.values()) for k in (0, 1)]
    return ToxicWords({word: math.log(a / b) for word, (a, b) in shares.items()}, math.log(others[0] / others[1]), prior)


# --------------------------------------------------------------- scoring
def _merged(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with one letter for all that may be read as each other, and without repeated letters."""
    data = _MERGED[data]
    kept = np.append(True, data[1:] != data[:-1]) if len(data) else np.zeros(0, bool)
    kept[at[:-1][np.diff(at) > 0]] = True
    return data[kept], np.append(0, np.cumsum(kept))[at]


def _hashes(listed: list[str], merged: bool = False) -> np.ndarray:
    data, at = utf8(pa.array([x + " " for x in listed], pa.string()))
    return words(*(_merged(data, at) if merged else (data, at)))[0]


def _readable(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters in lower case, signs and gaps. A punctuation mark is a sign if a letter or digit follows, at once or after one more mark."""
    data, at = utf8(texts)
    data, at = _PLAIN[data[at[0] : at[-1]]], at - at[0]
    ahead = np.append(data[1:], np.uint8(32))
    ahead[at[1:][np.diff(at) > 0] - 1] = 32
    mark_ahead = _PUNCTUATION[ahead]
    followed = (ahead != 32) & ~mark_ahead
    data[_PUNCTUATION[data] & ~followed & ~(mark_ahead & np.append(followed[1:], False))] = 32
    return data, at


def _runs_of_letters(firsts: np.ndarray, lengths: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last word of each run of single letters that stand close together in one text."""
    single = lengths == 1
    joined = single[1:] & single[:-1] & (np.diff(firsts) <= 4)
    inner = bounds[1:-1]
    joined[inner[(inner > 0) & (inner < len(firsts))] - 1] = False
    edges = np.flatnonzero(np.diff(np.concatenate([[0], joined.astype(np.int8), [0]])))
    for first, last in edges.reshape(-1, 2):
        if last - first + 1 >= SPACED:
            yield int(first), int(last)


def scorer(toxic: ToxicWords, costs: np.ndarray) -> Callable[[Batches], Batches]:
    """Turns batches of ``doc_id, text`` into ``doc_id, score, toxic_words``."""
    listed = sorted(toxic.words)
    number = {x: k for k, x in enumerate(listed)}
    odds = np.array([toxic.words[x] for x in listed])

    def places(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``wanted`` are among ``known`` (-1 if nowhere)."""
        order = np.argsort(known)
        at = np.minimum(np.searchsorted(known, wanted, sorter=order), len(known) - 1)
        return np.where(known[order[at]] == wanted, order[at], -1)

    def found_in(data: np.ndarray, at: np.ndarray, plain: np.ndarray, disguised: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text and number of every toxic word, in order of texts, and how many words each text has."""
        hashes, firsts, lengths = words(data, at)
        bounds = word_bounds(firsts, at)
        text = np.searchsorted(at, firsts, "right") - 1
        which = places(plain, hashes)
        open_, decoded = np.flatnonzero((which < 0) & (places(disguised, words(*_merged(data, at))[0]) >= 0)), {}
        spans = [(int(k), int(k)) for k in open_] + list(_runs_of_letters(firsts, lengths, bounds))
        more = []
        for first, last in spans:
            written = " ".join(data[firsts[k] : firsts[k] + lengths[k]].tobytes().decode(errors="replace") for k in range(first, last + 1))
            if written not in decoded:
                decoded[written] = [number[x] for x in restored(written, costs).split(" ") if x in number]
            more += [(text[first], x) for x in decoded[written]]
        plainly, rest = which >= 0, np.array(more, np.int64).reshape(-1, 2)
        text, which = np.append(text[plainly], rest[:, 0]), np.append(which[plainly], rest[:, 1])
        order = np.lexsort((which, text))
        return text[order], which[order], np.diff(bounds)

    def score(batches: Batches) -> Batches:
        plain, disguised = (_hashes(listed, merged) for merged in (False, True)) if listed else (None, None)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            if listed:
                text, which, sizes = found_in(*_readable(batch.column("text")), plain, disguised)
            else:
                text, which, sizes = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(batch))
            sums = toxic.prior + np.bincount(text, odds[which] - toxic.other, len(batch)) + sizes * toxic.other
            ends = pa.array(np.searchsorted(text, np.arange(len(batch) + 1)), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array([listed[k] for k in which], pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35)))), lists], names=["doc_id", "score", "toxic_words"])

    return score


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, toxic_words`` for every row of ``documents``: how likely its text is toxic, and the toxic words behind that.

    Learns which words are toxic from ``labels`` (``doc_id, toxic``), see
    :func:`toxic_words`. Null and empty texts, and all texts if the labels show no
    toxic words, score as any text would before it is read. Repeated rows are
    scored alike; an empty table gives no rows.
    """
    toxic, texts = toxic_words(documents, labels), documents.select("doc_id", "text")
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(scorer(toxic, letter_costs(documents)), f"doc_id {doc_id}, score double, toxic_words array<string>")
