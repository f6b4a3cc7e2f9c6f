"""Mines phrases whose words occur together more often than their parts suggest.

Frequent phrases are found by sampling. A quarter of the documents proposes
phrases, with a threshold so low that few are missed. A pass over all documents
then counts the proposals and their negative border exactly: every phrase both
of whose parts (without its first or its last word) are proposals. A phrase
outside of these can only be frequent if one of the border is. So if the border
holds a frequent phrase that was not proposed, it joins the proposals and another
pass counts what this adds to the border, until nothing is missed.

The proposals travel to the tasks as a bit map of fixed size. Where bits
collide, some phrases more are counted, never fewer. Phrases are told apart by
61-bit hashes until the frequent ones get their words back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm.tables import stored
from tracklake.llm.wordhash import mix, slices, utf8, words

LONGEST = 5
#: One document in so many is in the sample.
SAMPLE_EVERY = 4
#: A phrase is proposed from this share of the count that a frequent one has in the sample on average.
LOWERED = 1 / 3

_MAP_BITS = 26
#: Occurrences that a task gathers before it adds up equal ones.
_GATHERED = 1 << 21
#: Bytes of text that a task takes apart at once.
_SLICE = 1 << 21
_ENDS = np.arange(256, dtype=np.uint8)
_ENDS[list(b".,;:!?\n\v\f\r")] = 10
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NEXT = np.uint64(0x9E3779B97F4A7C15)
_LENGTH = np.uint64(7)

Batches = Iterator[pa.RecordBatch]


class PhraseSet:
    """Bit map over the hashes of phrases."""

    def __init__(self, phrases: DataFrame | None = None):
        self.bits = np.zeros(1 << (_MAP_BITS - 6), np.uint64)
        if phrases is not None:
            place = F.shiftrightunsigned("phrase", 64 - _MAP_BITS)
            bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(phrase, {64 - _MAP_BITS}) & 63 as int))")
            rows = phrases.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()  # at most one row for each 64 bits
            self.bits[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)

    def __or__(self, other: PhraseSet) -> PhraseSet:
        both = PhraseSet()
        both.bits = self.bits | other.bits
        return both

    def has(self, phrases: np.ndarray) -> np.ndarray:
        place = phrases >> np.uint64(64 - _MAP_BITS)
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


class Words:
    """The words of a batch of texts, and for each run of them whether it lies in one piece of text."""

    def __init__(self, texts: pa.Array, langs: np.ndarray):
        data, at = utf8(texts)
        data, at = data[at[0] : at[-1]], at - at[0]
        self.data = _ENDS[data]
        self.hashes, self.firsts, self.lengths = words(self.data, at)
        self.text = np.searchsorted(at, self.firsts, "right") - 1
        self.lang = langs.view(np.uint64)[self.text]
        self.piece = np.cumsum((self.data >= 10) & (self.data <= 13), dtype=np.int32)[self.firsts] + self.text if len(self.firsts) else self.text

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length from 0: the hash of the phrase that begins at each word (its last bits are the length), and whether it ends in the same piece."""
        run = np.zeros(len(self.hashes), np.uint64)
        for length in range(LONGEST + 1):
            if length:
                run = mix(run[: max(0, len(self.hashes) - length + 1)] * _NEXT + self.hashes[length - 1 :])
            yield length, mix(run ^ self.lang[: len(run)]) & ~_LENGTH | np.uint64(length), self.piece[: len(run)] == self.piece[max(0, length - 1) :][: len(run)]

    def texts(self) -> pa.Array:
        """All words, in lower case."""
        written = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        ends = np.append(0, np.cumsum(self.lengths)).astype(np.int32)
        return pa.StringArray.from_buffers(len(self.lengths), pa.py_buffer(ends), pa.py_buffer(_LOWER[self.data[written]]))


def _border(found: Words, known: PhraseSet, known_to: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Phrases of each length, and whether all that is known of their parts (up to ``known_to`` words) lets them be frequent."""
    parts = None
    for length, phrases, whole in found.phrases():
        possible = whole if length < 2 else whole & parts[:-1] & parts[1:]
        yield length, phrases, possible
        parts = possible & known.has(phrases) if 0 < length <= known_to else possible


def _counter(lengths: Iterable[int], known: PhraseSet, known_to: int, before: PhraseSet | None) -> Callable[[Batches], Batches]:
    def summed(gathered: list[np.ndarray]) -> pa.RecordBatch:
        phrases, counts = np.unique(np.concatenate(gathered), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(phrases.view(np.int64)), pa.array(counts, pa.int64())], names=["phrase", "count"])

    def count(batches: Batches) -> Batches:
        gathered, size = [], 0
        for batch in (part for whole in batches for part in slices(whole, "text", _SLICE)):
            found = Words(batch.column("text"), batch.column("lang").to_numpy())
            counted = (possible for _, _, possible in _border(found, before, known_to)) if before else None
            for length, phrases, possible in _border(found, known, known_to):
                if before:
                    possible = possible & ~next(counted)
                if length in lengths:
                    gathered.append(phrases[possible])
                    size += len(gathered[-1])
            if size > _GATHERED:
                yield summed(gathered)
                gathered, size = [], 0
        if size:
            yield summed(gathered)

    return count


def _counts(texts: DataFrame, lengths: Iterable[int], least: float, known: PhraseSet, known_to: int = LONGEST, before: PhraseSet | None = None) -> DataFrame:
    """``phrase, count`` of the phrases that occur ``least`` times, out of those that ``known`` lets be frequent and ``before`` did not."""
    found = texts.mapInArrow(_counter(set(lengths), known, known_to, before), "phrase long, count long")
    return stored(found.groupBy("phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= least))


def _named(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """``phrase, lang, words``: the words of the phrases that ``frequent`` holds, and of a few others, where they occur in ``texts``."""
    wanted = PhraseSet(frequent)

    def name(batches: Batches) -> Batches:
        done = np.zeros(0, np.uint64)
        for batch in (part for whole in batches for part in slices(whole, "text", _SLICE)):
            found = Words(batch.column("text"), batch.column("lang").to_numpy())
            texts = found.texts()
            for length, phrases, whole in found.phrases():
                at = np.flatnonzero(whole & wanted.has(phrases))
                own, first = np.unique(phrases[at], return_index=True)
                new = ~np.isin(own, done, assume_unique=True)
                own, at = own[new], at[first[new]]
                done = np.union1d(done, own)
                names = pc.binary_join_element_wise(*(texts.take(pa.array(at + k)) for k in range(length)), " ") if length else pa.array([""] * len(at), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), batch.column("lang_name").take(pa.array(found.text[at])), names], names=["phrase", "lang", "words"])

    found = texts.mapInArrow(name, "phrase long, lang string, words string")
    return stored(found.groupBy("phrase").agg(F.min(F.struct("lang", "words")).alias("named")).select("phrase", "named.*"))


def frequent_phrases(documents: DataFrame, least: int = 100) -> DataFrame:
    """``lang, phrase, length, count``: every phrase of up to five words that occurs at least ``least`` times in its language.

    ``documents`` has ``doc_id, text, lang``. The phrase of no words stands for
    all words of a language. See :func:`collocations` for what counts as a phrase.
    """
    lang = F.coalesce("lang", F.lit("und"))
    drawn = documents.select("text", lang.alias("lang_name"), F.xxhash64(lang).alias("lang"), F.pmod(F.xxhash64("doc_id"), F.lit(16 * SAMPLE_EVERY)).alias("draw"))
    texts, sample = drawn.drop("draw"), drawn.where(F.col("draw") % SAMPLE_EVERY == 0).drop("draw")

    known, proposed, lowered = PhraseSet(), None, max(1.0, least / SAMPLE_EVERY * LOWERED)
    for known_to, lengths in ((0, [0, 1]), (1, [2]), (2, range(3, LONGEST + 1))):
        found = _counts(sample, lengths, lowered, known, known_to)
        known, proposed = known | PhraseSet(found), found if proposed is None else proposed.union(found)

    frequent = _counts(texts, range(LONGEST + 1), least, known)
    missed = frequent.join(proposed, "phrase", "left_anti")
    while not (growing := missed.where(f"phrase & 7 between 1 and {LONGEST - 1}")).isEmpty():
        before, known = known, known | PhraseSet(growing)
        missed = _counts(texts, range(LONGEST + 1), least, known, before=before)
        frequent = frequent.union(missed)

    # most phrases get their words from few documents, so that not every task names them all
    found, unnamed = [], frequent
    for part in (drawn.where("draw = 0").drop("draw"), drawn.where(F.col("draw").isin(SAMPLE_EVERY, 2 * SAMPLE_EVERY)).drop("draw"), sample, texts):
        named = _named(part, unnamed)
        found.append(unnamed.join(named, "phrase"))
        unnamed = stored(unnamed.join(named, "phrase", "left_anti"))
        if unnamed.isEmpty():
            break
    return reduce(DataFrame.union, found).select("lang", F.col("words").alias("phrase"), F.expr("int(phrase & 7)").alias("length"), "count")


def _part(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(documents: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` best collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and split at ``.,;:!?`` and line ends into pieces,
    those at spaces and tabs into words. A phrase is two to five words in a row
    within a piece that occur ``a >= least`` times. Cut in two, its parts occur
    ``l`` and ``r`` times among the ``n`` words of the language. The score says how
    much more often than by chance the parts meet, in thousandths, for the cut
    where they do so least. A phrase that only occurs inside a longer one is left out.

    A null language is ``und``; null and empty texts have no words, and neither
    they nor an empty table give rows. Repeated rows count as often as they
    occur. Equal scores are ordered by ``a``, then by phrase.
    """
    known = stored(frequent_phrases(documents, least))
    counts = known.select("lang", "phrase", F.col("count").cast("decimal(20,0)").alias("count"))
    found = known.where("length > 1").select("lang", "phrase", "length", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))

    inner = found.where("length > 2").select("lang", "a", F.explode(F.array(_part(F.col("words"), F.lit(1), F.col("length") - 1), _part(F.col("words"), F.lit(2), F.col("length") - 1))).alias("phrase"))
    whole = found.join(inner, ["lang", "phrase", "a"], "left_anti")

    cuts = whole.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cuts = cuts.withColumns({"first": _part(F.col("words"), F.lit(1), F.col("cut")), "rest": _part(F.col("words"), F.col("cut") + 1, F.col("length") - F.col("cut"))})
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(count)), ["lang", part])
    cuts = cuts.join(counts.where("phrase = ''").select("lang", F.col("count").alias("n")), "lang")
    score = F.expr("cast(1000 * a as decimal(20,0)) * n div (l * r)")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "n", "best.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return best.withColumn("rank", rank).where(F.col("rank") <= most).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("l").cast("long").alias("l"), F.col("r").cast("long").alias("r"), F.col("n").cast("long").alias("n"), F.col("score").cast("long").alias("score")
    )
