"""Deletes repeated runs of lines, found with a suffix array over line ids.

Every text is a sequence of line ids (lines without words are left out). The
suffixes of all sequences are ranked by distributed prefix doubling: the rank by
the first 2n lines is the rank of a pair, that of the first n lines here and
that of the n lines that follow. Only pairs that occur again are ranked, so each
round handles the repeated runs alone, and a distributed sort hands out the
ranks. Suffixes of equal rank are an interval of the suffix array whose longest
common prefix is at least that long.

Only passages are deleted: runs of ``MIN_WORDS`` words, so that headings, dialogue
and other lines that many texts share stay. A line goes if a run with so many
words that holds it has occurred before, by order of ``doc_id`` and line. For that
each line names the shortest passage that begins and the shortest that ends with
it; the passages that a maximal repeated run consists of cover it exactly. Prefixes
are doubled until none occurs twice or no shortest passage has more lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.mixing import word_count
from tracklake.llm.tables import stored

#: Words of the shortest run that is deleted: about a paragraph. Texts share shorter runs by chance or
#: custom, and more of them the more texts there are. A run of so many words has so many lines at most.
MIN_WORDS = 50
#: Lines that are looked at first for the shortest passage from a line.
_FEW = 4

_LAST = (1 << 63) - 1


def _line_ids(documents: DataFrame) -> DataFrame:
    """One row for each line with words: its text's ``doc, version``, its places, its id, and the lines of the shortest runs from and up to it."""
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"), F.xxhash64("text").alias("version"),
        F.transform(F.split("text", "\n", -1), lambda x, k: F.struct(k.alias("line"), F.xxhash64(x).alias("id"), word_count(x).alias("words"))).alias("lines"),
    ).withColumn("lines", F.filter("lines", lambda x: x["words"] > 0))

    def shortest(run_of: Column) -> Column:
        """Lines of the first part of a run that has enough words; null if it has too few."""
        words = F.aggregate(
            run_of, F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("lines")),
            lambda done, x: F.when(done["words"] >= MIN_WORDS, done).otherwise(F.struct((done["words"] + x["words"]).alias("words"), (done["lines"] + 1).alias("lines"))),
        )
        return F.when(words["words"] >= MIN_WORDS, words["lines"])

    def near(run_of: Callable[[int], Column]) -> Column:
        return F.coalesce(shortest(run_of(_FEW)), shortest(run_of(MIN_WORDS)))

    def described(x: Column, k: Column) -> Column:
        long_enough = x["words"] >= MIN_WORDS
        ahead = near(lambda most: F.slice("lines", k + 1, F.lit(most)))
        back = near(lambda most: F.reverse(F.slice("lines", F.greatest(k - most + 2, F.lit(1)), F.least(k + 1, F.lit(most)))))
        return F.struct(
            k.alias("place"), x["line"].alias("line"), x["id"].alias("id"), x["words"].alias("words"),
            F.when(long_enough, 1).otherwise(ahead).alias("ahead"), F.when(long_enough, 1).otherwise(back).alias("back"),
        )

    # the outer form, because Spark would describe all lines twice more to filter the rows of the inner one beforehand
    return texts.select("doc", "version", F.inline_outer(F.transform("lines", described))).where("place is not null")


def _ranked(rows: DataFrame, *keys: str) -> DataFrame:
    """The keys that occur more than once, with a ``new_rank`` in their order."""
    again = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys)
    return stored(again.orderBy(*keys).withColumn("new_rank", F.monotonically_increasing_id()))


def _later_copies(runs: DataFrame, *interval: str) -> DataFrame:
    """The runs that are not the first of their interval."""
    at = F.col("doc").cast("decimal(20,0)") * (1 << 31) + F.col("place")
    runs = runs.withColumn("at", at.cast("decimal(38,0)"))
    first = runs.groupBy(*interval).agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last").drop("last")
    return runs.join(first, list(interval)).where(F.col("at") > F.col("first"))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc, version, line, words, cut``: lines that have occurred before, and whether they are part of a passage that has.

    A text is named by its id and hash, a line by its number from 0.
    """
    lines = stored(_line_ids(documents))
    suffixes = stored(lines.join(_ranked(lines, "id"), "id").withColumnRenamed("new_rank", "rank").drop("id"))
    seen = stored(_later_copies(suffixes, "rank").select("doc", "version", "line", "words", F.expr("ahead <=> 1").alias("cut")))

    text = ["doc", "version"]
    places = suffixes.select(*text, "place", "line", "words")
    runs = stored(suffixes.where("ahead > 1").select(*text, "place", F.col("ahead").alias("lines")).union(
        suffixes.where("back > 1").select(*text, F.col("place") - F.col("back") + 1, "back")
    ).distinct())
    state, length = suffixes.select(*text, "place", "rank"), 1
    while length * 2 <= MIN_WORDS and not state.isEmpty():
        pairs = state.join(state.select(*text, (F.col("place") - length).alias("place"), F.col("rank").alias("next")), [*text, "place"])
        state = stored(pairs.join(_ranked(pairs, "rank", "next"), ["rank", "next"]).select(*text, "place", F.col("new_rank").alias("rank")))
        length *= 2
        # a run of up to twice the length is named by the prefixes at its start and at its end, which overlap
        end = state.select(*text, (F.col("place") + length).alias("end"), F.col("rank").alias("last_rank"))
        named = runs.where(F.col("lines").between(length, length * 2 - 1)).join(state, [*text, "place"]).withColumn("end", F.col("place") + F.col("lines")).join(end, [*text, "end"])
        later = _later_copies(named, "lines", "rank", "last_rank").select(*text, F.explode(F.sequence("place", F.col("end") - 1)).alias("place"))
        # written in each round: left for the end, the joins of all rounds would hold their tables in memory at once
        seen = seen.union(stored(later.join(places, [*text, "place"]).select(*text, "line", "words", F.lit(True).alias("cut")).distinct()))
    return seen.groupBy(*text, "line", "words").agg(F.max("cut").alias("cut"))


_ADDED = ("lines_cut", "words_cut", "words_seen")


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with later copies of repeated passages cut from ``text``.

    Adds ``lines_cut`` and ``words_cut``, how much that was, and ``words_seen``, the
    words of all lines that have occurred before, cut or not.

    Null and empty texts stay as they are, and so do lines without words. Rows
    with equal ``doc_id`` and text stay equal: neither is the later one. A text of
    which nothing is left is empty, and an empty table stays empty. Other columns
    are kept as they are, but for those of the names added.
    """
    cut = F.col("cut")
    found = repeated_lines(documents).groupBy(F.col("doc").alias("_doc"), F.col("version").alias("_version")).agg(
        F.collect_list(F.when(cut, F.col("line"))).alias("_cut"),  # at most the lines of one text
        F.sum(F.when(cut, F.col("words"))).alias("_words_cut"), F.sum("words").alias("_words_seen"),
    )
    keyed = documents.drop(*_ADDED).withColumns({"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)), "_version": F.xxhash64("text")})
    lines = F.split("text", "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_cut")
    text = F.when(F.size("_cut") > 0, F.array_join(F.transform(left, lambda k: F.get(lines, k)), "\n")).otherwise(F.col("text"))
    return keyed.join(found, ["_doc", "_version"], "left").select(
        *(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in documents.columns if c not in _ADDED),
        F.coalesce(F.size("_cut"), F.lit(0)).alias("lines_cut"), F.coalesce("_words_cut", F.lit(0)).alias("words_cut"), F.coalesce("_words_seen", F.lit(0)).alias("words_seen"),
    )
