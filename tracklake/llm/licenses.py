"""Finds license notices in texts: MinHash bands over overlapping windows retrieve templates, exact shingle sets decide.

Templates and texts become sequences of hashed shingles (runs of five words,
without regard to case and punctuation). A window is a run of shingles; its
bands are the smallest shingle hash under four different orders, one each. A
template is filed under the bands of all its windows of one size, each with the
place of its shingle, and that size is chosen so that a full copy of the template
always holds an aligned window of the text. An exact copy thus meets its template with certainty; a window that
shares three quarters of its shingles misses all four bands in 0.4% of cases.

Every place that the bands propose is then checked: a notice counts as found
if the text holds enough of its distinct shingles there. Licenses quote each
other and differ in a few words, so of notices that overlap in a text only the
one that explains it best is reported.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.llm.license_templates import notices

SHINGLE_WORDS = 5
WORD = r"[a-z0-9\x{80}-\x{10FFFF}]++(?:\.[0-9]++)*+"
MIN_CONTAINMENT = 0.75
#: Window sizes in shingles; text windows of a size begin at every half of it.
WINDOWS = (1, 4, 16, 64, 256, 1024)
#: Each order is the numeric order after flipping these bits.
ORDERS = (0, 0x5555555555555555, 0x3C3C3C3C3C3C3C3C, 0x69B4E1872D5A0FC3)


def _hashed_shingles(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with ``shingles``: the hashes of all runs of five words, in order.

    A word is a run of ASCII letters, digits and characters beyond ASCII; dots between digits belong to it.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), 0)
    hashed = rows.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    starts = F.slice("_words", 1, F.greatest(F.size("_words") - SHINGLE_WORDS + 1, F.lit(0)))
    return hashed.withColumn("shingles", F.transform(starts, lambda w, k: F.xxhash64(w, *(F.get("_words", k + j) for j in range(1, SHINGLE_WORDS))))).drop("_words")


def _minima(of: str, parts: int, apart: int, step: int, flip: int) -> Column:
    """The least of ``parts`` entries that lie ``apart`` in an array, from every ``step``-th place; ``flip`` sets the order."""
    last = F.size(of) - (parts - 1) * apart - 1
    places = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda k: F.least(*(F.get(of, k + j * apart).bitwiseXOR(F.lit(flip)) for j in range(parts))))


def _template_shingles(spark: SparkSession, texts: list[str | None]) -> list[np.ndarray]:
    """The hashes that ``_hashed_shingles`` gives each text. A row for each shingle is quicker for a few long texts."""
    words = [re.findall(WORD.replace(r"\x{80}-\x{10FFFF}", "\x80-\U0010ffff"), (text or "").lower()) for text in texts]
    runs = [(k, at, *own[at : at + SHINGLE_WORDS]) for k, own in enumerate(words) for at in range(len(own) - SHINGLE_WORDS + 1)]
    names = [f"w{j}" for j in range(SHINGLE_WORDS)]
    rows = spark.createDataFrame(runs, "k int, at int, " + ", ".join(f"{x} string" for x in names)).select("k", "at", F.xxhash64(*(F.xxhash64(x) for x in names)).alias("h"))
    found: list[list[int]] = [[] for _ in texts]
    for k, _, shingle in sorted(map(tuple, rows.collect())):
        found[k].append(shingle)
    return [np.array(x, np.int64) for x in found]


def _template_windows(shingles: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
    """``order, band, place``: the bands of all windows of a template, and where in it the band's shingle is."""
    if size == 1:  # as few may be missing, some of the last, which hold the name, are always there
        wanted = len(np.unique(shingles))
        begin = int(np.ceil(wanted * MIN_CONTAINMENT)) - 1 if wanted == len(shingles) else 0
        yield from ((0, int(shingles[k]), k) for k in range(begin, len(shingles)))
        return
    for order, flip in enumerate(ORDERS):
        flipped = shingles ^ np.int64(flip)
        bands = np.unique(np.lib.stride_tricks.sliding_window_view(flipped, size).min(axis=1))
        yield from ((order, int(flipped[k]), int(k)) for k in np.flatnonzero(np.isin(flipped, bands)))


def _best_of_each_place(found: DataFrame) -> DataFrame:
    """Without the notices that overlap a better one: one of which the text has more shingles, less three for each that it lacks."""
    text = ["doc_id", "version"]
    line = Window.partitionBy(*text).orderBy("first_word", "number")
    reached = F.max("end").over(line.rowsBetween(Window.unboundedPreceding, -1))
    begins = found.withColumn("end", F.col("first_word") + F.col("length")).withColumn("begins", F.when(F.col("first_word") < reached, 0).otherwise(1))
    worth = F.col("n_wanted") * (F.col("contained") * 4 - 3)
    one = F.struct((-worth).alias("rank"), (-F.col("contained")).alias("lacks"), (-F.col("length")).alias("short"), "number", "first_word", "end", "contained")
    heaps = begins.withColumn("heap", F.sum("begins").over(line)).groupBy(*text, "heap").agg(F.sort_array(F.collect_list(one)).alias("notices"))  # of one place in one text
    overlaps = lambda kept, x: F.exists(kept, lambda y: (y["first_word"] < x["end"]) & (x["first_word"] < y["end"]))
    kept = F.aggregate("notices", F.slice("notices", 1, 1), lambda done, x: F.when(overlaps(done, x), done).otherwise(F.concat(done, F.array(x))))
    return heaps.select("doc_id", F.inline(kept)).select("doc_id", "number", "first_word", "contained")


def license_notices(documents: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """``doc_id, license, notice, first_word, contained``: one row for each notice found in a text.

    ``templates`` has ``license, notice``; a list of licenses is small, and its
    windows travel to every task. ``first_word`` counts words from 0, and
    ``contained`` is the share of the notice's distinct shingles that the text
    has there. Where notices overlap, the best one is reported. Templates of
    fewer than five words are never found. Null, empty and short texts have no
    rows; rows that repeat a text under one ``doc_id`` are reported once. Other
    columns are ignored.
    """
    spark = documents.sparkSession
    listed = notices() if templates is None else [tuple(x) for x in templates.select("license", "notice").distinct().collect()]
    known, windows, filed, longest = [], [], defaultdict(set), defaultdict(int)
    for number, ((license, notice), shingles) in enumerate(zip(listed, _template_shingles(spark, [x for _, x in listed]))):
        if length := len(shingles):
            size = max(s for s in WINDOWS if s == 1 or length >= s + s // 2 - 1)
            known.append((number, license, notice, length, np.unique(shingles).tolist()))
            longest[size] = max(longest[size], length)
            for order, band, place in _template_windows(shingles, size):
                windows.append((size, order, band, number, place))
                filed[size, order].add(band)
    known = spark.createDataFrame(known, "number int, license string, notice string, length int, wanted array<bigint>")
    windows = spark.createDataFrame(windows, "size int, order int, band bigint, number int, place int")

    texts = _hashed_shingles(documents.select("doc_id", "text"), "text").withColumn("version", F.xxhash64("text")).drop("text").withColumn("bands_1_0", F.col("shingles"))
    for order, flip in enumerate(ORDERS):
        texts = texts.withColumn(f"bands_4_{order}", _minima("shingles", 4, 1, 2, flip))
        for shorter, longer in zip(WINDOWS[1:], WINDOWS[2:]):  # made of four windows of the size before
            if longer <= max(longest, default=1):
                texts = texts.withColumn(f"bands_{longer}_{order}", _minima(f"bands_{shorter}_{order}", 4, 2, 4, 0))

    for (size, order), bands in filed.items():  # columns of their own, because Spark compiles those, but not what a generator holds
        texts = texts.withColumn(f"common_{size}_{order}", F.array_intersect(f"bands_{size}_{order}", F.lit(np.array(sorted(bands), np.int64))))

    def hits(size: int, order: int) -> Column:
        """The windows with a band that some template has, the place of the band's shingle, and the shingles around it."""
        bands, common, reach = F.col(f"bands_{size}_{order}"), F.col(f"common_{size}_{order}"), longest[size]
        found = F.filter(F.transform(bands, lambda band, k: F.struct(band.alias("band"), (k * max(1, size // 2)).alias("at"))), lambda x: F.array_contains(common, x["band"]))
        shingle = lambda x: x["band"].bitwiseXOR(F.lit(ORDERS[order]))
        spot = lambda x: x["at"] if size == 1 else x["at"] + F.array_position(F.slice("shingles", x["at"] + 1, F.lit(size)), shingle(x)).cast("int") - 1
        placed = F.array_distinct(F.transform(found, lambda x: F.struct(x["band"].alias("band"), spot(x).alias("at"))))
        around = lambda x: F.slice("shingles", F.greatest(x["at"] - reach, F.lit(0)) + 1, F.lit(2 * reach))
        described = F.transform(placed, lambda x: F.struct(F.lit(size).alias("size"), F.lit(order).alias("order"), x["band"].alias("band"), x["at"].alias("at"), F.lit(reach).alias("reach"), around(x).alias("around")))
        return F.when(F.size(common) > 0, described)

    empty = F.array().cast("array<struct<size:int,order:int,band:bigint,at:int,reach:int,around:array<bigint>>>")
    # the outer form, because Spark would work out all hits twice more to filter the rows of the inner one beforehand
    proposed = texts.select("doc_id", "version", F.inline_outer(F.concat(empty, *(F.coalesce(hits(*key), empty) for key in sorted(filed))))).where("band is not null")
    first = F.greatest(F.col("at") - F.col("place"), F.lit(0))
    there = F.slice("around", first - F.greatest(F.col("at") - F.col("reach"), F.lit(0)) + 1, F.col("length"))
    checked = proposed.join(F.broadcast(windows), ["size", "order", "band"]).join(F.broadcast(known.select("number", "length", "wanted")), "number").select(
        "doc_id", "version", "number", "length", F.size("wanted").alias("n_wanted"), first.alias("first_word"), (F.size(F.array_intersect(there, "wanted")) / F.size("wanted")).alias("contained")
    ).where(F.col("contained") >= MIN_CONTAINMENT)

    # several bands and windows propose one place; inserted words shift it a little
    notice = ["doc_id", "version", "number", "length", "n_wanted"]
    places = checked.groupBy(*notice, "first_word").agg(F.max("contained").alias("contained"))
    line = Window.partitionBy("doc_id", "version", "number").orderBy("first_word")
    near = F.col("first_word") - F.lag("first_word").over(line) < F.greatest(F.col("length") / 2, F.lit(2))
    found = places.withColumn("begins", F.when(near, 0).otherwise(1)).withColumn("nth", F.sum("begins").over(line)).groupBy(*notice, "nth")
    best = F.max_by("first_word", F.struct("contained", -F.col("first_word")))
    single = _best_of_each_place(found.agg(best.alias("first_word"), F.max("contained").alias("contained")))
    return single.join(F.broadcast(known.select("number", "license", "notice")), "number").select("doc_id", "license", "notice", "first_word", "contained")
