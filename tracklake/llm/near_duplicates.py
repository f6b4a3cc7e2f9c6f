"""Near-duplicate documents: MinHash bands propose pairs, odd sketches weed them, full shingle sets decide.

Every text becomes its set of distinct shingles (runs of five words). One
pass over the texts reduces each set to 128 MinHash samples. The samples are
used twice: 32 bands of four samples each put similar documents into common
buckets (at a similarity of 0.75 all bands miss a pair with a probability of
5 in a million), and all of them are folded into an odd sketch, a bitmap of
512 parities. The number of bits in which two sketches differ estimates how
many samples differ, which drops most chance pairs before any set is moved.
A pair that is left counts only if the full sets confirm it.

Large groups stay cheap. Documents with equal sets are one node from the
start. Each bucket then has a hub, the member that shares the most buckets with
others, which in a group of edited copies is the text they were made from. Every
member is compared with its hubs alone, which joins nearly all of a group.
Members that are still in different groups after that, although they share a
hub, can only be similar if they also share one of their rarest shingles. Texts
from one template, which share the frequent ones alone, are never paired. So no
link that could join two groups is lost, and no group is expanded into all its
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm.tables import stored
from tracklake.llm.wordhash import constants, mix, slices, utf8, word_bounds, words
from tracklake.operators.graph import connected_components

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
BANDS = 32
BAND_SAMPLES = 4
SKETCH_BITS = 512
#: Sketches of a pair at the least similarity differ in 57 bits on average, with a standard deviation below 10.
MAX_SKETCH_DISTANCE = 110

_SAMPLES = BANDS * BAND_SAMPLES
_PLACES = constants(SHINGLE_WORDS, 1)
_FACTORS, _SHIFTS = (constants(_SAMPLES, 2) >> np.uint64(31)).astype(np.uint32) | np.uint32(1), (constants(_SAMPLES, 3) >> np.uint64(32)).astype(np.uint32)
_BAND_PLACES, _BAND_SEEDS, _SAMPLE_SEEDS = constants(BAND_SAMPLES, 4), constants(BANDS, 5), constants(_SAMPLES, 6)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles; a text of fewer words has its whole sequence as one."""
    data, at = utf8(texts)
    hashes, firsts, _ = words(data, at)
    bounds = word_bounds(firsts, at)
    for begin, end in zip(bounds[:-1], bounds[1:]):
        own = hashes[begin:end]
        n = len(own) - SHINGLE_WORDS + 1
        if n >= 1:
            total = own[:n] * _PLACES[0]
            for k in range(1, SHINGLE_WORDS):
                total += own[k : n + k] * _PLACES[k]
            yield np.unique(mix(total))
        else:
            yield mix((own * _PLACES[: len(own)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(own)))[: len(own)]


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the sample hashes."""
    short, out = (shingles >> np.uint64(32)).astype(np.uint32), np.full(_SAMPLES, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(short), 4096):
        np.minimum(out, (_FACTORS[:, None] * short[k : k + 4096] + _SHIFTS[:, None]).min(axis=1), out=out)
    return out


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of the samples as eight 64-bit integers."""
    bits = mix(samples.astype(np.uint64) + _SAMPLE_SEEDS) % np.uint64(SKETCH_BITS)
    return np.packbits((np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)).view(np.int64)


def band_keys(samples: np.ndarray) -> np.ndarray:
    return mix((samples.astype(np.uint64).reshape(BANDS, BAND_SAMPLES) * _BAND_PLACES).sum(axis=1, dtype=np.uint64) + _BAND_SEEDS).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "text")):
        sizes, digests, bands, sketches = [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            digests.append((int(shingles.sum(dtype=np.uint64).view(np.int64)), int(mix(shingles).sum(dtype=np.uint64).view(np.int64))))
            if len(shingles):
                samples = minhash(shingles)
                bands.append(band_keys(samples))
                sketches.append(odd_sketch(samples))
            else:
                bands.append(None)
                sketches.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([x for x, _ in digests], pa.int64()), pa.array([x for _, x in digests], pa.int64()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for part in slices(whole, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([x.view(np.int64) for x in shingle_sets(part.column("text"))], pa.list_(pa.int64()))], names=["id", "shingles"]
            )


def sketch_distance(a: Column, b: Column) -> Column:
    """Number of bits in which two odd sketches differ."""
    return sum((F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(SKETCH_BITS // 64)), F.lit(0))


def similar_sets(a: Column, b: Column) -> Column:
    """Whether two arrays of distinct shingles are similar enough."""
    common = F.size(F.array_intersect(a, b))
    return common * 100 >= (F.size(a) + F.size(b) - common) * MIN_SIMILARITY_PERCENT


def may_be_similar(a: str, b: str) -> Column:
    """Whether the sizes and odd sketches of two nodes allow enough similarity."""
    low, high = F.least(f"{a}.size", f"{b}.size"), F.greatest(f"{a}.size", f"{b}.size")
    return (low * 100 >= high * MIN_SIMILARITY_PERCENT) & (sketch_distance(F.col(f"{a}.sketch"), F.col(f"{b}.sketch")) <= MAX_SKETCH_DISTANCE)


def with_common_rare_shingle(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b``: the pairs of ``members`` (``id, component, size, sketch``) from different components that may be similar.

    The shingles of each set are put in order, the rarest among all members first. Sets
    of s and t shingles need ``need`` = P / (100 + P) * (s + t) common ones for a
    similarity of P percent, so the first common one has at least ``need`` - 1 behind
    it in either set. Pairs without such a shingle are left out; no similar pair is.
    """
    # rows that share an id may have different texts, so a set is named by its hash, ``version``, too
    components = members.select("id", "component").distinct()
    shingles = sets.join(components, "id").select("id", "version", "component", F.explode("shingles").alias("shingle"))
    spread = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), (F.min("component") != F.max("component")).alias("links"))
    order = shingles.join(spread, "shingle").groupBy("id", "version").agg(F.sort_array(F.collect_set(F.struct("n", "shingle", "links"))).alias("order"))  # one text's shingles
    size = F.size("order").cast("long")
    most = F.floor(size * (100 - MIN_SIMILARITY_PERCENT) / 100).cast("int") + 1
    rare = order.select("id", size.alias("size"), F.posexplode(F.slice("order", F.lit(1), most)).alias("place", "at")).where("at.links")
    rare = stored(rare.select("id", "size", "at.shingle", (F.col("size") - F.col("place")).alias("left")).join(members, ["id", "size"]))
    need = (F.col("x.size") + F.col("y.size")) * MIN_SIMILARITY_PERCENT
    enough = F.least("x.left", "y.left") * (100 + MIN_SIMILARITY_PERCENT) >= need
    return rare.alias("x").join(
        rare.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") < F.col("y.id")) & (F.col("x.component") != F.col("y.component")) & enough & may_be_similar("x", "y")
    ).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that links lead to; ``kept``
    marks the one document of each group to keep. A text without words, or
    null, is linked with nothing. Rows that share a ``doc_id`` count as one
    document: what any of them links to, all do. A row without ``doc_id`` is
    its own group: it has no ``component_id`` and is kept. Other columns are
    ignored; an empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    signed = stored(texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"))
    linkable = signed.where("n_shingles > 0 and doc_id is not null")

    # documents with equal sets: one node, named by their smallest id
    classes = linkable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id"))
    versions = linkable.groupBy("doc_id").agg(F.min("set_a").alias("low"), F.max("set_a").alias("high")).where("low <> high").select("doc_id")
    same_id = linkable.select("set_a", "set_b", "doc_id").join(versions, "doc_id").join(classes, ["set_a", "set_b"]).where("doc_id <> id").select(F.col("id").alias("a"), F.col("doc_id").alias("b"))
    node = ["set_a", "set_b", "id"]
    nodes = stored(linkable.withColumnRenamed("doc_id", "id").join(classes, node).dropDuplicates(node).select("id", F.col("n_shingles").alias("size"), "bands", "sketch"))
    in_bands = nodes.select("id", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count(F.lit(1)).alias("n")).where("low <> high").select("band", "n")
    company = F.sum("n").over(Window.partitionBy("id"))  # over the few buckets of one node
    members = stored(in_bands.join(shared, "band").select("id", "band", company.alias("company")))

    # the hub of a bucket: of the members with the most company over all their buckets, the first
    hubs = members.groupBy("band").agg(F.min(F.struct(-F.col("company"), "id"))["id"].alias("hub"))
    spokes = members.join(hubs, "band").where("id <> hub").select("hub", "id").distinct()

    known = nodes.drop("bands")
    x, y = known.alias("x"), known.alias("y")
    spokes = stored(
        spokes.alias("s").join(x, F.col("s.id") == F.col("x.id")).join(y, F.col("s.hub") == F.col("y.id")).select("s.hub", "s.id", "x.size", "x.sketch", may_be_similar("x", "y").alias("close"))
    )
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = stored(texts.join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "id long, shingles array<long>").withColumn("version", F.xxhash64("shingles")))
    pairs = spokes.where("close").select("hub", "id").join(sets, "id").withColumnRenamed("shingles", "own").join(sets.withColumnRenamed("id", "hub"), "hub")
    to_hubs = stored(pairs.where(similar_sets(F.col("own"), F.col("shingles"))).select(F.col("hub").alias("a"), F.col("id").alias("b")))

    # members that share a hub, but no group yet
    grouped = connected_components(to_hubs, "a", "b").withColumnRenamed("node", "id")
    placed = stored(spokes.drop("close").join(grouped, "id", "left").withColumn("component", F.coalesce("component", "id")))
    split = placed.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("hub")
    apart = stored(placed.join(split, "hub").select("id", "component", "size", "sketch").distinct())
    across = with_common_rare_shingle(apart, sets).join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("own")), "a").join(sets.withColumnRenamed("id", "b"), "b")
    across = stored(across.where(similar_sets(F.col("own"), F.col("shingles"))).select("a", "b"))

    groups = connected_components(grouped.select("id", "component").union(across).union(same_id), "id", "component")
    classes = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
