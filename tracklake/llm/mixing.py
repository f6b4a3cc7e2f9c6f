"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix ``target / source size``
times. The expected copies are summed up along the source's documents, begun at
a random offset, and a document is emitted once for each whole number that the
sum crosses with it. Documents are lined up by size, so that the mix takes long
and short ones in proportion. Where a few long documents make up much of a
source, the offset still matters, so a handful of random ones compete.

The line is a distributed sort: each task counts its own stretch of rows, and
only the counts of the stretches are added up, so a source that holds most rows
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm.tables import stored

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source is taken more often than this.
MOST_COPIES = 3
#: Evenly spaced offsets from which the one is taken that brings a source's words nearest its target.
OFFSETS = 32


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than space and the control characters 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``, one row for each source.

    The sources share all sizes by weight. A target stops at ``MOST_COPIES``
    times its source; what it leaves goes to the others by weight, until none is
    above. Each round is one small aggregation.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = stored(sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.row_number().over(order) - 1) % len(WEIGHTS) + 1).cast("int"))))
    limit = F.col("source_size") * MOST_COPIES
    share = 0.0
    while True:
        full = limit <= F.col("weight") * share
        total, taken, weight = weighted.agg(F.sum("source_size"), F.sum(F.when(full, limit).otherwise(0)), F.sum(F.when(~full, F.col("weight")).otherwise(0))).first()
        if not weight or (total - taken) / weight <= share:
            break
        share = (total - taken) / weight
    return weighted.select("source", "source_size", F.least(limit.cast("double"), F.col("weight") * F.lit(share)).alias("target"))


def mix_copies(documents: DataFrame, seed: int = 0, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``documents``.

    ``copies`` is how often the mix holds the document. The same rows and seed
    always give the same copies. A null text has size 0; a null source is a
    source of its own, the last. A source without words has target 0 and no
    copies. Equal rows may differ in their copies by one. Of the other columns,
    those named in ``carried`` go along; an empty table gives an empty result.
    """
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), *carried))
    # a global sort gives each task one stretch of the line; the id that Spark gives a row holds task and place
    keys = ["source", "size", F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "spread"]
    lined = sized.withColumn("spread", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    lined = stored(lined.select("doc_id", "source", "size", F.spark_partition_id().alias("stretch"), F.monotonically_increasing_id().alias("place"), *carried))

    stretches = stored(lined.groupBy("source", "stretch").agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"), F.sum("size").alias("words")))
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    begins = stretches.withColumn("earlier", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    targets = source_targets(stretches.groupBy("source").agg(F.sum("words").alias("source_size")))
    begins = begins.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("source").alias("s"), F.col("stretch").alias("t"), "first", "earlier", "source_size", "target"
    )

    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rank = F.col("earlier") + F.col("place") - F.col("first")
    ranked = lined.join(begins, F.col("source").eqNullSafe(F.col("s")) & (F.col("stretch") == F.col("t"))).select(
        "doc_id", "source", "size", "source_size", "target", each.alias("each"), rank.alias("rank"), *carried
    )

    def crossed(offset: Column) -> Column:
        return F.floor((F.col("rank") + 1) * F.col("each") + offset) - F.floor(F.col("rank") * F.col("each") + offset)

    drawn = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    offsets = [(drawn + k / OFFSETS) % 1.0 for k in range(OFFSETS)]
    words = ranked.groupBy("source").agg(F.max("target").alias("aim"), *(F.sum(F.col("size") * crossed(x)).alias(f"words_{k}") for k, x in enumerate(offsets)))
    nearest = F.array_min(F.array(*(F.struct(F.abs(F.col(f"words_{k}") - F.col("aim")), x.alias("offset")) for k, x in enumerate(offsets))))["offset"]
    chosen = stored(words.select(F.col("source").alias("s"), nearest.alias("offset")))
    return ranked.join(chosen, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "source", "size", "source_size", "target", crossed(F.col("offset")).alias("copies"), *carried
    )


def mixed(documents: DataFrame, seed: int = 0) -> DataFrame:
    """``documents`` with each row as often as the mix holds it, whether it has a ``doc_id`` or not."""
    numbered = stored(documents.withColumn("_row", F.monotonically_increasing_id()))
    copies = mix_copies(numbered, seed, ("_row",)).where("copies > 0").select("_row", F.col("copies").alias("_copies"))
    return numbered.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*documents.columns)
