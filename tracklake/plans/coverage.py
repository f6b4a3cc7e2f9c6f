"""Which spans of updates the sync runs fetched, and what no run ever did."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The start of a run's search, as in ``updated >= "2025-01-31 08:00"``.
WINDOW_START = r'updated\s*>=?\s*"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}(?::\d{2})?)"'


def run_windows(search_pages: DataFrame) -> DataFrame:
    """``extract_id, window_start, window_end, complete`` of each run, from landed search pages.

    A run is complete if its good pages are numbered from 0 without a hole up to
    one that ends the search: it says so, names no next page or has no issues.
    Should its pages name several start times, the earliest counts.
    """
    # as the value of a field, since text after a complete JSON value is an error only there
    body = F.from_json(F.concat(F.lit('{"body":'), "body", F.lit("}")), "struct<body: variant>").getField("body")
    start = F.regexp_extract("query", WINDOW_START, 1).try_cast("timestamp_ntz")
    pages = search_pages.select("extract_id", "page_no", "fetched_at", start.alias("start"), F.when(F.col("http_status") == 200, body).alias("page"))
    read = lambda path, kind: F.try_variant_get("page", path, kind)
    last = (
        F.coalesce(read("$.isLast", "boolean"), F.lit(False)) | (F.coalesce(read("$.nextPageToken", "string"), F.lit("")) == "")
        | (F.coalesce(F.size(read("$.issues", "array<variant>")), F.lit(0)) <= 0)
    )
    pages = pages.select("*", F.col("page").isNotNull().alias("good"), last.alias("last")).drop("page")
    numbered = pages.groupBy("extract_id", "page_no").agg(
        F.min("start").alias("start"), F.min(F.when(F.col("good"), F.col("fetched_at"))).alias("fetched_at"),
        F.max("good").alias("good"), F.max(F.col("good") & F.col("last")).alias("last"),
    )
    # the first page that ends the search has as many good pages before it as its number says
    before = F.count_if(F.col("good") & (F.col("page_no") >= 0)).over(Window.partitionBy("extract_id").orderBy("page_no"))
    return numbered.withColumn("whole", F.col("last") & (before == F.col("page_no") + 1)).groupBy("extract_id").agg(
        F.min("start").alias("window_start"), F.min("fetched_at").alias("window_end"), F.coalesce(F.max("whole"), F.lit(False)).alias("complete")
    )


def sync_coverage(search_pages: DataFrame) -> DataFrame:
    """Per run its span of updates, the gap to the runs that ended before, and how much of that no complete run covers.

    All spans are laid on one time line. It has two narrow rows a run, so one
    task sorts it, whatever the size of the pages.
    """
    runs = run_windows(search_pages)
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    complete = runs.where("complete").select("extract_id", micros("window_start").alias("start"), micros("window_end").alias("end"))
    covers = F.when(F.col("start") < F.col("end"), 1).otherwise(0)
    edges = complete.select("start", covers.alias("opened"), F.lit(False).alias("is_end")).union(complete.select("end", -covers, F.lit(True)))
    line = edges.toDF("at", "opened", "is_end").where("at is not null").groupBy("at").agg(F.sum("opened").alias("opened"), F.max("is_end").alias("is_end"))
    by_time = Window.orderBy("at")
    before = by_time.rowsBetween(Window.unboundedPreceding, -1)
    last_end = F.max(F.when(F.col("is_end"), F.col("at"))).over(before)
    uncovered = F.when(F.sum("opened").over(by_time) == 0, F.lead("at").over(by_time) - F.col("at"))
    line = line.select("at", last_end.alias("last_end"), uncovered.alias("uncovered"))
    line = line.select("at", "last_end", F.coalesce(F.sum("uncovered").over(before), F.lit(0)).alias("uncovered_before"))

    gaps = complete.join(line.select(F.col("at").alias("end"), "last_end"), "end").where("last_end < start")
    for edge in ("start", "last_end"):
        gaps = gaps.join(line.select(F.col("at").alias(edge), F.col("uncovered_before").alias(f"until_{edge}")), edge)
    gaps = gaps.select("extract_id", F.expr("start - last_end").alias("gap"), F.expr("until_start - until_last_end").alias("missing"))
    known = F.col("complete") & F.col("window_start").isNotNull()
    return runs.join(gaps, "extract_id", "left").select(
        "extract_id", "window_start", "window_end", "complete",
        *(F.when(known, F.coalesce(x, F.lit(0)) / F.lit(1_000_000.0)).alias(f"{x}_seconds") for x in ("gap", "missing")),
    )
