"""Every field that landed responses hold, to notice when the tracker's API changes."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
FIELDS = "source string, path string, kind string, occurrences bigint, extract_id bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def value_kinds(body: str) -> Counter:
    """How often each ``(path, kind)`` occurs in a JSON text; nothing if it can't be parsed."""
    try:
        # pairs instead of a dict, so that members with one name all count
        found = [("", json.loads(body, parse_constant=_no_number, object_pairs_hook=lambda pairs: dict(enumerate(pairs))))]
    except ValueError:
        return Counter()
    counts = Counter()
    while found:
        path, value = found.pop()
        counts[path, KINDS.get(type(value), "number")] += 1
        if isinstance(value, dict):
            found += [(f"{path}.{name}", member) for name, member in value.values()]
        elif isinstance(value, list):
            found += [(f"{path}[]", element) for element in value]
    return counts


def _fields_of_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sources, runs, times = (batch.column(k) for k in range(3))
        for k in range(batch.num_rows):  # a page at a time, as pages can be large
            counts = value_kinds(batch.column(3)[k].as_py())
            n = len(counts)
            same = lambda column: pa.array([column[k].as_py()] * n, column.type)
            yield pa.RecordBatch.from_arrays([
                same(sources), pa.array([p.encode("utf-8", "replace").decode() for p, _ in counts], pa.string()), pa.array([x for _, x in counts], pa.string()),
                pa.array(counts.values(), pa.int64()), same(runs), same(times), same(times),
            ], names=["source", "path", "kind", "occurrences", "extract_id", "first_seen", "last_seen"])


def payload_schema_drift(search_pages: DataFrame, child_pages: DataFrame, catalog_pages: DataFrame) -> DataFrame:
    """One row per source, path and kind of value in good pages, with how often and when it was seen.

    A page that landed several times counts once. Bodies are parsed where they
    are read; only the counts are shuffled, summed per run beforehand.
    """
    def good(pages: DataFrame) -> DataFrame:
        source = F.col("resource") if "resource" in pages.columns else F.lit("issues")
        once = pages.where("http_status = 200 and body is not null").dropDuplicates([c for c in pages.columns if c != "landed_at"])
        return once.select(source.alias("source"), "extract_id", "fetched_at", "body")

    pages = reduce(DataFrame.union, map(good, (search_pages, child_pages, catalog_pages)))
    fields = pages.mapInArrow(_fields_of_pages, FIELDS)
    key, seen = ["source", "path", "kind"], (F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    per_run = fields.groupBy(*key, "extract_id").agg(F.sum("occurrences").alias("occurrences"), *seen)
    return per_run.groupBy(*key).agg(F.sum("occurrences").alias("occurrences"), F.count("extract_id").alias("runs"), *seen)
