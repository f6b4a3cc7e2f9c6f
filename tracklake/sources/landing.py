"""Landed API responses: declared schemas, parsing and the usable/unusable split.

Each landed row holds one REST response in ``body``.  A row is usable when
the request succeeded (HTTP 200) and the body parses as JSON with its record
array present.  Record arrays are parsed into ``array<variant>`` so that every
later step reads typed paths out of a binary value instead of re-parsing text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schemas of the landed tables; nothing is inferred on read.
LANDED_SCHEMAS = {
    "search_pages": (
        "extract_id BIGINT, page_no INT, fetched_at TIMESTAMP_NTZ, landed_at TIMESTAMP_NTZ, "
        "http_status INT, body STRING, query STRING"
    ),
    "issue_child_pages": (
        "extract_id BIGINT, resource STRING, issue_key STRING, page_no INT, fetched_at TIMESTAMP_NTZ, "
        "landed_at TIMESTAMP_NTZ, http_status INT, body STRING"
    ),
    "catalog_pages": (
        "extract_id BIGINT, resource STRING, page_no INT, fetched_at TIMESTAMP_NTZ, "
        "landed_at TIMESTAMP_NTZ, http_status INT, body STRING"
    ),
    "sync_runs": (
        "log_id BIGINT, pipeline_name STRING, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, "
        "status STRING, rows_processed INT, error_message STRING"
    ),
    "report_type_map": "report_type STRING, category STRING",
}

# Where each resource keeps its records: a key of the top-level object, or the
# top-level array itself (None).
RECORD_KEYS = {
    "issues": "issues",
    "changelog": "values",
    "comments": "comments",
    "worklogs": "worklogs",
    "remote_links": None,
    "projects": "values",
    "statuses": None,
    "fields": None,
}

# Columns that identify one page of one run.
PAGE_ID = ["table_name", "extract_id", "resource", "issue_key", "page_no"]


# The layout that pages of all three tables share once their bodies are parsed.
PARSED_SCHEMA = (
    "table_name STRING, extract_id BIGINT, resource STRING, issue_key STRING, page_no INT, "
    "fetched_at TIMESTAMP_NTZ, landed_at TIMESTAMP_NTZ, http_status INT, records ARRAY<VARIANT>, reason STRING"
)


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def _records(resource: Column, body: Column) -> Column:
    """The record array of a response body, NULL when unparsable or absent.

    The body is parsed as the value of a field, because text after a complete
    JSON value is an error only there.
    """
    expr, wrapped = None, F.concat(F.lit('{"body":'), body, F.lit("}"))
    for res, key in RECORD_KEYS.items():
        if key is None:
            parsed = F.from_json(wrapped, "struct<body: array<variant>>").getField("body")
        else:
            parsed = F.from_json(wrapped, f"struct<body: struct<`{key}`: array<variant>>>").getField("body").getField(key)
        expr = F.when(resource == F.lit(res), parsed) if expr is None else expr.when(resource == F.lit(res), parsed)
    return expr


def as_pages(df: DataFrame, table_name: str) -> DataFrame:
    """Bring a landed page table to the common page layout.

    Search pages get resource ``issues`` and catalogue/search pages a NULL
    issue_key, so all three tables share one page identity.
    """
    cols = df.columns
    return df.select(
        F.lit(table_name).alias("table_name"),
        "extract_id",
        (F.col("resource") if "resource" in cols else F.lit("issues")).alias("resource"),
        (F.col("issue_key") if "issue_key" in cols else F.lit(None).cast("string")).alias("issue_key"),
        "page_no",
        "fetched_at",
        "landed_at",
        "http_status",
        "body",
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``records`` (array<variant>) and ``reason`` (NULL when the row is usable).

    The parse is produced by a one-row ``inline`` generator: filters on the
    parsed column cannot be pushed below a generator, so each body is parsed
    exactly once instead of once for the usability filter and again for the
    records.  Pages that are parsed already stay as they are.
    """
    if "records" in pages.columns:
        return pages
    records = F.when(F.col("http_status") == 200, _records(F.col("resource"), F.col("body")))
    parsed = pages.select("*", F.inline(F.array(F.struct(records.alias("records")))))
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("http_error"))
        .when(F.col("records").isNull(), F.lit("unparsable"))
    )
    return parsed.withColumn("reason", reason)


def usable_pages(pages: DataFrame, distinct: bool = False) -> DataFrame:
    """Usable pages with their parsed records; raw bodies are dropped.

    With ``distinct=True`` a page landed several times is kept once (the
    earliest usable landing).  Steps that aggregate records by key anyway leave
    it off and let their own aggregation absorb the repeats.
    """
    good = parse_pages(pages).filter(F.col("reason").isNull()).drop("body", "reason")
    if not distinct:
        return good
    rest = [c for c in good.columns if c not in PAGE_ID]
    winner = F.min_by(F.struct(*rest), F.struct("fetched_at", "landed_at"))
    return good.groupBy(*PAGE_ID).agg(winner.alias("w")).select(*PAGE_ID, "w.*")


class Landing:
    """The landed tables under one folder, read with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.root, name)

    def search_pages(self) -> DataFrame:
        return as_pages(self.table("search_pages"), "search_pages")

    def child_pages(self) -> DataFrame:
        return as_pages(self.table("issue_child_pages"), "issue_child_pages")

    def catalog_pages(self) -> DataFrame:
        return as_pages(self.table("catalog_pages"), "catalog_pages")

    def all_pages(self) -> DataFrame:
        return self.search_pages().unionByName(self.child_pages()).unionByName(self.catalog_pages())
