"""Unnest usable landed pages into one row per record.

Pagination becomes ``posexplode`` of each page's record array; ``(page_no,
pos)`` keep the order the API returned.  Child pages are stamped with the id
of the issue they were fetched for by an equi-join on ``(extract_id,
issue_key)`` against the same run's search results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.json_values import vstr
from tracklake.functions.times import utc_timestamp


def records(pages: DataFrame, resource: str | None = None) -> DataFrame:
    """One row per record of usable pages: page identity, ``pos`` and ``rec`` (variant)."""
    if resource is not None:
        pages = pages.filter(F.col("resource") == F.lit(resource))
    keep = [c for c in pages.columns if c != "records"]
    return pages.select(*keep, F.posexplode("records").alias("pos", "rec"))


def issue_objects(search_pages: DataFrame) -> DataFrame:
    """Issue objects of usable search pages with their id, key and UTC ``updated``.

    Objects whose id is not a number are left out, as no table can key them.
    """
    recs = records(search_pages, "issues")
    out = recs.select(
        "extract_id",
        "page_no",
        "pos",
        "fetched_at",
        vstr(F.col("rec"), "$.id").try_cast("bigint").alias("issue_id"),
        vstr(F.col("rec"), "$.key").alias("issue_key"),
        utc_timestamp(vstr(F.col("rec"), "$.fields.updated")).alias("updated"),
        F.col("rec").alias("issue"),
    )
    return out.filter(F.col("issue_id").isNotNull())


def run_issue_keys(issues: DataFrame) -> DataFrame:
    """``(extract_id, issue_key) -> issue_id`` for every issue a run selected."""
    return issues.groupBy("extract_id", "issue_key").agg(
        F.max_by("issue_id", F.struct("updated", "page_no", "pos")).alias("issue_id")
    )


def attach_issue_ids(child_recs: DataFrame, run_keys: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Stamp child rows with the issue id of the same run's issue with that key.

    Children of keys the run did not select are dropped, or kept with a NULL id
    when ``keep_unmatched`` is set.
    """
    how = "left" if keep_unmatched else "inner"
    return child_recs.join(run_keys, ["extract_id", "issue_key"], how)


def scan_issue_rows(issues: DataFrame) -> DataFrame:
    return issues.select("extract_id", "page_no", "pos", "issue_id", "issue_key", "updated", "fetched_at")


def changelog_entries(child_recs: DataFrame) -> DataFrame:
    r = F.col("rec")
    return child_recs.select(
        "extract_id", "issue_key", "issue_id", "page_no", "pos", "fetched_at",
        vstr(r, "$.id").alias("changelog_id"),
        utc_timestamp(vstr(r, "$.created")).alias("created"),
        vstr(r, "$.author.accountId").alias("author_account_id"),
        vstr(r, "$.author.displayName").alias("author_name"),
        F.try_variant_get(r, "$.items", "array<variant>").alias("items"),
    )


def scan_changelog_rows(entries: DataFrame) -> DataFrame:
    return entries.select(
        "extract_id", "issue_key", "issue_id", "page_no", "pos", "changelog_id", "created",
        F.coalesce(F.size("items"), F.lit(0)).cast("int").alias("item_count"),
    )


def scan_comment_rows(child_recs: DataFrame) -> DataFrame:
    r = F.col("rec")
    return child_recs.select(
        "extract_id", "issue_key", "issue_id", "page_no", "pos",
        vstr(r, "$.id").alias("comment_id"),
        utc_timestamp(vstr(r, "$.created")).alias("created"),
        utc_timestamp(vstr(r, "$.updated")).alias("updated"),
    )


def scan_worklog_rows(child_recs: DataFrame) -> DataFrame:
    r = F.col("rec")
    return child_recs.select(
        "extract_id", "issue_key", "issue_id", "page_no", "pos",
        vstr(r, "$.id").alias("worklog_id"),
        F.try_variant_get(r, "$.timeSpentSeconds", "int").alias("time_spent_seconds"),
        utc_timestamp(vstr(r, "$.started")).alias("started"),
    )


def scan_remote_link_rows(child_recs: DataFrame) -> DataFrame:
    r = F.col("rec")
    return child_recs.select(
        "extract_id", "issue_key", "issue_id", "page_no", "pos",
        vstr(r, "$.id").alias("remote_link_id"),
        vstr(r, "$.object.url").alias("url"),
    )


def scan_project_rows(catalog_recs: DataFrame) -> DataFrame:
    r = F.col("rec")
    return catalog_recs.filter(F.col("resource") == "projects").select(
        "extract_id",
        vstr(r, "$.id").try_cast("bigint").alias("project_id"),
        vstr(r, "$.key").alias("project_key"),
        vstr(r, "$.name").alias("project_name"),
    )


def scan_status_rows(catalog_recs: DataFrame) -> DataFrame:
    r = F.col("rec")
    return catalog_recs.filter(F.col("resource") == "statuses").select(
        "extract_id",
        F.col("pos").cast("int").alias("pos"),
        vstr(r, "$.id").alias("status_id"),
        vstr(r, "$.name").alias("status_name"),
        F.try_variant_get(r, "$.statusCategory.id", "int").alias("category_id"),
        vstr(r, "$.statusCategory.key").alias("category_key"),
        vstr(r, "$.statusCategory.name").alias("category_name"),
        vstr(r, "$.statusCategory.colorName").alias("color_name"),
    )


def scan_field_rows(catalog_recs: DataFrame) -> DataFrame:
    r = F.col("rec")
    return catalog_recs.filter(F.col("resource") == "fields").select(
        "extract_id",
        F.col("pos").cast("int").alias("ordinal"),
        vstr(r, "$.id").alias("field_id"),
        vstr(r, "$.name").alias("field_name"),
        vstr(r, "$.schema.type").alias("field_type"),
        F.try_variant_get(r, "$.custom", "boolean").alias("custom"),
    )
