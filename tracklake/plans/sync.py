"""Sync jobs: landed runs -> the 23 normalised tables in a :class:`TableStore`.

A sync builds every table from the selected issue versions and child pages
(one shared parse), audits the batch, then writes the tables in load order:
catalogues first, parents before children.

The store keeps every page applied so far.  A later sync rebuilds the issues
that its pages concern from all their pages, old and new, and swaps them in.  So
the tables depend on what has landed, never on the order in which it was
applied, and applying the same runs again changes nothing but load stamps.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.functions.times import as_of_literal
from tracklake.operators import audits
from tracklake.operators.writes import (
    TableStore,
    conform,
    insert_absent,
    now_literal,
    replace_children,
    stamp,
    upsert,
)
from tracklake.plans import children, issues
from tracklake.plans.model import ISSUE_VERSIONS_SQL, Tracker, run_order
from tracklake.plans.pages import quarantine_failed_pages as rejected_pages
from tracklake.plans.runlog import RunLog
from tracklake.session import stored
from tracklake.tables import INSERT, INSERT_TABLES, REFERENCES, REPLACE, SYNC_ORDER, TABLES, UPSERT

Builder = Callable[[Tracker], DataFrame]

# Builder of each synced table from one Tracker.
TABLE_BUILDERS: dict[str, Builder] = {
    "status_categories": children.status_categories,
    "statuses": children.statuses,
    "custom_field_definitions": children.custom_field_definitions,
    "project": issues.project,
    "issues": issues.issues,
    "fix_versions": issues.fix_versions,
    "components": issues.components,
    "sprints": issues.sprints,
    "issue_changelog": children.issue_changelog,
    "issue_status_history": children.issue_status_history,
    "worklogs": children.worklogs,
    "comments": children.comments,
    "issue_links": issues.issue_links,
    "issue_remote_links": children.issue_remote_links,
    "issue_attachments": issues.issue_attachments,
    "custom_field_values": issues.custom_field_values,
    "issue_labels": issues.issue_labels,
    "issue_fix_versions": issues.issue_fix_versions,
    "issue_components": issues.issue_components,
    "issue_sprints": issues.issue_sprints,
    "issue_team": issues.issue_team,
    "issue_purchase_orders": issues.issue_purchase_orders,
    "issue_hierarchy": issues.issue_hierarchy,
}

# Every landing of each insert-if-absent table's records, with its run.
LANDINGS: dict[str, Builder] = {
    "issue_changelog": children.changelog_landings,
    "issue_status_history": children.status_landings,
    "worklogs": children.worklog_landings,
    "comments": children.comment_landings,
    "issue_links": issues.link_landings,
    "issue_remote_links": children.remote_link_landings,
    "issue_attachments": issues.attachment_landings,
}

PIPELINE = "tracker_sync"


def build_tables(t: Tracker, names=None) -> dict[str, DataFrame]:
    """The batch tables (all of them, or just ``names``) projected onto their declared columns."""
    wanted = SYNC_ORDER if names is None else [n for n in SYNC_ORDER if n in set(names)]
    return {name: conform(TABLE_BUILDERS[name](t), TABLES[name]) for name in wanted}


class DuplicateKeys(RuntimeError):
    """A batch holds a key twice; nothing was written."""


# Tables written together; groups run in order (catalogues, parents, then children).
WRITE_GROUPS = [
    ["status_categories", "statuses", "custom_field_definitions", "project"],
    ["issues", "fix_versions", "components", "sprints"],
    [n for n in SYNC_ORDER if TABLES[n].mode in (INSERT, REPLACE)],
]
# Tables whose rows belong to no single issue; they are small and built from all pages.
SHARED_TABLES = {name for name in SYNC_ORDER if TABLES[name].mode == UPSERT and name != "issues"}
# Tables built from child records or catalogues alone.
WITHOUT_PAYLOADS = {
    "status_categories", "statuses", "custom_field_definitions", "issue_changelog", "issue_status_history", "worklogs", "comments", "issue_remote_links",
}


# Tables built from changelog items.
FROM_CHANGELOG = {"statuses", "issue_changelog", "issue_status_history"}


def with_stored_issues(t: Tracker) -> Tracker:
    """``t`` with its issue objects and run keys written once, so that the plans of all tables begin there."""
    t.__dict__["issue_objects"] = stored(t.issue_objects)
    t.__dict__["run_keys"] = stored(t.run_keys)
    return t


def applied_tracker(store: TableStore, paths: list[str], changelog: bool = True, skipped: DataFrame | None = None) -> Tracker:
    """A Tracker over kept pages, whose issue objects and changelog items are unnested once for each batch of them."""
    t = Tracker.from_pages(store.read_pages(paths))
    objects = store.derived("issue_objects", paths, lambda pages: Tracker.from_pages(pages).issue_objects)
    t.__dict__["issue_objects"] = objects if skipped is None else stored(objects.join(skipped, ["extract_id", "issue_id"], "left_anti"))
    t.__dict__["run_keys"] = stored(t.run_keys)
    if changelog:
        t.parsed_changelog = store.derived("changelog_items", paths, lambda pages: children.parsed_changelog(Tracker.from_pages(pages).children))
    return t


def _changed(t: Tracker, whole: Tracker, before: DataFrame | None) -> DataFrame | None:
    """Ids of the issues that the pages of ``t`` concern, given those applied ``before`` and the ``whole`` of both (None: all)."""
    if before is None or whole.field_catalog != Tracker.from_pages(before).field_catalog:  # named fields may have other ids now
        return None
    own = t.issue_objects.select("issue_id", "extract_id", "issue_key")
    here = own.drop("issue_id").union(t.children.select("extract_id", "issue_key")).distinct()
    known = whole.issue_objects.select("issue_id", "extract_id", "issue_key")
    return stored(known.join(here, ["extract_id", "issue_key"], "left_semi").select("issue_id").union(own.select("issue_id")).distinct())


def apply(
    t: Tracker, store: TableStore, loaded_at=None, tables=SYNC_ORDER, batch: str | None = None,
    selected: DataFrame | None = None, skipped: DataFrame | None = None, parallelism: int = 8,
) -> dict[str, int]:
    """Apply the pages of ``t`` to ``store``; returns the rows added to each insert-if-absent table.

    ``batch`` names the pages: applied again under the same name, they replace
    the earlier ones.  With ``selected`` (``issue_id``), other issues stay as they
    are; ``skipped`` (``extract_id, issue_id``) are versions not to be applied.
    Pages are parsed once, into the store, where all tables and later syncs read
    them.  Tables are independent and are built as concurrent Spark jobs, so small
    ones do not wait on each other.  Pages count as applied once all tables are written.
    """
    stamp_col, batch = now_literal(loaded_at), batch or uuid.uuid4().hex
    pages, kept = store.keep_pages(t.pages, batch)
    t = Tracker.from_pages(pages)
    before = store.pages(besides=batch)
    payloads = not WITHOUT_PAYLOADS.issuperset(tables)
    whole = applied_tracker(store, [*store.applied(besides=batch), kept], not FROM_CHANGELOG.isdisjoint(tables), skipped)
    filled = all(map(store.exists, tables))
    touched = _changed(t, whole, before) if filled else None
    if filled and selected is not None:
        touched = stored(selected.select("issue_id") if touched is None else touched.join(selected, "issue_id", "left_semi"))
    part = whole if touched is None else whole.only(touched)
    if payloads:
        part.__dict__["latest"] = stored(part.latest)
    part.__dict__["field_catalog"] = whole.field_catalog

    def build(name: str) -> tuple[str, DataFrame]:
        return name, stored(conform(TABLE_BUILDERS[name](whole if name in SHARED_TABLES else part), TABLES[name]))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = dict(pool.map(build, [name for name in SYNC_ORDER if name in set(tables)]))
    dups = audits.check_unique(rows).limit(20).collect()
    if dups:
        raise DuplicateKeys(f"batch repeats keys, the first 20 being {[tuple(r) for r in dups]}")
    # broken references and records are kept apart for inspection; they don't stop the sync
    reports = {"rejected_pages": rejected_pages(t)}
    if any(child in rows and parent in rows for child, _, parent, _ in REFERENCES):
        reports["broken_references"] = audits.check_references(rows)
    if "issue_changelog" in rows:
        reports["rejected_entries"] = children.broken_changelog_entries(part)
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{store.root}/{name}/batch={batch}")

    def write(name: str) -> tuple[str, int]:
        spec = TABLES[name]
        new, before = stamp(rows[name], spec, stamp_col), 0
        if spec.mode == INSERT:
            before = store.read(name).count()
        if touched is not None and name not in SHARED_TABLES:
            new = replace_children(store.read(name), touched, new, spec.scope)
        store.write(name, new)
        return name, store.read(name).count() - before if spec.mode == INSERT else 0

    added: dict[str, int] = {}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for group in WRITE_GROUPS:
            added |= dict(pool.map(write, [name for name in group if name in rows]))
    store.mark_applied(kept)
    return {name: n for name, n in added.items() if TABLES[name].mode == INSERT}


def stored_tables(store: TableStore) -> dict[str, DataFrame]:
    return {name: store.read(name) for name in SYNC_ORDER}


def table_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table, counted as concurrent jobs."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        counts = list(pool.map(lambda item: (item[0], item[1].count()), tables.items()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def run_sync(
    t: Tracker, store: TableStore, runlog: RunLog | None = None, loaded_at: dt.datetime | None = None,
    pipeline: str = PIPELINE, selected: DataFrame | None = None,
) -> dict[str, int]:
    """Apply one batch with a run-log row per attempt: Running at start, then Success or Failed."""
    log_id = runlog.start(pipeline, loaded_at) if runlog else None
    try:
        inserted = apply(t, store, loaded_at, selected=selected)
    except Exception as exc:
        if runlog:
            runlog.finish(log_id, "Failed", 0, f"{type(exc).__name__}: {exc}", loaded_at)
        raise
    if runlog:
        processed = t.latest.count()
        runlog.finish(log_id, "Success", processed, None, loaded_at)
    return inserted


def sync_all(t: Tracker, store: TableStore, runlog: RunLog | None = None, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Full sync of every landed run; returns the row count of each stored table."""
    run_sync(t, store, runlog, loaded_at)
    return table_counts(t.spark, stored_tables(store))


# ------------------------------------------------------------------ window
def incremental_tracker(t: Tracker, as_of, days: int) -> Tracker:
    """A Tracker restricted to issue objects fetched by ``as_of`` and updated in ``[as_of - days, as_of]``."""
    now = as_of_literal(as_of)
    lo = now - F.make_dt_interval(F.lit(days))
    sub = Tracker(
        t.spark,
        t._search_pages.filter(F.col("fetched_at") <= now),
        t._child_pages.filter(F.col("fetched_at") <= now),
        t._catalog_pages.filter(F.col("fetched_at") <= now),
    )
    objs = sub.issue_objects.filter((F.col("updated") >= lo) & (F.col("updated") <= now))
    sub.__dict__["issue_objects"] = objs
    return sub


def split_pages(t: Tracker, as_of, days: int) -> tuple[Tracker, Tracker]:
    """The pages fetched before the window ``[as_of - days, as_of]``, and those fetched in it."""
    now, fetched = as_of_literal(as_of), F.col("fetched_at")
    start = now - F.make_dt_interval(F.lit(days))
    return Tracker.from_pages(t.pages.filter(fetched < start)), Tracker.from_pages(t.pages.filter((fetched >= start) & (fetched <= now)))


def selected_issues(t: Tracker) -> DataFrame:
    return t.latest.select("issue_id", "issue_key", "updated", issues.fstr(F.col("issue"), "status.name").alias("status"))


# ------------------------------------------------------------- run-based
def split_runs(t: Tracker, cut, pages: DataFrame | None = None) -> tuple[Tracker, Tracker]:
    """Trackers over the runs starting before ``cut`` and over the remaining runs.

    When a run began is known only once its pages are parsed, so the starts are written: all reads of either part share them.
    """
    starts = stored(run_order(pages if pages is not None else t.search))
    before = starts.filter(F.col("run_start") < as_of_literal(cut)).select("extract_id")
    after = starts.filter(F.col("run_start") >= as_of_literal(cut)).select("extract_id")

    def restrict(ids: DataFrame) -> Tracker:
        return Tracker(
            t.spark,
            t._search_pages.join(ids, "extract_id", "left_semi"),
            t._child_pages.join(ids, "extract_id", "left_semi"),
            t._catalog_pages.join(ids, "extract_id", "left_semi"),
        )

    return restrict(before), restrict(after)


def sync_counts(t: Tracker) -> DataFrame:
    """Per run: issues processed and keys first carried by that run in each insert-if-absent table."""
    order = t.run_order
    frames = [
        t.issue_objects.groupBy("extract_id").agg(F.countDistinct("issue_id").alias("row_count")).withColumn(
            "table_name", F.lit("issues")
        )
    ]
    for name in INSERT_TABLES:
        keys = list(TABLES[name].key)
        landed = LANDINGS[name](t).select(*keys, "extract_id").distinct().join(order, "extract_id")
        first = landed.groupBy(*keys).agg(F.min(F.struct("run_start", "extract_id")).getField("extract_id").alias("extract_id"))
        frames.append(first.groupBy("extract_id").agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name)))
    counts = reduce(lambda a, b: a.unionByName(b), frames)
    names = F.array(*[F.lit(n) for n in ["issues", *INSERT_TABLES]])
    grid = order.select("extract_id", F.explode(names).alias("table_name"))
    return grid.join(counts, ["extract_id", "table_name"], "left").select(
        "extract_id", "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


# Reference SQL (DuckDB dialect) over the three landed tables: every landing's
# keys per insert-if-absent table, credited to the first run (by its earliest
# usable fetch) that carried them.
_USABLE_CHILD = """(CASE
        WHEN resource = 'changelog' THEN json_type(body, '$.values')
        WHEN resource = 'comments' THEN json_type(body, '$.comments')
        WHEN resource = 'worklogs' THEN json_type(body, '$.worklogs')
        WHEN resource = 'remote_links' THEN json_type(body)
    END) = 'ARRAY'"""
_USABLE_CATALOG = """(CASE
        WHEN resource = 'projects' THEN json_type(body, '$.values')
        WHEN resource IN ('statuses', 'fields') THEN json_type(body)
    END) = 'ARRAY'"""
_KEY_LANDINGS_SQL = {
    "issue_changelog": children.CHANGELOG_ITEMS_SQL + """
        SELECT extract_id, [CAST(issue_id AS VARCHAR), changelog_id, CAST(item_index AS VARCHAR)] AS k
        FROM items WHERE field_name IS DISTINCT FROM 'status'""",
    "issue_status_history": children.CHANGELOG_ITEMS_SQL + """
        SELECT extract_id, [CAST(issue_id AS VARCHAR), changelog_id, CAST(item_index AS VARCHAR)] AS k
        FROM items WHERE field_name = 'status' AND to_value IS NOT NULL""",
    "worklogs": children.child_entries_sql("worklogs", "$.worklogs") + """
        SELECT extract_id, [CAST(issue_id AS VARCHAR), json_extract_string(rec, '$.id')] AS k
        FROM entry WHERE json_extract_string(rec, '$.id') IS NOT NULL""",
    "comments": children.child_entries_sql("comments", "$.comments") + """
        SELECT extract_id, [CAST(issue_id AS VARCHAR), json_extract_string(rec, '$.id')] AS k
        FROM entry WHERE json_extract_string(rec, '$.id') IS NOT NULL""",
    "issue_links": issues.ISSUE_LINK_LANDINGS_SQL + """
        SELECT extract_id, [CAST(issue_id AS VARCHAR), link_id] AS k
        FROM shaped WHERE direction IS NOT NULL AND link_id IS NOT NULL""",
    "issue_remote_links": children.child_entries_sql("remote_links", "$") + """
        SELECT extract_id, [CAST(issue_id AS VARCHAR), json_extract_string(rec, '$.id')] AS k
        FROM entry WHERE json_extract_string(rec, '$.id') IS NOT NULL""",
    "issue_attachments": issues.attachment_elements_sql() + """
        SELECT extract_id, [CAST(issue_id AS VARCHAR), json_extract_string(e, '$.id')] AS k
        FROM elems WHERE json_extract_string(e, '$.id') IS NOT NULL""",
}
SYNC_COUNTS_SQL = f"""
WITH good AS (
    SELECT extract_id, fetched_at FROM search_pages
    WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.issues') = 'ARRAY'
    UNION ALL
    SELECT extract_id, fetched_at FROM issue_child_pages
    WHERE http_status = 200 AND json_valid(body) AND {_USABLE_CHILD}
    UNION ALL
    SELECT extract_id, fetched_at FROM catalog_pages
    WHERE http_status = 200 AND json_valid(body) AND {_USABLE_CATALOG}
),
runs AS (SELECT extract_id, min(fetched_at) AS run_start FROM good GROUP BY extract_id),
landed AS (
    {" UNION ALL ".join(f"SELECT '{name}' AS table_name, * FROM ({sql})" for name, sql in _KEY_LANDINGS_SQL.items())}
),
firsts AS (
    SELECT table_name, extract_id FROM (
        SELECT l.table_name, l.extract_id,
               row_number() OVER (PARTITION BY l.table_name, l.k ORDER BY r.run_start, l.extract_id) AS nth
        FROM landed l JOIN runs r USING (extract_id)
    ) WHERE nth = 1
),
counts AS (
    SELECT extract_id, table_name, count(*) AS row_count FROM firsts GROUP BY ALL
    UNION ALL
    SELECT extract_id, 'issues', count(DISTINCT issue_id) FROM ({ISSUE_VERSIONS_SQL} SELECT * FROM versions) GROUP BY ALL
),
grid AS (
    SELECT extract_id, unnest(['issues', {", ".join(f"'{n}'" for n in _KEY_LANDINGS_SQL)}]) AS table_name FROM runs
)
SELECT g.extract_id, g.table_name, CAST(coalesce(c.row_count, 0) AS BIGINT) AS row_count
FROM grid g LEFT JOIN counts c USING (extract_id, table_name)
"""


def stale_versions(t: Tracker) -> DataFrame:
    """Issue versions that a replay in run order comes to when a newer one is already stored."""
    order = run_order(t.search)
    per_run = t.issue_objects.groupBy("extract_id", "issue_id").agg(F.max("updated").alias("updated")).join(order, "extract_id")
    w = Window.partitionBy("issue_id").orderBy("run_start", "extract_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = per_run.withColumn("stored_updated", F.max("updated").over(w))
    return seen.filter(F.col("stored_updated") > F.col("updated")).select("extract_id", "issue_id", "updated", "stored_updated")


def overlap_replay(t: Tracker, store: TableStore) -> DataFrame:
    """Replay all runs in the order in which they began, and report the stale versions that are skipped.

    What a run may apply follows from the runs before it, so one pass finds all
    skips. The versions left fill the issues table and the tables replaced per
    issue; an older version never overwrites a newer one.
    """
    skipped = f"{store.root}/skipped_versions"
    stale_versions(t).write.parquet(skipped)
    report = t.spark.read.parquet(skipped)
    tables = ["issues", *(name for name in SYNC_ORDER if TABLES[name].mode == REPLACE)]
    apply(t, store, tables=tables, skipped=report.select("extract_id", "issue_id"))
    return report


def upsert_issues(t: Tracker, cut="2026-01-01 00:00:00") -> DataFrame:
    early, late = split_runs(t, cut)
    cols = ["issue_id", "issue_key", "updated", "status", "assignee_account_id"]
    target = issues.issues(early).select(*cols).withColumn("source", F.lit("target"))
    batch = issues.issues(late).select(*cols).withColumn("source", F.lit("batch"))
    return upsert(target, batch, ["issue_id"])


def insert_new_comments(t: Tracker, cut="2026-01-01 00:00:00") -> DataFrame:
    early, late = split_runs(t, cut, t.search.unionByName(t.children))
    cols = ["issue_id", "issue_key", "comment_id", "body_text", "comment_updated"]
    return insert_absent(children.comments(early).select(*cols), children.comments(late).select(*cols), ["issue_id", "comment_id"])


def replace_issue_labels(t: Tracker, cut="2026-01-01 00:00:00") -> DataFrame:
    early, late = split_runs(t, cut)
    target = issues.issue_labels(early).select("issue_id", "label").withColumn("source", F.lit("target"))
    batch = issues.issue_labels(late).select("issue_id", "label").withColumn("source", F.lit("batch"))
    scope = late.issue_objects.select("issue_id")
    return replace_children(target, scope, batch, "issue_id")

