"""Corrects the insert-if-absent tables, which edits and deletions in the tracker never reach.

A sync keeps the first landing of each changelog entry, comment, worklog, link
and attachment. A repair compares those rows with the records that an issue has
now, overwrites the rows that differ and removes those whose record is gone.
Child records are taken from the newest load that was complete, so one that only
a later, incomplete load holds counts as gone.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.json_values import vstr
from tracklake.operators.writes import TableStore, conform, now_literal, stamp
from tracklake.plans.children import with_text
from tracklake.plans.history import CHILD_RESOURCES, child_collections
from tracklake.plans.model import LANDING_ORDER, Tracker, latest_per_key
from tracklake.plans.sync import LANDINGS, build_tables, with_stored_issues
from tracklake.tables import INSERT_TABLES, TABLES

#: Where each table's records come from: a child resource, or the issue's own payload (None).
RESOURCES = {
    "issue_changelog": "changelog", "issue_status_history": "changelog", "comments": "comments", "worklogs": "worklogs",
    "issue_remote_links": "remote_links", "issue_links": None, "issue_attachments": None,
}
#: The column that holds a record's own id.
RECORD_IDS = {name: next(k for k in TABLES[name].key if k not in ("issue_id", "item_index")) for name in RESOURCES}


def newest_collections(t: Tracker) -> DataFrame:
    """``issue_id, resource, extract_id, issue_key`` of the newest complete collection of each issue and resource."""
    complete = child_collections(t).where("complete").join(t.run_keys, ["extract_id", "issue_key"])
    return complete.groupBy("issue_id", "resource").agg(F.max(F.struct("run", "issue_key")).alias("newest")).select(
        "issue_id", "resource", "newest.run.extract_id", "newest.issue_key"
    )


def current_tracker(t: Tracker, newest: DataFrame) -> Tracker:
    """The same pages, of which only the issues' latest versions and the ``newest`` collections are seen.

    Of a record that landed several times in its collection, the landing fetched last stays.
    """
    now = Tracker(t.spark, t._search_pages, t._child_pages, t._catalog_pages)
    now.__dict__["issue_objects"] = t.latest
    for resource in CHILD_RESOURCES:
        chosen = newest.where(F.col("resource") == resource).select("extract_id", "issue_key", "issue_id")
        records = t.child_records(resource).join(chosen, ["extract_id", "issue_key", "issue_id"], "left_semi")
        identified = records.withColumn("record_id", vstr(F.col("rec"), "$.id")).where("record_id is not null")
        now._child_records[resource] = latest_per_key(identified, ["issue_id", "record_id"], LANDING_ORDER).drop("record_id")
    return now


def current_rows(now: Tracker, name: str) -> DataFrame:
    """The rows that table ``name`` would hold if it followed the tracker."""
    landings = LANDINGS[name](now)
    order = [*LANDING_ORDER, *(c for c in ("_apos",) if c in landings.columns)]
    return conform(with_text(latest_per_key(landings, list(TABLES[name].key), order)), TABLES[name])


def needed_repairs(name: str, stored: DataFrame, current: DataFrame, known: DataFrame) -> DataFrame:
    """Key and ``action`` of each stored row that is not as its record is now.

    ``known`` has the ``issue_id`` of every issue whose current records are known;
    rows of other issues are left alone.
    """
    table = TABLES[name]
    keys, rest = list(table.key), F.struct(*(c for c in table.column_names if c not in table.key))
    now = current.select(*keys, rest.alias("now"))
    rows = stored.join(known, "issue_id", "left_semi").select(*keys, rest.alias("was")).join(now, keys, "left")
    action = F.when(F.col("now").isNull(), "remove").when(~F.col("was").eqNullSafe(F.col("now")), "correct")
    return rows.select(*keys, action.alias("action")).where("action is not null")


def repair(
    t: Tracker, store: TableStore, report: str, loaded_at: dt.datetime | None = None, parallelism: int = 4, newest: DataFrame | None = None,
) -> DataFrame:
    """Correct and remove rows of the seven stored tables; returns one row per repair.

    The repairs of each table are written under the folder ``report`` first and
    then applied from there. Rows that need none keep their load stamp, and a
    table that needs none is not written. ``newest`` are the newest complete
    collections, if ``t`` lacks the bodies that state their totals.
    """
    newest = (newest_collections(t) if newest is None else newest).persist(StorageLevel.MEMORY_AND_DISK)
    latest = t.latest.persist(StorageLevel.MEMORY_AND_DISK)
    now = current_tracker(t, newest)

    def mend(name: str) -> DataFrame:
        table, stored, current = TABLES[name], store.read(name), current_rows(now, name)
        keys, resource = list(table.key), RESOURCES[name]
        known = latest if resource is None else newest.where(F.col("resource") == resource)
        needed_repairs(name, stored, current, known.select("issue_id")).write.parquet(f"{report}/{name}")
        repairs = t.spark.read.parquet(f"{report}/{name}")
        if not repairs.isEmpty():
            corrected = current.join(repairs.where("action = 'correct'"), keys, "left_semi")
            store.write(name, stored.join(repairs, keys, "left_anti").unionByName(stamp(corrected, table, now_literal(loaded_at))))
        item = F.col("item_index") if "item_index" in keys else F.lit(None).cast("int")
        return repairs.select(F.lit(name).alias("table_name"), "issue_id", F.col(RECORD_IDS[name]).alias("record_id"), item.alias("item_index"), "action")

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            return reduce(DataFrame.unionByName, pool.map(mend, RESOURCES))
    finally:
        newest.unpersist()
        latest.unpersist()


def repair_event_tables(t: Tracker, store: TableStore, report: str, parallelism: int = 4) -> DataFrame:
    """Fill the seven tables with each record's first landing, then repair them.

    Pages are parsed once, into the store; only the totals that they state are read from the bodies again.
    """
    pages, _ = store.keep_pages(t.pages, "event_tables")
    parsed = with_stored_issues(Tracker.from_pages(pages))
    rows = build_tables(parsed, INSERT_TABLES)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(lambda name: store.write(name, stamp(rows[name], TABLES[name], now_literal())), rows))
    return repair(parsed, store, report, parallelism=parallelism, newest=newest_collections(t))
