"""Later sync runs applied on top of tables that earlier runs have filled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.operators.writes import TableStore, upsert
from tracklake.plans import sync
from tracklake.plans.issues import issue_rows
from tracklake.plans.model import Tracker
from tracklake.tables import TABLES

#: Columns that an issues table of the older layout lacks.
NEWER_COLUMNS = (
    "project_id", "due_date", "environment", "security_level", "original_estimate_seconds", "remaining_estimate_seconds", "time_spent_seconds",
)


def table_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per table the rows before, those inserted, updated and deleted, and the rows after.

    Rows are matched by the table's key and compared by a hash of their declared
    columns, so load stamps don't count and only keys and hashes are shuffled.
    """
    def sides(name: str) -> DataFrame:
        table, rows = TABLES[name], None
        for side, frame in (("old", before[name]), ("new", after[name])):
            own = frame.select(
                F.lit(name).alias("table_name"), F.to_json(F.struct(*table.key)).alias("key"),
                *(F.xxhash64(*table.column_names).alias(x) if x == side else F.lit(None).cast("long").alias(x) for x in ("old", "new")),
            )
            rows = own if rows is None else rows.union(own)
        return rows

    names = list(before)
    rows = sides(names[0])
    for name in names[1:]:
        rows = rows.union(sides(name))
    pairs = rows.groupBy("table_name", "key").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    counts = pairs.groupBy("table_name").agg(
        F.count("old").alias("stored_rows"), F.count_if(F.expr("old is null")).alias("inserted"), F.count_if(F.expr("old <> new")).alias("updated"),
        F.count_if(F.expr("new is null")).alias("deleted"), F.count("new").alias("final_rows"),
    )
    every = before[names[0]].sparkSession.createDataFrame([(x,) for x in names], "table_name string")  # tables without rows too
    return every.join(counts, "table_name", "left").na.fill(0)


def resync_stored_tables(t: Tracker, store: TableStore, cut: str = "2026-01-01 00:00:00") -> DataFrame:
    """Fill all tables from the runs that begin before ``cut``, apply the others on top, and report what changed in each table."""
    early, late = sync.split_runs(t, cut, t.search.unionByName(t.children).unionByName(t.catalogs))
    sync.apply(early, store, batch="before")
    stored = sync.stored_tables(store)  # every write is a new version, so these stay as they are
    sync.apply(late, store, batch="later")
    return table_changes(stored, sync.stored_tables(store)).select("table_name", "stored_rows", "inserted", "updated", "deleted", "final_rows")


def add_columns(issues: DataFrame) -> DataFrame:
    """An issues table with all declared columns, null where it lacked them; others of its columns follow."""
    extra = [c for c in issues.columns if c not in TABLES["issues"].column_names]
    return issues.select(*(F.col(c) if c in issues.columns else F.lit(None).cast(f.dataType).alias(c) for c, f in zip(TABLES["issues"].column_names, TABLES["issues"].schema)), *extra)


def upgrade_stored_issues(t: Tracker, root: str, cut: str = "2026-01-01 00:00:00") -> DataFrame:
    """An issues table in the older layout, filled by the runs before ``cut``, gets the newer columns and then the later runs.

    Rows that are not synced again keep nulls in the new columns. ``version`` is
    stored with each row, so that an older version never replaces it. The table's
    states are written under ``root``, one folder each.
    """
    def rows(part: Tracker) -> DataFrame:
        version = F.struct("updated", "fetched_at", "extract_id").alias("version")
        return issue_rows(part.latest, t.field_catalog.first_id("Team"), (version,))

    def written(table: DataFrame, state: str) -> DataFrame:
        table.write.parquet(f"{root}/{state}")
        return t.spark.read.parquet(f"{root}/{state}")

    early, late = sync.split_runs(t, cut)
    older = written(rows(early).drop(*NEWER_COLUMNS), "older_layout")
    upgraded = written(add_columns(older), "upgraded")
    synced = written(upsert(upgraded, rows(late), ["issue_id"], newer="version"), "synced")
    return synced.select("issue_id", "issue_key", "status", "updated", *NEWER_COLUMNS)
