"""Sync properties: table counts equal the per-table queries, reruns change nothing, write modes."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from landed_data import data_dir
from tracklake.operators.writes import TableStore, insert_absent, replace_children, upsert
from tracklake.plans import sync
from tracklake.plans.model import Tracker
from tracklake.plans.runlog import RunLog


@pytest.fixture(scope="module")
def synced(spark):
    root = data_dir("odd")
    t = Tracker.from_path(spark, root)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, os.path.join(base, "tables"))
    log = RunLog(spark, os.path.join(base, "log"))
    first = {r.table_name: r.row_count for r in sync.sync_all(t, store, log).collect()}
    return t, store, log, first


def test_counts_match_table_queries(synced):
    t, _, _, first = synced
    expect = {name: df.count() for name, df in sync.build_tables(t).items()}
    assert first == expect


def test_rerun_is_idempotent(synced, spark):
    t, store, log, first = synced
    again = {r.table_name: r.row_count for r in sync.sync_all(Tracker(spark, t._search_pages, t._child_pages, t._catalog_pages), store, log).collect()}
    assert again == first
    current = log.current().orderBy("log_id").collect()
    assert [r.status for r in current] == ["Success", "Success"]


def test_tables_do_not_depend_on_the_order_in_which_pages_are_applied(spark):
    """Later runs first, catalogues last."""
    t = Tracker.from_path(spark, data_dir("odd"))
    names = ["statuses", "issues", "comments", "issue_labels", "issue_sprints"]
    runs = sorted(r[0] for r in t.pages.select("extract_id").distinct().collect())
    late, catalog = F.col("extract_id") >= runs[len(runs) // 2], F.col("table_name") == "catalog_pages"
    store = TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "tables"))
    for part in (late & ~catalog, ~late & ~catalog, catalog):
        sync.apply(Tracker.from_pages(t.pages.filter(part)), store, tables=names)
    for name, want in sync.build_tables(t, names).items():
        got = store.read(name).select(*want.columns)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())), name


def test_incremental_sync_leaves_other_issues_alone(spark):
    t = Tracker.from_path(spark, data_dir("odd"))
    newest = t.issue_objects.agg(F.max("updated")).first()[0]
    before, since = sync.split_pages(t, str(newest), 30)
    store = TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "tables"))
    tables = ["issues", "issue_labels"]
    sync.apply(before, store, tables=tables)
    old = {r.issue_id: r for r in store.read("issues").collect()}
    selected = {r.issue_id: r.updated for r in sync.selected_issues(sync.incremental_tracker(t, str(newest), 30)).collect()}
    assert old and selected
    sync.apply(since, store, tables=tables, selected=spark.createDataFrame([(i,) for i in selected], "issue_id bigint"))
    new = {r.issue_id: r for r in store.read("issues").collect()}
    assert {i: r for i, r in new.items() if i not in selected} == {i: r for i, r in old.items() if i not in selected}
    assert any(i in new and new[i].etl_loaded_at != old[i].etl_loaded_at for i in selected if i in old)


def test_write_modes(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k int, v string, w string")
    batch = spark.createDataFrame([(1, None, "z"), (3, "c", "q")], "k int, v string, w string")
    up = {r.k: (r.v, r.w) for r in upsert(target, batch, ["k"]).collect()}
    assert up == {1: (None, "z"), 2: ("b", "y"), 3: ("c", "q")}
    assert [r.k for r in insert_absent(target, batch, ["k"]).collect()] == [3]
    labels = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "issue_id int, label string")
    scope = spark.createDataFrame([(1,)], "issue_id int")
    empty = spark.createDataFrame([], "issue_id int, label string")
    assert {(r.issue_id, r.label) for r in replace_children(labels, scope, empty, "issue_id").collect()} == {(2, "c")}


def test_overlap_replay_against_applying_run_by_run(spark):
    t = Tracker.from_path(spark, data_dir("odd"))
    store = TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "tables"))
    got = {tuple(r) for r in sync.overlap_replay(t, store).collect()}
    starts = {r.extract_id: r.start for r in t.search.groupBy("extract_id").agg(F.min("fetched_at").alias("start")).collect()}
    newest = {(r.extract_id, r.issue_id): r.updated for r in t.issue_objects.groupBy("extract_id", "issue_id").agg(F.max("updated").alias("updated")).collect()}
    stored, skipped = {}, set()
    for run, number in sorted(newest, key=lambda k: (starts[k[0]], k)):
        updated = newest[run, number]
        if number in stored and stored[number] > updated:
            skipped.add((run, number, updated, stored[number]))
        else:
            stored[number] = updated
    assert got == skipped
    for name in ("issues", "issue_labels", "issue_sprints"):
        want = sync.build_tables(t, [name])[name]
        assert sorted(map(repr, store.read(name).select(*want.columns).collect())) == sorted(map(repr, want.collect())), name


def test_split_runs_rebuild_the_same_issues(spark):
    t = Tracker.from_path(spark, data_dir("odd"))
    merged = sync.upsert_issues(t, "2026-01-01 00:00:00").select("issue_id", "updated")
    from tracklake.plans import issues

    full = issues.issues(t).select("issue_id", "updated")
    assert sorted(merged.collect()) == sorted(full.collect())


def test_split_runs_do_not_parse_pages_again(spark):
    t = Tracker.from_path(spark, data_dir("odd"))
    for part in sync.split_runs(t, "2026-01-01 00:00:00"):
        assert "from_json" not in part.pages._jdf.queryExecution().optimizedPlan().toString()
