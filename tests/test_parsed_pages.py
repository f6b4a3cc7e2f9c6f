"""Each landed body is parsed once, and rich text is flattened only where a table keeps it."""

from __future__ import annotations

import os
import tempfile

from made_pages import issue, landed
from tracklake.operators.writes import TableStore
from tracklake.plans import children, pages, sync
from tracklake.plans.model import Tracker


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def _tracker(spark):
    text = {"type": "doc", "content": [{"type": "text", "text": "made up for this test"}]}
    return landed(
        spark, search=[(1, 1, [issue(1, "01T10:00")])],
        child=[(1, "comments", "ENG-1", 0, 200, {"comments": [{"id": "7", "body": text}]}), (1, "", "ENG-1", 0, 200, "[]"), (1, "comments", "ENG-1", 1, 200, "{")],
    )


def test_later_syncs_read_parsed_pages(spark):
    t = _tracker(spark)
    store = TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "tables"))
    sync.apply(t, store, tables=["comments"], batch="first")
    assert [r.body_text for r in store.read("comments").collect()] == ["made up for this test"]
    kept = store.pages(besides="second")
    assert "from_json" not in _plan(Tracker.from_pages(kept).children)
    assert {(r.resource, r.reason) for r in kept.where("table_name = 'issue_child_pages'").collect()} == {("comments", None), ("", "unparsable"), ("comments", "unparsable")}
    assert store.pages(besides="first") is None


def test_pages_count_only_once_they_are_applied(spark):
    store = TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "tables"))
    _, path = store.keep_pages(_tracker(spark).pages, "first")
    assert store.pages(besides="second") is None
    store.mark_applied(path)
    assert store.pages(besides="second").count() == 5


def test_pages_of_one_file_are_parsed_by_several_tasks(spark):
    smallest = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    t = landed(spark, search=[(run, 1, [issue(run, "01T10:00")]) for run in range(40)])
    store, had = TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "tables")), spark.conf.get(smallest)
    spark.conf.set(smallest, "1b")  # these few pages would fit one task
    try:
        kept, _ = store.keep_pages(t.pages.coalesce(1), "first")
    finally:
        spark.conf.set(smallest, had)
    issues = kept.where("resource = 'issues'")
    assert issues.count() == 40
    assert issues.select("_metadata.file_path").distinct().count() > 1


def test_quarantine_parses_each_page_once(spark):
    assert _plan(pages.quarantine_failed_pages(_tracker(spark))).count("Generate inline") <= 3  # one for each landed table


def test_landings_keep_rich_text_as_landed(spark):
    assert dict(children.comment_landings(_tracker(spark)).dtypes)["body_text"] == "variant"


def test_later_syncs_read_changelog_items_unnested_before(spark):
    """The history lands before the issue's own page; entries and statuses are made up for this test."""
    moved = {"field": "status", "from": "1", "to": "2"}
    entries = [{"id": "5", "created": "2025-03-01T10:00:00.000+0000", "items": [{"field": "labels"}, moved]}, {"id": "6", "created": "never"}]
    store = TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "tables"))
    names = ["issue_changelog", "issue_status_history"]
    sync.apply(landed(spark, child=[(1, "changelog", "ENG-1", 0, 200, {"values": entries})]), store, tables=names, batch="first")
    assert store.read("issue_status_history").isEmpty()
    sync.apply(landed(spark, search=[(1, 1, [issue(1, "01T10:00")])]), store, tables=names, batch="second")
    assert [(r.issue_id, r.changelog_id, r.item_index, r.to_status_id) for r in store.read("issue_status_history").collect()] == [(1, "5", 1, "2")]
    assert [(r.item_index, r.field_name) for r in store.read("issue_changelog").collect()] == [(0, "labels")]
    rejected = spark.read.parquet(f"{store.root}/rejected_entries/batch=second").collect()
    assert [(r.issue_id, r.changelog_id, r.reason) for r in rejected] == [(1, "6", "no readable time")]
    whole = sync.applied_tracker(store, store.applied(besides="third"))
    assert "variant" not in _plan(children.issue_status_history(whole))
