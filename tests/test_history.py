"""Version history, completeness of child collections, burndown and resync, on payloads made up for the tests and on the landed tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from landed_data import data_dir
from made_pages import issue, landed
from tracklake.operators.writes import TableStore
from tracklake.plans import history, resync, sync
from tracklake.plans.issues import issues
from tracklake.plans.model import Tracker
from tracklake.tables import TABLES

@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_version_history_against_sql(spark, sf):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW search_pages AS SELECT * FROM read_parquet('{data_dir(sf)}/search_pages.parquet')")
    t = Tracker.from_path(spark, data_dir(sf))
    got = history.issue_version_history(t).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(con.execute(history.ISSUE_VERSION_HISTORY_SQL).fetchall(), key=repr)
    last = {(r.issue_id, r.status, r.assignee_account_id) for r in got if r.valid_to is None}
    assert last == {tuple(r) for r in issues(t).where("updated is not null").select("issue_id", "status", "assignee_account_id").collect()}


def test_values_that_come_back_begin_a_new_period(spark):
    status = lambda name: {"status": {"name": name}}
    first, again = [issue(1, "01T10:00", **status("Open")), issue(1, "02T10:00", **status("Open"))], [issue(1, "03T10:00", **status("Done")), issue(1, "04T10:00", **status("Open"))]
    t = landed(spark, [(1, 0, first), (2, 50, first + again), (1, 0, first), (3, 60, [issue(1, "03T10:00", **status("Closed"))])])
    got = [(r.valid_from.day, r.valid_to and r.valid_to.day, r.status, r.versions) for r in history.issue_version_history(t).orderBy("valid_from").collect()]
    assert got == [(1, 3, "Open", 2), (3, 4, "Closed", 1), (4, None, "Open", 1)]


def test_missing_child_records(spark):
    found = [issue(1, "01T10:00"), issue(2, "01T10:00")]
    entries = lambda *ids, total=None: {"total": total, "values": [{"id": x} for x in ids]}
    whole = [(run, r, key, 0, 200, [] if r == "remote_links" else {r: []}) for run in (1, 2) for key in ("ENG-1", "ENG-2") for r in ("comments", "worklogs", "remote_links")]
    child = [x for x in whole if x[:3] not in ((1, "comments", "ENG-1"), (2, "remote_links", "ENG-2"))] + [
        (1, "changelog", "ENG-1", 0, 200, entries("a", "b", "b", total=3)), (1, "changelog", "ENG-1", 1, 500, "oops"), (1, "changelog", "ENG-2", 0, 200, entries("c", total=1)),
        (2, "changelog", "ENG-1", 0, 200, entries("a", "b", total=3)), (2, "changelog", "ENG-1", 1, 200, entries("d", None, total=3)), (2, "changelog", "ENG-2", 0, 200, '{"values": [{'),
        (1, "comments", "ENG-1", 0, 404, ""), (2, "changelog", "ENG-9", 0, 200, entries(total=5)),
    ]
    got = {tuple(r) for r in history.missing_child_records(landed(spark, [(1, 1, found), (2, 2, found)], child)).collect()}
    assert got == {(1, "ENG-1", "changelog", 3, 2, True), (1, "ENG-1", "comments", None, 0, True), (2, "ENG-2", "changelog", None, 0, False), (2, "ENG-2", "remote_links", None, 0, False)}


def test_sprint_burndown(spark):
    sprint = {"id": 7, "name": "S", "startDate": "2025-03-02T09:00:00.000+0000", "endDate": "2025-03-06T09:00:00.000+0000"}
    other = {**sprint, "id": 8, "startDate": "2025-03-05T00:00:00.000+0000", "endDate": "2025-03-05T01:00:00.000+0000"}
    state = lambda done, points, *sprints: {"status": {"statusCategory": {"name": "Done" if done else "To Do"}}, "customfield_1": list(sprints), "customfield_2": points}
    objects = [
        issue(1, "01T10:00", **state(False, 3.0, sprint, sprint)), issue(1, "04T10:00", **state(False, 3.0, sprint)), issue(1, "04T23:00", **state(True, 3.0, sprint)),
        issue(2, "03T10:00", **state(False, 5, sprint)), issue(2, "05T10:00", **state(False, 5, other)), issue(3, "03T10:00", **state(False, None, sprint)),
    ]
    got = sorted((r.sprint_id, r.day.day, r.open_issues, r.done_issues, r.open_points) for r in history.sprint_burndown(landed(spark, [(1, 200, objects)]), "2025-03-06 00:00:00").collect())
    assert got == [(7, 2, 1, 0, 3.0), (7, 3, 3, 0, 8.0), (7, 4, 2, 1, 5.0), (7, 5, 1, 1, 0.0), (8, 5, 1, 0, 5.0)]


def test_people(spark):
    who = lambda account, name: {"accountId": account, "displayName": name}
    made = lambda day: f"2025-03-{day}T12:00:00.000+0200"
    objects = [
        issue(1, "05T10:00", assignee=who("a", "Ann"), reporter=who("b", "Bo"), created=made("01"), attachment=[{"author": who("c", None), "created": made("04")}]),
        issue(2, "05T10:00", assignee=who("a", "Ann"), reporter=who("", "Nobody"), created=made("02"), status={"statusCategory": {"name": "Done"}}),
    ]
    later = [issue(3, "04T10:00", assignee=who("a", "Anne"), reporter=None, created=made("09"))]
    child = [(5, "comments", "ENG-9", 0, 200, {"comments": [{"author": who("b", None), "created": made("07")}, {"author": who("d", "Di"), "created": "?"}]})]
    got = {r.account_id: tuple(r)[1:] for r in history.people(landed(spark, [(1, 0, objects), (2, 9, later)], child)).collect()}
    day = lambda d: dt.datetime(2025, 3, d, 10)
    assert got == {"a": ("Anne", None, 2), "b": ("Bo", day(7), 0), "c": (None, day(4), 0), "d": ("Di", None, 0)}


def test_hierarchy_rollup(spark):
    below = lambda number, parent, **more: issue(number, "05T10:00", parent={"id": str(parent), "key": "P"}, timeoriginalestimate=10 ** (number % 10), **more)
    chain = [below(k, k + 1) for k in range(1, 6)]  # 1 below 2 below ... below 6, which isn't landed
    cycle = [below(11, 12, timespent=5), below(12, 13), below(13, 11, status={"statusCategory": {"name": "Done"}}), below(14, 14)]
    got = {r.issue_id: tuple(r)[1:5] for r in history.hierarchy_rollup(landed(spark, [(1, 0, chain + cycle)])).collect()}
    assert got == {
        **{k: (k - 1, 0, sum(10**j for j in range(1, k)), 0) for k in range(2, 7)},
        11: (2, 1, 1100, 0), 12: (2, 1, 1010, 5), 13: (2, 0, 110, 5), 14: (0, 0, 0, 0),
    }


def test_upgrade_keeps_nulls_of_rows_not_synced_again(spark):
    project = lambda number: {"project": {"id": number, "key": "ENG"}, "duedate": "2025-04-01"}
    old, new = [issue(1, "01T10:00", **project("5")), issue(2, "05T10:00", **project("5"))], [issue(2, "04T10:00", **project("6")), issue(3, "09T10:00", **project("6"))]
    t = landed(spark, [(1, 0, old), (2, 240, new), (3, 250, [issue(1, "01T10:00", **project("7"))])])
    got = {r.issue_id: (r.updated.day, r.project_id) for r in resync.upgrade_stored_issues(t, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "2025-03-05 00:00:00").collect()}
    assert got == {1: (1, 7), 2: (5, None), 3: (9, 6)}
    table = issues(t)
    assert resync.add_columns(table).schema == table.schema


def test_resync_reports_what_changed(spark):
    t = Tracker.from_path(spark, data_dir("odd"))
    store = TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "tables"))
    got = {r.table_name: r for r in resync.resync_stored_tables(t, store).collect()}
    early, late = sync.split_runs(t, "2026-01-01 00:00:00", t.search.unionByName(t.children).unionByName(t.catalogs))
    before, after = sync.build_tables(early), sync.build_tables(t)
    assert set(got) == set(after)
    for name in ("issues", "statuses", "issue_labels", "comments", "sprints", "issue_hierarchy"):
        old, new = ({tuple(r[k] for k in TABLES[name].key): tuple(r) for r in x[name].collect()} for x in (before, after))
        changed = sum(new[k] != old[k] for k in old.keys() & new.keys())
        assert tuple(got[name])[1:] == (len(old), len(new.keys() - old.keys()), changed, len(old.keys() - new.keys()), len(new)), name
    assert sum(r.updated for r in got.values()) and sum(r.inserted for r in got.values())
    stored = sync.stored_tables(store)
    sync.apply(late, store, batch="again")
    assert resync.table_changes(stored, sync.stored_tables(store)).agg(F.sum(F.expr("inserted + updated + deleted"))).first()[0] == 0


def test_totals_are_read_once_a_page(spark, odd_dir):
    plan = history.child_collections(Tracker.from_path(spark, odd_dir))._jdf.queryExecution().optimizedPlan().toString()
    reads = [line for line in plan.splitlines() if "get_json_object" in line]
    assert reads and all("Generate" in line for line in reads)
