"""Repair of stored events, coverage of sync runs and fields of responses, on payloads made up for the tests and on the landed tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import defaultdict

import pytest

from landed_data import data_dir
from made_pages import issue, landed
from tracklake.operators.writes import TableStore
from tracklake.plans import coverage, drift, repair
from tracklake.plans.model import Tracker
from tracklake.sources.landing import LANDED_SCHEMAS, read_landed


def new_store(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return TableStore(spark, os.path.join(folder, "tables")), os.path.join(folder, "repairs")


def test_repair_follows_edits_and_deletions(spark):
    files = lambda **names: {"attachment": [{"id": k, "filename": v} for k, v in names.items()]}
    link = lambda number, other: {"id": number, "type": {"name": "Blocks"}, "outwardIssue": {"id": other, "key": f"ENG-{other}"}}
    first = [issue(1, "01T10:00", **files(a="old", b="same"), issuelinks=[link("5", "2"), link("6", "3")]), issue(2, "01T10:00", **files(c="kept"))]
    later = [issue(1, "02T10:00", **files(a="new", b="same"), issuelinks=[link("6", "3")]), issue(2, "01T09:00", **files(c="stale"))]
    comment = lambda number, text: {"id": number, "body": text}
    comments = lambda total, *found: {"total": total, "comments": list(found)}
    move = lambda to: {"field": "status", "to": to}
    entry = lambda *items: {"values": [{"id": "h", "created": "2025-03-01T10:00:00.000+0000", "items": list(items)}]}
    child = [
        (1, "comments", "ENG-1", 0, 200, comments(3, comment("x", "one"), comment("y", "two"), comment("z", "three"))),
        (2, "comments", "ENG-1", 0, 200, comments(2, comment("x", "one"), comment("y", "edited"), comment("y", "two"), comment("y", "edited again"))),
        (1, "comments", "ENG-2", 0, 200, comments(1, comment("v", "stays"))),
        (2, "comments", "ENG-2", 0, 200, comments(5, comment("w", "of a load that is not complete"))),
        (1, "worklogs", "ENG-1", 0, 200, {"worklogs": [{"id": "t", "timeSpentSeconds": 5}]}), (2, "worklogs", "ENG-1", 0, 200, {"total": 0, "worklogs": []}),
        (1, "changelog", "ENG-1", 0, 200, entry(move("1"), {"field": "rank", "to": "9"}, move("3"))), (2, "changelog", "ENG-1", 0, 200, entry(move("2"), {"field": "rank", "to": "9"})),
        (1, "remote_links", "ENG-2", 0, 200, [{"id": 8, "object": {"title": "t", "url": "u"}}]), (2, "remote_links", "ENG-2", 0, 404, "[]"),
    ]
    t = landed(spark, [(1, 1, first), (2, 2, later)], child)
    store, report = new_store(spark)
    got = {tuple(r) for r in repair.repair_event_tables(t, store, report).collect()}
    assert got == {
        ("issue_attachments", 1, "a", None, "correct"), ("issue_links", 1, "5", None, "remove"), ("comments", 1, "y", None, "correct"), ("comments", 1, "z", None, "remove"), ("comments", 2, "w", None, "remove"),
        ("worklogs", 1, "t", None, "remove"), ("issue_status_history", 1, "h", 0, "correct"), ("issue_status_history", 1, "h", 2, "remove"),
    }
    texts = {r.comment_id: r.body_text for r in store.read("comments").collect()}
    assert texts == {"x": "one", "y": "edited again", "v": "stays"}
    assert store.read("worklogs").count() == 0 and [r.to_status_id for r in store.read("issue_status_history").collect()] == ["2"]
    assert repair.repair(t, store, f"{report}_again").count() == 0


def test_second_repair_of_landed_tables_finds_nothing(spark):
    t = Tracker.from_path(spark, data_dir("odd"))
    store, report = new_store(spark)
    found = repair.repair_event_tables(t, store, report).collect()
    assert len({r[:4] for r in found}) == len(found) > 0
    assert repair.repair(t, store, f"{report}_again").count() == 0


def covered(pages):
    """Coverage by going through all minutes that matter, one run at a time."""
    runs = defaultdict(list)
    for page in pages:
        runs[page[0]].append(page)
    spans = {}
    for run, own in runs.items():
        good = {}
        for _, number, fetched, _, status, body, _ in own:
            try:
                page = json.loads(body) if status == 200 else None
            except ValueError:
                page = None
            if page is not None:
                good.setdefault(number, []).append((fetched, page.get("isLast") is True or not page.get("nextPageToken") or not page.get("issues")))
        number = 0
        while number in good and not any(last for _, last in good[number]):
            number += 1
        start = min(dt.datetime.fromisoformat(page[6].split('"')[1]) for page in own)
        spans[run] = start, min((f for pages in good.values() for f, _ in pages), default=None), number in good
    whole = [(s, e) for s, e, complete in spans.values() if complete]
    result = {}
    for run, (start, end, complete) in spans.items():
        gap = missing = None
        if complete:
            at = max((e for _, e in whole if e < end), default=start)
            gap, missing = max((start - at).total_seconds(), 0.0), 0.0
            while at < start:
                reach = max((e for s, e in whole if s <= at < e), default=None)
                step = reach or min([s for s, e in whole if at < s < e] + [start])
                missing += 0 if reach else (min(step, start) - at).total_seconds()
                at = step
        result[run] = start, end, complete, gap, missing and round(missing, 6)
    return result


def coverage_of(frame):
    return {r.extract_id: tuple(r)[1:] for r in coverage.sync_coverage(frame).collect()}


def test_coverage(spark):
    day = lambda d, hour=0: dt.datetime(2025, 3, d, hour)
    page = lambda run, number, start, end, status=200, **body: (run, number, end, end, status, json.dumps(body), f'updated >= "{start:%Y-%m-%d %H:%M}" ORDER BY updated ASC')
    more = {"isLast": False, "nextPageToken": "t", "issues": [{}]}
    pages = [
        page(1, 0, day(1), day(2), isLast=True, issues=[{}]),
        page(2, 1, day(4), day(5, 1), issues=[{}]), page(2, 0, day(4), day(5), **more), page(2, 0, day(4), day(5), **more),  # two days after run 1
        page(3, 0, day(3), day(6), isLast=False, nextPageToken="t", issues=[]),  # covers half of that gap
        page(4, 0, day(1), day(7), **more), page(4, 2, day(1), day(7), isLast=True),  # lacks a page
        page(5, 0, day(1), day(7), **more), page(5, 1, day(1), day(7), status=500),
        page(6, 0, day(1), day(8), status=500),
        page(7, 0, day(9), day(10), isLast=True), page(8, 0, day(12), day(11), isLast=True),  # ends before its window
    ]
    got = coverage_of(spark.createDataFrame(pages, LANDED_SCHEMAS["search_pages"]))
    hours = {run: tuple(x if x is None else x / 3600 for x in row[3:]) for run, row in got.items()}
    assert hours == {1: (0, 0), 2: (48, 24), 3: (0, 0), 4: (None, None), 5: (None, None), 6: (None, None), 7: (72, 72), 8: (48, 48)}
    assert got == covered(pages) and got[6][:3] == (day(1), None, False)
    assert coverage_of(spark.createDataFrame([], LANDED_SCHEMAS["search_pages"])) == {}


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_coverage_of_landed_runs(spark, sf):
    pages = read_landed(spark, data_dir(sf), "search_pages")
    assert coverage_of(pages) == covered(map(tuple, pages.collect()))


def test_fields_of_responses(spark):
    at = lambda d: dt.datetime(2025, 3, d)
    search = [(1, 0, at(1), at(landing), 200, '{"issues": [{"id": 1, "a.b": null}, {"id": "1", "x": [[true]]}]}', "q") for landing in (1, 1, 2)]
    search += [(2, 0, at(3), at(3), 200, '{"issues": [{"id": 2.5}, {"id": {}}]}', "q"), (3, 0, at(4), at(4), 200, '{"issues": [', "q"), (3, 0, at(4), at(4), 500, "{}", "q"), (3, 0, at(4), at(4), 200, None, "q")]
    child = [(1, "remote_links", "K", 0, at(1), at(1), 200, "[]"), (1, "remote_links", "L", 0, at(2), at(1), 200, "[]"), (1, "comments", "L", 0, at(2), at(1), 200, "[] and more")]
    tables = {"search_pages": search, "issue_child_pages": child, "catalog_pages": []}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in drift.payload_schema_drift(*(spark.createDataFrame(rows, LANDED_SCHEMAS[name]) for name, rows in tables.items())).collect()}
    both, once = (at(1), at(3)), (1, 1, at(1), at(1))
    assert got == {
        ("issues", "", "object"): (2, 2, *both), ("issues", ".issues", "array"): (2, 2, *both), ("issues", ".issues[]", "object"): (4, 2, *both),
        ("issues", ".issues[].id", "number"): (2, 2, *both), ("issues", ".issues[].id", "string"): once, ("issues", ".issues[].id", "object"): (1, 1, at(3), at(3)),
        ("issues", ".issues[].a.b", "null"): once, ("issues", ".issues[].x", "array"): once, ("issues", ".issues[].x[]", "array"): once, ("issues", ".issues[].x[][]", "boolean"): once,
        ("remote_links", "", "array"): (2, 1, at(1), at(2)),
    }


def test_fields_of_landed_responses(spark):
    import duckdb

    got = {(r.source, r.path, r.kind): r.occurrences for r in drift.payload_schema_drift(*(read_landed(spark, data_dir("odd"), name) for name in ("search_pages", "issue_child_pages", "catalog_pages"))).collect()}
    objects = duckdb.sql(f"""SELECT sum(json_array_length(body, '$.issues')) FROM (
        SELECT DISTINCT * EXCLUDE landed_at FROM read_parquet('{data_dir("odd")}/search_pages.parquet') WHERE http_status = 200 AND json_valid(body))""").fetchall()[0][0]
    assert got["issues", ".issues[]", "object"] == objects
