"""The safety views, their checks, and tables of custom fields, on payloads made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from made_pages import issue, landed
from tracklake.plans import children, issues, pages, safety

FIELDS = [{"id": f"customfield_{k}", "name": name, "custom": True, "schema": {"type": "any"}} for k, name in enumerate([
    "Safety Report Type", "OSHA Recordable", "Date Time of Occurrence", "Rank", "Order Number", "Order Number", "Sprint", "Total Cost ($)", "Qty", "Need Date", "Tags", "Team",
], 10)] + [{"id": "summary", "name": "Summary"}]


def report(number, created, kind=None, recordable=None, occurred=None, project="SAFE", issuetype="Report", category="To Do", **more):
    option = lambda x: x and {"value": x, "id": "1"}
    return issue(number, "20T10:00", **{
        "summary": f"report {number}", "created": f"2025-03-{created}:00.000+0000", "project": {"id": "1", "key": project}, "issuetype": {"name": issuetype},
        "status": {"name": "Now", "statusCategory": category and {"name": category}},
        "customfield_10": option(kind), "customfield_11": option(recordable), "customfield_12": occurred, "customfield_13": "0|abc", **more,
    })


@pytest.fixture(scope="module")
def made(spark):
    person = {"assignee": {"accountId": "a", "displayName": "Ann"}}
    objects = [
        report(1, "03T01:00", "Injury", "Yes", "2025-03-01T22:00:00.000-0700"),
        report(2, "04T01:00", "near miss", None, "2025-03-01"),
        report(3, "05T01:00", None, "No", "2025-03-06T10:00:00.000+0000"),
        report(4, "05T01:00", "Near Miss", "No", "2025-03-05T10:00:00.000Z"),
        report(5, "05T01:00", "Injury", project="ENG"),
        report(6, "05T01:00", issuetype="Further Action", **person), report(7, "01T01:00", issuetype="Further Action", category="Done", **person),
        report(8, "02T23:00", issuetype="Further Action", category=None),
        issue(9, "20T10:00", description={"type": "doc", "content": [{"content": [{"type": "text", "text": "see PO_12"}]}, {"content": [{"type": "text", "text": "3 and PO_9"}]}]},
              customfield_14=None, customfield_15={"value": "N-7"}, customfield_17=5.0, customfield_18=2, customfield_19="2025-04-02", customfield_20=["x", "y"],
              customfield_16=[{"id": 3, "name": "S3"}, {"id": 0, "name": "S0"}, {"id": 4}, {"id": 3}], customfield_21={"id": "t", "name": "Core"}),
    ]
    person = {"author": {"accountId": "b", "displayName": "Bo"}, "created": "2025-03-02T10:00:00.000+0100"}
    child = [
        (1, "worklogs", "ENG-1", 0, 200, {"worklogs": [{"id": "5", "timeSpentSeconds": 60, "timeSpent": "1m", "started": "2025-03-01T00:30:00.000+0100", "comment": {"type": "doc", "content": [{"type": "text", "text": "done"}]}, **person}, {"timeSpentSeconds": 1}]}),
        (1, "comments", "ENG-1", 0, 200, {"comments": [{"id": "6", "body": "hi", **person}]}),
        (1, "changelog", "ENG-1", 0, 200, {"values": [{"id": "7", "items": [{"field": "x"}, {"field": "status", "to": "3"}], **person}, {"items": []}, {"id": "8", "created": "soon"}]}),
        (1, "remote_links", "ENG-2", 0, 200, [{"id": 9, "object": {"url": "u", "title": "t"}}]), (1, "remote_links", "ENG-77", 0, 200, [{"id": 10, "object": {}}]),
    ]
    return landed(spark, [(1, 0, objects)], child, FIELDS), spark.createDataFrame([("Injury", "Leading"), ("Odd", "Lagging")], "report_type string, category string")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_reports_and_their_checks(made):
    reports, march = safety.safety_reports(*made), lambda day: dt.date(2025, 3, day)
    same = lambda k, day: (f"ENG-{k}", f"report {k}", march(day), "Now", "To Do")
    assert rows(reports) == [
        (*same(1, 3), "Injury", "Leading", "Yes", march(1), 2), (*same(2, 4), "near miss", None, None, None, None),
        (*same(3, 5), None, None, "No", march(6), -1), (*same(4, 5), "Near Miss", "Leading", "No", None, None),
    ]
    assert rows(safety.dq_population(reports)) == [(4, 1, 1, 2, Decimal("50.0"))]
    assert [(r.issue_key, r.gap_1, r.gap_2, r.gap_3) for r in safety.dq_gaps(reports).collect()][-1] == ("ENG-2", None, "MISSING: OSHA Recordable", "MISSING: Date Time of Occurrence")
    assert {r.issue_key: r.gap_1 for r in safety.dq_gaps(reports).collect()} == {"ENG-2": None, "ENG-3": "MISSING: Safety Report Type", "ENG-4": None}
    assert rows(safety.dq_unmapped_types(reports)) == [("near miss", 1)]
    assert rows(safety.dq_type_distribution(reports)) == sorted([(None, None, 1), ("near miss", None, 1), ("Injury", "Leading", 1), ("Near Miss", "Leading", 1)], key=repr)
    assert [r.leading_or_lagging for r in safety.dq_type_distribution(reports).collect()] == [None, None, "Leading", "Leading"]
    assert rows(safety.leading_lagging_monthly(reports)) == sorted([(march(1), "Leading", 2), (march(1), None, 2)], key=repr)
    empty = safety.dq_population(reports.limit(0)).first()
    assert (empty.total_report_issues, empty.missing_osha_recordable, empty.pct_missing_occurrence_date) == (0, None, None)


def test_further_actions(made):
    actions = safety.further_actions(made[0], "2025-03-11 12:00:00")
    assert {(r.issue_key, r.assignee, r.age_days, r.is_open) for r in actions.collect()} == {("ENG-6", "Ann", 6, 1), ("ENG-7", "Ann", 10, 0), ("ENG-8", None, 9, 0)}
    assert rows(safety.open_actions_by_assignee(actions)) == sorted([("Ann", 2, 1, 6), (None, 1, 0, None)], key=repr)


def test_lookup_keeps_edited_rows(made):
    t, lookup = made
    seeded = {r.report_type: r.category for r in safety.seed_lookup(lookup).collect()}
    assert seeded == {**dict(safety.SEED_REPORT_TYPES), "Injury": "Leading", "Odd": "Lagging"}
    assert rows(safety.classify_by_lookup(t, lookup)) == [(1, "Injury", "Leading"), (2, "near miss", None), (4, "Near Miss", "Leading"), (5, "Injury", "Leading")]
    assert [tuple(r) for r in safety.pivot_named_fields(t).where("issue_id in (1, 9)").orderBy("issue_id").collect()] == [(1, "Injury", "Yes", "2025-03-01T22:00:00.000-0700"), (9, None, None, None)]


def test_tables_of_custom_fields(made):
    t, _ = made
    values = {r.field_id[12:]: (r.value, r.value_display) for r in issues.custom_field_values(t).where("issue_id = 9").collect()}
    assert {k: v for k, v in values.items() if k not in ("16", "21")} == {
        "15": ('{"value":"N-7"}', "N-7"), "17": ("5.0", "5.0"), "18": ("2", "2"), "19": ("2025-04-02", "2025-04-02"), "20": ('["x","y"]', None),
    }
    assert values["16"][1] == "S3, S0" and values["21"][1] == "Core"
    assert {r.field_id for r in issues.custom_field_values(t).where("issue_id = 1").collect()} == {"customfield_10", "customfield_11", "customfield_12"}
    assert [tuple(r)[2:] for r in issues.issue_purchase_orders(t).collect()] == [("PO_123", "N-7", 5.0, 2.0, dt.date(2025, 4, 2), None, None, None, None)]
    assert {r.sprint_id for r in issues.issue_sprints(t).collect()} == {3, 4}
    assert ("Order Number", "customfield_15", '{"value":"N-7"}') in {tuple(r)[1:] for r in issues.field_by_name(t).collect()}
    assert rows(children.resolve_field(t, ["Order Number", "order number", "Team"])) == [("Order Number", "customfield_14"), ("Team", "customfield_21"), ("order number", None)]
    assert len(rows(children.custom_field_definitions(t))) == 13 and ("summary", "Summary", None) in rows(children.custom_field_definitions(t))


def test_child_records(made):
    t, _ = made
    at = dt.datetime(2025, 3, 2, 9)
    assert [tuple(r) for r in children.worklogs(t).collect()] == [(1, "ENG-1", "5", "b", "Bo", 60, "1m", dt.datetime(2025, 2, 28, 23, 30), at, None, "done")]
    assert [(r.comment_id, r.created) for r in pages.scan_comments(t).collect()] == [("6", at)]
    assert [(r.worklog_id, r.time_spent_seconds) for r in pages.scan_worklogs(t).orderBy("pos").collect()] == [("5", 60), (None, 1)]
    assert [(r.changelog_id, r.item_count) for r in pages.scan_changelog(t).orderBy("pos").collect()] == [("7", 2), (None, 0), ("8", 0)]
    assert {(r.issue_key, r.issue_id, r.url) for r in pages.scan_remote_links(t).collect()} >= {("ENG-2", 2, "u")}
    assert {(r.changelog_id, r.reason) for r in children.broken_changelog_entries(t).collect()} == {(None, "no id"), ("8", "no readable time")}
