"""Landed pages with payloads made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from tracklake.plans.model import Tracker
from tracklake.sources.landing import LANDED_SCHEMAS, as_pages

START = dt.datetime(2025, 3, 1)
FIELDS = [{"id": "customfield_1", "name": "Sprint"}, {"id": "customfield_2", "name": "Story Points"}]


def landed(spark, search=(), child=(), fields=FIELDS):
    """``search`` has (run, hours, issue objects), ``child`` (run, resource, issue key, page, status, body), ``fields`` the field catalogue."""
    at = lambda hours: START + dt.timedelta(hours=hours)
    pages = {
        "search_pages": [(run, k, at(h), at(h), 200, json.dumps({"issues": objects}), "") for k, (run, h, objects) in enumerate(search)],
        "issue_child_pages": [(run, resource, key, page, at(run), at(run), status, body if isinstance(body, str) else json.dumps(body)) for run, resource, key, page, status, body in child],
        "catalog_pages": [(1, "fields", 0, START, START, 200, json.dumps(fields))],
    }
    return Tracker(spark, *(as_pages(spark.createDataFrame(rows, LANDED_SCHEMAS[name]), name) for name, rows in pages.items()))


def issue(number, updated, **fields):
    return {"id": str(number), "key": f"ENG-{number}", "fields": {"updated": f"2025-03-{updated}:00.000+0000", **fields}}
