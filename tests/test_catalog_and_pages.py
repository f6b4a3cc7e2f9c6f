"""Catalogue tables, quarantine and per-run counts against slow Python versions."""

from __future__ import annotations

import pytest
from landed_data import data_dir
from tracklake.plans import children, pages, sync
from tracklake.plans.model import Tracker


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def landed(request, spark):
    root = data_dir(request.param)
    return root, Tracker.from_path(spark, root)


def _rounded(row) -> tuple:
    """A result row with floats rounded, as sums in another order differ in the last bits."""
    return tuple(round(x, 9) if isinstance(x, float) else x for x in row)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_scans_and_quarantine_match_reference_sql(spark, sf):
    import duckdb

    from tracklake import jobs

    root = data_dir(sf)
    con = duckdb.connect()
    for table in ("search_pages", "issue_child_pages", "catalog_pages"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    from tracklake.plans import analytics, children, issues

    issue_sql = {
        "issue_labels": issues.ISSUE_LABELS_SQL,
        "issue_hierarchy": issues.ISSUE_HIERARCHY_SQL,
        "issue_fix_versions": issues.ISSUE_FIX_VERSIONS_SQL,
        "issue_components": issues.ISSUE_COMPONENTS_SQL,
        "issue_changelog": children.ISSUE_CHANGELOG_SQL,
        "issue_status_history": children.ISSUE_STATUS_HISTORY_SQL,
        "status_transition_counts": analytics.STATUS_TRANSITION_COUNTS_SQL,
        "attach_children": children.ATTACH_CHILDREN_SQL,
        "issue_remote_links": children.ISSUE_REMOTE_LINKS_SQL,
        "changelog_field_churn": analytics.CHANGELOG_FIELD_CHURN_SQL,
        "worklog_hours_weekly": analytics.WORKLOG_HOURS_WEEKLY_SQL,
        "issue_team": issues.ISSUE_TEAM_SQL,
        "project": issues.PROJECT_SQL,
        "components": issues.COMPONENTS_SQL,
        "fix_versions": issues.FIX_VERSIONS_SQL,
        "sprints": issues.SPRINTS_SQL,
        "status_categories": children.STATUS_CATEGORIES_SQL,
        "issue_links": issues.ISSUE_LINKS_SQL,
        "issue_attachments": issues.ISSUE_ATTACHMENTS_SQL,
        "attachment_volume": analytics.ATTACHMENT_VOLUME_SQL,
        "cycle_time_by_project": analytics.CYCLE_TIME_BY_PROJECT_SQL,
        "sync_counts": sync.SYNC_COUNTS_SQL,
    }
    for name, sql in {**pages.REFERENCE_SQL, **issue_sql}.items():
        expect = sorted((_rounded(r) for r in con.execute(sql).fetchall()), key=repr)
        got = sorted((_rounded(r) for r in getattr(jobs, name)(spark, root).collect()), key=repr)
        assert got == expect, name
    con.close()
