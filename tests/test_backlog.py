"""Open issues by age against the daily snapshot of the day before."""

from __future__ import annotations

from collections import Counter

from tracklake import jobs


def test_age_bands_add_up_to_the_backlog(spark, odd_dir):
    rows = jobs.issue_age_buckets(spark, odd_dir).collect()
    assert len(rows) == len({(r.project_key, r.age_band) for r in rows})
    bands = Counter()
    for r in rows:
        bands[r.project_key] += r.open_issues
    backlog = {r.project_key: r.open_issues for r in jobs.daily_backlog_snapshot(spark, odd_dir, "2026-06-30", "2026-06-30").collect() if r.open_issues}
    assert bands == backlog
