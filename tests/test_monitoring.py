"""Run-log queries on made-up runs and against pandas over the landed run log."""

from __future__ import annotations

import datetime as dt

from landed_data import data_dir
from tracklake.plans import monitoring

SCHEMA = "log_id bigint, pipeline_name string, start_time timestamp_ntz, end_time timestamp_ntz, status string, rows_processed int, error_message string"
T = dt.datetime


def runs(spark):
    # made-up run log for the test
    rows = [
        (1, "tracker_sync", T(2026, 6, 29, 9), T(2026, 6, 29, 9, 30), "Success", 10, None),
        (2, "tracker_sync", T(2026, 6, 30, 9), T(2026, 6, 30, 10, 0, 59), "Success", 12, None),
        (3, "tracker_sync", T(2026, 6, 30, 11), None, "Failed", 0, "boom\nline two é"),
        (4, "tracker_sync", T(2026, 6, 30, 23), None, "Running", None, None),
        (5, "Tracker_Sync ", T(2026, 6, 30, 12), None, "Running", None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_minutes_since_success_counts_boundaries(spark):
    got = monitoring.minutes_since_success(runs(spark), as_of="2026-06-30 10:01:00").first()[0]
    assert got == 1


def test_success_rate_counts_running_against(spark):
    assert monitoring.success_rate(runs(spark), as_of="2026-07-01 00:00:00").first()[0] == 50.0


def test_stuck_runs_strictly_older_than_an_hour(spark):
    got = monitoring.stuck_runs(runs(spark), as_of="2026-07-01 00:00:00").collect()
    assert [r.log_id for r in got] == []
    got = monitoring.stuck_runs(runs(spark), as_of="2026-07-01 00:00:01").collect()
    assert [(r.log_id, r.running_minutes) for r in got] == [(4, 60)]


def test_close_stuck_runs_touches_only_stuck(spark):
    out = {r.log_id: r for r in monitoring.close_stuck_runs(runs(spark), as_of="2026-07-01 02:00:00").collect()}
    assert out[4].status == "Failed" and out[4].end_time == T(2026, 7, 1, 2)
    assert out[5].status == "Running"
    assert out[3].error_message == "boom\nline two é"


def test_recent_failures_against_pandas(spark):
    from tracklake.sources.landing import read_landed

    root = data_dir("sf0.01")
    df = read_landed(spark, root, "sync_runs")
    got = [r.log_id for r in monitoring.recent_failures(df).collect()]
    import pandas as pd

    p = pd.read_parquet(f"{root}/sync_runs.parquet")
    p = p[(p.pipeline_name == "tracker_sync") & (p.status == "Failed")].sort_values("log_id", ascending=False).head(20)
    assert got == list(p.log_id)


def test_queries_match_reference_sql(spark):
    import duckdb

    from tracklake import jobs

    for sf in ("sf0.01", "odd"):
        root = data_dir(sf)
        con = duckdb.connect()
        con.execute(f"CREATE VIEW sync_runs AS SELECT * FROM read_parquet('{root}/sync_runs.parquet')")
        for name, sql in monitoring.REFERENCE_SQL.items():
            expect = [tuple(r) for r in con.execute(sql).fetchall()]
            got = [tuple(r) for r in getattr(jobs, name)(spark, root).collect()]
            if name in ("run_durations", "rows_processed_series", "runs_per_day", "recent_failures"):
                assert got == expect, name
            else:
                assert sorted(got, key=repr) == sorted(expect, key=repr), name
        con.close()
