"""Pipeline-health queries over the sync run log.

Every query filters one pipeline name exactly (case and spaces matter) and
takes its clock (``as_of``) or range (``lo``, ``hi``) as parameters, so a
result never depends on when it is computed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.times import as_of_literal, unit_diff

PIPELINE = "tracker_sync"
AS_OF = "2026-07-01 00:00:00"
RANGE = ("2025-01-01 00:00:00", "2026-07-01 00:00:00")
STUCK_AFTER_MINUTES = 60
STALE_AFTER_MINUTES = 90
CLOSE_MESSAGE = "Closed manually: no finish recorded"

RUN_COLUMNS = ["log_id", "pipeline_name", "start_time", "end_time", "status", "rows_processed", "error_message"]

Stamp = str | dt.datetime


def runs_of(runs: DataFrame, pipeline_name: str = PIPELINE) -> DataFrame:
    return runs.filter(F.col("pipeline_name") == F.lit(pipeline_name))


def _in_range(runs: DataFrame, lo: Stamp, hi: Stamp) -> DataFrame:
    return runs.filter(F.col("start_time").between(as_of_literal(lo), as_of_literal(hi)))


def last_run_status(runs: DataFrame, pipeline_name: str = PIPELINE) -> DataFrame:
    return runs_of(runs, pipeline_name).orderBy(F.desc("log_id")).limit(1).select("log_id", "status")


def minutes_since_success(runs: DataFrame, pipeline_name: str = PIPELINE, as_of: Stamp = AS_OF) -> DataFrame:
    last = runs_of(runs, pipeline_name).filter(F.col("status") == "Success").agg(F.max("end_time").alias("last_end"))
    return last.select(unit_diff("MINUTE", F.col("last_end"), as_of_literal(as_of)).cast("bigint").alias("minutes_since_success"))


def success_rate(runs: DataFrame, pipeline_name: str = PIPELINE, as_of: Stamp = AS_OF) -> DataFrame:
    since = as_of_literal(as_of) - F.make_dt_interval(F.lit(7))
    recent = runs_of(runs, pipeline_name).filter(F.col("start_time") >= since)
    agg = recent.agg(
        F.sum(F.when(F.col("status") == "Success", F.lit(1)).otherwise(F.lit(0))).alias("ok"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(F.try_divide(F.lit(100.0) * F.col("ok"), F.col("n")).cast("double").alias("success_rate_pct"))


def run_durations(runs: DataFrame, pipeline_name: str = PIPELINE, lo: Stamp = RANGE[0], hi: Stamp = RANGE[1]) -> DataFrame:
    sel = _in_range(runs_of(runs, pipeline_name), lo, hi)
    return sel.select(
        "log_id",
        F.col("start_time").alias("time"),
        unit_diff("SECOND", F.col("start_time"), F.col("end_time")).cast("bigint").alias("duration_seconds"),
    ).orderBy("time", "log_id")


def rows_processed_series(runs: DataFrame, pipeline_name: str = PIPELINE, lo: Stamp = RANGE[0], hi: Stamp = RANGE[1]) -> DataFrame:
    sel = _in_range(runs_of(runs, pipeline_name), lo, hi).filter(F.col("status") == "Success")
    return sel.select("log_id", F.col("start_time").alias("time"), "rows_processed").orderBy("time", "log_id")


def runs_per_day(runs: DataFrame, pipeline_name: str = PIPELINE, lo: Stamp = RANGE[0], hi: Stamp = RANGE[1]) -> DataFrame:
    sel = _in_range(runs_of(runs, pipeline_name), lo, hi)
    return (
        sel.groupBy(F.to_date("start_time").alias("day"))
        .agg(
            F.sum(F.when(F.col("status") == "Success", 1).otherwise(0)).cast("bigint").alias("successes"),
            F.sum(F.when(F.col("status") == "Failed", 1).otherwise(0)).cast("bigint").alias("failures"),
        )
        .orderBy("day")
    )


def recent_failures(runs: DataFrame, pipeline_name: str = PIPELINE, k: int = 20) -> DataFrame:
    failed = runs_of(runs, pipeline_name).filter(F.col("status") == "Failed")
    return failed.orderBy(F.desc("log_id")).limit(k).select(
        "log_id", "start_time", "end_time", "rows_processed", "error_message"
    )


def stuck_runs(runs: DataFrame, pipeline_name: str = PIPELINE, as_of: Stamp = AS_OF, minutes: int = STUCK_AFTER_MINUTES) -> DataFrame:
    now = as_of_literal(as_of)
    cutoff = now - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    stuck = runs_of(runs, pipeline_name).filter((F.col("status") == "Running") & (F.col("start_time") < cutoff))
    return stuck.select("log_id", "start_time", unit_diff("MINUTE", F.col("start_time"), now).cast("bigint").alias("running_minutes"))


def close_stuck_runs(
    runs: DataFrame, pipeline_name: str = PIPELINE, as_of: Stamp = AS_OF, message: str = CLOSE_MESSAGE,
) -> DataFrame:
    """Every run-log row, with stuck runs of the pipeline marked Failed at ``as_of`` with a message."""
    ids = stuck_runs(runs, pipeline_name, as_of).select("log_id", F.lit(True).alias("_stuck"))
    joined = runs.join(ids, "log_id", "left")
    stuck = F.coalesce(F.col("_stuck"), F.lit(False))
    return joined.select(
        "log_id", "pipeline_name", "start_time",
        F.when(stuck, as_of_literal(as_of)).otherwise(F.col("end_time")).alias("end_time"),
        F.when(stuck, F.lit("Failed")).otherwise(F.col("status")).alias("status"),
        "rows_processed",
        F.when(stuck, F.lit(message)).otherwise(F.col("error_message")).alias("error_message"),
    )


def run_alerts(runs: DataFrame, pipeline_name: str = PIPELINE, as_of: Stamp = AS_OF) -> DataFrame:
    """Alert rows: failed runs, stuck runs, and one stale alert when the last success is too old."""
    mine = runs_of(runs, pipeline_name)
    failed = mine.filter(F.col("status") == "Failed").select("log_id", F.lit("failed").alias("alert"))
    stuck = stuck_runs(runs, pipeline_name, as_of).select("log_id", F.lit("stuck").alias("alert"))
    since = minutes_since_success(runs, pipeline_name, as_of)
    stale = since.filter(F.col("minutes_since_success").isNull() | (F.col("minutes_since_success") > STALE_AFTER_MINUTES)).select(
        F.lit(None).cast("bigint").alias("log_id"), F.lit("stale").alias("alert")
    )
    return failed.unionByName(stuck).unionByName(stale)


# Reference SQL over a ``sync_runs`` table, with the default pipeline, as_of
# and range, stating what each query above returns (DuckDB dialect; minute and
# second differences there count unit boundaries crossed, as above).
LAST_RUN_STATUS_SQL = """
SELECT log_id, status FROM sync_runs WHERE pipeline_name = 'tracker_sync' ORDER BY log_id DESC LIMIT 1
"""
MINUTES_SINCE_SUCCESS_SQL = """
SELECT date_diff('minute', MAX(end_time), TIMESTAMP '2026-07-01 00:00:00') AS minutes_since_success
FROM sync_runs WHERE pipeline_name = 'tracker_sync' AND status = 'Success'
"""
SUCCESS_RATE_SQL = """
SELECT CAST(100.0 * SUM(CASE WHEN status = 'Success' THEN 1 ELSE 0 END) / NULLIF(COUNT(*), 0) AS DOUBLE) AS success_rate_pct
FROM sync_runs WHERE pipeline_name = 'tracker_sync' AND start_time >= TIMESTAMP '2026-06-24 00:00:00'
"""
RUN_DURATIONS_SQL = """
SELECT log_id, start_time AS time, date_diff('second', start_time, end_time) AS duration_seconds
FROM sync_runs WHERE pipeline_name = 'tracker_sync'
  AND start_time BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
ORDER BY start_time
"""
ROWS_PROCESSED_SERIES_SQL = """
SELECT log_id, start_time AS time, rows_processed
FROM sync_runs WHERE pipeline_name = 'tracker_sync' AND status = 'Success'
  AND start_time BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
ORDER BY start_time
"""
RUNS_PER_DAY_SQL = """
SELECT CAST(start_time AS DATE) AS day,
       CAST(SUM(CASE WHEN status = 'Success' THEN 1 ELSE 0 END) AS BIGINT) AS successes,
       CAST(SUM(CASE WHEN status = 'Failed' THEN 1 ELSE 0 END) AS BIGINT) AS failures
FROM sync_runs WHERE pipeline_name = 'tracker_sync'
  AND start_time BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
GROUP BY 1 ORDER BY 1
"""
RECENT_FAILURES_SQL = """
SELECT log_id, start_time, end_time, rows_processed, error_message
FROM sync_runs WHERE pipeline_name = 'tracker_sync' AND status = 'Failed' ORDER BY log_id DESC LIMIT 20
"""
STUCK_RUNS_SQL = """
SELECT log_id, start_time, date_diff('minute', start_time, TIMESTAMP '2026-07-01 00:00:00') AS running_minutes
FROM sync_runs WHERE pipeline_name = 'tracker_sync' AND status = 'Running'
  AND start_time < TIMESTAMP '2026-06-30 23:00:00'
"""

REFERENCE_SQL = {
    "last_run_status": LAST_RUN_STATUS_SQL,
    "minutes_since_success": MINUTES_SINCE_SUCCESS_SQL,
    "success_rate": SUCCESS_RATE_SQL,
    "run_durations": RUN_DURATIONS_SQL,
    "rows_processed_series": ROWS_PROCESSED_SERIES_SQL,
    "runs_per_day": RUNS_PER_DAY_SQL,
    "recent_failures": RECENT_FAILURES_SQL,
    "stuck_runs": STUCK_RUNS_SQL,
}
