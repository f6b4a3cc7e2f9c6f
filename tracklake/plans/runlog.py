"""The sync run log: one row per attempt, kept as an append-only event table.

Starting a run appends a ``Running`` event; finishing appends ``Success`` or
``Failed`` with the processed count and error.  The current log folds the
events per ``log_id``, the last event winning, so no row is ever updated in
place and a crash between the two events leaves a ``Running`` row for the
stuck-run alert to find.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.plans.model import latest_per_key

EVENT_SCHEMA = (
    "log_id bigint, pipeline_name string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "status string, rows_processed int, error_message string, seq int"
)
RUN_COLUMNS = ["log_id", "pipeline_name", "start_time", "end_time", "status", "rows_processed", "error_message"]


class RunLog:
    def __init__(self, spark: SparkSession, root: str, seed: DataFrame | None = None):
        """An event log under ``root``; ``seed`` (an existing run-log table) is read as history."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        self._started: dict[int, tuple[str, dt.datetime]] = {}

    def events(self) -> DataFrame:
        frames = []
        if self.seed is not None:
            frames.append(self.seed.select(*RUN_COLUMNS, F.lit(0).alias("seq")))
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path) and len(fs.listStatus(path)) > 0:
            frames.append(self.spark.read.schema(EVENT_SCHEMA).parquet(self.root))
        if not frames:
            return self.spark.createDataFrame([], EVENT_SCHEMA)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def current(self) -> DataFrame:
        """One row per attempt, its latest event."""
        return latest_per_key(self.events(), ["log_id"], ["seq"]).select(*RUN_COLUMNS)

    def _append(self, row: tuple) -> None:
        df = self.spark.createDataFrame([row], EVENT_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(self.root)

    def start(self, pipeline: str, at: dt.datetime | None = None) -> int:
        at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        top = self.events().agg(F.max("log_id")).first()[0]
        log_id = (top or 0) + 1
        self._append((log_id, pipeline, at, None, "Running", None, None, 1))
        self._started[log_id] = (pipeline, at)
        return log_id

    def finish(self, log_id: int, status: str, rows: int, error: str | None, at: dt.datetime | None = None) -> None:
        """Record the outcome; a failure to log never hides the sync's own outcome."""
        pipeline, started = self._started.get(log_id, (None, None))
        end = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            self._append((log_id, pipeline, started, end, status, rows, error, 2))
        except Exception:  # logging must not fail the run it describes
            pass
