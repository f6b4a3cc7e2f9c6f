"""Streaming alerts over the run log.

The run log is tiny (one row per sync attempt), so each micro-batch appends
its rows to a staging folder under its batch id and rewrites the alert table
from all staged runs.  A replayed batch rewrites the same staging folder, so
alerts never repeat however often the stream restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.plans import monitoring
from tracklake.sources.landing import LANDED_SCHEMAS


def stream_run_alerts(
    spark: SparkSession, runs_path: str, work_root: str, pipeline_name: str = monitoring.PIPELINE,
    as_of: str = monitoring.AS_OF, files_per_batch: int = 1,
) -> DataFrame:
    """Consume the run-log stream and return the current alerts (log_id, alert)."""
    staging = f"{work_root}/staging"
    alerts_path = f"{work_root}/alerts"
    schema = LANDED_SCHEMAS["sync_runs"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{staging}/batch={batch_id:010d}")
        runs = spark.read.schema(schema).parquet(staging)
        monitoring.run_alerts(runs, pipeline_name, as_of).write.mode("overwrite").parquet(alerts_path)

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(runs_path)
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{work_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("log_id bigint, alert string").parquet(alerts_path)
