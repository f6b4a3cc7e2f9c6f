"""The models, measured on records that they did not learn from."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landed_data import data_dir
from tracklake import jobs
from tracklake.plans import models


def test_report_types_of_reports_held_out(spark, small_dir):
    register = spark.read.parquet(f"{small_dir}/safety_register.parquet").where("report_type is not null")
    model = models.fit_report_types(register.where("report_id % 4 <> 0"))
    held_out = models.suggest_report_types(model, register.where("report_id % 4 = 0"))
    right = held_out.agg(F.avg((F.col("suggested_type") == F.col("report_type")).cast("int"))).first()[0]
    assert right > 0.8, right


def test_days_left_of_tickets_held_out(spark, small_dir):
    tickets = spark.read.parquet(f"{small_dir}/closed_tickets.parquet")
    learned, rest = (models.moments(models.ticket_histories(tickets.where(x))) for x in ("ticket_id % 4 <> 0", "ticket_id % 4 = 0"))
    mean = learned.agg(F.avg("log_days_left")).first()[0]
    error, plain = models.fit_days_left(learned).transform(rest).agg(
        F.avg(F.abs(F.col("prediction") - F.col("log_days_left"))), F.avg(F.abs(F.lit(mean) - F.col("log_days_left")))
    ).first()
    assert error < 0.8 * plain


def test_predictions_for_the_tracker(spark, small_dir):
    types = jobs.report_type_classifier(spark, small_dir).collect()
    open_reports = {r.issue_key for r in jobs.safety_reports(spark, small_dir).where("safety_report_type is null").collect()}
    assert {r.issue_key for r in types} == open_reports and all(0 < r.confidence <= 1 and r.suggested_type for r in types)
    days = jobs.resolution_days_model(spark, small_dir).collect()
    unresolved = jobs.issues_table(spark, small_dir).where(f"resolutiondate is null and created <= '{jobs.AS_OF}'")
    ages = {r.issue_id: r.age for r in unresolved.select("issue_id", F.expr(f"datediff('{jobs.AS_OF}', created) - 1").alias("age")).collect()}
    assert {r.issue_id for r in days} == set(ages) and all(r.predicted_days >= ages[r.issue_id] for r in days)


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_nothing_to_learn_from(spark, rows):
    assert models.fit_report_types(spark.createDataFrame(rows, "summary string, description string, report_type string")) is None
