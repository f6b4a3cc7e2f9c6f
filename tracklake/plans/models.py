"""Models over the tracker's tables: types for untyped safety reports, days until open issues are resolved."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.json_values import rich_text
from tracklake.functions.times import as_of_literal, days_between
from tracklake.plans import children, issues, safety
from tracklake.plans.model import Tracker


# ------------------------------------------------------ types of safety reports
def reports(t: Tracker) -> DataFrame:
    """``issue_key, summary, description, report_type`` of the tracker's safety reports."""
    fields, columns = safety.pivot_columns(t)
    description = rich_text(issues.field(F.col("issue"), "description")).alias("description")
    base = safety._issue_base(t, safety.REPORT_TYPE, safety.SAFETY_PROJECT, ["description", *fields], [*columns, description])
    return base.select("issue_key", "summary", "description", F.col("safety_report_type").alias("report_type"))


def _with_text(rows: DataFrame) -> DataFrame:
    return rows.withColumn("text", F.concat_ws(" ", "summary", "description"))


def fit_report_types(typed: DataFrame) -> PipelineModel | None:
    """Learn ``report_type`` from ``summary`` and ``description``; None without a typed report."""
    typed = _with_text(typed.where("report_type is not null"))
    if typed.isEmpty():
        return None
    indexer = StringIndexer(inputCol="report_type", outputCol="label").fit(typed)
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"(?U)\W+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 15),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, family="multinomial"),
        IndexToString(inputCol="prediction", outputCol="suggested_type", labels=indexer.labels),
    ]).fit(indexer.transform(typed))


def suggest_report_types(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``suggested_type`` and the ``confidence`` in it."""
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    return model.transform(_with_text(rows)).select(*rows.columns, "suggested_type", confidence)


def report_type_classifier(t: Tracker, register: DataFrame) -> DataFrame:
    """``issue_key, suggested_type, confidence`` for safety reports without a type.

    Learns from the tracker's typed reports and from ``register``, older reports
    with the columns ``summary``, ``description`` and ``report_type``.
    """
    found, columns = reports(t), ["summary", "description", "report_type"]
    model = fit_report_types(found.select(*columns).union(register.select(*columns)))
    if model is None:
        return t.spark.createDataFrame([], "issue_key string, suggested_type string, confidence double")
    return suggest_report_types(model, found.where("report_type is null")).select("issue_key", "suggested_type", "confidence")


# ------------------------------------------------------ days to resolution
TRAITS = ["project_key", "issue_type", "priority"]
HISTORY = [*TRAITS, "n_labels", "created", "resolved", "moves"]


def issue_histories(t: Tracker) -> DataFrame:
    """Traits, times and status moves of every issue, with ``issue_id`` and ``issue_key``."""
    moves = children.issue_status_history(t).groupBy("issue_id").agg(F.collect_list("changed_at").alias("moves"))
    labels = F.coalesce(F.size(F.from_json("labels", "array<string>")), F.lit(0)).alias("n_labels")
    return issues.issues(t).select("issue_id", "issue_key", *TRAITS, labels, "created", F.col("resolutiondate").alias("resolved")).join(moves, "issue_id", "left")


def ticket_histories(tickets: DataFrame) -> DataFrame:
    """The same of closed tickets of an older tracker, whose ``moves`` have a ``moved_at``."""
    return tickets.select(
        *TRAITS, F.coalesce(F.size("labels"), F.lit(0)).alias("n_labels"), F.col("created").cast("timestamp_ntz"), F.col("resolved").cast("timestamp_ntz"),
        F.col("moves.moved_at").cast("array<timestamp_ntz>").alias("moves"),
    )


def moments(histories: DataFrame) -> DataFrame:
    """Finished issues as they stood when created and after each move, with the days that were left then.

    A model that learns from whole histories would know more of them than an open issue can tell.
    """
    before_end = F.filter(F.coalesce("moves", F.array().cast("array<timestamp_ntz>")), lambda at: (at > F.col("created")) & (at < F.col("resolved")))
    stages = histories.where("resolved >= created").select("*", F.posexplode(F.concat(F.array("created"), F.array_sort(before_end))).alias("n_moves", "at"))
    return _features(stages).withColumn("log_days_left", F.log1p(days_between(F.col("at"), F.col("resolved"))))


def _features(stages: DataFrame) -> DataFrame:
    traits = [F.coalesce(c, F.lit("(none)")).alias(c) for c in TRAITS]
    kept = [c for c in stages.columns if c not in TRAITS]
    return stages.select(*kept, *traits, F.log1p(F.greatest(days_between(F.col("created"), F.col("at")), F.lit(0.0))).alias("log_age"))


def fit_days_left(finished: DataFrame) -> PipelineModel | None:
    """Learn the days left from :func:`moments`, on a log scale; None without any."""
    if finished.isEmpty():
        return None
    return Pipeline(stages=[
        *[StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in TRAITS],
        OneHotEncoder(inputCols=[f"{c}_ix" for c in TRAITS], outputCols=[f"{c}_vec" for c in TRAITS], handleInvalid="keep"),
        VectorAssembler(inputCols=[*[f"{c}_vec" for c in TRAITS], "n_labels", "n_moves", "log_age"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_days_left", regParam=0.001, maxIter=50),
    ]).fit(finished)


def resolution_days_model(t: Tracker, tickets: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """``issue_id, issue_key, predicted_days``: days from creation to resolution of issues open at ``as_of``.

    They are the issue's age and the days that the model expects to be left.
    Learns from the tracker's finished issues and from closed ``tickets``.
    """
    found = issue_histories(t)
    model = fit_days_left(moments(found.select(*HISTORY).union(ticket_histories(tickets).select(*HISTORY))))
    if model is None:
        return t.spark.createDataFrame([], "issue_id bigint, issue_key string, predicted_days double")
    now = as_of_literal(as_of)
    so_far = F.coalesce(F.size(F.filter("moves", lambda at: at <= now)), F.lit(0))
    open_issues = found.where(F.col("resolved").isNull() & (F.col("created") <= now)).withColumns({"at": now, "n_moves": so_far})
    left = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return model.transform(_features(open_issues)).select("issue_id", "issue_key", (days_between(F.col("created"), F.col("at")) + left).alias("predicted_days"))
