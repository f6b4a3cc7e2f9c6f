"""Safety dashboard views and their data-quality checks.

Safety incident reports and corrective actions are ordinary issues in one
project; their dashboard fields are custom fields found by display name.
The name-to-id lookup uses the field-definition table (bounded by the site's
field configuration) and becomes literal map lookups on each issue's latest
version, so the views need no explode or shuffle of custom-field rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.json_values import display_value, is_missing
from tracklake.functions.times import as_of_literal, offset_date
from tracklake.plans import children, issues
from tracklake.plans.model import Tracker

# Classification seeded into the report-type lookup: report type -> indicator class.
SEED_REPORT_TYPES = [
    ("Injury", "Lagging"),
    ("Illness", "Lagging"),
    ("Property Damage", "Lagging"),
    ("First Aid", "Lagging"),
    ("Near Miss", "Leading"),
    ("Proactive Identification", "Leading"),
]

# Display names of the three dashboard fields, in output-column order.
DASHBOARD_FIELDS = {
    "safety_report_type": "Safety Report Type",
    "osha_recordable": "OSHA Recordable",
    "occurrence_text": "Date Time of Occurrence",
}

SAFETY_PROJECT = "SAFE"
REPORT_TYPE = "Report"
ACTION_TYPE = "Further Action"


def definition_ids(t: Tracker, names: list[str]) -> dict[str, list[str]]:
    """Field ids per display name from the field-definition table, ascending id order."""
    defs = children.custom_field_definitions(t).filter(F.col("field_name").isin(*names))
    got = defs.select("field_id", "field_name").collect()
    out: dict[str, list[str]] = {n: [] for n in names}
    for r in got:
        out[r.field_name].append(r.field_id)
    return {n: sorted(ids) for n, ids in out.items()}


def named_display(issue: Column, field_ids: list[str], rank_id: str | None) -> Column:
    """Display value of the lowest field id (among ``field_ids``) whose display value is not null."""
    picks = []
    for fid in field_ids:
        if fid == rank_id:
            continue
        v = issues.custom(issue, fid)
        picks.append(F.when(~is_missing(v), display_value(v)))
    return F.coalesce(*picks) if picks else F.lit(None).cast("string")


def pivot_columns(t: Tracker, names: dict[str, str] | None = None) -> tuple[list[str], list[Column]]:
    """The ids of the fields with these names, and one column of display values per name."""
    names = names or DASHBOARD_FIELDS
    ids = definition_ids(t, list(names.values()))
    rank = t.field_catalog.first_id("Rank")
    return sum(ids.values(), []), [named_display(F.col("issue"), ids[n], rank).alias(col) for col, n in names.items()]


def pivot_named_fields(t: Tracker, names: dict[str, str] | None = None) -> DataFrame:
    fields, columns = pivot_columns(t, names)
    return t.latest_with(*fields).select("issue_id", *columns)


def seed_lookup(lookup: DataFrame) -> DataFrame:
    """Stored lookup rows unchanged plus every seed type not already present (exact match)."""
    spark = lookup.sparkSession
    seeds = spark.createDataFrame(SEED_REPORT_TYPES, "report_type string, category string")
    missing = seeds.join(lookup.select("report_type"), "report_type", "left_anti")
    return lookup.select("report_type", "category").unionByName(missing)


def classify_by_lookup(t: Tracker, lookup: DataFrame) -> DataFrame:
    pivot = pivot_named_fields(t).filter(F.col("safety_report_type").isNotNull())
    seeded = seed_lookup(lookup).withColumnRenamed("report_type", "safety_report_type")
    out = pivot.join(seeded, "safety_report_type", "left")
    return out.select("issue_id", F.col("safety_report_type").alias("report_type"), "category")


def _issue_base(t: Tracker, issue_type: str, project_key: str, fields: list[str] = [], extra: list[Column] = []) -> DataFrame:
    """Hub columns of the latest versions of one project's issues of one type, and ``extra`` columns made of ``fields``."""
    latest = t.latest_with("summary", "assignee", "created", "status", "project", "issuetype", *fields)
    versions = latest.select("*", *extra)
    keep = tuple(versions.columns[len(latest.columns):])
    base = issues.issue_rows(versions, None, keep).select(
        "issue_id", "issue_key", "summary", "assignee_name", "created", "status", "status_category",
        "project_key", "issue_type", *keep,
    )
    return base.filter((F.col("project_key") == F.lit(project_key)) & (F.col("issue_type") == F.lit(issue_type)))


def safety_reports(t: Tracker, lookup: DataFrame, project_key: str = SAFETY_PROJECT, issue_type: str = REPORT_TYPE) -> DataFrame:
    base = _issue_base(t, issue_type, project_key, *pivot_columns(t))
    seeded = seed_lookup(lookup).select(F.col("report_type").alias("safety_report_type"), F.col("category").alias("leading_or_lagging"))
    rows = base.join(seeded, "safety_report_type", "left")
    created_date = F.to_date(F.col("created"))
    occurrence = offset_date(F.col("occurrence_text"))
    return rows.select(
        "issue_key",
        F.col("summary").alias("description"),
        created_date.alias("created_date"),
        "status",
        "status_category",
        "safety_report_type",
        "leading_or_lagging",
        "osha_recordable",
        occurrence.alias("occurrence_date"),
        F.datediff(created_date, occurrence).alias("days_to_report"),
    )


def further_actions(
    t: Tracker, as_of: str | dt.datetime = "2026-07-01 00:00:00", project_key: str = SAFETY_PROJECT,
    issue_type: str = ACTION_TYPE,
) -> DataFrame:
    base = _issue_base(t, issue_type, project_key)
    created_date = F.to_date(F.col("created"))
    is_open = F.when(
        F.col("status_category").isNotNull() & (F.col("status_category") != F.lit("Done")), F.lit(1)
    ).otherwise(F.lit(0))
    return base.select(
        "issue_key",
        F.col("summary").alias("description"),
        F.col("assignee_name").alias("assignee"),
        created_date.alias("created_date"),
        "status",
        "status_category",
        F.datediff(F.to_date(as_of_literal(as_of)), created_date).alias("age_days"),
        is_open.alias("is_open"),
    )


# ---------------------------------------------------------- quality checks
def _missing(c: str) -> Column:
    return F.sum(F.when(F.col(c).isNull(), F.lit(1)).otherwise(F.lit(0)))


def dq_population(reports: DataFrame) -> DataFrame:
    agg = reports.agg(
        F.count(F.lit(1)).alias("total_report_issues"),
        _missing("safety_report_type").cast("bigint").alias("missing_safety_report_type"),
        _missing("osha_recordable").cast("bigint").alias("missing_osha_recordable"),
        _missing("occurrence_date").cast("bigint").alias("missing_occurrence_date"),
    )
    pct = F.try_divide(F.lit(100.0).cast("decimal(4,1)") * F.col("missing_occurrence_date"), F.col("total_report_issues"))
    return agg.withColumn("pct_missing_occurrence_date", pct.cast("decimal(5,1)"))


GAP_LABELS = {
    "safety_report_type": "MISSING: Safety Report Type",
    "osha_recordable": "MISSING: OSHA Recordable",
    "occurrence_date": "MISSING: Date Time of Occurrence",
}


def dq_gaps(reports: DataFrame) -> DataFrame:
    cond = F.col("safety_report_type").isNull() | F.col("osha_recordable").isNull() | F.col("occurrence_date").isNull()
    gaps = [F.when(F.col(c).isNull(), F.lit(label)).alias(f"gap_{n}") for n, (c, label) in enumerate(GAP_LABELS.items(), 1)]
    return reports.filter(cond).select(
        "issue_key", "status", "created_date", "safety_report_type", "osha_recordable", "occurrence_date", *gaps
    ).orderBy(F.desc("created_date"))


def dq_unmapped_types(reports: DataFrame) -> DataFrame:
    return (
        reports.filter(F.col("safety_report_type").isNotNull() & F.col("leading_or_lagging").isNull())
        .groupBy("safety_report_type")
        .agg(F.count(F.lit(1)).alias("issue_count"))
    )


def dq_type_distribution(reports: DataFrame) -> DataFrame:
    return (
        reports.groupBy("safety_report_type", "leading_or_lagging")
        .agg(F.count(F.lit(1)).alias("issue_count"))
        .orderBy(F.asc_nulls_first("leading_or_lagging"), F.desc("issue_count"))
    )


def leading_lagging_monthly(reports: DataFrame) -> DataFrame:
    return (
        reports.withColumn("month", F.trunc("created_date", "month"))
        .groupBy("month", "leading_or_lagging")
        .agg(F.count(F.lit(1)).alias("reports"))
    )


def open_actions_by_assignee(actions: DataFrame) -> DataFrame:
    return actions.groupBy("assignee").agg(
        F.count(F.lit(1)).alias("total_actions"),
        F.sum(F.col("is_open")).cast("bigint").alias("open_actions"),
        F.max(F.when(F.col("is_open") == 1, F.col("age_days"))).alias("oldest_open_age_days"),
    )
