"""Analytics over the normalised tables: flow, effort, purchasing, activity, graphs.

Each function takes the tables it reads as DataFrames (as built by the
table builders or read back from a store), so it runs the same on a fresh
build or on stored tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.times import days_between, seconds_between
from tracklake.operators.graph import connected_components, root_ancestor
from tracklake.plans.children import ISSUE_CHANGELOG_SQL, ISSUE_STATUS_HISTORY_SQL, WORKLOGS_SQL
from tracklake.plans.issues import ISSUE_ATTACHMENTS_SQL
from tracklake.plans.model import ISSUE_VERSIONS_SQL


def status_dwell_times(history: DataFrame) -> DataFrame:
    """Time each issue spent in each status it entered.

    Rows are ordered per issue by (changed_at, changelog id as a number,
    item index) and each row is left when the next one starts.  To keep one
    hot issue from landing in a single task, the ordering window runs per
    (issue, day); the last row of each day looks up the first row of the
    issue's next non-empty day through a second, much smaller window over the
    per-day first rows.
    """
    rows = history.select(
        "issue_id", "changelog_id", "item_index", F.col("to_status_id").alias("status_id"),
        F.col("changed_at").alias("entered_at"),
        F.col("changelog_id").try_cast("decimal(38,0)").alias("_cl"),
        F.to_date("changed_at").alias("_day"),
    )
    order = [F.col("entered_at").asc_nulls_first(), F.col("_cl").asc_nulls_first(), F.col("changelog_id"), F.col("item_index")]
    in_day = Window.partitionBy("issue_id", "_day").orderBy(*order)
    rows = rows.withColumn("_next", F.lead("entered_at").over(in_day)).withColumn(
        "_last", F.lead(F.lit(1)).over(in_day).isNull()
    )
    firsts = rows.groupBy("issue_id", "_day").agg(
        F.min(F.struct(F.col("entered_at"), F.col("_cl"), F.col("changelog_id"), F.col("item_index"))).getField("entered_at").alias("_first")
    )
    by_day = Window.partitionBy("issue_id").orderBy(F.col("_day").asc_nulls_first())
    firsts = firsts.withColumn("_next_day_first", F.lead("_first").over(by_day)).withColumn(
        "_has_next_day", F.lead(F.lit(1)).over(by_day).isNotNull()
    )
    joined = rows.join(
        firsts.select("issue_id", "_day", "_next_day_first", "_has_next_day"),
        (rows["issue_id"] == firsts["issue_id"]) & rows["_day"].eqNullSafe(firsts["_day"]),
        "left",
    ).drop(firsts["issue_id"]).drop(firsts["_day"])
    left_at = F.when(F.col("_last") & F.col("_has_next_day"), F.col("_next_day_first")).when(~F.col("_last"), F.col("_next"))
    out = joined.select("issue_id", "changelog_id", "item_index", "status_id", "entered_at", left_at.alias("left_at"))
    return out.withColumn("dwell_seconds", seconds_between(F.col("entered_at"), F.col("left_at")))


def cycle_time_by_project(issues: DataFrame) -> DataFrame:
    done = issues.filter(F.col("created").isNotNull() & F.col("resolutiondate").isNotNull())
    return done.groupBy("project_key").agg(
        F.count(F.lit(1)).alias("resolved_issues"),
        F.avg(days_between(F.col("created"), F.col("resolutiondate"))).alias("mean_cycle_days"),
    )


# Reference SQL (DuckDB dialect): resolved issues and mean cycle days per current project.
CYCLE_TIME_BY_PROJECT_SQL = f"""
WITH hub AS (
    SELECT * FROM ({ISSUE_VERSIONS_SQL}
        SELECT json_extract_string(rec, '$.fields.project.key') AS project_key,
               timezone('UTC', try_strptime(json_extract_string(rec, '$.fields.created'),
                                            ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z'])) AS created,
               timezone('UTC', try_strptime(json_extract_string(rec, '$.fields.resolutiondate'),
                                            ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z'])) AS resolved
        FROM latest)
)
SELECT project_key, count(*) AS resolved_issues,
       avg((epoch_us(resolved) - epoch_us(created)) / 1000000.0 / 86400.0) AS mean_cycle_days
FROM hub WHERE created IS NOT NULL AND resolved IS NOT NULL
GROUP BY project_key
"""


def approx_cycle_time_quantiles(issues: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per project, approximate p50 and p90 of cycle days (rank error at most 1/accuracy)."""
    done = issues.filter(F.col("created").isNotNull() & F.col("resolutiondate").isNotNull())
    q = F.percentile_approx(days_between(F.col("created"), F.col("resolutiondate")), [0.5, 0.9], accuracy)
    return done.groupBy("project_key").agg(q.alias("q")).select(
        "project_key", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days")
    )


def worklog_hours_weekly(worklogs: DataFrame) -> DataFrame:
    logged = worklogs.filter(F.col("started_at").isNotNull())
    return logged.groupBy("author_account_id", F.date_trunc("week", "started_at").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("worklogs"),
        (F.sum("time_spent_seconds") / F.lit(3600.0)).alias("hours"),
    )


def po_spend_by_category(orders: DataFrame) -> DataFrame:
    return orders.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("qty").alias("total_qty"),
    )


def changelog_field_churn(changelog: DataFrame) -> DataFrame:
    return changelog.groupBy("field_name", F.trunc(F.to_date("changed_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.countDistinct("issue_id").alias("issues"),
        F.countDistinct("author_account_id").alias("authors"),
    )


def comment_activity_daily(comments: DataFrame, issues: DataFrame) -> DataFrame:
    c = comments.filter(F.col("comment_created").isNotNull()).join(issues.select("issue_id", "project_key"), "issue_id")
    return c.groupBy(F.to_date("comment_created").alias("day"), "project_key").agg(
        F.count(F.lit(1)).alias("comments"),
        F.countDistinct("author_account_id").alias("commenters"),
    )


def status_transition_counts(history: DataFrame) -> DataFrame:
    return history.groupBy("from_status_id", "to_status_id").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct("issue_id").alias("issues"),
    )


# Reference SQL (DuckDB dialect) over the landed tables, on top of the status history's.
STATUS_TRANSITION_COUNTS_SQL = f"""
SELECT from_status_id, to_status_id, count(*) AS transitions, count(DISTINCT issue_id) AS issues
FROM ({ISSUE_STATUS_HISTORY_SQL}) history
GROUP BY from_status_id, to_status_id
"""

CHANGELOG_FIELD_CHURN_SQL = f"""
SELECT field_name, CAST(date_trunc('month', changed_at) AS DATE) AS month, count(*) AS changes,
       count(DISTINCT issue_id) AS issues, count(DISTINCT author_account_id) AS authors
FROM ({ISSUE_CHANGELOG_SQL}) changelog
GROUP BY ALL
"""

WORKLOG_HOURS_WEEKLY_SQL = f"""
SELECT author_account_id, CAST(date_trunc('week', started_at) AS DATE) AS week_start, count(*) AS worklogs,
       sum(time_spent_seconds) / 3600.0 AS hours
FROM ({WORKLOGS_SQL}) worklogs
WHERE started_at IS NOT NULL
GROUP BY ALL
"""


def estimate_accuracy(issues: DataFrame) -> DataFrame:
    rows = issues.filter((F.col("original_estimate_seconds") > 0) & F.col("time_spent_seconds").isNotNull())
    agg = rows.groupBy("project_key").agg(
        F.count(F.lit(1)).alias("issues"),
        F.sum("original_estimate_seconds").cast("double").alias("_est"),
        F.sum("time_spent_seconds").cast("double").alias("_spent"),
    )
    return agg.select(
        "project_key", "issues",
        (F.col("_est") / 3600.0).alias("estimated_hours"),
        (F.col("_spent") / 3600.0).alias("spent_hours"),
        F.try_divide(F.col("_spent"), F.col("_est")).alias("spent_ratio"),
    )


def attachment_volume(attachments: DataFrame, issues: DataFrame) -> DataFrame:
    a = attachments.join(issues.select("issue_id", "project_key"), "issue_id")
    return a.groupBy("project_key", "mime_type").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("total_bytes"),
    )


# Reference SQL (DuckDB dialect): attachments joined to their issue's current project.
ATTACHMENT_VOLUME_SQL = f"""
SELECT l.project_key, a.mime_type, count(*) AS files, CAST(sum(a.size_bytes) AS BIGINT) AS total_bytes
FROM ({ISSUE_ATTACHMENTS_SQL}) a
JOIN ({ISSUE_VERSIONS_SQL}
      SELECT issue_id, json_extract_string(rec, '$.fields.project.key') AS project_key FROM latest) l
  USING (issue_id)
GROUP BY ALL
"""


def approx_distinct_authors(changelog: DataFrame, issues: DataFrame, rsd: float = 0.01) -> DataFrame:
    c = changelog.join(issues.select("issue_id", "project_key"), "issue_id")
    return c.groupBy("project_key").agg(F.approx_count_distinct("author_account_id", rsd).cast("double").alias("approx_authors"))


def sprint_load(sprints: DataFrame, per_issue: DataFrame) -> DataFrame:
    """Per sprint: committed issues, finished issues and story points.

    ``per_issue`` holds ``issue_id, sprint_id, done, story_points`` (one row
    per issue and sprint it sits in).
    """
    agg = per_issue.groupBy("sprint_id").agg(
        F.count(F.lit(1)).alias("issues"),
        F.sum(F.when(F.col("done"), 1).otherwise(0)).cast("bigint").alias("done_issues"),
        F.sum("story_points").alias("story_points"),
    )
    out = sprints.select("sprint_id", "sprint_name", "state").join(agg, "sprint_id", "left")
    return out.select(
        "sprint_id", "sprint_name", "state",
        F.coalesce("issues", F.lit(0)).cast("bigint").alias("issues"),
        F.coalesce("done_issues", F.lit(0)).cast("bigint").alias("done_issues"),
        "story_points",
    )


def issue_age_buckets(versions: DataFrame, as_of: str) -> DataFrame:
    """Open issues per project and age band at a moment, from landed issue versions.

    ``versions`` has ``issue_id, updated, fetched_at, extract_id, project_key,
    status_category, created``. Each issue counts as in its last version before
    the moment; a missing status category counts as open, a missing time of
    creation as age ``unknown``.
    """
    moment = F.lit(as_of).cast("timestamp_ntz")
    last = versions.filter(F.col("updated") < moment).groupBy("issue_id").agg(
        F.max_by(F.struct("project_key", "status_category", "created"), F.struct("updated", "fetched_at", "extract_id")).alias("s")
    ).select("s.*")
    age = F.datediff(F.to_date(moment), F.to_date("created"))
    band = F.when(age.isNull(), "unknown").when(age <= 7, "0-7").when(age <= 30, "8-30").when(age <= 90, "31-90").when(age <= 180, "91-180").otherwise("over 180")
    still_open = ~F.coalesce(F.col("status_category") == F.lit("Done"), F.lit(False))
    return last.filter(still_open).groupBy("project_key", band.alias("age_band")).agg(F.count(F.lit(1)).alias("open_issues"))


def daily_backlog_snapshot(versions: DataFrame, first_day: str | dt.date, last_day: str | dt.date) -> DataFrame:
    """Open issues per project at the end of each day, from landed issue versions.

    ``versions`` holds ``issue_id, updated, fetched_at, extract_id,
    project_key, status_category``.  Each version is the state of its issue
    from the day it was updated until the day before the next version; open
    versions add +1 to their project on their first day and -1 after their
    last, and a running sum per project turns the deltas into daily counts.
    Only days that change a count are materialised before the final
    expansion, so the work grows with the number of versions, not with
    issues times days.
    """
    first = F.lit(str(first_day)).cast("date")
    last = F.lit(str(last_day)).cast("date")
    v = versions.filter(F.col("updated").isNotNull())
    per_instant = v.groupBy("issue_id", "updated").agg(
        F.max_by(F.struct("project_key", "status_category"), F.struct("fetched_at", "extract_id")).alias("s")
    ).select("issue_id", "updated", "s.*")
    w = Window.partitionBy("issue_id").orderBy("updated")
    spans = per_instant.withColumn("_next", F.lead("updated").over(w)).select(
        "project_key",
        F.to_date("updated").alias("d0"),
        F.to_date(F.col("_next") - F.expr("INTERVAL 1 DAY")).alias("d1"),
        (~F.coalesce(F.col("status_category") == F.lit("Done"), F.lit(False))).alias("open"),
    )
    spans = spans.filter(F.col("open") & (F.col("d1").isNull() | (F.col("d1") >= F.col("d0"))))
    deltas = spans.select("project_key", F.col("d0").alias("day"), F.lit(1).alias("delta")).unionByName(
        spans.filter(F.col("d1").isNotNull()).select("project_key", F.date_add("d1", 1).alias("day"), F.lit(-1).alias("delta"))
    )
    per_day = deltas.groupBy("project_key", "day").agg(F.sum("delta").alias("delta"))
    wp = Window.partitionBy("project_key").orderBy("day")
    running = per_day.withColumn("open_issues", F.sum("delta").over(wp.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_until", F.date_sub(F.lead("day").over(wp), 1)
    )
    seg = running.select(
        "project_key", "open_issues",
        F.greatest(F.col("day"), first).alias("s"),
        F.least(F.coalesce(F.col("_until"), last), last).alias("e"),
    ).filter((F.col("open_issues") > 0) & (F.col("s") <= F.col("e")))
    return seg.select(F.explode(F.sequence("s", "e")).alias("day"), "project_key", F.col("open_issues").cast("bigint"))


def issue_root_ancestor(hierarchy: DataFrame) -> DataFrame:
    out = root_ancestor(hierarchy, "child_issue_id", "parent_issue_id")
    return out.select(F.col("node").alias("issue_id"), F.col("root").alias("root_issue_id"), "depth")


def linked_issue_groups(links: DataFrame) -> DataFrame:
    comp = connected_components(links.filter(F.col("linked_issue_id").isNotNull()), "issue_id", "linked_issue_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("issue_id"), F.col("component").alias("group_id"), "group_size"
    )
