"""Runnable jobs: one function per query, each taking ``(spark, root)``.

``root`` is the folder holding the landed tables (``search_pages``,
``issue_child_pages``, ``catalog_pages``, ``sync_runs``,
``report_type_map``, one Parquet dataset each).  Jobs that write (syncs,
quarantine, run-log corrections) put their tables in a fresh folder under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.json_values import value_text
from tracklake.functions.times import utc_timestamp
from tracklake.operators import audits
from tracklake.operators.writes import TableStore
from tracklake.plans import analytics, children, coverage, drift, history, issues, models, monitoring, pages, repair, resync, safety, sync
from tracklake.plans.model import Tracker
from tracklake.plans.runlog import RunLog
from tracklake.session import configure, scratch_root, stored
from tracklake.sources.landing import Landing
from tracklake.tables import REFERENCES, SYNC_ORDER

AS_OF = "2026-07-01 00:00:00"


def _t(spark: SparkSession, root: str) -> Tracker:
    return Tracker.from_path(spark, root)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return Landing(configure(spark), root).table(name)


# ----------------------------------------------------------------- scans
def scan_issues(spark, root): return pages.scan_issues(_t(spark, root))
def scan_changelog(spark, root): return pages.scan_changelog(_t(spark, root))
def scan_comments(spark, root): return pages.scan_comments(_t(spark, root))
def scan_worklogs(spark, root): return pages.scan_worklogs(_t(spark, root))
def scan_remote_links(spark, root): return pages.scan_remote_links(_t(spark, root))
def scan_projects(spark, root): return pages.scan_projects(_t(spark, root))
def scan_statuses(spark, root): return pages.scan_statuses(_t(spark, root))
def scan_fields(spark, root): return pages.scan_fields(_t(spark, root))
def attach_children(spark, root): return children.attach_children(_t(spark, root))
def latest_issue_version(spark, root): return pages.latest_issue_version(_t(spark, root))


def quarantine_failed_pages(spark, root):
    """Unusable landed rows, also written to a quarantine table for inspection."""
    out = pages.quarantine_failed_pages(_t(spark, root))
    path = f"{scratch_root(spark)}/quarantine"
    out.write.parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------- tables
def issues_table(spark, root): return issues.issues(_t(spark, root))
def custom_fields_blob(spark, root): return issues.custom_fields_blob(_t(spark, root))
def custom_field_values(spark, root): return issues.custom_field_values(_t(spark, root))
def issue_labels(spark, root): return issues.issue_labels(_t(spark, root))
def issue_links(spark, root): return issues.issue_links(_t(spark, root))
def issue_attachments(spark, root): return issues.issue_attachments(_t(spark, root))
def issue_hierarchy(spark, root): return issues.issue_hierarchy(_t(spark, root))
def issue_purchase_orders(spark, root): return issues.issue_purchase_orders(_t(spark, root))
def issue_team(spark, root): return issues.issue_team(_t(spark, root))
def issue_sprints(spark, root): return issues.issue_sprints(_t(spark, root))
def issue_fix_versions(spark, root): return issues.issue_fix_versions(_t(spark, root))
def issue_components(spark, root): return issues.issue_components(_t(spark, root))
def project(spark, root): return issues.project(_t(spark, root))
def fix_versions(spark, root): return issues.fix_versions(_t(spark, root))
def components(spark, root): return issues.components(_t(spark, root))
def sprints(spark, root): return issues.sprints(_t(spark, root))
def field_by_name(spark, root): return issues.field_by_name(_t(spark, root))


def issue_changelog(spark, root):
    """The changelog table; entries that it can't hold as they are go to a table of their own for inspection."""
    t = _t(spark, root)
    children.broken_changelog_entries(t).write.parquet(f"{scratch_root(spark)}/rejected_entries")
    return children.issue_changelog(t)


def issue_status_history(spark, root): return children.issue_status_history(_t(spark, root))
def comments(spark, root): return children.comments(_t(spark, root))
def worklogs(spark, root): return children.worklogs(_t(spark, root))
def issue_remote_links(spark, root): return children.issue_remote_links(_t(spark, root))
def status_categories(spark, root): return children.status_categories(_t(spark, root))
def statuses(spark, root): return children.statuses(_t(spark, root))
def custom_field_definitions(spark, root): return children.custom_field_definitions(_t(spark, root))
def resolve_field(spark, root): return children.resolve_field(_t(spark, root))
def ghost_statuses(spark, root): return children.ghost_statuses(_t(spark, root))


# ------------------------------------------------------------- safety
def pivot_named_fields(spark, root): return safety.pivot_named_fields(_t(spark, root))
def seed_lookup(spark, root): return safety.seed_lookup(_table(spark, root, "report_type_map"))


def classify_by_lookup(spark, root):
    return safety.classify_by_lookup(_t(spark, root), _table(spark, root, "report_type_map"))


def safety_reports(spark, root):
    reports = safety.safety_reports(_t(spark, root), _table(spark, root, "report_type_map"))
    reports.createOrReplaceTempView("safety_reports")
    return reports


def further_actions(spark, root):
    actions = safety.further_actions(_t(spark, root), AS_OF)
    actions.createOrReplaceTempView("further_actions")
    return actions


def _reports(spark, root):
    return safety.safety_reports(_t(spark, root), _table(spark, root, "report_type_map"))


def dq_population(spark, root): return safety.dq_population(_reports(spark, root))
def dq_gaps(spark, root): return safety.dq_gaps(_reports(spark, root))
def dq_unmapped_types(spark, root): return safety.dq_unmapped_types(_reports(spark, root))
def dq_type_distribution(spark, root): return safety.dq_type_distribution(_reports(spark, root))
def leading_lagging_monthly(spark, root): return safety.leading_lagging_monthly(_reports(spark, root))
def open_actions_by_assignee(spark, root): return safety.open_actions_by_assignee(safety.further_actions(_t(spark, root), AS_OF))


# --------------------------------------------------------- monitoring
def _runs(spark, root):
    return _table(spark, root, "sync_runs")


def last_run_status(spark, root): return monitoring.last_run_status(_runs(spark, root))
def minutes_since_success(spark, root): return monitoring.minutes_since_success(_runs(spark, root))
def success_rate(spark, root): return monitoring.success_rate(_runs(spark, root))
def run_durations(spark, root): return monitoring.run_durations(_runs(spark, root))
def rows_processed_series(spark, root): return monitoring.rows_processed_series(_runs(spark, root))
def runs_per_day(spark, root): return monitoring.runs_per_day(_runs(spark, root))
def recent_failures(spark, root): return monitoring.recent_failures(_runs(spark, root))
def stuck_runs(spark, root): return monitoring.stuck_runs(_runs(spark, root))


def close_stuck_runs(spark, root):
    """Corrected run log, written as a new table (the input table is never modified)."""
    fixed = monitoring.close_stuck_runs(_runs(spark, root))
    path = f"{scratch_root(spark)}/sync_runs"
    fixed.write.parquet(path)
    return spark.read.parquet(path)


def record_sync_run(spark, root):
    """Sync every landed run with a run-log row for the attempt; returns the log with the new row."""
    base = scratch_root(spark)
    log = RunLog(spark, f"{base}/run_log", seed=_runs(spark, root))
    sync.run_sync(_t(spark, root), TableStore(spark, f"{base}/tables"), log)
    return log.current()


# --------------------------------------------------------------- sync
def sync_all(spark, root):
    base = scratch_root(spark)
    log = RunLog(spark, f"{base}/run_log")
    return sync.sync_all(_t(spark, root), TableStore(spark, f"{base}/tables"), log)


def incremental_sync(spark, root, as_of=AS_OF, days=1):
    """Bring tables that were filled before the window up to date with the issues updated in it; returns those issues."""
    t = _t(spark, root)
    before, since = sync.split_pages(t, as_of, days)
    store = TableStore(spark, f"{scratch_root(spark)}/tables")
    sync.run_sync(before, store)
    selected = stored(sync.selected_issues(sync.incremental_tracker(t, as_of, days)))
    sync.run_sync(since, store, selected=selected.select("issue_id"))
    return selected


def resync_stored_tables(spark, root): return resync.resync_stored_tables(_t(spark, root), TableStore(spark, f"{scratch_root(spark)}/tables"))
def upgrade_stored_issues(spark, root): return resync.upgrade_stored_issues(_t(spark, root), scratch_root(spark))
def missing_child_records(spark, root): return history.missing_child_records(_t(spark, root))
def sync_coverage(spark, root): return coverage.sync_coverage(_table(spark, root, "search_pages"))
def payload_schema_drift(spark, root): return drift.payload_schema_drift(*(_table(spark, root, name) for name in ("search_pages", "issue_child_pages", "catalog_pages")))


def repair_event_tables(spark, root):
    """Stored rows of the insert-if-absent tables that later edits or deletions made wrong, each corrected or removed."""
    folder = scratch_root(spark)
    return repair.repair_event_tables(_t(spark, root), TableStore(spark, f"{folder}/tables"), f"{folder}/repairs")


def overlap_replay(spark, root): return sync.overlap_replay(_t(spark, root), TableStore(spark, f"{scratch_root(spark)}/tables"))
def sync_counts(spark, root): return sync.sync_counts(_t(spark, root))
def upsert_issues(spark, root): return sync.upsert_issues(_t(spark, root))
def insert_new_comments(spark, root): return sync.insert_new_comments(_t(spark, root))
def replace_issue_labels(spark, root): return sync.replace_issue_labels(_t(spark, root))


def _built(spark, root) -> dict[str, DataFrame]:
    return sync.build_tables(_t(spark, root))


def check_unique(spark, root): return audits.check_unique(_built(spark, root))
def check_references(spark, root):
    needed = {name for child, _, parent, _ in REFERENCES for name in (child, parent)}
    return audits.check_references(sync.build_tables(_t(spark, root), needed))
def check_columns(spark, root): return audits.check_columns(_built(spark, root))


def conform_schema(spark, root):
    """Sync, then bring every stored table to its declared columns; returns the columns that the stored tables have."""
    store = TableStore(spark, f"{scratch_root(spark)}/tables")
    sync.run_sync(_t(spark, root), store)
    return store.conform()


def publish_tables(spark, root):
    """Export every synced table as Parquet under a publish folder; returns the published row counts."""
    base = scratch_root(spark)
    store = TableStore(spark, f"{base}/tables")
    sync.run_sync(_t(spark, root), store)
    for name in SYNC_ORDER:
        store.read(name).write.parquet(f"{base}/publish/{name}")
    counts = [(n, spark.read.parquet(f"{base}/publish/{n}").count()) for n in SYNC_ORDER]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# ---------------------------------------------------------- analytics
def issue_version_history(spark, root): return history.issue_version_history(_t(spark, root))
def people(spark, root): return history.people(_t(spark, root))
def hierarchy_rollup(spark, root): return history.hierarchy_rollup(_t(spark, root))
def sprint_burndown(spark, root): return history.sprint_burndown(_t(spark, root), AS_OF)
def status_dwell_times(spark, root): return analytics.status_dwell_times(children.issue_status_history(_t(spark, root)))
def cycle_time_by_project(spark, root): return analytics.cycle_time_by_project(issues.issues(_t(spark, root)))
def approx_cycle_time_quantiles(spark, root): return analytics.approx_cycle_time_quantiles(issues.issues(_t(spark, root)))
def worklog_hours_weekly(spark, root): return analytics.worklog_hours_weekly(children.worklogs(_t(spark, root)))
def po_spend_by_category(spark, root): return analytics.po_spend_by_category(issues.issue_purchase_orders(_t(spark, root)))
def changelog_field_churn(spark, root): return analytics.changelog_field_churn(children.issue_changelog(_t(spark, root)))
def status_transition_counts(spark, root): return analytics.status_transition_counts(children.issue_status_history(_t(spark, root)))
def estimate_accuracy(spark, root): return analytics.estimate_accuracy(issues.issues(_t(spark, root)))


def comment_activity_daily(spark, root):
    t = _t(spark, root)
    return analytics.comment_activity_daily(children.comments(t), issues.issues(t))


def attachment_volume(spark, root):
    t = _t(spark, root)
    return analytics.attachment_volume(issues.issue_attachments(t), issues.issues(t))


def approx_distinct_authors(spark, root):
    t = _t(spark, root)
    return analytics.approx_distinct_authors(children.issue_changelog(t), issues.issues(t))


def sprint_load(spark, root):
    t = _t(spark, root)
    return analytics.sprint_load(issues.sprints(t), sprint_membership(t))


def sprint_membership(t: Tracker) -> DataFrame:
    """``issue_id, sprint_id, done, story_points`` from each issue's latest version."""
    points_ids = safety.definition_ids(t, ["Story Points"])["Story Points"]
    rank = t.field_catalog.first_id("Rank")
    points = [value_text(issues.custom(F.col("issue"), fid)).try_cast("double") for fid in points_ids if fid != rank]
    present = F.filter(F.array(*points), lambda x: x.isNotNull()) if points else F.array().cast("array<double>")
    total = F.when(F.size(present) > 0, F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x))
    sprint = t.field_catalog.first_id("Sprint")
    latest = t.latest_with("status", sprint, *points_ids)
    links = issues.sprint_links(latest, sprint)
    facts = latest.select(
        "issue_id",
        F.coalesce(issues.fstr(F.col("issue"), "status.statusCategory.name") == F.lit("Done"), F.lit(False)).alias("done"),
        total.alias("story_points"),
    )
    return links.join(facts, "issue_id").select("issue_id", "sprint_id", "done", "story_points")


def _issue_states(t: Tracker) -> DataFrame:
    i = F.col("issue")
    return t.issue_objects.select(
        "issue_id", "updated", "fetched_at", "extract_id",
        issues.fstr(i, "project.key").alias("project_key"),
        issues.fstr(i, "status.statusCategory.name").alias("status_category"),
        utc_timestamp(issues.fstr(i, "created")).alias("created"),
    )


def issue_age_buckets(spark, root, as_of=AS_OF):
    return analytics.issue_age_buckets(_issue_states(_t(spark, root)), as_of)


def daily_backlog_snapshot(spark, root, first_day="2025-01-01", last_day="2026-06-30"):
    return analytics.daily_backlog_snapshot(_issue_states(_t(spark, root)), first_day, last_day)


def issue_root_ancestor(spark, root): return analytics.issue_root_ancestor(issues.issue_hierarchy(_t(spark, root)))
def linked_issue_groups(spark, root): return analytics.linked_issue_groups(issues.issue_links(_t(spark, root)))


# -------------------------------------------------------------- models
def report_type_classifier(spark, root):
    return models.report_type_classifier(_t(spark, root), spark.read.parquet(f"{root}/safety_register.parquet"))


def resolution_days_model(spark, root):
    return models.resolution_days_model(_t(spark, root), spark.read.parquet(f"{root}/closed_tickets.parquet"), AS_OF)
