"""What the synced tables don't keep: how issues changed, who took part, what runs failed to load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.json_values import truthy_id, value_text, vstr
from tracklake.functions.times import as_of_literal, utc_timestamp
from tracklake.operators.graph import descendants
from tracklake.plans.issues import custom, field, fstr, issue_hierarchy, sprints
from tracklake.plans.model import ISSUE_VERSIONS_SQL, VERSION_ORDER, Tracker, latest_per_key, run_order
from tracklake.sources import scans
from tracklake.sources.landing import parse_pages

#: Of several landings of one version of an issue, the one fetched last counts.
FETCH_ORDER = ("fetched_at", "extract_id", "page_no", "pos")
CHILD_RESOURCES = ("changelog", "comments", "worklogs", "remote_links")


def versions(t: Tracker, **values: Column) -> DataFrame:
    """``issue_id, updated`` and ``values`` of every version of every issue, each version once.

    The values are taken from the payload first, so that payloads are never shuffled.
    """
    rows = t.issue_objects.where(F.col("updated").isNotNull()).select("issue_id", "updated", *FETCH_ORDER, *(x.alias(name) for name, x in values.items()))
    return latest_per_key(rows, ["issue_id", "updated"], FETCH_ORDER).drop(*FETCH_ORDER)


def issue_version_history(t: Tracker) -> DataFrame:
    """Periods in which an issue's project, status, priority and assignee stayed the same.

    Neighbouring versions with equal values form one period; a value that comes
    back later begins a new one. The last period of an issue has no end.
    """
    i = F.col("issue")
    values = {
        "project_key": fstr(i, "project.key"), "status": fstr(i, "status.name"), "status_category": fstr(i, "status.statusCategory.name"),
        "priority": fstr(i, "priority.name"), "assignee_account_id": fstr(i, "assignee.accountId"),
    }
    by_time, state = Window.partitionBy("issue_id").orderBy("updated"), F.struct(*values)
    changed = versions(t, **values).withColumn("begins", ~state.eqNullSafe(F.lag(state).over(by_time)))
    periods = changed.withColumn("period", F.sum(F.col("begins").cast("int")).over(by_time)).groupBy("issue_id", "period").agg(
        F.min("updated").alias("valid_from"), *(F.min(c).alias(c) for c in values), F.count(F.lit(1)).alias("versions")
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("issue_id").orderBy("period"))
    return periods.select("issue_id", "valid_from", valid_to.alias("valid_to"), *values, "versions")


# Reference SQL (DuckDB dialect) over ``search_pages``: a period begins where any
# of the five values differs from the version before.
ISSUE_VERSION_HISTORY_SQL = ISSUE_VERSIONS_SQL + """,
once AS (
    SELECT issue_id, updated,
           json_extract_string(rec, '$.fields.project.key') AS project_key,
           json_extract_string(rec, '$.fields.status.name') AS status,
           json_extract_string(rec, '$.fields.status.statusCategory.name') AS status_category,
           json_extract_string(rec, '$.fields.priority.name') AS priority,
           json_extract_string(rec, '$.fields.assignee.accountId') AS assignee_account_id
    FROM versions WHERE updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY issue_id, updated ORDER BY fetched_at DESC, extract_id DESC, page_no DESC, pos DESC) = 1
),
marked AS (
    SELECT *, lag(updated) OVER w IS NULL
        OR lag(project_key) OVER w IS DISTINCT FROM project_key OR lag(status) OVER w IS DISTINCT FROM status
        OR lag(status_category) OVER w IS DISTINCT FROM status_category OR lag(priority) OVER w IS DISTINCT FROM priority
        OR lag(assignee_account_id) OVER w IS DISTINCT FROM assignee_account_id AS begins
    FROM once WINDOW w AS (PARTITION BY issue_id ORDER BY updated)
),
counted AS (SELECT *, count(*) OVER (PARTITION BY issue_id) - row_number() OVER (PARTITION BY issue_id ORDER BY updated) AS after FROM marked),
starts AS (SELECT *, lead(updated) OVER w AS valid_to, lead(after) OVER w AS next_after FROM counted WHERE begins WINDOW w AS (PARTITION BY issue_id ORDER BY updated))
SELECT issue_id, updated AS valid_from, valid_to, project_key, status, status_category, priority, assignee_account_id,
       after - coalesce(next_after, -1) AS versions
FROM starts
"""


def child_collections(t: Tracker) -> DataFrame:
    """``extract_id, issue_key, resource, expected, landed, run, complete`` of every collection of child records.

    A collection is one resource of one issue that a run found. It is complete if
    a usable page of it landed and its pages hold as many distinct records as the
    greatest total that they state. ``run`` puts runs in order.
    """
    pages = parse_pages(t._child_pages).where(F.col("reason").isNull())
    total = F.get_json_object("body", "$.total").try_cast("bigint")
    ids = F.array_distinct(F.filter(F.transform("records", lambda r: vstr(r, "$.id")), lambda x: x.isNotNull()))
    collection = ["extract_id", "issue_key", "resource"]
    # a one-row generator reads the total once for each page; as a plain column it would be read from the body for each record
    stated = pages.select("*", F.inline(F.array(F.struct(total.alias("total")))))
    found = stated.select(*collection, "total", F.explode_outer(ids).alias("id"))
    loaded = found.groupBy(*collection, "id").agg(F.max("total").alias("total")).groupBy(*collection).agg(F.max("total").alias("expected"), F.count("id").alias("landed"))
    issues = t.issue_objects.select("extract_id", "issue_key").distinct()
    wanted = issues.select("*", F.explode(F.array(*map(F.lit, CHILD_RESOURCES))).alias("resource"))
    return wanted.join(loaded, collection, "left").join(run_order(t.search), "extract_id").select(
        *collection, "expected", F.coalesce("landed", F.lit(0)).alias("landed"), F.struct("run_start", "extract_id").alias("run"),
        (F.col("landed").isNotNull() & (F.col("landed") >= F.coalesce("expected", F.lit(0)))).alias("complete"),
    )


def missing_child_records(t: Tracker) -> DataFrame:
    """Collections of child records that a run did not load fully, and whether a later run did."""
    last_complete = F.max(F.when(F.col("complete"), F.col("run"))).over(Window.partitionBy("issue_key", "resource"))
    return child_collections(t).withColumn("last", last_complete).where(~F.col("complete")).select(
        "extract_id", "issue_key", "resource", "expected", "landed", F.coalesce(F.col("last") > F.col("run"), F.lit(False)).alias("recovered")
    )


def sprint_burndown(t: Tracker, as_of: str) -> DataFrame:
    """Open and finished issues and open story points of each sprint at the end of each of its days before ``as_of``.

    An issue counts for a sprint while its version of that moment lists the sprint.
    """
    catalog, last_day = t.field_catalog, F.to_date(as_of_literal(as_of) - F.expr("interval 1 microsecond"))
    sprint_field, points_field = catalog.first_id("Sprint"), catalog.first_id("Story Points")
    first, last = F.to_date("start_date"), F.least(F.to_date("end_date"), last_day)
    planned = sprints(t).select("sprint_id", first.alias("first"), last.alias("last")).where("first <= last")
    days = planned.select("sprint_id", F.explode(F.sequence("first", "last")).alias("day"))

    i = F.col("issue")
    listed = F.try_variant_get(custom(i, sprint_field), "$", "array<variant>") if sprint_field else F.lit(None).cast("array<variant>")
    points = value_text(custom(i, points_field)).try_cast("double") if points_field else F.lit(None).cast("double")
    states = versions(
        t, sprint_ids=F.array_distinct(F.transform(listed, lambda e: truthy_id(F.try_variant_get(e, "$.id", "variant")).try_cast("bigint"))),
        done=fstr(i, "status.statusCategory.name").eqNullSafe(F.lit("Done")), points=F.when(~F.isnan(points), points),
    )
    # the last version of a day holds from its evening until the day before the next such version
    by_time = Window.partitionBy("issue_id").orderBy("updated")
    states = states.select("*", F.to_date("updated").alias("since"), F.to_date(F.lead("updated").over(by_time)).alias("next")).where("next is null or next > since")
    members = states.select("since", "next", "done", "points", F.explode("sprint_ids").alias("sprint_id")).join(planned, "sprint_id")
    held = members.select("*", F.greatest("since", "first").alias("from"), F.least(F.date_sub("next", 1), "last").alias("to")).where("from <= to")
    is_open = ~F.col("done")
    counts = held.select("sprint_id", F.explode(F.sequence("from", "to")).alias("day"), "done", "points").groupBy("sprint_id", "day").agg(
        F.count_if(is_open).alias("open_issues"), F.count_if("done").alias("done_issues"), F.sum(F.when(is_open, F.col("points"))).alias("open_points")
    )
    return days.join(counts, ["sprint_id", "day"], "left").na.fill(0, ["open_issues", "done_issues", "open_points"])


def people(t: Tracker) -> DataFrame:
    """``account_id, display_name, last_active, open_issues`` of everyone whom issues, attachments or child records name.

    The name is the one fetched last. A person was active when an issue that
    they reported or a record that they wrote was created.
    """
    def sightings(rows: DataFrame, person: Column, created: Column) -> DataFrame:
        return rows.select(
            vstr(person, "$.accountId").alias("account_id"), F.struct("fetched_at", "extract_id", vstr(person, "$.displayName").alias("name")).alias("seen"), created.alias("active")
        ).where("account_id <> ''")

    i, record = F.col("issue"), F.col("rec")
    never = F.lit(None).cast("timestamp_ntz")
    attachments = t.issue_objects.select("fetched_at", "extract_id", F.explode(F.try_variant_get(i, "$.fields.attachment", "array<variant>")).alias("rec"))
    children = scans.records(t.children).where(F.col("resource").isin("changelog", "comments", "worklogs")).select("fetched_at", "extract_id", "rec")
    seen = sightings(t.issue_objects, field(i, "assignee"), never).union(
        sightings(t.issue_objects, field(i, "reporter"), utc_timestamp(fstr(i, "created")))
    ).union(sightings(attachments.union(children), F.try_variant_get(record, "$.author", "variant"), utc_timestamp(vstr(record, "$.created"))))
    known = seen.groupBy("account_id").agg(
        F.max(F.when(F.col("seen.name").isNotNull(), F.col("seen"))).getField("name").alias("display_name"), F.max("active").alias("last_active")
    )
    open_ = ~fstr(i, "status.statusCategory.name").eqNullSafe(F.lit("Done"))
    current = latest_per_key(t.issue_objects.select("issue_id", *VERSION_ORDER, fstr(i, "assignee.accountId").alias("account_id"), open_.alias("open")), ["issue_id"], VERSION_ORDER)
    work = current.where("open").groupBy("account_id").agg(F.count(F.lit(1)).alias("open_issues"))
    return known.join(work, "account_id", "left").na.fill(0, ["open_issues"]).select("account_id", "display_name", "last_active", "open_issues")


def hierarchy_rollup(t: Tracker) -> DataFrame:
    """For each parent issue the progress, estimates and time spent of all issues below it, at any depth."""
    edges = issue_hierarchy(t).select(F.col("child_issue_id").alias("child"), F.col("parent_issue_id").alias("parent"))
    below = descendants(edges).select(F.col("ancestor").alias("parent"), F.col("descendant").alias("issue_id"))
    i = F.col("issue")
    facts = latest_per_key(t.issue_objects.select(
        "issue_id", *VERSION_ORDER, fstr(i, "status.statusCategory.name").eqNullSafe(F.lit("Done")).alias("done"),
        F.try_variant_get(i, "$.fields.timeoriginalestimate", "int").alias("estimate"), F.try_variant_get(i, "$.fields.timespent", "int").alias("spent"),
    ), ["issue_id"], VERSION_ORDER)
    sums = below.join(facts, "issue_id", "left").groupBy("parent").agg(
        F.count(F.lit(1)).alias("descendants"), F.count_if("done").alias("done_descendants"), F.sum("estimate").alias("estimate_seconds"),
        F.sum("spent").alias("spent_seconds"), F.max("updated").alias("last_updated"),
    )
    parents = edges.select("parent").distinct()  # also one whose only child is itself
    return parents.join(sums, "parent", "left").na.fill(0).withColumnRenamed("parent", "issue_id")
