"""Tables from the per-issue child collections and the catalogues.

Child records are stamped with the issue id of the same run's issue object
(an equi-join on ``(extract_id, issue_key)``), then deduplicated by their
natural key with the first landing winning.  Every fetch returns an issue's
whole history, so records repeat across runs; the ``min_by`` aggregate folds
repeats map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.json_values import rich_text, vstr
from tracklake.functions.times import utc_timestamp
from tracklake.plans.catalog import newest_fields_response
from tracklake.plans.model import ISSUE_VERSIONS_SQL, LANDING_ORDER, Tracker, first_per_key, latest_per_key
from tracklake.sources import scans


def _author(r):
    return [vstr(r, "$.author.accountId").alias("author_account_id"), vstr(r, "$.author.displayName").alias("author_name")]


def changelog_items(t: Tracker) -> DataFrame:
    """One row per changelog item with its 0-based ``item_index`` and first-landing order."""
    return _usable_items(_history(t))


def _history(t: Tracker) -> DataFrame:
    """All changelog items with their issue ids, from :attr:`Tracker.parsed_changelog` if that is at hand."""
    if t.parsed_changelog is None:
        return _items(t.child_records("changelog"))
    return scans.attach_issue_ids(t.parsed_changelog, t.run_keys)


def _usable_items(items: DataFrame) -> DataFrame:
    return items.filter(F.col("item_index").isNotNull() & F.col("changelog_id").isNotNull()).drop("created", "reason", "entry")


def parsed_changelog(pages: DataFrame) -> DataFrame:
    """All changelog items of usable child pages, whether or not the issue's own page landed."""
    return _items(scans.records(pages, "changelog"))


def _items(entries: DataFrame) -> DataFrame:
    """One row per changelog item, and one for an entry without items.

    An entry that no table can hold as it is comes with the ``reason`` and its text.
    """
    r = F.col("rec")
    ids = [c for c in ("issue_id", "issue_key") if c in entries.columns]
    number, created = vstr(r, "$.id"), vstr(r, "$.created")
    reason = F.when(number.isNull(), "no id").when(utc_timestamp(created).isNull(), "no readable time")
    items = entries.select(
        *ids, *LANDING_ORDER,
        number.alias("changelog_id"),
        *_author(r),
        created.alias("created"),
        utc_timestamp(created).alias("changed_at"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.to_json(r)).alias("entry"),
        F.posexplode_outer(F.try_variant_get(r, "$.items", "array<variant>")).alias("item_index", "it"),
    )
    it = F.col("it")
    return items.select(
        *ids, "changelog_id", F.col("item_index").cast("int").alias("item_index"),
        vstr(it, "$.field").alias("field_name"),
        vstr(it, "$.fieldtype").alias("field_type"),
        vstr(it, "$.from").alias("from_value"),
        vstr(it, "$.fromString").alias("from_string"),
        vstr(it, "$.to").alias("to_value"),
        vstr(it, "$.toString").alias("to_string"),
        "author_account_id", "author_name", "changed_at",
        *LANDING_ORDER,
        F.col("pos").alias("entry_pos"),
        "created", "reason", "entry",
    )


def broken_changelog_entries(t: Tracker) -> DataFrame:
    """Changelog entries that no table can hold as they are: without an id, or created at a time that can't be read."""
    broken = _history(t).where("reason is not null and coalesce(item_index, 0) = 0")
    return broken.select("issue_id", "issue_key", *LANDING_ORDER, "changelog_id", "created", "entry", "reason")


CHANGELOG_COLUMNS = [
    "issue_id", "issue_key", "changelog_id", "item_index", "field_name", "field_type", "from_value",
    "from_string", "to_value", "to_string", "author_account_id", "author_name", "changed_at",
]
STATUS_HISTORY_COLUMNS = [
    "issue_id", "issue_key", "changelog_id", "item_index", "from_status_id", "to_status_id",
    "author_account_id", "author_name", "changed_at",
]
KEY = ["issue_id", "changelog_id", "item_index"]


def changelog_landings(t: Tracker) -> DataFrame:
    """Every landing of a non-status changelog item."""
    return changelog_items(t).filter(~F.col("field_name").eqNullSafe(F.lit("status")))


def issue_changelog(t: Tracker) -> DataFrame:
    return first_per_key(changelog_landings(t), KEY, LANDING_ORDER).select(*CHANGELOG_COLUMNS)


def status_items(items: DataFrame) -> DataFrame:
    """Those changelog items that move an issue to a status."""
    return (
        items
        .filter((F.col("field_name") == F.lit("status")) & F.col("to_value").isNotNull())
        .withColumnRenamed("from_value", "from_status_id")
        .withColumnRenamed("to_value", "to_status_id")
    )


def status_landings(t: Tracker) -> DataFrame:
    return status_items(changelog_items(t))


def issue_status_history(t: Tracker) -> DataFrame:
    return first_per_key(status_landings(t), KEY, LANDING_ORDER).select(*STATUS_HISTORY_COLUMNS)


# Reference SQL (DuckDB dialect) over ``search_pages`` and ``issue_child_pages``:
# changelog entries of usable pages, stamped with the issue id of the same
# run's issue object with the page's key (the newest such object when a run
# repeats a key), one row per item with every landing kept.
RUN_KEYS_SQL = ISSUE_VERSIONS_SQL + """,
run_keys AS (
    SELECT extract_id, issue_key, issue_id FROM (
        SELECT extract_id, issue_key, issue_id, row_number() OVER (
            PARTITION BY extract_id, issue_key ORDER BY updated DESC NULLS LAST, page_no DESC, pos DESC
        ) AS pick
        FROM versions
    ) WHERE pick = 1
)"""


def child_entries_sql(resource: str, array_path: str) -> str:
    """Reference SQL: CTE ``entry`` with one row per record of usable ``resource`` child pages.

    ``array_path`` is where the body keeps its record array (``$`` for a bare
    array).  Records carry the issue id of the same run's issue with the page's
    key; pages of keys the run did not select are dropped.
    """
    return RUN_KEYS_SQL + f""",
child AS (
    SELECT DISTINCT extract_id, issue_key, page_no, fetched_at, body
    FROM issue_child_pages
    WHERE resource = '{resource}' AND http_status = 200 AND json_valid(body)
      AND json_type(body, '{array_path}') = 'ARRAY'
),
entries AS (
    SELECT k.issue_id, c.issue_key, c.extract_id, c.page_no, c.fetched_at,
           json_extract(c.body, '{array_path}') AS arr,
           unnest(range(CAST(json_array_length(c.body, '{array_path}') AS BIGINT))) AS pos
    FROM child c JOIN run_keys k USING (extract_id, issue_key)
),
entry AS (SELECT *, json_extract(arr, '$[' || pos || ']') AS rec FROM entries)"""


CHANGELOG_ITEMS_SQL = child_entries_sql("changelog", "$.values") + """,
itemised AS (
    SELECT issue_id, issue_key, extract_id, page_no, pos, fetched_at,
           json_extract_string(rec, '$.id') AS changelog_id,
           json_extract_string(rec, '$.author.accountId') AS author_account_id,
           json_extract_string(rec, '$.author.displayName') AS author_name,
           timezone('UTC', try_strptime(json_extract_string(rec, '$.created'),
                                        ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z'])) AS changed_at,
           json_extract(rec, '$.items') AS its,
           unnest(range(CAST(json_array_length(rec, '$.items') AS BIGINT))) AS item_index
    FROM entry
    WHERE json_type(rec, '$.items') = 'ARRAY' AND json_extract_string(rec, '$.id') IS NOT NULL
),
items AS (
    SELECT issue_id, issue_key, changelog_id, CAST(item_index AS INTEGER) AS item_index,
           json_extract_string(its, '$[' || item_index || '].field') AS field_name,
           json_extract_string(its, '$[' || item_index || '].fieldtype') AS field_type,
           json_extract_string(its, '$[' || item_index || '].from') AS from_value,
           json_extract_string(its, '$[' || item_index || '].fromString') AS from_string,
           json_extract_string(its, '$[' || item_index || '].to') AS to_value,
           json_extract_string(its, '$[' || item_index || '].toString') AS to_string,
           author_account_id, author_name, changed_at, fetched_at, extract_id, page_no, pos
    FROM itemised
)
"""

# Reference SQL: the first landing of each status item (field 'status', non-null to).
ISSUE_STATUS_HISTORY_SQL = CHANGELOG_ITEMS_SQL + """
SELECT issue_id, issue_key, changelog_id, item_index, from_value AS from_status_id, to_value AS to_status_id,
       author_account_id, author_name, changed_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY issue_id, changelog_id, item_index ORDER BY fetched_at, extract_id, page_no, pos
    ) AS landing
    FROM items WHERE field_name = 'status' AND to_value IS NOT NULL
) WHERE landing = 1
"""

# Reference SQL: the first landing of each other changelog item (field not 'status').
ISSUE_CHANGELOG_SQL = CHANGELOG_ITEMS_SQL + """
SELECT issue_id, issue_key, changelog_id, item_index, field_name, field_type, from_value, from_string,
       to_value, to_string, author_account_id, author_name, changed_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY issue_id, changelog_id, item_index ORDER BY fetched_at, extract_id, page_no, pos
    ) AS landing
    FROM items WHERE field_name IS DISTINCT FROM 'status'
) WHERE landing = 1
"""


def with_text(rows: DataFrame) -> DataFrame:
    """Rich text as plain text, done for the landings that a table keeps and not for every one."""
    return rows.withColumns({c: rich_text(F.col(c)) for c in ("body_text", "comment_text") if c in rows.columns})


def comment_landings(t: Tracker) -> DataFrame:
    """Every landing of a comment, its body still as landed (see :func:`with_text`)."""
    r = F.col("rec")
    return t.child_records("comments").select(
        "issue_id", "issue_key",
        vstr(r, "$.id").alias("comment_id"),
        *_author(r),
        F.try_variant_get(r, "$.body", "variant").alias("body_text"),
        utc_timestamp(vstr(r, "$.created")).alias("comment_created"),
        utc_timestamp(vstr(r, "$.updated")).alias("comment_updated"),
        *LANDING_ORDER,
    ).filter(F.col("comment_id").isNotNull())


def comments(t: Tracker) -> DataFrame:
    out = with_text(first_per_key(comment_landings(t), ["issue_id", "comment_id"], LANDING_ORDER))
    return out.select(
        "issue_id", "issue_key", "comment_id", "author_account_id", "author_name", "body_text",
        "comment_created", "comment_updated",
    )


def worklog_landings(t: Tracker) -> DataFrame:
    """Every landing of a worklog, its comment still as landed (see :func:`with_text`)."""
    r = F.col("rec")
    return t.child_records("worklogs").select(
        "issue_id", "issue_key",
        vstr(r, "$.id").alias("worklog_id"),
        *_author(r),
        F.try_variant_get(r, "$.timeSpentSeconds", "int").alias("time_spent_seconds"),
        vstr(r, "$.timeSpent").alias("time_spent_display"),
        utc_timestamp(vstr(r, "$.started")).alias("started_at"),
        utc_timestamp(vstr(r, "$.created")).alias("worklog_created"),
        utc_timestamp(vstr(r, "$.updated")).alias("worklog_updated"),
        F.try_variant_get(r, "$.comment", "variant").alias("comment_text"),
        *LANDING_ORDER,
    ).filter(F.col("worklog_id").isNotNull())


# Reference SQL: the first landing of each worklog (rich-text comments left out).
WORKLOGS_SQL = child_entries_sql("worklogs", "$.worklogs") + """
SELECT issue_id, issue_key, worklog_id, author_account_id, author_name, time_spent_seconds, started_at FROM (
    SELECT issue_id, issue_key,
           json_extract_string(rec, '$.id') AS worklog_id,
           json_extract_string(rec, '$.author.accountId') AS author_account_id,
           json_extract_string(rec, '$.author.displayName') AS author_name,
           TRY_CAST(json_extract(rec, '$.timeSpentSeconds') AS INTEGER) AS time_spent_seconds,
           timezone('UTC', try_strptime(json_extract_string(rec, '$.started'),
                                        ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z'])) AS started_at,
           row_number() OVER (
               PARTITION BY issue_id, json_extract_string(rec, '$.id') ORDER BY fetched_at, extract_id, page_no, pos
           ) AS landing
    FROM entry WHERE json_extract_string(rec, '$.id') IS NOT NULL
) WHERE landing = 1
"""


def worklogs(t: Tracker) -> DataFrame:
    out = with_text(first_per_key(worklog_landings(t), ["issue_id", "worklog_id"], LANDING_ORDER))
    return out.select(
        "issue_id", "issue_key", "worklog_id", "author_account_id", "author_name", "time_spent_seconds",
        "time_spent_display", "started_at", "worklog_created", "worklog_updated", "comment_text",
    )


def remote_link_landings(t: Tracker) -> DataFrame:
    r = F.col("rec")
    return t.child_records("remote_links").select(
        "issue_id", "issue_key",
        vstr(r, "$.id").alias("remote_link_id"),
        vstr(r, "$.relationship").alias("relationship"),
        vstr(r, "$.object.title").alias("title"),
        vstr(r, "$.object.url").alias("url"),
        vstr(r, "$.globalId").alias("global_id"),
        *LANDING_ORDER,
    ).filter(F.col("remote_link_id").isNotNull())


def issue_remote_links(t: Tracker) -> DataFrame:
    out = first_per_key(remote_link_landings(t), ["issue_id", "remote_link_id"], LANDING_ORDER)
    return out.select("issue_id", "issue_key", "remote_link_id", "relationship", "title", "url", "global_id")


# Reference SQL: the first landing of each remote link.
ISSUE_REMOTE_LINKS_SQL = child_entries_sql("remote_links", "$") + """
SELECT issue_id, issue_key, remote_link_id, relationship, title, url, global_id FROM (
    SELECT issue_id, issue_key,
           json_extract_string(rec, '$.id') AS remote_link_id,
           json_extract_string(rec, '$.relationship') AS relationship,
           json_extract_string(rec, '$.object.title') AS title,
           json_extract_string(rec, '$.object.url') AS url,
           json_extract_string(rec, '$.globalId') AS global_id,
           row_number() OVER (
               PARTITION BY issue_id, json_extract_string(rec, '$.id') ORDER BY fetched_at, extract_id, page_no, pos
           ) AS landing
    FROM entry WHERE json_extract_string(rec, '$.id') IS NOT NULL
) WHERE landing = 1
"""


def attach_children(t: Tracker) -> DataFrame:
    """One row per distinct usable child page with the issue id it belongs to, if the run selected it."""
    pages = t.children.select("extract_id", "resource", "issue_key", "page_no").distinct()
    joined = pages.join(t.run_keys, ["extract_id", "issue_key"], "left")
    return joined.select(
        "extract_id", "resource", "issue_key", "page_no", "issue_id",
        F.col("issue_id").isNotNull().alias("matched"),
    )


# Reference SQL: every distinct usable child page with its run's issue id, if any.
ATTACH_CHILDREN_SQL = RUN_KEYS_SQL + """,
child AS (
    SELECT DISTINCT extract_id, resource, issue_key, page_no
    FROM issue_child_pages
    WHERE http_status = 200 AND json_valid(body) AND (CASE
            WHEN resource = 'changelog' THEN json_type(body, '$.values')
            WHEN resource = 'comments' THEN json_type(body, '$.comments')
            WHEN resource = 'worklogs' THEN json_type(body, '$.worklogs')
            WHEN resource = 'remote_links' THEN json_type(body)
          END) = 'ARRAY'
)
SELECT c.extract_id, c.resource, c.issue_key, c.page_no, k.issue_id, k.issue_id IS NOT NULL AS matched
FROM child c LEFT JOIN run_keys k USING (extract_id, issue_key)
"""


# ------------------------------------------------------------- catalogues
def _newest_per_run(catalogs: DataFrame, resource: str) -> DataFrame:
    """Records of each run's newest usable response of one catalogue resource."""
    pages = catalogs.filter(F.col("resource") == F.lit(resource))
    newest = pages.groupBy("extract_id").agg(F.max("fetched_at").alias("fetched_at"))
    chosen = pages.join(newest, ["extract_id", "fetched_at"], "left_semi")
    return scans.records(chosen)


def live_statuses(t: Tracker) -> DataFrame:
    """Per run: the statuses of its newest usable status list, with list position."""
    return scans.scan_status_rows(_newest_per_run(t.catalogs, "statuses"))


def status_categories(t: Tracker) -> DataFrame:
    rows = live_statuses(t).filter(F.col("category_id").isNotNull()).join(t.catalog_run_order, "extract_id")
    out = latest_per_key(
        rows.select("category_id", "category_key", "category_name", "color_name", "run_start", "extract_id", "pos"),
        ["category_id"], ["run_start", "extract_id", "pos"],
    )
    return out.select("category_id", "category_key", "category_name", "color_name")


# Reference SQL (DuckDB dialect) over ``catalog_pages``: categories of each run's
# newest status list; the latest run (by its earliest usable catalogue fetch)
# and, within a list, the later position win.
STATUS_CATEGORIES_SQL = """
WITH good AS (
    SELECT DISTINCT extract_id, resource, page_no, fetched_at, body FROM catalog_pages
    WHERE http_status = 200 AND json_valid(body) AND (CASE
            WHEN resource = 'projects' THEN json_type(body, '$.values')
            WHEN resource IN ('statuses', 'fields') THEN json_type(body)
          END) = 'ARRAY'
),
runs AS (SELECT extract_id, min(fetched_at) AS run_start FROM good GROUP BY extract_id),
lists AS (
    SELECT extract_id, body FROM good g
    WHERE resource = 'statuses'
      AND fetched_at = (SELECT max(fetched_at) FROM good n WHERE n.resource = 'statuses' AND n.extract_id = g.extract_id)
),
elements AS (
    SELECT extract_id, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos FROM lists
),
categories AS (
    SELECT e.extract_id, r.run_start, e.pos,
           TRY_CAST(json_extract_string(e.body, '$[' || e.pos || '].statusCategory.id') AS INTEGER) AS category_id,
           json_extract_string(e.body, '$[' || e.pos || '].statusCategory.key') AS category_key,
           json_extract_string(e.body, '$[' || e.pos || '].statusCategory.name') AS category_name,
           json_extract_string(e.body, '$[' || e.pos || '].statusCategory.colorName') AS color_name
    FROM elements e JOIN runs r USING (extract_id)
)
SELECT category_id, category_key, category_name, color_name FROM (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY run_start DESC, extract_id DESC, pos DESC) AS pick
    FROM categories WHERE category_id IS NOT NULL
) WHERE pick = 1
"""

def ghost_statuses(t: Tracker) -> DataFrame:
    """Per run, status ids in its status history that its live list lacks, with the first name seen."""
    landed = parsed_changelog(t.children) if t.parsed_changelog is None else t.parsed_changelog
    items = status_items(_usable_items(landed))
    sides = items.select(
        "extract_id", "fetched_at", "page_no", F.col("entry_pos"), "item_index",
        F.explode(F.array(
            F.struct(F.lit(0).alias("side"), F.col("from_status_id").alias("status_id"), F.col("from_string").alias("status_name")),
            F.struct(F.lit(1).alias("side"), F.col("to_status_id").alias("status_id"), F.col("to_string").alias("status_name")),
        )).alias("s"),
    ).select("extract_id", "fetched_at", "page_no", "entry_pos", "item_index", "s.*").filter(F.col("status_id") != "")
    live = live_statuses(t).select("extract_id", "status_id")
    runs_with_list = live.select("extract_id").distinct()
    missing = sides.join(runs_with_list, "extract_id", "left_semi").join(live, ["extract_id", "status_id"], "left_anti")
    first = first_per_key(
        missing.select("extract_id", "status_id", "status_name", "fetched_at", "page_no", "entry_pos", "item_index", "side"),
        ["extract_id", "status_id"], ["fetched_at", "page_no", "entry_pos", "item_index", "side"],
    )
    return first.select("extract_id", "status_id", "status_name", F.lit(None).cast("int").alias("category_id"))


def statuses(t: Tracker) -> DataFrame:
    live = live_statuses(t).select("extract_id", "status_id", "status_name", "category_id", F.col("pos").alias("_p"))
    ghosts = ghost_statuses(t).withColumn("_p", F.lit(-1))
    rows = live.unionByName(ghosts).filter(F.col("status_id").isNotNull()).join(t.catalog_run_order, "extract_id")
    out = latest_per_key(rows, ["status_id"], ["run_start", "extract_id", "_p"])
    return out.select("status_id", "status_name", "category_id")


def custom_field_definitions(t: Tracker) -> DataFrame:
    rows = scans.scan_field_rows(_newest_per_run(t.catalogs, "fields")).filter(F.col("field_id").isNotNull())
    rows = rows.join(t.catalog_run_order, "extract_id")
    out = latest_per_key(
        rows.select("field_id", "field_name", "field_type", "run_start", "extract_id", "ordinal"),
        ["field_id"], ["run_start", "extract_id", "ordinal"],
    )
    return out.select("field_id", "field_name", "field_type")


def resolve_field(t: Tracker, names: list[str] | None = None) -> DataFrame:
    wanted = t.spark.createDataFrame([(n,) for n in names or ["Team", "Sprint", "Rank", "Order Number", "Category"]], "field_name string")
    known = newest_fields_response(t.catalogs).where(F.col("field_id").isNotNull()).groupBy("field_name").agg(F.min_by("field_id", "ordinal").alias("field_id"))
    return wanted.join(known, "field_name", "left")
