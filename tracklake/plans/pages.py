"""Page-level queries: scans of each resource, quarantine of unusable pages, issue versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.plans.model import ISSUE_VERSIONS_SQL, Tracker
from tracklake.sources import scans
from tracklake.sources.landing import PAGE_ID, parse_pages, usable_pages


def _distinct_search(t: Tracker) -> DataFrame:
    return usable_pages(t._search_pages, distinct=True)


def _distinct_children(t: Tracker) -> DataFrame:
    return usable_pages(t._child_pages, distinct=True)


def _distinct_catalogs(t: Tracker) -> DataFrame:
    return usable_pages(t._catalog_pages, distinct=True)


def scan_issues(t: Tracker) -> DataFrame:
    return scans.scan_issue_rows(scans.issue_objects(_distinct_search(t)))


def _child_scan(t: Tracker, resource: str) -> DataFrame:
    recs = scans.records(_distinct_children(t), resource)
    return scans.attach_issue_ids(recs, t.run_keys)


def scan_changelog(t: Tracker) -> DataFrame:
    return scans.scan_changelog_rows(scans.changelog_entries(_child_scan(t, "changelog")))


def scan_comments(t: Tracker) -> DataFrame:
    return scans.scan_comment_rows(_child_scan(t, "comments"))


def scan_worklogs(t: Tracker) -> DataFrame:
    return scans.scan_worklog_rows(_child_scan(t, "worklogs"))


def scan_remote_links(t: Tracker) -> DataFrame:
    return scans.scan_remote_link_rows(_child_scan(t, "remote_links"))


def scan_projects(t: Tracker) -> DataFrame:
    return scans.scan_project_rows(scans.records(_distinct_catalogs(t), "projects"))


def scan_statuses(t: Tracker) -> DataFrame:
    return scans.scan_status_rows(scans.records(_distinct_catalogs(t), "statuses"))


def scan_fields(t: Tracker) -> DataFrame:
    return scans.scan_field_rows(scans.records(_distinct_catalogs(t), "fields"))


def quarantine_failed_pages(t: Tracker) -> DataFrame:
    """Unusable landed rows (failed request or unparsable body), once each, with recovery flag.

    A page is recovered when a usable landing of the same page was fetched
    later.  All landings of a page are brought together without their records,
    so each body is parsed once.
    """
    parsed = parse_pages(t.pages).drop("records", "body")
    usable = F.when(F.col("reason").isNull(), F.col("fetched_at"))
    seen = parsed.withColumn("good_fetched_at", F.max(usable).over(Window.partitionBy(*PAGE_ID)))
    return seen.filter(F.col("reason").isNotNull()).select(
        *PAGE_ID, "fetched_at", "http_status", "reason",
        F.coalesce(F.col("good_fetched_at") > F.col("fetched_at"), F.lit(False)).alias("recovered"),
    ).distinct()


def latest_issue_version(t: Tracker) -> DataFrame:
    versions = t.issue_objects.drop("issue")
    counts = versions.groupBy("issue_id").agg(F.countDistinct("extract_id").alias("versions"))
    latest = t.latest.select("issue_id", "issue_key", "extract_id", "page_no", "updated")
    return latest.join(counts, "issue_id")


# Reference SQL (DuckDB dialect) over the landed tables, stating what the
# catalogue scans and the quarantine return.  A usable catalogue page is an
# HTTP 200 landing whose body is a JSON array; a page landed several times is
# read once, from its earliest landing.
_FIRST_GOOD_CATALOG = """
WITH landed AS (
    SELECT extract_id, body,
           row_number() OVER (PARTITION BY extract_id, resource, page_no ORDER BY fetched_at, landed_at) AS landing
    FROM catalog_pages
    WHERE resource = '{resource}' AND http_status = 200 AND json_valid(body)
      AND json_type(body{path}) = 'ARRAY'
),
elements AS (
    SELECT extract_id, arr, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i
    FROM (SELECT extract_id, json_extract(body, '${path_suffix}') AS arr FROM landed WHERE landing = 1)
),
e AS (SELECT extract_id, CAST(i AS INTEGER) AS pos, json_extract(arr, '$[' || i || ']') AS rec FROM elements)
"""

SCAN_FIELDS_SQL = _FIRST_GOOD_CATALOG.format(resource="fields", path="", path_suffix="") + """
SELECT extract_id, pos AS ordinal,
       json_extract_string(rec, '$.id') AS field_id,
       json_extract_string(rec, '$.name') AS field_name,
       json_extract_string(rec, '$.schema.type') AS field_type,
       TRY_CAST(json_extract(rec, '$.custom') AS BOOLEAN) AS custom
FROM e
"""

SCAN_STATUSES_SQL = _FIRST_GOOD_CATALOG.format(resource="statuses", path="", path_suffix="") + """
SELECT extract_id, pos,
       json_extract_string(rec, '$.id') AS status_id,
       json_extract_string(rec, '$.name') AS status_name,
       TRY_CAST(json_extract_string(rec, '$.statusCategory.id') AS INTEGER) AS category_id,
       json_extract_string(rec, '$.statusCategory.key') AS category_key,
       json_extract_string(rec, '$.statusCategory.name') AS category_name,
       json_extract_string(rec, '$.statusCategory.colorName') AS color_name
FROM e
"""

SCAN_PROJECTS_SQL = _FIRST_GOOD_CATALOG.format(resource="projects", path=", '$.values'", path_suffix=".values") + """
SELECT extract_id,
       TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) AS project_id,
       json_extract_string(rec, '$.key') AS project_key,
       json_extract_string(rec, '$.name') AS project_name
FROM e
"""

# Where each resource keeps its record array: a key of the body object, or the body itself.
QUARANTINE_FAILED_PAGES_SQL = """
WITH pages AS (
    SELECT 'search_pages' AS table_name, extract_id, 'issues' AS resource, CAST(NULL AS VARCHAR) AS issue_key,
           page_no, fetched_at, http_status, body
    FROM search_pages
    UNION ALL
    SELECT 'issue_child_pages', extract_id, resource, issue_key, page_no, fetched_at, http_status, body
    FROM issue_child_pages
    UNION ALL
    SELECT 'catalog_pages', extract_id, resource, NULL, page_no, fetched_at, http_status, body
    FROM catalog_pages
),
classified AS (
    SELECT *,
        CASE
            WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
            WHEN NOT json_valid(body) THEN 'unparsable'
            WHEN (CASE
                    WHEN resource = 'issues' THEN json_type(body, '$.issues')
                    WHEN resource IN ('changelog', 'projects') THEN json_type(body, '$.values')
                    WHEN resource = 'comments' THEN json_type(body, '$.comments')
                    WHEN resource = 'worklogs' THEN json_type(body, '$.worklogs')
                    WHEN resource IN ('remote_links', 'statuses', 'fields') THEN json_type(body)
                  END) IS DISTINCT FROM 'ARRAY' THEN 'unparsable'
        END AS reason
    FROM pages
),
bad AS (
    SELECT DISTINCT table_name, extract_id, resource, issue_key, page_no, fetched_at, http_status, reason
    FROM classified WHERE reason IS NOT NULL
),
good AS (
    SELECT table_name, extract_id, resource, issue_key, page_no, max(fetched_at) AS last_good
    FROM classified WHERE reason IS NULL
    GROUP BY ALL
)
SELECT b.table_name, b.extract_id, b.resource, b.issue_key, b.page_no, b.fetched_at, b.http_status, b.reason,
       coalesce(g.last_good > b.fetched_at, false) AS recovered
FROM bad b
LEFT JOIN good g
  ON b.table_name = g.table_name AND b.extract_id = g.extract_id AND b.resource IS NOT DISTINCT FROM g.resource
 AND b.issue_key IS NOT DISTINCT FROM g.issue_key AND b.page_no = g.page_no
"""

LATEST_ISSUE_VERSION_SQL = ISSUE_VERSIONS_SQL + """
SELECT l.issue_id, l.issue_key, l.extract_id, l.page_no, l.updated, c.versions
FROM latest l
JOIN (SELECT issue_id, count(DISTINCT extract_id) AS versions FROM versions GROUP BY issue_id) c USING (issue_id)
"""

SCAN_ISSUES_SQL = """
WITH landed AS (
    SELECT extract_id, page_no, fetched_at, body,
           row_number() OVER (PARTITION BY extract_id, page_no ORDER BY fetched_at, landed_at) AS landing
    FROM search_pages
    WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.issues') = 'ARRAY'
),
objects AS (
    SELECT extract_id, page_no, fetched_at, json_extract(body, '$.issues') AS arr,
           unnest(range(CAST(json_array_length(body, '$.issues') AS BIGINT))) AS pos
    FROM landed WHERE landing = 1
),
e AS (SELECT *, json_extract(arr, '$[' || pos || ']') AS rec FROM objects)
SELECT extract_id, page_no, CAST(pos AS INTEGER) AS pos,
       TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) AS issue_id,
       json_extract_string(rec, '$.key') AS issue_key,
       timezone('UTC', try_strptime(json_extract_string(rec, '$.fields.updated'),
                                    ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z'])) AS updated,
       fetched_at
FROM e
"""

REFERENCE_SQL = {
    "scan_issues": SCAN_ISSUES_SQL,
    "latest_issue_version": LATEST_ISSUE_VERSION_SQL,
    "scan_fields": SCAN_FIELDS_SQL,
    "scan_statuses": SCAN_STATUSES_SQL,
    "scan_projects": SCAN_PROJECTS_SQL,
    "quarantine_failed_pages": QUARANTINE_FAILED_PAGES_SQL,
}
