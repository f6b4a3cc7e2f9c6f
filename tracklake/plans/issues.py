"""Tables shredded from issue payloads.

Per-issue tables (the hub, custom-field values, labels, junctions, team,
purchase orders, hierarchy) come from each issue's latest version.
Dimensions (projects, versions, components, sprints) come from every landed
version, latest sighting winning.  Links and attachments come from every
version, first landing winning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.json_values import (
    is_missing,
    number_text,
    option_value,
    rich_text,
    rich_text_if_doc,
    truthy_id,
    value_text,
    display_value,
    vstr,
    vtype,
)
from tracklake.functions.times import local_date, utc_timestamp
from tracklake.plans.model import (
    ISSUE_VERSIONS_SQL,
    LANDING_ORDER,
    Tracker,
    first_per_key,
    latest_per_key,
    sql_json_id,
    sql_json_id_text,
)

CUSTOM_PREFIX = "customfield_"

# The token that marks a purchase-order number in an issue description:
# "PO_" followed by digits; (?U) makes \d match any Unicode digit.
PO_TOKEN_PATTERN = r"(?U)PO_\d+"

# Purchasing columns of issue_purchase_orders and the display names they are
# looked up by.
PURCHASE_FIELDS = {
    "order_number": "Order Number",
    "po_needed": "PO Needed?",
    "mrp_planned": "MRP Planned?",
    "category": "Category",
    "vendor_project": "Project",
    "total_cost": "Total Cost ($)",
    "qty": "Qty",
    "need_date": "Need Date",
}


def _fp(path: str) -> str:
    return "$.fields" + ("" if path.startswith("[") else ".") + path


def field(issue: Column, path: str) -> Column:
    """A value under ``fields`` as a variant (``path`` like ``project.id`` or ``['customfield_1']``)."""
    return F.try_variant_get(issue, _fp(path), "variant")


def custom(issue: Column, field_id: str) -> Column:
    """The raw value of one field id of an issue (variant)."""
    return F.try_variant_get(issue, f"$.fields['{field_id}']", "variant")


def fstr(issue: Column, path: str) -> Column:
    return vstr(issue, _fp(path))


def _bigint_id(v: Column) -> Column:
    return truthy_id(v).try_cast("bigint")


def _array(issue: Column, path: str) -> Column:
    return F.coalesce(
        F.try_variant_get(issue, _fp(path), "array<variant>"),
        F.filter(F.array(F.lit(None).cast("variant")), lambda _: F.lit(False)),
    )


def custom_field_map(issue: Column, exclude: list[str]) -> Column:
    """``map<string, variant>`` of every ``customfield_`` key, minus ``exclude``; nulls kept."""
    fields = F.try_variant_get(issue, "$.fields", "map<string,variant>")
    return F.map_filter(
        fields,
        lambda k, _: k.startswith(CUSTOM_PREFIX) & ~k.isin(*exclude) if exclude else k.startswith(CUSTOM_PREFIX),
    )


def custom_fields_json(issue: Column, exclude: list[str]) -> Column:
    """The custom-field blob as a JSON object (JSON nulls kept)."""
    return F.to_json(custom_field_map(issue, exclude))


# ---------------------------------------------------------------- hub table
ISSUE_COLUMNS = [
    "issue_id", "issue_key", "project_id", "project_key", "project_name", "issue_type", "summary",
    "status", "status_category", "priority", "assignee_account_id", "assignee_name",
    "reporter_account_id", "reporter_name", "created", "updated", "resolutiondate", "due_date",
    "environment", "security_level", "original_estimate_seconds", "remaining_estimate_seconds",
    "time_spent_seconds", "labels", "components", "fix_versions", "custom_fields_json", "raw_json",
]


def issue_rows(versions: DataFrame, team_field_id: str | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One hub row per given issue version (the caller passes latest versions).

    Columns named in ``keep`` are carried through after the hub columns.
    """
    i = F.col("issue")
    exclude = [team_field_id] if team_field_id else []

    def names(path: str) -> Column:
        return F.to_json(F.transform(_array(i, path), lambda e: vstr(e, "$.name")))

    labels = F.coalesce(F.try_variant_get(i, "$.fields.labels", "array<string>"), F.array().cast("array<string>"))
    return versions.select(
        "issue_id",
        "issue_key",
        _bigint_id(field(i, "project.id")).alias("project_id"),
        fstr(i, "project.key").alias("project_key"),
        fstr(i, "project.name").alias("project_name"),
        fstr(i, "issuetype.name").alias("issue_type"),
        fstr(i, "summary").alias("summary"),
        fstr(i, "status.name").alias("status"),
        fstr(i, "status.statusCategory.name").alias("status_category"),
        fstr(i, "priority.name").alias("priority"),
        fstr(i, "assignee.accountId").alias("assignee_account_id"),
        fstr(i, "assignee.displayName").alias("assignee_name"),
        fstr(i, "reporter.accountId").alias("reporter_account_id"),
        fstr(i, "reporter.displayName").alias("reporter_name"),
        utc_timestamp(fstr(i, "created")).alias("created"),
        F.col("updated"),
        utc_timestamp(fstr(i, "resolutiondate")).alias("resolutiondate"),
        local_date(fstr(i, "duedate")).alias("due_date"),
        rich_text_if_doc(field(i, "environment")).alias("environment"),
        fstr(i, "security.name").alias("security_level"),
        F.try_variant_get(i, "$.fields.timeoriginalestimate", "int").alias("original_estimate_seconds"),
        F.try_variant_get(i, "$.fields.timeestimate", "int").alias("remaining_estimate_seconds"),
        F.try_variant_get(i, "$.fields.timespent", "int").alias("time_spent_seconds"),
        F.to_json(labels).alias("labels"),
        names("components").alias("components"),
        names("fixVersions").alias("fix_versions"),
        custom_fields_json(i, exclude).alias("custom_fields_json"),
        F.to_json(i).alias("raw_json"),
        *keep,
    )


def issues(t: Tracker) -> DataFrame:
    return issue_rows(t.latest, t.field_catalog.first_id("Team"))


def custom_fields_blob(t: Tracker) -> DataFrame:
    team = t.field_catalog.first_id("Team")
    return t.latest.select("issue_id", custom_fields_json(F.col("issue"), [team] if team else []).alias("custom_fields_json"))


# ------------------------------------------------------ per-issue children
def custom_field_value_rows(versions: DataFrame, rank_field_id: str | None) -> DataFrame:
    exclude = [rank_field_id] if rank_field_id else []
    entries = versions.select(
        "issue_id", "issue_key", F.explode(custom_field_map(F.col("issue"), exclude)).alias("field_id", "v")
    ).filter(~is_missing(F.col("v")))
    return entries.select(
        "issue_id", "issue_key", "field_id",
        value_text(F.col("v")).alias("value"),
        display_value(F.col("v")).alias("value_display"),
    )


def custom_field_values(t: Tracker) -> DataFrame:
    return custom_field_value_rows(t.latest, t.field_catalog.first_id("Rank"))


def label_rows(versions: DataFrame) -> DataFrame:
    labels = F.try_variant_get(F.col("issue"), "$.fields.labels", "array<string>")
    return versions.select(
        "issue_id", "issue_key", F.explode(F.array_distinct(F.filter(labels, lambda x: x.isNotNull()))).alias("label")
    )


def issue_labels(t: Tracker) -> DataFrame:
    return label_rows(t.latest_with("labels"))


# Reference SQL (DuckDB dialect) for issue_labels over ``search_pages``.
ISSUE_LABELS_SQL = ISSUE_VERSIONS_SQL + """
SELECT DISTINCT issue_id, issue_key, label
FROM (SELECT issue_id, issue_key, unnest(json_extract_string(rec, '$.fields.labels[*]')) AS label FROM latest)
WHERE label IS NOT NULL
"""


def _junction(versions: DataFrame, path: str, out: str) -> DataFrame:
    ids = F.transform(_array(F.col("issue"), path), lambda e: _bigint_id(F.try_variant_get(e, "$.id", "variant")))
    ids = F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))
    return versions.select("issue_id", "issue_key", F.explode(ids).alias(out))


def _junction_sql(path: str, out: str) -> str:
    """Reference SQL (DuckDB dialect) for a junction of the latest versions' ``path`` array ids."""
    return ISSUE_VERSIONS_SQL + f"""
SELECT DISTINCT issue_id, issue_key, {out} FROM (
    SELECT issue_id, issue_key, {sql_json_id("json_extract(el, '$.id')")} AS {out}
    FROM (SELECT issue_id, issue_key, unnest(json_extract(rec, '$.fields.{path}[*]')) AS el FROM latest)
) WHERE {out} IS NOT NULL
"""


ISSUE_FIX_VERSIONS_SQL = _junction_sql("fixVersions", "version_id")
ISSUE_COMPONENTS_SQL = _junction_sql("components", "component_id")


def fix_version_links(versions: DataFrame) -> DataFrame:
    return _junction(versions, "fixVersions", "version_id")


def component_links(versions: DataFrame) -> DataFrame:
    return _junction(versions, "components", "component_id")


def sprint_links(versions: DataFrame, sprint_field_id: str | None) -> DataFrame:
    if not sprint_field_id:
        return versions.select("issue_id", "issue_key", F.lit(None).cast("bigint").alias("sprint_id")).limit(0)
    return _junction(versions, f"['{sprint_field_id}']", "sprint_id")


def issue_fix_versions(t: Tracker) -> DataFrame:
    return fix_version_links(t.latest_with("fixVersions"))


def issue_components(t: Tracker) -> DataFrame:
    return component_links(t.latest_with("components"))


def issue_sprints(t: Tracker) -> DataFrame:
    sprint = t.field_catalog.first_id("Sprint")
    return sprint_links(t.latest_with(sprint), sprint)


def team_rows(versions: DataFrame, team_field_id: str | None) -> DataFrame:
    if not team_field_id:
        return versions.select(
            "issue_id", "issue_key", F.lit(None).cast("string").alias("team_id"), F.lit(None).cast("string").alias("team_name")
        ).limit(0)
    team = custom(F.col("issue"), team_field_id)
    team_id = truthy_id(F.try_variant_get(team, "$.id", "variant"))
    return versions.select(
        "issue_id", "issue_key", team_id.alias("team_id"), vstr(team, "$.name").alias("team_name")
    ).filter(F.col("team_id").isNotNull())


def issue_team(t: Tracker) -> DataFrame:
    team = t.field_catalog.first_id("Team")
    return team_rows(t.latest_with(team), team)


# Reference SQL (DuckDB dialect) over ``search_pages`` and ``catalog_pages``: the
# Team field is the first field named 'Team' in the newest usable fields response.
ISSUE_TEAM_SQL = ISSUE_VERSIONS_SQL + f""",
newest_fields AS (
    SELECT body FROM catalog_pages
    WHERE resource = 'fields' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
    ORDER BY fetched_at DESC, extract_id DESC LIMIT 1
),
team_field AS (
    SELECT field_id FROM (
        SELECT i, json_extract_string(body, '$[' || i || '].id') AS field_id,
               json_extract_string(body, '$[' || i || '].name') AS field_name
        FROM (SELECT body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM newest_fields)
    ) WHERE field_name = 'Team' AND field_id IS NOT NULL
    ORDER BY i LIMIT 1
),
team AS (
    SELECT issue_id, issue_key, json_extract(rec, '$.fields.' || (SELECT field_id FROM team_field)) AS v
    FROM latest
)
SELECT issue_id, issue_key, team_id, team_name FROM (
    SELECT issue_id, issue_key, {sql_json_id_text("json_extract(v, '$.id')")} AS team_id,
           json_extract_string(v, '$.name') AS team_name
    FROM team
) WHERE team_id IS NOT NULL
"""


def hierarchy_rows(versions: DataFrame) -> DataFrame:
    i = F.col("issue")
    subtask = F.try_variant_get(i, "$.fields.issuetype.subtask", "boolean")
    return versions.select(
        F.col("issue_id").alias("child_issue_id"),
        F.col("issue_key").alias("child_issue_key"),
        _bigint_id(field(i, "parent.id")).alias("parent_issue_id"),
        fstr(i, "parent.key").alias("parent_issue_key"),
        F.when(F.coalesce(subtask, F.lit(False)), F.lit("subtask")).otherwise(F.lit("epic_child")).alias("relationship_type"),
    ).filter(F.col("parent_issue_id").isNotNull())


def issue_hierarchy(t: Tracker) -> DataFrame:
    return hierarchy_rows(t.latest_with("parent", "issuetype"))


# Reference SQL (DuckDB dialect) for issue_hierarchy over ``search_pages``.
ISSUE_HIERARCHY_SQL = ISSUE_VERSIONS_SQL + f"""
SELECT * FROM (
    SELECT issue_id AS child_issue_id, issue_key AS child_issue_key,
           {sql_json_id("json_extract(rec, '$.fields.parent.id')")} AS parent_issue_id,
           json_extract_string(rec, '$.fields.parent.key') AS parent_issue_key,
           CASE WHEN TRY_CAST(json_extract(rec, '$.fields.issuetype.subtask') AS BOOLEAN) THEN 'subtask'
                ELSE 'epic_child' END AS relationship_type
    FROM latest
) WHERE parent_issue_id IS NOT NULL
"""


def first_non_null(issue: Column, field_ids: list[str]) -> tuple[Column, Column]:
    """(value, field_id) of the first id whose value is not JSON null, in the given order."""
    if not field_ids:
        return F.lit(None).cast("variant"), F.lit(None).cast("string")
    vals = [custom(issue, fid) for fid in field_ids]
    value = F.coalesce(*[F.when(~is_missing(v), v) for v in vals])
    fid = F.coalesce(*[F.when(~is_missing(v), F.lit(f)) for v, f in zip(vals, field_ids)])
    return value, fid


def purchase_order_rows(versions: DataFrame, catalog, pattern: str = PO_TOKEN_PATTERN) -> DataFrame:
    i = F.col("issue")
    text = rich_text(field(i, "description"))
    token = F.regexp_extract(F.coalesce(text, F.lit("")), pattern, 0)
    cols = {}
    for col, name in PURCHASE_FIELDS.items():
        value, _ = first_non_null(i, catalog.ids(name))
        opt = option_value(value)
        if col in ("total_cost", "qty"):
            num = F.when(vtype(value).startswith("OBJECT"), F.try_variant_get(value, "$.value", "double")).otherwise(
                F.try_variant_get(value, "$", "double")
            )
            cols[col] = num.alias(col)
        elif col == "need_date":
            cols[col] = local_date(opt).alias(col)
        else:
            cols[col] = opt.alias(col)
    order = ["order_number", "total_cost", "qty", "need_date", "po_needed", "mrp_planned", "category", "vendor_project"]
    return versions.select(
        "issue_id", "issue_key", F.nullif(token, F.lit("")).alias("po_number"), *[cols[c] for c in order]
    ).filter(F.col("po_number").isNotNull())


def issue_purchase_orders(t: Tracker) -> DataFrame:
    ids = [x for name in PURCHASE_FIELDS.values() for x in t.field_catalog.ids(name)]
    return purchase_order_rows(t.latest_with("description", *ids), t.field_catalog)


def field_by_name(t: Tracker, names: list[str] | None = None) -> DataFrame:
    """Per issue and name, the first non-null value among the ids sharing that name."""
    names = list(names or PURCHASE_FIELDS.values())
    i = F.col("issue")
    per_name = []
    for name in names:
        value, fid = first_non_null(i, t.field_catalog.ids(name))
        per_name.append(F.struct(F.lit(name).alias("field_name"), fid.alias("field_id"), F.to_json(value).alias("value_json")))
    return (
        t.latest_with(*(x for name in names for x in t.field_catalog.ids(name)))
        .select("issue_id", F.explode(F.array(*per_name)).alias("x"))
        .select("issue_id", "x.*")
        .filter(F.col("field_id").isNotNull())
    )


# ------------------------------------------------ dimensions, every version
# Which sighting of a dimension row is the latest: the carrying version's
# updated instant, then higher issue id, then later array position; the same
# issue version landed by several runs can carry different attributes (a
# version released or a sprint closed in between), and the later fetch wins.
SIGHTING_ORDER = ["updated", "issue_id", "_apos", "fetched_at", "extract_id"]


def _dimension(t: Tracker, path: str, key: str, attrs: dict[str, callable]) -> DataFrame:
    i = F.col("issue")
    project_id = _bigint_id(field(i, "project.id"))
    exploded = t.issue_objects.select(
        "issue_id", "updated", "fetched_at", "extract_id", project_id.alias("_project_id"),
        F.posexplode(_array(i, path)).alias("_apos", "e"),
    )
    rows = exploded.select(
        _bigint_id(F.try_variant_get(F.col("e"), "$.id", "variant")).alias(key),
        *[fn(F.col("e")).alias(name) for name, fn in attrs.items()],
        *SIGHTING_ORDER,
    ).filter(F.col(key).isNotNull())
    return latest_per_key(rows, [key], SIGHTING_ORDER).drop(*SIGHTING_ORDER)


def fix_versions(t: Tracker) -> DataFrame:
    return _dimension(t, "fixVersions", "version_id", {
        "version_name": lambda e: vstr(e, "$.name"),
        "project_id": lambda e: F.col("_project_id"),
        "release_date": lambda e: local_date(vstr(e, "$.releaseDate")),
        "released": lambda e: F.try_variant_get(e, "$.released", "boolean"),
    })


def components(t: Tracker) -> DataFrame:
    return _dimension(t, "components", "component_id", {
        "component_name": lambda e: vstr(e, "$.name"),
        "project_id": lambda e: F.col("_project_id"),
    })


def sprints(t: Tracker) -> DataFrame:
    sprint = t.field_catalog.first_id("Sprint")
    cols = {
        "sprint_name": lambda e: vstr(e, "$.name"),
        "state": lambda e: vstr(e, "$.state"),
        "board_id": lambda e: vstr(e, "$.boardId").try_cast("bigint"),
        "start_date": lambda e: utc_timestamp(vstr(e, "$.startDate")),
        "end_date": lambda e: utc_timestamp(vstr(e, "$.endDate")),
        "goal": lambda e: vstr(e, "$.goal"),
    }
    if not sprint:
        schema = "sprint_id bigint, sprint_name string, state string, board_id bigint, start_date timestamp_ntz, end_date timestamp_ntz, goal string"
        return t.spark.createDataFrame([], schema)
    return _dimension(t, f"['{sprint}']", "sprint_id", cols)


def project(t: Tracker) -> DataFrame:
    i = F.col("issue")
    rows = t.issue_objects.select(
        _bigint_id(field(i, "project.id")).alias("project_id"),
        fstr(i, "project.key").alias("project_key"),
        fstr(i, "project.name").alias("project_name"),
        fstr(i, "project.projectTypeKey").alias("project_type_key"),
        "updated", "issue_id", F.lit(0).alias("_apos"), "fetched_at", "extract_id",
    ).filter(F.col("project_id").isNotNull())
    return latest_per_key(rows, ["project_id"], SIGHTING_ORDER).drop(*SIGHTING_ORDER)


# ------------------------------------------ first landing, every version
def link_landings(t: Tracker) -> DataFrame:
    """Every landing of an issue link (links of every landed version)."""
    i = F.col("issue")
    exploded = t.issue_objects.select(
        "issue_id", "issue_key", "fetched_at", "extract_id", "page_no", "pos",
        F.posexplode(_array(i, "issuelinks")).alias("_apos", "e"),
    )
    e = F.col("e")
    outward = F.try_variant_get(e, "$.outwardIssue", "variant")
    inward = F.try_variant_get(e, "$.inwardIssue", "variant")
    has_out = ~is_missing(outward)
    has_in = ~is_missing(inward)
    other = F.when(has_out, outward).otherwise(inward)
    rows = exploded.select(
        "issue_id", "issue_key",
        vstr(e, "$.id").alias("link_id"),
        vstr(e, "$.type.name").alias("link_type"),
        F.when(has_out, F.lit("outward")).when(has_in, F.lit("inward")).alias("direction"),
        _bigint_id(F.try_variant_get(other, "$.id", "variant")).alias("linked_issue_id"),
        vstr(other, "$.key").alias("linked_issue_key"),
        *LANDING_ORDER, "_apos",
    )
    return rows.filter(F.col("direction").isNotNull() & F.col("link_id").isNotNull())


def issue_links(t: Tracker) -> DataFrame:
    out = first_per_key(link_landings(t), ["issue_id", "link_id"], [*LANDING_ORDER, "_apos"])
    return out.select("issue_id", "issue_key", "link_id", "link_type", "direction", "linked_issue_id", "linked_issue_key")


def attachment_landings(t: Tracker) -> DataFrame:
    """Every landing of an attachment (attachments of every landed version)."""
    i = F.col("issue")
    exploded = t.issue_objects.select(
        "issue_id", "issue_key", "fetched_at", "extract_id", "page_no", "pos",
        F.posexplode(_array(i, "attachment")).alias("_apos", "e"),
    )
    e = F.col("e")
    rows = exploded.select(
        vstr(e, "$.id").alias("attachment_id"),
        "issue_id", "issue_key",
        vstr(e, "$.filename").alias("filename"),
        F.try_variant_get(e, "$.size", "bigint").alias("size_bytes"),
        vstr(e, "$.mimeType").alias("mime_type"),
        vstr(e, "$.author.accountId").alias("author_account_id"),
        vstr(e, "$.author.displayName").alias("author_name"),
        utc_timestamp(vstr(e, "$.created")).alias("attachment_created"),
        vstr(e, "$.content").alias("content_url"),
        *LANDING_ORDER, "_apos",
    )
    return rows.filter(F.col("attachment_id").isNotNull())


def issue_attachments(t: Tracker) -> DataFrame:
    out = first_per_key(attachment_landings(t), ["issue_id", "attachment_id"], [*LANDING_ORDER, "_apos"])
    return out.select(
        "attachment_id", "issue_id", "issue_key", "filename", "size_bytes", "mime_type",
        "author_account_id", "author_name", "attachment_created", "content_url",
    )


def _elements_sql(path: str) -> str:
    """Reference SQL: CTE ``elems`` with every element ``e`` of ``fields.<path>`` in every issue version."""
    return ISSUE_VERSIONS_SQL + f""",
arrays AS (
    SELECT issue_id, issue_key, updated, rec, fetched_at, extract_id, page_no, pos,
           json_extract(rec, '$.fields.{path}') AS arr,
           unnest(range(CAST(json_array_length(rec, '$.fields.{path}') AS BIGINT))) AS apos
    FROM versions WHERE json_type(rec, '$.fields.{path}') = 'ARRAY'
),
elems AS (SELECT *, json_extract(arr, '$[' || apos || ']') AS e FROM arrays)"""


def _present_sql(x: str) -> str:
    return f"coalesce(json_type({x}), 'NULL') <> 'NULL'"


# Reference SQL (DuckDB dialect): CTE ``shaped`` with every landing of an issue link.
ISSUE_LINK_LANDINGS_SQL = _elements_sql("issuelinks") + f""",
shaped AS (
    SELECT issue_id, issue_key, json_extract_string(e, '$.id') AS link_id,
           json_extract_string(e, '$.type.name') AS link_type,
           CASE WHEN {_present_sql("json_extract(e, '$.outwardIssue')")} THEN 'outward'
                WHEN {_present_sql("json_extract(e, '$.inwardIssue')")} THEN 'inward' END AS direction,
           CASE WHEN {_present_sql("json_extract(e, '$.outwardIssue')")} THEN json_extract(e, '$.outwardIssue')
                ELSE json_extract(e, '$.inwardIssue') END AS other,
           fetched_at, extract_id, page_no, pos, apos
    FROM elems
)"""

# Reference SQL (DuckDB dialect): the first landing of each issue link.
ISSUE_LINKS_SQL = ISSUE_LINK_LANDINGS_SQL + f"""
SELECT issue_id, issue_key, link_id, link_type, direction,
       {sql_json_id("json_extract(other, '$.id')")} AS linked_issue_id,
       json_extract_string(other, '$.key') AS linked_issue_key
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY issue_id, link_id ORDER BY fetched_at, extract_id, page_no, pos, apos
    ) AS landing
    FROM shaped WHERE direction IS NOT NULL AND link_id IS NOT NULL
) WHERE landing = 1
"""

def attachment_elements_sql() -> str:
    """Reference SQL: CTE ``elems`` with every landing of an attachment."""
    return _elements_sql("attachment")


# Reference SQL (DuckDB dialect): the first landing of each attachment.
ISSUE_ATTACHMENTS_SQL = attachment_elements_sql() + """
SELECT attachment_id, issue_id, issue_key, filename, size_bytes, mime_type, author_account_id, author_name,
       attachment_created, content_url
FROM (
    SELECT json_extract_string(e, '$.id') AS attachment_id, issue_id, issue_key,
           json_extract_string(e, '$.filename') AS filename,
           TRY_CAST(json_extract(e, '$.size') AS BIGINT) AS size_bytes,
           json_extract_string(e, '$.mimeType') AS mime_type,
           json_extract_string(e, '$.author.accountId') AS author_account_id,
           json_extract_string(e, '$.author.displayName') AS author_name,
           timezone('UTC', try_strptime(json_extract_string(e, '$.created'),
                                        ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z'])) AS attachment_created,
           json_extract_string(e, '$.content') AS content_url,
           row_number() OVER (
               PARTITION BY issue_id, json_extract_string(e, '$.id') ORDER BY fetched_at, extract_id, page_no, pos, apos
           ) AS landing
    FROM elems WHERE json_extract_string(e, '$.id') IS NOT NULL
) WHERE landing = 1
"""



# Reference SQL (DuckDB dialect) for the payload dimensions: for each key the
# sighting ranked highest by SIGHTING_ORDER above wins.
_SIGHTING_RANK = "updated DESC NULLS LAST, issue_id DESC, apos DESC, fetched_at DESC, extract_id DESC"

PROJECT_SQL = ISSUE_VERSIONS_SQL + f""",
sightings AS (
    SELECT {sql_json_id("json_extract(rec, '$.fields.project.id')")} AS project_id,
           json_extract_string(rec, '$.fields.project.key') AS project_key,
           json_extract_string(rec, '$.fields.project.name') AS project_name,
           json_extract_string(rec, '$.fields.project.projectTypeKey') AS project_type_key,
           updated, issue_id, 0 AS apos, fetched_at, extract_id
    FROM versions
)
SELECT project_id, project_key, project_name, project_type_key FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY {_SIGHTING_RANK}) AS pick
    FROM sightings WHERE project_id IS NOT NULL
) WHERE pick = 1
"""

COMPONENTS_SQL = _elements_sql("components") + f""",
sightings AS (
    SELECT {sql_json_id("json_extract(e, '$.id')")} AS component_id,
           json_extract_string(e, '$.name') AS component_name,
           {sql_json_id("json_extract(rec, '$.fields.project.id')")} AS project_id,
           updated, issue_id, apos, fetched_at, extract_id
    FROM elems
)
SELECT component_id, component_name, project_id FROM (
    SELECT *, row_number() OVER (PARTITION BY component_id ORDER BY {_SIGHTING_RANK}) AS pick
    FROM sightings WHERE component_id IS NOT NULL
) WHERE pick = 1
"""

FIX_VERSIONS_SQL = _elements_sql("fixVersions") + f""",
sightings AS (
    SELECT {sql_json_id("json_extract(e, '$.id')")} AS version_id,
           json_extract_string(e, '$.name') AS version_name,
           {sql_json_id("json_extract(rec, '$.fields.project.id')")} AS project_id,
           CASE WHEN trim(json_extract_string(e, '$.releaseDate')) <> ''
                THEN TRY_CAST(left(json_extract_string(e, '$.releaseDate'), 10) AS DATE) END AS release_date,
           TRY_CAST(json_extract(e, '$.released') AS BOOLEAN) AS released,
           updated, issue_id, apos, fetched_at, extract_id
    FROM elems
)
SELECT version_id, version_name, project_id, release_date, released FROM (
    SELECT *, row_number() OVER (PARTITION BY version_id ORDER BY {_SIGHTING_RANK}) AS pick
    FROM sightings WHERE version_id IS NOT NULL
) WHERE pick = 1
"""

SPRINTS_SQL = ISSUE_VERSIONS_SQL + f""",
newest_fields AS (
    SELECT body FROM catalog_pages
    WHERE resource = 'fields' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
    ORDER BY fetched_at DESC, extract_id DESC LIMIT 1
),
sprint_field AS (
    SELECT field_id FROM (
        SELECT i, json_extract_string(body, '$[' || i || '].id') AS field_id,
               json_extract_string(body, '$[' || i || '].name') AS field_name
        FROM (SELECT body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM newest_fields)
    ) WHERE field_name = 'Sprint' AND field_id IS NOT NULL
    ORDER BY i LIMIT 1
),
arrays AS (
    SELECT issue_id, updated, fetched_at, extract_id, arr,
           unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS apos
    FROM (SELECT *, json_extract(rec, '$.fields.' || (SELECT field_id FROM sprint_field)) AS arr FROM versions)
    WHERE json_type(arr) = 'ARRAY'
),
sightings AS (
    SELECT {sql_json_id("json_extract(e, '$.id')")} AS sprint_id,
           json_extract_string(e, '$.name') AS sprint_name,
           json_extract_string(e, '$.state') AS state,
           TRY_CAST(json_extract_string(e, '$.boardId') AS BIGINT) AS board_id,
           timezone('UTC', coalesce(try_strptime(json_extract_string(e, '$.startDate'),
                                                 ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z']),
                                    TRY_CAST(json_extract_string(e, '$.startDate') AS TIMESTAMPTZ))) AS start_date,
           timezone('UTC', coalesce(try_strptime(json_extract_string(e, '$.endDate'),
                                                 ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z']),
                                    TRY_CAST(json_extract_string(e, '$.endDate') AS TIMESTAMPTZ))) AS end_date,
           json_extract_string(e, '$.goal') AS goal,
           updated, issue_id, apos, fetched_at, extract_id
    FROM (SELECT *, json_extract(arr, '$[' || apos || ']') AS e FROM arrays)
)
SELECT sprint_id, sprint_name, state, board_id, start_date, end_date, goal FROM (
    SELECT *, row_number() OVER (PARTITION BY sprint_id ORDER BY {_SIGHTING_RANK}) AS pick
    FROM sightings WHERE sprint_id IS NOT NULL
) WHERE pick = 1
"""


__all__ = [
    "issues", "custom_fields_blob", "custom_field_values", "issue_labels", "issue_fix_versions",
    "issue_components", "issue_sprints", "issue_team", "issue_hierarchy", "issue_purchase_orders",
    "field_by_name", "fix_versions", "components", "sprints", "project", "issue_links",
    "issue_attachments", "number_text",
]
