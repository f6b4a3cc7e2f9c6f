"""Registry of the synced tables: declared columns, keys, write mode and limits.

Every table is declared once here.  Writers project incoming rows onto these
columns (missing columns become typed NULLs), audits read NOT NULL and length
limits from here, and the sync applies each table's write mode by name.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}

UPSERT = "upsert"
INSERT = "insert_absent"
REPLACE = "replace"


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    max_length: int | None = None
    not_null: bool = False


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    mode: str
    scope: str = "issue_id"
    unique: tuple[tuple[str, ...], ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, _TYPES[c.type], True) for c in self.columns])


def _c(name: str, type_: str = "string", n: int | None = None, req: bool = False) -> Column:
    return Column(name, type_, n, req)


def _issue_ids() -> list[Column]:
    return [_c("issue_id", "bigint", req=True), _c("issue_key", n=20, req=True)]


_ACCOUNT = [_c("author_account_id", n=100), _c("author_name", n=255)]

TABLES: dict[str, Table] = {}


def _t(name, cols, key, mode, scope="issue_id", unique=()):
    TABLES[name] = Table(name, tuple(cols), tuple(key), mode, scope, tuple(unique))


_t("project", [
    _c("project_id", "bigint", req=True), _c("project_key", n=20, req=True), _c("project_name", n=255),
    _c("project_type_key", n=50),
], ["project_id"], UPSERT, unique=[("project_key",)])
_t("issues", [
    *_issue_ids(), _c("project_id", "bigint"), _c("project_key", n=20, req=True), _c("project_name", n=255),
    _c("issue_type", n=100), _c("summary", n=1000), _c("status", n=100), _c("status_category", n=100),
    _c("priority", n=50), _c("assignee_account_id", n=100), _c("assignee_name", n=255),
    _c("reporter_account_id", n=100), _c("reporter_name", n=255), _c("created", "timestamp_ntz"),
    _c("updated", "timestamp_ntz"), _c("resolutiondate", "timestamp_ntz"), _c("due_date", "date"),
    _c("environment"), _c("security_level", n=255), _c("original_estimate_seconds", "int"),
    _c("remaining_estimate_seconds", "int"), _c("time_spent_seconds", "int"), _c("labels"), _c("components"),
    _c("fix_versions"), _c("custom_fields_json"), _c("raw_json"),
], ["issue_id"], UPSERT, unique=[("issue_key",)])
_t("issue_changelog", [
    *_issue_ids(), _c("changelog_id", n=50, req=True), _c("item_index", "int", req=True),
    _c("field_name", n=100, req=True), _c("field_type", n=50), _c("from_value"), _c("from_string"),
    _c("to_value"), _c("to_string"), *_ACCOUNT, _c("changed_at", "timestamp_ntz", req=True),
], ["issue_id", "changelog_id", "item_index"], INSERT)
_t("status_categories", [
    _c("category_id", "int", req=True), _c("category_key", n=50), _c("category_name", n=100), _c("color_name", n=50),
], ["category_id"], UPSERT)
_t("statuses", [
    _c("status_id", n=50, req=True), _c("status_name", n=100), _c("category_id", "int"),
], ["status_id"], UPSERT)
_t("issue_status_history", [
    *_issue_ids(), _c("changelog_id", n=50, req=True), _c("item_index", "int", req=True),
    _c("from_status_id", n=50), _c("to_status_id", n=50, req=True), *_ACCOUNT,
    _c("changed_at", "timestamp_ntz", req=True),
], ["issue_id", "changelog_id", "item_index"], INSERT)
_t("worklogs", [
    *_issue_ids(), _c("worklog_id", n=50, req=True), *_ACCOUNT, _c("time_spent_seconds", "int"),
    _c("time_spent_display", n=50), _c("started_at", "timestamp_ntz"), _c("worklog_created", "timestamp_ntz"),
    _c("worklog_updated", "timestamp_ntz"), _c("comment_text"),
], ["issue_id", "worklog_id"], INSERT)
_t("comments", [
    *_issue_ids(), _c("comment_id", n=50, req=True), *_ACCOUNT, _c("body_text"),
    _c("comment_created", "timestamp_ntz"), _c("comment_updated", "timestamp_ntz"),
], ["issue_id", "comment_id"], INSERT)
_t("issue_links", [
    *_issue_ids(), _c("link_id", n=50, req=True), _c("link_type", n=100), _c("direction", n=10, req=True),
    _c("linked_issue_id", "bigint"), _c("linked_issue_key", n=20),
], ["issue_id", "link_id"], INSERT)
_t("custom_field_definitions", [
    _c("field_id", n=50, req=True), _c("field_name", n=255), _c("field_type", n=100),
], ["field_id"], UPSERT)
_t("custom_field_values", [
    *_issue_ids(), _c("field_id", n=50, req=True), _c("value"), _c("value_display"),
], ["issue_id", "field_id"], REPLACE)
_t("fix_versions", [
    _c("version_id", "bigint", req=True), _c("version_name", n=255), _c("project_id", "bigint"),
    _c("release_date", "date"), _c("released", "boolean"),
], ["version_id"], UPSERT)
_t("issue_fix_versions", [*_issue_ids(), _c("version_id", "bigint", req=True)], ["issue_id", "version_id"], REPLACE)
_t("issue_attachments", [
    _c("attachment_id", n=50, req=True), *_issue_ids(), _c("filename", n=500), _c("size_bytes", "bigint"),
    _c("mime_type", n=100), *_ACCOUNT, _c("attachment_created", "timestamp_ntz"), _c("content_url", n=1000),
], ["issue_id", "attachment_id"], INSERT)
_t("issue_labels", [*_issue_ids(), _c("label", n=255, req=True)], ["issue_id", "label"], REPLACE)
_t("issue_remote_links", [
    *_issue_ids(), _c("remote_link_id", n=50, req=True), _c("relationship", n=255), _c("title", n=500),
    _c("url", n=1000), _c("global_id", n=255),
], ["issue_id", "remote_link_id"], INSERT)
_t("issue_hierarchy", [
    _c("child_issue_id", "bigint", req=True), _c("child_issue_key", n=20, req=True),
    _c("parent_issue_id", "bigint", req=True), _c("parent_issue_key", n=20, req=True),
    _c("relationship_type", n=20, req=True),
], ["child_issue_id"], REPLACE, scope="child_issue_id")
_t("components", [
    _c("component_id", "bigint", req=True), _c("component_name", n=255), _c("project_id", "bigint"),
], ["component_id"], UPSERT)
_t("issue_components", [*_issue_ids(), _c("component_id", "bigint", req=True)], ["issue_id", "component_id"], REPLACE)
_t("sprints", [
    _c("sprint_id", "bigint", req=True), _c("sprint_name", n=255), _c("state", n=50), _c("board_id", "bigint"),
    _c("start_date", "timestamp_ntz"), _c("end_date", "timestamp_ntz"), _c("goal"),
], ["sprint_id"], UPSERT)
_t("issue_sprints", [*_issue_ids(), _c("sprint_id", "bigint", req=True)], ["issue_id", "sprint_id"], REPLACE)
_t("issue_team", [*_issue_ids(), _c("team_id", n=50, req=True), _c("team_name", n=255)], ["issue_id"], REPLACE)
_t("issue_purchase_orders", [
    *_issue_ids(), _c("po_number", n=50, req=True), _c("order_number", n=255), _c("total_cost", "double"),
    _c("qty", "double"), _c("need_date", "date"), _c("po_needed", n=50), _c("mrp_planned", n=50),
    _c("category", n=255), _c("vendor_project", n=255),
], ["issue_id"], REPLACE)

# Synced tables in load order: catalogues first, parents before children.
SYNC_ORDER = [
    "status_categories", "statuses", "custom_field_definitions", "project", "issues", "fix_versions",
    "components", "sprints", "issue_changelog", "issue_status_history", "worklogs", "comments",
    "issue_links", "issue_remote_links", "issue_attachments", "custom_field_values", "issue_labels",
    "issue_fix_versions", "issue_components", "issue_sprints", "issue_team", "issue_purchase_orders",
    "issue_hierarchy",
]

INSERT_TABLES = [n for n in SYNC_ORDER if TABLES[n].mode == INSERT]

# Foreign keys audited by check_references: (table, column, parent table, parent column).
REFERENCES = [
    ("issues", "project_id", "project", "project_id"),
    ("statuses", "category_id", "status_categories", "category_id"),
    ("issue_status_history", "from_status_id", "statuses", "status_id"),
    ("issue_status_history", "to_status_id", "statuses", "status_id"),
]
