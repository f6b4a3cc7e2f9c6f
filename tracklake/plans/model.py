"""Shared derivations over one set of landed pages.

:class:`Tracker` hands every table builder the same lazily built
DataFrames (usable pages, issue objects, latest versions, child records, the
field catalogue), so a job that builds many tables plans each derivation once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.plans.catalog import FieldCatalog, newest_fields_response
from tracklake.session import configure
from tracklake.sources import scans
from tracklake.sources.landing import Landing, usable_pages

# Order that makes "the latest version of an issue" well defined.
VERSION_ORDER = ("updated", "fetched_at", "extract_id", "page_no", "pos")
# Order that makes "the first landing of a record" well defined.
LANDING_ORDER = ("fetched_at", "extract_id", "page_no", "pos")


def latest_per_key(df: DataFrame, keys: list[str], order: list[str] | tuple[str, ...]) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` (a last-wins dedup).

    A ``max_by`` aggregate: map-side partial aggregation keeps one row per key
    per task before the shuffle, so a key repeated in every run (a hot issue)
    costs one row per task, not one row per repeat.
    """
    rest = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*rest), F.struct(*order))
    return df.groupBy(*keys).agg(winner.alias("_w")).select(*keys, "_w.*")


def first_per_key(df: DataFrame, keys: list[str], order: list[str] | tuple[str, ...]) -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` (a first-wins dedup)."""
    rest = [c for c in df.columns if c not in keys]
    winner = F.min_by(F.struct(*rest), F.struct(*order))
    return df.groupBy(*keys).agg(winner.alias("_w")).select(*keys, "_w.*")


class Tracker:
    """Derived views of one landing folder (or of given page DataFrames)."""

    def __init__(
        self,
        spark: SparkSession,
        search_pages: DataFrame,
        child_pages: DataFrame,
        catalog_pages: DataFrame,
    ):
        self.spark = configure(spark)
        self._search_pages = search_pages
        self._child_pages = child_pages
        self._catalog_pages = catalog_pages
        self._child_records: dict[str, DataFrame] = {}
        #: Changelog items of these pages without issue ids, if they were written before.
        self.parsed_changelog: DataFrame | None = None

    @classmethod
    def from_landing(cls, landing: Landing) -> "Tracker":
        return cls(landing.spark, landing.search_pages(), landing.child_pages(), landing.catalog_pages())

    @classmethod
    def from_path(cls, spark: SparkSession, root: str) -> "Tracker":
        return cls.from_landing(Landing(configure(spark), root))

    @classmethod
    def from_pages(cls, pages: DataFrame) -> "Tracker":
        """From pages of all three tables in one DataFrame."""
        tables = ("search_pages", "issue_child_pages", "catalog_pages")
        return cls(pages.sparkSession, *(pages.filter(F.col("table_name") == name) for name in tables))

    @property
    def pages(self) -> DataFrame:
        """All landed pages, usable or not."""
        return self._search_pages.unionByName(self._child_pages).unionByName(self._catalog_pages)

    def only(self, issue_ids: DataFrame) -> "Tracker":
        """The same pages, of which only these issues are seen."""
        part = Tracker(self.spark, self._search_pages, self._child_pages, self._catalog_pages)
        part.__dict__["issue_objects"] = self.issue_objects.join(issue_ids, "issue_id", "left_semi")
        part.__dict__["run_keys"] = self.run_keys.join(issue_ids, "issue_id", "left_semi")
        part.__dict__["field_catalog"] = self.field_catalog
        part.parsed_changelog = self.parsed_changelog
        return part

    # ---- usable pages -------------------------------------------------
    @cached_property
    def search(self) -> DataFrame:
        return usable_pages(self._search_pages)

    @cached_property
    def children(self) -> DataFrame:
        return usable_pages(self._child_pages)

    @cached_property
    def catalogs(self) -> DataFrame:
        return usable_pages(self._catalog_pages)

    # ---- issues -------------------------------------------------------
    @cached_property
    def issue_objects(self) -> DataFrame:
        """Every landed issue version (one row per object in a usable search page)."""
        return scans.issue_objects(self.search)

    @cached_property
    def latest(self) -> DataFrame:
        """The latest version of each issue id."""
        return latest_per_key(self.issue_objects, ["issue_id"], VERSION_ORDER)

    def latest_with(self, *fields: str | None) -> DataFrame:
        """:attr:`latest` with payloads cut to these fields.

        They are cut before the winners are chosen, so whole payloads are never
        shuffled. If the latest versions are at hand already, those are used.
        """
        if "latest" in self.__dict__:
            return self.latest
        kept = [F.try_variant_get("issue", f"$.fields['{name}']", "variant").alias(name) for name in dict.fromkeys(fields) if name]
        payload = F.to_variant_object(F.struct(F.struct(*kept or [F.lit(None).alias("none")]).alias("fields")))
        return latest_per_key(self.issue_objects.withColumn("issue", payload), ["issue_id"], VERSION_ORDER)

    @cached_property
    def run_keys(self) -> DataFrame:
        return scans.run_issue_keys(self.issue_objects.drop("issue"))

    def child_records(self, resource: str) -> DataFrame:
        """Records of one child resource stamped with their run's issue id (built once per Tracker)."""
        if resource not in self._child_records:
            recs = scans.records(self.children, resource).drop("resource", "landed_at", "http_status", "table_name")
            self._child_records[resource] = scans.attach_issue_ids(recs, self.run_keys)
        return self._child_records[resource]

    # ---- catalogue ----------------------------------------------------
    @cached_property
    def field_catalog(self) -> FieldCatalog:
        return FieldCatalog.from_frame(newest_fields_response(self.catalogs))

    @cached_property
    def run_order(self) -> DataFrame:
        """Each run's earliest usable fetched_at over all three page tables."""
        return run_order(self.search.unionByName(self.children).unionByName(self.catalogs))

    @cached_property
    def catalog_run_order(self) -> DataFrame:
        """Run order by catalogue pages alone: a run lands its catalogues first, and the
        catalogue tables only need the runs that have a catalogue response."""
        return run_order(self.catalogs)


def run_order(pages: DataFrame) -> DataFrame:
    """``extract_id, run_start``: each run's earliest usable fetched_at.

    Runs are compared by ``struct(run_start, extract_id)``, so "a later run"
    needs no global ranking (and no single-partition window).
    """
    return pages.groupBy("extract_id").agg(F.min("fetched_at").alias("run_start"))


# Reference SQL (DuckDB dialect): the CTEs ``versions`` (every issue object of a
# usable search page; an identical re-landing is read once, while separate
# fetches of one page each offer their objects) and ``latest`` (each issue's
# winning version, ranked as VERSION_ORDER above).  Offsets in ``updated`` are
# applied and the result is zone-less UTC.
ISSUE_VERSIONS_SQL = """
WITH landed AS (
    SELECT DISTINCT extract_id, page_no, fetched_at, body
    FROM search_pages
    WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.issues') = 'ARRAY'
),
objects AS (
    SELECT extract_id, page_no, fetched_at, json_extract(body, '$.issues') AS arr,
           unnest(range(CAST(json_array_length(body, '$.issues') AS BIGINT))) AS pos
    FROM landed
),
versions AS (
    SELECT TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) AS issue_id,
           json_extract_string(rec, '$.key') AS issue_key,
           extract_id, page_no, pos, fetched_at, rec,
           timezone('UTC', try_strptime(json_extract_string(rec, '$.fields.updated'),
                                        ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z'])) AS updated
    FROM (SELECT *, json_extract(arr, '$[' || pos || ']') AS rec FROM objects)
    WHERE TRY_CAST(json_extract_string(rec, '$.id') AS BIGINT) IS NOT NULL
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY issue_id
            ORDER BY updated DESC NULLS LAST, fetched_at DESC, extract_id DESC, page_no DESC, pos DESC
        ) AS rank
        FROM versions
    ) WHERE rank = 1
)
"""


def sql_json_id_text(x: str) -> str:
    """DuckDB expression for a JSON id as text: NULL when missing, null, numeric 0, '' or false; true is 'True'."""
    return (
        f"CASE WHEN json_type({x}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST({x} AS DOUBLE) = 0 THEN NULL "
        f"WHEN json_type({x}) = 'BOOLEAN' THEN CASE WHEN CAST({x} AS BOOLEAN) THEN 'True' END "
        f"WHEN json_type({x}) = 'VARCHAR' AND json_extract_string({x}, '$') = '' THEN NULL "
        f"ELSE json_extract_string({x}, '$') END"
    )


def sql_json_id(x: str) -> str:
    """DuckDB expression for a JSON id as BIGINT (NULL where the text form is NULL or not a number)."""
    return f"TRY_CAST({sql_json_id_text(x)} AS BIGINT)"
