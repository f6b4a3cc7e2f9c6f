"""Write modes and a versioned Parquet table store.

The three write modes are pure ``(target, batch) -> DataFrame`` functions:

* :func:`upsert` — matched keys are overwritten entirely (NULLs included) and
  restamped; unmatched keys are inserted; nothing is deleted.
* :func:`insert_absent` — only keys not stored yet are added, so the first
  stored row wins; returns just the new rows, which are appended.
* :func:`replace_children` — every stored row of each issue in scope is
  dropped (even when the batch has no rows for it), then the batch is added.

Plain Parquet has no MERGE or DELETE, so :class:`TableStore` writes their result
as a new version of the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType

from tracklake.sources.landing import PAGE_ID, PARSED_SCHEMA, parse_pages
from tracklake.tables import INSERT, TABLES, Table

LOADED_AT = "etl_loaded_at"
ROW_ID = "row_id"


def conform(df: DataFrame, table: Table) -> DataFrame:
    """Project rows onto the table's declared columns: cast, reorder, fill missing with typed NULLs."""
    have = set(df.columns)
    cols = []
    for c, f in zip(table.columns, table.schema.fields):
        src = F.col(c.name) if c.name in have else F.lit(None)
        cols.append(src.cast(f.dataType).alias(c.name))
    return df.select(*cols)


def stamp(df: DataFrame, table: Table, loaded_at: Column) -> DataFrame:
    """Add the load time to every row and, on append-only tables, a surrogate row id."""
    out = df.withColumn(LOADED_AT, loaded_at.cast("timestamp_ntz"))
    if table.mode == INSERT:
        out = out.withColumn(ROW_ID, F.xxhash64(*[F.col(k) for k in table.key]))
    return out


def stored_columns(table: Table) -> list[str]:
    extra = [LOADED_AT] + ([ROW_ID] if table.mode == INSERT else [])
    return table.column_names + extra


def upsert(target: DataFrame, batch: DataFrame, keys: list[str], newer: str | None = None) -> DataFrame:
    """Target rows without a batch match, plus every batch row.

    With ``newer`` set, a batch row whose stored counterpart has a strictly
    greater value in that column is skipped, so an older version never
    overwrites a newer one.
    """
    if newer is not None:
        batch = not_older(target, batch, keys, newer)
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch)


def not_older(target: DataFrame, batch: DataFrame, keys: list[str], newer: str) -> DataFrame:
    """Batch rows unless their stored counterpart has a strictly greater ``newer`` value."""
    stored = target.select(*keys, F.col(newer).alias("_stored"))
    return batch.join(stored, keys, "left").filter(
        F.col("_stored").isNull() | F.col(newer).isNull() | (F.col(newer) >= F.col("_stored"))
    ).drop("_stored")


def insert_absent(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose key is not stored yet (the rows to append)."""
    return batch.join(target.select(*keys), keys, "left_anti")


def replace_children(target: DataFrame, scope: DataFrame, batch: DataFrame, scope_col: str) -> DataFrame:
    """Drop every stored row of the issues in ``scope`` (a one-column DataFrame), then add the batch."""
    kept = target.join(scope.select(F.col(scope.columns[0]).alias(scope_col)).distinct(), scope_col, "left_anti")
    return kept.unionByName(batch)


class TableStore:
    """Tables under one folder, and the landed pages they were built from.

    Each write adds a whole new version of a table; readers take the newest one
    that was finished, so a failed write changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, name: str, mark: str = "_SUCCESS") -> list[tuple[int, bool]]:
        """Number of every version of a table, and whether it was finished: whether it holds the file ``mark``."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = [x.getPath() for x in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted((int(p.getName().removeprefix("version=")), fs.exists(p.suffix(f"/{mark}"))) for p in found)

    def path(self, name: str) -> str | None:
        """Folder of the newest finished version."""
        finished = [n for n, ok in self._versions(name) if ok]
        return f"{self.root}/{name}/version={finished[-1]}" if finished else None

    def exists(self, name: str) -> bool:
        return self.path(name) is not None

    def read(self, name: str) -> DataFrame:
        """The current rows with the declared columns; those that the stored version lacks are null."""
        table = TABLES[name]
        schema = table.schema.add(LOADED_AT, TimestampNTZType())
        if table.mode == INSERT:
            schema = schema.add(ROW_ID, LongType())
        path = self.path(name)
        return self.spark.read.schema(schema).parquet(path) if path else self.spark.createDataFrame([], schema)

    def write(self, name: str, rows: DataFrame) -> None:
        number = max((n for n, _ in self._versions(name)), default=0) + 1
        rows.select(*stored_columns(TABLES[name])).write.parquet(f"{self.root}/{name}/version={number}")

    def conform(self) -> DataFrame:
        """Create missing tables and add missing columns, null in old rows; returns every stored column and whether it is new."""
        columns = []
        for name, table in TABLES.items():
            path = self.path(name)
            had = self.spark.read.parquet(path).columns if path else []
            if set(stored_columns(table)) - set(had):
                self.write(name, self.read(name))
            fields = self.spark.read.parquet(self.path(name)).schema.fields
            columns += [(name, k, f.name, f.dataType.simpleString(), f.name not in had) for k, f in enumerate(fields)]
        return self.spark.createDataFrame(columns, "table_name string, ordinal int, column_name string, data_type string, added boolean")

    def pages(self, besides: str) -> DataFrame | None:
        """All pages applied so far, parsed, without those of the batch ``besides``; None if there are none."""
        paths = self.applied(besides)
        return self.read_pages(paths) if paths else None

    def applied(self, besides: str) -> list[str]:
        """Where the pages applied so far are kept, one folder for each batch but ``besides``."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/applied_pages")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        batches = [p.getPath().getName() for p in fs.listStatus(folder)] if fs.exists(folder) else []
        newest = {b: [n for n, ok in self._versions(f"applied_pages/{b}", "_APPLIED") if ok][-1:] for b in batches if b != f"batch={besides}"}
        return [f"{self.root}/applied_pages/{b}/version={n}" for b, numbers in newest.items() for n in numbers]

    def derived(self, name: str, paths: list[str], build: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The rows that ``build`` makes of kept pages, written once for each batch, so that later syncs only read them."""
        places = [path.replace(f"{self.root}/applied_pages/", f"{self.root}/{name}/", 1) for path in paths]
        for path, place in zip(paths, places):
            mark = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{place}/_SUCCESS")
            if not mark.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(mark):
                build(self.read_pages([path])).write.mode("append").parquet(place)  # a write that stopped half-way left no rows
        return self.spark.read.parquet(*places)

    def read_pages(self, paths: list[str]) -> DataFrame:
        # the resource is read from the folder's name, so that steps which need one kind of record open no other files
        schema = PARSED_SCHEMA.replace("resource STRING", "kind STRING")
        pages = self.spark.read.schema(schema).option("basePath", f"{self.root}/applied_pages").parquet(*paths)
        return pages.withColumn("resource", F.expr("substring(kind, 2)")).drop("kind", "batch", "version")

    def keep_pages(self, pages: DataFrame, batch: str) -> tuple[DataFrame, str]:
        """Parse pages and write them, one folder for each kind of record; returns them as written, and where.

        They are dealt out by page first, so that a few large files are parsed, and
        read by later steps, in as many tasks as the cluster can run. They count as
        applied only after :meth:`mark_applied`.
        """
        number = max((n for n, _ in self._versions(f"applied_pages/batch={batch}")), default=0) + 1
        path = f"{self.root}/applied_pages/batch={batch}/version={number}"
        kind = F.concat(F.lit("_"), "resource")  # an empty name would be read as null
        parse_pages(pages.repartition(*PAGE_ID)).withColumn("kind", kind).drop("body", "resource").write.partitionBy("kind").parquet(path)
        return self.read_pages([path]), path

    def mark_applied(self, path: str) -> None:
        mark = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_APPLIED")
        mark.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(mark).close()


def now_literal(at: dt.datetime | None = None) -> Column:
    """Load stamp: a fixed instant when given, otherwise the current UTC time."""
    if at is None:
        return F.current_timestamp().cast("timestamp_ntz")
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
