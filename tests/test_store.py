"""The table store: the newest finished version counts, and columns that a version lacks are null."""

from __future__ import annotations

import os
import tempfile

import pytest

from tracklake.operators.writes import TableStore, now_literal, stamp
from tracklake.tables import TABLES


@pytest.fixture
def store(spark):
    return TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "tables"))


def _labels(spark, *labels):
    rows = spark.createDataFrame([(1, "K-1", x) for x in labels], "issue_id bigint, issue_key string, label string")
    return stamp(rows, TABLES["issue_labels"], now_literal())


def test_newest_finished_version_counts(spark, store):
    assert not store.exists("issue_labels") and store.read("issue_labels").isEmpty()
    store.write("issue_labels", _labels(spark, "a"))
    unfinished = f"{store.root}/issue_labels/version=2"
    _labels(spark, "b").write.parquet(unfinished)
    os.remove(f"{unfinished}/_SUCCESS")  # as a writer leaves it that stopped half-way
    assert [r.label for r in store.read("issue_labels").collect()] == ["a"]
    store.write("issue_labels", _labels(spark, "c"))
    assert [r.label for r in store.read("issue_labels").collect()] == ["c"]


def test_new_column_is_null_in_old_rows(spark, store):
    _labels(spark, "a").drop("issue_key").write.parquet(f"{store.root}/issue_labels/version=1")
    added = {(r.table_name, r.column_name) for r in store.conform().where("added").collect()}
    assert ("issue_labels", "issue_key") in added and ("issue_labels", "label") not in added
    assert [(r.issue_key, r.label) for r in spark.read.parquet(store.path("issue_labels")).collect()] == [(None, "a")]
    assert store.conform().where("added").isEmpty()
