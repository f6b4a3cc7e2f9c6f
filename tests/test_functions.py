"""Column expressions on hand-written values, including the awkward ones."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tracklake.functions import display_value, offset_date, rich_text, unit_diff, utc_timestamp, value_text


def doc(*paragraphs):
    return {"type": "doc", "content": [{"type": "paragraph", "content": [{"type": "text", "text": p}]} for p in paragraphs]}


CASES = [
    ("abc", "abc", "abc"),
    ("", "", ""),
    (5.0, "5.0", "5.0"),
    (12345678.5, "12345678.5", "12345678.5"),
    (7, "7", "7"),
    (True, "true", "True"),
    ({"value": "Yes", "id": "1"}, {"value": "Yes", "id": "1"}, "Yes"),
    ({"name": "", "value": "v"}, {"name": "", "value": "v"}, "v"),
    ({"name": 7}, {"name": 7}, None),
    ([{"name": "S1"}, {"x": 1}, {"name": "S2"}], [{"name": "S1"}, {"x": 1}, {"name": "S2"}], "S1, S2"),
    (["a", "b"], ["a", "b"], None),
    ([], [], None),
    (doc("a", "b"), "ab", "ab"),
    (doc(), "", ""),
]


@pytest.mark.parametrize("raw,value,display", CASES)
def test_custom_field_rendering(spark, raw, value, display):
    df = spark.createDataFrame([(json.dumps({"v": raw}),)], "s string")
    v = F.try_variant_get(F.parse_json("s"), "$.v", "variant")
    got = df.select(value_text(v).alias("value"), display_value(v).alias("display")).first()
    if isinstance(value, (dict, list)):
        assert json.loads(got.value) == value
    else:
        assert got.value == value
    assert got.display == display


def test_rich_text_keeps_document_order_and_drops_other_nodes(spark):
    tree = {"type": "doc", "content": [
        {"type": "paragraph", "content": [{"type": "text", "text": "PO_12"}, {"type": "mention", "attrs": {"text": "@x"}}]},
        {"type": "bulletList", "content": [{"type": "listItem", "content": [
            {"type": "paragraph", "content": [{"type": "text", "text": "34 units"}, {"type": "hardBreak"}]}]}]},
    ]}
    df = spark.createDataFrame([(json.dumps(tree),), (json.dumps("plain"),), ("7",), ("null",)], "s string")
    got = [r.t for r in df.select(rich_text(F.parse_json("s")).alias("t")).collect()]
    assert got == ["PO_1234 units", "plain", None, None]


def test_rich_text_of_any_depth(spark):
    node = {"type": "text", "text": "deep"}
    for _ in range(40):
        node = {"type": "bulletList", "content": [node]}
    df = spark.createDataFrame([(json.dumps(node),)], "s string")
    assert df.select(rich_text(F.parse_json("s")).alias("t")).first().t == "deep"


def test_offset_timestamps(spark):
    rows = [("2026-08-24T19:00:00.000-0700",), ("2026-08-24T19:00:00.000Z",), ("2026-08-24",), ("junk",), ("",)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(utc_timestamp(F.col("s")).alias("ts"), offset_date(F.col("s")).alias("d")).collect()
    assert got[0].ts == dt.datetime(2026, 8, 25, 2, 0)
    assert got[0].d == dt.date(2026, 8, 24)
    assert [r.d for r in got[1:]] == [None, None, None, None]
    assert got[3].ts is None and got[4].ts is None


def test_boundary_minutes(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 10, 0, 59), dt.datetime(2026, 1, 1, 10, 1, 0))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(unit_diff("MINUTE", F.col("a"), F.col("b")).alias("m")).first().m == 1
