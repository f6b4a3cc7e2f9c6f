"""Turns a table of raw documents into tokens for training: one function for each stage, each result written before the next begins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import mixing, near_duplicates, pieces, quality, repeated_lines
from tracklake.llm.mixing import word_count
from tracklake.llm.tables import read_table, stored


#: A text is a near copy, and goes as a whole, if it repeats a passage and so large a share of its words is in
#: lines that occur before. What the cuts would leave of it are the few places where it differs.
COPIED = 0.75


def _apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``doc_id`` and ``text`` next to the other columns under names that no stage uses, and what those stand for."""
    names = {f"_kept_{k}": c for k, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return docs.select("doc_id", "text", *(F.col(f"`{c}`").alias(k) for k, c in names.items())), names


def _together(docs: DataFrame, names: dict[str, str], like: DataFrame) -> DataFrame:
    """The columns of ``like`` again, in their order."""
    held = {c: k for k, c in names.items()}
    return docs.select(*(F.col(held.get(c, c)).alias(c) for c in like.columns))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects. It learns from all labels."""
    weights, intercept = quality.train(stored(quality.training_rows(docs, read_table(spark, sf_dir, "labels"))))
    held, names = _apart(docs)
    return _together(quality.with_scores(held, weights, intercept).where("score >= 0.5"), names, docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts later copies of repeated passages. Near copies go, so that no scraps of them stay."""
    held, names = _apart(docs)
    cut = repeated_lines.without_repeated_lines(held)
    words = word_count(F.col("text")) + F.col("words_cut")
    left = cut.where(~((F.col("words_cut") > 0) & (F.col("words_seen") >= COPIED * words)))
    for held_name in (k for k, c in names.items() if c == "n_chars"):
        left = left.withColumn(held_name, F.when(F.col("lines_cut") > 0, F.length("text")).otherwise(F.col(held_name)))
    return _together(left, names, docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates, and one row of each document.

    Rows with the same id are one document; without an id, those with the same text.
    """
    dropped = near_duplicates.near_duplicate_groups(docs).where("not kept").select("doc_id")
    left = docs.join(dropped, "doc_id", "left_anti")
    text = F.when(F.col("doc_id").isNull(), F.sha2("text", 256))
    return left.groupBy("doc_id", text.alias("_text")).agg(F.min(F.struct(*docs.columns)).alias("_row")).select("_row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources reach their target weights."""
    return mixing.mixed(docs)


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces each text by sampled pieces of the default model."""
    model = pieces.PieceModel(pieces.default_model())
    return pieces.encode(docs.select("doc_id", "lang", "source", "text"), model, "doc_id", "text").select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("quality", keep_good),
    ("repeated lines", cut_repeated_passages),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each reads what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
