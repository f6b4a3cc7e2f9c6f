"""Runnable jobs over the tables of a training corpus: each takes ``(spark, root)``, root being the folder of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import collocations, exact_search, language, licenses, mixing, near_duplicates, one_bit_search, personal_data, pieces, quality, repeated_lines, toxicity, whitening
from tracklake.llm.tables import fold, read_table

#: One vector in so many is a query.
QUERY_EVERY = 20
NEIGHBOURS = 20


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """For each document, how much personal data of each kind it has and where; a digest fixes the places of the base kinds."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")
    spans = F.col("personal_data")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = personal_data.as_text(personal_data.base_spans(spans))
    return found.select(
        "doc_id", *map(count, personal_data.BASE), F.sha2(base, 256).alias("base_sha256"), personal_data.as_text(spans).alias("spans"),
        count("iban"), count("ssn"), F.array_min(F.transform(spans, lambda x: x["score"])).alias("least_score"),
    )


def line_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """The documents without later copies of repeated runs of lines, and how many lines each lost."""
    return repeated_lines.without_repeated_lines(read_table(spark, root, "documents"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document, learned without the third of the labels that ``held_out`` marks."""
    documents, held_out = read_table(spark, root, "documents"), fold("doc_id", 3) == 1
    scored = quality.quality_scores(documents, read_table(spark, root, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of each document, and the one that stays."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))


def exact_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth vector the 20 others with the highest integer inner product."""
    vectors = read_table(spark, root, "embeddings")
    return exact_search.exact_top_k(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS).withColumn("rank", F.col("rank").cast("int"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    copies = mixing.mix_copies(read_table(spark, root, "documents"))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source", "copies")


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned without the quarter of the documents that ``held_out`` marks."""
    documents, held_out = read_table(spark, root, "documents"), fold("doc_id", 4) == 2
    return language.languages(documents, documents.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def approximate_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth vector the 20 nearest others found with one-bit codes."""
    vectors = read_table(spark, root, "embeddings")
    return one_bit_search.nearest(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS)


def sampled_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Each document as sampled pieces, and whether decoding them gives back its text exactly.

    ``model`` is the path of a SentencePiece model; by default the one of
    :func:`pieces.default_model`.
    """
    known = pieces.PieceModel(model or pieces.default_model())
    encoded = pieces.encode(read_table(spark, root, "documents").select("doc_id", "text"), known, "doc_id", "text")
    decoded = pieces.decode(encoded, known, "decoded")
    return decoded.select("doc_id", F.size("token_ids").alias("n_tokens"), F.col("text").eqNullSafe(F.col("decoded")).alias("lossless"), "token_ids")


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice found in the documents."""
    return licenses.license_notices(read_table(spark, root, "documents"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best collocations of each language, out of phrases that occur 100 times."""
    return collocations.collocations(read_table(spark, root, "documents"))


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document, learned without the third of the labels that ``held_out`` marks."""
    documents, held_out = read_table(spark, root, "documents"), fold("doc_id", 3) == 1
    scored = toxicity.toxicity(documents, read_table(spark, root, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "toxic_words")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first 32 whitened components of every vector."""
    return whitening.whitened_components(read_table(spark, root, "embeddings"))
