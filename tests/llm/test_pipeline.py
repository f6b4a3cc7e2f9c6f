"""The stages of the corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = "river stone walk light under green seven cloud paper north quiet table".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(n))


def corpus(spark, texts):
    """Extra columns clash with names that the stages use themselves."""
    rows = [(k, x, "en", f"s{k % 2}", len(x or ""), 5.0, "v", "d", 7) for k, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, version string, doc string, copies int")


def test_no_scraps_of_near_copies_are_left(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(10):
        lines = [prose(rng, 10) for _ in range(20)]
        texts += ["\n".join(lines), "\n".join(prose(rng, 10) if k in (4, 11, 17) else x for k, x in enumerate(lines))]
    shared, own = "\n".join(prose(rng, 10) for _ in range(6)), prose(rng, 80)
    texts += [shared, own + "\n" + shared, "Chapter 1\n" + prose(rng, 20), "Chapter 1\n" + prose(rng, 20), None, ""]
    docs = corpus(spark, texts)
    left = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    got = {r.doc_id: r for r in left.collect()}
    assert left.columns == docs.columns and set(got) == {*range(0, 20, 2), *range(20, 26)}
    assert got[21].text == own and got[21].n_chars == len(own) and got[23].text == texts[23]
    assert {(r.score, r.version, r.doc, r.copies) for r in got.values()} == {(5.0, "v", "d", 7)}
    assert corpus_pipeline.cut_repeated_passages(spark, docs.drop("n_chars"), "").count() == len(got)
