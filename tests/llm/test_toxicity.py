"""Toxicity scores of small tables made up for the tests; mild insults stand for toxic words."""

from __future__ import annotations

import random

import pytest

from tracklake.llm import toxicity

PROSE = "river stone walk light under green seven cloud paper north quiet table letter silver window garden".split()
INSULTS = ["idiot", "moron", "clown", "loser"]


@pytest.fixture(scope="module")
def learned(spark):
    rng = random.Random(1)
    texts = []
    for k in range(400):
        parts = rng.choices(PROSE, k=30)
        if k % 4 == 0:
            parts[rng.randrange(30)] = rng.choice(INSULTS)
        texts.append(" ".join(parts))
    texts += ["copied odd words of one toxic text"] * 40
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(k, int(k % 4 == 0 or k >= 400)) for k in range(len(texts))] + [(None, 1), (2, None)], "doc_id long, toxic int")
    return documents, labels


def test_toxic_words(learned):
    assert set(toxicity.toxic_words(*learned).words) == set(INSULTS)


def test_disguised_words_are_found(spark, learned):
    documents, labels = learned
    disguised = ["You 1d10t!", "what a m0r0n", "i d i o t", "a l.o.s.e.r here", "such a looooser", "CL0WN", "M-O-R-O-N", "id!ot", "idiot###", "an iiddiioott", "Moron."]
    clean = ["", None, "m or on", "a b c d e", "river $$$ stone!!!", "1234567 10 2 3 4", "l" * 50_000, "é è à ù", "idiotic", "light " * 20_000, " . "]
    rows = [(1000 + k, x, 1) for k, x in enumerate(disguised + clean)]
    both = documents.selectExpr("*", "1 as score").union(spark.createDataFrame(rows, "doc_id long, text string, score int"))
    got = {r.doc_id: r for r in toxicity.toxicity(both, labels).where("doc_id >= 1000").collect()}
    assert [x for k, x in enumerate(disguised) if got[1000 + k].score < 0.7] == []
    assert [x for k, x in enumerate(clean) if got[1000 + len(disguised) + k].toxic_words] == []
    assert [got[k].toxic_words for k in (1000, 1003)] == [["idiot"], ["loser"]]


def test_nothing_to_learn(spark, learned):
    documents, labels = learned
    assert {r.score for r in toxicity.toxicity(documents, labels.limit(0)).collect()} == {0.5}
    assert toxicity.toxicity(documents.limit(0), labels).count() == 0
