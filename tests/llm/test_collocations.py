"""Collocations of small tables made up for the tests, against a count of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tracklake.llm import collocations


def by_counting(rows, least, most):
    counts, sizes = {}, Counter()
    for _, text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(found)
            own.update(tuple(found[k : k + n]) for n in range(1, 6) for k in range(len(found) - n + 1))
    result = []
    for lang, own in counts.items():
        kept = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        inner = {q for p, a in kept.items() for n in range(2, len(p)) for k in range(len(p) - n + 1) if own[q := p[k : k + n]] == a}
        scored = []
        for p, a in kept.items():
            if p not in inner:
                score, _, l, r = min((1000 * a * sizes[lang] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, k + 1, p.decode(), -a, l, r, sizes[lang], -score) for k, (score, a, p, l, r) in enumerate(sorted(scored)[:most])]
    return sorted(result)


def corpus():
    rng = random.Random(1)
    names = ["New  York", "as soon as possible", "à la carte menu of the day", "x x x x x x", "Tic\ttac"]
    rows = []
    for k in range(300):
        parts = [rng.choice(names) if rng.random() < 0.3 else rng.choice("river stone walk light under green the of as la".split()) for _ in range(rng.randrange(40))]
        rows.append((k, "".join(x + rng.choice([" ", " ", " ", "\t", ", ", ".\n", "\v", "  "]) for x in parts), rng.choice(["en", "fr", "und", None])))
    return rows + [rows[0]] * 5 + [(None, "New York", "en"), (401, None, "en"), (402, "", None), (403, " .,!", "de"), (404, "new york " * 3000, "xx")]


@pytest.mark.parametrize("lowered", [1 / 3, 4.0])
def test_against_counting_all(spark, monkeypatch, lowered):
    """Also where the sample proposes too little, so that further passes are needed."""
    monkeypatch.setattr(collocations, "LOWERED", lowered)
    rows = corpus()
    table = spark.createDataFrame([(*x, 1, 2) for x in rows], "doc_id long, text string, lang string, count int, phrase int").repartition(4)
    got = sorted(map(tuple, collocations.collocations(table, 20, 25).collect()))
    assert got == by_counting(rows, 20, 25) and len(got) > 30


def test_nothing_to_count(spark):
    table = spark.createDataFrame([(1, None, None)], "doc_id long, text string, lang string")
    assert collocations.collocations(table).count() == collocations.collocations(table.limit(0)).count() == 0
