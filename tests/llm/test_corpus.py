"""The corpus operators on small tables made up for the tests, against plain Python or exact round trips."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tracklake.llm import exact_search, language, license_templates, licenses, mixing, near_duplicates, one_bit_search, personal_data, quality, repeated_lines, vector_blocks
from tracklake.llm.tables import stored

DOCUMENTS = "doc_id long, text string, lang string, source string, score int"


def documents(spark, texts, langs=None):
    """A clashing extra column ``score`` goes with every table."""
    rows = [(k, x, langs[k] if langs else None, f"s{k % 3}" if k % 7 else None, 1) for k, x in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def prose(rng, n, words=("river", "stone", "walk", "light", "under", "green", "seven", "cloud", "paper", "north", "quiet", "table")):
    return " ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(n))


def test_personal_data(spark):
    # addresses, numbers and accounts made up for the test
    text = "é mail a.b@c.de%x@y.z 10.0.0.256 1.2.3.4.5, 4111 1111 1111 1111 +1 (202) 555-0143 GB82 WEST 1234 5698 7654 32."
    got = {r.doc_id: r.personal_data for r in personal_data.find_personal_data(documents(spark, [text, None, "", "x" * 100_000, "+1" * 5000])).collect()}
    assert [(x.kind, x.text) for x in got[0]] == [
        ("email", "a.b@c.de"), ("email", "%x@y.z"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143"), ("iban", "GB82 WEST 1234 5698 7654 32")
    ]
    assert all(text[x.start : x.end] == x.text for x in got[0])
    assert [got[k] for k in (1, 2, 3, 4)] == [[]] * 4


def test_accounts_end_where_their_country_says(spark):
    # account numbers of public examples, in sentences made up for the test
    account, spaced = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"
    texts = [f"{x}{after}" for x in (account, spaced) for after in (" Please pay", " BIC COBADEFF", " 2024", "", ", " + account)] + [account + "1", "DE88" + account[4:]]
    got = {r.doc_id: [x.text for x in r.personal_data if x.kind == "iban"] for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert got == {k: [x for x in (account, spaced) if x in text] if k < 4 or 5 <= k < 9 else [account] * 2 if k == 4 else [spaced, account] if k == 9 else [] for k, text in enumerate(texts)}


def test_context_reaches_lists_and_words_after(spark):
    # numbers made up for the test
    numbers = [f"{k}-45-6789" for k in range(123, 131)]
    texts = ["SSN " + ", ".join(numbers), ", ".join(numbers) + " are SSNs", f"{numbers[0]} (social security)", f"{numbers[0]} and {numbers[1]}", f"SSN {'x' * 50} {numbers[0]}"]
    got = {r.doc_id: [x.text for x in r.personal_data] for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert got == {0: numbers, 1: numbers, 2: numbers[:1], 3: [], 4: []}


def passages_cut(texts):
    """Every run of lines with 50 words that has begun before, looked up one by one."""
    first, gone = {}, {}
    for doc, text in enumerate(texts):
        lines = [(k, x, len(x.split())) for k, x in enumerate((text or "").split("\n")) if x.split()]
        for begin in range(len(lines)):
            for end in range(begin + 1, len(lines) + 1):
                run = lines[begin:end]
                if sum(x[2] for x in run) >= 50 and first.setdefault(tuple(x[1] for x in run), (doc, begin)) != (doc, begin):
                    gone.setdefault(doc, set()).update(x[0] for x in run)
    return {k: (x if k not in gone else "\n".join(y for n, y in enumerate(x.split("\n")) if n not in gone[k]), len(gone.get(k, ()))) for k, x in enumerate(texts)}


def test_repeated_passages_against_all_runs(spark):
    rng = random.Random(10)
    known = [prose(rng, rng.choice([1, 2, 5, 12, 30])) for _ in range(60)] + ["", " \t"]
    texts = [None, "", prose(rng, 60), "\n".join(["la la"] * 70)]
    for _ in range(40):  # stretches of the same lines, now and then with others between
        begin = rng.randrange(50)
        texts.append("\n".join(known[begin : begin + rng.randrange(1, 25)] + [prose(rng, 9)] * rng.randrange(3) + known[: rng.randrange(12)]))
    texts += [texts[2], '"Yes," she said to him.\n' + prose(rng, 20), '"Yes," she said to him.', "\n".join(f"w{k}" for k in range(200)), "\n".join(f"w{k}" for k in range(10, 200))]
    table = documents(spark, texts).selectExpr("*", "doc_id as doc", "text as version", "'x' as lines_cut")
    got = {r.doc_id: (r.text, r.lines_cut) for r in repeated_lines.without_repeated_lines(table).collect()}
    assert got == passages_cut(texts) and got[max(got)] == ("", 190) and sum(x[1] > 0 for x in got.values()) > 15
    assert repeated_lines.without_repeated_lines(table.limit(0)).count() == 0


def test_rounds_leave_no_joins_for_the_end(spark):
    line = prose(random.Random(4), 30)
    found = repeated_lines.repeated_lines(documents(spark, [f"{line}\n{line} b\n{k}" for k in range(3)]))
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString() and found.where("cut").count() == 4


def test_quality_learns_shouting(spark):
    rng = random.Random(1)
    texts = [prose(rng, 40) if k % 2 else prose(rng, 40).upper().replace(" ", "!! ") for k in range(200)] + [None, ""]
    labels = spark.createDataFrame([(k, k % 2) for k in range(150)] + [(None, 1), (1, None)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.quality_scores(documents(spark, texts), labels).collect()}
    assert all((got[k] >= 0.5) == bool(k % 2) for k in range(150, 200)) and got[200] == got[201] and len(got) == len(texts)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_texts_of_one_template_are_not_paired(spark):
    # 40 sets that share 60 shingles of 100, and one more that differs from the first in 5
    members = [list(range(60)) + list(range(1000 * k, 1000 * k + 40)) for k in range(1, 41)]
    members.append(members[0][:-5] + list(range(99_000, 99_005)))
    sets = spark.createDataFrame([(k, x, k) for k, x in enumerate(members)], "id long, shingles array<long>, version long")
    known = spark.createDataFrame([(k, k, len(x), [0] * 8) for k, x in enumerate(members)], "id long, component long, size long, sketch array<long>")
    assert near_duplicates.with_common_rare_shingle(known, sets).collect() == [(0, 40)]


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(2)
    base = prose(rng, 120).split()
    texts = [None, "", " \t", "two words", "Two  WORDS", "two words more"]
    for k in range(60):  # copies of one text with ever more words changed, and some of them twice
        own = list(base)
        for at in rng.sample(range(120), k % 12):
            own[at] = f"new{k}"
        texts += [" ".join(own)] * (1 + k % 2)
    sets, group = [shingles(x) for x in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == {k: (len(sets[k]), g, g == k) for k, g in enumerate(group)}


@pytest.fixture(scope="module")
def vectors(spark):
    rng = random.Random(3)
    rows = [(k, [rng.gauss(0, 1) for _ in range(16)]) for k in range(300)]
    odd = [(300, None), (301, [None] * 16), (302, [float("nan")] * 16), (303, rows[0][1]), (None, rows[1][1])]
    return dict(rows) | {303: rows[0][1]}, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def ranked(known, query, k, measure):
    return sorted(((-measure(known[query], v), i) for i, v in known.items() if i != query))[:k]


def test_exact_search(vectors):
    known, table = vectors
    got = {}
    for r in exact_search.exact_top_k(table.where("vec_id % 20 = 0"), table, 7).collect():
        got.setdefault(r.query_id, []).append((r.rank, -r.score, r.vec_id))
    whole = {i: [int(64 * x // 1) for x in v] for i, v in known.items()}
    for query in range(0, 300, 20):
        assert [x[1:] for x in sorted(got[query])] == ranked(whole, query, 7, lambda a, b: sum(x * y for x, y in zip(a, b)))


def test_blocks_are_shuffled(vectors):
    rows = stored(vector_blocks.usable(vectors[1]))
    packed = vector_blocks.block_pairs(rows, rows)
    assert "Broadcast" not in packed._jdf.queryExecution().executedPlan().toString()


def test_one_bit_search_recall(vectors):
    known, table = vectors
    found = {(r.query_id, r.vec_id) for r in one_bit_search.nearest(table.where("vec_id % 20 = 0"), table, 10).collect()}
    wanted = {(q, i) for q in range(0, 300, 20) for _, i in ranked(known, q, 10, lambda a, b: sum(x * y for x, y in zip(a, b)))}
    assert len(found) == len(wanted) and len(found & wanted) >= 0.9 * len(wanted)


@pytest.mark.parametrize("search", [exact_search.exact_top_k, one_bit_search.nearest])
def test_repeated_queries_are_one(vectors, search):
    _, table = vectors
    queries = table.where("vec_id in (20, 40)")
    larger = queries.selectExpr("vec_id", "transform(embedding, x -> x + 1) as embedding")
    once, often = (sorted(map(tuple, search(x, table, 7).collect())) for x in (queries, queries.union(queries).union(larger)))
    assert len(once) == 14 and often == once


def test_mixing_keeps_rows_without_id(spark):
    rng = random.Random(8)
    table = documents(spark, [prose(rng, 10) for _ in range(300)]).selectExpr("if(doc_id % 2 = 0, null, doc_id) as doc_id", "text", "source")
    wanted = {r.source: r.target for r in mixing.mix_copies(table).select("source", "target").distinct().collect()}
    got = {r.source: r.words for r in mixing.mixed(table).groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("words")).collect()}
    assert all(abs(got[source] - target) <= 10 for source, target in wanted.items())


def test_one_row_of_each_document_stays(spark):
    rng = random.Random(9)
    a, b, c = (prose(rng, 30) for _ in range(3))
    rows = [(1, a), (1, a), (2, a), (3, b), (3, b), (None, c), (None, c), (None, b + " more")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_each_group(spark, table, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, a), (3, b), (None, c), (None, b + " more")], key=str)


def test_mixing(spark):
    rng = random.Random(4)
    texts = [prose(rng, rng.randrange(1, 60)) for _ in range(600)] + [None, ""]
    rows = mixing.mix_copies(documents(spark, texts)).collect()
    assert {r.doc_id: r.size for r in rows} == {k: len((x or "").split()) for k, x in enumerate(texts)}
    assert abs(sum({r.source: r.target for r in rows}.values()) - sum(r.size for r in rows)) < 1e-6
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) / own[0].target - 1) < 0.02 and max(r.copies for r in own) <= 3
    assert {r.doc_id: r.copies for r in rows} == {r.doc_id: r.copies for r in mixing.mix_copies(documents(spark, texts).repartition(5)).collect()}


def test_languages(spark):
    rng = random.Random(5)
    vocabulary = {"xx": ("kala", "meri", "talo", "sana"), "yy": ("brzk", "vltn", "strc", "prst")}
    texts = [" ".join(rng.choices(vocabulary["xx" if k % 2 else "yy"], k=30)) for k in range(80)] + [None, "12 34 !", "", "½ ²"]
    table = documents(spark, texts, ["xx" if k % 2 else "yy" for k in range(80)] + [None] * 4)
    got = {r.doc_id: r.lang_pred for r in language.languages(table, table.where("doc_id < 60")).collect()}
    assert got == {k: "und" if k >= 80 else "xx" if k % 2 else "yy" for k in range(84)}


def test_licenses(spark):
    rng = random.Random(6)
    apache = "Licensed under the Apache License, Version 2.0."
    long_notice = license_templates.HEADERS[4][1]
    changed = long_notice.replace("redistribute", "share")
    texts = [f"{prose(rng, 31)} {apache} {prose(rng, 9)} {apache}", f"{prose(rng, 50)}\n{changed}", apache[:20], None, prose(rng, 300)]
    got = sorted((r.doc_id, r.license, r.first_word) for r in licenses.license_notices(documents(spark, texts)).collect())
    assert got == [(0, "Apache-2.0", 31), (0, "Apache-2.0", 47), (1, "GPL-2.0", 50)]


def test_licenses_are_told_apart(spark):
    rng = random.Random(7)
    full = dict(license_templates.notices()[::-1]) | {x: t for x, t in license_templates.notices() if len(t) > 500}
    header = license_templates.HEADERS[4][1].replace("software; you", "software: you").replace("Foundation; either version 2", "Foundation, either version 3")
    short = {
        "MIT": "Licensed under the MIT License", "CC-BY-SA-4.0": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "ISC": "released under the ISC license",
        "AGPL-3.0": "under the terms of the GNU Affero General Public License, version 3", "GPL": "distributed under the GNU General Public License", "GPL-3.0": header,
    }
    wanted = [*short.items(), *((x, full[x]) for x in ("BSD-2-Clause", "BSD-3-Clause", "MIT", "0BSD", "ISC", "LGPL-2.1", "GPL-3.0", "AGPL-3.0", "MPL-2.0"))]
    texts = [f"{prose(rng, 20)} {text} {prose(rng, 20)}" for _, text in wanted]
    got = sorted((r.doc_id, r.license, r.first_word) for r in licenses.license_notices(documents(spark, texts)).collect())
    assert [x[:2] for x in got] == [(k, license) for k, (license, _) in enumerate(wanted)]
