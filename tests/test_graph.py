"""Connected components, and how much work their rounds are."""

from __future__ import annotations

import random

from tracklake.operators.graph import connected_components


def test_components_of_chains_loops_and_repeated_edges(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(400, 400), (500, None), (-3, 299), (-3, 299)]
    best = {n: n for a, b in edges if b is not None for n in (a, b)}
    for _ in best:
        for a, b in edges:
            if b is not None:
                best[a] = best[b] = min(best[a], best[b])
    got = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert sorted(map(tuple, got)) == sorted(best.items())


def test_a_round_starts_few_jobs(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(16)], "src long, dst long")
    spark.sparkContext.setJobGroup("rounds", "components of a chain")
    try:
        assert {r.component for r in connected_components(edges).collect()} == {0}
        started = len(spark.sparkContext.statusTracker().getJobIdsForGroup("rounds"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert started <= 40
