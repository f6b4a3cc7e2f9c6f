"""Iterative graph operators on edge DataFrames.

All of them run a small, fixed-shape join per round and stop when a round
changes nothing.  Each round's result is written to the session's checkpoint
folder so lineage stays short and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.session import stored


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def root_ancestor(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """``node, root, depth`` for every node of a forest given as child -> parent edges.

    Pointer jumping: every round each walking node's pointer moves to its
    pointer's pointer, doubling the distance covered, so a chain of depth d
    needs about log2(d) rounds.  A walk longer than the node count can only go
    round a cycle; such nodes (on a cycle or leading into one) get NULL root
    and depth.
    """
    e = edges.select(F.col(child).alias("node"), F.col(parent).alias("ptr")).filter(
        F.col("node").isNotNull() & F.col("ptr").isNotNull()
    ).distinct()
    nodes = e.select("node").union(e.select(F.col("ptr").alias("node"))).distinct()
    n = nodes.count()
    # state: roots are done at distance 0; other nodes walk from their parent at distance 1
    state = _cut(nodes.join(e, "node", "left").select(
        "node",
        F.coalesce("ptr", "node").alias("ptr"),
        F.when(F.col("ptr").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("dist"),
        F.when(F.col("ptr").isNull(), F.lit("done")).otherwise(F.lit("walk")).alias("state"),
    ))
    while state.filter(F.col("state") == "walk").limit(1).count() > 0:
        peer = state.select(
            F.col("node").alias("p_node"), F.col("ptr").alias("p_ptr"), F.col("dist").alias("p_dist"), F.col("state").alias("p_state")
        )
        joined = state.join(peer, F.col("ptr") == F.col("p_node"), "left")
        walking = F.col("state") == "walk"
        dist = F.when(walking, F.col("dist") + F.col("p_dist")).otherwise(F.col("dist"))
        new_state = (
            F.when(~walking, F.col("state"))
            .when(F.col("p_state") == "cycle", F.lit("cycle"))
            .when(F.col("p_state") == "done", F.lit("done"))
            .when(dist > F.lit(n), F.lit("cycle"))
            .otherwise(F.lit("walk"))
        )
        state = _cut(joined.select(
            "node",
            F.when(walking, F.col("p_ptr")).otherwise(F.col("ptr")).alias("ptr"),
            dist.alias("dist"),
            new_state.alias("state"),
        ))
    done = F.col("state") == "done"
    return state.select(
        "node",
        F.when(done, F.col("ptr")).alias("root"),
        F.when(done, F.col("dist")).cast("int").alias("depth"),
    )


def descendants(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """``ancestor, descendant``: every node that can be reached from another by following parent -> child edges.

    Each round joins the known paths with each other, so their length doubles.
    Each pair comes once, and a node on a cycle is not its own descendant.
    """
    step = edges.select(F.col(parent).alias("ancestor"), F.col(child).alias("descendant")).where("ancestor <> descendant").distinct()
    paths, known = _cut(step), -1
    while (n := paths.count()) > known:
        known = n
        onwards = paths.select(F.col("ancestor").alias("descendant"), F.col("descendant").alias("end"))
        longer = paths.join(onwards, "descendant").select("ancestor", F.col("end").alias("descendant")).where("ancestor <> descendant")
        paths = _cut(paths.union(longer).distinct())
    return paths


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` (smallest node id in its component) for every node on an edge.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label, so labels spread along edges and shortcut through earlier winners.
    Each row tells whether its label is new, so no round is compared with the one before.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = stored(e.union(e.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("label")))
    moved = True
    while moved:
        via_edges = both.join(labels.select(F.col("node").alias("b"), "label"), "b").select("a", "label", F.lit(None).alias("old"))
        step = labels.select("node", "label", F.col("label").alias("old")).union(via_edges).groupBy("node").agg(F.min("label").alias("label"), F.min("old").alias("old"))
        jump = step.join(step.select(F.col("node").alias("label"), F.col("label").alias("next")), "label")
        labels = stored(jump.select("node", F.col("next").alias("label"), (F.col("next") != F.col("old")).alias("moved")))
        moved = not labels.where("moved").isEmpty()
    return labels.select("node", F.col("label").alias("component"))
