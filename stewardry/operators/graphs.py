"""Graph algorithms on edge tables. Each step is checkpointed to shared storage, so a lost executor costs one step."""

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from stewardry.operators.joins import SALT_COLUMN, lookup
from stewardry.sources.scratch import materialize, materialize_measuring, release

# A node whose out-degree exceeds this is a hub, and its edges must be salted across several tasks.
EDGES_PER_TASK = 100_000


def connected_components(
    edges: DataFrame, nodes_per_task: int = 1_000_000
) -> DataFrame:
    """Return (node, component) for every non-root node of an edge table with two id columns.

    A component is identified by its smallest node, the root, so a node without a row is its own component.

    The large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    repeat until every node points directly to its root. The number of iterations is logarithmic in the component
    size. Between iterations, each task applies path compression within its partition.
    """
    src, dst = (col(name) for name in edges.columns)
    oriented_edges = edges.where(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("component")
    )
    previous = oriented_edges
    while True:
        current = materialize(
            _compress_paths_locally(
                oriented_edges.hint("rebalance", "component"), nodes_per_task
            ),
            "links",
        )
        release(previous)
        if _is_star_forest(current):
            return current
        previous = current
        oriented_edges = _small_star(_large_star(current))


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour."""
    joined = lookup(edges, _smallest_neighbours(edges), {"component": "node"})
    return joined.select(
        "node", coalesce("smallest", "component").alias("component")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    node = when(col("component") == col("smallest"), col("node")).otherwise(
        col("component")
    )
    joined = lookup(edges, _smallest_neighbours(edges), ["node"], "inner")
    return joined.select(
        node.alias("node"), col("smallest").alias("component")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.selectExpr("stack(2, node, 1, component, 0) AS (id, hangs)")
    degrees = endpoints.groupBy("id").agg(
        F.max("hangs").alias("hangs"), count("*").alias("links")
    )
    return degrees.where("hangs = 1 AND links > 1").isEmpty()


def _compress_paths_locally(edges: DataFrame, nodes_per_task: int) -> DataFrame:
    """Run union-find within each partition, in bounded memory, to point nodes directly to their local root."""

    def compress_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while node in parent:
                parent[node] = parent.get(parent[node], parent[node])
                node = parent[node]
            return node

        def flush() -> pd.DataFrame:
            components = pd.DataFrame(
                [(node, find_root(node)) for node in parent],
                columns=["node", "component"],
                dtype="int64",
            )
            parent.clear()
            return components

        for batch in batches:
            for endpoints in zip(batch["node"].tolist(), batch["component"].tolist()):
                low, high = sorted(map(find_root, endpoints))
                if low != high:
                    parent[high] = low
            if len(parent) >= nodes_per_task:
                yield flush()
        yield flush()

    return edges.mapInPandas(compress_partition, "node bigint, component bigint")


def constrained_components(edges: DataFrame, cannot_link_pairs: DataFrame) -> DataFrame:
    """Like ``connected_components``, for edges (low, high, strength) with cannot-link constraints (low, high).

    Edges are merged in descending strength, skipping any that would violate a constraint. Each path between a
    cannot-link pair is therefore cut at its weakest edge or, on a tie, at the last one in id order.

    An unconstrained leaf whose only edge is to a smaller node, such as a duplicate, inherits that node's component.
    Of the rest, only a component that contains a cannot-link pair is processed by a single task.
    """
    all_edges = materialize(
        edges.toDF("low", "high", "strength").union(
            cannot_link_pairs.select("*", lit(None))
        ),
        "ties",
    )
    endpoints = all_edges.selectExpr(
        "stack(2, low, NULL, high, IF(strength IS NULL, NULL, low)) AS (node, leader)"
    )
    leaves = endpoints.groupBy("node").agg(
        F.max("leader").alias("leader"), count("*").alias("ties")
    )
    leaves = materialize(
        leaves.where("ties = 1 AND leader IS NOT NULL").drop("ties"), "leaves"
    )
    inner_edges = lookup(all_edges, leaves, {"high": "node"}, "left_anti")
    unconstrained = connected_components(inner_edges.dropna().select("low", "high"))
    for endpoint in ("low", "high"):
        inner_edges = lookup(inner_edges, unconstrained, {endpoint: "node"})
        inner_edges = inner_edges.withColumn(
            f"{endpoint}_root", coalesce("component", endpoint)
        ).drop("component")
    inner_edges = inner_edges.where("low_root = high_root").selectExpr(
        "low_root AS component", "low", "high", "strength"
    )
    conflicting = materialize(
        inner_edges.where("strength IS NULL").select("component").distinct(), "disputed"
    )

    def merge_strongest_first(group: pd.DataFrame) -> pd.DataFrame:
        parent, constraints = {}, defaultdict(set)

        def find_root(node: int) -> int:
            while node in parent:
                parent[node] = node = parent.get(parent[node], parent[node])
            return node

        sorted_edges = group.sort_values(
            ["strength", "low", "high"],
            ascending=[False, True, True],
            na_position="first",
        )
        for a, b, is_constraint in zip(
            sorted_edges["low"].tolist(),
            sorted_edges["high"].tolist(),
            sorted_edges["strength"].isna(),
        ):
            low, high = sorted((find_root(a), find_root(b)))
            if is_constraint:
                constraints[low].add((a, b))
                constraints[high].add((a, b))
            elif low != high and constraints[low].isdisjoint(constraints[high]):
                parent[high] = low
                constraints[low] |= constraints.pop(high)
        return pd.DataFrame(
            [(node, find_root(node)) for node in parent],
            columns=["node", "component"],
            dtype="int64",
        )

    resolved = lookup(inner_edges, conflicting, ["component"], "left_semi").groupBy(
        "component"
    )
    resolved = resolved.applyInPandas(
        merge_strongest_first, "node bigint, component bigint"
    )
    resolved = materialize(
        resolved.union(lookup(unconstrained, conflicting, ["component"], "left_anti")),
        "components",
    )
    return resolved.union(
        lookup(leaves, resolved, {"leader": "node"}).select(
            "node", coalesce("component", "leader")
        )
    )


def resolve_terminal_nodes(successors: DataFrame, jumps_per_step: int = 3) -> DataFrame:
    """Resolve (node, successor), one row per node, to (node, final, hops); final and hops are null on a cyclic path.

    This uses pointer jumping: each step self-joins the paths, multiplying the distance covered by ``jumps_per_step + 1``.
    A terminating chain longer than that distance contains a node whose terminal node has just been reached. So
    when a step resolves no new path, all unresolved paths lead into cycles.
    """
    paths = successors.select(
        "node",
        col("successor").alias("final"),
        lit(1).cast("bigint").alias("hops"),
        lit(False).alias("ended"),
    )
    paths = materialize(paths, "paths")
    previous_resolved_count = 0
    while True:
        previous = paths
        next_hops = paths.select(
            col("node").alias("_from"), struct("final", "hops", "ended").alias("_next")
        )
        for _ in range(jumps_per_step):
            paths = lookup(paths, next_hops, {"final": "_from"}).select(
                "node",
                coalesce("_next.final", "final").alias("final"),
                (col("hops") + coalesce("_next.hops", lit(0))).alias("hops"),
                coalesce("_next.ended", lit(True)).alias("ended"),
            )
        paths, metrics = materialize_measuring(
            paths, "paths", ended=count_if("ended"), total=count("*")
        )
        release(previous)
        if metrics["ended"] in (previous_resolved_count, metrics["total"]):
            return paths.select(
                "node",
                *(when(col("ended"), col(c)).alias(c) for c in ("final", "hops")),
            )
        previous_resolved_count = metrics["ended"]


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    checkpoint_interval: int = 5,
) -> DataFrame:
    """Compute weighted PageRank for (source, target, weight), one row per pair: (node, outgoing, incoming, score).

    A dangling node distributes its score over all nodes. Every score is within the relative ``tolerance`` of the
    fixed point. The convergence check is exact: any score vector is the fixed point for some non-uniform teleport
    vector, namely each score minus its inflow, and the scores can be off by no larger a factor than the ratio
    between that vector's largest and smallest entries.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = materialize(edges, "edges")
    endpoints = edges.selectExpr(
        "stack(2, source, 1, weight, 0L, target, 0, 0L, weight) AS (node, fan, outgoing, incoming)"
    )
    nodes, graph_metrics = materialize_measuring(
        endpoints.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in ("fan", "outgoing", "incoming"))
        ),
        "nodes",
        nodes=count("*"),
        weight=F.sum("incoming"),
        widest_fan=F.max("fan"),
    )
    if not graph_metrics["nodes"]:
        return nodes.drop("fan").withColumn("score", lit(0.0))
    nodes = nodes.withColumn(
        "pieces", greatest(ceil(col("fan") / EDGES_PER_TASK), lit(1))
    ).drop("fan")

    # A zero-weight self-loop keeps a node without incoming edges in every iteration and carries its previous score.
    transitions = lookup(
        edges, nodes.hint("shuffle_hash"), {"source": "node"}, "inner"
    ).select(
        "source",
        "target",
        "pieces",
        (damping * col("weight") / col("outgoing")).alias("share"),
    )
    transitions = materialize(
        transitions.union(nodes.select("node", "node", "pieces", lit(0.0))), "shares"
    )

    # A score is a node's inflow plus the teleport term. Scores start from the incoming weight, scaled to a mean of 1.
    teleport = 1 - damping
    state = nodes.withColumn(
        "inflow",
        col("incoming") * (damping * graph_metrics["nodes"] / graph_metrics["weight"]),
    )
    while True:
        previous = state
        for _ in range(checkpoint_interval):
            state = _propagate_scores(
                transitions,
                state,
                teleport,
                has_hub=graph_metrics["widest_fan"] > EDGES_PER_TASK,
            )
        implied_teleport = col("before") - col("inflow")
        state, metrics = materialize_measuring(
            state,
            "scores",
            low=F.min(implied_teleport),
            high=F.max(implied_teleport),
            mean=avg(implied_teleport),
            inflow=F.sum("inflow"),
        )
        release(previous)
        teleport = metrics["mean"]
        if metrics["high"] <= metrics["low"] * (1 + tolerance):
            score = (col("inflow") + teleport) / (
                metrics["inflow"] + teleport * graph_metrics["nodes"]
            )
            return nodes.drop("pieces").join(
                state.select("node", score.alias("score")).hint("shuffle_hash"), "node"
            )


def _propagate_scores(
    transitions: DataFrame, state: DataFrame, teleport: float, has_hub: bool
) -> DataFrame:
    """Run one PageRank iteration, returning each node's new inflow and its previous score (``before``).

    The joins are hinted because a broadcast would send all scores through the driver on every iteration.
    """
    score_columns = col("node").alias("source"), (col("inflow") + teleport).alias(
        "score"
    )
    if has_hub:
        # Salt a hub's edges and replicate its score to every salt bucket.
        scores = state.select(
            *score_columns, expr(f"explode(sequence(0L, pieces - 1)) AS {SALT_COLUMN}")
        )
        salted = transitions.withColumn(SALT_COLUMN, pmod(xxhash64("target"), "pieces"))
        contributions = lookup(
            salted, scores.hint("shuffle_hash"), ["source", SALT_COLUMN], "inner"
        )
    else:
        # The scores keep their partitioning, and all iterations between checkpoints reuse one shuffle of the edges.
        contributions = transitions.join(
            state.select(*score_columns).hint("shuffle_hash"), "source"
        )
    return contributions.groupBy(col("target").alias("node")).agg(
        expr("sum(share * score) AS inflow"),
        expr("max(IF(source = target, score, NULL)) AS before"),
        expr("max(IF(source = target, pieces, 1)) AS pieces"),
    )
