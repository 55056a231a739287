from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from stewardry.operators import graphs
from stewardry.sources.scratch import materialize_measuring
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows


def test_connected_components_handles_long_chain_hub_and_random_edges(frame, setting):
    # Keep many small partitions so that no single task sees a whole component.
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = Random(1)
    chain_edges = list(pairwise(rng.sample(range(300), 300)))
    hub_edges = [(2**62, node) for node in range(400, 600)]
    random_edges = [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(90)]
    edges = [*chain_edges, *hub_edges, *random_edges, *hub_edges[:5], (700, 700)]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    components_df = graphs.connected_components(frame("a bigint, b bigint", edges))
    assert_same_rows(
        components_df,
        [
            (node, component_id)
            for node, component_id in expected.items()
            if node != component_id
        ],
    )


def test_resolve_terminal_nodes_follows_chains_and_returns_null_for_cycles(frame):
    chain_edges = [(node, node + 1) for node in range(70)]
    cyclic_edges = [
        (100, 100),
        (101, 102),
        (102, 101),
        *((node, node - 1) for node in range(103, 140)),
    ]
    resolved_df = graphs.resolve_terminal_nodes(
        frame("node bigint, successor bigint", chain_edges + cyclic_edges)
    )
    assert_same_rows(
        resolved_df,
        [(node, 70, 70 - node) for node, _ in chain_edges]
        + [(node, None, None) for node, _ in cyclic_edges],
    )


@pytest.mark.parametrize("edges_per_task", [1, 1000])
def test_page_rank_is_within_tolerance(frame, monkeypatch, edges_per_task):
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", edges_per_task)
    rng = Random(2)
    edges = Counter(
        (rng.randrange(30), rng.choice([0, rng.randrange(5, 40)])) for _ in range(200)
    )
    edges.update({(50, 51): 1, (51, 50): 90, (60, 60): 3})
    edges_df = frame(
        "source bigint, target bigint, weight bigint",
        [(*edge, weight) for edge, weight in edges.items()],
    )
    scores = {
        row.node: row.score
        for row in collect_rows(graphs.page_rank(edges_df, damping=0.6))
    }
    assert scores == pytest.approx(brute_force.page_rank(edges, damping=0.6), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)


def test_page_rank_with_hub_does_not_broadcast_scores(frame, monkeypatch, capsys):
    def explain_and_materialize(df, label, **metrics):
        df.collect()
        df.explain()
        return materialize_measuring(df, label, **metrics)

    monkeypatch.setattr(graphs, "EDGES_PER_TASK", 10)
    monkeypatch.setattr(graphs, "materialize_measuring", explain_and_materialize)
    edges = Counter(
        {(0, node): node + 1 for node in range(40)}
        | {(node, node // 2): 1 for node in range(1, 30)}
    )
    edges_df = frame(
        "source bigint, target bigint, weight bigint",
        [(*edge, weight) for edge, weight in edges.items()],
    )
    scores = {
        row.node: row.score
        for row in collect_rows(graphs.page_rank(edges_df, damping=0.3))
    }
    assert scores == pytest.approx(brute_force.page_rank(edges, damping=0.3), rel=0.001)
    plans = capsys.readouterr().out
    assert "ShuffledHashJoin" in plans and "Broadcast" not in plans
