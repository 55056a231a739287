"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from collections import Counter
from collections.abc import Iterable, Mapping
from difflib import SequenceMatcher
from fractions import Fraction
from itertools import combinations

import numpy as np


def normalized(text: str | None) -> str:
    text = "" if text in (None, "N/A") else text
    return "".join(c for c in text.lower() if c.isalpha() or c in "0123456789 ").strip(
        " "
    )


def matched(a: str, b: str) -> int:
    return sum(
        block.size
        for block in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks()
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def ratio_pairs(names: Mapping[int, str], threshold: float) -> list[tuple]:
    """Return (id_a, id_b, name_a, name_b, matched, ratio) for all pairs at or above the threshold."""
    pairs = []
    for (id_a, a), (id_b, b) in combinations(sorted(names.items()), 2):
        match_count = matched(a, b)
        total_length = len(a) + len(b)
        if 2 * match_count >= Fraction(str(threshold)) * total_length:
            pairs.append(
                (id_a, id_b, a, b, match_count, 2 * match_count / total_length)
            )
    return pairs


def edit_pairs(names: Mapping[int, str], threshold: float) -> list[tuple]:
    """Return (id_a, id_b, name_a, name_b, distance, similarity) for all pairs at or above the threshold."""
    pairs = []
    for (id_a, a), (id_b, b) in combinations(sorted(names.items()), 2):
        max_length = max(len(a), len(b))
        max_distance = (1 - Fraction(str(threshold))) * max_length
        if (
            abs(len(a) - len(b)) <= max_distance
            and (distance := edit_distance(a, b)) <= max_distance
        ):
            pairs.append((id_a, id_b, a, b, distance, 1 - distance / max_length))
    return pairs


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def page_rank(
    edges: Counter[tuple[int, int]], damping: float = 0.85
) -> dict[int, float]:
    """Compute the PageRank fixed point by solving the linear system directly."""
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge})
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in edges.items():
        weights[node_index[target], node_index[source]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    system = np.eye(len(node_index)) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                system, np.full(len(node_index), (1 - damping) / len(node_index))
            ),
        )
    )
