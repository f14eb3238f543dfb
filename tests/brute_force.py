"""Brute-force reference implementations of the graph and recommendation algorithms."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from itertools import chain, permutations

import numpy as np


def components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict[Hashable, Hashable]:
    """Label each node with the first node of its connected component, using depth-first search."""
    neighbours = defaultdict(list)
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    labels = {}
    for start in neighbours:
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels


def pagerank(
    edge_weights: dict[tuple[int, int], int], damping: float = 0.85
) -> dict[int, float]:
    """Compute PageRank for a weighted, directed graph by solving the linear system directly."""
    node_index = {
        node: index for index, node in enumerate({source for source, _ in edge_weights})
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in edge_weights.items():
        weights[node_index[target], node_index[source]] = weight
    coefficients = np.eye(len(node_index)) - damping * weights / weights.sum(axis=0)
    teleport = np.full(len(node_index), (1 - damping) / len(node_index))
    return dict(zip(node_index, np.linalg.solve(coefficients, teleport)))


def rank_all_recommendations(
    order_lines: list[tuple[int, int, int]],
) -> list[tuple[int, int, int, float]]:
    """Return every (customer, position, product, score) from (customer, order, product) rows."""
    purchases = defaultdict(set)
    baskets = defaultdict(set)
    scale = 1 << 24
    for customer, order, product in order_lines:
        purchases[customer].add(product)
        baskets[order].add(product)
    order_counts, buyer_counts = (
        Counter(chain(*groups.values())) for groups in (baskets, purchases)
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    cooccurrences = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )
    affinities = defaultdict(Counter)
    for (product, candidate), count in cooccurrences.items():
        if count > 1:
            affinities[product][candidate] = (
                math.ceil(count * scale / (order_counts[product] + 5)) / scale
            )
    rankings = []
    for customer, products in sorted(purchases.items()):
        affinity_sums = Counter()
        for product in products:
            affinity_sums.update(affinities[product])
        scores = {
            candidate: affinity_sums[candidate] or -rank
            for rank, candidate in enumerate(by_popularity, 1)
        }
        ranked = sorted(
            scores.keys() - products,
            key=lambda candidate: (-scores[candidate], candidate),
        )
        rankings += [
            (customer, position, candidate, scores[candidate])
            for position, candidate in enumerate(ranked, 1)
        ]
    return rankings
