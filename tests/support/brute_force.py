"""Brute-force reference implementations of the distributed algorithms."""

from collections import Counter, defaultdict
from itertools import combinations


def count_pairs(groups) -> Counter:
    return Counter(
        pair for group in groups for pair in combinations(sorted(set(group)), 2)
    )


def components(nodes, edges) -> list[tuple]:
    """Return each node with the minimum node ID and size of its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    ]


def page_rank(groups, iterations: int = 20, damping: float = 0.85) -> list[tuple]:
    """Return (item, degree, PageRank score) for each item that co-occurs with another in a group."""
    weights = defaultdict(dict)
    for (a, b), count in count_pairs(groups).items():
        weights[a][b] = weights[b][a] = count
    scores = {item: 1 / len(weights) for item in weights}
    for _ in range(iterations):
        score_per_weight = {
            item: scores[item] / sum(edges.values()) for item, edges in weights.items()
        }
        contributions = {
            item: sum(
                score_per_weight[neighbour] * edges[neighbour] for neighbour in edges
            )
            for item, edges in weights.items()
        }
        scores = {
            item: (1 - damping) / len(weights) + damping * contributions[item]
            for item in weights
        }
    return [(item, len(weights[item]), scores[item]) for item in weights]


def find_frequent_itemsets(groups, min_count: int) -> list[tuple]:
    """Return (itemset, size, support count) for itemsets of two or more items in at least `min_count` groups."""
    itemsets = []

    def extend_prefix(prefix: list, supporting_groups: list[set]) -> None:
        for item, count in Counter(
            item for group in supporting_groups for item in group
        ).items():
            if count >= min_count and (not prefix or item > prefix[-1]):
                itemsets.append(([*prefix, item], len(prefix) + 1, count))
                extend_prefix(
                    [*prefix, item],
                    [group for group in supporting_groups if item in group],
                )

    extend_prefix([], [set(group) for group in groups])
    return [entry for entry in itemsets if entry[1] > 1]
