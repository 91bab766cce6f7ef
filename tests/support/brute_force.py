"""Single-node reference implementations of algorithms SQL can't express, plus quality metrics."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Mapping, Sequence

import numpy as np

Edges = Mapping[tuple[Hashable, Hashable], float]


def components(nodes: Sequence, edges: Sequence[tuple]) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def group_by_label(labels: Mapping) -> set[frozenset]:
    return {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }


def pagerank(nodes: Sequence, edges: Edges, damping: float = 0.85) -> dict:
    """Compute exact PageRank scores by solving the linear system."""
    n = len(nodes)
    adjacency = np.zeros((n, n))
    for (src, dst), weight in edges.items():
        adjacency[nodes.index(dst), nodes.index(src)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(n) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(coefficients, np.full(n, (1 - damping) / n)))
    )


def modularity(edges: Edges, labels: Mapping) -> float:
    total, volumes = sum(edges.values()), Counter()
    for edge, weight in edges.items():
        for node in edge:
            volumes[labels[node]] += weight
    internal = sum(
        weight for (src, dst), weight in edges.items() if labels[src] == labels[dst]
    )
    return internal / total - sum(
        (volume / total / 2) ** 2 for volume in volumes.values()
    )


def louvain(edges: Edges) -> dict:
    """Return community labels from the sequential Louvain algorithm.

    Moves nodes while modularity improves, then collapses each community into a node and recurses.
    """
    neighbours = defaultdict(Counter)
    for (src, dst), weight in edges.items():
        neighbours[src][dst] += weight
        neighbours[dst][src] += weight
    degrees = {node: weights.total() for node, weights in neighbours.items()}
    labels = {node: node for node in degrees}
    volumes = dict(degrees)
    total = sum(degrees.values())
    moved = True
    while moved:
        moved = False
        for node in sorted(degrees):
            old_label = labels[node]
            volumes[old_label] -= degrees[node]
            weight_to = Counter({old_label: 0})
            for neighbour, weight in neighbours[node].items():
                weight_to[labels[neighbour]] += weight if neighbour != node else 0
            labels[node] = max(
                weight_to,
                key=lambda c: weight_to[c] * total - degrees[node] * volumes[c],
            )
            volumes[labels[node]] += degrees[node]
            moved |= labels[node] != old_label
    if len(set(labels.values())) == len(labels):
        return labels
    community_edges = Counter()
    for (src, dst), weight in edges.items():
        community_edges[labels[src], labels[dst]] += weight
    parent_labels = louvain(community_edges)
    return {node: parent_labels[label] for node, label in labels.items()}


def best_kmeans_cost(
    points: np.ndarray, num_clusters: int, num_runs: int = 10
) -> float:
    """Return the lowest sum of squared distances across converged runs seeded with k-means++."""
    rng, costs = np.random.default_rng(0), []

    def squared_distances(centroids: list) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    for _ in range(num_runs):
        centroids = [rng.choice(points)]
        while len(centroids) < num_clusters:
            weights = squared_distances(centroids).min(axis=1)
            centroids.append(rng.choice(points, p=weights / weights.sum()))
        previous = None
        while not np.array_equal(
            labels := squared_distances(centroids).argmin(axis=1), previous
        ):
            centroids = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
            previous = labels
        costs.append(squared_distances(centroids).min(axis=1).sum())
    return min(costs)


def area_under_roc(scores: Sequence[float], labels: Sequence[bool]) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2
