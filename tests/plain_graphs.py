"""Pure-Python reference graph algorithms for validating the distributed implementations."""

from collections import Counter, defaultdict
from graphlib import TopologicalSorter


def successors(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    return adjacency


def distances(start_nodes, adjacency):
    """Return the minimum hop count (at least one) from any start node to each reachable node."""
    hops_by_node, frontier, hops = {}, set(start_nodes), 0
    while frontier:
        hops += 1
        frontier = {
            target for node in frontier for target in adjacency[node]
        } - hops_by_node.keys()
        hops_by_node |= dict.fromkeys(frontier, hops)
    return hops_by_node


def strongly_connected_components(edges):
    """Map each node to the set of mutually reachable nodes, including itself."""
    adjacency = successors(edges)
    reachable = {
        node: distances([node], adjacency)
        for node in {n for edge in edges for n in edge}
    }
    return {
        a: frozenset({a} | {b for b in reachable[a] if a in reachable[b]})
        for a in reachable
    }


def weakly_connected_components(edges):
    """Map each node to the connected component containing it, ignoring edge direction."""
    return strongly_connected_components(
        [*edges, *((target, source) for source, target in edges)]
    )


def longest_path_lengths(edges):
    """Return the length of the longest path ending at each node of a DAG."""
    predecessors = successors((target, source) for source, target in edges)
    lengths = {}
    for node in list(TopologicalSorter(predecessors).static_order()):
        lengths[node] = max(
            (lengths[source] + 1 for source in predecessors[node]), default=0
        )
    return lengths


def page_rank(personalization, weights, iterations=20, damping=0.85):
    """Compute PageRank by power iteration; ``weights`` maps (source, target) to edge weight."""
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    ranks = dict(personalization)
    for _ in range(iterations):
        dangling_mass = sum(
            rank for node, rank in ranks.items() if node not in out_weights
        )
        contributions = {
            node: dangling_mass * share for node, share in personalization.items()
        }
        for (source, target), weight in weights.items():
            contributions[target] += ranks[source] * weight / out_weights[source]
        ranks = {
            node: (1 - damping) * personalization[node] + damping * contributions[node]
            for node in personalization
        }
    return ranks


def modularity(weights, communities):
    """Compute the modularity of a community assignment; ``weights`` must hold both edge directions."""
    total_weight = sum(weights.values())
    volumes = Counter()
    for (node, _), weight in weights.items():
        volumes[communities[node]] += weight
    internal_weight = sum(
        weight for (a, b), weight in weights.items() if communities[a] == communities[b]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def group_by_label(labels):
    """Group (node, label) pairs into sets of nodes that share a label."""
    return set(
        map(frozenset, successors((label, node) for node, label in labels).values())
    )
