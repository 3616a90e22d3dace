"""Graph algorithms implemented as iterative joins on an edge table of ``src`` and ``dst`` node IDs.

Each iteration is materialized in the shared scratch directory, which truncates lineage and limits
recomputation after an executor loss to one iteration. Only a few counts return to the driver.
Neighbors are always combined using partial aggregation, so even a hub with a third of all edges
is never collected into a single task.
"""

from tablepulse.operators.graph.components import (
    connected_components,
    strong_components,
)
from tablepulse.operators.graph.modularity import communities
from tablepulse.operators.graph.nodes import number_edges, number_nodes, relabel
from tablepulse.operators.graph.page_rank import personalized_page_rank
from tablepulse.operators.graph.search import distances_from, longest_paths, reach

__all__ = [
    "communities",
    "connected_components",
    "distances_from",
    "longest_paths",
    "number_edges",
    "number_nodes",
    "personalized_page_rank",
    "reach",
    "relabel",
    "strong_components",
]
