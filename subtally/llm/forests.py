"""Connected components, sped up by first contracting blocks of edges locally within tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from subtally.operators.components import connected_components


def contracted_components(links: DataFrame, block_links: int = 100_000) -> DataFrame:
    """Run ``connected_components`` on a materialised edge list with two long columns.

    Edges are hash-partitioned into blocks of about ``block_links``, using both endpoints to avoid
    skew from high-degree nodes. Each block is contracted to star graphs with the same
    connectivity, leaving fewer edges and shorter paths for the distributed iterations.
    """
    links = links.toDF("node", "other")
    block_id = pmod(xxhash64("node", "other"), lit(links.count() // block_links + 1))
    blocks = links.withColumn("block", block_id).groupBy("block")
    return connected_components(
        blocks.applyInArrow(_contract_to_stars, "node long, other long")
    )


def find_component_roots(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node id in each node's component, given a (2, n) array of edges."""
    roots = np.arange(n_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _contract_to_stars(links):
    edges = np.array([links["node"].to_numpy(), links["other"].to_numpy()])
    nodes = np.unique(edges)
    roots = find_component_roots(nodes.searchsorted(edges), len(nodes))
    return pa.table({"node": nodes, "other": nodes[roots]})
