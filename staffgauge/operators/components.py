"""Connected components by repeated graph contraction."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staffgauge.operators.joins import lookup_join
from staffgauge.scratch import cut_lineage, land
from staffgauge.session import register_pickle_by_value


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Label each ``node`` in the edge list (``src``, ``dst``) with its connected ``component``.

    Nodes are non-blank strings. Each task contracts its own edges into stars. A node that appears in several
    stars links their roots, and that smaller graph is solved recursively. Roots are picked in a new
    pseudo-random order at each level, so even a long chain shrinks geometrically. Rebalancing spreads the
    edges of a high-degree node over several tasks. The node used as the component ID is arbitrary.
    """
    register_pickle_by_value()
    rebalanced = edges.select("src", "dst").hint("rebalance", "src")
    stars = cut_lineage(
        rebalanced.mapInPandas(
            partial(_contract_edges, level=level), "node string, centre string"
        )
    )
    first_root = expr(
        f"min(struct(xxhash64(centre, {level}), centre)).centre AS component"
    )
    assignments = stars.groupBy("node").agg(first_root)
    root_edges = stars.join(assignments, "node").selectExpr(
        "component AS src", "centre AS dst"
    )
    remaining_edges = land(root_edges.where("src != dst").distinct(), "components")
    if remaining_edges.isEmpty():
        return assignments
    merged = connected_components(remaining_edges, level + 1).toDF(
        "component", "merged"
    )
    return lookup_join(assignments, merged, "component").selectExpr(
        "node", "coalesce(merged, component) AS component"
    )


def _contract_edges(
    batches: Iterator[pd.DataFrame], level: int
) -> Iterator[pd.DataFrame]:
    endpoints = [batch.to_numpy().ravel() for batch in batches]
    if not endpoints:
        return
    codes, nodes = pd.factorize(np.concatenate(endpoints))
    order = np.argsort(
        pd.util.hash_array(nodes, hash_key=f"{level:016d}"), kind="stable"
    )
    src, dst = np.argsort(order)[codes].reshape(-1, 2).T
    parent = np.arange(len(nodes))
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    yield pd.DataFrame({"node": nodes[order], "centre": nodes[order][parent]})
