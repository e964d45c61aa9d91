"""Connected components of a graph given as an edge list.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014) turn every component into a star around its smallest node. The number of steps is logarithmic
in the longest path. Between steps, each task contracts the edges in its partition, so most
components converge early, and all of them do once the remaining edges fit in a single task.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.operators.lookup import Lookup
from flowsieve.sources.storage import materialize, materialize_with_metrics

# Limit on the number of edges that a task contracts at a time.
MAX_TASK_EDGES = 250_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-isolated `node` to its `component`, identified by the smallest node in it.

    `links` must have two string or two integer columns. Edges are undirected and may be duplicated.
    """
    edges = _canonicalize_edges(links)
    while True:
        edges, metrics = materialize_with_metrics(edges, {"n_edges": F.count("*")})
        if metrics["n_edges"] <= MAX_TASK_EDGES:
            stars = _contract_local_edges(edges.coalesce(1))
            members = F.explode(F.array("node", "neighbour")).alias("node")
            return materialize(
                stars.select(members, F.col("neighbour").alias("component")).distinct()
            )
        edges = materialize(_contract_local_edges(edges).distinct())
        symmetric_edges = edges.union(edges.select("neighbour", "node"))
        # Once a component has converged to a star, only its centre can have a degree above one.
        n_unconverged = F.count_if(
            (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
        )
        neighbourhoods = _build_neighbourhood_lookup(
            symmetric_edges, n_unsettled=n_unconverged
        )
        if neighbourhoods.measures["n_unsettled"] == 0:
            return neighbourhoods.table.select(
                "node", F.least("node", "lowest").alias("component")
            )
        edges = _small_star(materialize(_large_star(edges, neighbourhoods)))


def to_star_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of an (n, 2) edge array and their component roots.

    The root is the smallest node of a component. This lets a task emit fewer edges than it has
    nodes, however dense the graph is.
    """
    codes, node_ids = pd.factorize(edges.ravel(), sort=True)
    endpoints = codes.reshape(-1, 2)
    parent = np.arange(len(node_ids))
    while ((roots := parent[endpoints])[:, 0] != roots[:, 1]).any():
        np.minimum.at(parent, roots.max(axis=1), roots.min(axis=1))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_non_root = parent != np.arange(len(node_ids))
    return node_ids[is_non_root], node_ids[parent[is_non_root]]


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    """Orient edges from larger `node` to smaller `neighbour`; drop self-loops and duplicates."""
    cols = links.columns
    oriented = links.select(
        F.greatest(*cols).alias("node"), F.least(*cols).alias("neighbour")
    )
    return oriented.where(F.col("node") != F.col("neighbour")).distinct()


def _build_neighbourhood_lookup(edges: DataFrame, **metrics) -> Lookup:
    node_stats = edges.groupBy("node").agg(
        F.min("neighbour").alias("lowest"), F.count("*").alias("degree")
    )
    return Lookup.build(node_stats, ["node"], "degree", **metrics)


def _large_star(edges: DataFrame, neighbourhoods: Lookup) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.select(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    joined = neighbourhoods.attach(reversed_edges, spread_by=["neighbour"])
    return _canonicalize_edges(
        joined.select("neighbour", F.least("node", "lowest").alias("lowest"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = _build_neighbourhood_lookup(edges).attach(edges, spread_by=["neighbour"])
    source_node = F.coalesce(F.nullif("neighbour", "lowest"), "node")
    return _canonicalize_edges(joined.select(source_node.alias("moved"), "lowest"))


def _contract_local_edges(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars over the same nodes, in bounded chunks."""
    max_edges = MAX_TASK_EDGES

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            buffer, n_buffered = [batch], len(batch)
            while n_buffered < max_edges and (batch := next(batches, None)) is not None:
                buffer.append(batch)
                n_buffered += len(batch)
            nodes, roots = to_star_edges(pd.concat(buffer).to_numpy())
            yield pd.DataFrame({"node": nodes, "neighbour": roots})

    # Sort to make the batches deterministic. A retried task must produce identical stars, because
    # downstream tasks may read output from both attempts.
    return edges.sortWithinPartitions(edges.columns).mapInPandas(
        contract_partition, edges.schema
    )
