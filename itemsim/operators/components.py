"""Connected components of a graph of any diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.operators.batches import coalesce_batches
from itemsim.operators.groups import skew_join
from itemsim.scratch import materialise, materialise_with_count, spill

MAX_EDGES_PER_TASK = 500_000

_EDGE_SCHEMA = "node BIGINT, root BIGINT"


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every node in `edges` (two BIGINT columns). Connected nodes share a root.

    Each task first contracts its edges to star graphs. While the edge count exceeds `MAX_EDGES_PER_TASK`, each node
    merges into the lowest-hashed of itself and its neighbours. This shrinks the graph by a constant factor per round,
    even along a chain (randomised contraction; Boegeholz, Brand and Todor, 2020). The remaining graph is solved in
    a single task, and its roots are propagated back through the merges in reverse order.
    """
    merge_mappings = []
    edges, n_edges = materialise_with_count(
        _contract_partitions(edges.toDF("node", "root"))
    )
    while n_edges > MAX_EDGES_PER_TASK:
        candidates = edges.selectExpr(
            "stack(4, node, node, node, root, root, node, root, root) AS (node, root)"
        )
        min_hash_root = F.min_by("root", F.xxhash64("root", F.lit(len(merge_mappings))))
        merge_mappings.append(
            spill(candidates.groupBy("node").agg(min_hash_root.alias("root")))
        )
        contracted = _map_endpoint_to_root(
            _map_endpoint_to_root(edges, merge_mappings[-1], "node"),
            merge_mappings[-1],
            "root",
        ).filter("node <> root")
        edges, n_edges = materialise_with_count(
            _contract_partitions(contracted.distinct())
        )
    roots = materialise(_contract_partitions(edges.coalesce(1), with_centres=True))
    for mapping in reversed(merge_mappings):
        roots = materialise(_map_endpoint_to_root(mapping, roots, "root"))
    return roots


def _map_endpoint_to_root(
    edges: DataFrame, mapping: DataFrame, endpoint_col: str
) -> DataFrame:
    """Replace one endpoint of each edge with its root in `mapping`, leaving unmapped endpoints unchanged."""
    mapped = skew_join(
        edges, mapping.toDF(endpoint_col, "mapped"), endpoint_col, "left"
    )
    return mapped.withColumn(endpoint_col, F.coalesce("mapped", endpoint_col)).drop(
        "mapped"
    )


def _contract_partitions(edges: DataFrame, with_centres: bool = False) -> DataFrame:
    """Process each partition in bounded chunks, linking every node to the smallest node reachable within its chunk."""
    chunk_size = MAX_EDGES_PER_TASK

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, chunk_size):
            yield _contract_to_stars(
                np.vstack([column.to_numpy() for column in chunk.columns]), with_centres
            )

    return edges.selectExpr("BIGINT(node)", "BIGINT(root)").mapInArrow(
        contract_batches, _EDGE_SCHEMA
    )


def _contract_to_stars(edges: np.ndarray, with_centres: bool) -> pa.RecordBatch:
    """Contract each component to a star centred on its smallest node, using union-find with path compression.

    A centre's self-loop is omitted unless `with_centres` is set or the node is isolated and would otherwise be lost.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
        endpoints = root[endpoints]
    output_mask = with_centres | (np.bincount(root, minlength=len(nodes)) < 2)
    return pa.record_batch(
        [nodes[output_mask], nodes[root[output_mask]]], names=["node", "root"]
    )
