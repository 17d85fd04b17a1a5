"""Distributed connected components for graphs whose edges do not fit on one machine."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipcensus import settings
from ipcensus.operators.joins import Lookup, join_lookup
from ipcensus.workspace import materialize, materialized, release

_STAR_EDGE_SCHEMA = "node bigint, component bigint"


@materialized
def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected edges between IDs ``a`` and ``b``.

    A component is labeled with one of its node IDs. In each iteration, every task first computes
    the components of its local edges. Each node is then contracted into the node with the lowest
    hash among itself and its neighbors (randomized contraction: Bögeholz, Brand and Todor, ICDE
    2020). Only edges between different contracted nodes carry over to the next iteration, until
    few enough remain for a single task.
    """
    task_links = settings.GROUP_ROWS.of(links.sparkSession)
    merge_locally = partial(_compute_local_stars, task_links)
    stars = materialize(
        links.select("a", "b").mapInArrow(merge_locally, _STAR_EDGE_SCHEMA)
    )
    successor_lookups = []
    for seed in count():
        successor_lookups.append(Lookup.of(_choose_successors(stars, seed)))
        remaining_edges = _contract_edges(stars, successor_lookups[-1])
        release(stars)
        is_last = remaining_edges.count() <= task_links
        partitioned_edges = remaining_edges.coalesce(1) if is_last else remaining_edges
        stars = materialize(
            partitioned_edges.mapInArrow(merge_locally, _STAR_EDGE_SCHEMA)
        )
        release(remaining_edges)
        if is_last:
            break
    while len(successor_lookups) > 1:
        successors = successor_lookups.pop().table
        later = stars
        stars = materialized(_propagate_components)(successors, later)
        release(successors, later)
    return _propagate_components(successor_lookups[0].table, stars)


def compute_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the minimum node ID in each one's component."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((ancestors := roots[roots]) != roots).any():
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _compute_local_stars(
    task_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def merge_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        return pa.record_batch(
            list(compute_star_edges(*endpoints)), names=["node", "component"]
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > task_links:
            yield merge_batches(buffer)
            buffer = []
    if buffer:
        yield merge_batches(buffer)


def _choose_successors(stars: DataFrame, seed: int) -> DataFrame:
    node_hash, component_hash = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in ("node", "component")
    )
    min_hash_node = F.when(node_hash <= component_hash, F.col("node")).otherwise(
        F.col("component")
    )
    return (
        stars.select(
            F.explode(F.array("node", "component")).alias("node"),
            min_hash_node.alias("winner"),
            F.least(node_hash, component_hash).alias("lot"),
        )
        .groupBy("node")
        .agg(F.min_by("winner", "lot").alias("successor"))
    )


@materialized
def _contract_edges(stars: DataFrame, successors: Lookup) -> DataFrame:
    edges = stars.where(F.col("node") != F.col("component"))
    for endpoint_col, successor_col in (("node", "a"), ("component", "b")):
        edges = successors.named(endpoint_col, successor_col).join(
            edges, [endpoint_col]
        )
    return edges.where(F.col("a") != F.col("b")).select("a", "b").distinct()


def _propagate_components(successors: DataFrame, later: DataFrame) -> DataFrame:
    """Assign each node the component that later iterations found for its successor."""
    joined = join_lookup(
        successors, later.toDF("successor", "component"), ["successor"], "left"
    )
    return joined.select(
        "node", F.coalesce("component", "successor").alias("component")
    )
