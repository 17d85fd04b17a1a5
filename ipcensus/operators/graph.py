"""Breadth-first search (BFS) distances from the minimum node of each connected component."""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipcensus import settings
from ipcensus.operators.components import connected_components, compute_star_edges
from ipcensus.operators.joins import Lookup, join_lookup
from ipcensus.workspace import (
    AppendOnlyTable,
    materialize,
    materialize_with_count,
    materialized,
    release,
)

_DISTANCE_SCHEMA = pa.schema(
    [("node", pa.int64()), ("origin", pa.int64()), ("hops", pa.int32())]
)


@materialized
def distances_from_origin(links: DataFrame) -> DataFrame:
    """Return ``node``, ``origin`` and ``hops``, given undirected edges between IDs ``a`` and ``b``.

    A component's origin is its minimum node ID. Finding the components takes a number of iterations
    logarithmic in their size. Small components are then traversed within tasks, so a long chain
    does not cost one Spark job per edge; large ones are traversed with joins, one level at a time.
    """
    spark = links.sparkSession
    max_group_rows = settings.GROUP_ROWS.of(spark)
    links, edge_count = materialize_with_count(links.select("a", "b"))
    labeled_edges = join_lookup(
        links, connected_components(links).toDF("a", "group"), ["a"]
    )
    large_components = Lookup.of(
        labeled_edges.groupBy("group")
        .agg(F.count("*").alias("links"), F.min(F.least("a", "b")).alias("origin"))
        .where(F.col("links") > max_group_rows)
    )
    num_batches = max(
        spark.sparkContext.defaultParallelism, math.ceil(edge_count / max_group_rows)
    )
    small_component_edges = (
        labeled_edges
        if large_components.is_empty
        else large_components.join(labeled_edges, ["group"], "left_anti")
    )
    distances = (
        small_component_edges.withColumn(
            "batch", F.pmod(F.xxhash64("group"), F.lit(num_batches))
        )
        .groupBy("batch")
        .applyInArrow(_bfs_in_task, "node bigint, origin bigint, hops int")
    )
    if large_components.is_empty:
        return distances
    return distances.union(
        _bfs_with_joins(
            large_components.join(labeled_edges, ["group"], "left_semi"),
            large_components.table,
        )
    )


def _bfs_in_task(links: pa.Table) -> pa.Table:
    """Run a multi-source BFS over all components in a batch, one level at a time."""
    endpoints = np.stack([links["a"].to_numpy(), links["b"].to_numpy()])
    nodes, origins = compute_star_edges(*endpoints)
    endpoints = np.searchsorted(nodes, endpoints)
    order = np.argsort(endpoints.ravel())
    offsets = np.searchsorted(endpoints.ravel()[order], np.arange(len(nodes) + 1))
    adjacency = pa.LargeListArray.from_arrays(offsets, endpoints[::-1].ravel()[order])
    hops = np.full(len(nodes), -1, np.int32)
    frontier = np.flatnonzero(nodes == origins)
    for distance in count():
        hops[frontier] = distance
        neighbors = adjacency.take(frontier).values.to_numpy()
        frontier = np.unique(neighbors[hops[neighbors] < 0])
        if not len(frontier):
            return pa.table([nodes, origins, hops], schema=_DISTANCE_SCHEMA)


def _bfs_with_joins(links: DataFrame, origins: DataFrame) -> DataFrame:
    both_directions = [
        F.struct(F.col(a).alias("node"), F.col(b).alias("next"))
        for a, b in ("ab", "ba")
    ]
    directed_edges = materialize(links.select(F.inline(F.array(*both_directions))))
    frontier = materialize(origins.select(F.col("origin").alias("node"), "origin"))
    previous = materialize(frontier)
    visited = AppendOnlyTable(frontier.withColumn("hops", F.lit(0)))
    for hops in count(1):
        stale, previous, frontier = (
            previous,
            frontier,
            _expand_frontier(directed_edges, previous, frontier),
        )
        release(stale)
        if frontier.isEmpty():
            return visited.read()
        visited.append(frontier.withColumn("hops", F.lit(hops)))


@materialized
def _expand_frontier(
    steps: DataFrame, previous: DataFrame, level: DataFrame
) -> DataFrame:
    """Return the next BFS frontier. Edges never skip a level, so only the last two need excluding."""
    neighbors = join_lookup(steps, level, ["node"]).select(
        F.col("next").alias("node"), "origin"
    )
    return neighbors.distinct().join(
        previous.union(level).hint("merge"), "node", "left_anti"
    )
