"""Tests that connected components are exact and intermediate tables are cleaned up."""

import random
from collections import defaultdict

import pytest

from ipcensus import settings, storage
from ipcensus.operators.components import connected_components
from ipcensus.workspace import get_shared_folder


@pytest.mark.parametrize("task_links", [1 << 20, 6])
def test_finds_components_of_chains_stars_and_cycles(
    spark, configure, many_parts, task_links
):
    configure(settings.GROUP_ROWS, task_links)
    edges = [(i, i + 1) for i in range(60)] + [(100, 101 + i) for i in range(40)]
    edges += [(-5, -5), (200, 201), (201, 200), (2**63 - 1, -(2**63))]
    random.Random(0).shuffle(edges)
    initial_table_count = len(storage.children(get_shared_folder(spark)))
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert len(storage.children(get_shared_folder(spark))) == initial_table_count + 1
    nodes_by_component = defaultdict(list)
    for node, component in sorted(components_df.collect()):
        nodes_by_component[component].append(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert sorted(nodes_by_component.values()) == [
        [-(2**63), 2**63 - 1],
        [-5],
        list(range(61)),
        list(range(100, 141)),
        [200, 201],
    ]


def test_empty_edge_list_returns_no_nodes(spark):
    assert (
        connected_components(spark.createDataFrame([], "a bigint, b bigint")).count()
        == 0
    )
