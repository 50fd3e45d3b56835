"""Tests for connected components and the two reports built on them, using breadth-first search as a reference."""

from collections import defaultdict
from collections.abc import Hashable, Iterable
from itertools import pairwise
from random import Random

import pytest

from roadledger.operators.graph import connected_components
from roadledger.queries import analysis
from roadledger.schemas import COMPLAINTS, INVESTIGATIONS, RECALLS
from tests.builders import read_rows
from tests.comparison import assert_same_rows


def reference_connected_components(
    node_groups: Iterable[Iterable[Hashable]],
) -> list[set]:
    adjacency = defaultdict(set)
    for nodes in node_groups:
        for node in nodes:
            adjacency[node].update(nodes)
    components, unvisited = [], set(adjacency)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in adjacency[node]
            } - component
        unvisited -= component
        components.append(component)
    return components


@pytest.mark.parametrize("links_per_block", [10, 1_000_000])
def test_connected_components_handles_chains_hubs_and_degenerate_edges(
    spark, links_per_block
):
    rng = Random(3)
    edges = list(pairwise(rng.sample([f"chain{n}" for n in range(300)], 300)))
    edges += [("🚗hub", f"ｚ{n}") for n in range(200)]
    edges += [(f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(100)]
    expected = [
        (node, min(component))
        for component in reference_connected_components(edges)
        for node in component
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], ("self", "self"), ("n1", None)], "a string, b string"
    )
    assert_same_rows(connected_components(edges_df, links_per_block), expected)


def test_empty_graph_has_no_components(spark):
    assert (
        connected_components(spark.createDataFrame([], "a string, b string")).count()
        == 0
    )


def test_defect_families(spark, data_dir):
    pairs = [
        (row["campaign_number"], row["action_number"])
        for row in read_rows(data_dir, RECALLS)
    ]
    pairs += [
        (row["campno"], row["action_number"])
        for row in read_rows(data_dir, INVESTIGATIONS)
    ]
    node_groups = [
        [node for node in zip(("campaign", "investigation"), pair) if node[1]]
        for pair in pairs
    ]
    expected = []
    for family in reference_connected_components(node_groups):
        campaign_count = sum(node_type == "campaign" for node_type, _ in family)
        expected += [
            (
                *node,
                min(map(":".join, family)),
                campaign_count,
                len(family) - campaign_count,
            )
            for node in family
        ]
    assert_same_rows(analysis.defect_families(spark, data_dir), expected)


def test_linked_vehicles(spark, data_dir):
    vehicles_by_complaint = defaultdict(set)
    for row in read_rows(data_dir, COMPLAINTS):
        if row["model"] is not None:
            vehicles_by_complaint[row["odi_number"]].add(
                (row["model_year"], row["make"], row["model"])
            )
    expected = []
    for group in reference_connected_components(
        vehicles for vehicles in vehicles_by_complaint.values() if len(vehicles) > 1
    ):
        complaint_count = sum(
            vehicles <= group for vehicles in vehicles_by_complaint.values()
        )
        expected += [
            (*vehicle, *min(group), len(group), complaint_count) for vehicle in group
        ]
    assert_same_rows(analysis.linked_vehicles(spark, data_dir), expected)
