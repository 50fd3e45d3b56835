"""Connected components for graphs of any size and diameter.

The graph is represented as edges from a node to a smaller parent. Each iteration excludes the leaves, hooks each
remaining node's parents onto its minimum parent and applies one pointer jump, as in Liu and Tarjan, "Simple Concurrent
Labeling Algorithms for Connected Components" (2019). This repeats on a shrinking edge set until each component is
a star rooted at its minimum node. The leaves are then attached to their parents' roots.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from roadledger.operators.joins import null_safe_join
from roadledger.scratch import materialize, materialize_with_count

# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BLOCK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each `node` in a two-column edge list with its `component`, identified by the minimum node ID.

    Node IDs can be strings or numbers. Self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    parent_edges = valid_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    stars = _contract_to_stars(parent_edges, links_per_block)
    return stars.union(
        stars.select("parent").distinct().select("parent", "parent")
    ).toDF("node", "component")


def merge_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each index pair and return the updated `roots`, which map each index to its set's minimum."""
    while not np.array_equal(roots[left], roots[right]):
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def _contract_to_stars(edges: DataFrame, links_per_block: int) -> DataFrame:
    local_stars = edges.hint("rebalance", "node").mapInArrow(
        partial(_build_stars_by_block, links_per_block), edges.schema
    )
    edges = materialize(local_stars, "links")
    non_star_nodes, count = materialize_with_count(
        _find_non_star_nodes(edges), "tangled"
    )
    if count == 0:
        return edges
    core = _contract_to_stars(
        _hook_and_jump(null_safe_join(edges, non_star_nodes, ["node"], "left_semi")),
        links_per_block,
    )
    leaves = null_safe_join(edges, non_star_nodes, ["node"], "left_anti")
    return materialize(core.union(_jump_pointers(leaves, core)), "stars")


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with a parent and at least one other edge. A star has no such nodes."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "node"))
    is_non_star = (F.min("side") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_non_star.alias("tangled"))
        .filter("tangled")
        .select("node")
    )


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    hooked = null_safe_join(edges, min_parents, ["node"]).select(
        when(col("parent") == col("smallest"), col("node"))
        .otherwise(col("parent"))
        .alias("node"),
        col("smallest").alias("parent"),
    )
    return _jump_pointers(hooked, min_parents).distinct()


def _jump_pointers(edges: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Replace each edge's parent with the node it maps to in `ancestors`, if any."""
    joined = null_safe_join(
        edges, ancestors.toDF("parent", "ancestor"), ["parent"], "left"
    )
    return joined.select("node", coalesce("ancestor", "parent").alias("parent"))


def _build_stars_by_block(
    links_per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars in bounded blocks. This combiner-style step only saves iterations."""
    block, num_edges = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, links_per_block):
            block.append(batch.slice(start, links_per_block))
            num_edges += block[-1].num_rows
            if num_edges >= links_per_block:
                yield from _build_stars(pa.Table.from_batches(block)).to_batches()
                block, num_edges = [], 0
    if num_edges:
        yield from _build_stars(pa.Table.from_batches(block)).to_batches()


def _build_stars(edges: pa.Table) -> pa.Table:
    node_ids = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    ).sort()
    node_indices, parent_indices = (
        pc.index_in(edges[column], node_ids).to_numpy() for column in ("node", "parent")
    )
    roots = merge_sets(np.arange(len(node_ids)), node_indices, parent_indices)
    leaves = np.flatnonzero(roots != np.arange(len(node_ids)))
    return pa.table(
        {"node": node_ids.take(leaves), "parent": node_ids.take(roots[leaves])}
    )
