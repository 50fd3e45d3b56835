"""Hamming-distance similarity join on 64-bit values, implemented as a self-join of a binary trie.

Each node is a bit prefix. Node pairs are expanded from the root while accumulating their Hamming distance, and a pair
is pruned as soon as it exceeds the limit. Any two matching values have a 32-bit half that differs in at most half
the allowed bits, so two tries are built, one with the halves swapped, and each allows only half the distance in its
upper 32 levels (Mihov and Schulz, 2004). This prunes much earlier without missing any pairs.

Near the root, the node pairs are a DataFrame that Spark expands eight levels at a time. Once both subtrees of a pair
are small, one task traverses them to the leaves. Large subtrees are split further, never collected into one task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    when,
)

from roadledger.llm.batches import lengths_to_offsets, slice_batches
from roadledger.operators.graph import merge_sets
from roadledger.operators.hot_keys import salted_lookup, get_shuffle_partitions
from roadledger.operators.sets import union_all
from roadledger.scratch import materialize

SUBTREE_SIZE = 16_384

_STRIDE = 8
_PAIRS_PER_STEP = 65_536


def link_by_hamming_distance(
    values: DataFrame, max_distance: int, subtree_size: int = SUBTREE_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of all pairs within `max_distance`.

    `values` must be a single column of distinct longs. Each task reduces its matches to a spanning forest, which
    avoids emitting every pair in a dense cluster.
    """
    value = col(values.columns[0])
    keys = values.select(
        posexplode(array(value, _swap_halves(value))).alias("trie", "key")
    )
    root = lit(0).cast("long")
    pairs = keys.select(
        "trie", root.alias("a"), root.alias("b"), lit(0).alias("errors")
    ).distinct()
    edges = []
    for depth in range(_STRIDE, 65, _STRIDE):
        node_keys = keys.select(
            "trie", "key", shiftrightunsigned("key", 64 - depth).alias("node")
        )
        node_sizes = node_keys.groupBy("trie", "node").count()
        pairs = materialize(
            _expand_node_pairs(
                pairs, node_sizes, _max_distance_at_depth(depth, max_distance)
            ),
            "node-pairs",
        )
        is_small = col("size") <= subtree_size
        edges.append(
            _walk_subtrees(pairs.filter(is_small), node_keys, depth, max_distance)
        )
        pairs = pairs.filter(~is_small)
        if pairs.isEmpty():
            break
        keys = materialize(_lookup_subtree_keys(pairs, node_keys), "crowded-keys")
    endpoints = [
        when(col("trie") == 1, _swap_halves(col(side))).otherwise(col(side)).alias(side)
        for side in "ab"
    ]
    return union_all(*edges).select(*endpoints)


def _swap_halves(value: Column) -> Column:
    return shiftleft(value, 32).bitwiseOR(shiftrightunsigned(value, 32))


def _max_distance_at_depth(depth: int, max_distance: int) -> int:
    return max_distance // 2 if depth <= 32 else max_distance


def _expand_node_pairs(
    pairs: DataFrame, node_sizes: DataFrame, max_distance: int
) -> DataFrame:
    """Expand `pairs` by one stride, keeping the pairs of existing nodes that are still within `max_distance`."""
    children = node_sizes.select(
        "trie", shiftrightunsigned("node", _STRIDE).alias("a"), "node", "count"
    )
    xor_masks = lit(
        [mask for mask in range(2**_STRIDE) if mask.bit_count() <= max_distance]
    )
    b_suffix = col("node").bitwiseAND(2**_STRIDE - 1).bitwiseXOR(col("flip"))
    candidates = (
        pairs.join(children, ["trie", "a"])
        .withColumn("flip", explode(xor_masks))
        .select(
            "trie",
            col("node").alias("a"),
            shiftleft("b", _STRIDE).bitwiseOR(b_suffix).alias("b"),
            (col("errors") + bit_count("flip")).alias("errors"),
            (col("a") == col("b")).alias("siblings"),
            "count",
        )
    )
    valid_pairs = candidates.filter(
        (col("errors") <= max_distance) & (~col("siblings") | (col("a") <= col("b")))
    )
    existing_pairs = valid_pairs.join(
        node_sizes.toDF("trie", "b", "count_b"), ["trie", "b"]
    )
    return existing_pairs.select(
        "trie", "a", "b", "errors", greatest("count", "count_b").alias("size")
    )


def _lookup_subtree_keys(pairs: DataFrame, node_keys: DataFrame) -> DataFrame:
    nodes = pairs.select("trie", explode(array("a", "b")).alias("node")).distinct()
    return salted_lookup(node_keys, nodes, ["trie", "node"], ["key"])


def _walk_subtrees(
    pairs: DataFrame, node_keys: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    keys_by_node = (
        _lookup_subtree_keys(pairs, node_keys)
        .groupBy("trie", "node")
        .agg(collect_list("key").alias("keys"))
    )
    subtrees = materialize(keys_by_node, "subtrees")
    # Repartition explicitly: the pairs are small but compute-heavy, so data size should not determine parallelism.
    pairs = pairs.repartition(get_shuffle_partitions(pairs.sparkSession), "trie", "a")
    for side in "ab":
        pairs = pairs.join(subtrees.toDF("trie", side, f"keys_{side}"), ["trie", side])
    return pairs.mapInArrow(
        partial(_spanning_links, depth, max_distance), "trie int, a long, b long"
    )


def _spanning_links(
    depth: int, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for trie in np.unique(batch["trie"]):
            keys, pairs = _to_key_ranges(batch.filter(batch["trie"].to_numpy() == trie))
            distinct, index = np.unique(keys.view(np.int64), return_inverse=True)
            roots = np.arange(len(distinct))
            for a_indices, b_indices in _find_close_leaves(
                keys, pairs, depth, max_distance
            ):
                roots = merge_sets(roots, index[a_indices], index[b_indices])
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {
                    "trie": np.full(len(non_roots), trie),
                    "a": distinct[non_roots],
                    "b": distinct[roots[non_roots]],
                }
            )


def _to_key_ranges(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return all keys, sorted per subtree so each node is an index range, and each pair's two ranges and distance."""
    subtrees = pa.concat_arrays([batch["keys_a"], batch["keys_b"]])
    sizes = subtrees.value_lengths().to_numpy()
    keys = subtrees.flatten().to_numpy().view(np.uint64)
    keys = keys[np.lexsort([keys, np.repeat(np.arange(len(sizes)), sizes)])]
    offsets = lengths_to_offsets(sizes)
    a = np.arange(batch.num_rows)
    b = np.where(batch["a"].to_numpy() == batch["b"].to_numpy(), a, a + batch.num_rows)
    return keys, np.array(
        [
            offsets[a],
            offsets[a + 1],
            offsets[b],
            offsets[b + 1],
            batch["errors"].to_numpy(),
        ],
        np.int32,
    )


def _find_close_leaves(
    keys: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple]:
    """Traverse node pairs depth-first in bounded batches, yielding the indices of leaf pairs within `max_distance`."""
    bit_prefix_sums = {}
    stack = [(depth, pairs)]
    while stack:
        depth, pairs = stack.pop()
        # Nodes with a single key do not branch further, so compare all their remaining bits at once.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a_indices = pairs[0, is_leaf_pair]
        b_indices = pairs[2, is_leaf_pair]
        is_match = np.bitwise_count(keys[a_indices] ^ keys[b_indices]) <= max_distance
        yield a_indices[is_match], b_indices[is_match]
        if is_leaf_pair.all():
            continue

        if depth not in bit_prefix_sums:
            bit_prefix_sums[depth] = lengths_to_offsets(
                (keys >> (63 - depth)) & 1
            ).astype(np.int32)
        prefix_sum = bit_prefix_sums[depth]
        a_start, a_end, b_start, b_end, distances = pairs[:, ~is_leaf_pair]
        a_split = a_end - prefix_sum[a_end] + prefix_sum[a_start]
        b_split = b_end - prefix_sum[b_end] + prefix_sum[b_start]
        children = np.hstack(
            [
                [a_start, a_split, b_start, b_split, distances],
                [a_split, a_end, b_split, b_end, distances],
                [a_start, a_split, b_split, b_end, distances + 1],
                [a_split, a_end, b_start, b_split, distances + 1],
            ]
        )
        is_valid = (
            (children[0] < children[1])
            & (children[2] < children[3])
            & (children[0] <= children[2])
        )
        children = children[
            :,
            is_valid & (children[4] <= _max_distance_at_depth(depth + 1, max_distance)),
        ]
        for start in range(0, children.shape[1], _PAIRS_PER_STEP):
            stack.append((depth + 1, children[:, start : start + _PAIRS_PER_STEP]))
