"""Tabular representation of trees, one row per node, for Spark to shuffle, join and store.

A tree is stored in fragments. The top tree is tier 0, and each fragment in a later tier attaches to
the frontier node in the previous tier whose `start` equals the fragment's `root`. Within a fragment,
nodes are numbered from 0, and the children of `node` are `node + step` and `node + step + 1`. See
`trees.NODE_DTYPE` for the other columns.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbline.learning.arrays import to_binary_column, decode_binary_column
from kerbline.learning.trees import NODE_DTYPE, attach_subtrees

SCHEMA = (
    "tree int, tier int, root long, node int, value double, start long, gain float, step int,"
    " feature int, cut short, nulls_upper boolean, is_bud boolean"
)
# A run of one fragment's nodes, packed into a single binary value for shuffling.
PACKED_NODES_SCHEMA = "tree int, root long, nodes binary"

_INDEXED_NODE_DTYPE = np.dtype(
    [("node", "<i4"), *((name, NODE_DTYPE[name]) for name in NODE_DTYPE.names)]
)
_FRAGMENT_KEYS = ("tree", "tier", "root")
# Spark has no unsigned integer types.
_STORAGE_DTYPES = {"feature": "i4", "cut": "i2", "nulls_upper": "?"}


def fragment_to_arrow(tree_id: int, tier: int, fragment: np.ndarray) -> pa.Table:
    key_values = np.int32(tree_id), np.int32(tier), fragment["start"][0]
    return pa.table(
        {
            **{
                name: np.full(len(fragment), value)
                for name, value in zip(_FRAGMENT_KEYS, key_values)
            },
            "node": np.arange(len(fragment), dtype=np.int32),
            **{
                name: fragment[name].astype(_STORAGE_DTYPES.get(name, NODE_DTYPE[name]))
                for name in NODE_DTYPE.names
            },
        }
    )


def parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack one tier's nodes into `PACKED_NODES_SCHEMA` rows, one per run from the same fragment."""
    for batch in filter(len, batches):
        nodes = np.empty(len(batch), _INDEXED_NODE_DTYPE)
        for name in _INDEXED_NODE_DTYPE.names:
            nodes[name] = batch[name].to_numpy(zero_copy_only=False)
        tree_ids = batch["tree"].to_numpy()
        roots = batch["root"].to_numpy()
        offsets = np.flatnonzero(
            np.append(True, (tree_ids[1:] != tree_ids[:-1]) | (roots[1:] != roots[:-1]))
        )
        packed = to_binary_column(nodes, offsets)
        yield pa.record_batch(
            {"tree": tree_ids[offsets], "root": roots[offsets], "nodes": packed}
        )


def unpack_fragment(packed_nodes: pa.Table) -> np.ndarray:
    """Rebuild a fragment from all of its packed rows, which may be in any order."""
    nodes = decode_binary_column(packed_nodes["nodes"], _INDEXED_NODE_DTYPE)
    fragment = np.zeros(len(nodes), NODE_DTYPE)
    node_idx = nodes["node"].astype(np.intp)
    for name in NODE_DTYPE.names:
        fragment[name][node_idx] = nodes[name]
    return fragment


def top_trees_to_arrow(top_trees: Sequence[np.ndarray]) -> pa.Table:
    return pa.concat_tables(
        fragment_to_arrow(tree_id, 0, top_tree)
        for tree_id, top_tree in enumerate(top_trees)
    )


def top_trees_to_dataframe(
    spark: SparkSession, top_trees: Sequence[np.ndarray]
) -> DataFrame:
    return spark.createDataFrame(top_trees_to_arrow(top_trees).combine_chunks())


def assemble_trees(node_table: pa.Table) -> list[np.ndarray]:
    """Assemble the trees, ordered by id, from whichever fragments are present in the table."""
    sort_keys = np.stack(
        [node_table[name].to_numpy() for name in (*_FRAGMENT_KEYS, "node")]
    )
    order = np.lexsort(sort_keys[::-1])
    offsets = np.flatnonzero(sort_keys[-1, order] == 0)
    fragments = np.split(_to_node_array(node_table)[order], offsets[1:])
    tiers, assembled = defaultdict(dict), {}
    for (tree_id, tier, root, _), fragment in zip(
        sort_keys[:, order[offsets]].T.tolist(), fragments
    ):
        tiers[tree_id, tier][root] = fragment
    for (tree_id, tier), fragments_by_root in tiers.items():
        assembled[tree_id] = (
            attach_subtrees(assembled[tree_id], fragments_by_root)
            if tier
            else fragments_by_root[0]
        )
    return list(assembled.values())


def _to_node_array(node_table: pa.Table) -> np.ndarray:
    nodes = np.zeros(len(node_table), NODE_DTYPE)
    for name in NODE_DTYPE.names:
        nodes[name] = node_table[name].to_numpy()
    return nodes
