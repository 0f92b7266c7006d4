"""Prefix trie of conversation turns, built with van Emde Boas recursion.

Sequences are split at half their height, and the prefix at each split gets an id. The upper halves
form one trie, and the lower halves form a forest rooted at those ids. Both are rows of the same
table, so they are all split again in parallel, down to single turns, where equal ids are merged into
nodes. The totals of each lower forest are then propagated up the path above its root.

Ids are hashes, so splitting needs no shuffle. All levels share the shuffles for propagation, since a
forest's totals are just the sum over its nodes. The number of stages therefore does not grow with
depth, and a prefix shared by most conversations is aggregated map-side before the shuffle.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    every,
    explode,
    expr,
    inline,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from kerbline.llm.batches import prepare_tasks
from kerbline.llm.tables import TempWorkspace, salted_join
from kerbline.llm.turns import number_turns, short_hash
from kerbline.sources.folders import materialize

# Row size limits: at most `PIECE_TURNS` turns (a power of two) and 2 ** `ID_BITS` ids.
PIECE_TURNS = 1024
ID_BITS = 12

_NODES_PER_BATCH = 10_000


class Trie(NamedTuple):
    """Trie nodes and their member conversations, as materialized DataFrames.

    `nodes` has one row per distinct prefix: its id `node`, `parent`, `depth`, the minimum member
    `conv_id`, the parent's minimum `parent_conv_id`, `n_convs` and `n_children`. `n_leaves` and
    `saved_tokens` are subtree totals that include the node itself. Each node saves the length of
    its last turn's text, in code points, once for every member after the first.

    `members` has one row per conversation and prefix: `conv_id`, `depth`, `node` and `is_last`.
    """

    nodes: DataFrame
    members: DataFrame


def build_conversation_trie(turns: DataFrame) -> Trie:
    """Build a trie from rows of `conv_id`, `turn`, `role` and `text`, ordered by `number_turns`."""
    return build_trie(number_turns(turns))


def build_trie(
    numbered_turns: DataFrame, conversations: DataFrame | None = None
) -> Trie:
    """Build a trie from the output of `number_turns`. The root is at depth 0 and has no turn.

    `conversations` optionally supplies additional `conv_id` values, which end at the root. Null ids
    are dropped and duplicate ids count once. Conversations may have any length, and identical ones
    end at the same node. Other columns are ignored. With no conversations, there is no root either.
    """
    conv_ids = numbered_turns.filter("depth = 1").select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select("conv_id").dropna())
    roots = conv_ids.selectExpr(
        "conv_id", "0L AS depth", "X'' AS digest", "0L AS n_chars"
    )
    symbols = numbered_turns.select(roots.columns).union(roots)
    [max_depth] = numbered_turns.agg(F.max("depth")).first()
    members = materialize(_assign_prefix_ids(symbols, max_depth or 0), "members")
    with TempWorkspace() as work:
        nodes = members.groupBy("node", "parent", "depth", "n_chars", "cuts").agg(
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            every("is_last").cast("long").alias("n_leaves"),
            expr("(count(*) - 1) * n_chars AS saved_tokens"),
        )
        totals = work.store(
            _propagate_subtree_totals(work.store(nodes, "nodes"), members), "totals"
        )
        parents = totals.filter("n_children > 0").selectExpr(
            "node AS parent", "conv_id AS parent_conv_id", "n_children AS n_rows"
        )
        joined = salted_join(totals, parents, "parent", col("node"), "left").drop(
            "n_rows"
        )
        nodes = materialize(joined, "trie")
    return Trie(nodes, members.select("conv_id", "depth", "node", "is_last"))


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with `ends_sha256`, a hash of the conversation ids that end at each node.

    The integer ids are hashed in ascending order, separated by commas. Hashing is sequential, so
    they are sorted and concatenated in runs of bounded size that are streamed into the hash. This
    way no task holds the full id list of a heavily duplicated conversation.
    """
    terminal_members = trie.members.filter("is_last").withColumn(
        "run", shiftright("conv_id", ID_BITS)
    )
    ids = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
    runs = terminal_members.groupBy("node", "run").agg(ids.cast("binary").alias("ids"))
    prepare_tasks(runs.sparkSession)
    sorted_runs = runs.repartition("node").sortWithinPartitions("node", "run")
    digests = sorted_runs.mapInArrow(_hash_runs, "node binary, ends_sha256 string")
    empty_digest = hashlib.sha256().hexdigest()
    return trie.nodes.join(digests.hint("merge"), "node", "left").fillna(
        {"ends_sha256": empty_digest}
    )


def _assign_prefix_ids(symbols: DataFrame, max_depth: int) -> DataFrame:
    """Return each symbol's prefix id `node`, its `parent`, and the split points `cuts` above it.

    A sequence too long for one row is stored as a sequence of segments. The upper levels of the
    recursion split between segments, so this function calls itself with the segments as symbols.
    """
    start_depth = col("depth") - col("depth") % PIECE_TURNS
    turns = sort_array(
        collect_set(expr("struct(depth, hex(digest) AS digest, n_chars)"))
    )
    segments = symbols.groupBy("conv_id", start_depth.alias("depth")).agg(
        turns.alias("turns")
    )
    if max_depth + 1 < PIECE_TURNS:
        full_sequences = segments.selectExpr(
            "*",
            "binary(NULL) AS node",
            "binary(NULL) AS parent",
            "true AS is_last",
            "CAST(array() AS array<struct<cut:binary,below:bigint>>) AS cuts",
        )
        return _bisect_segments(full_sequences, 2 ** (max_depth + 1).bit_length())
    segment_index = expr(f"depth DIV {PIECE_TURNS} AS depth")
    digest = _hash_prefix(lit(b""), col("turns")).alias("digest")
    segment_symbols = segments.select(
        "conv_id", segment_index, digest, expr("0L AS n_chars")
    )
    prefix_ids = _assign_prefix_ids(segment_symbols, max_depth // PIECE_TURNS).drop(
        "n_chars"
    )
    cuts_expr = (
        f"transform(cuts, c -> struct(c.cut AS cut, c.below * {PIECE_TURNS} AS below))"
    )
    rescaled = prefix_ids.withColumns(
        {"depth": col("depth") * PIECE_TURNS, "cuts": expr(cuts_expr)}
    )
    return _bisect_segments(segments.join(rescaled, ["conv_id", "depth"]), PIECE_TURNS)


def _bisect_segments(segments: DataFrame, height: int) -> DataFrame:
    """Recursively split segments of at most `height` turns into single turns.

    A segment starts at `depth`, below the prefix with id `parent`. For a full-height segment,
    `node` is the id of the prefix it ends. `cuts` lists the roots of the lower forests containing it.
    """
    if height == 1:
        return segments.withColumn("n_chars", col("turns")[0]["n_chars"]).drop("turns")
    half, is_lower = height // 2, col("side") == 1
    has_lower_half = size("turns") > half
    split_id = when(
        size("turns") >= half, _hash_prefix(col("parent"), F.slice("turns", 1, half))
    )
    sides = explode(sequence(lit(0), has_lower_half.cast("int")))
    forest_root = struct("cut", (col("depth") + half).alias("below"))
    halves = segments.withColumn("cut", split_id).withColumn("side", sides)
    halves = halves.select(
        "conv_id",
        (col("depth") + col("side") * half).alias("depth"),
        F.slice("turns", 1 + col("side") * half, half).alias("turns"),
        when(is_lower, col("node")).otherwise(col("cut")).alias("node"),
        when(is_lower, col("cut")).otherwise(col("parent")).alias("parent"),
        (col("is_last") & (is_lower | ~has_lower_half)).alias("is_last"),
        when(is_lower, concat("cuts", array(forest_root)))
        .otherwise(col("cuts"))
        .alias("cuts"),
    )
    return _bisect_segments(halves, half)


def _hash_prefix(parent: Column, turns: Column) -> Column:
    digests = concat_ws(",", turns["digest"]).cast("binary")
    return short_hash(concat(coalesce(parent, lit(b"")), digests))


def _propagate_subtree_totals(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Add each lower forest's totals to its root's ancestors in the upper trie of the same split.

    Exactly one split separates a node from any given descendant, so each is counted once. The upper
    trie's height is the lowest set bit of `below`, the depth just under the split, and any member
    of the forest can supply the path through it.
    """
    totals = [F.sum(name).alias(name) for name in ("n_leaves", "saved_tokens")]
    n_top_nodes = count_if(col("depth") == col("below")).alias("n_tops")
    forest_nodes = nodes.select(
        "conv_id", "depth", "n_leaves", "saved_tokens", inline("cuts")
    )
    min_conv_id = F.min("conv_id").alias("conv_id")
    forests = forest_nodes.groupBy("cut", "below").agg(
        min_conv_id, n_top_nodes, *totals
    )
    strides_expr = (
        f"explode(sequence(below - (below & -below), below - 1, {PIECE_TURNS}L))"
    )
    depths_expr = f"explode(sequence(stride, least(stride + {PIECE_TURNS}, below) - 1))"
    descendant_totals = (
        forests.withColumn("stride", expr(strides_expr))
        .withColumn("depth", expr(depths_expr))
        .withColumn("n_children", expr("IF(depth + 1 = below, n_tops, 0)"))
        .join(
            members.select("conv_id", "depth", "node").hint("merge"),
            ["conv_id", "depth"],
        )
        .groupBy("node")
        .agg(F.sum("n_children").alias("n_children"), struct(*totals).alias("beneath"))
    )
    return nodes.join(descendant_totals.hint("merge"), "node", "left").selectExpr(
        *("node", "parent", "depth", "conv_id", "n_convs"),
        "coalesce(n_children, 0) AS n_children",
        "n_leaves + coalesce(beneath.n_leaves, 0) AS n_leaves",
        "saved_tokens + coalesce(beneath.saved_tokens, 0) AS saved_tokens",
    )


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        runs = (
            run
            for b in batches
            for run in zip(b["node"].to_pylist(), b["ids"].to_pylist())
        )
        for node, node_runs in groupby(runs, itemgetter(0)):
            digest = hashlib.sha256(next(node_runs)[1])
            for _, ids in node_runs:
                digest.update(b"," + ids)
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    return (
        pa.RecordBatch.from_pylist(list(rows))
        for rows in batched(iter_digests(), _NODES_PER_BATCH)
    )
