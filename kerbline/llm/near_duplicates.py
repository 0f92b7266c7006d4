"""Near-duplicate document clustering with bottom-k MinHash sketches.

1. Documents with identical shingle sets are collapsed into one node, regardless of their number.
2. Prefix filtering: each node is added to the posting lists of its rarest sketch values, using just
   enough values for near duplicates to share a list. This keeps boilerplate out of the index.
3. Each node is assigned to the candidate group (family) of the most representative node in its
   posting lists, the head. Groups are split into blocks, and each task compares one block and its
   head by sketch overlap, then estimated Jaccard similarity, then exact Jaccard similarity.
4. Two blocks are compared only if their nodes share a posting list, are not already connected
   through the same head, and have few enough unique shingles. Runtime is therefore linear in group
   size, both for near-identical copies and for distinct texts that share a long template.

Each task emits at most one edge per node rather than every pair it compared.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from kerbline.llm.batches import prepare_tasks
from kerbline.llm.components import connected_components
from kerbline.llm.sketches import SKETCH_SCHEMA, SimilarityConfig
from kerbline.llm.tables import (
    TempWorkspace,
    broadcast_if_small,
    broadcast_or_salted_join,
    join_documents,
    salted_join,
    join_texts,
    row_key,
    exclude_documents,
)
from kerbline.sources.folders import materialize

# Target block size in nodes. Blocks are smaller if they reach the total shingle limit first.
BLOCK_NODES = 100
SHINGLES_PER_BLOCK = 500_000
# Number of buckets for a node's unique shingles, as a fraction of the difference allowed between
# near duplicates. It is even so that texts filling a template equally are either linked or pruned.
N_GRADES = 8


def find_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `row_key` for each row of `docs`.

    Each document is represented by its set of word shingles, with A-Z lowercased; a text shorter
    than a shingle counts as one shingle. Documents are linked if their Jaccard similarity reaches
    the threshold in `rule`. `component_id` is the minimum id in the connected component, and the
    document with that id is marked `kept`.

    Null or blank texts have no shingles and no edges. Texts are never truncated. Each row is
    evaluated on its own text, so duplicate rows get identical results. A null id is used as the
    component id only if the component has no other id. Other columns are ignored, and empty input
    produces empty output.
    """
    prepare_tasks(docs.sparkSession)
    texts = docs.select("doc_id", row_key(docs).alias("row_key"), "text")
    schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(SKETCH_SCHEMA)]
    )
    with TempWorkspace() as work:
        sketches = work.store(texts.mapInArrow(rule.sketch, schema), "sketches")
        nodes = work.store(_deduplicate_shingle_sets(sketches), "nodes")
        candidates = work.store(_build_candidate_groups(nodes, work), "members")
        texts = work.store(_lookup_texts(candidates, texts), "texts")
        candidates = work.store(
            _with_uniqueness_grade(candidates, texts, rule), "graded"
        )
        edges = _links(candidates, partial(_compare, texts, rule, work), work)
        roots = connected_components(edges, work)
        component_ids = work.store(
            _assign_component_ids(nodes, roots, work), "components"
        )
        labeled = broadcast_or_salted_join(
            sketches, component_ids, "set_key", col("row_key"), "left"
        )
        component_id = coalesce("component_id", "doc_id")
        result = labeled.select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
            "row_key",
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the kept documents with all their columns, deduplicated by id and text."""
    row_counts = find_near_duplicates(docs, rule).groupBy("row_key", "kept").count()
    duplicates = materialize(row_counts.filter("NOT kept OR count > 1"), "duplicates")
    kept_copies = join_documents(
        docs, duplicates.filter("kept").select("row_key"), "semi"
    )
    return exclude_documents(docs, duplicates).unionByName(
        kept_copies.dropDuplicates(["doc_id", "text"])
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one `node` id per distinct shingle set, with the key of a representative row."""
    representative_cols = ["row_key", "n_shingles", "sketch", "min_overlap"]
    shingle_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("n_rows"),
            *(first(name).alias(name) for name in representative_cols),
        )
    )
    return shingle_sets.withColumn("node", monotonically_increasing_id())


def _build_candidate_groups(nodes: DataFrame, work: TempWorkspace) -> DataFrame:
    """Return nodes that share a posting list, with their `head` and the `values` of those lists."""
    prefix_index = work.store(_build_prefix_index(nodes, work), "entries")
    posting_lists = prefix_index.groupBy("value").agg(
        F.count("*").alias("n_rows"),
        F.max(struct(col("weight").alias("top"), col("node").alias("head"))).alias(
            "best"
        ),
    )
    posting_lists = work.store(
        posting_lists.filter("n_rows > 1").select("value", "n_rows", "best.*"), "lists"
    )
    candidates = (
        salted_join(prefix_index, posting_lists, "value", col("node"))
        .groupBy("node")
        .agg(
            F.max(struct("top", "head"))["head"].alias("head"),
            collect_list("value").alias("values"),
        )
    )
    return candidates.join(nodes.select("node", "row_key", "n_shingles"), "node")


def _build_prefix_index(nodes: DataFrame, work: TempWorkspace) -> DataFrame:
    """Return each node's rarest shared sketch values, with their overall frequency as `weight`.

    `weight` sums the frequencies of all the node's shared values, so typical sketches score higher.
    Prefix filtering is safe because two sketches with `min_overlap` values in common still share
    the rarest of them after each drops its `min_overlap` - 1 most frequent values.
    """
    postings = nodes.select("node", "min_overlap", explode("sketch").alias("value"))
    value_counts = postings.groupBy("value").agg(F.count("*").alias("n_rows"))
    shared_values = work.store(value_counts.filter("n_rows > 1"), "shared-values")
    ranked = (
        salted_join(postings, shared_values, "value", col("node"))
        .groupBy("node", "min_overlap")
        .agg(
            sort_array(collect_list(struct("n_rows", "value")))["value"].alias(
                "values"
            ),
            F.sum("n_rows").alias("weight"),
        )
    )
    prefix_length = greatest(size("values") - col("min_overlap") + 1, lit(0))
    return ranked.select(
        "node", "weight", explode(F.slice("values", 1, prefix_length)).alias("value")
    )


def _lookup_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    joined = join_texts(texts, candidates.select("row_key", "node"))
    return joined.select("node", "text").dropDuplicates(["node"])


def _with_uniqueness_grade(
    candidates: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Add a `grade` for pruning: two nodes cannot match if their grades sum to `N_GRADES` or more.

    Shingles unique to one node count towards every union with it but never an intersection. For two
    near duplicates, the ratio of unique to other shingles is at most (1 - threshold) / threshold.
    """
    shingles = texts.mapInArrow(rule.shingle_rows, "node long, shingle long")
    shingle_counts = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("node").alias("node")
    )
    unique_counts = (
        shingle_counts.filter("n = 1").groupBy("node").agg(F.count("*").alias("n_own"))
    )
    # The epsilon avoids division by zero and puts a node exactly on a boundary in the lower grade.
    max_unique = (
        1e-3
        + (col("n_shingles") - col("n_own")) * (1 - rule.threshold) / rule.threshold
    )
    grade = coalesce(floor(N_GRADES * col("n_own") / max_unique), lit(0))
    graded = (
        candidates.join(unique_counts, "node", "left")
        .withColumn("grade", grade)
        .drop("n_own", "row_key")
    )
    return graded.filter(col("grade") < N_GRADES)


def _links(
    candidates: DataFrame,
    compare_fn: Callable[[DataFrame], DataFrame],
    work: TempWorkspace,
) -> DataFrame:
    """Return enough verified edges to span every connected component."""
    groups = work.store(_count_blocks(candidates, "head"), "families")
    non_heads = _assign_blocks(candidates, groups, "head").filter("node != head")
    heads = groups.select(
        "head", _explode_block_ids("n_blocks").alias("block"), expr("head AS node")
    )
    tile_exprs = (
        "array(head, block) AS tile",
        "node",
        "node AS known",
        "node = head AS leads",
    )
    block_edges = work.store(
        compare_fn(
            non_heads.selectExpr(*tile_exprs).union(heads.selectExpr(*tile_exprs))
        ),
        "links",
    )

    attached = block_edges.selectExpr(
        "node", "other AS head", "true AS attached"
    ).distinct()
    members = candidates.join(attached, ["node", "head"], "left")
    members = members.withColumn(
        "attached", expr("attached IS NOT NULL OR node = head")
    )
    members = members.withColumn("side", 2 * col("head") + col("attached").cast("int"))
    return block_edges.union(
        compare_fn(_assign_candidate_block_pairs(members, groups, work))
    )


def _assign_candidate_block_pairs(
    members: DataFrame, groups: DataFrame, work: TempWorkspace
) -> DataFrame:
    """Assign nodes to the block pairs (tiles) that may still contain an undiscovered edge.

    Each candidate group has two sides: nodes already connected to its head, and the rest. Each side
    is split by grade into bands, and each band into blocks.
    """
    members = members.withColumn("band", col("side") * N_GRADES + col("grade"))
    bands = work.store(_count_blocks(members, "band", "side", "grade"), "bands")
    cross_group_pairs = _find_candidate_side_pairs(members, work)
    within_group_pairs = groups.filter("n_blocks > 1").selectExpr(
        "2 * head AS side", "explode(array(2 * head, 2 * head + 1)) AS other"
    )
    blocks = bands.select(
        "side", "grade", "band", _explode_block_ids("n_blocks").alias("block")
    )
    other_bands = bands.selectExpr(
        "side AS other", "grade AS added", "band AS other_band", "n_blocks"
    )
    tiles = (
        cross_group_pairs.union(within_group_pairs)
        .join(blocks, "side")
        .join(other_bands, "other")
        .filter(col("grade") + col("added") < N_GRADES)
        .withColumn("other_block", _explode_block_ids("n_blocks"))
        .filter("side != other OR array(band, block) <= array(other_band, other_block)")
    )
    tile_blocks = tiles.selectExpr(
        "array(other_band, other_block, band, block) AS tile",
        "stack(2, band, block, other_band, other_block) AS (band, block)",
    )
    node_blocks = _assign_blocks(members.drop("side", "grade"), bands, "band")
    assignments = node_blocks.join(tile_blocks.distinct(), ["band", "block"])
    representative_expr = "IF(attached, head, node) AS known"
    return assignments.selectExpr(
        "tile", "node", representative_expr, "NOT attached AS leads"
    )


def _find_candidate_side_pairs(members: DataFrame, work: TempWorkspace) -> DataFrame:
    """Pair each `side` with every `other` side that shares a posting list and has a larger head id.

    Long posting lists are salted so that each task generates the pairs for one block.
    """
    postings = members.select(
        "head", "side", explode("values").alias("value")
    ).distinct()
    postings = work.store(postings, "listed")
    posting_lists = postings.groupBy("value").agg(
        F.count("*").alias("n_rows"), expr("min(head) < max(head) AS is_mixed")
    )
    posting_lists = posting_lists.filter("is_mixed").withColumn(
        "n_blocks", ceil(col("n_rows") / BLOCK_NODES)
    )
    sized_postings = broadcast_or_salted_join(
        postings, work.store(posting_lists, "mixed-lists"), "value", col("side")
    )
    salted = sized_postings.selectExpr(
        "value", "pmod(hash(side), n_blocks) AS block", "head", "side"
    )
    replicated = sized_postings.select(
        "value", _explode_block_ids("n_blocks"), "head", "side"
    )
    pairs = salted.join(
        replicated.toDF("value", "block", "other_head", "other"), ["value", "block"]
    )
    return pairs.filter("head < other_head").select("side", "other").distinct()


def _count_blocks(members: DataFrame, *keys: str) -> DataFrame:
    blocks_needed = greatest(
        F.count("*") / BLOCK_NODES, F.sum("n_shingles") / SHINGLES_PER_BLOCK
    )
    return members.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), ceil(blocks_needed).alias("n_blocks")
    )


def _assign_blocks(members: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    joined = broadcast_or_salted_join(members, counts, key, col("node"))
    return joined.withColumn("block", pmod(F.hash("node"), col("n_blocks")))


def _explode_block_ids(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))


def _compare(
    texts: DataFrame, rule: SimilarityConfig, work: TempWorkspace, seats: DataFrame
) -> DataFrame:
    """Compare the nodes assigned to each `tile` and return edges between their representatives.

    `known` is the representative of the cluster a node is already known to belong to. Each cluster
    found is linked to its first node, with nodes flagged `leads` sorted first.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("leads", "descending"), ("node", "ascending")])
        representatives = tile["known"].to_numpy()
        roots = representatives[
            rule.link(rule.shingle_sets(tile["text"].combine_chunks()), representatives)
        ]
        _, first_indices = np.unique(representatives, return_index=True)
        linked_indices = first_indices[
            representatives[first_indices] != roots[first_indices]
        ]
        return pa.table(
            {"node": representatives[linked_indices], "other": roots[linked_indices]}
        )

    tile_texts = texts.join(broadcast_if_small(work.store(seats, "seats")), "node")
    # Send a group's full blocks to consecutive partitions; hash partitioning could make them collide.
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = expr(
        f"int(pmod(hash(tile[0], slice(tile, 3, 2)) + tile[1], {n_partitions}))"
    )
    partitioned = tile_texts.withColumn("task", partition_id).repartitionById(
        n_partitions, "task"
    )
    return partitioned.groupBy("task", "tile").applyInArrow(
        find_tile_edges, "node long, other long"
    )


def _assign_component_ids(
    nodes: DataFrame, roots: DataFrame, work: TempWorkspace
) -> DataFrame:
    """Return the `component_id` of each shingle set that has multiple rows or at least one edge."""
    duplicate_sets = nodes.select("node", "set_key", "first_id", "n_rows").join(
        roots, "node", "left"
    )
    duplicate_sets = work.store(
        duplicate_sets.filter("n_rows > 1 OR root IS NOT NULL"), "grouped"
    )
    linked = duplicate_sets.filter("root IS NOT NULL")
    component_ids = linked.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("n_rows")
    )
    linked = linked.withColumnRenamed("n_rows", "n_copies")
    labeled = broadcast_or_salted_join(
        linked, work.store(component_ids, "names"), "root", col("node")
    )
    return labeled.selectExpr("set_key", "n_copies AS n_rows", "component_id").union(
        duplicate_sets.filter("root IS NULL").select("set_key", "n_rows", "first_id")
    )
