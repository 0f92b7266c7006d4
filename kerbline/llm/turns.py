"""Order the turns of each conversation and compute a digest and text length for each turn."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    shiftright,
    substring,
    unhex,
)

from kerbline.llm.tables import TempWorkspace, join_texts
from kerbline.sources.folders import materialize

# Conversations are sorted in buckets of 2**STRETCH_BITS turn numbers, one window partition each.
STRETCH_BITS = 12


def number_turns(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation, returning `conv_id`, `depth`, `digest` and `n_chars`.

    The input needs `conv_id`, `turn`, `role` and `text`. `depth` is the 1-based position in the
    conversation, ordered by `turn` (nulls first), then role and text. `digest` is a hash of the
    role and text, and `n_chars` is the text length in code points.

    A null role or text is treated as empty. Texts are never truncated, and are shuffled only for
    buckets with tied turn numbers. Duplicate rows count as separate turns. Rows with a null
    `conv_id` are dropped. Other columns are ignored, and empty input gives empty output.
    """
    keys = ["conv_id", "stretch"]
    bucket = shiftright(col("turn").cast("long"), STRETCH_BITS)
    bucketed = _normalize_turns(turns).withColumn(
        "stretch", coalesce(bucket, lit(-(2**63)))
    )
    running_total = F.sum("n_turns").over(
        Window.partitionBy("conv_id").orderBy("stretch")
    )
    bucket_stats = bucketed.groupBy(keys).agg(
        count("*").alias("n_turns"),
        expr("count(*) > size(collect_set(turn)) AS has_ties"),
    )
    bucket_stats = bucket_stats.select(
        *keys, "has_ties", (running_total - col("n_turns")).alias("n_before")
    )
    with TempWorkspace() as workspace:
        tied_or_offset_buckets = workspace.store(
            bucket_stats.filter("has_ties OR n_before > 0"), "stretches"
        )
        projected = join_texts(bucketed, tied_or_offset_buckets, "left", keys).select(
            *keys,
            "turn",
            expr("IF(has_ties, struct(role, text), NULL) AS content"),
            expr("coalesce(n_before, 0) AS n_before"),
            _turn_digest().alias("digest"),
            length("text").cast("long").alias("n_chars"),
        )
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy("turn", "content")
        )
        depth = (col("n_before") + row_number).alias("depth")
        return materialize(
            projected.select("conv_id", depth, "digest", "n_chars"), "turns"
        )


def with_turn_contents(
    df: DataFrame, numbered_turns: DataFrame, turns: DataFrame
) -> DataFrame:
    """Look up `role` and `text` by `conv_id` and `depth`; both are null if no turn matches.

    `numbered_turns` must be the result of `number_turns(turns)`.
    """
    contents = _normalize_turns(turns).select(
        "conv_id", _turn_digest().alias("digest"), "role", "text"
    )
    digests = numbered_turns.select("conv_id", "depth", "digest")
    with_digests = df.drop("digest", "role", "text").join(
        digests, ["conv_id", "depth"], "left"
    )
    return with_digests.join(contents.distinct(), ["conv_id", "digest"], "left").drop(
        "digest"
    )


def short_hash(content: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 digest of `content`."""
    return unhex(substring(sha2(content, 256), 1, 32))


def _normalize_turns(turns: DataFrame) -> DataFrame:
    content_columns = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    return turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", *content_columns
    )


def _turn_digest() -> Column:
    return short_hash(concat_ws(":", octet_length("role"), "role", "text"))
