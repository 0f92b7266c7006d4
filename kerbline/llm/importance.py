"""Sample documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Both corpora are modelled as distributions over hashed n-gram buckets. A document's log importance
weight is the sum of the target-to-source log probability ratios of its n-grams' buckets. Taking
the top-k weights after adding Gumbel noise gives a weighted sample without replacement.

Each text is tokenized once. Its bucket ids are materialized, taking about as much space as the
plain text, and reused for counting and weighting. Only scores that could be sampled are shuffled,
and only one count per bucket is collected to the driver.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    percentile_approx,
    sha2,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from kerbline.llm.batches import prepare_tasks, slice_batches
from kerbline.llm.tables import TempWorkspace, join_documents, row_key
from kerbline.llm.word_runs import NgramHasher, scan_words
from kerbline.operators.ordering import KeyRanges
from kerbline.session import map_concurrently
from kerbline.sources.folders import materialize

# Logarithms are stored as integer thousandths so that sums are exact and order-independent.
FIXED_POINT_SCALE = 1000
# Capped because the log ratios are broadcast, at eight bytes per bucket.
MAX_BUCKETS = 2**22
# The approximate score quantile has a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    features: NgramHasher = NgramHasher(),
) -> DataFrame:
    """Score each row of `docs` by importance and rank the sampled rows.

    Returns `doc_id`, `n_features`, `weight`, `score`, `rank`, `n_words` and `row_key`. `weight` is
    the sum of the log ratios of a document's features (see `compute_bucket_log_ratios`), and `score`
    adds noise that depends only on `seed` and the id. Among documents with at least `min_words`
    words, the top `percent` by score (count rounded down) are sampled and ranked from 1. All other
    rows have a null `rank`.

    Null or blank text has no features and weight 0. Texts and words are never truncated. Ties are
    broken by the smaller id. A null id gets the same noise as an empty id and sorts last in ties.
    Duplicate rows are counted and ranked separately. Other columns are ignored. An empty target
    gives a uniform bucket distribution, and empty input returns no rows.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"Between 0 and 100 percent can be drawn, not {percent}.")
    texts = docs.select("doc_id", row_key(docs).alias("row_key"), "text")
    score = col("weight") + _gumbel_noise(col("doc_id"), seed)
    with TempWorkspace() as workspace:
        hashed = workspace.store(hash_features(texts, features), "buckets")
        log_ratios = compute_bucket_log_ratios(
            hashed, hash_features(target.select("text"), features), features
        )
        weighted = weigh(hashed, log_ratios, features)
        scored = weighted.withColumns(
            {"score": score, "copy": monotonically_increasing_id()}
        )
        scored, is_eligible = (
            workspace.store(scored, "weights"),
            col("n_words") >= min_words,
        )
        sample_size, cutoff = _compute_sample_size_and_cutoff(
            scored.filter(is_eligible), percent
        )
        is_candidate = is_eligible & (col("score") >= cutoff)
        ranked = _with_global_rank(scored.filter(is_candidate), sample_size)
        result = ranked.unionByName(
            scored.filter(~is_candidate), allowMissingColumns=True
        )
        columns = (
            "doc_id",
            "n_features",
            "weight",
            "score",
            "rank",
            "n_words",
            "row_key",
        )
        return materialize(result.select(*columns), "ranks")


def resample(docs: DataFrame, target: DataFrame, **kwargs) -> DataFrame:
    """Return the documents sampled by `rank_by_importance`, with all their columns.

    Rows with the same id and text are all kept if any of them is sampled.
    """
    sampled = rank_by_importance(docs, target, **kwargs).filter("rank IS NOT NULL")
    return join_documents(
        docs, materialize(sampled.select("row_key").distinct(), "drawn"), "semi"
    )


def hash_features(texts: DataFrame, features: NgramHasher = NgramHasher()) -> DataFrame:
    """Replace `text` with `n_words` and `buckets`, the packed bucket ids of all its features."""
    if not 1 <= features.n_buckets <= MAX_BUCKETS:
        raise ValueError(f"The number of buckets must lie between 1 and {MAX_BUCKETS}.")

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = scan_words(batch["text"])
            row_indices, bucket_ids = map(np.concatenate, zip(*features.buckets(words)))
            ids_by_row = bucket_ids.astype(_bucket_dtype(features))[
                row_indices.argsort(kind="stable")
            ]
            end_offsets = np.bincount(row_indices, minlength=len(batch)).cumsum()
            packed = pa.array(
                [ids.tobytes() for ids in np.split(ids_by_row, end_offsets[:-1])],
                pa.binary(),
            )
            new_columns = np.bincount(words.text, minlength=len(batch)), packed
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *new_columns], schema.names
            )

    prepare_tasks(texts.sparkSession)
    schema = _extend_schema(texts.drop("text"), "n_words long, buckets binary")
    return texts.mapInArrow(hash_batches, schema)


def compute_bucket_log_ratios(
    docs: DataFrame, target: DataFrame, features: NgramHasher = NgramHasher()
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in `target` to its probability in `docs`.

    Both inputs must already be hashed. Counts use add-one smoothing, and the log ratios are rounded
    down to integer thousandths.
    """
    counts = map_concurrently(
        docs.sparkSession, lambda df: _count_buckets(df, features), [docs, target]
    )
    source_counts, target_counts = (count + 1.0 for count in counts)
    ratios = target_counts * source_counts.sum() / (source_counts * target_counts.sum())
    return np.array(
        [math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]
    )


def weigh(
    hashed: DataFrame, log_ratios: np.ndarray, features: NgramHasher = NgramHasher()
) -> DataFrame:
    """Replace `buckets` with `n_features` and `weight`, the sum of the features' log ratios."""
    broadcast_ratios = hashed.sparkSession.sparkContext.broadcast(log_ratios)

    def sum_log_ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "buckets"):
            ids_by_row = _unpack_buckets(batch, features)
            new_columns = list(map(len, ids_by_row)), [
                broadcast_ratios.value.take(ids).sum() for ids in ids_by_row
            ]
            yield pa.record_batch(
                [*batch.drop_columns("buckets").columns, *new_columns], schema.names
            )

    prepare_tasks(hashed.sparkSession)
    schema = _extend_schema(hashed.drop("buckets"), "n_features long, weight long")
    return hashed.mapInArrow(sum_log_ratios, schema)


def _extend_schema(table: DataFrame, columns: str) -> StructType:
    return StructType([*table.schema, *StructType.fromDDL(columns)])


def _bucket_dtype(features: NgramHasher) -> str:
    return "<u2" if features.n_buckets <= 2**16 else "<u4"


def _unpack_buckets(batch: pa.RecordBatch, features: NgramHasher) -> list[np.ndarray]:
    return [
        np.frombuffer(packed, _bucket_dtype(features))
        for packed in batch["buckets"].to_pylist()
    ]


def _count_buckets(hashed: DataFrame, features: NgramHasher) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.n_buckets, np.int64)
        for batch in slice_batches(batches, "buckets"):
            counts += np.bincount(
                np.concatenate(_unpack_buckets(batch, features)), minlength=len(counts)
            )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    prepare_tasks(hashed.sparkSession)
    partial_counts = hashed.select("buckets").mapInArrow(
        count_partition, "bucket long, count long"
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    counts = np.zeros(features.n_buckets, np.int64)
    counts[buckets.to_numpy()] = totals.to_numpy()
    return counts


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    digest = sha2(
        concat(lit(f"{seed}:"), coalesce(doc_id.cast("string"), lit(""))), 256
    )
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-FIXED_POINT_SCALE * log(-log(uniform)))


def _compute_sample_size_and_cutoff(
    eligible: DataFrame, percent: int
) -> tuple[int, int]:
    """Return the sample size and a score cutoff that keeps every sampled row and few others.

    The cutoff is an approximate quantile lowered by twice its maximum error to keep the sample exact.
    """
    quantile = max(0.0, 1 - percent / 100 - 2 / QUANTILE_ACCURACY)
    cutoff_expr = percentile_approx("score", quantile, QUANTILE_ACCURACY)
    n_rows, cutoff = eligible.agg(F.count("*"), cutoff_expr).first()
    return percent * n_rows // 100, cutoff or 0


def _with_global_rank(candidates: DataFrame, sample_size: int) -> DataFrame:
    """Add `rank`. The sort is range-partitioned because the sample grows with the corpus."""
    placeholder_id = lit(0).cast(candidates.schema["doc_id"].dataType)
    sort_keys = {
        "lowness": -col("score"),
        "lacks_id": col("doc_id").isNull().cast("int"),
        "known_id": coalesce("doc_id", placeholder_id),
        "content": xxhash64("row_key"),
    }
    keyed = candidates.withColumns(sort_keys)
    ranked = KeyRanges(keyed, [*sort_keys, "copy"]).number(keyed, "rank")
    return ranked.withColumn("rank", when(col("rank") <= sample_size, col("rank")))
