"""Text corpus pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage consumes the output of the previous one. All stages except the last return only
`OUTPUT_COLUMNS`. Null, empty and long texts, null ids and duplicate rows are handled as documented
by each stage's operator. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from kerbline.llm import bpe
from kerbline.llm.decontamination import drop_contaminated
from kerbline.llm.near_duplicates import drop_near_duplicates
from kerbline.llm.quality import drop_low_quality
from kerbline.llm.queries import load
from kerbline.llm.substrings import remove_repeated_substrings
from kerbline.llm.tables import TempWorkspace
from kerbline.sources.folders import materialize

OUTPUT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within their language and source."""
    return drop_low_quality(docs.select(OUTPUT_COLUMNS))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and one copy of each duplicate row."""
    return drop_near_duplicates(docs.select(OUTPUT_COLUMNS))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, recompute `n_chars` and drop documents that lose all their words."""
    deduped_df = remove_repeated_substrings(docs.select(OUTPUT_COLUMNS)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(OUTPUT_COLUMNS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`.

    Null and empty texts are kept, as are all documents if the benchmark is empty. Duplicate rows
    are kept or dropped together, and the result does not depend on which item matches best.
    """
    return drop_contaminated(
        docs.select(OUTPUT_COLUMNS), load(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count and the SHA-256 of the decoded text.

    Produces one output row per input row, including duplicates. A null or empty text has no
    tokens. When BPE pairs tie on rank, the leftmost is merged first.
    """
    return bpe.encode(docs, bpe.Vocabulary.load(), round_trip=True).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing intermediate results to Parquet."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = load(spark, sf_dir, "documents")
    with TempWorkspace() as workspace:
        for name, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
