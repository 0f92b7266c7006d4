"""Predefined queries that apply each operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from kerbline.llm import bpe, warc
from kerbline.llm.decontamination import flag_contaminated
from kerbline.llm.html_text import extract_text
from kerbline.llm.importance import rank_by_importance
from kerbline.llm.license_templates import BASE_TEMPLATES, NOTICE_TEMPLATES
from kerbline.llm.licenses import scan_licenses
from kerbline.llm.mentions import DETECTORS
from kerbline.llm.near_duplicates import find_near_duplicates
from kerbline.llm.personal_data import find_personal_data, with_spans
from kerbline.llm.quality import evaluate_quality
from kerbline.llm.sharding import assign_shards
from kerbline.llm.substrings import remove_repeated_substrings
from kerbline.llm.url_filter import UrlRule, classify_urls
from kerbline.sources.folders import materialize, new_scratch_path
from kerbline.sources.tables import table_path

N_SHARDS = 24
# Bytes stored per document in a shard, in addition to its text.
DOCUMENT_OVERHEAD_BYTES = 8

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `pages`, `benchmark` or `conversations` table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every page."""
    return extract_text(load(spark, data_dir, "pages")).select("page_id", "text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and best-matching item."""
    return flag_contaminated(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its ids and decoded bytes."""
    encoded = bpe.encode(
        load(spark, data_dir, "documents"), bpe.Vocabulary.load(), round_trip=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    return evaluate_quality(load(spark, data_dir, "documents")).drop("row_key")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "warc")
    warc.archive_pages(load(spark, data_dir, "pages"), archive_dir)
    return warc.list_captures(warc.read_archives(spark, archive_dir)).select(
        col("page_id").cast("long"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to").cast("long"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates and the SHA-256 of the rest."""
    deduplicated = remove_repeated_substrings(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    # The pattern skips single spaces, which avoids nearly all replacements.
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into `N_SHARDS` shards and return their positions, sizes and checksums.

    Shards are balanced by row count and all change when one is added, so `grown_shard` is null.
    """
    content = coalesce("text", lit("")).cast("binary")
    sizes = load(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + DOCUMENT_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(
        materialize(sizes, "sizes"), N_SHARDS, order_by=sizes.columns
    ).select(
        *sizes.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses from base templates (with positions) and all templates."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_TEMPLATES)
    )
    return scan_licenses(docs, BASE_TEMPLATES + NOTICE_TEMPLATES).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(col("labels")).alias("labels"),
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy that is kept."""
    return find_near_duplicates(load(spark, data_dir, "documents")).drop("row_key")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and reason from `URL_RULES`, falling back to the vocabulary."""
    classified = classify_urls(
        load(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    terms = array_join(concat("strict_terms", "soft_terms"), ",").alias("terms")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", terms, "soft_weight"
    )


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity to the benchmark, and its rank if in the 5% sample."""
    docs = load(spark, data_dir, "documents")
    target = load(spark, data_dir, "benchmark")
    return rank_by_importance(docs, target).drop("row_key")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest of detector matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return with_spans(docs, find_personal_data(docs).spans).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in DETECTORS
        ),
        sha2(format_spans(filter_spans(*DETECTORS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
