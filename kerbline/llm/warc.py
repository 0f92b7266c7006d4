"""Read and write WARC archives as DataFrames of payload chunks.

Payloads are split into rows of `record_id`, `chunk_no` and `data`, so record size is not limited
by row size or task memory. Tasks access archives through PyArrow filesystems.
"""

import gzip
import io
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    md5,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbline.llm.batches import prepare_tasks
from kerbline.llm.tables import broadcast_if_small, broadcast_or_salted_join, join_texts
from kerbline.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    PAGE_ID_FIELD,
    read_chunks,
    write_record,
)
from kerbline.sources.folders import (
    to_qualified_uri,
    list_names,
    materialize,
    write_file,
)

CHUNK_BYTES = 2**16
# The reader flushes a batch to Spark once it has buffered this many bytes.
BATCH_BYTES = 4 * 2**20

CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "is_intact": pa.bool_(),
    }
)

_ROW_BYTES = 512
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    **write_options,
) -> DataFrame:
    """Write one WARC record per page, with `html` as the payload, and return the archive listing.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest `page_id` is
    stored as a response, and the rest become revisit records whose payloads are never shuffled.
    `write_options` are passed to `write_archives`.

    Null `html` gives an empty payload, and payloads are never truncated. A null `page_id` is
    omitted from the record and ranks last; a null `url` gives the target URI about:blank. Rows with
    the same id, URL and payload produce a single record. Other columns are ignored. Empty input
    gives a directory with no archives.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures = pages.select("page_id", "url", payload.alias("payload"))
    record_hash = md5(
        to_json(struct("page_id", "url", xxhash64("payload").alias("hash")))
    )
    uuid_regex_args = (
        r"(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )
    captures = captures.withColumn(
        "record_id", regexp_replace(record_hash, *uuid_regex_args)
    )
    with_digests = captures.withColumns(
        {
            "payload_bytes": length("payload").cast("long"),
            "digest": sha2("payload", 256),
        }
    )
    records = _with_revisit_references(
        materialize(with_digests.drop("payload"), "records"), min_revisit_bytes
    )
    revisits = materialize(
        records.where("refers_to IS NOT NULL").select("record_id"), "revisits"
    )
    responses = join_texts(captures, revisits, "anti", ["record_id"])
    return write_archives(
        records, chunk_payloads(responses, chunk_bytes), output_dir, **write_options
    )


def chunk_payloads(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split the binary `payload` column into rows of `record_id`, `chunk_no` and `data`."""
    last_chunk_no = expr(f"(greatest(length(payload), 1) - 1) DIV {chunk_bytes}")
    exploded = records.withColumn("chunk_no", explode(sequence(lit(0), last_chunk_no)))
    data = substring("payload", col("chunk_no") * chunk_bytes + 1, chunk_bytes)
    return exploded.select("record_id", "chunk_no", data.alias("data"))


def write_archives(
    records: DataFrame,
    chunks: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    archive_bytes: int = 2**30,
    compression_level: int = 3,
) -> DataFrame:
    """Stream chunks to `.warc.gz` files in a new directory; return `archive` and `n_records`.

    `records` needs `record_id`, `page_id`, `url`, `payload_bytes`, `digest` (the payload's SHA-256)
    and `refers_to` (for revisits, the id of the original record). Files roll over once they reach
    `archive_bytes`. Each is written to a temporary path and renamed when complete, and a retried
    task overwrites its files with identical ones. A `_SUCCESS` marker is written last.
    """
    spark = records.sparkSession
    if list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty.")
    prepare_tasks(spark)
    output_uri = to_qualified_uri(spark, output_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(arrow_uri(output_uri))
        fs.create_dir(base_path)
        pending_records = (
            group
            for _, group in groupby(
                _iter_unique_chunks(batches), itemgetter("record_id")
            )
        )
        for file_index, first_record in zip(count(), pending_records):
            file_name = (
                f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz"
            )
            temp_path = f"{base_path}/.{uuid.uuid4().hex}.tmp"
            with fs.open_output_stream(temp_path, None, BATCH_BYTES) as sink:
                for n_records, record_rows in enumerate(
                    chain([first_record], pending_records), 1
                ):
                    _write_capture(sink, record_rows, warc_date, compression_level)
                    if sink.tell() >= archive_bytes:
                        break
            fs.move(temp_path, f"{base_path}/{file_name}")
            yield pa.record_batch({"archive": [file_name], "n_records": [n_records]})

    headers = records.selectExpr("record_id", "-1 AS chunk_no", "struct(*) AS record")
    rows = headers.unionByName(chunks, allowMissingColumns=True)
    sorted_rows = rows.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    archives = sorted_rows.mapInArrow(write_partition, "archive string, n_records long")
    archives = materialize(archives, "archives")
    write_file(spark, f"{output_dir}/_SUCCESS")
    return archives


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under `path` as chunks with schema `CHUNK_SCHEMA`.

    Payloads exclude HTTP headers. Each row has the cumulative length and SHA-256 of the payload
    through that chunk. The last row of a record also has the header `fields`, keyed by lowercase
    name, and `is_intact`, which says whether the payload matches the declared digest, if any. A
    corrupt archive fails the job with an error naming the file, instead of giving partial results.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in chain.from_iterable(batch[0].to_pylist() for batch in batches):
            for row in _read_warc_file(uri, chunk_bytes):
                rows.append(row)
                buffered_bytes += len(row["data"]) + _ROW_BYTES
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)

    prepare_tasks(spark)
    listing = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    file_paths = listing.select("_metadata.file_path")
    return file_paths.mapInArrow(read_files, from_arrow_schema(CHUNK_SCHEMA))


def list_captures(chunks: DataFrame) -> DataFrame:
    """Return one row of page metadata per response or revisit record in `chunks`.

    The columns are `record_id`, `page_id` (as a string), `url`, `record_type`, `payload_bytes`,
    `payload_digest` and `refers_to` (for revisits, the id of the original page). For revisits, the
    last three come from the referenced response, and are null if it is not in `chunks`.
    """
    get_field = col("fields").getItem
    records = chunks.where("is_last AND record_type IN ('response', 'revisit')").select(
        "record_id",
        url_decode(get_field(PAGE_ID_FIELD.lower())).alias("page_id"),
        get_field("warc-target-uri").alias("url"),
        "record_type",
        col("bytes_so_far").alias("payload_bytes"),
        col("digest_so_far").alias("payload_digest"),
        coalesce(get_field("warc-refers-to"), "record_id").alias("source"),
    )
    records = materialize(records, "captures")
    responses = records.where("record_type = 'response'").drop("source")
    revisits = records.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    revisit_counts = materialize(
        revisits.groupBy("source").agg(F.count("*").alias("n_rows")), "wanted"
    )
    response_lookup = responses.selectExpr(
        "record_id AS source", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    sources = response_lookup.join(
        broadcast_if_small(revisit_counts), "source"
    ).dropDuplicates(["source"])
    sources = materialize(sources, "sources")
    resolved = broadcast_or_salted_join(
        revisits, sources, "source", col("record_id"), "left"
    )
    return responses.unionByName(
        resolved.drop("source", "n_rows"), allowMissingColumns=True
    )


def _with_revisit_references(records: DataFrame, min_bytes: int) -> DataFrame:
    """Add `refers_to`, the id of the first record with the same payload.

    It is null for that first record itself and for payloads smaller than `min_bytes`.
    """
    sort_key = struct(col("page_id").isNull(), "page_id", "record_id")
    payload_groups = records.groupBy("digest").agg(
        F.min(sort_key)["record_id"].alias("first"), F.count("*").alias("n_rows")
    )
    duplicates = materialize(payload_groups.where("n_rows > 1"), "repeated-payloads")
    joined = broadcast_or_salted_join(
        records, duplicates, "digest", col("record_id"), "left"
    )
    is_revisit = (col("payload_bytes") >= min_bytes) & (
        col("first") != col("record_id")
    )
    return joined.select(
        *records.columns, when(is_revisit, col("first")).alias("refers_to")
    )


def _iter_unique_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Deduplicate sorted rows by `record_id` and `chunk_no`, converting them in small slices."""
    slices = (
        batch.slice(offset, 64)
        for batch in batches
        for offset in range(0, len(batch), 64)
    )
    rows = chain.from_iterable(batch_slice.to_pylist() for batch_slice in slices)
    return (
        next(group) for _, group in groupby(rows, itemgetter("record_id", "chunk_no"))
    )


def _write_capture(
    sink: pa.NativeFile, rows: Iterator[dict], warc_date: str, compression_level: int
) -> None:
    record = next(rows)["record"]
    if record is None:
        raise ValueError("There are chunks that belong to no record.")
    is_revisit = record["refers_to"] is not None
    page_id = record["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(
            record["url"] or "about:blank", safe=string.punctuation
        ),
        "WARC-Payload-Digest": f"sha256:{record['digest']}",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": record["refers_to"],
        PAGE_ID_FIELD: None if page_id is None else quote(str(page_id)),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % record["payload_bytes"]
    content_length = len(http_header) + (0 if is_revisit else record["payload_bytes"])
    payload = () if is_revisit else map(itemgetter("data"), rows)
    write_record(
        sink, fields, content_length, chain([http_header], payload), compression_level
    )


def arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI for PyArrow, which uses `s3:` in place of `s3a:` and `s3n:`."""
    return re.sub("^s3[an]:", "s3:", uri)


def _read_warc_file(uri: str, chunk_bytes: int) -> Iterator[dict]:
    fs, path = FileSystem.from_uri(arrow_uri(uri))
    try:
        with fs.open_input_stream(path, compression=None) as raw:
            source = (
                gzip.GzipFile(fileobj=raw)
                if uri.endswith(".gz")
                else io.BufferedReader(raw)
            )
            for row in read_chunks(source, chunk_bytes):
                yield row | {"archive": uri}
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"{uri} is damaged: {error}") from error
