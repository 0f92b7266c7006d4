import base64
import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from kerbline.llm import warc
from kerbline.llm.warc import archive_pages, arrow_uri, list_captures, read_archives
from kerbline.llm.warc_format import read_chunks, write_record
from kerbline.operators.frames import create_small_dataframe
from kerbline.sources.folders import materialize
from tests.llm.corpora import (
    PAGE_SCHEMA,
    collect_by_id,
    random_text,
    with_conflicting_columns,
)

NOON = datetime(2020, 1, 2, 12, tzinfo=UTC)


def make_warc_record(payload: bytes, digest_input: bytes) -> bytes:
    """Build a record as third-party tools do, with a folded header and a Base32 SHA-1 digest."""
    digest = base64.b32encode(hashlib.sha1(digest_input).digest())
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x>\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    ) % (digest, len(payload), payload)


def test_chunks_reassemble_payloads_and_include_running_digest(spark, tmp_path):
    htmls = [random_text(n, 40 * n) for n in range(6)] + ["x" * 200]
    pages = create_small_dataframe(
        spark, [(n, f"http://a/{n}", html) for n, html in enumerate(htmls)], PAGE_SCHEMA
    )
    archive_dir = str(tmp_path / "an archive")
    archives_df = archive_pages(
        pages, archive_dir, chunk_bytes=37, archive_bytes=1, captured_at=NOON
    )
    assert collect_by_id(archives_df, "n_records") == [1] * 7
    payloads = {}
    for chunk in (
        read_archives(spark, archive_dir, 100)
        .orderBy("record_id", "chunk_no")
        .collect()
    ):
        accumulated = payloads[chunk.record_id] = (
            payloads.get(chunk.record_id, b"") + chunk.data
        )
        assert len(chunk.data) <= 100 and chunk.bytes_so_far == len(accumulated)
        assert chunk.digest_so_far == hashlib.sha256(accumulated).hexdigest()
        assert chunk.is_intact is (True if chunk.is_last else None)
    assert sorted(payloads.values()) == sorted(html.encode() for html in htmls)


def test_writes_standard_warc_and_does_not_overwrite_output(spark, tmp_path):
    pages = create_small_dataframe(
        spark, [(1, "http://a/b c\r\n", "<p>é")], PAGE_SCHEMA
    )
    archive_pages(pages, str(tmp_path), captured_at=NOON)
    [file] = tmp_path.glob("*.warc.gz")
    header, _, block = gzip.decompress(file.read_bytes()).partition(b"\r\n\r\n")
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert (
        b"WARC-Date: 2020-01-02T12:00:00Z\r\nWARC-Target-URI: http://a/b%20c%0D%0A\r\n"
        in header
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.startswith(b"HTTP/1.1 200") and block.endswith(
        "\r\n\r\n<p>é\r\n\r\n".encode()
    )
    with pytest.raises(FileExistsError):
        archive_pages(pages, str(tmp_path))


def test_edge_case_rows_and_many_revisit_records(spark, tmp_path, no_broadcasts):
    page = "p" * 100
    rows = [(None, "u", page), (0, None, None), (0, None, None), (0, "u", "")]
    rows += [(n, "u", page) for n in [*range(100, 400), 100]]
    archive_pages(
        with_conflicting_columns(create_small_dataframe(spark, rows, PAGE_SCHEMA)),
        str(tmp_path),
    )
    captures = list_captures(read_archives(spark, str(tmp_path))).drop("record_id")
    revisit = "u", "revisit", 100, "100"
    assert collect_by_id(
        captures, "url", "record_type", "payload_bytes", "refers_to"
    ) == [
        revisit,
        *[("about:blank", "response", 0, None), ("u", "response", 0, None)],
        *[("u", "response", 100, None), *[revisit] * 299],
    ]
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert content.count(page.encode()) == 1


def test_revisit_payloads_are_not_passed_to_writer(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "write_archives", lambda records, chunks, folder: chunks)
    pages = create_small_dataframe(
        spark, [(n, "u", "p" * (99 if n < 3 else 100)) for n in range(50)], PAGE_SCHEMA
    )
    chunks = archive_pages(pages, str(tmp_path)).collect()
    assert sorted(len(chunk.data) for chunk in chunks) == [99, 99, 99, 100]


def test_task_retry_after_write_does_not_duplicate_records(
    spark, tmp_path, monkeypatch
):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost, says the test")

    def materialize_with_task_failures(df, purpose):
        return materialize(df.mapInArrow(fail_once, df.schema), purpose)

    monkeypatch.setattr("kerbline.llm.warc.materialize", materialize_with_task_failures)
    pages = create_small_dataframe(
        spark, [(n, "u", f"page {n}") for n in range(10)], PAGE_SCHEMA
    )
    archive_pages(pages, str(tmp_path), archive_bytes=1000)
    payloads = [row.data for row in read_archives(spark, str(tmp_path)).collect()]
    assert sorted(payloads) == [b"page %d" % n for n in range(10)]


def test_empty_input(spark, tmp_path):
    assert (
        archive_pages(
            create_small_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path)
        ).count()
        == 0
    )
    assert list_captures(read_archives(spark, str(tmp_path))).count() == 0


def test_reads_and_verifies_third_party_records(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    # The second record is intentionally corrupted.
    (tmp_path / "sub" / "a.warc").write_bytes(
        make_warc_record(b"good", b"good") + make_warc_record(b"bad", b"good")
    )
    chunks = read_archives(spark, str(tmp_path))
    assert collect_by_id(chunks, "record_id", "record_type", "data", "is_intact") == [
        ("<urn:x>", "resource", b"bad", False),
        ("<urn:x>", "resource", b"good", True),
    ]


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    # The file is intentionally truncated.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(make_warc_record(b"good", b"good"))[:-12]
    )
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        read_archives(spark, str(tmp_path)).collect()
    for content in (
        make_warc_record(b"good", b"good")[:-6],
        b"<html>",
        b"WARC/1.0\r\n\r\n",
    ):
        with pytest.raises(ValueError, match="A record"):
            list(read_chunks(io.BytesIO(content), 10))


def test_streams_large_record_with_bounded_memory(tmp_path):
    chunk, n_chunks = b"0123456789abcdef" * 4096, 1000
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "wb") as sink:
        write_record(
            sink,
            {"WARC-Record-ID": "<a>"},
            len(chunk) * n_chunks,
            [chunk] * n_chunks,
            1,
        )
    with gzip.open(tmp_path / "huge.warc.gz") as source:
        size = max(row["bytes_so_far"] for row in read_chunks(source, len(chunk)))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size == len(chunk) * n_chunks and peak < size / 20


def test_written_records_round_trip_through_reference_parser(spark, tmp_path):
    htmls = [random_text(n % 7, n % 7 * 9) for n in range(30)]
    pages = create_small_dataframe(
        spark, [(n, f"http://a/{n}", html) for n, html in enumerate(htmls)], PAGE_SCHEMA
    )
    archive_pages(pages, str(tmp_path), chunk_bytes=50)
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    records = {}
    while content:
        header, _, content = content.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        payload = content[:size].partition(b"\r\n\r\n")[2]
        content = content[size + 4 :]
        records[int(fields["X-Page-ID"])] = fields["WARC-Type"], payload
    for page_id, html in enumerate(htmls):
        is_revisit = html in htmls[:page_id] and len(html.encode()) >= 100
        assert records.pop(page_id) == (
            ("revisit", b"") if is_revisit else ("response", html.encode())
        )


def test_rejects_oversized_header(monkeypatch):
    monkeypatch.setattr("kerbline.llm.warc_format.MAX_HEADER_BYTES", 40)
    with pytest.raises(ValueError, match="header of 40 bytes or more"):
        list(read_chunks(io.BytesIO(make_warc_record(b"a", b"a")), 10))


def test_arrow_uri_converts_s3a_scheme_to_s3():
    assert list(map(arrow_uri, ["s3a://b/s3a:", "hdfs://n/p"])) == [
        "s3://b/s3a:",
        "hdfs://n/p",
    ]
