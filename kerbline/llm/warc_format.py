"""Read and write WARC 1.1 records (ISO 28500) in chunks, without buffering whole payloads."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Extension header field that stores the page id.
PAGE_ID_FIELD = "X-Page-ID"
MAX_HEADER_BYTES = 16 * 2**20

_GZIP_WBITS = 31


def write_record(
    sink: BinaryIO,
    fields: Mapping[str, str | None],
    size: int,
    chunks: Iterable[bytes],
    compression_level: int,
) -> None:
    """Append a record as a separate gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {size}", "", ""])
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    sink.write(compressor.compress(header.encode()))
    for chunk in chunks:
        sink.write(compressor.compress(chunk))
        size -= len(chunk)
    if size:
        raise ValueError(
            f"The chunks of {fields['WARC-Record-ID']} do not add up to its length."
        )
    sink.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def read_chunks(source: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield one row per payload chunk in an uncompressed stream; an empty payload yields one row.

    Raises ValueError if the stream is truncated or is not WARC, or if a header is oversized.
    """
    while line := source.readline(MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A record starts with {line[:20]!r}.")
        fields, _ = _read_header_fields(source, MAX_HEADER_BYTES)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("A record has no length.")
        remaining = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            remaining -= _read_header_fields(source, min(remaining, MAX_HEADER_BYTES))[
                1
            ]
        yield from _iter_payload_chunks(source, fields, remaining, chunk_bytes)


def _read_header_fields(source: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse fields up to a blank line; return them keyed by lowercase name, with the byte count."""
    fields, name, bytes_read = {}, None, 0
    while line := source.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        if line.isspace():
            break
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] = f"{fields[name]} {text.strip()}".lstrip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.strip().lower()] = value.strip(" \t\r\n")
    if bytes_read >= MAX_HEADER_BYTES:
        raise ValueError(f"A record has a header of {MAX_HEADER_BYTES} bytes or more.")
    return fields, bytes_read


def _iter_payload_chunks(
    source: BinaryIO, fields: dict[str, str], payload_bytes: int, chunk_bytes: int
) -> Iterator[dict]:
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    # Skip verification for revisits: their declared digest belongs to the referenced record.
    should_verify = (
        algorithm in ("md5", "sha1", "sha256") and fields.get("warc-type") != "revisit"
    )
    hashers = {
        name: hashlib.new(name) for name in {"sha256", *[algorithm] * should_verify}
    }
    for chunk_no, offset in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        end = min(offset + chunk_bytes, payload_bytes)
        data = source.read(end - offset)
        if len(data) < end - offset:
            raise ValueError("A record is cut short.")
        for hasher in hashers.values():
            hasher.update(data)
        is_last = end == payload_bytes
        yield {
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "chunk_no": chunk_no,
            "is_last": is_last,
            "data": data,
            "bytes_so_far": end,
            "digest_so_far": hashers["sha256"].hexdigest(),
            "fields": list(fields.items()) if is_last else None,
            "is_intact": (
                _digest_matches(hashers[algorithm], declared_digest)
                if is_last and should_verify
                else None
            ),
        }


def _digest_matches(hasher, declared_digest: str) -> bool:
    """Check the computed digest against the declared one, which may be hex or base32 encoded."""
    base32_digest = base64.b32encode(hasher.digest()).decode().rstrip("=")
    return declared_digest.upper().rstrip("=") in (
        hasher.hexdigest().upper(),
        base32_digest,
    )
