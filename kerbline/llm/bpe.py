"""Byte-level BPE encoding and decoding, run as DuckDB queries within each partition."""

import base64
import heapq
import os
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import accumulate, chain
from pathlib import Path
from typing import Self

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType

from kerbline.llm.batches import prepare_tasks, slice_batches

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern: splits a text into words, which are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_RANK_FILE_BYTES = 32 * 2**20
# A task resets its cache of encoded words once it exceeds this many entries.
WORD_CACHE_SIZE = 1_000_000
# The merge query is quadratic in word length, so longer words use the heap-based implementation.
LONG_WORD_BYTES = 256

# Each row is one token of a word: its byte range [`start`, `stop`) and the next token. Each
# iteration finds every word's leftmost lowest-rank pair and merges it by dropping the left row and
# extending the right one. A merge's rank is also the id of the resulting token.
BPE_MERGE_SQL = """
WITH RECURSIVE symbols(word, start, stop, token, following, done) AS (
    SELECT word, start, start + 1, token, following, false FROM single_bytes
    UNION ALL
    SELECT
        own.word,
        CASE WHEN own.start = best.middle THEN best.start ELSE own.start END,
        own.stop,
        CASE WHEN own.start = best.middle THEN best.rank ELSE own.token END,
        CASE WHEN own.stop = best.start THEN best.rank ELSE own.following END,
        best.word IS NULL
    FROM symbols AS own
    LEFT JOIN (
        SELECT
            word,
            (choice >> 32)::INTEGER AS rank,
            (choice >> 16 & 65535)::INTEGER AS start,
            (choice & 65535)::INTEGER AS middle
        FROM (
            SELECT word, min((rank::BIGINT << 32) | (start::BIGINT << 16) | stop) AS choice
            FROM symbols JOIN merges USING (token, following)
            GROUP BY word
        )
    ) AS best ON own.word = best.word
    WHERE NOT own.done AND own.start IS DISTINCT FROM best.start
)
SELECT word, token FROM symbols WHERE done ORDER BY word, start
"""

# Looks up the bytes of each row's token ids and concatenates them in order. Unknown ids give null.
DECODE_TOKENS_SQL = """
SELECT CASE WHEN list_count(parts) = len(parts) THEN unhex(array_to_string(parts, '')) END
FROM (
    SELECT row, list_select(
        (SELECT hex FROM spellings), list_transform(ids, lambda id: greatest(id::BIGINT + 1, 0))
    ) AS parts
    FROM encoded
)
ORDER BY row
"""


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), plus the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def load(cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a rank file with one base64-encoded token and its rank per line.

        `path` defaults to `DEFAULT_RANK_FILE` in the TOKENIZER_DIR directory.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        if path.stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(
                f"{path} is too large for a vocabulary that every task must hold."
            )
        lines = filter(None, map(bytes.split, path.read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def tables(self) -> dict[str, pa.Table]:
        """Build the lookup tables for the encode and decode queries.

        `merges` lists every token pair that concatenates to another token. `spellings` holds the
        hex-encoded bytes of every token, indexed by id.
        """
        ranks = self.ranks
        merges = [
            (ranks[token[:split_idx]], ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        hex_by_id = {rank: token.hex() for token, rank in ranks.items()}
        return {
            "merges": pa.table(list(columns), names=["token", "following", "rank"]),
            "spellings": pa.table(
                {"hex": [list(map(hex_by_id.get, range(max(hex_by_id) + 1)))]}
            ),
        }


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's full text, returning `doc_id` and token `ids` without special tokens.

    When adjacent pairs have equal rank, the leftmost is merged first.

    With `round_trip`, the same task also decodes the ids into a binary `decoded` column. Null or
    empty text produces no tokens. Rows are encoded independently, regardless of their ids, and are
    not deduplicated. Other columns are ignored, and empty input produces an empty result.
    """

    def encode_batch(codec: _Codec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)] if round_trip else [ids]

    output_ddl = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    return _map_with_codec(texts, vocabulary, encode_batch, output_ddl)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `decoded` bytes (possibly invalid UTF-8).

    Null or empty `ids` decode to empty bytes. A null or out-of-vocabulary id makes the result null.
    """

    def decode_batch(codec: _Codec, ids: pa.Array) -> list[pa.Array]:
        return [codec.decode(ids)]

    return _map_with_codec(
        encoded.select("doc_id", "ids"), vocabulary, decode_batch, "decoded binary"
    )


def _map_with_codec(
    df: DataFrame, vocabulary: Vocabulary, batch_fn: Callable, output_ddl: str
) -> DataFrame:
    """Replace the second column of a two-column DataFrame with the output columns of `batch_fn`."""
    prepare_tasks(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        (vocabulary, vocabulary.tables())
    )
    input_col = df.columns[1]
    schema = StructType([df.schema[0], *StructType.fromDDL(output_ddl)])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with closing(_Codec(*broadcast_vocab.value)) as codec:
            for batch in slice_batches(batches, input_col):
                yield pa.record_batch(
                    [batch[0], *batch_fn(codec, batch[input_col])], schema.names
                )

    return df.mapInArrow(process_partition, schema)


class _Codec:
    """Per-task BPE codec backed by in-process DuckDB. Caches the token ids of distinct words."""

    def __init__(self, vocabulary: Vocabulary, tables: dict[str, pa.Table]):
        self._ranks = vocabulary.ranks
        self._split = regex.compile(vocabulary.pattern).findall
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        for name, table in tables.items():
            self._database.from_arrow(table).create(name)
        self._forget()

    def close(self) -> None:
        self._database.close()

    def encode(self, texts: pa.Array) -> pa.Array:
        text_words = [
            self._split(text or "", concurrent=False) for text in texts.to_pylist()
        ]
        words = pa.array(
            list(chain.from_iterable(text_words)), pa.binary()
        ).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        offsets = ids.offsets.take(list(accumulate(map(len, text_words), initial=0)))
        return pa.ListArray.from_arrays(offsets, ids.values)

    def decode(self, ids: pa.Array) -> pa.Array:
        rows = pa.table({"row": np.arange(len(ids)), "ids": ids.fill_null([])})
        self._database.register("encoded", rows)
        decoded = self._database.execute(DECODE_TOKENS_SQL).fetchall()
        return pa.array([content for (content,) in decoded], pa.binary())

    def _forget(self) -> None:
        """Reset the word cache so that it holds only the vocabulary's own tokens."""
        self._words = pa.array(self._ranks.keys(), pa.binary())
        ids = pa.array(self._ranks.values(), pa.int32())
        self._ids = pa.ListArray.from_arrays(
            np.arange(len(ids) + 1, dtype=np.int32), ids
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids for an array of distinct words, encoding any cache misses."""
        if len(self._words) > len(self._ranks) + WORD_CACHE_SIZE:
            self._forget()
        word_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        )
        is_long = pc.binary_length(words).to_numpy() > LONG_WORD_BYTES
        for merge_fn, mask in (self._contract, ~is_long), (
            self._contract_long,
            is_long,
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            if len(misses):
                cache_indices[misses] = len(self._words) + np.arange(len(misses))
                self._words = pa.concat_arrays([self._words, words.take(misses)])
                self._ids = pa.concat_arrays([self._ids, merge_fn(words.take(misses))])
        return self._ids.take(cache_indices)

    def _contract(self, words: pa.Array) -> pa.Array:
        lengths = pc.binary_length(words).to_numpy()
        ends = np.cumsum(lengths)
        tokens = self._byte_ids[np.frombuffer(b"".join(words.to_pylist()), np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[ends - 1] = -1
        single_bytes = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "start": (
                np.arange(len(tokens)) - np.repeat(ends - lengths, lengths)
            ).astype(np.int32),
            "token": tokens,
            "following": next_tokens,
        }
        self._database.register("single_bytes", pa.table(single_bytes))
        merged = self._database.execute(BPE_MERGE_SQL).fetchnumpy()
        offsets = (
            merged["word"].searchsorted(np.arange(len(words) + 1)).astype(np.int32)
        )
        return pa.ListArray.from_arrays(offsets, merged["token"])

    def _contract_long(self, words: pa.Array) -> pa.Array:
        ids = [_bpe_merge_with_heap(word, self._ranks) for word in words.to_pylist()]
        return pa.array(ids, pa.list_(pa.int32()))


def _bpe_merge_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one word with a heap, applying the same merges as `BPE_MERGE_SQL` in the same order."""
    size = len(word)
    stops = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = []

    def push_pair(start: int) -> None:
        if start >= 0 and (middle := stops[start]) < size:
            if (rank := ranks.get(word[start : stops[middle]])) is not None:
                heapq.heappush(heap, (rank, start, middle, stops[middle]))

    for start in range(size):
        push_pair(start)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if stops[start] == middle and stops[middle] == stop:
            stops[start], stops[middle], prev_starts[stop] = stop, 0, start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[word[start:stop]] for start, stop in enumerate(stops) if stop]
