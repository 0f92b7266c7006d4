"""Hash word n-grams into CRC-32 buckets without building the n-gram strings.

The distinct words in a batch of texts, padded with delimiters, are added to an Aho-Corasick
automaton with their checksums and lengths as payloads. A single scan emits the payloads in text
order. CRC-32 is linear, so the checksum of two adjacent words joined by a space can be computed
from their payloads alone.
"""

import re
import string
import zlib
from collections.abc import Iterator
from functools import cache
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa

# Limits the automaton's depth. Longer words are split into pieces whose payloads are recombined.
MAX_PIECE_BYTES = 256

_WORD_BYTES = (string.digits + string.ascii_letters).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else 32 for byte in range(256)
).lower()
# Safe to use as sentinels because normalization replaces both bytes with spaces.
_END_OF_TEXT, _WORD_GOES_ON = b"\0", b"\1"
_FULL_PIECE_PATTERN = re.compile(rb"[^ ]{%d}(?=[^ ])" % MAX_PIECE_BYTES)
_BYTE_SHIFTS = np.arange(0, 32, 8, dtype=np.uint32)


class WordArrays(NamedTuple):
    """Parallel arrays of each word's text index, checksum and byte length, in text order."""

    text: np.ndarray
    crc: np.ndarray
    length: np.ndarray


class NgramHasher(NamedTuple):
    """Hashes n-grams of 1 to `max_words` words into `n_buckets` buckets.

    A word is a sequence of ASCII letters, digits and non-ASCII characters, with ASCII letters
    lowercased. An n-gram's bucket is the CRC-32 of its space-joined words, modulo `n_buckets`.
    """

    max_words: int = 3
    n_buckets: int = 10_000

    def buckets(self, words: WordArrays) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram size, yield the text index and the bucket of every n-gram."""
        space_crcs = np.full(len(words.crc), zlib.crc32(b" "), np.uint32)
        space_prefixed_crcs = advance_crc(space_crcs, words.length) ^ words.crc
        ngram_crcs = words.crc
        for offset in range(self.max_words):
            if offset:
                ngram_crcs = (
                    advance_crc(ngram_crcs[:-1], words.length[offset:] + 1)
                    ^ space_prefixed_crcs[offset:]
                )
            in_same_text = words.text[offset:] == words.text[: len(ngram_crcs)]
            yield words.text[offset:][in_same_text], ngram_crcs[
                in_same_text
            ] % np.uint32(self.n_buckets)


def scan_words(texts: pa.Array) -> WordArrays:
    """Tokenize texts and checksum each word. Null texts are treated as empty."""
    raw_texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    normalized = b"".join(
        b" %b %b " % (text.translate(_NORMALIZATION_TABLE), _END_OF_TEXT)
        for text in raw_texts
    )
    tokens = set(normalized.split())
    if max(map(len, tokens)) > MAX_PIECE_BYTES:
        normalized = _FULL_PIECE_PATTERN.sub(rb"\g<0>%b " % _WORD_GOES_ON, normalized)
        tokens = set(normalized.split())
    # Decode as Latin-1 so that each byte maps to exactly one character.
    automaton = ahocorasick.Automaton()
    for token in tokens:
        automaton.add_word(f" {token.decode('latin-1')} ", _pack_piece(token))
    automaton.make_automaton()
    matches = automaton.iter(normalized.decode("latin-1"))
    return _combine_pieces(np.fromiter(map(itemgetter(1), matches), np.int64))


def advance_crc(crc: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Advance each checksum by `n_bytes` so it can be combined with the checksum of a suffix.

    The checksum of a + b is `advance_crc(crc(a), len(b)) ^ crc(b)`.
    """
    for place in range((int(n_bytes.max(initial=0)).bit_length() + 7) // 8):
        crc = _advance_crc_by_digit(crc, n_bytes >> 8 * place & 255, place)
    return crc


def _pack_piece(token: bytes) -> int:
    """Pack the checksum (bits 0-31), length (bits 32-47) and continuation flag (bit 48)."""
    if token == _END_OF_TEXT:
        return 0
    piece = token.removesuffix(_WORD_GOES_ON)
    return zlib.crc32(piece) | len(piece) << 32 | (len(token) - len(piece)) << 48


def _combine_pieces(payloads: np.ndarray) -> WordArrays:
    is_end_of_text = payloads == 0
    text_indices = is_end_of_text.cumsum()[~is_end_of_text]
    pieces = payloads[~is_end_of_text]
    lengths = pieces >> 32 & 0xFFFF
    last_indices = np.flatnonzero(pieces >> 48 == 0)
    n_pieces = np.diff(last_indices, prepend=-1)
    end_offsets = lengths.cumsum()
    partial_crcs = advance_crc(
        pieces.astype(np.uint32),
        end_offsets[last_indices].repeat(n_pieces) - end_offsets,
    )
    crc = np.bitwise_xor.reduceat(partial_crcs, last_indices - n_pieces + 1)
    return WordArrays(
        text_indices[last_indices], crc, np.diff(end_offsets[last_indices], prepend=0)
    )


def _advance_crc_by_digit(
    crc: np.ndarray, digit: np.ndarray | int, place: int
) -> np.ndarray:
    tables = _crc_advance_tables(place)
    offset = digit << 8
    partial_crcs = [
        table.take(offset + (crc >> shift & 255))
        for table, shift in zip(tables, _BYTE_SHIFTS)
    ]
    return np.bitwise_xor.reduce(partial_crcs)


@cache
def _crc_advance_tables(place: int) -> np.ndarray:
    """Build lookup tables that advance a checksum by `digit * 256 ** place` bytes.

    The result is indexed by byte position within the checksum, digit and byte value.
    """
    crc_table = np.uint32(
        [zlib.crc32(bytes([byte])) ^ zlib.crc32(b"\0") for byte in range(256)]
    )

    def advance_one_unit(crc: np.ndarray) -> np.ndarray:
        if not place:
            return crc_table[crc & 255] ^ crc >> 8
        return _advance_crc_by_digit(
            _advance_crc_by_digit(crc, 128, place - 1), 128, place - 1
        )

    digit_tables = [np.arange(256, dtype=np.uint32) << _BYTE_SHIFTS[:, None]]
    while len(digit_tables) < 256:
        digit_tables.append(advance_one_unit(digit_tables[-1]))
    return np.stack(digit_tables, axis=1)
