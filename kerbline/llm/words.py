"""Tokenize text on ASCII whitespace, with column expressions and in-task hashing helpers."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, translate

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Null gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and the offsets that delimit each text's words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    offsets = np.concatenate([[0], np.cumsum(is_word)])[word_lists.offsets.to_numpy()]
    return hashes[encoded.indices.to_numpy()[is_word]], offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection with full avalanche."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` words, indexed by window start."""
    for shift in _doubling_shifts(window_size):
        hashes = mix64(hashes[:-shift] * _GAMMA + hashes[shift:] + np.uint64(shift))
    return hashes


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values, indexed by its start."""
    for shift in _doubling_shifts(window_size):
        values = np.minimum(values[:-shift], values[shift:])
    return values


def _doubling_shifts(window_size: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to `window_size`.

    Each step merges two adjacent or overlapping windows, at most doubling the size.
    """
    current_size = 1
    while current_size < window_size:
        shift = min(current_size, window_size - current_size)
        yield shift
        current_size += shift
