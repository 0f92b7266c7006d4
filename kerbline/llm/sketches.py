"""Shingling, bottom-k sketches, and Jaccard comparison within a block of bounded size."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kerbline.llm.batches import slice_batches
from kerbline.llm.words import hash_words, rolling_hashes

SKETCH_SCHEMA = "n_shingles long, set_key binary, sketch array<long>, min_overlap int"

_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection and for pruning candidate pairs by their sketches.

    A sketch holds the `sketch_size` smallest shingle hashes of a text. A pair skips exact
    verification only if its Jaccard estimate is more than `margin` standard errors below
    `threshold`. With the defaults, the false negative rate is under one in a million for pairs
    exactly at the threshold, and lower above it.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    sketch_size: int = 64
    margin: float = 5.5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError(
                "The threshold must lie in (0, 1] and the sizes must be positive."
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        hashes, offsets = hash_words(pc.ascii_lower(texts))
        shingles = rolling_hashes(hashes, self.shingle_words)
        sets = []
        for start, end in pairwise(offsets.tolist()):
            if end - start < self.shingle_words:
                sets.append(
                    rolling_hashes(hashes[start:end], end - start).view(np.int64)
                )
            else:
                doc_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1].view(np.int64)
                )
                sets.append(
                    doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
                )
        return sets

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace `text` with the columns in `SKETCH_SCHEMA`.

        `min_overlap` is the minimum number of hashes a sketch shares with that of a near duplicate.
        """
        for batch in slice_batches(batches):
            sets = self.shingle_sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in sets])
            sketch_sizes = np.minimum(sizes, self.sketch_size)
            min_overlap = np.maximum(
                1, sketch_sizes * self._least_estimate(sizes / self.threshold)
            )
            sketch_columns = {
                "n_shingles": sizes,
                "set_key": [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                "sketch": pa.array(
                    [shingles[: self.sketch_size] for shingles in sets],
                    pa.list_(pa.int64()),
                ),
                "min_overlap": min_overlap.astype(np.int32),
            }
            passthrough = {
                name: batch[name] for name in batch.schema.names if name != "text"
            }
            yield pa.record_batch(passthrough | sketch_columns)

    def shingle_rows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Explode each node's `text` into one (`node`, `shingle`) row per distinct shingle."""
        for batch in slice_batches(batches):
            sets = self.shingle_sets(batch["text"])
            nodes = np.repeat(batch["node"].to_numpy(), list(map(len, sets)))
            yield pa.record_batch({"node": nodes, "shingle": np.concatenate(sets)})

    def link(self, sets: list[np.ndarray], groups: np.ndarray) -> np.ndarray:
        """Cluster non-empty sets and return the lowest index in each set's connected component.

        Sets with the same value in `groups` are already connected and are not compared.
        """
        _, first_indices, group_indices = np.unique(
            groups, return_index=True, return_inverse=True
        )
        roots = first_indices[group_indices]
        sizes = np.array([len(shingles) for shingles in sets])
        sketches = np.full((len(sets), self.sketch_size), _EMPTY_SLOT)
        for sketch, shingles in zip(sketches, sets):
            sketch[: len(shingles)] = shingles[: self.sketch_size]
        order = np.argsort(sketches, axis=None)
        hashes = sketches.ravel()[order]
        set_ids = order // self.sketch_size

        for i, shingles in enumerate(sets):
            is_eligible = (roots != roots[i]) & (np.arange(len(sets)) > i)
            if not is_eligible.any():
                continue
            bottom_k = shingles[: self.sketch_size]
            posting_ranges = zip(
                hashes.searchsorted(bottom_k), hashes.searchsorted(bottom_k, "right")
            )
            hits = np.concatenate([set_ids[start:end] for start, end in posting_ranges])
            candidates = np.flatnonzero(
                is_eligible & (np.bincount(hits, minlength=len(sets)) > 0)
            )
            min_estimate = self._least_estimate(
                (sizes[i] + sizes[candidates]) / (1 + self.threshold)
            )
            candidates = candidates[
                self.estimates(sketches[i], sketches[candidates]) >= min_estimate
            ]
            if len(candidates):
                candidates = candidates[
                    self._are_similar(shingles, [sets[j] for j in candidates])
                ]
                merged_roots = roots[[i, *candidates]]
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
        return roots

    def estimates(self, sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between `sketch` and each row of `candidates`.

        The estimate is the fraction of the union's bottom-k sketch that appears in both sketches.
        """
        merged = np.sort(
            np.hstack([np.broadcast_to(sketch, candidates.shape), candidates]), axis=1
        )
        is_duplicate = np.zeros(merged.shape, bool)
        is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
        in_union = (np.cumsum(~is_duplicate, axis=1) <= self.sketch_size) & (
            merged != _EMPTY_SLOT
        )
        return (in_union & is_duplicate).sum(axis=1) / (in_union & ~is_duplicate).sum(
            axis=1
        )

    def _least_estimate(self, union_sizes: np.ndarray) -> np.ndarray:
        """Return the lowest Jaccard estimate that still requires exact verification.

        A sketch samples without replacement, so the variance has a finite population correction
        and the estimate is exact for small unions.
        """
        correction = np.maximum(union_sizes - self.sketch_size, 0) / np.maximum(
            union_sizes - 1, 1
        )
        variance = self.threshold * (1 - self.threshold) / self.sketch_size * correction
        return self.threshold - self.margin * np.sqrt(variance)

    def _are_similar(
        self, shingles: np.ndarray, candidates: list[np.ndarray]
    ) -> np.ndarray:
        """Test each candidate's exact Jaccard similarity against the threshold, in integer math."""
        sizes = np.array([len(candidate) for candidate in candidates])
        flattened = np.concatenate(candidates)
        is_shared = (
            shingles.take(shingles.searchsorted(flattened), mode="clip") == flattened
        )
        n_shared = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        bound = Fraction(self.threshold).limit_denominator(10**6)
        return (
            n_shared * bound.denominator
            >= (len(shingles) + sizes - n_shared) * bound.numerator
        )
