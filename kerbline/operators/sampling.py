"""Deterministic sampling of an exact number of rows.

Rows are ranked by a seeded hash of their key, and those with the lowest hashes are selected. The
result does not depend on row order or partitioning, and no rows are shuffled to compute it.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftright, struct, xxhash64

DEFAULT_SEED = 1987
VALIDATION_FRACTION = 0.2
BITS_PER_PASS = 12
MAX_SORTED_ROWS = 100_000


def ticket(keys: Sequence[str], seed: int) -> Column:
    """Return a seeded 64-bit hash that is uniformly distributed over distinct keys."""
    return xxhash64(lit(seed), *keys)


def bernoulli_sample_mask(keys: Sequence[str], probability: float, seed: int) -> Column:
    """Return a mask that selects each row independently with the given probability."""
    return ticket(keys, seed) <= min(int(probability * 2**64) - 2**63, 2**63 - 1)


def exact_sample_mask(
    df: DataFrame, keys: Sequence[str], sample_size_fn: Callable[[int], int], seed: int
) -> Column:
    """Return a mask that selects exactly `sample_size_fn(n)` of n rows. `keys` must be unique.

    Uses radix selection: counting hashes by their leading bits narrows down the cutoff until few
    enough candidate rows remain to sort.
    """
    key_hash = ticket(keys, seed)
    shift = 64 - BITS_PER_PASS
    counts = sorted(df.groupBy(shiftright(key_hash, shift)).count().collect())
    n_rows = sum(count for _, count in counts)
    rank = sample_size_fn(n_rows)
    if not 0 < rank < n_rows:
        return lit(rank > 0)
    while True:
        for prefix, count in counts:
            if rank <= count:
                break
            rank -= count
        candidates = df.filter(shiftright(key_hash, shift) == prefix)
        if count <= MAX_SORTED_ROWS or shift < BITS_PER_PASS:
            break
        shift -= BITS_PER_PASS
        counts = sorted(
            candidates.groupBy(shiftright(key_hash, shift)).count().collect()
        )
    ranked = candidates.select(key_hash.alias("_ticket"), *keys).orderBy(
        "_ticket", *keys
    )
    cutoff_row = ranked.offset(rank - 1).first()
    cutoff = struct(
        *(lit(cutoff_row[f.name]).cast(f.dataType).alias(f.name) for f in ranked.schema)
    )
    return struct(key_hash.alias("_ticket"), *keys) <= cutoff


def sample_rows(
    df: DataFrame, size: int, keys: Sequence[str] = ("id",), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample `size` rows uniformly without replacement, or return all rows if there are fewer."""
    return df.filter(exact_sample_mask(df, keys, lambda _: size, seed))


def held_out(
    df: DataFrame,
    fraction: float = VALIDATION_FRACTION,
    keys: Sequence[str] = ("id",),
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a holdout mask for a random `fraction` of the rows, rounding the row count up."""
    return exact_sample_mask(
        df, keys, lambda n_rows: math.ceil(Fraction(str(fraction)) * n_rows), seed
    )
