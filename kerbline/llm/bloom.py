"""A blocked Bloom filter (Putze et al., 2007) as a table, built and probed by built-in expressions.

Each key hashes to one row of the table (its block) and sets one bit in each word of that row.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from kerbline.operators.joins import estimate_fixed_width_bytes

FILTER_BYTES = 256 * 2**20
WORDS_PER_BLOCK = 8
# The false positive rate is about 1% at the target load and about 50% at the maximum load.
KEYS_PER_BLOCK = 50
MAX_KEYS_PER_BLOCK = 160


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `lookup_df` and rows whose key is definitely not.

    `lookup_df` should be materialized. The filter is broadcast and capped at `FILTER_BYTES`. If there
    are too many keys for it to be selective, all rows are returned as possible matches.
    """
    n_keys = lookup_df.count()
    max_blocks = FILTER_BYTES // estimate_fixed_width_bytes(1, 1 + WORDS_PER_BLOCK)
    if n_keys > max_blocks * MAX_KEYS_PER_BLOCK:
        return df, df.filter(lit(False))
    n_blocks = max(1, min(max_blocks, math.ceil(n_keys / KEYS_PER_BLOCK)))

    block, bits = _bit_positions(lookup_df[key], n_blocks)
    masks = [call_function("shiftleft", lit(1).cast("long"), bit) for bit in bits]
    bloom_df = lookup_df.groupBy(block.alias("block")).agg(
        *(bit_or(mask).alias(f"word_{i}") for i, mask in enumerate(masks))
    )

    block, bits = _bit_positions(df[key], n_blocks)
    bit_checks = (getbit(bloom_df[f"word_{i}"], bit) == 1 for i, bit in enumerate(bits))
    might_contain = reduce(operator.and_, bit_checks, block == bloom_df["block"])
    bloom_df = broadcast(bloom_df)
    return df.join(bloom_df, might_contain, "semi"), df.join(
        bloom_df, might_contain, "anti"
    )


def _bit_positions(key: Column, n_blocks: int) -> tuple[Column, list[Column]]:
    """Return a key's block index and its bit position in each word."""
    bit_hash = xxhash64(key, lit(1))
    bits = [
        shiftright(bit_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(WORDS_PER_BLOCK)
    ]
    return pmod(xxhash64(key), lit(n_blocks)), bits
