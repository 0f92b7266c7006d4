"""Global row numbers, running totals and order statistics.

An unpartitioned window would sort the whole table in one task. Instead, the table is range
partitioned on the sort key into roughly equal parts, each range is sorted independently, and the
totals of the preceding ranges are added as an offset. Boundaries use the full key, including
tie-breakers, so even a value shared by a third of all rows causes no skew. Unlike with
`repartitionByRange`, a row's range depends only on the row, so the job that computes the offsets
agrees with the job that applies them.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, struct, when

from kerbline.functions.values import any_of, constant_array

ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 2**16
SAMPLES_PER_RANGE = 20
MIN_SAMPLES = 2000

_RANGE_COLUMN = "_range"


class KeyRanges:
    """A range partitioner for a sort key of non-null numeric and string columns."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        keys_df = df.select(*keys)
        self._key_type = keys_df.schema.simpleString()
        self.n_rows = df.count()
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        target_ranges = min(MAX_RANGES, max(parallelism, self.n_rows // ROWS_PER_RANGE))
        self.n_ranges = 2 ** (target_ranges - 1).bit_length()
        fraction = max(MIN_SAMPLES, self.n_ranges * SAMPLES_PER_RANGE) / max(
            self.n_rows, 1
        )
        sample = sorted(
            map(tuple, keys_df.sample(fraction=min(1.0, fraction), seed=0).collect())
        )
        if not sample:
            self.n_ranges = 1
        self._starts = [
            sample[range_id * len(sample) // self.n_ranges]
            for range_id in range(1, self.n_ranges)
        ]

    def running_total(
        self, df: DataFrame, value: Column, output_column: str
    ) -> DataFrame:
        """Add the cumulative sum of the integer `value` in key order, including tied rows."""
        return self._accumulated(
            df, F.sum(value), self._offsets(df, value), output_column
        )

    def number(
        self, df: DataFrame, output_column: str, first: int | None = None
    ) -> DataFrame:
        """Add a 1-based row number. If `first` is set, sort and return only that many rows."""
        offsets = self._offsets(df, lit(1))
        if first is None:
            return self._accumulated(df, row_number(), offsets, output_column)
        pruned_df = df.filter(self._within(0, bisect_left(offsets, first, lo=1)))
        return self._accumulated(
            pruned_df, row_number(), offsets, output_column
        ).filter(col(output_column) <= first)

    def keys_at(self, df: DataFrame, positions: Sequence[int]) -> list[tuple]:
        """Return the keys at a few row numbers, sorting only the ranges that contain them."""
        df = df.select(*self.keys)
        offsets = self._offsets(df, lit(1))
        range_ends = {bisect_left(offsets, position) for position in positions}
        pruned_df = df.filter(
            any_of(self._within(end - 1, end) for end in sorted(range_ends))
        )
        numbered_df = self._accumulated(pruned_df, row_number(), offsets, "_row")
        rows = numbered_df.filter(col("_row").isin(list(positions))).collect()
        key_by_position = {row["_row"]: tuple(row[:-1]) for row in rows}
        return [key_by_position[position] for position in positions]

    def at_or_after(self, key: tuple) -> Column:
        """Return a predicate for sort key >= `key`, in a form that supports predicate pushdown."""
        condition = col(self.keys[-1]) >= key[-1]
        for name, value in reversed(list(zip(self.keys, key))[:-1]):
            condition = (col(name) > value) | ((col(name) == value) & condition)
        return condition

    def _within(self, start: int, end: int) -> Column:
        lower_bound = self.at_or_after(self._starts[start - 1]) if start else lit(True)
        return (
            lower_bound & ~self.at_or_after(self._starts[end - 1])
            if end < self.n_ranges
            else lower_bound
        )

    def _with_range(self, df: DataFrame) -> DataFrame:
        """Add each row's range ID by binary search over the boundaries, one projection per step."""
        key, range_id = struct(*self.keys), lit(0)
        stride = self.n_ranges
        while stride > 1:
            pivots = constant_array(
                [
                    dict(zip(self.keys, start))
                    for start in self._starts[stride // 2 - 1 :: stride]
                ],
                self._key_type,
            )
            is_upper = when(key >= pivots[range_id], 1).otherwise(0)
            df = df.withColumn(_RANGE_COLUMN, 2 * range_id + is_upper)
            range_id, stride = col(_RANGE_COLUMN), stride // 2
        return df.withColumn(_RANGE_COLUMN, range_id)

    def _offsets(self, df: DataFrame, value: Column) -> list[int]:
        """Return the cumulative total before each range, followed by the grand total."""
        totals = dict(
            self._with_range(df).groupBy(_RANGE_COLUMN).agg(F.sum(value)).collect()
        )
        return [
            0,
            *accumulate(totals.get(range_id, 0) for range_id in range(self.n_ranges)),
        ]

    def _accumulated(
        self, df: DataFrame, window_expr: Column, offsets: list[int], output_column: str
    ) -> DataFrame:
        """Evaluate `window_expr` within each range and add the range's offset.

        The range ID is used as the partition ID, so the result is in key order.
        """
        window = Window.partitionBy(_RANGE_COLUMN).orderBy(*self.keys)
        total = (
            window_expr.over(window)
            + constant_array(offsets, "bigint")[col(_RANGE_COLUMN)]
        )
        partitioned_df = self._with_range(df).repartitionById(
            self.n_ranges, _RANGE_COLUMN
        )
        return partitioned_df.withColumn(output_column, total).drop(_RANGE_COLUMN)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    output_column: str = "row_no",
    first: int | None = None,
) -> DataFrame:
    """Add a 1-based row number in key order, optionally limiting the result to `first` rows."""
    return KeyRanges(df, keys).number(df, output_column, first)
