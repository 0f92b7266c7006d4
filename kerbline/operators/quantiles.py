"""Scalable column quantiles, either exact or with a bounded rank error.

Spark's `percentile` collects every distinct value in one task, and `percentile_approx` merges every
task's sketch in one. Instead, each pass builds a histogram of a few thousand equal-width buckets
over a value range, and the next pass refines the bucket that contains the target rank. Only bucket
aggregates leave the executors. An exact quantile typically takes one or two passes, and an
approximate quantile takes one.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from kerbline.functions.values import array_literal_sql
from kerbline.operators.frames import unpivot_values

BUCKETS = 8192
ESTIMATE_SAMPLE_ROWS = 20_000
ESTIMATE_MARGIN = 0.08
# Maximum rank error of an approximate quantile, as a fraction of the column's non-null count.
RANK_TOLERANCE = 0.0005

ValueRange = tuple[float, float]


class ColumnSummary(NamedTuple):
    """Statistics for one column. `std` is the sample standard deviation; None means undefined."""

    n_rows: int
    n_values: int
    mean: float | None
    std: float | None
    minimum: float | None
    maximum: float | None
    quantiles: tuple[float | None, ...]


class _Search(NamedTuple):
    """The state of a search for the value of `column` at `rank`.

    The value lies in `span`, at index `place` among the sorted values in that range. `slack` is the
    allowed rank error.
    """

    column: str
    rank: int
    slack: int
    place: int
    span: ValueRange = (-math.inf, math.inf)

    def narrowed(self, buckets: pd.DataFrame) -> "_Search":
        """Narrow the search to one bucket, or to that bucket's min or max if within `slack`."""
        cumulative_counts = buckets.n.to_numpy().cumsum()
        index = int(np.searchsorted(cumulative_counts, self.place, side="right"))
        low = float(buckets.low.iloc[index])
        high = float(buckets.high.iloc[index])
        n_above = int(cumulative_counts[index]) - 1 - self.place
        n_below = int(buckets.n.iloc[index]) - 1 - n_above
        if min(n_below, n_above) <= self.slack:
            low = high = low if n_below <= n_above else high
        return self._replace(place=n_below, span=(low, high))


def estimate_quantile_ranges(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, ValueRange]:
    """Estimate the value range containing each column's quantiles from a sample.

    A poor estimate costs an extra pass but does not affect accuracy.
    """
    low = max(0.0, min(probabilities) - ESTIMATE_MARGIN)
    high = min(1.0, max(probabilities) + ESTIMATE_MARGIN)
    sample = df.sample(
        fraction=min(1.0, ESTIMATE_SAMPLE_ROWS / max(df.count(), 1)), seed=0
    )
    span_expr = percentile_approx("value", [low, high], 500)
    span_by_index = dict(
        unpivot_values(sample, columns).groupBy("position").agg(span_expr).collect()
    )
    return {
        name: tuple(span_by_index.get(index) or (0.0, 0.0))
        for index, name in enumerate(columns)
    }


def summarise_columns(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    exact: bool = True,
    spans: Mapping[str, ValueRange] | None = None,
) -> dict[str, ColumnSummary]:
    """Compute counts, moments, min, max and linearly interpolated quantiles of non-null values.

    If `exact` is false, the quantiles are approximate but all other statistics remain exact.
    """
    spans = spans or estimate_quantile_ranges(df, columns, probabilities)
    histograms = _tally(df, [(name, spans[name]) for name in columns], whole=True)
    n_rows = {
        name: int(histogram.n.sum()) for name, histogram in zip(columns, histograms)
    }
    buckets = {
        name: histogram.dropna(subset="low")
        for name, histogram in zip(columns, histograms)
    }
    positions = {
        name: [p * (int(histogram.n.sum()) - 1) for p in probabilities]
        for name, histogram in buckets.items()
        if len(histogram)
    }
    tolerance = 0.0 if exact else RANK_TOLERANCE
    searches = [
        _Search(name, rank, int(tolerance * buckets[name].n.sum()), rank).narrowed(
            buckets[name]
        )
        for name, target_positions in positions.items()
        for rank in sorted(
            {*map(math.floor, target_positions), *map(math.ceil, target_positions)}
        )
    ]
    values = _resolve_rank_values(df, searches)

    def interpolate_quantile(name: str, position: float) -> float:
        lower = values[name, math.floor(position)]
        upper = values[name, math.ceil(position)]
        fraction = position % 1
        return lower if lower == upper else lower * (1 - fraction) + upper * fraction

    return {
        name: (
            ColumnSummary(
                n_rows[name],
                *_merge_moments(buckets[name]),
                tuple(
                    interpolate_quantile(name, position) for position in positions[name]
                ),
            )
            if name in positions
            else ColumnSummary(
                n_rows[name], 0, None, None, None, None, (None,) * len(probabilities)
            )
        )
        for name in columns
    }


def _tally(
    df: DataFrame, windows: Sequence[tuple[str, ValueRange]], whole: bool
) -> list[pd.DataFrame]:
    """Build a histogram of non-empty buckets, in ascending order, per (column, range) window.

    If `whole` is true, also include buckets for nulls and out-of-range values, and compute each
    bucket's mean and variance.
    """
    names, spans = zip(*windows)
    low, high = (
        f"{array_literal_sql(bounds, 'double')}[position]" for bounds in zip(*spans)
    )
    bucket_sql = f"""CASE
        WHEN value < {low} THEN -2
        WHEN value > {high} THEN {BUCKETS + 2}
        WHEN value = {low} THEN -1
        WHEN value = {high} THEN {BUCKETS + 1}
        ELSE floor(try_divide(value - {low}, {high} - {low}) * {BUCKETS}) END AS bucket"""
    values = unpivot_values(df, names)
    agg_exprs = ["count(*) AS n", "min(value) AS low", "max(value) AS high"]
    if whole:
        agg_exprs += ["avg(value) AS centre", "var_pop(value) AS spread"]
    else:
        values = values.where(f"value BETWEEN {low} AND {high}")
    bucket_stats = values.groupBy("position", expr(bucket_sql)).agg(
        *map(expr, agg_exprs)
    )
    bucket_stats = bucket_stats.toArrow().to_pandas().sort_values("bucket")
    return [
        bucket_stats[bucket_stats.position == index] for index in range(len(windows))
    ]


def _resolve_rank_values(
    df: DataFrame, searches: list[_Search]
) -> dict[tuple[str, int], float]:
    values = {}
    while True:
        values.update(
            {(s.column, s.rank): s.span[0] for s in searches if s.span[0] == s.span[1]}
        )
        searches = [s for s in searches if s.span[0] != s.span[1]]
        if not searches:
            return values
        windows = sorted({(s.column, s.span) for s in searches})
        histograms = dict(zip(windows, _tally(df, windows, whole=False)))
        searches = [s.narrowed(histograms[s.column, s.span]) for s in searches]


def _merge_moments(
    buckets: pd.DataFrame,
) -> tuple[int, float, float | None, float, float]:
    """Merge bucket statistics into the count, mean, sample standard deviation, min and max."""
    count = int(buckets.n.sum())
    low = float(buckets.low.min())
    high = float(buckets.high.max())
    if low == high:
        return count, low, 0.0 if count > 1 else None, low, high
    mean = float((buckets.n * buckets.centre).sum() / count)
    sum_sq = (buckets.n * (buckets.spread + (buckets.centre - mean) ** 2)).sum()
    return count, mean, math.sqrt(sum_sq / (count - 1)), low, high
