"""Pearson correlation across many columns, using pairwise-complete observations.

The input is unpivoted to one row per value, so a few built-in aggregates cover all columns and the
generated code stays small enough to compile.
"""

from collections.abc import Mapping, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, when

from kerbline.functions.values import number_sql
from kerbline.operators.frames import (
    ensure_parallelism,
    create_small_dataframe,
    unpivot_values,
)


class CorrelationMatrix(NamedTuple):
    """Pairwise row counts and correlations, as square matrices indexed by `columns`.

    `r` is NaN if either column is constant over the rows where both are non-null.
    """

    columns: list[str]
    n_rows: np.ndarray
    r: np.ndarray

    def against(self, label: str) -> dict[str, float | None]:
        """Return each column's correlation with `label`, or None where it is undefined."""
        correlations = self.r[self.columns.index(label)].tolist()
        return {
            name: None if np.isnan(r) else r
            for name, r in zip(self.columns, correlations)
        }

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ordered column pair, including the diagonal."""
        rows = [
            (a, b, int(n_rows), r)
            for a, counts in zip(self.columns, self.n_rows)
            for (b, r), n_rows in zip(self.against(a).items(), counts)
        ]
        return create_small_dataframe(
            spark, rows, "column_a string, column_b string, n_rows bigint, r double"
        )


def compute_correlation_matrix(
    df: DataFrame, columns: Sequence[str]
) -> CorrelationMatrix:
    """Compute the correlation of every pair of columns in a single scan.

    Pairing each column with the next `len(columns) // 2` columns, wrapping around at the end,
    covers every pair.
    """
    n_columns = len(columns)
    offsets = range(1, n_columns // 2 + 1)
    vectors = ensure_parallelism(
        df.selectExpr(f"array({', '.join(map(number_sql, columns))}) AS ring")
    )
    pair_exprs = (
        f"ring[(at + {offset}) % {n_columns}] AS other{offset}" for offset in offsets
    )
    unpivoted = vectors.selectExpr("*", "posexplode(ring) AS (at, own)").selectExpr(
        "at", "own", *pair_exprs
    )
    agg_exprs = ["count(own)", "IF(min(own) < max(own), 1D, NULL)"]
    for offset in offsets:
        agg_exprs += f"count(own, other{offset})", _correlation_sql(
            "own", f"other{offset}"
        )
    n_rows = np.zeros((n_columns, n_columns))
    r = np.full((n_columns, n_columns), np.nan)
    for i, *agg_values in (
        unpivoted.groupBy("at").agg(*map(F.expr, agg_exprs)).collect()
    ):
        for offset, pair_stats in enumerate(batched(agg_values, 2)):
            j = (i + offset) % n_columns
            n_rows[i, j], r[i, j] = n_rows[j, i], r[j, i] = pair_stats
    return CorrelationMatrix(list(columns), n_rows, r)


def compute_label_correlations(
    df: DataFrame, columns: Sequence[str], label: str, subsets: Mapping[str, Column]
) -> dict[str, dict[str, float | None]]:
    """Compute each column's correlation with `label` per named row subset, in a single scan."""
    subset_names = array(
        *(when(condition, name) for name, condition in subsets.items())
    )
    exploded = df.withColumns(
        {"_y": F.expr(number_sql(label)), "_subset": explode(subset_names)}
    )
    unpivoted = unpivot_values(
        exploded.filter("_subset IS NOT NULL"), columns, "_subset", "_y"
    )
    r = F.expr(_correlation_sql("value", "_y"))
    results = unpivoted.dropna().groupBy("_subset", "position").agg(r).collect()
    scores = {name: dict.fromkeys(columns) for name in subsets}
    for name, position, value in results:
        scores[name][columns[position]] = value
    return scores


def rank_scores(scores: dict[str, float | None]) -> list[tuple[str, float | None, int]]:
    """Return (name, score, 1-based rank) by descending score, None last, breaking ties by name."""
    sorted_names = sorted(
        scores, key=lambda name: (scores[name] is None, -(scores[name] or 0), name)
    )
    return [
        (name, scores[name], rank) for rank, name in enumerate(sorted_names, start=1)
    ]


def _correlation_sql(x: str, y: str) -> str:
    """Build a SQL expression for Pearson's r that is null if either input is constant.

    Constant inputs are detected with min and max because variance is subject to rounding error.
    """
    masked_exprs = f"IF({y} IS NULL, NULL, {x})", f"IF({x} IS NULL, NULL, {y})"
    both_vary = " AND ".join(f"min({expr}) < max({expr})" for expr in masked_exprs)
    r = f"try_divide(covar_pop({x}, {y}), stddev_pop({masked_exprs[0]}) * stddev_pop({masked_exprs[1]}))"
    return f"CASE WHEN {both_vary} THEN greatest(-1, least(1, {r})) END"
