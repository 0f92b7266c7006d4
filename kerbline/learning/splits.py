"""Train/validation splits over the folds of a table, and per-fold label statistics."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, var_pop

FOLD_COL = "fold"


class Split(NamedTuple):
    """A model's training folds and its optional held-out fold.

    A feature that is itself fitted on the training folds differs between splits. `own_columns` maps
    each such feature to the column that holds this split's version of it, so that all splits share
    one table and one copy of the other features.
    """

    train: frozenset[int]
    held_out: int | None = None
    own_columns: tuple[tuple[str, str], ...] = ()

    def columns(self, features: Sequence[str]) -> list[str]:
        """Resolve feature names to the columns that this split reads."""
        overrides = dict(self.own_columns)
        return [overrides.get(name, name) for name in features]

    def view(self, df: DataFrame) -> DataFrame:
        """Return the DataFrame with the split-specific columns aliased to their feature names."""
        return df.withColumns({name: col(column) for name, column in self.own_columns})


FULL_DATA_SPLIT = Split(frozenset({0}))


class LabelStats(NamedTuple):
    """Summary statistics for the labels of one or more folds."""

    n_rows: int
    mean: float
    variance: float
    low: float
    high: float


def with_single_fold(df: DataFrame) -> DataFrame:
    return df.withColumn(FOLD_COL, lit(0))


def compute_label_stats(df: DataFrame, label: str) -> dict[int, LabelStats]:
    value = col(label).cast("double")
    agg_exprs = (agg_fn(value) for agg_fn in (count, avg, var_pop, F.min, F.max))
    return {
        row[0]: LabelStats(*row[1:])
        for row in df.groupBy(FOLD_COL).agg(*agg_exprs).collect()
    }


def pool_label_stats(stats: dict[int, LabelStats], folds: Iterable[int]) -> LabelStats:
    fold_stats = [stats[fold] for fold in sorted(folds) if fold in stats]
    if not fold_stats:
        raise ValueError("There are no rows to train on.")
    n_rows = sum(s.n_rows for s in fold_stats)
    mean = sum(s.n_rows * s.mean for s in fold_stats) / n_rows
    variance = (
        sum(s.n_rows * (s.variance + (s.mean - mean) ** 2) for s in fold_stats) / n_rows
    )
    return LabelStats(
        n_rows,
        mean,
        variance,
        min(s.low for s in fold_stats),
        max(s.high for s in fold_stats),
    )
