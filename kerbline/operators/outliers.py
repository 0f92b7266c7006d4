"""Remove rows that lie too many standard deviations from a column's median."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from kerbline.operators.frames import create_small_dataframe
from kerbline.operators.quantiles import estimate_quantile_ranges, summarise_columns

DEFAULT_N_STDDEVS = 2.0


class OutlierBounds(NamedTuple):
    """The bounds for one outlier removal step, fitted on `rows_in` input rows."""

    column: str
    rows_in: int
    median: float | None
    std: float | None
    deviations: float

    def condition(self) -> str:
        """Return the SQL predicate that selects rows within the bounds."""
        if self.std is None:
            return "false"
        return f"abs(`{self.column}` - {self.median}D) <= {self.deviations * self.std}D"


def fit_outlier_bounds(
    df: DataFrame,
    columns: Sequence[str],
    n_stddevs: float = DEFAULT_N_STDDEVS,
    exact: bool = True,
) -> list[OutlierBounds]:
    """Fit bounds for each column in turn, using only the rows within all earlier bounds.

    Each step rescans only the columns processed so far, with the earlier bounds as literals, so no
    rows are shuffled or cached. If `exact` is false, each step uses an approximate median to avoid
    extra scans.
    """
    spans = estimate_quantile_ranges(df, columns, [0.5])
    bounds = []
    for name in columns:
        summary = summarise_columns(df, [name], [0.5], exact, spans)[name]
        bounds.append(
            OutlierBounds(
                name, summary.n_rows, *summary.quantiles, summary.std, n_stddevs
            )
        )
        df = df.filter(bounds[-1].condition())
    return bounds


def within_bounds(bounds: Sequence[OutlierBounds]) -> Column:
    """Return whether a row is within all bounds, or null if missing values leave it undetermined."""
    return expr(" AND ".join(bound.condition() for bound in bounds) or "true")


def remove_outliers(
    df: DataFrame,
    columns: Sequence[str],
    n_stddevs: float = DEFAULT_N_STDDEVS,
    exact: bool = True,
) -> DataFrame:
    return df.filter(within_bounds(fit_outlier_bounds(df, columns, n_stddevs, exact)))


def build_outlier_report(
    bounds: Sequence[OutlierBounds], filtered_df: DataFrame
) -> DataFrame:
    """Report each step's median, standard deviation, and input and output row counts."""
    output_counts = [*(bound.rows_in for bound in bounds[1:]), filtered_df.count()]
    return create_small_dataframe(
        filtered_df.sparkSession,
        [
            (step_no, bound.column, bound.rows_in, bound.median, bound.std, rows_out)
            for step_no, (bound, rows_out) in enumerate(
                zip(bounds, output_counts), start=1
            )
        ],
        "step_no int, column_name string, rows_in bigint, median_value double, "
        "std_value double, rows_out bigint",
    )
