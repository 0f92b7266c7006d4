"""Minimum-covariance-determinant estimates for any number of cohorts, in built-in expressions.

Concentration steps (Rousseeuw and Van Driessen, 1999) refit each cohort to the share of its points
that lie nearest to the last fit, until the determinant stops falling. A step is one pass over all
points: they are summed up in thin rings of equal distance, and the rings are taken from the inside
out, so no task ever holds a cohort's points.
"""

import math
from collections.abc import Mapping
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log1p,
    median,
    struct,
    transform,
    when,
)

from kerbline.llm.tables import TempWorkspace, broadcast_or_salted_join

# A fit has converged when a step lowers the logarithm of its determinant by less than this.
TOLERANCE = 0.01
# Rings per unit of ln(1 + squared distance).
RING_DENSITY = 64
# The share of a squared floor that is added to any variance, against exactly collinear features.
RIDGE = 0.1


class RobustCovarianceEstimator:
    """Fits a `centre` and a `precision` matrix to the tightest `support` share of each cohort.

    `floors` maps each feature column to the least deviation that a fit may give it. That keeps the
    matrix regular where most points agree exactly, as copies of one document do. A feature that
    varies by more keeps its fitted variance and correlations, but for the small `RIDGE`.
    """

    def __init__(self, floors: Mapping[str, float], support: float = 0.75):
        if not 0.5 <= support < 1 or min(floors.values()) <= 0:
            raise ValueError(
                "The support must lie in [0.5, 1) and the floors must be positive."
            )
        self.floors, self.support = dict(floors), support
        self._names = list(floors)
        self._pairs = list(combinations_with_replacement(range(len(floors)), 2))
        self._terms = {f"sum_{i}": col(name) for i, name in enumerate(floors)} | {
            f"sum_{i}_{j}": col(self._names[i]) * col(self._names[j])
            for i, j in self._pairs
        }

    def fit(self, points: DataFrame, min_rows: int, work: TempWorkspace) -> DataFrame:
        """One row per `cohort` of at least `min_rows` points: the best fit from two starts.

        The features should lie on a grid, since a median keeps a count per distinct value.
        """
        unsettled = work.store(self._starts(points, min_rows), "starts")
        steps = []
        while not steps or not unsettled.isEmpty():
            steps.append(work.store(self._concentrate(points, unsettled), "fits"))
            unsettled = steps[-1].filter(col("gain") > TOLERANCE).drop("gain")
        fit = struct("log_det", "centre", "precision", col("n_rows").alias("n_points"))
        best = F.min(fit).alias("best")
        return (
            reduce(DataFrame.union, steps)
            .groupBy("cohort")
            .agg(best)
            .select("cohort", "best.*")
        )

    def squared_distance(self) -> Column:
        """The squared Mahalanobis distance of a row's features from the fit joined to it."""
        size = len(self._names)
        offsets = [f"({name} - get(centre, {i}))" for i, name in enumerate(self._names)]

        def row(i: int) -> str:
            cells = [
                f"get(precision, {i * size + j}) * {offsets[j]}" for j in range(i, size)
            ]
            return f"{offsets[i]} * (0.5D * {' + '.join(cells)})"

        return 2 * F.abs(expr(" + ".join(map(row, range(size)))))

    def _starts(self, points: DataFrame, min_rows: int) -> DataFrame:
        """Per cohort, the ordinary mean and covariance, and a ball around the medians."""
        means = [avg(term).alias(name) for name, term in self._terms.items()]
        medians = array(*map(median, self._names)).alias("medians")
        cohorts = points.groupBy("cohort").agg(
            count("*").alias("n_rows"), medians, *means
        )
        fitted = self._from_moments(cohorts.filter(col("n_rows") >= min_rows), 1.0)
        ball = [
            (a == b) / self.floors[a] ** 2 for a in self._names for b in self._names
        ]
        is_ball = col("start") == 1
        return fitted.withColumn("start", explode(lit([0, 1]))).select(
            "cohort",
            "n_rows",
            "start",
            when(is_ball, col("medians")).otherwise(col("centre")).alias("centre"),
            when(is_ball, lit(ball)).otherwise(col("precision")).alias("precision"),
            lit(math.inf).alias("log_det"),
        )

    def _concentrate(self, points: DataFrame, fits: DataFrame) -> DataFrame:
        """One step. The outermost ring that is needed counts in part, which also settles ties."""
        keys = ["cohort", "n_rows", "start", "previous"]
        fits = fits.withColumnRenamed("log_det", "previous")
        ring = floor(log1p(self.squared_distance()) * RING_DENSITY)
        rings = (
            broadcast_or_salted_join(points, fits, "cohort", col("row_key"))
            .groupBy(*keys, ring.alias("ring"))
            .agg(
                count("*").alias("n"),
                *(F.sum(t).alias(n) for n, t in self._terms.items()),
            )
        )
        n_supporting = ceil(col("n_rows") * self.support)
        further_in = F.sum("n").over(Window.partitionBy(*keys).orderBy("ring")) - col(
            "n"
        )
        share = F.least((n_supporting - further_in) / col("n"), lit(1.0))
        means = [
            (expr(f"sum({n} * share)") / n_supporting).alias(n) for n in self._terms
        ]
        moments = (
            rings.withColumn("share", share)
            .filter("share > 0")
            .groupBy(*keys)
            .agg(*means)
        )
        fitted = self._from_moments(
            moments, consistency_factor(len(self._names), self.support)
        )
        gain = (col("previous") - col("log_det")).alias("gain")
        return fitted.select(
            "cohort", "n_rows", "start", "centre", "precision", "log_det", gain
        )

    def _from_moments(self, moments: DataFrame, factor: float) -> DataFrame:
        """Add `centre`, `precision` and `log_det`. Sweeping every pivot inverts and negates."""
        size = len(self._names)
        floors = list(self.floors.values())

        def cell(i: int, j: int) -> str:
            fitted = f"{factor}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j})"
            least = floors[i] ** 2
            return (
                f"greatest({fitted} + {RIDGE * least}D, {least}D)" if i == j else fitted
            )

        covariance = ", ".join(cell(i, j) for i in range(size) for j in range(size))
        row = f"int(at DIV {size})"
        column = f"at % {size}"
        pivot = f"done.cells[k * {size + 1}]"
        swept = f"""aggregate(
            sequence(0, {size - 1}),
            named_struct('cells', array({covariance}), 'log_det', 0D),
            (done, k) -> named_struct(
                'cells', transform(done.cells, (cell, at) -> CASE
                    WHEN {row} = k AND {column} = k THEN -1 / cell
                    WHEN {row} = k OR {column} = k THEN cell / {pivot}
                    ELSE cell - done.cells[{row} * {size} + k]
                        * done.cells[k * {size} + {column}] / {pivot}
                END),
                'log_det', done.log_det + ln({pivot})))"""
        return moments.withColumn("swept", expr(swept)).withColumns(
            {
                "centre": array(*(f"sum_{i}" for i in range(size))),
                "precision": transform("swept.cells", lambda cell: -cell),
                "log_det": col("swept.log_det"),
            }
        )


def consistency_factor(n_features: int, support: float) -> float:
    """By how much the covariance of a normal distribution exceeds that of its innermost share."""
    low, high = 0.0, 20.0 * (n_features + 4)
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, n_features) < support
            else (low, middle)
        )
    return support / _chi_square_cdf(high, n_features + 2)


def _chi_square_cdf(value: float, freedom: int) -> float:
    """The chi-square distribution function, by the series of the incomplete gamma function."""
    powers = (freedom / 2 + n for n in range(int(value) + 100))
    return sum(
        math.exp(p * math.log(value / 2) - value / 2 - math.lgamma(p + 1))
        for p in powers
    )
