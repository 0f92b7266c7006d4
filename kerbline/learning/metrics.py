"""Error metrics for predicted durations, used for evaluation and model selection."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    log,
    log1p,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from kerbline.schema import LABEL

PREDICTION_COL = "prediction"


class Metric(NamedTuple):
    """A metric's output column name and the function that computes its value from a mean loss."""

    column: str
    of_loss: Callable[[np.ndarray], np.ndarray]


# Models are always ranked by lowest loss. For R-squared, that is the fraction of variance unexplained.
MSE, RMSLE, MAE, R2 = "mse", "rmsle", "mae", "r2"
METRICS = {
    MSE: Metric("rmse", np.sqrt),
    RMSLE: Metric("rmsle", np.sqrt),
    MAE: Metric("mae", np.asarray),
    R2: Metric("r2", lambda loss: 1 - loss),
}

# Partial loss sums emitted by a task, keyed by model index and metric index.
LOSS_SCHEMA = "model long, score long, total double, n_rows long"


def mean_loss(metric: str, predicted: Column, actual: Column) -> Column:
    """Return an aggregate expression for a metric's loss, over rows where both values are non-null."""
    if metric == MAE:
        return avg(F.abs(predicted - actual))
    if metric == R2:
        variance = var_pop(when(predicted.isNotNull(), actual))
        return try_divide(mean_loss(MSE, predicted, actual), variance)
    if metric == RMSLE:
        predicted = log1p(when(predicted < 0, 0.0).otherwise(predicted))
        actual = when(actual >= 0, log1p(actual))
    return avg(F.pow(predicted - actual, 2))


def build_loss_batch(
    model_id: int, metrics: Sequence[str], predicted: np.ndarray, actual: np.ndarray
) -> pa.RecordBatch:
    """Build a `LOSS_SCHEMA` batch. Supports metrics that are means over rows: all except `R2`."""

    def compute_row_losses(metric: str) -> np.ndarray:
        if metric == RMSLE:
            is_valid = actual >= 0
            return np.square(
                np.log1p(predicted[is_valid].clip(0)) - np.log1p(actual[is_valid])
            )
        return {MSE: np.square, MAE: np.abs}[metric](predicted - actual)

    totals, counts = zip(
        *((loss.sum(), len(loss)) for loss in map(compute_row_losses, metrics))
    )
    key_columns = {"model": [model_id] * len(metrics), "score": range(len(metrics))}
    return pa.record_batch({**key_columns, "total": totals, "n_rows": counts})


def collect_mean_losses(
    losses_df: DataFrame, n_models: int, n_metrics: int
) -> np.ndarray:
    """Collect mean losses by model and metric from `LOSS_SCHEMA` rows; NaN where there are none."""
    means = np.full((n_models, n_metrics), np.nan)
    means_df = losses_df.groupBy("model", "score").agg(
        expr("try_divide(sum(total), sum(n_rows))")
    )
    for model_id, metric_idx, mean in means_df.collect():
        means[model_id, metric_idx] = mean
    return means


def error_metric_columns(
    prediction: str = PREDICTION_COL, label: str = LABEL
) -> list[Column]:
    """Return error aggregates over the `n_rows` rows that have both a prediction and a label.

    `log_rmse` is the logarithm of the RMSE. `rmsle` is the RMSE of logarithms: it clips negative
    predictions to 0 and excludes negative labels.
    """
    predicted = col(prediction)
    actual = col(label)
    mse = mean_loss(MSE, predicted, actual)
    return [
        count(predicted - actual).alias("n_rows"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        log(sqrt(mse)).alias("log_rmse"),
        sqrt(mean_loss(RMSLE, predicted, actual)).alias("rmsle"),
    ]


def rmse(
    scored_df: DataFrame, prediction: str = PREDICTION_COL, label: str = LABEL
) -> float | None:
    return (
        scored_df.agg(*error_metric_columns(prediction, label))
        .select("rmse")
        .first()[0]
    )
