"""Jobs for least squares, support vector regression (SVR) and scoring with stored linear models."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, when

from kerbline.learning.formulas import PREDICTED_DURATION, all_formulas, apply_formulas
from kerbline.learning.linear import LeastSquares
from kerbline.learning.metrics import PREDICTION_COL, error_metric_columns
from kerbline.learning.selection import (
    Folds,
    cross_validate,
    grid,
    numbered_searches,
    search,
)
from kerbline.learning.svr import LinearSvr
from kerbline.operators.frames import create_small_dataframe, select_trip_measures
from kerbline.plans.training_data import (
    IN_TRAINING,
    build_cleaned_folds,
    load_complete_trips,
    load_flagged_trips,
    materialize_cleaned_trips,
)
from kerbline.schema import BASIC_FEATURES, LABEL, PRE_TRIP_FEATURES
from kerbline.session import map_concurrently
from kerbline.sources.folders import new_scratch_path
from kerbline.sources.tables import load_table
from kerbline.stages.base import save_and_reload, save_model
from kerbline.stages.preparation import Standardizer

# A coarse grid for epsilon, followed by a finer grid at its low end.
EPSILON_GRIDS = (grid(epsilon=[0.1, 1.0, 10.0]), grid(epsilon=[0.0, 0.01, 0.1]))


def linear_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 10-fold cross-validation of least squares on the 'complete' and 'cleaned' datasets.

    The gap between the two shows the error due to outliers. Folds are contiguous in id order.
    """

    def cross_validate_dataset(dataset: str) -> DataFrame:
        if dataset == "cleaned":
            folds = build_cleaned_folds(load_flagged_trips(spark, data_dir), 10)
        else:
            folds = Folds.contiguous(load_complete_trips(spark, data_dir), 10)
        report = cross_validate(LeastSquares(features=BASIC_FEATURES), folds)
        return report.select(lit(dataset).alias("dataset"), "*").drop("baseline_rmse")

    complete_report, cleaned_report = map_concurrently(
        spark, cross_validate_dataset, ["complete", "cleaned"]
    )
    return complete_report.unionByName(cleaned_report)


def linear_model_evaluation(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit least squares on cleaned trips and evaluate the saved model with and without outliers."""
    flagged_trips = load_flagged_trips(spark, data_dir)
    model = LeastSquares(features=BASIC_FEATURES).fit(flagged_trips.filter(IN_TRAINING))
    reloaded = save_and_reload(
        spark, model, model_path or new_scratch_path(spark, "model")
    )
    return _compute_errors_by_dataset(reloaded.transform(flagged_trips)).drop("rmsle")


def linear_fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict durations of unlabelled trips using least squares on the features known at pickup.

    The model is fitted on cleaned trips. A trip with a missing feature gets no prediction.
    """
    cleaned = load_flagged_trips(spark, data_dir).filter(IN_TRAINING)
    model = LeastSquares(features=PRE_TRIP_FEATURES).fit(cleaned)
    scored = model.transform(
        select_trip_measures(load_table(spark, data_dir, "unlabelled_trips"))
    )
    return scored.select("id", col(PREDICTION_COL).alias(PREDICTED_DURATION))


def linear_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least squares on all complete trips and return each trip's label and prediction."""
    trips = load_complete_trips(spark, data_dir)
    scored = LeastSquares(features=BASIC_FEATURES).fit(trips).transform(trips)
    return scored.select("id", LABEL, PREDICTION_COL)


def svr_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit SVR on the standardised cleaned trips and return its coefficients.

    The loss is linear rather than quadratic in the error, so the fit is less sensitive to bad
    labels. Every row includes the value of the minimised objective.
    """
    cleaned = materialize_cleaned_trips(load_flagged_trips(spark, data_dir))
    scaled = Standardizer().fit(cleaned).transform(cleaned)
    estimator = LinearSvr(features=BASIC_FEATURES)
    model = estimator.fit(scaled)
    fit_stats = (
        model.transform(scaled).agg(count("*"), estimator.objective(model)).first()
    )
    coefficients = {**model.settings.weights, "intercept": model.settings.intercept}
    return create_small_dataframe(
        spark,
        [(term, weight, *fit_stats) for term, weight in coefficients.items()],
        "term string, weight double, n_rows bigint, objective double",
    )


def svr_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 10-fold cross-validation of SVR on the standardised cleaned trips."""
    cleaned = materialize_cleaned_trips(load_flagged_trips(spark, data_dir))
    folds = Folds.contiguous(Standardizer().fit(cleaned).transform(cleaned), 10)
    return cross_validate(LinearSvr(features=BASIC_FEATURES), folds).drop(
        "baseline_rmse"
    )


def svr_epsilon_search(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Run two 5-fold grid searches for epsilon and save the second's best model with its scaler."""
    flagged_trips = load_flagged_trips(spark, data_dir)
    cleaned = materialize_cleaned_trips(flagged_trips)
    scaler = Standardizer().fit(cleaned)
    folds = Folds.contiguous(scaler.transform(cleaned), 5)
    coarse_search, fine_search = search(
        LinearSvr(features=BASIC_FEATURES), folds, *EPSILON_GRIDS
    )
    model = PipelineModel([scaler, fine_search.refit()])
    save_model(spark, model, model_path or new_scratch_path(spark, "model"))
    rmse_by_dataset = dict(
        _compute_errors_by_dataset(model.transform(flagged_trips))
        .select("dataset", "rmse")
        .collect()
    )
    metrics = {
        f"{dataset}_rmse": rmse_by_dataset[dataset]
        for dataset in ("cleaned", "complete")
    }
    reports = coarse_search.report(**dict.fromkeys(metrics)), fine_search.report(
        **metrics
    )
    return numbered_searches(reports).drop("baseline_rmse")


def score_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every unlabelled trip with every stored model. Predictions are unclipped seconds."""
    formulas = all_formulas(load_table(spark, data_dir, "linear_models"))
    return apply_formulas(load_table(spark, data_dir, "unlabelled_trips"), formulas)


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each stored model on the labelled trips, outliers included, for model selection."""
    models = load_table(spark, data_dir, "linear_models")
    scored = apply_formulas(load_table(spark, data_dir, "trips"), all_formulas(models))
    with_all_models = scored.unionByName(
        models.select("model_id"), allowMissingColumns=True
    )
    return with_all_models.groupBy("model_id").agg(
        *error_metric_columns(PREDICTED_DURATION)
    )


def _compute_errors_by_dataset(scored: DataFrame) -> DataFrame:
    """Compute error metrics for all complete trips and for the cleaned subset in a single scan."""
    datasets = when(col(IN_TRAINING), lit(["cleaned", "complete"]))
    datasets = explode(datasets.otherwise(lit(["complete"])))
    return (
        scored.withColumn("dataset", datasets)
        .groupBy("dataset")
        .agg(*error_metric_columns())
    )
