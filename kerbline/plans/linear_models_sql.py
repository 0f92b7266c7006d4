"""DuckDB reference queries for scoring and evaluating stored linear models."""

from kerbline.plans.shared_sql import PREDICTION_EXPR


def _cross_join_models_sql(source: str) -> str:
    models = "(SELECT list(linear_models) FROM linear_models)"
    return f"(SELECT *, unnest({models}, recursive := true) FROM {source})"


STORED_MODEL_SCORES = f"""
SELECT id, model_id, {PREDICTION_EXPR} AS predicted_duration FROM {_cross_join_models_sql("unlabelled_trips")}"""

STORED_MODEL_ERRORS = f"""
WITH scored AS (
    SELECT model_id, {PREDICTION_EXPR} AS p, trip_duration AS y
    FROM {_cross_join_models_sql("trips")} WHERE p + y IS NOT NULL)
SELECT model_id, count(p) AS n_rows, avg(pow(p - y, 2)) AS mse, sqrt(mse) AS rmse,
       ln(nullif(rmse, 0)) AS log_rmse,
       sqrt(avg(CASE WHEN y >= 0 THEN pow(ln(greatest(p, 0) + 1) - ln(y + 1), 2) END)) AS rmsle
FROM linear_models LEFT JOIN scored USING (model_id) GROUP BY model_id"""
