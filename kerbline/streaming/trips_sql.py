"""DuckDB reference queries for the final output of the streaming jobs over trips."""

from kerbline.plans.shared_sql import (
    DISTANCE_EXPR,
    PREDICTION_EXPR,
    POOLED_CTE,
    SPEED_EXPR,
    WEEK_HOUR_EXPR,
    trailing_count_sql,
)

_MOMENTS_SQL = "count(*) AS n, avg(x) AS mean, stddev_pop(x) AS std, 1 - count(x) / count(*) AS nan"

TRAILING_COUNTS = f"""
SELECT id, pickup_datetime, {trailing_count_sql("id")} AS count_60min
FROM trips WHERE pickup_datetime IS NOT NULL"""

WEEKLY_SPEED_PROFILE = f"""
SELECT {WEEK_HOUR_EXPR} AS pickup_week_hour, count(*) AS n_trips, avg({SPEED_EXPR}) AS avg_speed_h
FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL"""

LATEST_MODEL_SCORES = f"""
SELECT id, model_id, {PREDICTION_EXPR} AS predicted_duration
FROM unlabelled_trips JOIN linear_models ON model_id = (SELECT max(model_id) FROM linear_models)"""

DAILY_DRIFT = f"""
WITH {POOLED_CTE},
stacked AS (
    SELECT split, pickup_datetime::DATE AS pickup_date,
           unnest(['passenger_count', 'pickup_hour', 'distance_haversine']) AS feature,
           unnest([passenger_count, hour(pickup_datetime), {DISTANCE_EXPR}]) AS x
    FROM pooled),
baseline AS (SELECT feature, {_MOMENTS_SQL} FROM stacked WHERE split = 'train' GROUP BY ALL),
daily AS (
    SELECT pickup_date, feature, {_MOMENTS_SQL}
    FROM stacked WHERE split = 'test' AND pickup_date IS NOT NULL GROUP BY ALL)
SELECT pickup_date, feature, d.n AS n_trips, d.mean AS test_mean, d.std AS test_std,
       d.nan AS test_nan, 2 * abs(d.mean - b.mean) / nullif(d.std + b.std, 0) AS mean_diff,
       abs(d.nan - b.nan) AS nan_diff
FROM daily d JOIN baseline b USING (feature)"""
