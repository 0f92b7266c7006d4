"""DuckDB SQL reference implementations of the drift queries."""

from kerbline.plans.features_sql import TRAIN_TEST_FEATURES
from kerbline.plans.shared_sql import (
    COORDINATES,
    DISTANCE_EXPR,
    ELAPSED_SECONDS_EXPR,
    POOLED_CTE,
    WEEKDAY_EXPR,
)


def _drift(features_query: str) -> str:
    return f"""
        WITH moments AS (
            SELECT split, feature, round_even(avg(x), 4) AS mean,
                   round_even(stddev_pop(x), 4) AS std,
                   round_even(1000 * (count(*) - count(x)) / count(*), 0) / 1000 AS nan
            FROM (SELECT split, COLUMNS(* EXCLUDE (split))::DOUBLE FROM ({features_query}))
            UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (split))))
            GROUP BY ALL)
        SELECT feature, a.mean AS train_mean, b.mean AS test_mean, a.std AS train_std,
               b.std AS test_std, a.nan AS train_nan, b.nan AS test_nan,
               2 * abs(a.mean - b.mean) / nullif(a.std + b.std, 0) AS train_test_mean_diff,
               abs(a.nan - b.nan) AS train_test_nan_diff
        FROM (FROM moments WHERE split = 'train') a
        FULL JOIN (FROM moments WHERE split = 'test') b USING (feature)"""


def _top_five_sql(report_query: str) -> str:
    window_spec = "PARTITION BY metric ORDER BY score DESC NULLS FIRST, feature"
    return f"""
        SELECT metric, row_number() OVER ({window_spec})::INTEGER AS rank_no, feature, score
        FROM (SELECT feature, unnest(['mean_diff', 'nan_diff']) AS metric,
                     unnest([train_test_mean_diff, round(train_test_nan_diff, 3)]) AS score
              FROM ({report_query}))
        QUALIFY rank_no <= 5"""


PER_TRIP_DRIFT = _drift(f"""
    WITH {POOLED_CTE}
    SELECT split, passenger_count, {COORDINATES},
           (store_and_fwd_flag IS NOT DISTINCT FROM 'Y')::INTEGER AS store_and_fwd_flag,
           {WEEKDAY_EXPR} AS pickup_weekday, hour(pickup_datetime) AS pickup_hour,
           minute(pickup_datetime) AS pickup_minute, {ELAPSED_SECONDS_EXPR} AS pickup_dt,
           {DISTANCE_EXPR} AS distance_haversine
    FROM pooled""")

TOP_DRIFT = _top_five_sql(PER_TRIP_DRIFT)

MODEL_FEATURE_DRIFT = _drift(
    f"SELECT * EXCLUDE (id, vendor_id) FROM ({TRAIN_TEST_FEATURES})"
)

TOP_MODEL_FEATURE_DRIFT = _top_five_sql(MODEL_FEATURE_DRIFT)
