"""DuckDB SQL reference implementations of the cleaning queries."""

from itertools import combinations_with_replacement

from kerbline.plans.ingestion_sql import CHECKED_LINES_CTES
from kerbline.plans.shared_sql import (
    DISTANCE_EXPR,
    FEATURES,
    MEASURES,
    unpivot_sql,
    describe_sql,
    format_each,
    measures_cte,
    pearson_sql,
)


def _inliers_sql(source: str, column: str) -> str:
    return f"""SELECT * FROM {source}
        QUALIFY abs({column} - median({column}::DOUBLE) OVER ()) <= 2 * stddev_samp({column}) OVER ()"""


def _standardise_sql(columns, fit_table: str) -> str:
    is_constant = "min({0}) = max({0})"
    mean = f"(SELECT if({is_constant}, min({{0}}), avg({{0}})) FROM {fit_table})"
    stddev = f"(SELECT if({is_constant}, 1, stddev_pop({{0}})) FROM {fit_table})"
    return format_each(f"({{0}} - {mean}) / {stddev} AS {{0}}", columns)


def _correlation_ranking_sql(source: str, columns, name_alias: str) -> str:
    return f"""
        SELECT column_name AS {name_alias}, {pearson_sql("x", "trip_duration")} AS r,
               row_number() OVER (ORDER BY r DESC NULLS LAST, column_name)::INTEGER AS rank_no
        FROM {unpivot_sql(source, columns, "trip_duration")} GROUP BY column_name"""


_OUTLIER_STEP_CTES = ", ".join(
    f"kept_{step + 1} AS MATERIALIZED ({_inliers_sql(f'kept_{step}', name)})"
    for step, name in enumerate(MEASURES)
)
_OUTLIER_CASCADE_CTES = f"kept_0 AS (FROM measures), {_OUTLIER_STEP_CTES}, cleaned AS (FROM kept_{len(MEASURES)})"
_TRAINING_TABLE_SQL = f"""
    SELECT id, {_standardise_sql(FEATURES, "cleaned")}, trip_duration::DOUBLE AS trip_duration
    FROM cleaned"""
_POLYNOMIAL_TERMS = {
    f"{a}_x_{b}": f"{a} * {b}" for a, b in combinations_with_replacement(FEATURES, 2)
}

CLEANED_TRIPS = f"WITH {measures_cte()}, {_OUTLIER_CASCADE_CTES} {_TRAINING_TABLE_SQL}"

CLEANED_TRIP_FILES = f"WITH {CHECKED_LINES_CTES}, {measures_cte('accepted')}, {_OUTLIER_CASCADE_CTES} {_TRAINING_TABLE_SQL}"

SCALED_TRIPS = f"""
WITH {measures_cte()}
SELECT id, {_standardise_sql(FEATURES, "measures")}, trip_duration FROM measures"""

SCALED_SUMMARY = (
    f"WITH scaled AS MATERIALIZED ({SCALED_TRIPS}) {describe_sql('scaled', MEASURES)}"
)

DURATION_INLIERS = _inliers_sql("trips", "trip_duration")

CASCADE_STEPS = f"WITH {measures_cte()}, {_OUTLIER_CASCADE_CTES} " + " UNION ALL ".join(
    f"""SELECT {step + 1} AS step_no, '{name}' AS column_name, count(*) AS rows_in,
               median({name}::DOUBLE) AS median_value, stddev_samp({name}) AS std_value,
               (SELECT count(*) FROM kept_{step + 1}) AS rows_out
        FROM kept_{step}""" for step, name in enumerate(MEASURES)
)

PREPARED_UNLABELLED_TRIPS = f"""
WITH {measures_cte()}, {_OUTLIER_CASCADE_CTES}
SELECT id, {_standardise_sql([name for name in FEATURES if name != "dropoff_datetime"], "cleaned")},
       (store_and_fwd_flag IS NOT DISTINCT FROM 'Y')::INTEGER AS store_and_fwd_flag
FROM (SELECT * REPLACE (epoch(pickup_datetime) AS pickup_datetime), {DISTANCE_EXPR} AS distance
      FROM unlabelled_trips)"""

LABEL_CORRELATIONS = f"""
WITH {measures_cte()}, {_OUTLIER_CASCADE_CTES}
SELECT 'all' AS dataset, * FROM ({_correlation_ranking_sql("measures", MEASURES, "feature")})
UNION ALL SELECT 'cleaned', * FROM ({_correlation_ranking_sql("cleaned", MEASURES, "feature")})"""

POLYNOMIAL_FEATURES = f"""
SELECT * EXCLUDE (trip_duration),
       {", ".join(f"{product} AS {name}" for name, product in _POLYNOMIAL_TERMS.items())},
       trip_duration::BIGINT AS trip_duration
FROM ({CLEANED_TRIPS})"""

POLYNOMIAL_CORRELATIONS = f"""
WITH terms AS MATERIALIZED ({POLYNOMIAL_FEATURES})
{_correlation_ranking_sql("terms", [*FEATURES, *_POLYNOMIAL_TERMS], "term")}"""
