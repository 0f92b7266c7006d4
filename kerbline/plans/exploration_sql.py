"""DuckDB SQL reference implementations of the exploration queries."""

from kerbline.plans.shared_sql import (
    DISTANCE_EXPR,
    LOG_DURATION_EXPR,
    MEASURES,
    METERED_DURATION_EXPR,
    POOLED_CTE,
    RAW_MEASURES,
    SPEED_EXPR,
    WEEK_HOUR_EXPR,
    WEEKDAY_EXPR,
    unpivot_sql,
    describe_sql,
    format_each,
    measures_cte,
    pearson_sql,
)
from kerbline.schema import TRIP_SCHEMA, UNLABELLED_SCHEMA


def _histograms_sql(source: str, bins: int, name_alias: str) -> str:
    return f"""
        WITH known AS (FROM {source} WHERE x IS NOT NULL),
        spans AS (
            SELECT column_name, if(min(x) = max(x), 0.5, 0) AS margin,
                   min(x) - margin AS lo, max(x) + margin AS hi
            FROM known GROUP BY column_name),
        counts AS (
            SELECT column_name, least(floor((x - lo) * {bins} / (hi - lo)), {bins - 1}) AS bin_no,
                   count(*) AS n
            FROM known JOIN spans USING (column_name) GROUP BY ALL)
        SELECT column_name AS {name_alias}, bin_no::INTEGER AS bin_no,
               lo + bin_no * (hi - lo) / {bins} AS lower_edge,
               if(bin_no = {bins - 1}, hi, lo + (bin_no + 1) * (hi - lo) / {bins}) AS upper_edge,
               coalesce(n, 0) AS n_values
        FROM (SELECT *, unnest(range({bins})) AS bin_no FROM spans)
        LEFT JOIN counts USING (column_name, bin_no)"""


def _column_info_sql(position: int, name: str, data_type: str) -> str:
    is_shared = name in UNLABELLED_SCHEMA.names
    test_non_null = (
        f"(SELECT count({name}) FROM unlabelled_trips)" if is_shared else "NULL::BIGINT"
    )
    return f"""
        SELECT '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
               count(*) AS train_rows, count({name}) AS train_non_null,
               (SELECT count(*) FROM unlabelled_trips) AS test_rows,
               {test_non_null} AS test_non_null,
               {is_shared and name not in ("id", "pickup_datetime")} AS is_shared_feature
        FROM trips"""


EXPLORATION_SUMMARY = f"""
WITH {measures_cte()}
SELECT column_name, count(x) AS n_values, count(*) - count(x) AS n_nulls, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, median(x) AS median_value,
       max(x) AS max_value, {pearson_sql("x", "trip_duration")} AS label_r
FROM {unpivot_sql("measures", MEASURES, "trip_duration")} GROUP BY column_name"""

TRIP_SUMMARY = describe_sql("trips", RAW_MEASURES)

COLUMN_INFO = " UNION ALL ".join(
    _column_info_sql(position, field.name, field.dataType.simpleString())
    for position, field in enumerate(TRIP_SCHEMA, start=1)
)

COLUMN_HISTOGRAMS = _histograms_sql(
    unpivot_sql("trips", RAW_MEASURES), 10, "column_name"
)

DURATION_HISTOGRAMS = _histograms_sql(
    unpivot_sql(
        f"(SELECT id, trip_duration AS raw, {LOG_DURATION_EXPR} AS log FROM trips)",
        ["raw", "log"],
    ),
    100,
    "scale_name",
)

CORRELATION_MATRIX = f"""
WITH {measures_cte()}, stacked AS {unpivot_sql("measures", MEASURES)}
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n_rows,
       {pearson_sql("a.x", "b.x")} AS r
FROM stacked a JOIN stacked b USING (id) GROUP BY a.column_name, b.column_name"""

TRIP_EXTREMES = """
SELECT min(pickup_datetime) AS earliest_pickup, max(trip_duration) AS longest_seconds,
       floor(max(trip_duration) / 3600)::BIGINT AS longest_hours
FROM trips"""

DAILY_COUNTS = f"""
WITH {POOLED_CTE}
SELECT split, pickup_datetime::DATE AS pickup_date, count(*) AS n_trips
FROM pooled WHERE pickup_datetime IS NOT NULL GROUP BY ALL"""

SPEED_PROFILE = f"""
SELECT dimension, bucket::INTEGER AS bucket, count(*) AS n_trips, avg(speed) AS avg_speed_h
FROM (SELECT unnest(['pickup_hour', 'pickup_weekday', 'pickup_week_hour']) AS dimension,
             unnest([hour(pickup_datetime), {WEEKDAY_EXPR}, {WEEK_HOUR_EXPR}]) AS bucket, {SPEED_EXPR} AS speed
      FROM trips WHERE pickup_datetime IS NOT NULL)
GROUP BY ALL"""

DURATION_MISMATCHES = f"""
SELECT id, pickup_datetime, dropoff_datetime, trip_duration, {METERED_DURATION_EXPR} AS check_trip_duration,
       check_trip_duration - trip_duration AS difference
FROM trips WHERE abs(difference) > 1"""

DENSITY_GRID = f"WITH {POOLED_CTE} " + format_each(
    """SELECT split, '{0}' AS trip_end, floor(1000 * {0}_longitude)::INTEGER AS lon_cell,
              floor(1000 * {0}_latitude)::INTEGER AS lat_cell, count(*) AS n_points
       FROM pooled
       WHERE {0}_longitude BETWEEN -74.03 AND -73.75 AND {0}_latitude BETWEEN 40.63 AND 40.85
       GROUP BY split, lon_cell, lat_cell""",
    ("pickup", "dropoff"),
    " UNION ALL ",
)

DURATION_SCATTER_GRID = f"""
SELECT feature, x_bin, duration_minute, count(*) AS n_trips
FROM (SELECT unnest(['passenger_count', 'distance']) AS feature,
             unnest([passenger_count, floor({DISTANCE_EXPR})::BIGINT]) AS x_bin,
             floor(trip_duration / 60)::BIGINT AS duration_minute
      FROM trips WHERE trip_duration < 20000)
WHERE x_bin IS NOT NULL GROUP BY ALL"""

PLANAR_DISTANCES = """
SELECT id, pickup_longitude - dropoff_longitude AS delta_longitude,
       pickup_latitude - dropoff_latitude AS delta_latitude,
       sqrt(pow(delta_longitude, 2) + pow(delta_latitude, 2)) AS planar_distance
FROM trips"""

DISPLACEMENT_NORM = f"""
SELECT count(planar_distance) AS n_trips,
       sqrt(coalesce(sum(pow(planar_distance, 2)), 0)) AS displacement_norm
FROM ({PLANAR_DISTANCES})"""
