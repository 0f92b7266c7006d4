"""DuckDB reference queries for the feature engineering jobs."""

from kerbline.plans.shared_sql import (
    COORDINATES,
    DISTANCE_EXPR,
    ELAPSED_SECONDS_EXPR,
    LOG_DURATION_EXPR,
    POOLED_CTE,
    SPEED_EXPR,
    WEEK_HOUR_EXPR,
    WEEKDAY_EXPR,
    format_each,
    group_means_sql,
    nearest_zone_sql,
    trailing_count_sql,
)

_MEAN_KEYS = (
    "pickup_hour",
    "pickup_date",
    "pickup_dt_bin",
    "pickup_week_hour",
    "pickup_cluster",
    "dropoff_cluster",
)
_KEY_SETS = {
    "cell": "center_lat_bin, center_long_bin",
    "hour_cell": "pickup_hour, center_lat_bin, center_long_bin",
    "hour_pickup_cluster": "pickup_hour, pickup_cluster",
    "hour_dropoff_cluster": "pickup_hour, dropoff_cluster",
    "pickup_dropoff_cluster": "pickup_cluster, dropoff_cluster",
}
_KEY_SET_SUFFIXES = {name: keys.replace(", ", "_") for name, keys in _KEY_SETS.items()}

_CALENDAR_COLUMNS = """pickup_weekday, pickup_hour_weekofyear, pickup_hour, pickup_minute, pickup_dt,
    pickup_week_hour"""
_PCA_COLUMNS = "pickup_pca0, pickup_pca1, dropoff_pca0, dropoff_pca1, pca_manhattan"
_GEOMETRY_COLUMNS = "distance_haversine, direction, center_latitude, center_longitude"
_BIN_COLUMNS = "pickup_lat_bin, pickup_long_bin, center_lat_bin, center_long_bin"
_STATISTIC_COLUMNS = f"""{format_each("avg_speed_h_gby_{0}, log_trip_duration_gby_{0}", _MEAN_KEYS)},
    {format_each("avg_speed_h_{0}, cnt_{0}", _KEY_SET_SUFFIXES.values())}"""
_INPUT_COLUMNS = f"""vendor_id, passenger_count, {COORDINATES},
    (store_and_fwd_flag IS NOT DISTINCT FROM 'Y')::INTEGER AS store_and_fwd_flag"""
_INFLOW_EXPR = "coalesce(rolling_mean, 0) AS dropoff_cluster_count"
_DERIVED_COLUMNS = f"""{_CALENDAR_COLUMNS}, {_PCA_COLUMNS}, {_GEOMETRY_COLUMNS}, pickup_cluster, dropoff_cluster,
    {_STATISTIC_COLUMNS}, {trailing_count_sql("id, split")} AS count_60min, {_INFLOW_EXPR}"""

_LABELLED_ONLY_CTE = "pooled AS (SELECT 'train' AS split, * FROM trips)"

_PCA_PROJECTION_TEMPLATE = """
    ({0}_latitude - a.lat) * cos(a.theta) + ({0}_longitude - a.lon) * sin(a.theta) AS {0}_pca0,
    a.flip * (({0}_longitude - a.lon) * cos(a.theta) - ({0}_latitude - a.lat) * sin(a.theta))
        AS {0}_pca1"""

ROTATED_CTES = f"""
points AS (
    SELECT unnest([pickup_latitude, dropoff_latitude]) AS lat,
           unnest([pickup_longitude, dropoff_longitude]) AS lon
    FROM pooled),
axes AS (
    SELECT avg(lat) AS lat, avg(lon) AS lon,
           atan2(2 * covar_pop(lat, lon), var_pop(lat) - var_pop(lon)) / 2 AS theta,
           if(sin(theta) > 0, -1, 1) AS flip
    FROM points WHERE points.lat + points.lon IS NOT NULL),
rotated AS (
    SELECT *, {format_each(_PCA_PROJECTION_TEMPLATE, ("pickup", "dropoff"))},
           abs(dropoff_pca0 - pickup_pca0) + abs(dropoff_pca1 - pickup_pca1) AS pca_manhattan
    FROM (SELECT *, (SELECT axes FROM axes) AS a FROM pooled))"""

_KEYED_CTES = f"""{ROTATED_CTES},
keyed AS MATERIALIZED (
    SELECT *, pickup_datetime::DATE AS pickup_date, {WEEKDAY_EXPR} AS pickup_weekday,
           week(pickup_datetime)::INTEGER AS pickup_hour_weekofyear,
           hour(pickup_datetime)::INTEGER AS pickup_hour,
           minute(pickup_datetime)::INTEGER AS pickup_minute, {WEEK_HOUR_EXPR} AS pickup_week_hour,
           {ELAPSED_SECONDS_EXPR} AS pickup_dt, floor({ELAPSED_SECONDS_EXPR} / 10800)::BIGINT AS pickup_dt_bin,
           make_timestamp(round_even(epoch(pickup_datetime) / 3600, 0)::BIGINT * 3600000000)
               AS pickup_datetime_group,
           {DISTANCE_EXPR} AS distance_haversine,
           degrees(atan2(
               sin(radians(dropoff_longitude - pickup_longitude)) * cos(radians(dropoff_latitude)),
               cos(radians(pickup_latitude)) * sin(radians(dropoff_latitude))
               - sin(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
               * cos(radians(dropoff_longitude - pickup_longitude)))) AS direction,
           (pickup_latitude + dropoff_latitude) / 2 AS center_latitude,
           (pickup_longitude + dropoff_longitude) / 2 AS center_longitude,
           round_even(pickup_latitude * 100, 0) / 100 AS pickup_lat_bin,
           round_even(pickup_longitude * 100, 0) / 100 AS pickup_long_bin,
           round_even(center_latitude * 100, 0) / 100 AS center_lat_bin,
           round_even(center_longitude * 100, 0) / 100 AS center_long_bin,
           {nearest_zone_sql("pickup")} AS pickup_cluster, {nearest_zone_sql("dropoff")} AS dropoff_cluster,
           {SPEED_EXPR} AS speed, {LOG_DURATION_EXPR} AS log_duration
    FROM rotated),
labelled AS (FROM keyed WHERE split = 'train')"""

_HOURLY_CTE = """
hourly AS (
    SELECT *, avg(n_trips) OVER (
               PARTITION BY dropoff_cluster ORDER BY hour_start
               RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND CURRENT ROW) AS rolling_mean,
           hour_start - INTERVAL 2 HOUR AS shifted_hour
    FROM (SELECT dropoff_cluster, date_trunc('hour', pickup_datetime) AS hour_start,
                 count(*) AS n_trips
          FROM keyed WHERE dropoff_cluster IS NOT NULL AND pickup_datetime IS NOT NULL
          GROUP BY ALL))"""

_JOIN_INFLOW = """
    LEFT JOIN (
        SELECT dropoff_cluster, shifted_hour AS pickup_datetime_group, rolling_mean FROM hourly)
    USING (dropoff_cluster, pickup_datetime_group)"""
_JOIN_MEANS = format_each(
    """LEFT JOIN (
        SELECT {0}, avg(speed) AS avg_speed_h_gby_{0},
               avg(log_duration) AS log_trip_duration_gby_{0}
        FROM labelled GROUP BY {0}) USING ({0})""",
    _MEAN_KEYS,
    " ",
)
_JOIN_MIN_SUPPORT_GROUPS = " ".join(
    f"""LEFT JOIN (
        SELECT {keys}, avg(speed) AS avg_speed_h_{suffix}, count(*) AS cnt_{suffix}
        FROM labelled GROUP BY {keys} HAVING count(*) > 100) USING ({keys})"""
    for keys, suffix in zip(_KEY_SETS.values(), _KEY_SET_SUFFIXES.values())
)
_JOINED_TABLES = f"keyed {_JOIN_MEANS} {_JOIN_MIN_SUPPORT_GROUPS} {_JOIN_INFLOW}"

TRIP_FEATURES = f"""
WITH {_LABELLED_ONLY_CTE}, {_KEYED_CTES}, {_HOURLY_CTE}
SELECT id, {_INPUT_COLUMNS}, trip_duration, {_DERIVED_COLUMNS} FROM {_JOINED_TABLES}"""

TRAIN_TEST_FEATURES = f"""
WITH {POOLED_CTE}, {_KEYED_CTES}, {_HOURLY_CTE}
SELECT split, id, {_INPUT_COLUMNS}, {_DERIVED_COLUMNS}, {_BIN_COLUMNS}, pickup_dt_bin FROM {_JOINED_TABLES}"""

CALENDAR_FEATURES = f"""
WITH {POOLED_CTE}, {_KEYED_CTES}
SELECT split, id, pickup_date, {_CALENDAR_COLUMNS}, pickup_dt_bin, pickup_datetime_group FROM keyed"""

TRIP_GEOMETRY = f"""
WITH {_LABELLED_ONLY_CTE}, {_KEYED_CTES} SELECT id, {_GEOMETRY_COLUMNS}, {_BIN_COLUMNS}, speed AS avg_speed_h FROM keyed"""

ROTATED_COORDINATES = (
    f"WITH {_LABELLED_ONLY_CTE}, {ROTATED_CTES} SELECT id, {_PCA_COLUMNS} FROM rotated"
)

ASSIGNED_ZONES = f"""
WITH {POOLED_CTE}, {_KEYED_CTES} SELECT split, id, pickup_cluster, dropoff_cluster FROM keyed"""

GROUP_MEANS = (
    f"WITH {_LABELLED_ONLY_CTE}, {_KEYED_CTES} {group_means_sql('keyed', _MEAN_KEYS)}"
)

SUPPORTED_GROUPS = f"""
WITH {_LABELLED_ONLY_CTE}, {_KEYED_CTES},
numbered AS (
    SELECT * REPLACE (round(center_lat_bin * 100)::INTEGER AS center_lat_bin,
                      round(center_long_bin * 100)::INTEGER AS center_long_bin)
    FROM keyed)
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS key_set, concat_ws(',', {keys}) AS key_value, count(*) AS n_trips,
               avg(speed) AS avg_speed_h
        FROM numbered WHERE {keys.replace(",", " +")} IS NOT NULL
        GROUP BY {keys} HAVING count(*) > 100"""
    for name, keys in _KEY_SETS.items()
)

LOOKUP_COVERAGE = f"""
WITH {POOLED_CTE}, {_KEYED_CTES}, encoded AS MATERIALIZED (FROM keyed {_JOIN_MIN_SUPPORT_GROUPS})
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS key_set, split, count(*) AS n_trips,
               count(*) - count(cnt_{suffix}) AS n_missing, n_missing / n_trips AS missing_rate
        FROM encoded GROUP BY split""" for name, suffix in _KEY_SET_SUFFIXES.items()
)

ENCODED_UNLABELLED_TRIPS = f"""
WITH {POOLED_CTE}, {_KEYED_CTES}
SELECT id, {_STATISTIC_COLUMNS} FROM keyed {_JOIN_MEANS} {_JOIN_MIN_SUPPORT_GROUPS} WHERE split = 'test'"""

TRAILING_COUNTS = f"""
WITH {POOLED_CTE} SELECT split, id, {trailing_count_sql("id, split")} AS count_60min FROM pooled"""

ROLLING_ZONE_MEANS = (
    f"WITH {_LABELLED_ONLY_CTE}, {_KEYED_CTES}, {_HOURLY_CTE} SELECT * FROM hourly"
)

ZONE_INFLOW = f"""
WITH {POOLED_CTE}, {_KEYED_CTES}, {_HOURLY_CTE}
SELECT split, id, dropoff_cluster, {_INFLOW_EXPR} FROM keyed {_JOIN_INFLOW}"""

UNLABELLED_TRAFFIC = f"""
SELECT id, count_60min, dropoff_cluster_count FROM ({TRAIN_TEST_FEATURES}) WHERE split = 'test'"""
