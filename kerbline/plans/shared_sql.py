"""SQL fragments shared by the DuckDB reference queries.

The queries favour readability over speed and share no logic with the Spark jobs they validate.
"""

FEATURES = (
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "distance",
)
MEASURES = (*FEATURES, "trip_duration")
RAW_MEASURES = (*FEATURES[2:-1], "trip_duration")

COORDINATES = "pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude"
DISTANCE_EXPR = """(2 * 6371 * asin(sqrt(
    pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
    + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
    * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2))))"""
SPEED_EXPR = f"(1000 * {DISTANCE_EXPR} / nullif(trip_duration, 0))"
LOG_DURATION_EXPR = "CASE WHEN trip_duration >= 0 THEN ln(trip_duration + 1) END"
METERED_DURATION_EXPR = "date_diff('second', pickup_datetime, dropoff_datetime)"
WEEKDAY_EXPR = "(isodow(pickup_datetime) - 1)::INTEGER"
WEEK_HOUR_EXPR = f"({WEEKDAY_EXPR} * 24 + hour(pickup_datetime))::INTEGER"
ELAPSED_SECONDS_EXPR = (
    "(epoch(pickup_datetime) - (SELECT epoch(min(pickup_datetime)) FROM trips))"
)

POOLED_CTE = """pooled AS (
    SELECT 'train' AS split, * FROM trips
    UNION ALL BY NAME SELECT 'test' AS split, * FROM unlabelled_trips)"""

LATEST_MESSAGES_CTE = """latest AS (
    SELECT * FROM trip_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, message_id DESC) = 1)"""

PREDICTION_EXPR = f"""(intercept + w_pickup_datetime * epoch(pickup_datetime)
    + w_passenger_count * passenger_count
    + w_pickup_longitude * pickup_longitude + w_pickup_latitude * pickup_latitude
    + w_dropoff_longitude * dropoff_longitude + w_dropoff_latitude * dropoff_latitude
    + w_distance * {DISTANCE_EXPR})"""


def format_each(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for `{0}` in the template and join the results with `separator`."""
    return separator.join(template.format(name) for name in names)


def nearest_zone_sql(endpoint: str) -> str:
    delta_lat = f"({endpoint}_latitude - latitude)"
    delta_lon = f"({endpoint}_longitude - longitude)"
    return f"""(
        SELECT arg_min(zone_id, ({delta_lat} * {delta_lat} + {delta_lon} * {delta_lon}, zone_id)) FROM zone_centers
        WHERE {delta_lat} + {delta_lon} IS NOT NULL)"""


def measures_cte(source: str = "trips") -> str:
    """Build the `measures` CTE with each trip's id, eight numeric features and label."""
    return f"""measures AS (
        SELECT id, epoch(pickup_datetime) AS pickup_datetime,
               epoch(dropoff_datetime) AS dropoff_datetime, passenger_count, {COORDINATES},
               {DISTANCE_EXPR} AS distance, trip_duration
        FROM {source})"""


def unpivot_sql(source: str, columns, id_columns: str = "id") -> str:
    """Build a subquery that unpivots `columns` into (`column_name`, `x`) rows, keeping nulls."""
    template = (
        f"SELECT {id_columns}, '{{0}}' AS column_name, {{0}}::DOUBLE AS x FROM {source}"
    )
    return f"({format_each(template, columns, ' UNION ALL ')})"


def describe_sql(source: str, columns) -> str:
    return f"""
        SELECT column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
               min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
               quantile_cont(x, 0.75) AS q75, max(x) AS max_value
        FROM {unpivot_sql(source, columns)} GROUP BY column_name"""


def pearson_sql(a: str, b: str) -> str:
    """Build a Pearson correlation that is null unless both inputs vary over non-null pairs."""
    non_null_filter = f"FILTER ({a} + {b} IS NOT NULL)"
    has_variance = format_each(
        f"min({{0}}) {non_null_filter} < max({{0}}) {non_null_filter}", (a, b), " AND "
    )
    return f"CASE WHEN {has_variance} THEN corr({a}, {b}) END"


def group_means_sql(source: str, keys) -> str:
    """Build a query for the count, mean `speed` and mean `log_duration`, grouped by each key."""
    template = f"""
        SELECT '{{0}}' AS key_name, {{0}}::VARCHAR AS key_value, count(*) AS n_trips,
               avg(speed) AS avg_speed_h, avg(log_duration) AS log_trip_duration
        FROM {source} WHERE {{0}} IS NOT NULL GROUP BY {{0}}"""
    return format_each(template, keys, " UNION ALL ")


def trailing_count_sql(tiebreakers: str) -> str:
    return f"""CASE WHEN pickup_datetime IS NOT NULL THEN
        count(*) OVER (ORDER BY epoch(pickup_datetime) RANGE BETWEEN 3599 PRECEDING AND 1 PRECEDING)
        + row_number() OVER (PARTITION BY pickup_datetime ORDER BY {tiebreakers}) END"""
