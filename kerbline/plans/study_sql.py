"""DuckDB reference query for the model-independent part of `study.predict_later_period`."""

_GROUP_MEAN_SUBQUERIES = ", ".join(
    f"""(SELECT avg(ln(trip_duration + 1)) FROM keyed AS known
         WHERE known.trip_duration >= 0 AND known.{key} = own.{key})
        AS log_trip_duration_gby_{key}"""
    for key in ("pickup_date", "pickup_dt_bin", "pickup_week_hour")
)

LATER_TIME_FEATURES = f"""
WITH keyed AS (
    SELECT *, pickup_datetime::DATE AS pickup_date,
        floor(epoch(pickup_datetime - (SELECT min(pickup_datetime) FROM trips)) / 10800)::BIGINT
            AS pickup_dt_bin,
        (isodow(pickup_datetime) - 1) * 24 + hour(pickup_datetime) AS pickup_week_hour
    FROM (FROM trips UNION ALL BY NAME FROM unlabelled_trips UNION ALL BY NAME FROM later_trips))
SELECT request_id, id, pickup_dt_bin, {_GROUP_MEAN_SUBQUERIES},
    (SELECT nullif(count(*), 0) FROM keyed AS other
     WHERE other.pickup_datetime > own.pickup_datetime - INTERVAL 1 HOUR
        AND (other.pickup_datetime, other.id) <= (own.pickup_datetime, own.id)) AS count_60min
FROM keyed AS own
WHERE request_id IS NOT NULL
"""
