"""DuckDB reference queries for the final output of the streaming jobs over the trip feed."""

from kerbline.plans.shared_sql import (
    LATEST_MESSAGES_CTE,
    METERED_DURATION_EXPR,
    nearest_zone_sql,
)

CURRENT_TRIPS = f"WITH {LATEST_MESSAGES_CTE} SELECT * FROM latest"

DURATION_ALERTS = f"""
SELECT DISTINCT message_id, id, received_at, {METERED_DURATION_EXPR} - trip_duration AS difference
FROM trip_feed WHERE abs(difference) > 1"""

HOURLY_ZONE_COUNTS = f"""
WITH {LATEST_MESSAGES_CTE}
SELECT dropoff_cluster, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS n_trips
FROM (SELECT pickup_datetime, {nearest_zone_sql("dropoff")} AS dropoff_cluster FROM latest)
WHERE dropoff_cluster IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY ALL"""
