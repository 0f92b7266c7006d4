"""DuckDB reference queries for the result of applying the full change feed."""

from kerbline.plans.shared_sql import (
    LATEST_MESSAGES_CTE,
    LOG_DURATION_EXPR,
    SPEED_EXPR,
    WEEK_HOUR_EXPR,
    group_means_sql,
)

MERGED_TRIPS = f"""
WITH {LATEST_MESSAGES_CTE}
SELECT *, NULL::BIGINT AS message_id, 'kept' AS outcome
FROM trips WHERE id NOT IN (SELECT id FROM latest)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at), if(id IN (SELECT id FROM trips), 'updated', 'inserted') AS outcome
FROM latest"""

CURRENT_GROUP_MEANS = f"""
WITH keyed AS MATERIALIZED (
    SELECT hour(pickup_datetime) AS pickup_hour, pickup_datetime::DATE AS pickup_date,
           {WEEK_HOUR_EXPR} AS pickup_week_hour, {SPEED_EXPR} AS speed, {LOG_DURATION_EXPR} AS log_duration
    FROM ({MERGED_TRIPS}))
{group_means_sql("keyed", ["pickup_hour", "pickup_date", "pickup_week_hour"])}"""
