"""Wall-clock timestamp arithmetic. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    hour,
    lit,
    minute,
    rint,
    timestamp_add,
    to_date,
    unix_timestamp,
    weekday,
    weekofyear,
)

from kerbline.schema import DROPOFF_TIME, PICKUP_TIME

HOUR_SECONDS = 3600
TIME_BIN_SECONDS = 3 * HOUR_SECONDS


def epoch_seconds(time_col: str) -> Column:
    """Convert a `timestamp_ntz` to whole seconds since 1970-01-01 00:00:00 (no time zone)."""
    return unix_timestamp(time_col)


def trip_duration_seconds() -> Column:
    """Return drop-off time minus pickup time, in seconds."""
    return epoch_seconds(DROPOFF_TIME) - epoch_seconds(PICKUP_TIME)


def epoch_hour(time_col: str) -> Column:
    """Return hours since the epoch, rounded down."""
    return floor(epoch_seconds(time_col) / HOUR_SECONDS)


def nearest_epoch_hour(time_col: str) -> Column:
    """Return hours since the epoch, rounded to the nearest hour (half to even)."""
    return rint(epoch_seconds(time_col) / HOUR_SECONDS).cast("bigint")


def epoch_hour_to_timestamp(hours: Column) -> Column:
    """Convert hours since the epoch to the `timestamp_ntz` at the start of that hour."""
    return timestamp_add("HOUR", hours, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def week_hour(time_col: str) -> Column:
    """Return the hour of the week, where 0 is Monday 00:00."""
    return expr(f"weekday({time_col}) * 24 + hour({time_col})")


def calendar_columns() -> dict[str, Column]:
    """Return calendar features of the pickup time, using ISO week numbers."""
    return {
        "pickup_date": to_date(PICKUP_TIME),
        "pickup_weekday": weekday(PICKUP_TIME),
        "pickup_hour_weekofyear": weekofyear(PICKUP_TIME),
        "pickup_hour": hour(PICKUP_TIME),
        "pickup_minute": minute(PICKUP_TIME),
        "pickup_week_hour": week_hour(PICKUP_TIME),
    }


def elapsed_time_columns(
    origin: int | None, bin_seconds: int = TIME_BIN_SECONDS
) -> dict[str, Column]:
    """Return the seconds elapsed from `origin` (epoch seconds) to pickup, and their time bin."""
    elapsed = (epoch_seconds(PICKUP_TIME) - lit(origin).cast("bigint")).cast("double")
    return {"pickup_dt": elapsed, "pickup_dt_bin": floor(elapsed / bin_seconds)}
