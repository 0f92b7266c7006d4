"""DuckDB reference queries for filtering and ordering trips."""

EARLY_TRIPS = """
SELECT id, pickup_datetime, trip_duration, trip_duration < 20000 AS under_20000
FROM trips WHERE pickup_datetime < TIMESTAMP '2016-01-02 00:00:00' AND trip_duration < 100000"""

TRIPS_IN_TIME_ORDER = """
SELECT id, pickup_datetime, row_number() OVER (ORDER BY pickup_datetime NULLS LAST, id) AS row_no
FROM trips"""

FIRST_TRIPS = """
SELECT id, row_number() OVER (ORDER BY id) AS row_no, pickup_longitude, pickup_latitude
FROM trips QUALIFY row_no <= 100000"""

ELEVENTH_TRIP = """
SELECT id, dropoff_latitude, dropoff_longitude, pickup_datetime,
       epoch_ns(pickup_datetime) AS pickup_epoch_ns
FROM trips ORDER BY id LIMIT 1 OFFSET 10"""
