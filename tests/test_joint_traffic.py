"""Tests for traffic counts over new and saved trips combined."""

from kerbline.stages.features import JointTrafficCounts
from tests.support import column, get_physical_plan


def test_anti_join_of_saved_pickups_is_not_recomputed(spark):
    pickup_expr = "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2016-01-01 08:00:00') AS pickup_datetime"
    trips = spark.range(6).selectExpr("id", pickup_expr, "1L AS dropoff_cluster")
    result = JointTrafficCounts({"pickups": trips.filter("id < 4")}).transform(
        trips.filter("id >= 2")
    )
    assert "LeftAnti" not in get_physical_plan(result)
    assert column(result, "count_60min") == [3, 4, 5, 6]
