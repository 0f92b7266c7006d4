"""Tests that broadcast and shuffle lookup joins return the same rows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from kerbline.operators import joins
from kerbline.operators.joins import lookup_join, measure_bytes
from kerbline.plans import (
    features,
    features_sql,
    feed,
    feed_sql,
    ingestion,
    ingestion_sql,
)
from tests.support import assert_same_rows, get_physical_plan, run_sql, sql_setting


@pytest.fixture
def no_broadcast(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


@pytest.fixture(scope="module")
def rows(spark):
    key_expr = "CASE WHEN id % 10 < 5 THEN 7 WHEN id % 10 < 8 THEN NULL ELSE id % 500 END AS key"
    return spark.range(12_000).selectExpr("id", key_expr)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(300).selectExpr("int(id) AS key", "id * 10 AS value")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_broadcast_and_shuffle_joins_match_plain_join(rows, lookup, how):
    broadcast_df = lookup_join(rows, lookup, ["key"], how)
    shuffled_df = lookup_join(
        rows, lookup, ["key"], how, lookup_bytes=joins.BROADCAST_BYTES + 1
    )
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    for joined in (broadcast_df, shuffled_df):
        assert_same_rows(joined, rows.join(lookup, "key", how).select(joined.columns))


def test_hot_and_null_keys_do_not_skew_partitions(spark, rows, lookup, no_broadcast):
    with (
        sql_setting(spark, "spark.sql.adaptive.enabled", "false"),
        sql_setting(spark, "spark.sql.shuffle.partitions", "64"),
    ):
        joined = lookup_join(rows, lookup, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        assert joined.toPandas().task.value_counts(normalize=True).max() < 0.1


def test_measure_bytes_includes_variable_length_columns(spark):
    df = spark.range(10).selectExpr(
        "repeat('é', 5000) AS text", "sequence(1, 100) AS list"
    )
    assert measure_bytes(df) > 10 * (10_000 + 400)
    assert measure_bytes(df.limit(0)) == 0


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (features.zone_inflow, features_sql.ZONE_INFLOW),
        (features.encode_unlabelled_trips, features_sql.ENCODED_UNLABELLED_TRIPS),
        (feed.merge_trip_feed, feed_sql.MERGED_TRIPS),
        (feed.refresh_group_means, feed_sql.CURRENT_GROUP_MEANS),
        (ingestion.csv_reject_report, ingestion_sql.LINE_OUTCOMES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_match_reference_sql_without_broadcast(
    spark, awkward_dir, no_broadcast, query, sql
):
    assert_same_rows(query(spark, awkward_dir), run_sql(sql, awkward_dir))
