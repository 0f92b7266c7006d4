"""Tests for the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from kerbline.operators import joins
from kerbline.operators.versions import get_latest_versions
from kerbline.plans import (
    exploration,
    features,
    feed,
    ingestion,
    linear_models,
    selections,
)
from kerbline.schema import FEED_SCHEMA, TRIP_SCHEMA
from kerbline.sources.csv_exports import Exports
from kerbline.sources.stored import StoredTable
from kerbline.sources.tables import load_table, table_path
from kerbline.stages.features import fit_features
from tests.support import (
    make_message,
    get_physical_plan,
    sql_setting,
    make_trip,
    write_rows,
)

# The JVM interprets, rather than JIT-compiles, any method whose bytecode exceeds this size.
HUGE_METHOD_BYTES = 8000


@pytest.fixture(scope="module")
def feature_table(spark, small_dir):
    trips = load_table(spark, small_dir, "trips")
    return fit_features(
        trips, features.load_provided_zones(spark, small_dir)
    ).transform(trips)


@pytest.mark.parametrize(
    "query",
    [
        exploration.speed_profile,
        features.assign_zones,
        features.lookup_coverage,
        features.trailing_trip_count,
        ingestion.csv_reject_report,
        linear_models.score_stored_models,
        selections.first_trips,
        selections.sample_trips,
        selections.trips_in_time_order,
    ],
)
def test_plan_avoids_python_udfs_single_partitions_and_cross_joins(
    spark, small_dir, query
):
    forbidden_pattern = (
        "Python|InArrow|InPandas|SinglePartition|CartesianProduct|NestedLoop"
    )
    assert not re.findall(forbidden_pattern, get_physical_plan(query(spark, small_dir)))


def test_filters_and_projections_are_pushed_down(spark, small_dir):
    with sql_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        plan = get_physical_plan(selections.filter_trips(spark, small_dir))
    assert "LessThan(trip_duration,100000)" in plan
    assert (
        "struct<id:string,pickup_datetime:timestamp_ntz,trip_duration:bigint>" in plan
    )


def test_feature_pipeline_shuffles_trips_once(feature_table):
    plan = get_physical_plan(feature_table)
    shuffles = re.findall(r"\bExchange (\w+)", plan)
    assert shuffles == ["shufflepartitionidpassthrough"]
    assert plan.count("BroadcastHashJoin") == 12


def test_codegen_methods_stay_below_jit_size_limit(
    spark, small_dir, feature_table, capsys
):
    with sql_setting(spark, "spark.sql.adaptive.enabled", "false"):
        for df in (feature_table, ingestion.csv_reject_report(spark, small_dir)):
            df.select("*").explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert sizes
    assert all(0 < int(size) < HUGE_METHOD_BYTES for size in sizes)


def test_versions_are_partially_deduplicated_before_shuffle(spark, small_dir):
    plan = get_physical_plan(
        get_latest_versions(load_table(spark, small_dir, "trip_feed"))
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_small_merge_does_not_rewrite_or_shuffle_unaffected_buckets(
    spark, small_dir, tmp_path
):
    existing_id = load_table(spark, small_dir, "trips").first().id
    messages = [
        make_message(n, 0, make_trip(n, id=key))
        for n, key in enumerate([existing_id, "unknown"])
    ]
    path = write_rows(tmp_path / "feed", messages, FEED_SCHEMA)
    target = str(tmp_path / "target")
    merged = feed.run_merge(spark, table_path(small_dir, "trips"), path, target)
    assert not re.findall("Join|Exchange|Window", get_physical_plan(merged))
    change_counts = (
        merged.where("outcome != 'kept'").groupBy("outcome").count().collect()
    )
    assert dict(change_counts) == {"updated": 1, "inserted": 1}
    rewritten = [
        "/content1-" in bucket for bucket in StoredTable(spark, target).paths()
    ]
    assert 1 <= sum(rewritten) <= 2 < len(rewritten)


def test_batch_time_range_filter_is_pushed_down(spark, small_dir):
    batch, _ = feed.split_by_received_time(load_table(spark, small_dir, "trip_feed"), 2)
    with sql_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        assert re.search(
            r"GreaterThanOrEqual\(received_at.*LessThan\(received_at",
            get_physical_plan(batch),
        )


def test_lines_are_not_shuffled_when_headers_exceed_broadcast_limit(spark, monkeypatch):
    header = ",".join(TRIP_SCHEMA.names)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2000 * len(header) // 2)
    lines = spark.range(6000).selectExpr(
        "concat(id DIV 3, '.csv') AS file_name",
        "id % 3 + 1 AS line_no",
        f"'{header}' AS line_text",
    )
    with sql_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_physical_plan(Exports.from_lines(lines).checked())
    assert re.findall(r"(\w+)Join", plan) == ["BroadcastHash"] * 2
