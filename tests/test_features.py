"""Tests for traffic counts, group statistics and the fitted feature pipeline."""

import math

import pytest
from pyspark.ml import Pipeline
from pyspark.sql.functions import lit, spark_partition_id

from kerbline.operators.frames import union_splits
from kerbline.operators.traffic import (
    INFLOW_COLUMN,
    TRAILING_COUNT_COLUMN,
    build_inflow_table,
    with_trailing_count,
    with_zone_inflow,
)
from kerbline.plans import features
from kerbline.plans.features_sql import TRIP_FEATURES
from kerbline.plans.zoning import run_zoning
from kerbline.schema import LABEL
from kerbline.sources.tables import load_table, table_path
from kerbline.stages.base import (
    DropColumns,
    SelectColumns,
    TableFunction,
    save_and_reload,
)
from kerbline.stages.features import (
    MODEL_FEATURES,
    GroupStatistics,
    CoordinatePCA,
    TrafficContext,
    ZoneModel,
    add_geometry,
    fit_features,
    build_group_key_stages,
)
from tests.support import assert_same_rows, column, make_df, run_sql, make_trip


def make_single_zone_trips(spark, minutes):
    trips = make_df(spark, [make_trip(i, minute) for i, minute in enumerate(minutes)])
    return trips.withColumn("dropoff_cluster", lit(4))


def test_trailing_count_increments_on_ties_and_excludes_window_start(spark):
    rows = [make_trip(i, minute) for i, minute in enumerate([0, 30, 30, 60, 90, 180])]
    trips = make_df(spark, [make_trip(9, pickup_datetime=None), *reversed(rows)])
    assert column(with_trailing_count(trips), TRAILING_COUNT_COLUMN) == [
        1,
        2,
        3,
        3,
        2,
        1,
        None,
    ]


def test_trailing_count_balances_partitions_with_skewed_timestamps(spark):
    trips = make_df(spark, [make_trip(i, 0 if i < 3000 else 1) for i in range(4000)])
    result = (
        with_trailing_count(trips).withColumn("task", spark_partition_id()).toPandas()
    )
    assert result.sort_values("id")[TRAILING_COUNT_COLUMN].tolist() == list(
        range(1, 4001)
    )
    assert (
        result.task.value_counts().max()
        < 2 * 4000 / spark.sparkContext.defaultParallelism
    )


def test_inflow_skips_empty_hours_and_requires_trips_two_hours_ahead(spark):
    trips = make_single_zone_trips(spark, [10, 20, 70, 125, 130, 135, 250])
    actual = column(with_zone_inflow(trips, build_inflow_table(trips)), INFLOW_COLUMN)
    assert actual == pytest.approx([2, 2, 0, 5 / 3, 5 / 3, 5 / 3, 0])


def test_traffic_context_transforms_new_data_using_fitted_trips(spark, tmp_path):
    context = TrafficContext().fit(make_single_zone_trips(spark, [0, 5, 130]))
    test_df = make_single_zone_trips(spark, [0, 5, 130, 10]).where(
        "id IN ('id00001', 'id00003')"
    )
    result = save_and_reload(spark, context, str(tmp_path)).transform(test_df)
    assert column(result, TRAILING_COUNT_COLUMN) == [2, None]
    assert column(result, INFLOW_COLUMN) == [1.5, 1.5]


def test_fine_grained_group_requires_more_than_100_trips(spark):
    trips = make_df(spark, [make_trip(i, 0 if i < 100 else 60) for i in range(201)])
    stages = [
        *build_group_key_stages(ZoneModel(centres=[(0, 40.0, -74.0)])),
        GroupStatistics(),
    ]
    test_df = make_df(
        spark,
        [
            make_trip(0, 0),
            make_trip(1, 60),
            make_trip(2, 120),
            make_trip(3, pickup_datetime=None),
        ],
    )
    encoded = (
        Pipeline(stages=stages).fit(trips).transform(test_df).orderBy("id").collect()
    )
    assert [row.cnt_pickup_hour_pickup_cluster for row in encoded] == [
        None,
        101,
        None,
        None,
    ]
    means = [row.log_trip_duration_gby_pickup_hour for row in encoded]
    assert means == pytest.approx([math.log(601), math.log(601), None, None])


def test_pca_projects_collinear_points_onto_first_component(spark):
    names = (
        "pickup_latitude",
        "pickup_longitude",
        "dropoff_latitude",
        "dropoff_longitude",
    )
    coords = [(1.0, 11.0, 3.0, 13.0), (2.0, 12.0, 2.0, 12.0), (None, 50.0, 50.0, None)]
    trips = make_df(
        spark, [make_trip(i, **dict(zip(names, row))) for i, row in enumerate(coords)]
    )
    rotated = CoordinatePCA().fit(trips).transform(trips)
    assert column(rotated, "pickup_pca0") == pytest.approx([-(2**0.5), 0, None])
    assert column(rotated, "pickup_pca1") == pytest.approx([0, 0, None])
    assert column(rotated, "pca_manhattan") == pytest.approx([8**0.5, 0, None])


def test_non_training_labels_do_not_leak_into_features(spark, awkward_dir, tmp_path):
    trips = load_table(spark, awkward_dir, "trips")
    zones = features.load_provided_zones(spark, awkward_dir)
    original = union_splits(trips, trips)
    relabelled = union_splits(trips, trips.withColumn(LABEL, lit(1)))
    original_model, relabelled_model = (
        fit_features(df, zones, features.IS_LABELLED_SQL)
        for df in (original, relabelled)
    )
    reloaded = save_and_reload(spark, relabelled_model, str(tmp_path))
    cols = ["split", "id", *MODEL_FEATURES]
    assert len(set(MODEL_FEATURES)) == 52
    assert_same_rows(
        original_model.transform(original)[cols], reloaded.transform(relabelled)[cols]
    )


def test_features_match_for_fitted_and_provided_zones(spark, small_dir, tmp_path):
    zones = run_zoning(spark, table_path(small_dir, "trips"), str(tmp_path / "zones"))
    zones.write.parquet(table_path(tmp_path, "zone_centers"))
    load_table(spark, small_dir, "trips").write.parquet(table_path(tmp_path, "trips"))
    actual = features.trip_features_fitted_zones(spark, small_dir)
    assert_same_rows(actual, run_sql(TRIP_FEATURES, str(tmp_path)))


def test_column_and_function_stages_work_after_save_and_reload(spark, tmp_path):
    stages = [
        TableFunction.of(add_geometry),
        SelectColumns(columns=["direction", "id", LABEL]),
        DropColumns(columns=["id", "absent"]),
    ]
    trips = make_df(spark, [make_trip(0)])
    model = save_and_reload(spark, Pipeline(stages=stages).fit(trips), str(tmp_path))
    assert model.transform(trips).columns == ["direction", LABEL]


def test_table_function_rejects_lambda():
    with pytest.raises(ValueError, match="module-level function"):
        TableFunction.of(lambda df: df)
