"""Check that each SQL-expressible query matches its DuckDB reference on the same tables."""

import pytest

from kerbline.plans import (
    cleaning,
    cleaning_sql,
    drift,
    drift_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    feed,
    feed_sql,
    ingestion,
    ingestion_sql,
    linear_models,
    linear_models_sql,
    selections,
    selections_sql,
    zoning,
    zoning_sql,
)
from kerbline.streaming import feed as feed_streams
from kerbline.streaming import feed_sql as feed_streams_sql
from kerbline.streaming import trips as trip_streams
from kerbline.streaming import trips_sql as trip_streams_sql
from tests.support import assert_same_rows, run_ahead, run_sql

SQL_BY_QUERY = {
    cleaning.clean_trips: cleaning_sql.CLEANED_TRIPS,
    cleaning.clean_trip_files: cleaning_sql.CLEANED_TRIP_FILES,
    cleaning.scale_trips_with_outliers: cleaning_sql.SCALED_TRIPS,
    cleaning.describe_scaled_trips: cleaning_sql.SCALED_SUMMARY,
    cleaning.outlier_filter: cleaning_sql.DURATION_INLIERS,
    cleaning.outlier_cascade_report: cleaning_sql.CASCADE_STEPS,
    cleaning.apply_fitted_stages: cleaning_sql.PREPARED_UNLABELLED_TRIPS,
    cleaning.label_correlations: cleaning_sql.LABEL_CORRELATIONS,
    cleaning.polynomial_features: cleaning_sql.POLYNOMIAL_FEATURES,
    cleaning.polynomial_correlations: cleaning_sql.POLYNOMIAL_CORRELATIONS,
    drift.drift_report: drift_sql.PER_TRIP_DRIFT,
    drift.top_drift: drift_sql.TOP_DRIFT,
    drift.feature_drift_report: drift_sql.MODEL_FEATURE_DRIFT,
    drift.top_feature_drift: drift_sql.TOP_MODEL_FEATURE_DRIFT,
    exploration.explore_trips: exploration_sql.EXPLORATION_SUMMARY,
    exploration.describe_trips: exploration_sql.TRIP_SUMMARY,
    exploration.column_info: exploration_sql.COLUMN_INFO,
    exploration.column_histograms: exploration_sql.COLUMN_HISTOGRAMS,
    exploration.duration_histograms: exploration_sql.DURATION_HISTOGRAMS,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX,
    exploration.trip_extremes: exploration_sql.TRIP_EXTREMES,
    exploration.daily_counts: exploration_sql.DAILY_COUNTS,
    exploration.speed_profile: exploration_sql.SPEED_PROFILE,
    exploration.duration_check: exploration_sql.DURATION_MISMATCHES,
    exploration.density_grid: exploration_sql.DENSITY_GRID,
    exploration.duration_scatter_grid: exploration_sql.DURATION_SCATTER_GRID,
    exploration.planar_distance: exploration_sql.PLANAR_DISTANCES,
    exploration.displacement_norm: exploration_sql.DISPLACEMENT_NORM,
    features.trip_features: features_sql.TRIP_FEATURES,
    features.train_test_features: features_sql.TRAIN_TEST_FEATURES,
    features.calendar_features: features_sql.CALENDAR_FEATURES,
    features.trip_geometry: features_sql.TRIP_GEOMETRY,
    features.pca_coordinates: features_sql.ROTATED_COORDINATES,
    features.assign_zones: features_sql.ASSIGNED_ZONES,
    features.group_means: features_sql.GROUP_MEANS,
    features.supported_group_stats: features_sql.SUPPORTED_GROUPS,
    features.lookup_coverage: features_sql.LOOKUP_COVERAGE,
    features.encode_unlabelled_trips: features_sql.ENCODED_UNLABELLED_TRIPS,
    features.trailing_trip_count: features_sql.TRAILING_COUNTS,
    features.rolling_zone_mean: features_sql.ROLLING_ZONE_MEANS,
    features.zone_inflow: features_sql.ZONE_INFLOW,
    features.unlabelled_traffic: features_sql.UNLABELLED_TRAFFIC,
    feed.merge_trip_feed: feed_sql.MERGED_TRIPS,
    feed.refresh_group_means: feed_sql.CURRENT_GROUP_MEANS,
    ingestion.ingest_trip_files: ingestion_sql.INGESTED_TRIPS,
    ingestion.csv_reject_report: ingestion_sql.LINE_OUTCOMES,
    ingestion.csv_type_inference: ingestion_sql.INFERRED_TYPES,
    linear_models.score_stored_models: linear_models_sql.STORED_MODEL_SCORES,
    linear_models.evaluate_stored_models: linear_models_sql.STORED_MODEL_ERRORS,
    selections.filter_trips: selections_sql.EARLY_TRIPS,
    selections.trips_in_time_order: selections_sql.TRIPS_IN_TIME_ORDER,
    selections.first_trips: selections_sql.FIRST_TRIPS,
    selections.trip_lookup: selections_sql.ELEVENTH_TRIP,
    zoning.zone_footprints: zoning_sql.ZONE_FOOTPRINTS,
    zoning.rotated_density_grid: zoning_sql.ROTATED_DENSITY_GRID,
    feed_streams.stream_trip_upsert: feed_streams_sql.CURRENT_TRIPS,
    feed_streams.stream_duration_alerts: feed_streams_sql.DURATION_ALERTS,
    feed_streams.stream_hourly_zone_counts: feed_streams_sql.HOURLY_ZONE_COUNTS,
    trip_streams.stream_trailing_count: trip_streams_sql.TRAILING_COUNTS,
    trip_streams.stream_speed_profile: trip_streams_sql.WEEKLY_SPEED_PROFILE,
    trip_streams.stream_score_trips: trip_streams_sql.LATEST_MODEL_SCORES,
    trip_streams.stream_drift_monitor: trip_streams_sql.DAILY_DRIFT,
}


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, tables):
    with run_ahead(spark, tables, list(SQL_BY_QUERY)) as get_result:
        yield get_result


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, tables, query):
    assert_same_rows(results(query), run_sql(SQL_BY_QUERY[query], tables))
