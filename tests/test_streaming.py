"""Check that streaming output is independent of input batching, arrival order and restarts."""

import os
import shutil
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq
import pytest

from kerbline.schema import FEED_SCHEMA, LABEL, UNLABELLED_SCHEMA
from kerbline.sources.stored import StoredTable, overwrite_table
from kerbline.sources.tables import load_table, read_table, read_trips, table_path
from kerbline.streaming import feed, feed_sql, trips, trips_sql
from kerbline.streaming.retractions import build_changelog
from kerbline.streaming.runner import Pace, run_foreach_batch, read_stream
from tests.support import (
    assert_same_rows,
    column,
    make_message,
    run_sql,
    run_with_crash_after_each_commit,
    sql_setting,
    crash_after_commit,
    crash_before_commit,
    make_trip,
    write_rows,
)


class StreamCase(NamedTuple):
    job: Callable
    source: str
    sql: str
    side_input: str | None = None

    def run(self, spark, data_dir, work_dir):
        side_paths = [table_path(data_dir, self.side_input)] if self.side_input else []
        return self.job(
            spark,
            f"{work_dir}/in",
            *side_paths,
            f"{work_dir}/out",
            Pace(files_per_batch=1),
        )


STREAM_CASES = [
    StreamCase(feed.run_upserts, "trip_feed", feed_sql.CURRENT_TRIPS),
    StreamCase(feed.run_duration_alerts, "trip_feed", feed_sql.DURATION_ALERTS),
    StreamCase(
        feed.run_zone_counts, "trip_feed", feed_sql.HOURLY_ZONE_COUNTS, "zone_centers"
    ),
    StreamCase(trips.run_trailing_counts, "trips", trips_sql.TRAILING_COUNTS),
    StreamCase(trips.run_speed_profile, "trips", trips_sql.WEEKLY_SPEED_PROFILE),
    StreamCase(
        trips.run_scoring,
        "unlabelled_trips",
        trips_sql.LATEST_MODEL_SCORES,
        "linear_models",
    ),
    StreamCase(
        trips.run_drift_monitor, "unlabelled_trips", trips_sql.DAILY_DRIFT, "trips"
    ),
]
parametrize_streams = pytest.mark.parametrize(
    "stream", STREAM_CASES, ids=lambda stream: stream.job.__name__
)


@parametrize_streams
def test_restarts_do_not_drop_or_duplicate_rows(spark, awkward_dir, tmp_path, stream):
    source_table = pq.read_table(table_path(awkward_dir, stream.source))
    split_indices = np.array_split(
        np.random.default_rng(0).permutation(len(source_table)), 3
    )
    (tmp_path / "in").mkdir()

    def write_split(i: int) -> None:
        pq.write_table(
            source_table.take(split_indices[i]), tmp_path / "in" / f"{i}.parquet"
        )

    write_split(0)
    stream.run(spark, awkward_dir, tmp_path)
    write_split(1)
    with crash_before_commit():
        stream.run(spark, awkward_dir, tmp_path)
    with crash_after_commit():
        stream.run(spark, awkward_dir, tmp_path)
    write_split(2)
    pq.write_table(source_table[:0], tmp_path / "in" / "empty.parquet")
    assert_same_rows(
        stream.run(spark, awkward_dir, tmp_path), run_sql(stream.sql, awkward_dir)
    )


@parametrize_streams
def test_stream_without_input_files_returns_empty_table(
    spark, awkward_dir, tmp_path, stream
):
    (tmp_path / "in").mkdir()
    assert_same_rows(
        stream.run(spark, awkward_dir, tmp_path), run_sql(stream.sql, awkward_dir)[:0]
    )


def test_late_trip_updates_only_affected_trailing_counts(spark, tmp_path):
    source = str(tmp_path / "in")
    output = str(tmp_path / "out")
    minutes = [-200, -70, -15, 40, 70, 100, 200]
    write_rows(
        tmp_path / "in" / "first",
        [make_trip(n, minute) for n, minute in enumerate(minutes)],
    )
    trips.run_trailing_counts(spark, source, output)
    paths_before = StoredTable(spark, output).paths()
    write_rows(tmp_path / "in" / "late", [make_trip(9, 20)])
    trips.run_trailing_counts(spark, source, output)
    assert column(read_table(spark, output), "count_60min") == [1, 1, 2, 3, 3, 2, 1, 2]
    rewritten_df = spark.read.parquet(
        *set(StoredTable(spark, output).paths()) - set(paths_before)
    )
    assert column(rewritten_df, "id") == ["id00003", "id00004", "id00005", "id00009"]


def test_zone_counts_recover_from_crash_after_each_commit(spark, awkward_dir, tmp_path):
    """Updates move three trips between hourly windows and include late and duplicate messages."""
    arrival_times = np.random.default_rng(3).permutation(20).tolist()
    messages = [
        make_message(n, ts, make_trip(n % 3, 60 * (n % 4)))
        for n, ts in enumerate(arrival_times)
    ]
    for i, message in enumerate(messages):
        batch = [
            message,
            messages[i // 2],
            make_message(100 + i, 0, make_trip(100 + i)),
        ]
        write_rows(tmp_path / "trip_feed.parquet" / f"{i}.parquet", batch, FEED_SCHEMA)
    zones_path = shutil.copy(table_path(awkward_dir, "zone_centers"), tmp_path)
    paths = table_path(tmp_path, "trip_feed"), zones_path, str(tmp_path / "out")
    with sql_setting(spark, "spark.sql.shuffle.partitions", "2"):
        counts_df, n_crashes = run_with_crash_after_each_commit(
            lambda: feed.run_zone_counts(spark, *paths, Pace(files_per_batch=1))
        )
    assert n_crashes == 20
    assert_same_rows(counts_df, run_sql(feed_sql.HOURLY_ZONE_COUNTS, str(tmp_path)))


def test_changelog_ignores_stale_and_unchanged_versions(spark, tmp_path):
    for i, (received_at, duration) in enumerate(
        [(0, 100), (5, 100), (3, 200), (9, 300)]
    ):
        message = make_message(i, received_at, make_trip(0, trip_duration=duration))
        file_path = write_rows(tmp_path / "in" / str(i), [message], FEED_SCHEMA)
        os.utime(file_path, (10**9 + i, 10**9 + i))
    trigger, batches = Pace(files_per_batch=1), []
    changelog_df = build_changelog(
        read_stream(spark, f"{tmp_path}/in", FEED_SCHEMA, trigger), [LABEL]
    )
    with sql_setting(spark, "spark.sql.shuffle.partitions", "1"):
        run_foreach_batch(
            changelog_df,
            lambda df, _: batches.append(dict(df.collect())),
            str(tmp_path),
            trigger,
        )
    assert batches == [{100: 1}, {}, {}, {100: -1, 300: 1}]


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    write_rows(source / "new", [make_trip(0)])
    trips.run_speed_profile(spark, str(source), output)
    os.utime(write_rows(source / "restored", [make_trip(1)]), (10**9, 10**9))
    assert trips.run_speed_profile(spark, str(source), output).first().n_trips == 2


def test_newer_model_scores_only_subsequent_trips(spark, awkward_dir, tmp_path):
    source, models_path, output = (
        str(tmp_path / name) for name in ("in", "models", "out")
    )
    models_df = load_table(spark, awkward_dir, "linear_models")
    for i, latest_model_id in enumerate([5, 8]):
        overwrite_table(models_df.filter(f"model_id <= {latest_model_id}"), models_path)
        write_rows(tmp_path / "in" / str(i), [make_trip(i)], UNLABELLED_SCHEMA)
        scores_df = trips.run_scoring(spark, source, models_path, output)
    assert column(scores_df, "model_id") == [5, 8]


def test_batch_read_returns_latest_version_of_upserted_trips(spark, tmp_path):
    for i, duration in enumerate([100, 200]):
        message = make_message(i, 0, make_trip(0, trip_duration=duration))
        write_rows(tmp_path / "in" / str(i), [message], FEED_SCHEMA)
        feed.run_upserts(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert column(read_trips(spark, str(tmp_path / "out")), LABEL) == [200]


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    source.mkdir()
    trigger = Pace(interval="100 milliseconds")
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            trips.run_speed_profile, spark, str(source), output, trigger
        )
        try:
            for batch_id in range(2):
                Path(write_rows(tmp_path / "staged", [make_trip(batch_id)])).rename(
                    source / str(batch_id)
                )
                while StoredTable(spark, output).label != batch_id:
                    assert time.monotonic() < deadline
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().first().n_trips == 2


def test_trips_in_same_state_bucket_are_updated_independently(spark, tmp_path):
    input_batches = [
        [(0, 1, 100), (1, 5, 200), (2, 1, 300)],
        [(0, 3, 110), (1, 3, 210)],
        [(2, 2, 310)],
    ]
    for i, versions in enumerate(input_batches):
        messages = [
            make_message(10 * i + n, ts, make_trip(n, trip_duration=secs))
            for n, ts, secs in versions
        ]
        file_path = write_rows(tmp_path / "in" / str(i), messages, FEED_SCHEMA)
        os.utime(file_path, (10**9 + i, 10**9 + i))
    trigger, batches = Pace(files_per_batch=1), []
    feed_df = read_stream(spark, f"{tmp_path}/in", FEED_SCHEMA, trigger)
    changelog_df = build_changelog(feed_df, [LABEL], n_buckets=1)
    with sql_setting(spark, "spark.sql.shuffle.partitions", "1"):
        run_foreach_batch(
            changelog_df,
            lambda df, _: batches.append(dict(df.collect())),
            str(tmp_path),
            trigger,
        )
    assert batches == [{100: 1, 200: 1, 300: 1}, {100: -1, 110: 1}, {300: -1, 310: 1}]
