"""Tests for merging the feed with replayed, overlapping and interrupted batches."""

from collections import Counter

import pytest

from kerbline.operators.frames import sum_nonzero_by_key
from kerbline.operators.incremental import RunningAggregate
from kerbline.plans.feed import run_merge, run_refresh
from kerbline.plans.feed_sql import CURRENT_GROUP_MEANS, MERGED_TRIPS
from kerbline.schema import FEED_SCHEMA, LABEL
from kerbline.sources.stored import BatchedTable, BucketedTable
from kerbline.sources.tables import load_table, read_table, table_path
from tests.support import (
    assert_same_rows,
    make_df,
    make_message,
    run_sql,
    run_with_crash_after_each_commit,
    crash_before_commit,
    make_trip,
    write_rows,
)


@pytest.fixture
def paths(spark, awkward_dir, tmp_path) -> tuple[str, str, str, str]:
    """Return paths to the trips, an arbitrary half of the feed, the full feed and the output."""
    half_feed = str(tmp_path / "half")
    load_table(spark, awkward_dir, "trip_feed").filter(
        "hash(message_id) > 0"
    ).write.parquet(half_feed)
    full_feed = table_path(awkward_dir, "trip_feed")
    return (
        table_path(awkward_dir, "trips"),
        half_feed,
        full_feed,
        str(tmp_path / "target"),
    )


def test_merge_upserts_entire_row_from_latest_message(spark, tmp_path):
    messages = [
        make_message(9, 5, make_trip(1, trip_duration=111)),
        make_message(3, 6, make_trip(1, trip_duration=None)),
        make_message(5, 7, make_trip(2, trip_duration=222)),
        make_message(4, 7, make_trip(2, trip_duration=333)),
    ]
    trips = write_rows(tmp_path / "trips", [make_trip(0), make_trip(1)])
    feed = write_rows(tmp_path / "feed", messages * 2, FEED_SCHEMA)
    merged = run_merge(spark, trips, feed, str(tmp_path / "target")).orderBy("id")
    assert [
        tuple(row) for row in merged.select(LABEL, "message_id", "outcome").collect()
    ] == [
        (600, None, "kept"),
        (None, 3, "updated"),
        (222, 5, "inserted"),
    ]


def test_merge_is_atomic_and_idempotent(spark, awkward_dir, paths):
    trips, half_feed, full_feed, target = paths
    snapshot = run_merge(spark, trips, half_feed, target).toArrow()
    with crash_before_commit("target"):
        run_merge(spark, trips, full_feed, target)
    assert_same_rows(read_table(spark, target).select(snapshot.column_names), snapshot)
    for feed in (full_feed, full_feed, half_feed):
        assert_same_rows(
            run_merge(spark, trips, feed, target), run_sql(MERGED_TRIPS, awkward_dir)
        )


def test_refresh_recovers_from_crashes_and_is_idempotent(spark, awkward_dir, paths):
    trips, half_feed, full_feed, output = paths
    run_refresh(spark, trips, half_feed, output, n_batches=1)
    for table in ("changes", "totals", "versions"):
        with crash_before_commit(table):
            run_refresh(spark, trips, full_feed, output, n_batches=2)
    for _ in range(2):
        means = run_refresh(spark, trips, full_feed, output, n_batches=1)
        assert_same_rows(means, run_sql(CURRENT_GROUP_MEANS, awkward_dir))


def test_running_aggregate_recovers_from_crash_after_each_commit(spark, tmp_path):
    """Each batch updates one of three trips, possibly out of order, and replays an old message."""
    messages = [
        make_message(n, n * 7 % 21, make_trip(n % 3, trip_duration=n % 4))
        for n in range(21)
    ]

    def make_versions(*indices: int):
        df = make_df(spark, [messages[i] for i in indices], FEED_SCHEMA)
        return df.select("id", "received_at", "message_id", LABEL)

    def aggregate_changes(changes):
        return sum_nonzero_by_key(changes.select(LABEL, "sign"), [LABEL])

    def resume():
        aggregate = RunningAggregate(
            spark, str(tmp_path), lambda: make_versions(0), aggregate_changes, [LABEL]
        )
        for i in range(
            1 + len(BatchedTable(spark, f"{tmp_path}/changes").batches()), 21
        ):
            aggregate.apply(make_versions(i, i // 2))
        return aggregate.totals.read()

    totals, n_crashes = run_with_crash_after_each_commit(resume)
    latest = {
        m["id"]: m[LABEL] for m in sorted(messages, key=lambda m: m["received_at"])
    }
    assert n_crashes == 2 + 3 * 20
    assert dict(totals.collect()) == Counter(latest.values())


def test_small_batch_reads_only_affected_bucket(spark, tmp_path, monkeypatch):
    trips = write_rows(tmp_path / "trips", [make_trip(i) for i in range(200)])
    feed = write_rows(
        tmp_path / "feed", [make_message(1, 0, make_trip(5, 60))], FEED_SCHEMA
    )
    original_read_buckets = BucketedTable.read_buckets
    row_counts = []

    def read_buckets_spy(table, buckets):
        row_counts.append(original_read_buckets(table, buckets).count())
        return original_read_buckets(table, buckets)

    monkeypatch.setattr(BucketedTable, "read_buckets", read_buckets_spy)
    means = run_refresh(spark, trips, feed, str(tmp_path / "out"), n_batches=1)
    by_hour = means.filter("key_name = 'pickup_hour'").select("key_value", "n_trips")
    assert dict(by_hour.collect()) == {"0": 199, "1": 1}
    assert 0 < max(row_counts) < 25
