"""Tests for jobs on real CSV files and on tables that do not match the declared schema."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import substring_index, url_decode

from kerbline.plans import cleaning_sql, ingestion_sql
from kerbline.plans.cleaning import run_cleaning
from kerbline.plans.exploration import run_exploration, speed_profile
from kerbline.plans.features import run_features
from kerbline.plans.feed import run_merge
from kerbline.plans.ingestion import run_ingestion
from kerbline.schema import TRIP_SCHEMA
from kerbline.sources.csv_exports import read_lines
from kerbline.sources.tables import load_table, read_table, read_trips, table_path
from kerbline.streaming.runner import Pace
from kerbline.streaming.trips import run_speed_profile
from tests.support import (
    assert_same_rows,
    column,
    run_sql,
    sql_setting,
    crash_before_commit,
)


def write_exports(awkward_dir: str, folder: Path, name_filter=lambda name: True) -> str:
    folder.mkdir(exist_ok=True)
    for name, lines in pd.read_parquet(table_path(awkward_dir, "trip_lines")).groupby(
        "file_name"
    ):
        if name_filter(name):
            newline, encoding = (
                ("\r\n", "utf-8-sig") if name == "quoted.csv" else ("\n", "utf-8")
            )
            (folder / name).write_bytes(
                "".join(lines.line_text + newline).encode(encoding)
            )
    return str(folder)


def with_file_basenames(df):
    return df.withColumn("file_name", url_decode(substring_index("file_name", "/", -1)))


@pytest.fixture
def small_blocks(spark):
    """Lower the partition size so that the larger exports span several input splits."""
    with sql_setting(spark, "spark.sql.files.maxPartitionBytes", "5000"):
        yield


def test_lines_are_numbered_across_input_splits(
    spark, awkward_dir, tmp_path, small_blocks
):
    lines = read_lines(spark, write_exports(awkward_dir, tmp_path))
    assert_same_rows(
        with_file_basenames(lines), load_table(spark, awkward_dir, "trip_lines")
    )


def test_each_input_split_uses_its_file_header(
    spark, awkward_dir, tmp_path, small_blocks
):
    trips = read_trips(spark, write_exports(awkward_dir, tmp_path))
    expected = run_sql(ingestion_sql.INGESTED_TRIPS, awkward_dir).drop_columns(
        "file_name"
    )
    assert_same_rows(trips.drop("extra", "note"), expected)
    assert {'said "stop", twice', "größer " * 3000} <= set(column(trips, "note"))


def test_cleaning_csv_files(spark, awkward_dir, tmp_path):
    cleaned = run_cleaning(
        spark, write_exports(awkward_dir, tmp_path / "in"), f"{tmp_path}/out"
    )
    assert_same_rows(cleaned, run_sql(cleaning_sql.CLEANED_TRIP_FILES, awkward_dir))


def test_ingestion_loads_each_file_exactly_once_after_crash(
    spark, awkward_dir, tmp_path
):
    output = str(tmp_path / "out")
    exports = write_exports(awkward_dir, tmp_path / "in", lambda name: name < "q")
    with crash_before_commit("trips"):
        run_ingestion(spark, exports, output)
    run_ingestion(spark, exports, output)
    write_exports(awkward_dir, tmp_path / "in", lambda name: name >= "q")
    trips = with_file_basenames(run_ingestion(spark, exports, output))
    assert_same_rows(trips, run_sql(ingestion_sql.INGESTED_TRIPS, awkward_dir))

    rejected_sql = f"""WITH {ingestion_sql.CHECKED_LINES_CTES}
        SELECT file_name, line_no, line_text, outcome
        FROM checked WHERE outcome NOT IN ('accepted', 'blank')"""
    quarantine = with_file_basenames(
        read_table(spark, f"{output}/quarantine").drop("batch")
    )
    assert_same_rows(quarantine, run_sql(rejected_sql, awkward_dir))


def test_ingestion_reads_only_new_files(spark, tmp_path):
    exports = tmp_path / "in"
    output = str(tmp_path / "out")
    exports.mkdir()
    (exports / "day 1.csv").write_text("id\na\n")
    run_ingestion(spark, str(exports), output)
    (exports / "day 2 [100%].csv").write_text("id\nb\n")
    for _ in range(2):
        assert column(run_ingestion(spark, str(exports), output), "id") == ["a", "b"]


def test_ingestion_defers_empty_files_and_does_not_scan_ingested_trips(spark, tmp_path):
    exports = tmp_path / "in"
    output = tmp_path / "out"
    exports.mkdir()
    assert run_ingestion(spark, str(exports), str(output)).isEmpty()
    (exports / "first.csv").write_text("id\na\n")
    (exports / "second.csv").touch()
    run_ingestion(spark, str(exports), str(output))
    # Corrupt the files on purpose so that any read of the ingested trips fails.
    backups = {
        path: path.read_bytes() for path in output.glob("trips/batch=0/*.parquet")
    }
    assert [path.write_bytes(b"unreadable") for path in backups]
    (exports / "second.csv").write_text("id\nb\n")
    run_ingestion(spark, str(exports), str(output))
    for path, content in backups.items():
        path.write_bytes(content)
    assert column(read_table(spark, f"{output}/trips"), "id") == ["a", "b"]


def test_backlog_in_nested_folders_is_ingested_in_batches(spark, tmp_path):
    exports = str(tmp_path / "in")
    output = tmp_path / "out"
    for depth, name in enumerate("abcde"):
        folder = Path(exports, *["sub"] * depth)
        folder.mkdir()
        (folder / f"{name}.csv").write_text(f"id\n{name}\n")
    assert column(run_ingestion(spark, exports, str(output), Pace(2)), "id") == list(
        "abcde"
    )
    assert len(list(output.glob("trips/batch=*"))) == 3
    assert column(read_trips(spark, exports), "id") == list("abcde")
    assert {path.name for path in output.iterdir()} == {"files", "quarantine", "trips"}


def test_ingestion_raises_if_ingested_file_has_grown(spark, tmp_path):
    export = tmp_path / "day.csv"
    output = str(tmp_path / "out")
    for content, ids in ("id\n", []), ("id\na\n", ["a"]):
        export.write_text(content)
        assert column(run_ingestion(spark, str(export), output), "id") == ids
    export.write_text("id\na\nb\nc\n")
    with pytest.raises(ValueError, match="day.csv has changed"):
        run_ingestion(spark, str(export), output)


def test_stored_table_supports_batch_reads_but_not_streaming(
    spark, awkward_dir, tmp_path
):
    inputs = table_path(awkward_dir, "trips"), table_path(awkward_dir, "trip_feed")
    stored_dir = f"{tmp_path}/stored"
    parquet_dir = f"{tmp_path}/plain"
    run_merge(spark, *inputs, table_path(stored_dir, "trips")).write.parquet(
        table_path(parquet_dir, "trips")
    )
    assert not speed_profile(spark, parquet_dir).isEmpty()
    assert_same_rows(
        speed_profile(spark, stored_dir), speed_profile(spark, parquet_dir)
    )
    with pytest.raises(ValueError, match="cannot be streamed"):
        run_speed_profile(spark, table_path(stored_dir, "trips"), f"{tmp_path}/speeds")


def test_ingestion_of_lines_table_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        trips = run_ingestion(
            spark, table_path(awkward_dir, "trip_lines"), str(tmp_path)
        )
    assert_same_rows(trips, run_sql(ingestion_sql.INGESTED_TRIPS, awkward_dir))


def test_ingestion_rejects_trips_table(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="neither CSV files nor"):
        run_ingestion(spark, table_path(awkward_dir, "trips"), str(tmp_path))


def test_feature_job_passes_through_unknown_columns(spark, awkward_dir, tmp_path):
    export = tmp_path / "trips.csv"
    export.write_text(
        "id,pickup_datetime,fare.usd,weight,outcome,file_name,pickup_date\n"
        "a,2016-01-04 10:00:00,7.50,heavy,paid,meter.log,Monday\n"
    )
    zones = table_path(awkward_dir, "zone_centers")
    [row] = run_features(spark, str(export), str(tmp_path / "out"), zones).collect()
    passthrough_values = [
        row[name] for name in ("fare.usd", "weight", "outcome", "file_name")
    ]
    assert passthrough_values == ["7.50", "heavy", "paid", "meter.log"]
    assert (row.pickup_hour, row.count_60min, row.pickup_pca0) == (10, 1, None)
    assert not {"pickup_datetime", "pickup_date"} & set(row.asDict())


def test_read_trips_enforces_declared_schema(spark, tmp_path):
    raw_df = spark.sql(
        "SELECT 7 AS id, double('NaN') AS pickup_latitude, '12' AS trip_duration"
    )
    raw_df.write.parquet(str(tmp_path / "loose"))
    trips = read_trips(spark, str(tmp_path / "loose"), keep_unknown=False)
    assert trips.dtypes == [
        (field.name, field.dataType.simpleString()) for field in TRIP_SCHEMA
    ]
    assert tuple(trips.first()) == ("7", *[None] * 9, 12)

    raw_df.drop("id").write.parquet(str(tmp_path / "nameless"))
    with pytest.raises(ValueError, match="needs an id"):
        read_trips(spark, str(tmp_path / "nameless"))


def test_exploration_writes_all_report_tables(spark, awkward_dir, tmp_path):
    run_exploration(
        spark, write_exports(awkward_dir, tmp_path / "in"), str(tmp_path / "report")
    )
    tables = ("summary", "histograms", "correlations")
    assert [
        read_table(spark, f"{tmp_path}/report/{name}").count() for name in tables
    ] == [9, 90, 81]
