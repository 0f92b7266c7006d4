"""Tests for row numbering, folds, sampling and train/validation splits."""

import math

import pytest
from pyspark.sql.functions import spark_partition_id
from kerbline.operators import ordering, sampling
from kerbline.operators.ordering import KeyRanges, with_row_number
from kerbline.operators.sampling import held_out, sample_rows
from kerbline.plans.selections import sample_trips, train_valid_split
from kerbline.sources.tables import load_table
from tests.support import assert_same_rows, column

N_ROWS = 9000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with unsorted ids in which a third of the rows share one `key`."""
    return spark.range(N_ROWS).selectExpr(
        "if(id % 3 = 0, 500, id % 1000) AS key", "md5(string(id)) AS id"
    )


@pytest.mark.parametrize("rows_per_range", [10**6, 150])
def test_row_numbering_avoids_partition_skew(skewed, monkeypatch, rows_per_range):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", rows_per_range)
    ranges = KeyRanges(skewed, ["key", "id"])
    result = (
        ranges.number(skewed, "row_no")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert result.row_no.tolist() == list(range(1, N_ROWS + 1))
    assert result.sort_values(["key", "id"]).row_no.is_monotonic_increasing
    assert result.task.value_counts().max() < 2 * N_ROWS / ranges.n_ranges


@pytest.mark.parametrize("first", [1, 2500, N_ROWS + 1])
def test_row_numbering_limits_to_first_n_rows(skewed, first):
    actual = column(with_row_number(skewed, ["id"], first=first), "id", order="row_no")
    assert actual == column(skewed, "id")[:first]


def test_row_numbering_handles_empty_input(skewed):
    assert with_row_number(skewed.limit(0), ["id"]).count() == 0


@pytest.mark.parametrize("size", [0, 1, 4321, N_ROWS, N_ROWS + 5])
def test_sample_size_is_exact(skewed, size):
    assert sample_rows(skewed, size).count() == min(size, N_ROWS)


def test_sample_depends_only_on_seed(skewed, monkeypatch):
    sampled_ids = column(sample_rows(skewed, 700), "id")
    assert column(sample_rows(skewed, 700, seed=1), "id") != sampled_ids
    monkeypatch.setattr(sampling, "BITS_PER_PASS", 3)
    monkeypatch.setattr(sampling, "MAX_SORTED_ROWS", 30)
    assert column(sample_rows(skewed.repartition(3, "key"), 700), "id") == sampled_ids


@pytest.mark.parametrize(("n_rows", "n_held_out"), [(1, 1), (15, 3), (16, 4)])
def test_held_out_size_is_rounded_up(spark, n_rows, n_held_out):
    df = spark.range(n_rows)
    assert df.where(held_out(df)).count() == n_held_out


def test_trip_sample_is_uniform_over_ids_and_time(spark, either_dir):
    trips = load_table(spark, either_dir, "trips")
    sample = sample_trips(spark, either_dir)
    assert_same_rows(sample, trips.join(sample, "id", "semi"))
    for order in ("id", "pickup_datetime NULLS LAST"):
        quartiles = trips.selectExpr(
            "id", f"ntile(4) OVER (ORDER BY {order}) AS quarter"
        )
        counts = column(
            quartiles.join(sample, "id").groupBy("quarter").count(), "count", "quarter"
        )
        assert sum(counts) == 1000
        assert all(200 <= count <= 300 for count in counts)


def test_validation_split_is_20_percent_and_uniform_over_ids(spark, either_dir):
    is_validation = [
        name == "valid"
        for name in column(train_valid_split(spark, either_dir), "subset")
    ]
    decile_size = len(is_validation) // 10
    assert sum(is_validation) == math.ceil(len(is_validation) / 5)
    assert all(
        0.16 < sum(is_validation[n * decile_size :][:decile_size]) / decile_size < 0.24
        for n in range(10)
    )
