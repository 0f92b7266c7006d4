import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from kerbline.llm.queries import N_SHARDS, load, shuffled_shards
from kerbline.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    get_row_number,
    write_shards,
)
from tests.llm.corpora import collect_by_id, make_documents_df, with_conflicting_columns


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-3)
    indices = list(range(size))
    shuffled = permutation.forward(indices)
    assert sorted(shuffled) == permutation.backward(shuffled).tolist() == indices


def test_permutation_randomness_seeding_and_bounds():
    indices = np.arange(10_000)
    shuffled_a, shuffled_b = (
        FeistelPermutation(10_000, seed).forward(indices) for seed in (0, 1)
    )
    assert (
        np.abs(
            np.triu(
                np.corrcoef([indices, shuffled_a, shuffled_b, np.roll(shuffled_a, 1)]),
                1,
            )
        ).max()
        < 0.04
    )
    large_permutation = FeistelPermutation(10**18)
    assert large_permutation.backward(large_permutation.forward([10**18 - 1])) == [
        10**18 - 1
    ]
    with pytest.raises(ValueError, match="up to 10"):
        FeistelPermutation(10).forward([10])


def test_shard_assignment_is_invertible_and_independent_of_partitioning(spark):
    df = spark.range(500).selectExpr("id * 7 - 90 AS doc_id")
    assignments = collect_by_id(assign_shards(df, 7, seed=5), "shard", "slot")
    assert assignments == collect_by_id(
        assign_shards(df.repartition(3), 7, seed=5), "shard", "slot"
    )
    assert [
        get_row_number(*assignment, 500, 7, seed=5) for assignment in assignments
    ] == list(range(500))


def test_edge_case_rows(spark):
    docs = make_documents_df(
        spark, ["a", None, "", "b", "b", "c" * 10**6], [None, None, 0, 2, 2, -1]
    )
    sharded_df = assign_shards(with_conflicting_columns(docs), 4)
    assert collect_by_id(sharded_df, "row_no", "position") == [
        (n, "extra") for n in range(6)
    ]
    assert sorted(collect_by_id(sharded_df, "slot", "shard")) == [
        divmod(n, 4) for n in range(6)
    ]
    assert assign_shards(docs.limit(0), 4).collect() == []


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), 3), str(tmp_path / "out")
    )
    files = sorted((tmp_path / "out" / "shard=0").glob("*.parquet"))
    assert [
        slot for f in files for slot in pq.read_table(f)["slot"].to_pylist()
    ] == list(range(34))


def test_shuffled_shards_reports_sizes_checksums_and_assignments(spark, any_corpus):
    contents = [
        (t or "").encode()
        for t in collect_by_id(load(spark, any_corpus, "documents"), "text")
    ]
    rows = collect_by_id(
        shuffled_shards(spark, any_corpus), "size", "text_crc32", "slot", "shard", "law"
    )
    assert [row[:2] for row in rows] == [(len(c) + 8, zlib.crc32(c)) for c in contents]
    expected = Counter((*divmod(n, N_SHARDS), "rows") for n in range(len(rows)))
    assert Counter(row[2:] for row in rows) == expected


def test_shards_match_reference_feistel_network(spark):
    def mix64(value: int) -> int:
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * factor % 2**64
        return value

    def permute(index: int) -> int:
        left, right = divmod(index, 32)
        for round_no in range(1, 7):
            left, right = (
                right,
                left ^ mix64(right ^ mix64((mix64(7) + round_no) % 2**64)) % 32,
            )
        return (
            32 * right + left if 32 * right + left < 300 else permute(32 * right + left)
        )

    docs = make_documents_df(spark, [""] * 300, list(range(900, 0, -3)))
    assert collect_by_id(assign_shards(docs, 11, seed=7), "slot", "shard") == [
        divmod(permute(index), 11) for index in range(300)
    ]
