import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from kerbline.llm.bloom import split_by_bloom_filter
from kerbline.llm.components import connected_components
from kerbline.llm.tables import (
    TempWorkspace,
    broadcast_or_salted_join,
    join_documents,
    row_key,
)
from kerbline.operators.frames import create_small_dataframe
from tests.llm.corpora import collect_by_id, make_documents_df, with_conflicting_columns
from tests.support import assert_same_rows, sql_setting


def test_row_key_is_unique_per_id_and_text(spark):
    docs = make_documents_df(
        spark, ["a", "a", "b", "a", None, "", None], [1, 1, 1, None, 1, 1, None]
    )
    assert docs.select(row_key(docs)).distinct().count() == 6


def test_workspace_removes_tables_on_exit(spark):
    with TempWorkspace() as workspace:
        [file] = workspace.store(spark.range(3).coalesce(1), "numbers").inputFiles()
        assert Path(urlparse(file).path).exists()
    assert not Path(urlparse(file).path).parent.exists()


def test_salted_join_spreads_hot_key_across_partitions(spark, no_broadcasts):
    df = spark.range(9000).withColumn("key", expr("IF(id % 3 = 0, -1, id % 500)"))
    lookup_df = df.filter("key < 400").groupBy("key").agg(count("*").alias("n_rows"))
    with (
        sql_setting(spark, "spark.sql.adaptive.enabled", "false"),
        sql_setting(spark, "spark.sql.shuffle.partitions", "40"),
    ):
        joined_df = broadcast_or_salted_join(df, lookup_df, "key", col("id"), "left")
        partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
        assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    assert max(row["count"] for row in partition_sizes) < 1000


@pytest.mark.parametrize(
    "filter_bytes, least, most",
    [(2**20, 5000, 5900), (4800, 9000, 17_000), (960, 50_000, 50_000)],
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, filter_bytes, least, most
):
    monkeypatch.setattr("kerbline.llm.bloom.FILTER_BYTES", filter_bytes)
    df = spark.range(50_000)
    splits = split_by_bloom_filter(df, spark.range(5000), "id")
    candidate_ids, unmatched_ids = (
        split.toArrow()["id"].to_pylist() for split in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(50_000))
    assert (
        set(range(5000)) <= set(candidate_ids) and least <= len(candidate_ids) <= most
    )


@pytest.mark.parametrize("budget", [0, 2**20])
def test_join_documents_with_and_without_bloom_filter(spark, monkeypatch, budget):
    monkeypatch.setattr("kerbline.llm.tables.BROADCAST_BYTES", budget)
    base_docs = make_documents_df(
        spark, [None, "a", "a", "b", "", None], [None, 1, 1, 1, 2, 3]
    )
    docs = with_conflicting_columns(base_docs)
    matched_docs = base_docs.filter("doc_id IS NULL OR text = 'a'")
    with TempWorkspace() as workspace:
        notes = matched_docs.select(
            row_key(matched_docs).alias("row_key"), lit(7).alias("note")
        ).distinct()
        notes = workspace.store(notes, "notes")
        inner, left, semi, anti = (
            join_documents(docs, notes, how)
            for how in ("inner", "left", "semi", "anti")
        )
        assert semi.columns == anti.columns == docs.columns
        assert inner.columns == left.columns == [*docs.columns, "note"]
        assert (
            collect_by_id(inner, "text")
            == collect_by_id(semi, "text")
            == [None, "a", "a"]
        )
        assert collect_by_id(anti, "text") == ["b", "", None]
        assert collect_by_id(left, "note") == [7, None, 7, 7, None, None]


def test_connected_components_of_chains_stars_and_cycles(spark):
    nodes = random.Random(1).sample(range(1000), 90)
    chain = nodes[:40]
    star = nodes[40:70]
    cycle = nodes[70:]
    edges = [*zip(chain, chain[1:]), *((max(star), leaf) for leaf in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1]), (cycle[1], cycle[0])]
    with TempWorkspace() as workspace:
        components_df = connected_components(
            create_small_dataframe(spark, edges, "node long, other long"), workspace
        )
        roots = sorted(map(tuple, components_df.collect()))
    assert roots == sorted(
        (node, min(group)) for group in (chain, star, cycle) for node in group
    )
