"""Row keys, temporary storage for intermediate results, and skew-resistant joins."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    md5,
    pmod,
    sequence,
    unhex,
    xxhash64,
)

from kerbline.llm.bloom import split_by_bloom_filter
from kerbline.operators.joins import measure_bytes
from kerbline.sources.folders import OwnFolder, new_scratch_folder

BROADCAST_BYTES = 32 * 2**20


def row_key(docs: DataFrame) -> Column:
    """Return a 16-byte surrogate key that identifies documents even with null or duplicate ids.

    Rows share a key only if both `doc_id` and `text` are equal.
    """
    parts = docs["doc_id"].cast("string"), xxhash64(docs["text"])
    return unhex(md5(concat_ws(":", *parts)))


class TempWorkspace:
    """Materializes intermediate tables in shared storage, where they survive executor loss.

    The tables are deleted when the `with` block exits, so persist the final result elsewhere.
    """

    def __init__(self):
        self._folders: list[OwnFolder] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for folder in self._folders:
            folder.remove()

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back to truncate its lineage."""
        spark = df.sparkSession
        folder = new_scratch_folder(spark, label)
        self._folders.append(folder)
        df.write.parquet(folder.path)
        return spark.read.schema(df.schema).parquet(folder.path)


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Hint a broadcast join if a materialized table fits in `max_bytes`, else a sort-merge join.

    `max_bytes` defaults to `BROADCAST_BYTES`.
    """
    is_small = measure_bytes(df) <= (max_bytes or BROADCAST_BYTES)
    return broadcast(df) if is_small else df.hint("merge")


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_source: Column, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if `lookup` is small enough, otherwise fall back to `salted_join`."""
    if measure_bytes(lookup) <= BROADCAST_BYTES:
        return df.join(broadcast(lookup), key, how)
    return salted_join(df, lookup, key, salt_source, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_source: Column, how: str = "inner"
) -> DataFrame:
    """Join `df` to a materialized `lookup` whose `n_rows` column is the row count of `df` per `key`.

    A hot key, with more rows than an average partition, is salted by a hash of `salt_source` across
    as many tasks as it needs. There are always fewer hot keys than partitions, so they are safe to
    broadcast.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_partition = (lookup.agg(F.sum("n_rows")).first()[0] or 1) / n_partitions
    lookup = lookup.withColumn("n_salts", ceil(col("n_rows") / rows_per_partition))
    hot_keys = lookup.filter("n_salts > 1").select(key, "n_salts").distinct()
    salt = pmod(xxhash64(salt_source), coalesce("n_salts", lit(1)))
    df = df.join(broadcast(hot_keys), key, "left").withColumn("salt", salt)
    lookup = lookup.withColumn("salt", explode(sequence(lit(0), col("n_salts") - 1)))
    joined = df.drop("n_salts").join(
        lookup.drop("n_salts").hint("merge"), [key, "salt"], how
    )
    return joined.drop("salt")


def join_texts(
    texts: DataFrame,
    lookup: DataFrame,
    how: str = "inner",
    keys: Sequence[str] = ("row_key",),
) -> DataFrame:
    """Join `texts` to a materialized `lookup` covering a subset of them.

    Supports 'inner', 'left', 'semi' and 'anti' joins. A small lookup is broadcast. For a larger one,
    a Bloom filter on the first join key is broadcast instead, so only texts that may match are
    shuffled. The rest stay in the tasks that read them.
    """
    if measure_bytes(lookup) <= BROADCAST_BYTES:
        return texts.join(broadcast(lookup), list(keys), how)
    candidates, unmatched = split_by_bloom_filter(texts, lookup, keys[0])
    joined = candidates.join(lookup.hint("merge"), list(keys), how)
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def join_documents(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Run `join_texts` on the lookup's `row_key`, computing the key for `docs` on the fly."""
    key = unique_column_name(docs, lookup)
    keyed = docs.withColumn(key, row_key(docs))
    return join_texts(keyed, lookup.withColumnRenamed("row_key", key), how, [key]).drop(
        key
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` against the materialized table `excluded` on `row_key`, keeping all columns."""
    return join_documents(docs, excluded.select("row_key"), "anti")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing columns with the same names."""
    temp_col = unique_column_name(df)
    # The generator blocks predicate pushdown, so filtering on a field does not recompute the struct.
    df = df.withColumn(temp_col, explode(array(struct_col)))
    names = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in names}).drop(temp_col)


def unique_column_name(*dfs: DataFrame) -> str:
    """Return a column name that does not exist in any of the DataFrames."""
    return "_" * (1 + max(len(name) for df in dfs for name in df.columns))
