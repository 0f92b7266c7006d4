"""Incrementally maintain an aggregate as trips are inserted and updated."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kerbline.operators.frames import sum_nonzero_by_key
from kerbline.operators.versions import (
    latest_in_buckets,
    compute_net_changes,
    open_version_table,
)
from kerbline.sources.stored import BUCKET, BatchedTable, BucketedTable


class RunningTotals(BucketedTable):
    """Persisted sums grouped by `keys` and bucketed by the last key.

    The latest batch ID is committed atomically with the sums that include it.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path, col(keys[-1]), keys, min_buckets=1)
        self._keys = list(keys)

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Add the signed deltas of the next batch. Replaying the latest batch is a no-op."""
        if self.is_new(batch_id):
            group_keys = [BUCKET, *self._keys]
            self.merge(
                sum_nonzero_by_key(deltas, self._keys),
                lambda df: sum_nonzero_by_key(df, group_keys),
                batch_id,
            )


class RunningAggregate:
    """Persisted totals over the latest version of each trip.

    Each batch of messages gets the next batch ID and is compared with `versions`, reading only the
    buckets that hold its trip ids. The net changes are written to `changes` under that batch ID:
    new versions with `sign` 1 and superseded versions with -1. They are then applied to `totals`
    and finally to `versions`, each of which records the batch ID. This allows recovery from a
    failure between any two writes, regardless of the next run's input, and makes redelivered
    messages a no-op.

    `get_initial_versions` is called only if the version table does not exist yet. `aggregate_fn`
    converts signed versions to deltas by `keys`.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        get_initial_versions: Callable[[], DataFrame],
        aggregate_fn: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
    ):
        self.totals = RunningTotals(spark, f"{base_path}/totals", keys)
        self._versions = open_version_table(spark, f"{base_path}/versions")
        self._changes = BatchedTable(spark, f"{base_path}/changes")
        self._tally = aggregate_fn
        if not self._versions.exists():
            self._versions.load(get_initial_versions(), 0)
        if not self.totals.exists():
            self.totals.load(
                aggregate_fn(self._versions.read().withColumn("sign", lit(1))), 0, 1
            )
        if self._changes.has(self._next_batch):
            self._finish_batch()

    def apply(self, messages: DataFrame) -> None:
        """Upsert a batch of messages and update the totals."""
        stored_versions = self._versions.read_buckets(
            self._versions.buckets_of(messages)
        )
        self._changes.append(
            compute_net_changes(stored_versions, messages), self._next_batch
        )
        self._finish_batch()

    @property
    def _next_batch(self) -> int:
        return self._versions.label + 1

    def _finish_batch(self) -> None:
        batch_id = self._next_batch
        changes = self._changes.read_batch(batch_id)
        self.totals.add(self._tally(changes), batch_id)
        self._versions.merge(
            changes.filter("sign = 1").drop("sign"), latest_in_buckets, batch_id
        )
