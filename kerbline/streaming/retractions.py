"""Convert a stream of trip versions into a changelog with retractions, using Spark's state store."""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, pmod, struct, to_json, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kerbline.functions.clock import epoch_seconds
from kerbline.session import distribute_package

# Python is called once per state key per batch, so ids are hashed into this many buckets. The
# bucket count must not change over the lifetime of a stream.
STATE_BUCKETS = 2**13

_STATE_FIELD_TYPES = {
    "id": "string",
    "second": "long",
    "message_id": "long",
    "content": "string",
}


def build_changelog(
    messages: DataFrame, columns: Sequence[str], n_buckets: int = STATE_BUCKETS
) -> DataFrame:
    """Emit the `columns` of each new latest version with `sign` 1, and retract the old one with -1.

    Summing `sign` grouped by any of the columns counts trips by their latest message. The state
    holds that message's ordering key and `columns` per id. It never expires, so corrections may
    arrive at any time. Stale or duplicate messages emit no rows, and neither do corrections that
    leave the `columns` unchanged. The state is split into `n_buckets` hash buckets, and a batch
    reads only the buckets that its ids hash to.
    """
    distribute_package(messages.sparkSession)
    state_columns = (
        epoch_seconds("received_at"),
        "message_id",
        to_json(struct(*columns)),
    )
    versions = messages.select(col("id").cast("string"), *state_columns).toDF(
        *_STATE_FIELD_TYPES
    )
    changes = (
        versions.mapInPandas(_deduplicate_batches, versions.schema)
        .withColumn("bucket", pmod(xxhash64("id"), n_buckets))
        .groupBy("bucket")
        .applyInPandasWithState(
            _update_bucket_state,
            "content string, sign long",
            ", ".join(
                f"{name} array<{data_type}>"
                for name, data_type in _STATE_FIELD_TYPES.items()
            ),
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    parsed_content = from_json("content", messages.select(*columns).schema)
    return changes.withColumn("content", parsed_content).select("content.*", "sign")


def _deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest version per id in each Arrow batch, to limit skew from hot keys."""
    for batch in batches:
        yield batch.sort_values(["second", "message_id"]).drop_duplicates(
            "id", keep="last"
        )


def _update_bucket_state(
    _, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update one bucket's state (an array per field of `_STATE_FIELD_TYPES`) and emit its changes."""
    latest_by_id = {version[0]: version for version in zip(*(state.getOption or ()))}
    previous_by_id = {}
    for batch in batches:
        for version in zip(*(batch[name].tolist() for name in _STATE_FIELD_TYPES)):
            existing = latest_by_id.get(trip_id := version[0])
            if not existing or version[1:-1] > existing[1:-1]:
                previous_by_id.setdefault(trip_id, existing)
                latest_by_id[trip_id] = version
    if previous_by_id:
        state.update(tuple(map(list, zip(*latest_by_id.values()))))
    changes = []
    for trip_id, previous in previous_by_id.items():
        if not previous or latest_by_id[trip_id][-1] != previous[-1]:
            retraction = [(previous[-1], -1)] if previous else []
            changes += [*retraction, (latest_by_id[trip_id][-1], 1)]
    if changes:
        yield pd.DataFrame(changes, columns=["content", "sign"])
