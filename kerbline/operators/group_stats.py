"""Compute mean speed, mean log duration and trip counts per group, and join them to trips."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from kerbline.functions.geometry import coordinate_bin_index
from kerbline.functions.values import log_duration, trip_speed
from kerbline.operators.frames import sum_nonzero_by_key
from kerbline.operators.joins import estimate_fixed_width_bytes, lookup_join

KeySets = Mapping[str, Sequence[str]]

SPEED = "avg_speed_h"
LOG_DURATION = "log_trip_duration"

# Keys whose group means are computed without a minimum support threshold.
MEAN_KEYS = (
    "pickup_hour",
    "pickup_date",
    "pickup_dt_bin",
    "pickup_week_hour",
    "pickup_cluster",
    "dropoff_cluster",
)
# Fine-grained key sets, whose groups are kept only if they have more than MIN_SUPPORT trips.
MIN_SUPPORT_KEY_SETS = {
    "cell": ("center_lat_bin", "center_long_bin"),
    "hour_cell": ("pickup_hour", "center_lat_bin", "center_long_bin"),
    "hour_pickup_cluster": ("pickup_hour", "pickup_cluster"),
    "hour_dropoff_cluster": ("pickup_hour", "dropoff_cluster"),
    "pickup_dropoff_cluster": ("pickup_cluster", "dropoff_cluster"),
}
MIN_SUPPORT = 100

GROUP_KEY_COLUMNS = ("key_set", "key_value")

# Keys with low combined cardinality, so any subset can be rolled up from a single aggregate.
_KEY_FAMILIES = (
    {
        "pickup_date",
        "pickup_dt_bin",
        "pickup_hour",
        "pickup_week_hour",
        "pickup_weekday",
    },
    {"pickup_hour", "pickup_cluster", "dropoff_cluster"},
    {"pickup_hour", "center_lat_bin", "center_long_bin"},
)
_CELL_SOURCE_COLUMNS = {
    "center_lat_bin": "center_latitude",
    "center_long_bin": "center_longitude",
}
# SQL expressions for a trip's contribution to each group total.
_TOTAL_EXPRESSIONS = {
    "n_trips": "weight",
    "speed_sum": f"{SPEED} * weight",
    "speed_count": f"if({SPEED} IS NULL, 0, weight)",
    "log_sum": f"{LOG_DURATION} * weight",
    "log_count": f"if({LOG_DURATION} IS NULL, 0, weight)",
}


def single_key_sets(keys: Sequence[str]) -> dict[str, tuple[str]]:
    """Return a single-column key set for each key."""
    return {key: (key,) for key in keys}


def with_targets(trips: DataFrame) -> DataFrame:
    """Add the target columns that are averaged per group: trip speed and log duration."""
    return trips.withColumns({SPEED: trip_speed(), LOG_DURATION: log_duration()})


def compute_group_totals(
    targets: DataFrame, key_sets: KeySets, weight: str = "1", within: Sequence[str] = ()
) -> DataFrame:
    """Compute additive totals per `key_set` and `key_value` for all key sets in one scan.

    Trips are aggregated once per key family, and each key set is rolled up from those sums. Groups
    with a null key are dropped. A `weight` of -1 retracts a trip from earlier totals, and `within`
    lists additional grouping columns.
    """
    grain_by_key_set = _resolve_grains(key_sets)
    grains = sorted(set(grain_by_key_set.values()))
    keys = sorted({key for grain in grains for key in grain})
    keyed = targets.withColumns(
        {"weight": F.expr(weight), **{key: _key(key) for key in keys}}
    )
    sums = keyed.groupingSets(
        [[*within, *grain] for grain in grains], *within, *keys
    ).agg(
        F.grouping_id().alias("grain"),
        *(
            F.expr(f"sum({expr}) AS {name}")
            for name, expr in _TOTAL_EXPRESSIONS.items()
        ),
    )

    def build_stack_entry(name: str) -> str:
        grouping_id = sum(
            1 << bit
            for bit, key in enumerate(keys[::-1])
            if key not in grain_by_key_set[name]
        )
        key_value_sql = " || ',' || ".join(f"string({key})" for key in key_sets[name])
        return f"'{name}', if(grain = {grouping_id}, {key_value_sql}, NULL)"

    stack_sql = f"stack({len(key_sets)}, {', '.join(map(build_stack_entry, key_sets))})"
    groups = sums.selectExpr(
        f"{stack_sql} AS (key_set, key_value)", *within, *_TOTAL_EXPRESSIONS
    )
    return sum_nonzero_by_key(
        groups.filter("key_value IS NOT NULL"), [*GROUP_KEY_COLUMNS, *within]
    )


def totals_to_means(totals: DataFrame) -> DataFrame:
    """Convert totals to the trip count, mean speed and mean log duration of each non-empty group."""
    return totals.filter("n_trips > 0").selectExpr(
        "key_set",
        "key_value",
        "n_trips",
        f"try_divide(speed_sum, speed_count) AS {SPEED}",
        f"try_divide(log_sum, log_count) AS {LOG_DURATION}",
    )


def compute_group_statistics(
    trips: DataFrame, key_sets: KeySets, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Build the lookup table for `key_sets`, dropping low-support groups of fine-grained sets."""
    is_low_support = col("key_set").isin(*MIN_SUPPORT_KEY_SETS) & (
        col("n_trips") <= min_support
    )
    return totals_to_means(compute_group_totals(with_targets(trips), key_sets)).filter(
        ~is_low_support
    )


def feature_names(key_set: str) -> dict[str, str]:
    """Map each statistic of a key set to its feature column name."""
    if key_set in MIN_SUPPORT_KEY_SETS:
        suffix = "_".join(MIN_SUPPORT_KEY_SETS[key_set])
        return {SPEED: f"{SPEED}_{suffix}", "n_trips": f"cnt_{suffix}"}
    return {stat: f"{stat}_gby_{key_set}" for stat in (SPEED, LOG_DURATION)}


def join_group_statistics(
    trips: DataFrame, statistics: DataFrame, key_sets: KeySets
) -> DataFrame:
    """Left join each key set's statistics to the trips. Null and unmatched keys yield nulls.

    `statistics` is read once per key set, so it should be materialized.
    """
    n_groups = dict(statistics.groupBy("key_set").count().collect())
    key_exprs = {key: _key(key) for key_names in key_sets.values() for key in key_names}
    dtypes = dict(trips.withColumns(key_exprs).dtypes)
    for key_set, key_names in key_sets.items():
        columns = [
            f"try_cast(split_part(key_value, ',', {position}) AS {dtypes[key]}) AS {key}"
            for position, key in enumerate(key_names, start=1)
        ]
        columns += [
            f"{stat} AS {name}" for stat, name in feature_names(key_set).items()
        ]
        lookup = statistics.filter(f"key_set = '{key_set}'").selectExpr(*columns)
        size_bytes = estimate_fixed_width_bytes(n_groups.get(key_set, 0), len(columns))
        trips = lookup_join(
            trips,
            lookup,
            {key: key_exprs[key] for key in key_names},
            lookup_bytes=size_bytes,
        )
    return trips


def compute_lookup_coverage(
    all_trips: DataFrame, train_condition: str, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Count `n_trips` and `n_missing` per fine-grained key set and `split`.

    A trip is missing if it is in no group with enough support. Only splits that match the SQL
    predicate `train_condition` count towards support. The result is derived from group sizes, so
    no trip-level join is needed.
    """
    group_sizes = compute_group_totals(
        with_targets(all_trips), MIN_SUPPORT_KEY_SETS, within=["split"]
    )
    support_sql = (
        f"sum(if({train_condition}, n_trips, 0)) OVER (PARTITION BY key_set, key_value)"
    )
    matched_counts = group_sizes.selectExpr(
        "key_set",
        "split",
        "0L AS n_trips",
        f"if({support_sql} > {min_support}, n_trips, 0) AS n_found",
    )
    exploded_key_sets = explode(lit(list(MIN_SUPPORT_KEY_SETS)))
    split_counts = all_trips.groupBy("split").agg(
        count("*").alias("n_trips"), lit(0).alias("n_found")
    )
    return (
        matched_counts.unionByName(
            split_counts.withColumn("key_set", exploded_key_sets)
        )
        .groupBy("key_set", "split")
        .agg(
            F.expr("sum(n_trips) AS n_trips"),
            F.expr("sum(n_trips - n_found) AS n_missing"),
        )
    )


def _key(name: str) -> Column:
    """Return a key's expression. Coordinate bins use integer indices to avoid comparing doubles."""
    return (
        coordinate_bin_index(_CELL_SOURCE_COLUMNS[name])
        if name in _CELL_SOURCE_COLUMNS
        else col(name)
    )


def _resolve_grains(key_sets: KeySets) -> dict[str, tuple[str, ...]]:
    """Map each key set to its aggregation grain: all used keys of the first family covering it."""
    family_by_key_set = {
        name: frozenset(
            next((family for family in _KEY_FAMILIES if family.issuperset(keys)), keys)
        )
        for name, keys in key_sets.items()
    }
    used_keys = {family: set() for family in family_by_key_set.values()}
    for name, keys in key_sets.items():
        used_keys[family_by_key_set[name]].update(keys)
    return {
        name: tuple(sorted(used_keys[family]))
        for name, family in family_by_key_set.items()
    }
