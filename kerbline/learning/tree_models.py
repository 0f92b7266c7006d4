"""Base classes for tree estimators and models, covering feature binning and scoring."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, get

from kerbline.functions.values import constant_array
from kerbline.learning.arrays import vectors_to_matrix
from kerbline.learning.binning import compute_bin_edges, to_bins
from kerbline.learning.metrics import PREDICTION_COL
from kerbline.learning.nodes import assemble_trees
from kerbline.learning.regressor import Regressor
from kerbline.learning.splits import Split, compute_label_stats
from kerbline.learning.training_set import TrainingSet
from kerbline.learning.trees import NODE_DTYPE
from kerbline.session import distribute_package, run_concurrently, with_session_settings
from kerbline.stages.base import StageParam, Stage

# Sequentially trained ensembles keep their trees in memory and are broadcast for scoring.
MAX_ENSEMBLE_BYTES = 512 * 2**20
# Whole-stage codegen reads all features in one method, and the JVM does not JIT-compile methods
# over 8,000 bytes. Setting this limit makes Spark fall back to smaller methods for wide tables.
MAX_FUSED_FEATURES = 16
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": 8000}


class TreeRegressor(Regressor):
    """Base estimator for trees that split on quantile-binned features."""

    max_bins = StageParam(
        "bins per feature, one of them for missing values; at most 256", 64
    )

    reads_own_columns = True
    # Whether each tree depends on the per-row predictions of the previous trees.
    keeps_scores = True

    @property
    def _bits(self) -> int:
        return (self.settings.max_bins - 1).bit_length()

    def _binned(
        self, df: DataFrame, splits: Sequence[Split], n_models: int
    ) -> TrainingSet:
        """Build a single binned training set containing every column used by any of the splits."""
        features = self.settings.features
        max_bins = self.settings.max_bins
        if not 3 <= max_bins <= 256:
            raise ValueError(f"max_bins must lie between 3 and 256, not at {max_bins}.")
        columns = list(
            dict.fromkeys(name for split in splits for name in split.columns(features))
        )
        train_df = self._training_rows(df, columns)
        if len(columns) > MAX_FUSED_FEATURES:
            train_df = with_session_settings(train_df, _CODEGEN_CONF)
        stats, edges = run_concurrently(
            df.sparkSession,
            lambda: compute_label_stats(train_df, "label"),
            lambda: compute_bin_edges(
                train_df.select(train_df.columns[3:]), max_bins - 1
            ),
        )
        return TrainingSet(train_df, stats, columns, edges, n_models, self.keeps_scores)


class TreeModel(Stage, Model):
    """Base model that stores its trees as a table of `nodes`, saved as plain Parquet."""

    features = StageParam("the input columns")
    edges = StageParam("each feature's bin borders")

    table_names = ("trees",)

    def splits(self) -> DataFrame:
        """Return the split nodes with their `feature` name and `threshold`.

        Values above the threshold go to the right child. The threshold is null for splits that only
        separate missing values from the rest.
        """
        feature_names = constant_array(self.settings.features, "string")
        bin_edges = constant_array(self.settings.edges, "array<double>")[col("feature")]
        threshold = get(bin_edges, col("cut") - 1)
        splits_df = (
            self.tables["trees"].filter("step > 0").withColumn("threshold", threshold)
        )
        return splits_df.withColumn("feature", feature_names[col("feature")]).drop(
            "cut", "is_bud"
        )

    def _inputs(self) -> list[Column]:
        return [col(name).cast("double") for name in self.settings.features]

    def _scored(
        self,
        dataset: DataFrame,
        predict_fn: Callable[[list[np.ndarray], np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Add `predict_fn(trees, bins)` as the prediction column, for trees of bounded depth."""
        distribute_package(dataset.sparkSession)
        trees = assemble_trees(self.tables["trees"].toArrow())
        broadcast_trees = dataset.sparkSession.sparkContext.broadcast(trees)
        edges = [np.array(feature_edges) for feature_edges in self.settings.edges]

        @arrow_udf("double")
        def score(features: pa.Array) -> pa.Array:
            return pa.array(
                predict_fn(
                    broadcast_trees.value, to_bins(vectors_to_matrix(features), edges)
                )
            )

        return dataset.withColumn(PREDICTION_COL, score(array(*self._inputs())))


def validate_ensemble_size(n_trees: int, max_depth: int) -> None:
    """Fail fast if the ensemble size is invalid or its trees could exceed `MAX_ENSEMBLE_BYTES`."""
    if min(n_trees, max_depth) < 1:
        raise ValueError("Boosting needs one or more trees of depth 1 or more.")
    if n_trees * 2 ** (max_depth + 1) * NODE_DTYPE.itemsize > MAX_ENSEMBLE_BYTES:
        raise ValueError(
            f"{n_trees} boosted trees of depth {max_depth} may be too large to hold."
        )


def select_longest_variants(variants: Sequence) -> tuple[list, list[int]]:
    """Return the variants to train and, for each input variant, the index of the one covering it.

    A shorter ensemble is a prefix of a longer one, so among variants that differ only in `n_trees`,
    only the longest needs to be trained.
    """
    group_keys = [repr({**vars(variant), "n_trees": None}) for variant in variants]
    longest = {}
    for key, variant in zip(group_keys, variants):
        if key not in longest or variant.n_trees > longest[key].n_trees:
            longest[key] = variant
    return list(longest.values()), [list(longest).index(key) for key in group_keys]
