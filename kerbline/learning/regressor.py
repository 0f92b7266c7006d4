"""Base class for the library's regression estimators."""

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from types import SimpleNamespace

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kerbline.functions.values import number_sql
from kerbline.learning.splits import FOLD_COL, Split
from kerbline.operators.sampling import DEFAULT_SEED, ticket
from kerbline.schema import LABEL, PRE_TRIP_FEATURES
from kerbline.session import distribute_package
from kerbline.stages.base import StageParam, Stage

CandidateParams = Mapping[str, object]


class Regressor(Stage, Estimator):
    """An estimator over named columns that trains many hyperparameter candidates in shared passes.

    `tunable` lists the params that may differ between candidates, and `reads_own_columns` indicates
    whether splits with split-specific feature columns can also share passes.
    """

    features = StageParam("the input columns", PRE_TRIP_FEATURES)
    label = StageParam("the column to predict", LABEL)
    key = StageParam("a column that identifies a row", "id")
    seed = StageParam("the random seed", DEFAULT_SEED)

    tunable: frozenset[str] = frozenset()
    reads_own_columns = False

    @abstractmethod
    def held_out_errors(
        self,
        data: DataFrame,
        splits: Sequence[Split],
        candidates: Sequence[CandidateParams],
        scores: Sequence[str],
    ) -> np.ndarray:
        """Return mean losses by candidate, split and metric. `data` must have a `fold` column."""

    def _variant(self, candidate: CandidateParams) -> SimpleNamespace:
        return SimpleNamespace(**{**vars(self.settings), **candidate})

    def _training_rows(self, data: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Select fold, sampling key, label and features (or `columns`, if given) of labelled rows."""
        distribute_package(data.sparkSession)
        settings = self.settings
        feature_cols = columns or settings.features
        feature_exprs = (
            f"{number_sql(name)} AS x{i}" for i, name in enumerate(feature_cols)
        )
        return data.select(
            col(FOLD_COL).cast("int"),
            ticket([settings.key], settings.seed).alias("ticket"),
            *map(expr, [f"{number_sql(settings.label)} AS label", *feature_exprs]),
        ).filter("label IS NOT NULL")
