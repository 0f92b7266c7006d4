"""Base classes, param declarations and persistence for the estimators and transformers."""

import json
import pkgutil
from collections.abc import Callable, Mapping
from types import SimpleNamespace

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLWritable,
)
from pyspark.sql import DataFrame, SparkSession

from kerbline.sources.folders import write_file
from kerbline.sources.pointer import Output, Version


class StageParam(Param):
    """A `Param` that takes its name from its class attribute and stores its own default."""

    def __init__(self, doc: str, default=None):
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage whose params are passed as keyword arguments and persisted as metadata.

    Fitted DataFrames are stored in `tables`, under the names listed in `table_names`, and are
    saved as Parquet alongside the metadata.
    """

    table_names: tuple[str, ...] = ()

    def __init__(self, tables: Mapping[str, DataFrame] | None = None, **settings):
        super().__init__()
        self.tables = dict(tables or {})
        self._setDefault(**{param.name: param.default for param in self.params})
        self._set(**settings)

    @property
    def settings(self) -> SimpleNamespace:
        return SimpleNamespace(
            **{param.name: self.getOrDefault(param) for param in self.params}
        )

    def write(self) -> DefaultParamsWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StageReader(cls)


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        """Write the metadata file directly, since MLlib's writer runs a Python task per core."""
        stage, spark = self.instance, self.sparkSession
        metadata = {
            "class": f"{type(stage).__module__}.{type(stage).__name__}",
            "sparkVersion": spark.version,
            "uid": stage.uid,
            "paramMap": vars(stage.settings),
            "defaultParamMap": {},
        }
        write_file(spark, f"{path}/metadata/part-00000", json.dumps(metadata).encode())
        for name in stage.table_names:
            stage.tables[name].write.parquet(f"{path}/{name}")


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> Stage:
        stage = super().load(path)
        for name in stage.table_names:
            stage.tables[name] = self.sparkSession.read.parquet(f"{path}/{name}")
        return stage


class TableFunction(Stage, Transformer):
    """Wraps a DataFrame-to-DataFrame function, which is saved by name and so must be importable."""

    function = StageParam("the function, as 'module:name'")

    @classmethod
    def of(cls, func: Callable[[DataFrame], DataFrame]) -> "TableFunction":
        if "<" in func.__qualname__:
            raise ValueError(
                "A stage needs a module-level function, not a lambda or a closure."
            )
        return cls(function=f"{func.__module__}:{func.__qualname__}")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return pkgutil.resolve_name(self.settings.function)(dataset)


class SelectColumns(Stage, Transformer):
    """Selects the listed columns in the given order."""

    columns = StageParam("the columns to keep")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.select(*self.settings.columns)


class DropColumns(Stage, Transformer):
    """Drops the listed columns, ignoring any that are missing."""

    columns = StageParam("the columns to drop")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*self.settings.columns)


def save_model(
    spark: SparkSession, model: MLWritable, path: str, label: str = "model"
) -> None:
    """Atomically save `model` to `path`. An interrupted save leaves the previous model intact."""
    output = Output(spark, path)
    folder = output.new_folder()
    model.write().session(spark).save(folder.path)
    output.point_to(Version(label, [folder.name]))


def load_model(spark: SparkSession, path: str) -> Transformer:
    """Load the latest model or fitted pipeline saved at `path`."""
    [folder] = Output(spark, path).paths()
    return DefaultParamsReader.loadParamsInstance(folder, spark)


def save_and_reload(spark: SparkSession, model: MLWritable, path: str) -> Transformer:
    save_model(spark, model, path)
    return load_model(spark, path)
