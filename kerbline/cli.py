"""Command-line interface. Each subcommand's arguments are derived from its job's signature."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans import (
    backtest,
    cleaning,
    exploration,
    features,
    feed,
    ingestion,
    study,
    training,
    tuning,
    zoning,
)
from kerbline.session import build_session
from kerbline.sources.folders import clear_scratch
from kerbline.sources.stored import overwrite_table
from kerbline.streaming import feed as feed_streams
from kerbline.streaming import trips as trip_streams
from kerbline.streaming.runner import AVAILABLE_NOW, Pace


def run_report(
    spark: SparkSession, query: str, data_dir: str, output_path: str
) -> DataFrame:
    """Run a predefined query, such as 'exploration.speed_profile', and write the result."""
    return overwrite_table(
        pkgutil.resolve_name(f"kerbline.plans.{query}")(spark, data_dir), output_path
    )


COMMANDS = {
    "ingest": ingestion.run_ingestion,
    "explore": exploration.run_exploration,
    "clean": cleaning.run_cleaning,
    "remove-outliers": cleaning.run_outlier_removal,
    "scale": cleaning.run_scaling,
    "zones": zoning.run_zoning,
    "features": features.run_features,
    "split-features": features.run_split_features,
    "train": training.run_training,
    "select": training.run_selection,
    "evaluate": training.run_evaluation,
    "study": study.run_study,
    "tune": tuning.run_tuning,
    "backtest": backtest.run_backtest,
    "predict": study.run_prediction,
    "merge": feed.run_merge,
    "refresh": feed.run_refresh,
    "report": run_report,
    "stream-upserts": feed_streams.run_upserts,
    "stream-alerts": feed_streams.run_duration_alerts,
    "stream-zone-counts": feed_streams.run_zone_counts,
    "stream-trailing-counts": trip_streams.run_trailing_counts,
    "stream-speeds": trip_streams.run_speed_profile,
    "stream-scores": trip_streams.run_scoring,
    "stream-drift": trip_streams.run_drift_monitor,
}

_OPTION_TYPES = {
    **dict.fromkeys(
        ["candidates", "feature_sets", "features", "grid", "parameters"], json.loads
    ),
    "n_batches": int,
    "n_draws": int,
    "n_folds": int,
    "score": str,
    "zones_path": str,
}


def parse_args(
    argv: Sequence[str] | None = None,
) -> tuple[Callable[..., DataFrame], dict]:
    """Parse the command line and return the job function and its keyword arguments."""
    parser = argparse.ArgumentParser("kerbline", description="Trip analytics on Spark.")
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_arguments(subparser, job)
    kwargs = vars(parser.parse_args(argv))
    if "interval" in kwargs:
        kwargs["pace"] = Pace(kwargs.pop("files_per_batch"), kwargs.pop("interval"))
    return COMMANDS[kwargs.pop("command")], kwargs


def main(argv: Sequence[str] | None = None) -> None:
    job, kwargs = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            job(spark, **kwargs)
        finally:
            clear_scratch(spark)


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(parameter.name)
        elif default is AVAILABLE_NOW:
            parser.add_argument(
                "--files-per-batch", type=int, default=default.files_per_batch
            )
            parser.add_argument(
                "--interval", help="keep watching, such as every '1 minute'"
            )
        elif isinstance(default, bool):
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            parser.add_argument(
                option, type=_OPTION_TYPES[parameter.name], default=default
            )
