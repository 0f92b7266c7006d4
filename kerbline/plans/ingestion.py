"""Jobs that ingest raw CSV exports into a typed table and quarantine malformed lines."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when

from kerbline.operators.frames import cached
from kerbline.schema import LINE_SCHEMA, TRIP_SCHEMA
from kerbline.session import run_concurrently
from kerbline.sources.csv_exports import ACCEPTED, BLANK, Exports, assign_line_numbers
from kerbline.sources.folders import materialize, new_scratch_path
from kerbline.sources.stored import BATCH, BatchedTable
from kerbline.sources.tables import (
    is_table_path,
    list_exports,
    load_table,
    open_exports,
    table_path,
)
from kerbline.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    run_foreach_batch,
    stream_files,
)


def run_ingestion(
    spark: SparkSession, input_path: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Ingest new CSV files into the `trips` and `quarantine` tables and return all ingested trips.

    Files are discovered by a checkpointed stream. Each batch is recorded in the `files` manifest
    table, then appended to each of the other two atomically and exactly once. The job can therefore
    be rerun after an interruption, or as files arrive, without losing or duplicating rows and
    without rescanning the trips already ingested.

    Finally, the job reconciles all input files against the manifest. It fails if a file has changed
    since its rows were ingested, and ingests files that had no rows yet when the stream saw them.
    This step also discovers the new files when the input is a table of raw lines.
    """
    tables = _IngestionTables(spark, input_path, output_dir)
    is_table = is_table_path(spark, input_path)
    if not is_table:
        run_foreach_batch(
            stream_files(spark, input_path, pace),
            tables.add,
            f"{output_dir}/files",
            pace,
        )
    tables.add_remaining(None if is_table else pace.files_per_batch)
    return tables.trips.read().drop(BATCH)


def ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed lines of the raw CSV exports into typed trips with their file names."""
    return run_ingestion(
        spark, table_path(data_dir, "trip_lines"), new_scratch_path(spark, "ingested")
    )


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's accepted lines, and its rejected lines by reason.

    `first_line_no` identifies an example line to inspect.
    """
    return Exports.from_lines(load_table(spark, data_dir, "trip_lines")).outcomes()


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type that schema inference would assign to each column of each export.

    One malformed field turns a whole column into strings, which is why the jobs declare schemas.
    """
    return Exports.from_lines(
        load_table(spark, data_dir, "trip_lines")
    ).inferred_types()


class _IngestionTables:
    """The `files`, `quarantine` and `trips` tables. Opening them recovers any incomplete batch."""

    def __init__(self, spark: SparkSession, input_path: str, output_dir: str):
        self._spark, self._input_path = spark, input_path
        self._files, self._quarantine, self.trips = (
            BatchedTable(spark, f"{output_dir}/{name}")
            for name in ("files", "quarantine", "trips")
        )
        recorded_batches = self._files.batches()
        self._has_notes = bool(recorded_batches)
        for batch_id in recorded_batches - (
            self._quarantine.batches() & self.trips.batches()
        ):
            self._load(batch_id)

    def add(self, files: DataFrame, batch_id: int) -> None:
        """Ingest a micro-batch of files, skipping it if it is already in the manifest."""
        if not self._files.has(batch_id):
            self._note_and_load(self._unnoted(files), batch_id)

    def add_remaining(self, files_per_batch: int | None) -> None:
        """Ingest all input files that have no up-to-date manifest entry."""
        files = self._unnoted(list_exports(self._spark, self._input_path))
        n_files = files.count() if self._has_notes else 1
        n_batches = (
            math.ceil(n_files / files_per_batch) if files_per_batch else min(n_files, 1)
        )
        for batch_index in range(n_batches):
            batch_files = files.filter(
                pmod(F.hash("file_name"), n_batches) == batch_index
            )
            self._note_and_load(batch_files, f"listed-{uuid.uuid4().hex}")

    def _unnoted(self, files: DataFrame) -> DataFrame:
        if not self._has_notes:
            return files
        manifest = self._files.read()
        join_condition = [
            files[key].eqNullSafe(manifest[key])
            for key in ("file_name", "size", "modified")
        ]
        pending_files = materialize(
            files.join(manifest, join_condition, "anti"), "files"
        )
        changed_files = manifest.join(pending_files, "file_name", "semi")
        for [batch_id] in changed_files.select(BATCH).distinct().collect():
            for table in (self.trips, self._quarantine):
                if (
                    conflict := table.read_batch(batch_id)
                    .join(pending_files, "file_name")
                    .first()
                ):
                    raise ValueError(
                        f"{conflict.path} has changed since it was ingested."
                    )
        return pending_files

    def _note_and_load(self, files: DataFrame, batch_id: str | int) -> None:
        self._files.append(files, batch_id)
        self._has_notes = True
        self._load(batch_id)

    def _load(self, batch_id: str | int) -> None:
        exports = open_exports(
            self._spark, self._input_path, self._files.read_batch(batch_id)
        )
        is_accepted = col("outcome") == ACCEPTED
        line_text = when(~is_accepted, col("line_text"))
        with cached(exports.checked().withColumn("line_text", line_text)) as lines:
            trips = lines.filter(is_accepted).select("file_name", *TRIP_SCHEMA.names)
            rejected = lines.filter(~is_accepted & (col("outcome") != BLANK))
            if "block" in lines.columns:
                rejected = assign_line_numbers(rejected, lines).filter("line_no > 1")
            run_concurrently(
                self._spark,
                lambda: self.trips.append(trips, batch_id),
                lambda: self._quarantine.append(
                    rejected[*LINE_SCHEMA.names, "outcome"], batch_id
                ),
            )
