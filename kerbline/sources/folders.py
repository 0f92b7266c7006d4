"""Hadoop file system utilities and scratch storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
FILE_COLUMNS = (
    "path",
    "_metadata.file_path AS file_name",
    "length AS size",
    "modificationTime AS modified",
)

# Scratch roots, keyed by application ID and then by shared folder.
_SCRATCH_ROOTS: dict[str, dict[str, "OwnFolder"]] = {}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _iter_data_files(fs, statuses: Iterable) -> Iterator:
    """Yield non-empty files recursively, skipping `_` and `.` prefixes as Spark's readers do."""
    for status in statuses:
        if status.isDirectory():
            children = fs.listStatus(status.getPath())
            visible = (
                child for child in children if child.getPath().getName()[0] not in "_."
            )
            yield from _iter_data_files(fs, visible)
        elif status.getLen():
            yield status


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, for tasks that open it without Hadoop."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files under a path or glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Recursively list non-empty data files under a path or glob pattern without opening them.

    The result has the columns `path`, `file_name` (the path as a URI), `size` and `modified`.
    """
    files_df = spark.read.format("binaryFile").load(pattern, recursiveFileLookup=True)
    return files_df.selectExpr(*FILE_COLUMNS)


def fingerprint(spark: SparkSession, pattern: str) -> int | None:
    """Return a hash that changes when a file under a path is added, removed, resized or touched."""
    files_df = list_files(spark, pattern)
    return files_df.selectExpr("bit_xor(xxhash64(file_name, size, modified))").first()[
        0
    ]


def read_leading_bytes(spark: SparkSession, pattern: str, count: int) -> bytes:
    """Read up to `count` bytes of the first data file under a path or glob; empty if none exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    status = next(_iter_data_files(fs, fs.globStatus(hadoop_path) or []), None)
    if status is None:
        return b""
    with closing(fs.open(status.getPath())) as stream:
        return bytes(stream.readNBytes(count))


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


class OwnFolder:
    """A uniquely named folder owned by the library, which never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def publish_as(self, target: str) -> None:
        """Atomically rename this path to `target`, which must not already exist."""
        fs, source = _resolve_hadoop_path(self._spark, self.path)
        _, destination = _resolve_hadoop_path(self._spark, target)
        if fs.exists(destination) or not fs.rename(source, destination):
            raise OSError(f"{self.path} could not be renamed to {target}.")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbline-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    """Allocate a unique folder under this application's scratch root in the shared folder."""
    shared_folder = get_shared_folder(spark)
    roots = _SCRATCH_ROOTS.setdefault(spark.sparkContext.applicationId, {})
    root = roots.setdefault(shared_folder, OwnFolder(spark, shared_folder, "kerbline"))
    return OwnFolder(spark, root.path, purpose)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch space. Call it last: DataFrames may still read from it."""
    for root in _SCRATCH_ROOTS.pop(spark.sparkContext.applicationId, {}).values():
        root.remove()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    return new_scratch_folder(spark, purpose).path


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to scratch and read it back, so it is computed once and survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
