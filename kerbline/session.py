"""Spark session setup, concurrent job execution, and package distribution to executors."""

import io
import socket
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbline.sources.folders import new_scratch_path, write_file

MAX_THREADS = 4

_PACKAGE_DIR = Path(__file__).parent
_CONTEXTS_WITH_PACKAGE = weakref.WeakSet()
_DISTRIBUTION_LOCK = threading.Lock()

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One run of the feature job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for every expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Unix domain sockets save tens of milliseconds per Python task. Enabled in local mode only, because
# temp directories on clusters often exceed the socket path length limit.
_LOCAL_DEFAULTS = {
    "spark.python.unix.domain.socket.enabled": hasattr(socket, "AF_UNIX")
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the job defaults. If unset, `spark-submit` supplies `master`."""
    is_local = (master or "").partition("[")[0] == "local"
    defaults = _DEFAULTS | _LOCAL_DEFAULTS if is_local else _DEFAULTS
    builder = SparkSession.builder.appName("kerbline").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> SparkSession:
    """Clone a session with SQL config overrides. The clone shares the SparkContext and cache."""
    cloned = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        cloned.conf.set(name, value)
    return cloned


def with_session_settings(
    df: DataFrame, settings: Mapping[str, str | int | bool]
) -> DataFrame:
    """Rebind a DataFrame to a cloned session so that `settings` do not affect other jobs."""
    spark = df.sparkSession
    view_name = f"kerbline_{uuid.uuid4().hex}"
    # Dropping a view uncaches its plan. The dummy column prevents `df` itself from being uncached.
    df.withColumn(view_name, lit(0)).createTempView(view_name)
    try:
        return clone_session(spark, settings).table(view_name).drop(view_name)
    finally:
        spark.catalog.dropTempView(view_name)


def run_concurrently(spark: SparkSession, *funcs: Callable) -> list:
    """Run independent callables in threads so their jobs share the cluster; return the results."""
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply `func` to each item concurrently and return the results in input order."""
    return run_concurrently(spark, *(partial(func, item) for item in items))


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application.

    Skipped if the package was imported from an archive, since `--py-files` already distributed it.
    """
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if sc in _CONTEXTS_WITH_PACKAGE or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        path = new_scratch_path(spark, "library") + ".zip"
        write_file(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _CONTEXTS_WITH_PACKAGE.add(sc)
