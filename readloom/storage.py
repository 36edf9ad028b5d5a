"""Shared scratch space and file system utilities.

All I/O uses the Hadoop FileSystem API, so paths may point to any storage that Spark can read.
"""

from __future__ import annotations

import logging
import posixpath
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import UTC, datetime
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

log = logging.getLogger("readloom")

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scope_folders: ContextVar[list[str] | None] = ContextVar("scope_folders", default=None)
# Per-session stack of shuffle cleanup settings for open scopes to restore, regardless of their exit order.
_saved_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)
_cleanup_lock = threading.Lock()


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI that a task can use to open ``path``."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``."""
    return re.sub(r"([*?{}\[\]\\])", r"\\\1", path)


def glob(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``directory`` that match a Hadoop glob pattern."""
    fs, jvm_path = hadoop_path(spark, f"{escape_glob(directory)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(jvm_path) or []
    )


def back_up_existing_path(spark: SparkSession, path: str) -> None:
    """Move any existing data at ``path`` to a timestamped sibling path so that new output does not overwrite it.

    The backup name starts with an underscore and has no equals sign, which hides it from Spark's readers.
    """
    fs, jvm_path = hadoop_path(spark, path)
    if fs.exists(jvm_path) and fs.listStatusIterator(jvm_path).hasNext():
        parent, name = posixpath.split(fs.makeQualified(jvm_path).toString())
        backup_path = f"{parent}/_{name.replace('=', '-')}.replaced-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        rename(spark, path, backup_path)
        log.info("the earlier content of %s is kept as %s", path, backup_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.rename(jvm_path, hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically by renaming a temporary file."""
    fs, temp_path = hadoop_path(spark, f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename(spark, temp_path.toString(), path)


def read_text_if_exists(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        return None
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="readloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under ``spark.checkpoint.dir``.

    It is deleted when the enclosing ``scratch_scope`` exits, or at application exit if there is no scope.
    """
    fs, jvm_path = hadoop_path(
        spark, f"{_scratch_root(spark)}/readloom-{label}-{uuid.uuid4().hex}"
    )
    fs.mkdirs(jvm_path)
    scratch_dir = fs.makeQualified(jvm_path).toString()
    if (scope_dirs := _scope_folders.get()) is None:
        fs.deleteOnExit(jvm_path)
    else:
        scope_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete shuffle files after each action, and delete the scratch directories created in the block on exit.

    Yields a variant of ``materialize`` for results that must outlive the block.
    """
    outer_context, scope_dirs = copy_context(), []
    token = _scope_folders.set(scope_dirs)
    with _cleanup_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP)
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield lambda rows, label: outer_context.copy().run(materialize, rows, label)
    finally:
        _scope_folders.reset(token)
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, _saved_cleanup_settings[spark].pop())
        for scratch_dir in scope_dirs:
            fs, jvm_path = hadoop_path(spark, scratch_dir)
            fs.delete(jvm_path, True)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back.

    This truncates the lineage in a way that survives executor loss. Downstream stages benefit from
    column pruning, and the planner has accurate size statistics when it chooses a join strategy.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete its intermediate scratch data."""
    with scratch_scope(spark) as materialize_result:
        return materialize_result(build_df(), label)


def materialize_with_metric(
    rows: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and also return an aggregate ``metric``, observed during the write to avoid an extra pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, metric.alias("measure")), label
    )
    return materialized, observation.get["measure"] or 0


def pin_physical_plan(rows: DataFrame) -> DataFrame:
    """Pin the physical plan so that later actions reuse the same shuffle output, partitioning and row order.

    No data is copied. Lineage is preserved, so lost partitions are recomputed with the same range boundaries.
    """
    spark = rows.sparkSession
    query_execution = rows._jdf.queryExecution()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            query_execution.toRdd(), rows._jdf.schema(), False
        ),
        spark,
    )


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate all rows by writing them to the no-op sink."""
    rows.write.format("noop").mode("append").save()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently so that small ones can use the cores that a large one leaves idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
