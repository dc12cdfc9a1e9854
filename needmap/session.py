"""SparkSession setup and execution helpers shared by all layers."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from needmap.errors import SpecificationError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoint_lock = threading.Lock()
_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the settings the jobs are tuned for. The jobs also run in any other session."""
    builder = SparkSession.builder.appName("needmap").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings_unless_set(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    added_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in added_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder, which is removed at exit.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if shared_dir is None:
            if not sc.master.startswith("local"):
                raise SpecificationError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            shared_dir = tempfile.mkdtemp(prefix="needmap-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if (
            checkpoint_dir is None
            or urlparse(shared_dir).path.strip("./") not in checkpoint_dir
        ):
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str = "run") -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def get_hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the Hadoop configuration used by the session's readers and writers."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def get_file_system(spark: SparkSession, path: str) -> JavaObject:
    """Return the Hadoop FileSystem for ``path``, using the session's credentials. PySpark has no wrapper for it."""
    return hadoop_path(spark, path).getFileSystem(get_hadoop_conf(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it as a reliable checkpoint, which survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table, for the small side of a join or for columnar reads.

    Spark has size statistics for a table but not for a checkpoint, so it can choose a broadcast join, subject to its
    threshold, before shuffling the large side. The table's new directory is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.parquet(path)
    get_file_system(spark, path).deleteOnExit(hadoop_path(spark, path))
    _scratch_folders.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, materializing each result as a table.

    Once a step's result is written, the previous result and the step's own scratch tables are deleted.
    """
    spark, scratch_paths = df.sparkSession, []
    for step in steps:
        token = _scratch_folders.set(scratch_paths)
        try:
            df = materialize_as_table(step(df))
        finally:
            _scratch_folders.reset(token)
        for path in scratch_paths[:-1]:
            get_file_system(spark, path).delete(hadoop_path(spark, path), True)
        scratch_paths = scratch_paths[-1:]
    return df


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run in parallel."""
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle: the larger of the core count and the configured shuffle partitions."""
    return max(core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any] | dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts, such as fitted parameters, without needing a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all of them before raising the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
