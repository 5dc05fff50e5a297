"""Hadoop file system helpers and temporary storage in the cluster's shared directory."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Other failures, such as permission errors, are raised."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, a file's own name, or ``[]`` for a missing path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate tables, which is shared and survives executor loss.

    On a cluster it must be set in ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary directory, which is deleted when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="raintide-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(
    spark: SparkSession, parent: str, keep_on_error: bool
) -> Iterator[str]:
    """Yield a new directory under ``parent`` and delete it on exit.

    If ``keep_on_error`` is set, the directory is kept when the block raises.
    """
    temp_dir = f"{parent}/{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    succeeded = False
    try:
        yield temp_dir
        succeeded = True
    finally:
        if succeeded or not keep_on_error:
            file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet and read them back.

    This truncates lineage, survives executor loss and gives the planner accurate size statistics.
    Without a path, the table goes to the shared directory and is deleted on application exit.
    """
    spark = rows.sparkSession
    target_path = path or make_temp_path(spark, "table")
    rows.write.parquet(target_path)
    if path is None:
        file_system, hadoop_path = _resolve_hadoop_path(spark, target_path)
        file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(target_path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function whose tables are deleted on exit, for iterative jobs."""
    with temporary_folder(
        spark, get_shared_dir(spark), keep_on_error=False
    ) as temp_dir:
        yield lambda rows: materialize(rows, f"{temp_dir}/{uuid.uuid4().hex}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
