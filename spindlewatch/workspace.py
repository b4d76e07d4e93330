"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing lives only on an executor, so a job survives the loss of any of them.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spindlewatch import filesystem

# Up to this row count, shuffle overhead outweighs the benefit of parallelism.
SINGLE_TASK_ROWS = 50_000


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A cluster must name one. A session on a single machine may leave it unset; it then gets a
    temporary folder that is removed when the process ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="spindlewatch-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for use as a default output location."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str | None = None) -> Iterator[str]:
    """Create a unique scratch directory and delete it when the block exits successfully.

    The path starts with ``prefix`` if given, and is under the shared directory otherwise. The
    directory is kept on error because a restart may need its contents.
    """
    scratch_dir = (
        f"{prefix}-{uuid.uuid4().hex}" if prefix else new_folder(spark, "scratch")
    )
    fs, path = filesystem.get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(path)
    yield fs.makeQualified(path).toString()
    fs.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so downstream steps never rescan the input."""
    shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    # Spark loses single-partition information on checkpoint and would shuffle at every step.
    return (
        checkpointed.coalesce(1)
        if checkpointed.rdd.getNumPartitions() <= 1
        else checkpointed
    )


def checkpoint_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but also clean up upstream shuffle files immediately."""
    checkpointed = checkpoint(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


@contextmanager
def temporary_checkpoint(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`checkpoint_and_clean_shuffles`, but delete the checkpoint on successful exit."""
    checkpointed = checkpoint_and_clean_shuffles(rows)
    checkpoint_rdd = (
        checkpointed._jdf.queryExecution().analyzed().collectLeaves().head().rdd()
    )
    fs, path = filesystem.get_fs_and_path(
        rows.sparkSession, checkpoint_rdd.getCheckpointFile().get()
    )
    yield checkpointed
    fs.delete(path, True)


def checkpoint_to_parquet(rows: DataFrame, base_dir: str) -> DataFrame:
    """Materialize ``rows`` as Parquet under ``base_dir`` so the planner knows their actual size."""
    path = f"{base_dir}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_summary(rows: DataFrame) -> DataFrame:
    """Checkpoint an aggregate that is reused by many downstream steps.

    Small results are coalesced to one partition to avoid downstream shuffles. Larger results stay
    distributed.
    """
    checkpointed = checkpoint(rows)
    return (
        checkpointed.coalesce(1)
        if fits_single_partition(checkpointed)
        else checkpointed
    )


def fits_single_partition(checkpointed: DataFrame) -> bool:
    """Return whether a checkpointed DataFrame has one partition or is small enough for one."""
    return (
        checkpointed.rdd.getNumPartitions() <= 1
        or checkpointed.count() <= SINGLE_TASK_ROWS
    )
