"""Checkpoint and scratch storage that is shared by all executors and survives executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import StorageError
from tallyhouse.sources.filesystem import glob_literal

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but use Parquet, which is smaller and supports column pruning.

    Partitioning is not preserved, and Spark's ContextCleaner does not remove the files.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.save(path, "parquet", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(glob_literal(path))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise StorageError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
