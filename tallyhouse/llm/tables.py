"""Readers for the tables in a corpus folder, and their train/holdout splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tallyhouse.operators.frames import ensure_parallelism
from tallyhouse.sources.filesystem import glob_literal


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(glob_literal(f"{data_dir}/{table_name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, partitioned across all cores even if it is a single file."""
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``.

    Null ids belong to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def is_quality_holdout() -> Column:
    """Check whether a document is in the third held out from quality classifier training."""
    return in_fold(1, 3)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality classifier's training labels, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_quality_holdout())
