"""DataFrame helpers shared by the corpus operators."""

import gc
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tallyhouse.llm.arrays import batch_slices
from tallyhouse.llm.words import BLOCK_BYTES, byte_lengths
from tallyhouse.sources.scratch import materialize

DOCUMENT_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, fingerprint: binary>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def fingerprint() -> Column:
    """Return the first 128 bits of the SHA-256 hash of ``text``, treating null as empty."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def document_key() -> Column:
    """Build a composite key that identifies a document even if its id is null or not unique.

    Keys sort by id, nulls last. Rows with the same id and text are the same document.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").cast("long").alias("doc_id"),
        fingerprint().alias("fingerprint"),
    )


def wrap_rows(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the added ``columns``."""
    return rows.select(
        struct("*").alias("row"), *(c.alias(n) for n, c in columns.items())
    )


def unwrap_rows(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Restore the rows nested by :func:`wrap_rows`, replacing or adding ``columns``."""
    names = rows.schema["row"].dataType.names
    restored = [
        columns.pop(name.lower(), col("row")[name]).alias(name) for name in names
    ]
    return rows.select(
        *restored, *(column.alias(name) for name, column in columns.items())
    )


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``kernel`` to ``text`` as an Arrow UDF, one block at a time, producing one value per row."""

    def apply_in_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block_slice in batch_slices(byte_lengths(texts), BLOCK_BYTES):
                yield kernel(texts[block_slice])

    return arrow_udf(apply_in_blocks, return_type)(text)


def summed(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of fixed ``shape`` that ``kernel`` returns per batch. Only the total is collected."""
    num_cells = math.prod(shape)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(kernel, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total[nonzero_indices]}
        )

    partial_sums = rows.mapInArrow(sum_partition, "cell long, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(totals["cell"], totals["value"], num_cells).reshape(shape)


def bounded_sample(rows: DataFrame, limit: int, row_count: int) -> pa.Table:
    """Sample at most ``limit`` distinct rows out of ``row_count``, deterministically by content hash."""
    sample_key = pmod(xxhash64(*rows.columns), lit(max(row_count, 1)))
    candidates = rows.filter(sample_key < 2 * limit).distinct()
    return candidates.orderBy(sample_key, *rows.columns).limit(limit).toArrow()


def task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Estimate the partition count needed to keep each task within ``max_per_task``.

    The count is raised to use all cores when ``total_size`` is large enough to justify it.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, 20 * total_size // max_per_task
    )
    return max(1, math.ceil(total_size / max_per_task), parallelism)


def cross_join_query_blocks(
    segments: DataFrame,
    queries: DataFrame,
    num_blocks: int,
    num_lanes: int | None = None,
    segment_id: Column | None = None,
) -> DataFrame:
    """Cross join index segments with blocks of ``queries``, each packed into an array.

    The caller must choose ``num_blocks`` so that block size is bounded. A single block is broadcast.
    Multiple blocks are joined on a partition grid, so neither side has to fit on one executor.
    Segments are split into ``num_lanes`` buckets (by default, their partition count) by
    ``segment_id`` if given, otherwise by hash.
    """
    block = pmod(F.hash(*queries.columns), lit(num_blocks))
    query_blocks = queries.groupBy(block.alias("block")).agg(
        collect_list(struct(*queries.columns)).alias("queries")
    )
    replicated = segments.withColumn("block", _explode_range(num_blocks))
    if num_blocks == 1:
        return replicated.join(broadcast(query_blocks), "block").drop("block")
    num_lanes = num_lanes or max(1, segments.rdd.getNumPartitions())
    lane = pmod(
        F.hash(*segments.columns) if segment_id is None else segment_id, lit(num_lanes)
    )

    def partition_by_cell(rows: DataFrame) -> DataFrame:
        # Hash partitioning would give some tasks several cells and leave a third of the tasks idle.
        with_cell = rows.withColumn(
            "cell", (col("block") * num_lanes + col("lane")).cast("int")
        )
        return with_cell.drop("block", "lane").repartitionById(
            num_blocks * num_lanes, "cell"
        )

    build_side = partition_by_cell(
        query_blocks.withColumn("lane", _explode_range(num_lanes))
    ).hint("shuffle_hash")
    return (
        partition_by_cell(replicated.withColumn("lane", lane))
        .join(build_side, "cell")
        .drop("cell")
    )


def checkpoint_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` with :func:`materialize` and immediately delete its upstream shuffle files."""
    checkpointed = materialize(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def trigger_spark_cleanup(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark deletes unreferenced shuffle files and checkpoints.

    Spark only detects them during garbage collection, which may otherwise not run for 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))
