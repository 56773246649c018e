"""Stratified sharding: every shard has the same source distribution as the whole corpus.

The rows of each source are ordered by a seeded hash and given evenly spaced fractional ranks from
0 to 1. Sorting all rows by that fraction interleaves the sources proportionally, so any contiguous
range, including any shard or part of one, matches the overall distribution.

Both the per-source and global ranks are computed within buckets and offset by the sizes of the
preceding buckets. Hashes and fractions are uniform, so buckets stay balanced despite source skew.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from tallyhouse.llm.frames import unwrap_rows, wrap_rows
from tallyhouse.operators.frames import nested_literal
from tallyhouse.sources.scratch import materialize

_BUCKETS_PER_PARTITION = 8


def assign_shards(
    df: DataFrame,
    shards: int,
    strata: Sequence[str] = ("source",),
    identity: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    Shard sizes differ by at most one row; with fewer rows than shards, some are empty. The result
    depends on ``seed`` and the ``strata`` and ``identity`` columns, not on partitioning. Nulls in
    those columns are ordinary values. Rows tied on all of them get distinct positions in any order.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = _BUCKETS_PER_PARTITION * n_partitions
    hashed = wrap_rows(df, stratum=struct(*strata), draw=xxhash64(lit(seed), *identity))
    interleaved, n_rows = _interleave_strata(
        _rank_within_strata(hashed, n_buckets, seed), n_buckets
    )
    n_rows = max(n_rows, 1)
    sharded = interleaved.withColumn("shard", expr(f"place * {shards} div {n_rows}"))
    shard_offset = expr(f"(shard * {n_rows} + {shards - 1}) div {shards}")
    return unwrap_rows(
        sharded, shard=col("shard").cast("int"), slot=col("place") - shard_offset
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of :func:`assign_shards` to new Parquet partitions ``shard=<n>/part=<n>``.

    Reading a shard's parts in ascending order returns its rows in slot order.
    """
    parts = sharded.withColumn("part", expr(f"slot div {rows_per_file}"))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)


def _rank_within_strata(hashed: DataFrame, n_buckets: int, seed: int) -> DataFrame:
    """Compute each row's ``fraction``: its rank within its stratum divided by the stratum size."""
    bucket_keys = ["stratum", "bucket"]
    bucketed = hashed.withColumn(
        "bucket", floor(_hash_to_unit_interval(col("draw")) * n_buckets)
    )
    stratum_window = Window.partitionBy("stratum")
    bucket_stats = bucketed.groupBy(*bucket_keys).count()
    bucket_stats = bucket_stats.select(
        *bucket_keys,
        (F.sum("count").over(stratum_window.orderBy("bucket")) - col("count")).alias(
            "earlier"
        ),
        F.sum("count").over(stratum_window).alias("size"),
    )
    rank = (
        col("earlier")
        + row_number().over(Window.partitionBy(*bucket_keys).orderBy("draw"))
        - 1
    )
    # Give each stratum its own hashed offset so that small strata do not all cluster in the middle.
    fraction = (rank + _hash_to_unit_interval(xxhash64(lit(seed), "stratum"))) / col(
        "size"
    )
    joined = bucketed.join(materialize(bucket_stats), bucket_keys)
    return joined.select("row", "stratum", fraction.alias("fraction"))


def _interleave_strata(ranked: DataFrame, n_buckets: int) -> tuple[DataFrame, int]:
    """Return the rows with their global rank by ``fraction`` as ``place``, and the row count."""
    bucketed = ranked.withColumn("bucket", (col("fraction") * n_buckets).cast("int"))
    sizes = dict(bucketed.groupBy("bucket").count().collect())
    offsets = [0, *accumulate(sizes.get(bucket, 0) for bucket in range(n_buckets + 1))]
    local_rank = (
        row_number().over(Window.partitionBy("bucket").orderBy("fraction", "stratum"))
        - 1
    )
    global_rank = nested_literal(offsets, "array<bigint>")[col("bucket")] + local_rank
    return bucketed.select("row", global_rank.alias("place")), offsets[-1]


def _hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a signed 64-bit hash monotonically to the interval [0, 1)."""
    return shiftright(hash_col, 32) / 2**32 + 0.5
