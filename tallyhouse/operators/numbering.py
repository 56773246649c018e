"""Consecutive global row numbering without moving all rows to a single partition."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyhouse.operators.frames import nested_literal
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.sources.scratch import materialize


def number_rows(
    df: DataFrame, order: Sequence[Column | str], id_col: str = "id", start: int = 1
) -> DataFrame:
    """Prepend a row number column ``id_col`` that counts from ``start`` in the given ``order``."""
    return number_and_sum(df, order, {}, id_col, start)[0]


def number_rows_within_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], id_col: str
) -> DataFrame:
    """Like :func:`number_rows`, but restart at 1 per ``keys`` group. Groups may span partitions."""
    numbered = number_rows(df, [*keys, *order], id_col)
    offsets = numbered.groupBy(*keys).agg((F.min(id_col) - 1).alias("_offset"))
    joined = skew_safe_join(numbered, offsets, keys)
    return joined.withColumn(id_col, col(id_col) - col("_offset")).drop("_offset")


def number_and_sum(
    df: DataFrame,
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    id_col: str = "id",
    start: int = 1,
) -> tuple[DataFrame, Counter]:
    """Number rows as in :func:`number_rows` and compute additive aggregates in the same pass.

    Rows are range-sorted and numbered within each partition, then offset by the row counts of the
    preceding partitions. The sorted rows are checkpointed first, because range boundaries are
    sampled and would change if the sort were recomputed. ``order`` must have no ties for the
    numbering to be deterministic.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {"_stretch": spark_partition_id(), "_local": monotonically_increasing_id()}
        )
    )
    stats_df = sorted_df.groupBy("_stretch").agg(
        F.min("_local"), count("*"), *sums.values()
    )
    partition_stats = sorted(stats_df.collect())
    totals = Counter()
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for partition_id, min_local_id, row_count, *subtotals in partition_stats:
        offsets[partition_id] = start - min_local_id
        start += row_count
        totals.update({name: subtotal or 0 for name, subtotal in zip(sums, subtotals)})
    offset = nested_literal(offsets, "array<bigint>")[col("_stretch")]
    return sorted_df.select((col("_local") + offset).alias(id_col), *df.columns), totals
