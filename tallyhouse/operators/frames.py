"""General-purpose DataFrame utilities."""

import json
import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

ROWS_PER_TASK = 500_000


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal. Unlike ``lit``, it is a single expression regardless of size."""
    return from_json(lit(json.dumps(value)), data_type)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], columns: StructType
) -> DataFrame:
    """Create a small DataFrame that can be read without a Python worker."""
    if not rows:
        return spark.range(0).select(inline(array().cast(ArrayType(columns)))).limit(0)
    records = [dict(zip(columns.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(columns)), columns
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown through expensive expressions.

    Spark pushes a filter below a projection by inlining the projected expression, so a parsed
    date would be reparsed for every comparison. It does not do this for generator output. Filters
    on the other columns are still pushed down to the scan.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*other_cols, inline(array(values)))


def ensure_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition ``rows`` by a unique ``key`` if there are fewer input files than cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores, key) if 0 < len(rows.inputFiles()) < cores else rows


def estimate_partition_count(rows: DataFrame) -> int:
    """Return a multiple of the core count that gives at most ``ROWS_PER_TASK`` rows per partition.

    Spark runs partial aggregation in the scan stage. With nearly unique keys, that saves nothing
    and holds a whole split in memory, so such data is first repartitioned to this count.
    ``rows`` is counted, so it should be stored or checkpointed.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(rows.count() / ROWS_PER_TASK / cores))


def range_partition(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition stored or checkpointed ``rows`` by ``keys``.

    ``num_partitions`` defaults to :func:`estimate_partition_count`. An aggregation that includes
    the keys and a sort that starts with them both reuse this shuffle. If the count is at most the
    default parallelism, it is left to adaptive query execution, which coalesces small partitions.
    """
    num_partitions = num_partitions or estimate_partition_count(rows)
    if num_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartitionByRange(*keys)
    return rows.repartitionByRange(num_partitions, *keys)


def collect_if_small(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect ``rows`` to the driver, or return ``None`` if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    return collected if len(collected) <= limit else None
