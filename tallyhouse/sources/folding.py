"""Merge a table's base rows with its appended changes to produce its current state."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tallyhouse.operators.grouping import top_n
from tallyhouse.operators.joins import bloom_filter_join


@dataclass(frozen=True)
class MergePolicy:
    """Upsert the latest change per ``key``; all-null values are a tombstone that deletes the row.

    If ``summed``, changes are additive deltas instead, and a row is deleted when all its values
    are 0. The key must uniquely determine a row's month.
    """

    key: Sequence[str]
    summed: bool = False

    def fold(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge ``changes``, whose extra ``write`` column increases over time, into ``base``."""
        key_cols = [name for name in base.columns if name in (*self.key, "month")]
        value_cols = [name for name in base.columns if name not in key_cols]
        if self.summed:
            sums = (
                F.sum(name).cast(base.schema[name].dataType).alias(name)
                for name in value_cols
            )
            totals = (
                base.unionByName(changes.drop("write")).groupBy(*key_cols).agg(*sums)
            )
            has_nonzero_value = reduce(
                operator.or_, (col(name) != 0 for name in value_cols)
            )
            return totals.filter(has_nonzero_value).select(*base.columns)
        upserts = top_n(changes, key_cols, [desc("write")], 1, "age").dropna(
            "all", subset=value_cols
        )
        unchanged = bloom_filter_join(base, changes.select(*key_cols), key_cols, "anti")
        return unchanged.unionByName(upserts.select(*base.columns))
