"""Join utilities for skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    isnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyhouse.operators.frames import collect_if_small, union_all
from tallyhouse.sources.scratch import materialize

MAX_BROADCAST_ROWS = 200_000
MAX_LISTED_VALUES = 200
SIEVE_WORDS = 2**20


class BloomFilter:
    """A Bloom filter over the ``keys`` of ``rows``, used to split a table without shuffling it.

    It is broadcast as at most ``SIEVE_WORDS`` 64-bit words regardless of the key count; more keys
    only raise the false positive rate. Key matching is null-safe. Set ``reused`` to materialize
    the filter so that it is computed only once.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[Column | str], reused: bool = False
    ):
        keys = [col(key) if isinstance(key, str) else key for key in keys]
        typed_keys = [
            key.try_cast(field.dataType)
            for key, field in zip(keys, rows.select(keys).schema)
        ]
        key_hash = xxhash64(*typed_keys)
        # No masking is needed: shiftleft uses only the lowest six bits of the shift amount.
        positions = [
            shiftright(key_hash, offset).cast("int") for offset in (40, 46, 52)
        ]
        one = lit(1).cast("long")
        bit1, bit2, bit3 = (
            call_function("shiftleft", one, position) for position in positions
        )
        word_idx = pmod(key_hash, SIEVE_WORDS)
        mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
        words = rows.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
        self._words = broadcast(materialize(words) if reused else words)
        self._holds = (word_idx == col("_word")) & (
            mask.bitwiseAND(bitwise_not("_bits")) == 0
        )

    def passed(self, table: DataFrame) -> DataFrame:
        """Return all rows of ``table`` with a matching key, plus any false positives."""
        return table.join(self._words, self._holds, "semi")

    def stopped(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` that :meth:`passed` excludes, which cannot match."""
        return table.join(self._words, self._holds, "anti")


def approx_semi_join_filter(
    rows: DataFrame, column: str, *extra_keys: Column
) -> Callable[[DataFrame], DataFrame]:
    """Like :func:`semi_join_filter`, but the transform never shuffles and allows false positives.

    The result is deterministic. Rows with no match in ``rows`` on ``extra_keys`` may also be
    dropped.
    """
    collected = collect_if_small(rows.select(column).distinct(), MAX_LISTED_VALUES)
    if collected is None:
        return BloomFilter(rows, [column, *extra_keys], reused=True).passed
    return _isin_filter(collected, column)


def semi_join_filter(rows: DataFrame, column: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that filters a table to the ``column`` values present in ``rows``.

    A small value set becomes an ``isin`` predicate, which lets a scan skip files and row groups.
    Larger sets use a semi join.
    """
    values = rows.select(column).distinct()
    collected = collect_if_small(values, MAX_LISTED_VALUES)
    if collected is None:
        values = materialize(values)
        lookup = broadcast_if_small(values, values.count())
        return lambda table: skew_safe_join(table, lookup, [column], "semi")
    return _isin_filter(collected, column)


def broadcast_if_small(lookup: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if ``row_count`` is at most ``MAX_BROADCAST_ROWS``.

    The threshold assumes narrow rows. Spark has no size statistics for a checkpoint, so without
    the hint it would only choose a broadcast after shuffling the other side of the join.
    """
    return broadcast(lookup) if row_count <= MAX_BROADCAST_ROWS else lookup


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has few rows per key, using null-safe equality.

    Adaptive query execution broadcasts ``lookup`` if it is small at runtime, and otherwise splits
    skewed partitions of ``rows`` across tasks. Skew handling only applies to a join with its own
    shuffles, not to one that shares them with an aggregation on the same keys, as is common here.
    A null-safe join partitions on derived expressions, so it always gets its own shuffles.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def bloom_filter_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti :func:`skew_safe_join` optimized for a low match rate.

    Only rows that pass a :class:`BloomFilter` are shuffled. Both sides are evaluated more than
    once, so they should be stored or checkpointed.
    """
    bloom_filter = BloomFilter(lookup, keys)
    joined = skew_safe_join(bloom_filter.passed(rows), lookup, keys, how)
    return (
        union_all([joined, bloom_filter.stopped(rows)])
        if how in ("left", "anti")
        else joined
    )


def _isin_filter(values: list[Row], column: str) -> Callable[[DataFrame], DataFrame]:
    is_match = col(column).isin([value for (value,) in values if value is not None])
    return lambda table: table.filter(
        is_match | isnull(column) if (None,) in values else is_match
    )
