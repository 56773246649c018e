"""Incrementally load new statements into a stored ledger without rebuilding it.

Both jobs read only the affected households and months, write only changed rows, and commit once,
after reconciling. Both are idempotent: a job interrupted before or after the commit can be rerun
and reaches the same state.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    explode,
    lit,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.money import count_and_total_aggs, total
from tallyhouse.functions.months import month_label, month_starts
from tallyhouse.model import (
    CATEGORIZED_SCHEMA,
    DEFAULT_WINDOW,
    ID_ORDER,
    TRANSACTION_KEY,
    DateWindow,
)
from tallyhouse.operators.cleaning import clean_lines, deduplicate
from tallyhouse.operators.frames import (
    range_partition,
    estimate_partition_count,
    union_all,
)
from tallyhouse.operators.grouping import collect_distinct_months, aggregate_by_month
from tallyhouse.operators.joins import (
    approx_semi_join_filter,
    broadcast_if_small,
    skew_safe_join,
)
from tallyhouse.operators.numbering import number_rows
from tallyhouse.plans.loading import materialize_parsed_lines, quarantine
from tallyhouse.plans.reconciling import ControlTotals, adds_up_to
from tallyhouse.plans.storing import LAST_ID_KEY
from tallyhouse.rules.categorizing import categorize
from tallyhouse.sources.feeds import SOURCES
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.updates import upsert

log = logging.getLogger(__name__)

_BANK_KEY = ("household_id", "source")
# Range partitioning on these columns co-locates duplicates and keeps the partitions in id order.
_DAY_KEY = ID_ORDER[:2]
# Ledger metadata key for the last restatement's version and the fingerprint of its incoming rows.
_LAST_RESTATEMENT = "last restatement"


def affected_months_filter(lines: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for the (household, month) pairs in ``lines``; false positives are possible."""
    return approx_semi_join_filter(lines, "household_id", trunc("date", "month"))


def find_new_transactions(
    lines: DataFrame, ledger: DataFrame, by: Sequence[str] = TRANSACTION_KEY
) -> DataFrame:
    """Return the deduplicated clean ``lines`` not yet in ``ledger``, range-partitioned on ``by``.

    A single shuffle drops both duplicates and existing transactions. ``lines`` is evaluated more
    than once, so it should be materialised.
    """
    existing_keys = ledger.select(*TRANSACTION_KEY, lit(True).alias("stored"))
    combined = union_all([lines.select(*TRANSACTION_KEY, "source"), existing_keys])
    combined = range_partition(combined, by, estimate_partition_count(lines))
    deduplicated = deduplicate(combined, SOURCES, count("stored").alias("stored"))
    return deduplicated.filter(col("stored") == 0).drop("copies", "stored")


def merge_statements(
    parsed: DataFrame,
    rules: DataFrame,
    outputs: Outputs,
    window: DateWindow = DEFAULT_WINDOW,
) -> range:
    """Append the new transactions in ``parsed`` to the ledger and return their ids.

    Existing rows and data files are not modified.
    """
    ledger = outputs.ledger().require()
    incoming = _get_valid_lines(parsed, outputs, window)
    months = collect_distinct_months(incoming)
    filter_affected = affected_months_filter(incoming)
    existing = filter_affected(ledger.read(months))

    first_id = ledger.notes[LAST_ID_KEY] + 1
    new_rows = number_rows(
        find_new_transactions(incoming, existing, _DAY_KEY), ID_ORDER, start=first_id
    )
    merged = union_all([existing, new_rows])
    row_count, total_amount, new_count = merged.agg(
        *count_and_total_aggs(), count_if(col("id") >= first_id)
    ).first()
    new_ids = range(first_id, first_id + new_count)
    ledger.append(
        categorize(new_rows, rules),
        notes={LAST_ID_KEY: new_ids.stop - 1},
        check=adds_up_to(
            ControlTotals(row_count, total_amount), months, filter_affected
        ),
        in_date_order=True,
    )
    log.info("merged %d new transactions", len(new_ids))
    return new_ids


def restate_periods(
    parsed: DataFrame,
    rules: DataFrame,
    outputs: Outputs,
    window: DateWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Overwrite the ledger periods covered by ``parsed`` and return a summary of the changes.

    For each household and bank, the period runs from the first to the last incoming transaction.
    All existing rows in it are deleted, matched or not, and incoming rows get previously unused
    ids. The summary, also saved in ``restatements``, has counts and totals for each changed month.
    If the ledger's latest commit restated the same rows, the ledger is left unchanged and the
    saved summary is returned.
    """
    ledger = outputs.ledger().require()
    last_id = ledger.notes[LAST_ID_KEY]
    incoming = deduplicate(
        range_partition(_get_valid_lines(parsed, outputs, window), _DAY_KEY)
    )
    with_ids = number_rows(incoming.drop("copies"), ID_ORDER, start=last_id + 1)
    new_rows = categorize(with_ids, rules)
    fingerprint = list(
        new_rows.agg(count("*"), bit_xor(xxhash64(*CATEGORIZED_SCHEMA.names))).first()
    )
    if ledger.notes.get(_LAST_RESTATEMENT) == [ledger.version, fingerprint]:
        return outputs.table(f"restatements/version-{ledger.version}").read()

    periods = _explode_periods_by_month(with_ids)
    months = collect_distinct_months(periods, "month")
    filter_households = approx_semi_join_filter(periods, "household_id")
    periods = broadcast_if_small(periods, periods.count())

    in_period = col("date").between(col("first_date"), col("last_date"))
    existing = skew_safe_join(
        filter_households(ledger.read(months)), periods, [*_BANK_KEY, "month"], "left"
    )
    existing = existing.withColumn("fate", when(in_period, "removed").otherwise("kept"))
    outcomes = union_all([existing, with_ids.withColumn("fate", lit("added"))])
    monthly_stats = materialize(_count_restatement_outcomes(outcomes))
    kept_count, added_count, total_amount = monthly_stats.agg(
        zeroifnull(F.sum("kept_count")),
        zeroifnull(F.sum("added_count")),
        total("total_after"),
    ).first()
    is_changed = col("removed_count") + col("added_count") > 0
    next_version = ledger.version + 1
    summary = outputs.save(
        f"restatements/version-{next_version}", monthly_stats.filter(is_changed)
    )
    upsert(
        ledger,
        existing.filter(col("fate") == "removed")
        .select("id", "month")
        .to(ledger.read().schema),
        ["id"],
        new_rows=new_rows,
        notes={
            LAST_ID_KEY: last_id + added_count,
            _LAST_RESTATEMENT: [next_version, fingerprint],
        },
        check=adds_up_to(
            ControlTotals(kept_count + added_count, total_amount),
            months,
            filter_households,
        ),
    )
    return summary


def _get_valid_lines(
    parsed: DataFrame, outputs: Outputs, window: DateWindow
) -> DataFrame:
    parsed = materialize_parsed_lines(parsed)
    quarantine(parsed, "new_statements", outputs)
    return clean_lines(parsed, window)


def _explode_periods_by_month(transactions: DataFrame) -> DataFrame:
    """Explode each period into one row per month, which also reduces skew from large households."""
    periods = transactions.groupBy(*_BANK_KEY).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    period_months = periods.withColumn(
        "month", explode(month_starts("first_date", "last_date"))
    )
    return materialize(period_months.withColumn("month", month_label("month")))


def _count_restatement_outcomes(rows: DataFrame) -> DataFrame:
    outcome = col("fate")
    return aggregate_by_month(
        rows,
        _BANK_KEY,
        *(
            count_if(outcome == name).alias(f"{name}_count")
            for name in ("kept", "removed", "added")
        ),
        total(where=outcome != "added").alias("total_before"),
        total(where=outcome != "removed").alias("total_after"),
    )
