"""Store, import and export a full ledger."""

import logging
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, length, zeroifnull

from tallyhouse.errors import InvalidDataError
from tallyhouse.functions.money import count_and_total_aggs, total
from tallyhouse.model import (
    CATEGORIZED_SCHEMA,
    HOUSEHOLD_KEY,
    ID_ORDER,
    LEDGER_SCHEMA,
    TRANSACTION_SCHEMA,
)
from tallyhouse.operators.grouping import aggregate_by_month
from tallyhouse.operators.numbering import number_and_sum
from tallyhouse.plans.reconciling import ControlTotals, adds_up_to, reconcile
from tallyhouse.reports.summaries import profile
from tallyhouse.rules.categorizing import categorize
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.stored import StoredTable

log = logging.getLogger(__name__)

LEDGER_SUMMARY = "ledger_summary"
REQUIRED_COLUMNS = ("household_id", "date", "amount", "transaction_type", "source")

# Ledger metadata key for the highest id assigned so far, which may no longer be in the table.
LAST_ID_KEY = "last id"


@dataclass(frozen=True)
class StoreReport:
    """Summary statistics of the ledger after an overwrite."""

    rows: int
    total_amount: Decimal
    first_date: date
    last_date: date


def store_ledger(
    transactions: DataFrame, outputs: Outputs, rules: DataFrame | None = None
) -> StoreReport:
    """Assign ``transactions`` sequential ids from 1, oldest first, and overwrite the ledger.

    Pass either categorised transactions or ``rules``. Passing ``rules`` is cheaper than passing a
    lazy plan that categorises, because the sort would evaluate that plan twice.
    """
    input_schema = CATEGORIZED_SCHEMA if rules is None else TRANSACTION_SCHEMA
    with_ids, expected = assign_transaction_ids(
        transactions.select(*input_schema.names)
    )
    categorized = with_ids if rules is None else categorize(with_ids, rules)
    return replace_ledger(categorized, expected, outputs)


def assign_transaction_ids(transactions: DataFrame) -> tuple[DataFrame, ControlTotals]:
    """Return ``transactions`` with sequential ids, along with their control totals.

    Raises ``InvalidDataError`` if the input is empty or a required column contains nulls.
    """
    null_aggs = {f"null {name}": count_if(isnull(name)) for name in REQUIRED_COLUMNS}
    control_aggs = {"rows": count("*"), "amount": total()}
    with_ids, totals = number_and_sum(transactions, ID_ORDER, control_aggs | null_aggs)
    if not totals["rows"]:
        raise InvalidDataError("there are no transactions to store")
    if null_counts := {
        name: n for name in REQUIRED_COLUMNS if (n := totals[f"null {name}"])
    }:
        raise InvalidDataError(f"required columns hold nulls: {null_counts}")
    return with_ids, ControlTotals(totals["rows"], totals["amount"])


def replace_ledger(
    transactions: DataFrame, expected: ControlTotals, outputs: Outputs
) -> StoreReport:
    """Overwrite the ledger with ``transactions`` that already have ids and categories.

    The old ledger stays in place unless the written data, when read back, matches the ``expected``
    totals. That read also gives the dates and totals of each category, saved as ``ledger_summary``.
    """
    check_results = {}

    def check(ledger: DataFrame) -> None:
        summary = materialize(profile(ledger, by=["category"]))
        row_count, amount, *dates = summary.agg(
            F.sum("row_count"),
            total("net_total"),
            F.min("first_date"),
            F.max("last_date"),
        ).first()
        reconcile(expected, ControlTotals(row_count or 0, amount))
        check_results.update(
            summary=summary, report=StoreReport(row_count, amount, *dates)
        )

    metadata = {LAST_ID_KEY: expected.rows}
    outputs.ledger().replace(
        transactions, notes=metadata, check=check, in_date_order=True
    )
    outputs.table(LEDGER_SUMMARY).replace(check_results["summary"])
    log.info(
        "%s; category totals are in %s",
        check_results["report"],
        outputs.path(LEDGER_SUMMARY),
    )
    return check_results["report"]


def import_ledger(ledger: DataFrame, outputs: Outputs) -> None:
    """Overwrite the stored ledger with an external ``ledger``, preserving its ids."""
    row_count, amount, last_id = ledger.agg(
        *count_and_total_aggs(), zeroifnull(F.max("id"))
    ).first()
    outputs.ledger().replace(
        ledger,
        notes={LAST_ID_KEY: last_id},
        check=adds_up_to(ControlTotals(row_count, amount)),
    )


def export_ledger(ledger: DataFrame, path: str) -> StoredTable:
    """Overwrite the CSV export at ``path``, sorted across files by household, date and id.

    The sort uses range partitioning, so a large household spans consecutive files.
    """
    export = StoredTable(ledger.sparkSession, path, LEDGER_SCHEMA, file_format="csv")
    export.replace(ledger.orderBy("household_id", "date", "id"))
    return export


def export_digest(ledger: DataFrame) -> DataFrame:
    """Compute metrics per household and month to detect lost rows, nulls or characters."""
    text_length = zeroifnull(length("description")) + zeroifnull(length("category"))
    return aggregate_by_month(
        ledger,
        HOUSEHOLD_KEY,
        count("*").alias("row_count"),
        total().alias("total_amount"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        count_if(isnull("description")).alias("null_descriptions"),
        count_if(isnull("category")).alias("null_categories"),
        F.sum(text_length).alias("text_length"),
    )
