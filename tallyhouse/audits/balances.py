"""Reconcile loaded transactions against the balances reported on bank statements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, struct, when

from tallyhouse.functions.money import total
from tallyhouse.functions.parsing import parse_amount
from tallyhouse.functions.text import stripped
from tallyhouse.model import DEFAULT_WINDOW, TOTAL, TRANSACTION_KEY, DateWindow
from tallyhouse.operators.cleaning import clean_lines
from tallyhouse.operators.frames import with_columns_no_pushdown
from tallyhouse.operators.grouping import aggregate_by_month

_ACCOUNT_KEYS = ("household_id", "account_number")


def reconcile_balances(
    parsed_lines: DataFrame, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Reconcile each account's monthly balance change against its net transaction amount.

    The difference, ``unexplained``, comes from missing statements, rejected lines or deduplication.
    ``parsed_lines`` must come from the debit/credit feed. The closing balance is taken from the
    latest delivery of the month's most recent line. The opening balance is the closing balance of
    the account's previous available month, even if there is a gap between the two.
    """
    lines = with_columns_no_pushdown(
        clean_lines(parsed_lines, window),
        account_number=stripped(col("raw")["account_number"]),
        balance=parse_amount(stripped(col("raw")["balance"])),
    )
    recency = struct(
        "date", "received_at", "file_id", -col("line_no").cast("long"), "balance"
    )
    transactions = (
        lines.dropna(subset="account_number")
        .groupBy(*TRANSACTION_KEY, "account_number")
        .agg(F.max(recency).alias("newest"))
    )
    monthly_totals = aggregate_by_month(
        transactions,
        _ACCOUNT_KEYS,
        count("*").alias("transaction_count"),
        total().alias("net_amount"),
        F.max("newest")["balance"].alias("closing_balance"),
    )
    opening = lag("closing_balance").over(
        Window.partitionBy(*_ACCOUNT_KEYS).orderBy("month")
    )
    unexplained = col("closing_balance") - col("opening_balance") - col("net_amount")
    status = when(unexplained == 0, "ok").when(unexplained != 0, "mismatch")
    return monthly_totals.withColumn("opening_balance", opening).select(
        *_ACCOUNT_KEYS,
        "month",
        "transaction_count",
        "net_amount",
        "opening_balance",
        "closing_balance",
        unexplained.cast(TOTAL).alias("unexplained"),
        status.otherwise("no_balance").alias("status"),
    )
