"""Line-level audits of statement cleaning. Inputs are parsed lines from any number of feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.money import coalesce_total
from tallyhouse.functions.parsing import parse_amount
from tallyhouse.functions.predicates import transaction_direction
from tallyhouse.functions.text import stripped
from tallyhouse.model import (
    DEFAULT_WINDOW,
    LINE_KEY,
    MONEY,
    TRANSACTION_KEY,
    DateWindow,
)
from tallyhouse.operators.cleaning import clean_lines, min_source_rank, is_valid_line
from tallyhouse.operators.frames import with_columns_no_pushdown, union_all
from tallyhouse.reports.summaries import profile
from tallyhouse.sources.feeds import SOURCES


def check_strict_load(
    parsed_lines: DataFrame,
    statement_files: DataFrame,
    window: DateWindow = DEFAULT_WINDOW,
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Return the ``verdict`` of a strict (all-or-nothing) load for each household and source."""
    in_window = window.holds(col("date"))
    lines = parsed_lines.select(
        *LINE_KEY,
        "household_id",
        "invalid",
        in_window.alias("dated"),
        (in_window & (col("reason") == "missing_amount")).alias("no_amount"),
    ).distinct()
    files = statement_files.select("household_id", "source", lit(True).alias("listed"))
    metrics = {
        "file_count": count("listed"),
        "line_count": count("line_no"),
        "invalid_lines": count_if("invalid"),
        "null_amount_lines": count_if("no_amount"),
        "dated_lines": count_if("dated"),
    }
    households = (
        union_all([lines, files])
        .groupBy("household_id", "source")
        .agg(
            struct(*(metric.alias(name) for name, metric in metrics.items())).alias(
                "tallies"
            )
        )
        .groupBy("household_id")
        .agg(map_from_entries(collect_list(struct("source", "tallies"))).alias("banks"))
    )
    source_metrics = col("banks")[col("source")]
    counts = households.withColumn("source", explode(lit(list(sources)))).select(
        "household_id",
        "source",
        *(zeroifnull(source_metrics[name]).alias(name) for name in metrics),
    )
    verdict = (
        when(col("file_count") + col("line_count") == 0, "no_files")
        .when(col("invalid_lines") > 0, "invalid_value")
        .when(col("null_amount_lines") > 0, "null_amount")
        .when(col("dated_lines") == 0, "no_rows")
        .otherwise("ok")
    )
    return counts.withColumn("verdict", verdict).drop("dated_lines")


def cleaning_funnel(
    parsed_lines: DataFrame,
    window: DateWindow = DEFAULT_WINDOW,
    precedence: Sequence[str] = SOURCES,
) -> DataFrame:
    """Count lines by cleaning outcome per household and source; ``loaded`` is their total.

    Duplicates within a feed are counted before the date filter, and cross-feed duplicates after it.
    """
    lines = parsed_lines.select(
        *LINE_KEY, *TRANSACTION_KEY, is_valid_line().alias("readable")
    ).distinct()
    source_counts = array(*(count_if(col("source") == source) for source in precedence))
    transactions_by_source = (
        lines.groupBy(*TRANSACTION_KEY, "readable")
        .agg(
            source_counts.alias("per_bank"),
            min_source_rank(precedence).alias("first_bank"),
        )
        .select("*", posexplode("per_bank").alias("bank", "lines"))
        .filter(col("lines") > 0)
        .withColumn("source", get(lit(list(precedence)), "bank"))
    )
    is_valid = col("readable")
    in_window = window.holds(col("date"))
    is_preferred_source = col("bank") == col("first_bank")
    return transactions_by_source.groupBy("household_id", "source").agg(
        F.sum("lines").alias("loaded"),
        F.sum(when(is_valid, 0).otherwise(col("lines"))).alias("rejected"),
        F.sum(when(is_valid, col("lines") - 1).otherwise(0)).alias("duplicates"),
        count_if(is_valid & ~in_window).alias("outside_window"),
        count_if(is_valid & in_window & ~is_preferred_source).alias(
            "cross_feed_duplicates"
        ),
        count_if(is_valid & in_window & is_preferred_source).alias("kept"),
    )


def feed_profile(
    parsed_lines: DataFrame,
    window: DateWindow = DEFAULT_WINDOW,
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Run :func:`profile` on the cleaned transactions of each source and the ``combined`` set."""
    source_labels = [
        when(bool_or(col("source") == source), source) for source in sources
    ]
    transactions_by_data_set = (
        clean_lines(parsed_lines, window)
        .groupBy(*TRANSACTION_KEY)
        .agg(array(*source_labels, lit("combined")).alias("data_sets"))
        .withColumn("data_set", explode("data_sets"))
        .dropna(subset="data_set")
        .withColumn("transaction_type", transaction_direction(col("amount")))
    )
    return profile(transactions_by_data_set, by=["household_id", "data_set"])


def find_collapsed_purchases(
    parsed_lines: DataFrame, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find transactions repeated within a single file and the amount lost by deduplicating them.

    Overlapping exports cause duplicates across files; repeats within one file are probably genuine.
    """
    transaction_keys = ("household_id", "source", "date", "amount", "description")
    return (
        clean_lines(parsed_lines, window)
        .groupBy(*transaction_keys, "file_id")
        .agg(count_distinct("line_no").alias("lines"))
        .groupBy(*transaction_keys)
        .agg(F.max("lines").alias("copies"), count("*").alias("file_count"))
        .filter(col("copies") > 1)
        .withColumn("lost_amount", coalesce_total(col("amount") * (col("copies") - 1)))
    )


def find_balance_breaks(account_lines: DataFrame) -> DataFrame:
    """Find raw debit/credit lines whose balance differs from the previous balance plus the amount.

    Files are ordered newest first. Each line is exploded to ``line_no`` and ``line_no - 1``, so
    grouping pairs it with its predecessor without requiring a whole file to fit in one task.
    """
    stripped_cols = {field: stripped(field) for field in ("debit", "credit", "balance")}
    debit, credit, balance = (parse_amount(col(field)) for field in stripped_cols)
    is_parseable = (isnull("debit") == debit.isNull()) & (
        isnull("credit") == credit.isNull()
    )
    lines = with_columns_no_pushdown(
        account_lines.withColumns(stripped_cols),
        amount=when(is_parseable, coalesce(credit, debit, lit(0).cast(MONEY))),
        balance=balance,
    )
    is_current = col("place") == col("line_no")
    line_pairs = (
        lines.withColumn(
            "place", explode(array("line_no", col("line_no").cast("long") - 1))
        )
        .groupBy("file_id", "place")
        .agg(
            *(
                F.max(when(is_current, col(name))).alias(name)
                for name in ("household_id", "amount")
            ),
            F.max(when(is_current, col("balance"))).alias("printed_balance"),
            F.max(when(~is_current, col("balance"))).alias("previous_balance"),
        )
    )
    expected_balance = col("previous_balance") + col("amount")
    return line_pairs.filter(col("printed_balance") != expected_balance).select(
        "file_id",
        col("place").cast("int").alias("line_no"),
        "household_id",
        "amount",
        "printed_balance",
        expected_balance.cast(MONEY).alias("expected_balance"),
        (col("printed_balance") - expected_balance).cast(MONEY).alias("difference"),
    )
