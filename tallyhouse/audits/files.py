"""File-level audits: row counts, overlapping exports and statement date coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    dayofmonth,
    explode,
    greatest,
    isnull,
    lead,
    least,
    lit,
    struct,
    when,
)

from tallyhouse.functions.months import month_label, month_starts
from tallyhouse.model import DEFAULT_WINDOW, TRANSACTION_KEY, DateWindow
from tallyhouse.operators.cleaning import clean_lines
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.sources.scratch import materialize

_FILE_KEYS = ("household_id", "source", "file_id")


def file_row_counts(lines: DataFrame, statement_files: DataFrame) -> DataFrame:
    """Count distinct and redelivered lines per file, including empty and unlisted files.

    ``lines`` only needs the ``household_id``, ``source``, ``file_id`` and ``line_no`` columns.
    """
    line_counts = lines.groupBy(*_FILE_KEYS).agg(
        count_distinct("line_no").alias("line_count"),
        (count("*") - count_distinct("line_no")).alias("redelivered_count"),
    )
    manifest = statement_files.select(*_FILE_KEYS, "file_name")
    file_counts = materialize(
        manifest.join(line_counts, list(_FILE_KEYS), "full").fillna(0)
    )
    feed_keys = ["household_id", "source"]
    feed_totals = file_counts.groupBy(*feed_keys).agg(
        F.sum("line_count").alias("feed_total")
    )
    return skew_safe_join(file_counts, feed_totals, feed_keys)


def export_overlaps(
    parsed_lines: DataFrame, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count each file's new transactions and those already delivered in an earlier file.

    Grouping sets compute both in a single pass: each transaction yields one row per file that
    contains it, plus one row attributed to its earliest file.
    """
    transaction_keys = [*TRANSACTION_KEY, "source"]
    first_file_id = F.min(struct("received_at", "carrier"))["carrier"]
    file_counts = (
        clean_lines(parsed_lines, window)
        .withColumn("carrier", col("file_id"))
        .groupingSets(
            [[*transaction_keys, "file_id"], transaction_keys],
            *transaction_keys,
            "file_id"
        )
        .agg(first_file_id.alias("carrier"), isnull("file_id").alias("first_of_all"))
        .groupBy("household_id", "source", col("carrier").alias("file_id"))
        .agg(
            count_if(~col("first_of_all")).alias("transaction_count"),
            count_if("first_of_all").alias("new_count"),
        )
    )
    new_count = col("new_count")
    return file_counts.withColumns(
        {
            "repeated_count": col("transaction_count") - new_count,
            "redundant": new_count == 0,
        }
    )


def compute_statement_coverage(
    statement_files: DataFrame, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Count covered and missing days per account and month, from first to last covered month.

    Each month's covered days are encoded as a bitmask, so overlapping files are merged with a
    bitwise OR and periods never have to be exploded into one row per day.
    """
    periods = (
        statement_files.dropna(subset=["account_id", "period_start", "period_end"])
        .select(
            "account_id",
            greatest("period_start", window.first_day).alias("start"),
            least("period_end", window.last_day).alias("end"),
        )
        .filter(col("start") <= col("end"))
    )
    first_day = dayofmonth(greatest("start", "month"))
    last_day = dayofmonth(least("end", F.last_day("month")))
    covered_months = (
        periods.withColumn("month", explode(month_starts("start", "end")))
        .groupBy("account_id", col("month").alias("covered_month"))
        .agg(bit_or(_bit_mask(last_day) - _bit_mask(first_day - 1)).alias("days"))
    )

    next_covered = lead("covered_month").over(
        Window.partitionBy("account_id").orderBy("covered_month")
    )
    all_months = covered_months.withColumn(
        "until", coalesce(next_covered - 1, "covered_month")
    ).withColumn("month", explode(month_starts("covered_month", "until")))
    day_mask = when(col("month") == col("covered_month"), col("days")).otherwise(0)
    missing_days = dayofmonth(F.last_day("month")) - bit_count(day_mask)
    first_gap_offset = bit_count(day_mask.bitwiseXOR(day_mask + 1)) - 1
    return all_months.select(
        "account_id",
        month_label("month").alias("month"),
        bit_count(day_mask).alias("covered_days"),
        missing_days.alias("missing_days"),
        when(missing_days > 0, date_add("month", first_gap_offset)).alias(
            "first_missing"
        ),
        (missing_days == 0).alias("complete"),
    )


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)
