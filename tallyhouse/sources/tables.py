"""Schemas and readers for the tables in a data directory.

Each table is either plain Parquet in ``<name>.parquet`` or a stored table in ``<name>``. A build's
output directory is therefore also a valid data directory, containing the ``ledger`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from tallyhouse.errors import MissingInputError
from tallyhouse.functions.months import month_label
from tallyhouse.model import (
    BOOLEAN,
    DATE,
    INT,
    LEDGER_SCHEMA,
    LONG,
    MONEY,
    TEXT,
    TIME,
    schema,
)
from tallyhouse.sources.feeds import FEEDS
from tallyhouse.sources.filesystem import Folder, glob_literal
from tallyhouse.sources.stored import StoredTable

# Lineage columns of a statement line. Rows with the same file_id and line_no are duplicates.
_LINE_ORIGIN_SCHEMA = schema(
    file_id=LONG, line_no=INT, household_id=LONG, received_at=TIME
)
_RULE_SCHEMA = schema(rule_no=LONG, pattern=TEXT, category=TEXT)

SCHEMAS = {
    **{feed.name: schema(_LINE_ORIGIN_SCHEMA, feed.text_schema) for feed in FEEDS},
    "statement_files": schema(
        file_id=LONG,
        household_id=LONG,
        account_id=LONG,
        source=TEXT,
        file_name=TEXT,
        period_start=DATE,
        period_end=DATE,
        received_at=TIME,
    ),
    "uploads": schema(
        upload_id=LONG,
        household_id=LONG,
        source=TEXT,
        file_name=TEXT,
        received_at=TIME,
        csv_text=TEXT,
    ),
    "feed_layouts": schema(
        source=TEXT,
        field_names=ArrayType(TEXT),
        field_separator=TEXT,
        date_order=TEXT,
        decimal_mark=TEXT,
        date_field=TEXT,
        description_field=TEXT,
        amount_field=TEXT,
        debit_field=TEXT,
        credit_field=TEXT,
        negate_debit=BOOLEAN,
    ),
    "accounts": schema(
        account_id=LONG,
        household_id=LONG,
        source=TEXT,
        bsb_number=TEXT,
        account_number=TEXT,
        opening_balance=MONEY,
    ),
    "ledger": LEDGER_SCHEMA,
    "category_reviews": schema(
        review_id=LONG, transaction_id=LONG, reviewed_at=TIME, category=TEXT
    ),
    "category_rules": _RULE_SCHEMA,
    "draft_rules": _RULE_SCHEMA,
    "household_rules": schema(
        rule_id=LONG, household_id=LONG, pattern=TEXT, category=TEXT
    ),
}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve the path of the table ``name`` in a data directory."""
    parquet_path = f"{data_dir}/{name}.parquet"
    return (
        parquet_path if Folder(spark, parquet_path).exists() else f"{data_dir}/{name}"
    )


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the stored or plain Parquet table at ``path`` with the declared schema of ``name``.

    The result is a snapshot, unaffected by later commits. Raises ``MissingInputError`` if the
    table is missing or is a stored table whose first write was never committed.
    """
    return _open_table(spark, path, name).select(*SCHEMAS[name].names)


def read_ledger_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger with a ``month`` column, for partition pruning on a stored table."""
    ledger = _open_table(spark, table_path(spark, data_dir, "ledger"), "ledger")
    return (
        ledger
        if "month" in ledger.columns
        else ledger.withColumn("month", month_label("date"))
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a data directory."""
    return read_with_schema(spark, table_path(spark, data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def _open_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    if not Folder(spark, path).exists():
        raise MissingInputError(f"there is no table {name} at {path}")
    if StoredTable.lies_at(spark, path):
        return StoredTable(spark, path).read()
    return spark.read.schema(SCHEMAS[name]).parquet(glob_literal(path))
