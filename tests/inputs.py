"""Helpers that build small test inputs. All merchants, accounts and amounts are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.tables import SCHEMAS

DEFAULT_RECEIVED_AT = datetime(2025, 6, 1)

# Two overlapping card statements, an account statement that duplicates one purchase, and two rules.
STATEMENT_FILES = {
    "cards/first.csv": "03/01/2025,-4.50,tea room\n31/12/2023,-1,OLD\n",
    "cards/second.csv": 'PENDING,-3,KIOSK\n1/2/2025,"-1,200","Sofa, red"\n3/1/2025,-4.5,TEA ROOM\n',
    "accounts/only.csv": "Transaction Date,Narration,Debit,Credit\n"
    "3/1/2025,Tea Room,-4.50,\n2/1/2025,WAGES,,2000\n,NOTICE,,\n",
    "rules.csv": "pattern,category\ntea,Eating Out\n,Leisure\n",
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``name``; omitted columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def make_df(spark, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path; unspecified tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def count_parquet_rows(folder: str) -> int:
    """Count the rows in all Parquet files under ``folder``, including unreferenced files."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def make_ledger_row(
    iso_date: str, amount, description="SHOP", category="Groceries", **overrides
) -> dict:
    """Build a ledger row, defaulting to household 1 and source Bank_A."""
    amount = Decimal(str(amount))
    return {
        "household_id": 1,
        "date": date.fromisoformat(iso_date),
        "amount": amount,
        "description": description,
        "transaction_type": "income" if amount > 0 else "expense",
        "source": "Bank_A",
        "category": category,
        **overrides,
    }


def make_ledger_df(spark, *rows: dict) -> DataFrame:
    return make_df(
        spark, "ledger", [{"id": n, **row} for n, row in enumerate(rows, start=1)]
    )


def make_rules_df(spark, *rules: tuple) -> DataFrame:
    rows = [
        {"rule_no": rule_no, "pattern": pattern, "category": category}
        for rule_no, (pattern, category) in enumerate(rules, start=1)
    ]
    return make_df(spark, "category_rules", rows)


def make_card_lines(
    *lines: tuple, file_id=1, received_at=DEFAULT_RECEIVED_AT
) -> list[dict]:
    """Build raw lines for one card statement from (date, amount, description) tuples."""
    return _make_feed_lines(
        ("date", "amount", "description"), lines, file_id, received_at
    )


def make_account_lines(
    *lines: tuple, file_id=1, received_at=DEFAULT_RECEIVED_AT
) -> list[dict]:
    """Build raw account statement lines from (date, narration, debit, credit[, balance]) tuples."""
    fields = ("transaction_date", "narration", "debit", "credit", "balance")
    rows = _make_feed_lines(fields, lines, file_id, received_at)
    return [{"account_number": "0000000001", **row} for row in rows]


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order as plain tuples, or as scalars if there is only one column."""
    rows = (df.select(*columns) if columns else df).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def _make_feed_lines(fields, lines, file_id, received_at) -> list[dict]:
    lineage = {"file_id": file_id, "household_id": 1, "received_at": received_at}
    return [
        {**lineage, "line_no": line_no, **dict(zip(fields, line))}
        for line_no, line in enumerate(lines, start=1)
    ]
