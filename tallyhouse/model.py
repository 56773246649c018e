"""Data model shared by all jobs: reserved labels, keys, schemas and the date window."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Reserved categories that affect which transactions a report includes.
TRANSFER = "Transfer"
INCOME = "Income"
UNCATEGORIZED = "Uncategorized"

# Deduplication and reporting are scoped to a household.
HOUSEHOLD_KEY = ("household_id",)

# Natural key of a transaction, since statements have no transaction ids.
TRANSACTION_KEY = ("household_id", "date", "amount", "description")

# Identifies a statement line. Feed rows with the same key are duplicate deliveries.
LINE_KEY = ("source", "file_id", "line_no")

# Sort order used to assign ledger ids to transactions.
ID_ORDER = ("date", "household_id", "source", "description", "amount")

# Two totals are considered equal if they differ by less than this.
TOLERANCE = Decimal("0.01")

# Money is decimal, so that a sum does not depend on how rows are partitioned.
MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns``."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in columns.items()]
    )


TRANSACTION_SCHEMA = schema(
    household_id=LONG,
    date=DATE,
    amount=MONEY,
    description=TEXT,
    transaction_type=TEXT,
    source=TEXT,
)
CATEGORIZED_SCHEMA = schema(TRANSACTION_SCHEMA, category=TEXT)
LEDGER_SCHEMA = schema(schema(id=LONG), CATEGORIZED_SCHEMA)


@dataclass(frozen=True)
class DateWindow:
    """Inclusive range of dates to load. Unbounded by default."""

    start: date = date.min
    end: date = date.max

    def __post_init__(self):
        if self.start > self.end:
            raise ValueError(
                f"the date window starts on {self.start}, after its end {self.end}"
            )

    @property
    def first_day(self) -> Column:
        """``start`` as a date literal."""
        return lit(self.start.isoformat()).cast(DATE)

    @property
    def last_day(self) -> Column:
        """``end`` as a date literal."""
        return lit(self.end.isoformat()).cast(DATE)

    def holds(self, day: Column) -> Column:
        """Return whether ``day`` falls within the window."""
        return day.between(self.first_day, self.last_day)


DEFAULT_WINDOW = DateWindow(date(2024, 1, 1), date(2025, 12, 31))

# Months with data for only the first few days, which makes their savings rate unreliable.
INCOMPLETE_MONTHS = ("2026-01",)
