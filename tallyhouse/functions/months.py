"""Calendar month helpers. Months are formatted as ``yyyy-MM`` so that they sort as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, date_format, expr, lit, sequence, trunc


def month_label(date_col: Column | str) -> Column:
    """Format ``date_col`` as a ``yyyy-MM`` month label."""
    return date_format(date_col, "yyyy-MM")


def first_day(month: Column | str) -> Column:
    """Return the first day of a ``yyyy-MM`` month."""
    return concat(month, lit("-01")).cast("date")


def month_starts(start: Column | str, end: Column | str) -> Column:
    """Return the first day of each month overlapping the inclusive range ``start`` to ``end``."""
    return sequence(
        trunc(start, "month"), trunc(end, "month"), expr("INTERVAL 1 MONTH")
    )


def shift_month(month: str, offset: int) -> str:
    """Add ``offset`` months to a ``yyyy-MM`` month label."""
    year, month_number = month.split("-")
    year, month_index = divmod(int(year) * 12 + int(month_number) - 1 + offset, 12)
    return f"{year:04d}-{month_index + 1:02d}"
