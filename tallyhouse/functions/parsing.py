"""Parsers for dates and amounts in bank statements. Invalid input yields null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    replace,
    translate,
    when,
)

from tallyhouse.model import DATE, MONEY

# The catch-all alternative consumes any other text, so it never reaches the lenient date cast.
_DMY_PATTERN = r"(?s)\A(?:([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})|.*)\z"
_DATE_PARTS_PATTERN = r"\A([0-9]+)[/.-]([0-9]+)[/.-]([0-9]+)\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]{1,12}(?:\.[0-9]+)?\z"

# Maps each date order to the regex replacement that reorders its parts as day/month/year.
DATE_ORDERS = {"DMY": "$1/$2/$3", "MDY": "$2/$1/$3", "YMD": "$3/$2/$1"}


def parse_date(text: Column) -> Column:
    """Parse trimmed ``text`` as a day/month/year date, with or without zero padding."""
    return regexp_replace(text, _DMY_PATTERN, "$3-$2-$1").try_cast(DATE)


def parse_amount(text: Column) -> Column:
    """Parse trimmed ``text`` as an amount rounded to cents, ignoring comma thousands separators.

    A cast alone would also accept ``4e2`` and ``.5``, which are not valid statement amounts.
    """
    cleaned = replace(text, lit(","))
    return when(cleaned.rlike(_DECIMAL_PATTERN), cleaned.try_cast(MONEY))


def normalize_date_order(text: Column, date_order: Column) -> Column:
    """Convert trimmed ``text`` from ``date_order`` to day/month/year for :func:`parse_date`."""
    templates = [
        when(date_order == order, template) for order, template in DATE_ORDERS.items()
    ]
    return regexp_replace(text, lit(_DATE_PARTS_PATTERN), coalesce(*templates))


def normalize_decimal_mark(text: Column, decimal_mark: Column) -> Column:
    """Convert ``text`` from ``decimal_mark`` to decimal-point notation for :func:`parse_amount`."""
    return when(decimal_mark == ",", translate(text, ",.", ".,")).otherwise(text)
