"""Expressions for parsing a column that contains entire CSV files (RFC 4180).

Spark's CSV reader uses one separator and header per scan and silently repairs malformed quoting.
These expressions read the separator from a column and keep malformed files detectable.
All regex repetition is possessive, so long fields cause no backtracking or stack overflow.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    format_string,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from tallyhouse.functions.text import regex_literal

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
# A comma-delimited field. Quotes are treated as literals unless the field starts with one.
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,]*+)'
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'


def strip_byte_order_mark(text: Column | str) -> Column:
    """Remove a leading byte order mark (BOM) from ``text``."""
    return regexp_replace(text, r"\A\x{FEFF}", "")


def is_well_quoted(text: Column, separator: Column) -> Column:
    """Check that every quote in ``text`` encloses a whole field or is doubled inside one."""
    pattern = (
        rf'\A(?:[^"]++|(?<![^%1$s\n]){_QUOTED_FIELD_PATTERN}(?=%1$s|\r?\n|\z))*+\z'
    )
    return regexp_like(text, format_string(pattern, regex_literal(separator)))


def split_records(text: Column) -> Column:
    """Split correctly quoted ``text`` into records, dropping line endings and empty lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def split_raw_fields(record: Column, separator: Column) -> Column:
    """Split a record into fields, preserving their quotes; see :func:`unquoted`."""
    pattern = format_string(
        rf'({_QUOTED_FIELD_PATTERN}|[^"%1$s]*+)%1$s', regex_literal(separator)
    )
    return regexp_extract_all(concat(record, separator), pattern, 1)


def unquoted(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unescaped).otherwise(field)
    )


def is_complete_record(text: Column) -> Column:
    """Check whether ``text`` is one complete comma-separated record, allowing a trailing CR."""
    return ~text.contains('"') | text.rlike(
        rf"\A(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\r?\z"
    )


def has_unclosed_quote(text: Column) -> Column:
    """Check whether ``text`` is the start of a record and ends inside a quoted field."""
    return text.rlike(rf'\A(?:{_FIELD_PATTERN},)*+"(?:[^"]++|"")*+\z')


def parse_record(record: Column) -> Column:
    """Parse a record that passes :func:`is_complete_record`. Empty values may be null."""
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    has_quote = record.contains('"')
    return when(has_quote, transform(fields, unquoted)).otherwise(split(record, ","))


def index_of(names: Column | str, name: Column | str) -> Column:
    """Return the zero-based index of the first ``name`` in ``names``, or null if it is absent."""
    return (nullif(array_position(names, name), lit(0)) - 1).cast("int")
