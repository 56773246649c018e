"""Parsing of whole CSV files stored one per row in the ``csv_text`` column.

Each file has its own separator and header, and a malformed file does not affect the others. Files
are split within their partition, with no shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    get,
    posexplode,
    size,
    transform,
    when,
)

from tallyhouse.functions import csv_text
from tallyhouse.operators.frames import with_columns_no_pushdown


def split_files(
    files_df: DataFrame, separator: Column, names: Column, needed: Column
) -> DataFrame:
    """Add each file's ``status``, ``separator``, field ``names`` and data ``records``.

    If ``names`` is null, the file's first record is used as its header. The status is the first
    match among ``unknown_source`` (no separator), ``broken_quotes``, ``empty``,
    ``missing_field`` (a required field in ``needed`` is absent) and ``ok``.
    """
    text = csv_text.strip_byte_order_mark("csv_text")
    split_df = with_columns_no_pushdown(
        files_df,
        separator=separator,
        well_quoted=csv_text.is_well_quoted(text, separator),
        records=csv_text.split_records(text),
    )
    header = transform(
        csv_text.split_raw_fields(get("records", 0), separator), csv_text.unquoted
    )
    with_names_df = with_columns_no_pushdown(
        split_df,
        names=coalesce(names, header),
        records=F.slice(
            "records", when(names.isNull(), 2).otherwise(1), array_size("records")
        ),
        empty=get("records", 0).isNull(),
    )
    status = (
        when(separator.isNull(), "unknown_source")
        .when(~col("well_quoted"), "broken_quotes")
        .when(col("empty"), "empty")
        .when(size(array_except(needed, "names")) > 0, "missing_field")
        .otherwise("ok")
    )
    return with_columns_no_pushdown(with_names_df, status=status).drop(
        "well_quoted", "empty"
    )


def explode_file_records(
    split_df: DataFrame, field_mapping: Mapping[str, Column]
) -> DataFrame:
    """Explode :func:`split_files` output to one row per record, with mapped fields as columns.

    ``field_mapping`` maps output columns to field names; a duplicate name resolves to its first
    occurrence. Values are only unquoted, and are null if empty or missing. ``raw`` is the original
    record and ``record_no`` its position. ``reason`` is ``overlong_record`` if there are more
    fields than names. An unreadable file yields a single row, with its status as the reason.
    """
    is_readable = col("status") == "ok"
    indexes = {
        f"_{column}_at": csv_text.index_of("names", name)
        for column, name in field_mapping.items()
    }
    indexed_df = with_columns_no_pushdown(
        split_df, width=array_size("names"), **indexes
    )
    passthrough_cols = [
        name
        for name in indexed_df.columns
        if name not in ("csv_text", "names", "records")
    ]
    raw_records = when(is_readable, col("records")).otherwise(array("csv_text"))
    records_df = with_columns_no_pushdown(
        indexed_df.select(
            *passthrough_cols, posexplode(raw_records).alias("record_no", "raw")
        ),
        fields=when(
            is_readable, csv_text.split_raw_fields(col("raw"), col("separator"))
        ),
    )
    is_overlong = array_size("fields") > col("width")
    value_cols = {
        column: csv_text.unquoted(get("fields", index_col))
        for column, index_col in zip(field_mapping, indexes)
    }
    lineage_cols = {
        "record_no": when(is_readable, col("record_no") + 1),
        "reason": when(~is_readable, col("status")).when(
            is_overlong, "overlong_record"
        ),
    }
    return records_df.withColumns(value_cols | lineage_cols).drop(
        "status", "width", "fields", *indexes
    )
