"""Parsing of uploaded statement files, driven by a table of layouts.

A layout describes one bank's file format: separator, header or field names, date order, decimal
mark, and field mapping. Supporting a new bank takes a new row in that table and no code changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lit, size, when, xxhash64

from tallyhouse.functions.csv_text import split_raw_fields
from tallyhouse.functions.parsing import normalize_date_order, normalize_decimal_mark
from tallyhouse.functions.text import stripped
from tallyhouse.model import TIME
from tallyhouse.operators.cleaning import MONEY_ROLES, parse_fields
from tallyhouse.operators.frames import ensure_parallelism
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.sources.csv_files import CsvFiles, household_id_from_path
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.whole_files import explode_file_records, split_files

ROLES = ("date", "description", *MONEY_ROLES)

# A record's origin, raw text, and rejection reason, if any.
RECORD_LINEAGE_COLUMNS = (
    "upload_id",
    "household_id",
    "source",
    "file_name",
    "record_no",
    "raw",
    "reason",
)


def read_upload_files(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Read one bank's CSV files under ``path`` as rows of an uploads table."""
    files_df = CsvFiles(spark, path).read("text", wholetext=True)
    return files_df.select(
        xxhash64("file").alias("upload_id"),
        household_id_from_path("file").alias("household_id"),
        lit(source).alias("source"),
        "_metadata.file_name",
        col("_metadata.file_modification_time").cast(TIME).alias("received_at"),
        col("value").alias("csv_text"),
    )


def with_layouts(uploads_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Left join uploads to layouts on ``source``; layout columns are null for unknown sources."""
    return skew_safe_join(
        ensure_parallelism(uploads_df, "upload_id"), layouts_df, ["source"], "left"
    )


def split_uploads(uploads_df: DataFrame) -> DataFrame:
    """Split uploads into records using their joined layout columns; see :func:`split_files`."""
    required_fields = array_compact(array(*(f"{role}_field" for role in ROLES)))
    return split_files(
        uploads_df, col("field_separator"), col("field_names"), required_fields
    )


def check_uploads(uploads_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Return each upload's ``status`` and, if ``ok``, its total and overlong record counts."""
    overlong_records = F.filter(
        "records",
        lambda record: size(split_raw_fields(record, col("separator"))) > size("names"),
    )
    is_readable = col("status") == "ok"
    return split_uploads(with_layouts(uploads_df, layouts_df)).select(
        "upload_id",
        "household_id",
        "source",
        "status",
        when(is_readable, size("records")).cast("long").alias("record_count"),
        when(is_readable, size(overlong_records)).cast("long").alias("overlong_count"),
    )


def parse_uploads(uploads_df: DataFrame) -> DataFrame:
    """Parse the records of uploads joined to their layouts, using the same rules as feed lines."""
    field_mapping = {f"{role}_text": col(f"{role}_field") for role in ROLES}
    text_cols = {role: stripped(f"{role}_text") for role in ROLES}
    text_cols["date"] = normalize_date_order(text_cols["date"], col("date_order"))
    for role in MONEY_ROLES:
        text_cols[role] = normalize_decimal_mark(text_cols[role], col("decimal_mark"))
    parsed_df = parse_fields(
        explode_file_records(split_uploads(uploads_df), field_mapping),
        text_cols,
        signed=col("amount_field").isNotNull(),
        negate_debit=col("negate_debit"),
    )
    return parsed_df.select(
        *RECORD_LINEAGE_COLUMNS, "date", "amount", "description", "invalid"
    )


def extract_export_records(uploads_df: DataFrame, feed: Feed) -> DataFrame:
    """Extract unparsed records from the uploads of a feed's bank, using the feed's field names."""
    split_df = split_files(
        ensure_parallelism(
            uploads_df.filter(col("source") == feed.source), "upload_id"
        ),
        separator=lit(","),
        names=lit(None if feed.titles else list(feed.fields)).cast("array<string>"),
        needed=lit([feed.title_of(field) for field in feed.roles.values()]),
    )
    records_df = explode_file_records(
        split_df, {field: lit(feed.title_of(field)) for field in feed.fields}
    )
    return records_df.select(*RECORD_LINEAGE_COLUMNS, "received_at", *feed.fields)
