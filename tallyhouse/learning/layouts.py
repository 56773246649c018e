"""Layout inference for uploads that fail to parse because of an unknown bank or a changed header.

The separator, header, date order and decimal mark are detected from the file itself. Column roles
are predicted from header words and value types, by a model trained on files with known layouts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    datediff,
    exists,
    explode,
    format_string,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.functions import csv_text
from tallyhouse.functions.parsing import DATE_ORDERS, normalize_date_order, parse_date
from tallyhouse.functions.statistics import lower_median
from tallyhouse.functions.text import stripped, words_of
from tallyhouse.learning import voting
from tallyhouse.model import TRANSACTION_SCHEMA
from tallyhouse.operators.cleaning import clean_lines, deduplicate, is_valid_line
from tallyhouse.operators.frames import with_columns_no_pushdown
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.uploads import ROLES, parse_uploads, split_uploads, with_layouts
from tallyhouse.sources.whole_files import split_files

UNKNOWN_SOURCE = "Unknown"
SEPARATORS = (",", ";", "|", "\t")
LAYOUT_COLUMNS = tuple(
    name for name in SCHEMAS["feed_layouts"].names if name != "source"
)

# Regex for each value type, in priority order. The first match applies.
_VALUE_TYPE_PATTERNS = {
    "date": r"\A[0-9]{1,4}[/.-][0-9]{1,2}[/.-][0-9]{1,4}\z",
    "negative": r"\A-[0-9][0-9.,]*\z",
    "digits": r"\A[0-9][0-9-]{5,}\z",
    "positive": r"\A\+?[0-9][0-9.,]*\z",
    "code": r"\A\S{1,7}\z",
    "text": r"\S",
}
_DATE_AND_AMOUNT_TYPES = ("date", "negative", "positive")
_FILE_STRUCTURE_COLUMNS = ("upload_id", "separator", "headerless", "width")


def propose_layouts(uploads: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the uploads with no matching layout, each with its ``problem`` and a proposed layout.

    The proposal uses the columns of the layouts table, so the result can be passed directly to
    :func:`parse_uploads`. These columns are null if no layout could be inferred. ``confidence`` is
    the lowest vote share that any selected column has for its assigned role.
    """
    checked = split_uploads(with_layouts(uploads, layouts))
    model = voting.fit(_build_labelled_columns(checked.filter(col("status") == "ok")))
    unmatched = materialize(
        checked.filter(col("status").isin("unknown_source", "missing_field")).select(
            *uploads.columns, col("status").alias("problem")
        )
    )
    cells = _cells(_split_with_inferred_separator(unmatched))
    columns = materialize(
        _extract_column_features(cells, keys=[], clues=_format_hint_aggs())
    )
    votes = voting.count_votes(columns, model, ["upload_id", "column_no"])
    return materialize(
        unmatched.join(_assign_column_roles(columns, votes), "upload_id", "left")
    )


def evaluate_layouts(proposals: DataFrame) -> DataFrame:
    """Return each proposed layout with its counts of total and successfully parsed records."""
    parse_counts = (
        parse_uploads(proposals)
        .groupBy("upload_id")
        .agg(
            count("record_no").alias("record_count"),
            count_if(is_valid_line()).alias("readable_count"),
        )
    )
    layouts = proposals.select(
        "upload_id", "household_id", "source", "problem", *LAYOUT_COLUMNS, "confidence"
    )
    return layouts.join(parse_counts, "upload_id", "left").fillna(
        0, ["record_count", "readable_count"]
    )


def recover_transactions(proposals: DataFrame) -> DataFrame:
    """Parse uploads with their proposed layouts into deduplicated transactions, ready to store.

    A transaction found in several uploads keeps the ``upload_id`` with the highest layout
    ``confidence``. A null source defaults to ``Unknown``.
    """
    with_source = proposals.fillna({"source": UNKNOWN_SOURCE})
    lines = clean_lines(parse_uploads(with_source))
    scored = skew_safe_join(
        lines, proposals.select("upload_id", "confidence"), ["upload_id"]
    )
    best_upload = F.min(struct(-col("confidence"), "upload_id", "confidence")).alias(
        "surest"
    )
    deduplicated = deduplicate(scored, (), best_upload, other_banks=True)
    return deduplicated.select(
        *TRANSACTION_SCHEMA.names, "surest.upload_id", "surest.confidence"
    )


def _infer_value_type(value: Column) -> Column:
    return coalesce(
        *(
            when(value.rlike(pattern), value_type)
            for value_type, pattern in _VALUE_TYPE_PATTERNS.items()
        )
    )


def _split_with_inferred_separator(uploads: DataFrame) -> DataFrame:
    """Split each file on the separator with the highest median count per record, outside quotes.

    A file whose first record contains a date or an amount is treated as headerless and gets
    positional column names.
    """
    text = csv_text.strip_byte_order_mark("csv_text")
    files = with_columns_no_pushdown(
        uploads, bare=csv_text.split_records(regexp_replace(text, '"[^"]*"', ""))
    )

    def score_separator(separator: Column) -> Column:
        def count_separators(record: Column) -> Column:
            return length(record) - length(replace(record, separator))

        median_count = lower_median(transform("bare", count_separators))
        return struct(median_count.alias("n"), separator.alias("separator"))

    scores = transform(lit(list(SEPARATORS)), score_separator)
    files = with_columns_no_pushdown(files, best=array_max(scores))
    separator = when(col("best.n") > 0, col("best.separator"))
    first_fields = csv_text.split_raw_fields(
        get(csv_text.split_records(text), 0), separator
    )
    headerless = exists(
        first_fields,
        lambda field: _infer_value_type(stripped(csv_text.unquoted(field))).isin(
            *_DATE_AND_AMOUNT_TYPES
        ),
    )
    names = when(headerless, _positional_column_names(col("best.n") + 1))
    with_format = with_columns_no_pushdown(
        files, field_separator=separator, field_names=names
    )
    parsed = split_files(
        with_format, col("field_separator"), col("field_names"), array()
    )
    return parsed.filter(col("status") == "ok")


def _cells(files: DataFrame) -> DataFrame:
    """Explode split ``files`` into one row per cell: its column, ``value`` and type (``kind``)."""
    fields = csv_text.split_raw_fields(col("record"), col("separator"))
    cells = (
        files.withColumns(
            {"headerless": isnotnull("field_names"), "width": size("names")}
        )
        .withColumn("record", explode("records"))
        .select("*", posexplode(fields).alias("column_no", "field"))
        .withColumn("name", get("names", "column_no"))
        .withColumn("value", stripped(csv_text.unquoted(col("field"))))
        .dropna(subset="name")
    )
    return with_columns_no_pushdown(
        cells, value=col("value"), kind=_infer_value_type(col("value"))
    )


def _extract_column_features(
    cells: DataFrame, keys: Sequence[str], clues: Sequence[Column]
) -> DataFrame:
    """Aggregate ``cells`` to one row per file column, with ``features`` for the voting model.

    The features are the column's header or position, its most common value type and its fill rate.
    ``keys`` are extra grouping columns and ``clues`` are extra aggregate expressions.
    """
    type_counts = (
        struct(
            count_if(col("kind") == value_type).alias("n"),
            lit(value_type).alias("kind"),
        )
        for value_type in _VALUE_TYPE_PATTERNS
    )
    columns = cells.groupBy(*_FILE_STRUCTURE_COLUMNS, "column_no", "name", *keys).agg(
        greatest(*type_counts).alias("usual"),
        (count("kind") / count("*")).alias("filled"),
        *clues,
    )

    position_features = array(format_string("column %d of %d", "column_no", "width"))
    name_features = array_append(
        words_of("name", min_length=2), format_string("titled %s", "name")
    )
    value_type = when(col("usual.n") > 0, col("usual.kind"))
    fill_rate = col("filled")
    fill_bucket = (
        when(fill_rate > 0.95, "always")
        .when(fill_rate > 0.5, "mostly")
        .otherwise("seldom")
    )
    value_features = array_compact(
        array(value_type, concat_ws(" ", fill_bucket, value_type))
    )
    header_features = when(col("headerless"), position_features).otherwise(
        name_features
    )
    return with_columns_no_pushdown(
        columns, features=concat(header_features, value_features)
    )


def _build_labelled_columns(files: DataFrame) -> DataFrame:
    """Build one training example per column of files with known layouts, labelled by role."""
    roles = (when(col("name") == col(f"{role}_field"), role) for role in ROLES)
    cells = _cells(files).withColumn("label", coalesce(*roles, lit("other")))
    return _extract_column_features(cells, keys=["label"], clues=[]).withColumn(
        "weight", lit(1)
    )


def _format_hint_aggs() -> list[Column]:
    """Return aggregates for inferring a column's date order, decimal mark and sign.

    ``commas`` is the count of values with a decimal comma minus those with a decimal point.
    """
    value = col("value")

    def rank_date_order(priority: int, order: str) -> Column:
        """Rank by most valid dates, then by shortest date range, since a statement spans weeks."""
        parsed_date = parse_date(normalize_date_order(value, lit(order)))
        span = datediff(F.max(parsed_date), F.min(parsed_date))
        return struct(
            -count(parsed_date), span, lit(priority), lit(order).alias("order")
        )

    def count_diff(left: Column, right: Column) -> Column:
        return count_if(left) - count_if(right)

    return [
        least(*(rank_date_order(*candidate) for candidate in enumerate(DATE_ORDERS)))[
            "order"
        ].alias("order"),
        count_diff(value.rlike(r",[0-9]{1,2}\z"), value.rlike(r"\.[0-9]{1,2}\z")).alias(
            "commas"
        ),
        (count_diff(col("kind") == "positive", col("kind") == "negative") > 0).alias(
            "positive"
        ),
    ]


def _assign_column_roles(columns: DataFrame, votes: DataFrame) -> DataFrame:
    """Build one layout per file by assigning each role to the column with the most votes for it.

    The debit column cannot also be the credit column. The layout uses a single signed amount
    column unless the debit and credit columns average more votes than the best amount column.
    """
    column_key = ["upload_id", "column_no"]
    vote_share = col("votes") / F.sum("votes").over(Window.partitionBy(*column_key))
    hint_cols = ("name", "order", "commas", "positive")
    candidate = struct(
        "votes", -col("column_no"), *hint_cols, vote_share.alias("share")
    )
    candidates = (
        votes.join(columns, column_key)
        .repartition("upload_id")
        .withColumn("bid", candidate)
    )

    def best_candidate(role: str) -> Column:
        return F.max(when(col("label") == role, col("bid")))

    debit_name = best_candidate("debit").over(Window.partitionBy("upload_id"))["name"]
    assigned = (
        candidates.withColumn("is_debit", col("name").eqNullSafe(debit_name))
        .filter(~(col("is_debit") & (col("label") == "credit")))
        .groupBy(*_FILE_STRUCTURE_COLUMNS)
        .agg(*(best_candidate(role).alias(role) for role in ROLES))
    )

    debit_credit_votes = col("debit.votes") + col("credit.votes")
    is_signed = zeroifnull(debit_credit_votes) <= zeroifnull("amount.votes") * 2
    amount_roles = {"amount": is_signed, "debit": ~is_signed, "credit": ~is_signed}
    assigned = assigned.withColumns(
        {role: when(is_used, col(role)) for role, is_used in amount_roles.items()}
    )
    comma_score = sum(zeroifnull(f"{role}.commas") for role in amount_roles)
    complete = assigned.dropna(subset=["date", "description"]).dropna(
        "all", subset=list(amount_roles)
    )
    return complete.select(
        "upload_id",
        when(col("headerless"), _positional_column_names(col("width"))).alias(
            "field_names"
        ),
        col("separator").alias("field_separator"),
        col("date.order").alias("date_order"),
        when(comma_score > 0, ",").otherwise(".").alias("decimal_mark"),
        *(col(f"{role}.name").alias(f"{role}_field") for role in ROLES),
        coalesce("debit.positive", lit(False)).alias("negate_debit"),
        least(*(f"{role}.share" for role in ROLES)).alias("confidence"),
    )


def _positional_column_names(width: Column) -> Column:
    return transform(sequence(lit(1), width), lambda n: format_string("column_%d", n))
