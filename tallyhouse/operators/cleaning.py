"""Parse raw statement lines and deduplicate them into transactions.

Cleaning has two stages. Parsing keeps every line and tags invalid ones with a ``reason``.
Deduplication then keeps one row per transaction, because exports overlap and get redelivered.
Parsing needs no shuffle, so it also works on streaming DataFrames.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    isnull,
    lit,
    map_from_arrays,
    struct,
    upper,
    when,
)

from tallyhouse.functions.parsing import parse_amount, parse_date
from tallyhouse.functions.predicates import transaction_direction
from tallyhouse.functions.text import stripped
from tallyhouse.model import DEFAULT_WINDOW, MONEY, TEXT, TRANSACTION_KEY, DateWindow
from tallyhouse.operators.frames import (
    with_columns_no_pushdown,
    nested_literal,
    union_all,
)
from tallyhouse.sources.feeds import FEEDS, SOURCES, Feed
from tallyhouse.sources.tables import read_table

MONEY_ROLES = ("amount", "debit", "credit")


def parse_fields(
    lines: DataFrame, fields: Mapping[str, Column], signed: Column, negate_debit: Column
) -> DataFrame:
    """Add ``date``, ``amount``, ``description``, ``reason`` and ``invalid`` to ``lines``.

    ``fields`` holds the trimmed text of the date, description and any money fields, keyed by role.
    Where ``signed`` is true, the amount field is used. Otherwise the credit is used, falling back
    to the debit and then to zero.

    ``reason`` is the first validation error, or null; an existing ``reason`` in ``lines`` takes
    precedence. ``invalid`` flags values that are present but unparseable, as opposed to blank.
    """
    roles = [role for role in ("date", *MONEY_ROLES) if role in fields]
    text_cols = {f"_{role}_text": fields[role] for role in roles}
    value_cols = {
        f"_{role}": (parse_date if role == "date" else parse_amount)(
            col(f"_{role}_text")
        )
        for role in roles
    }

    existing_reason = (
        col("reason") if "reason" in lines.columns else lit(None).cast(TEXT)
    )
    reasons = [existing_reason]
    invalid = existing_reason.isNotNull()
    for role in roles:
        blank = isnull(f"_{role}_text")
        malformed = ~blank & isnull(f"_{role}")
        if role in ("date", "amount"):
            reasons.append(
                when(blank if role == "date" else blank & signed, f"missing_{role}")
            )
        reasons.append(when(malformed, f"bad_{role}"))
        invalid |= malformed

    amount, debit, credit = (
        col(f"_{role}") if role in roles else lit(None).cast(MONEY)
        for role in MONEY_ROLES
    )
    credit_or_debit = coalesce(
        credit, when(negate_debit, -debit), debit, lit(0).cast(MONEY)
    )
    parsed = with_columns_no_pushdown(
        lines.withColumns(text_cols).withColumns(value_cols),
        date=col("_date"),
        amount=when(signed, amount).otherwise(credit_or_debit),
        reason=coalesce(*reasons),
        invalid=invalid,
    )
    return parsed.withColumn("description", upper(fields["description"])).drop(
        *text_cols, *value_cols
    )


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse the raw lines of one feed; see :func:`parse_fields`.

    Feed-specific fields are moved unchanged into the ``raw`` map, so that all feeds share one
    schema. ``raw_value`` is the value of the field that ``reason`` refers to. Other columns, such
    as the household and line position, are passed through.
    """
    raw_names = {field: f"_raw_{field}" for field in feed.fields}
    parsed = parse_fields(
        lines.withColumnsRenamed(raw_names),
        {role: stripped(raw_names[field]) for role, field in feed.roles.items()},
        signed=lit(feed.amount_field is not None),
        negate_debit=lit(False),
    )
    rejected_values = [
        when(col("reason").endswith(f"_{role}"), col(raw_names[field]))
        for role, field in feed.roles.items()
    ]
    metadata_cols = {
        "source": lit(feed.source),
        "raw_value": coalesce(*rejected_values),
        "raw": map_from_arrays(lit(list(raw_names)), array(*raw_names.values())),
    }
    return parsed.withColumns(metadata_cols).drop(*raw_names.values())


def parse_feeds(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Parse the raw lines of each feed and union the results."""
    return union_all(parse_lines(lines, feed) for feed, lines in feeds.items())


def read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse all feed tables in ``data_dir``."""
    return parse_feeds({feed: read_table(spark, data_dir, feed.name) for feed in FEEDS})


def is_valid_line() -> Column:
    """Return whether a parsed line is a valid transaction."""
    return col("reason").isNull()


def clear_valid_raw_text(parsed: DataFrame) -> DataFrame:
    """Null out ``raw`` and ``file`` on valid lines to save storage; rejected lines keep them."""
    raw_cols = [name for name in ("raw", "file") if name in parsed.columns]
    return parsed.withColumns(
        {name: when(~is_valid_line(), col(name)) for name in raw_cols}
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their position, reason and raw fields."""
    return parsed.filter(~is_valid_line()).drop(
        "date", "amount", "description", "invalid"
    )


def clean_lines(parsed: DataFrame, window: DateWindow = DEFAULT_WINDOW) -> DataFrame:
    """Return the valid lines dated within ``window``, including duplicates."""
    return parsed.filter(is_valid_line() & window.holds(col("date")))


def min_source_rank(precedence: Sequence[str]) -> Column:
    """Return the lowest zero-based index in ``precedence`` of any ``source`` in the group.

    A numeric minimum runs as a hash aggregate, whereas a string minimum needs a sort aggregate.
    """
    return F.min(array_position(lit(list(precedence)), col("source"))).cast("int") - 1


def deduplicate(
    df: DataFrame,
    precedence: Sequence[str] = SOURCES,
    *aggs: Column,
    other_banks: bool = False,
) -> DataFrame:
    """Deduplicate by household, date, amount and description, with the row count in ``copies``.

    Separate purchases with the same key are also merged, since statements cannot distinguish them
    from overlapping exports. If several banks list a transaction, the first in ``precedence``
    becomes its source. Sources missing from ``precedence`` require ``other_banks`` and rank last,
    by name. ``aggs`` are additional aggregates computed over each group of duplicates.
    """
    ranked_sources = nested_literal(list(precedence), "array<string>")
    if other_banks:
        position = array_position(ranked_sources, col("source"))
        source = F.min(struct(position == 0, position, "source"))["source"]
    else:
        source = ranked_sources[min_source_rank(precedence)]
    return df.groupBy(*TRANSACTION_KEY).agg(
        transaction_direction(col("amount")).alias("transaction_type"),
        source.alias("source"),
        count("*").alias("copies"),
        *aggs,
    )


def clean_transactions(
    parsed: DataFrame, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Filter and deduplicate parsed lines into transactions, using one shuffle for all feeds."""
    return deduplicate(clean_lines(parsed, window)).drop("copies")
