"""Steps that run before the ledger is stored: load each feed, combine the feeds and categorise.

Each step overwrites one CSV output and returns its row counts, which are collected during the
write to avoid extra passes over the data.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from tallyhouse.errors import InvalidDataError
from tallyhouse.functions.predicates import is_uncategorized
from tallyhouse.model import DEFAULT_WINDOW, TRANSACTION_KEY, DateWindow
from tallyhouse.operators.cleaning import (
    deduplicate,
    is_valid_line,
    parse_lines,
    get_rejected_lines,
    clear_valid_raw_text,
)
from tallyhouse.operators.frames import range_partition, union_all
from tallyhouse.rules.categorizing import categorize
from tallyhouse.rules.matching import is_usable
from tallyhouse.sources.feeds import FEEDS, Feed
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.rule_files import read_rules
from tallyhouse.sources.scratch import materialize_as_parquet
from tallyhouse.sources.statements import read_statements
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.uploads import (
    RECORD_LINEAGE_COLUMNS,
    extract_export_records,
    parse_uploads,
    with_layouts,
)

log = logging.getLogger(__name__)

UPLOADS = "uploads"


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load; ``loaded`` is the sum of the other counts."""

    loaded: int
    rejected: int
    duplicates: int
    outside_window: int
    kept: int


@dataclass(frozen=True)
class CombineReport:
    """Counts of the transactions kept and the cross-feed duplicates dropped when combining feeds."""

    kept: int
    cross_feed_duplicates: int


@dataclass(frozen=True)
class CategorizeReport:
    """Rule coverage counts. Income with no matching rule counts as categorised."""

    categorized: int
    uncategorized: int
    unusable_rules: int


def load_statements(
    spark: SparkSession,
    feed: Feed,
    input_folder: str,
    output_folder: str,
    window: DateWindow = DEFAULT_WINDOW,
    *,
    strict: bool = False,
    consolidated: bool = False,
    gzipped: bool = False,
) -> LoadReport:
    """Load the statement files of one feed; see :func:`read_statements` and :func:`load_feed`."""
    lines = read_statements(spark, feed, input_folder, consolidated=consolidated)
    outputs = Outputs(spark, output_folder, gzipped=gzipped)
    return load_feed(lines, feed, outputs, window, strict=strict)


def load_feed(
    lines: DataFrame,
    feed: Feed,
    outputs: Outputs,
    window: DateWindow = DEFAULT_WINDOW,
    *,
    strict: bool = False,
) -> LoadReport:
    """Overwrite a feed's clean output with the deduplicated transactions from its raw ``lines``."""
    return _load(
        parse_lines(lines, feed), feed.name, [feed.source], outputs, window, strict
    )


def load_uploads(
    uploads: DataFrame,
    layouts: DataFrame,
    outputs: Outputs,
    window: DateWindow = DEFAULT_WINDOW,
    *,
    strict: bool = False,
) -> LoadReport:
    """Parse whole uploaded files from any bank and overwrite the ``uploads`` clean output."""
    parsed = parse_uploads(with_layouts(uploads, layouts))
    return _load(parsed, UPLOADS, (), outputs, window, strict)


def read_exports(uploads: DataFrame, feed: Feed, outputs: Outputs) -> DataFrame:
    """Return the valid records in a feed's uploads, quarantining malformed files and records."""
    records = extract_export_records(uploads, feed)
    quarantine(records.select(*RECORD_LINEAGE_COLUMNS), f"{feed.name}_exports", outputs)
    return records.filter(is_valid_line()).drop("raw", "reason")


def land_statements(uploads: DataFrame, outputs: Outputs) -> None:
    """Load whole statement files into the tables that the audits read.

    Writes a table of raw, numbered lines for each feed, plus ``statement_files``, in which each
    file's account and period are left null.
    """
    column_mapping = {"upload_id": "file_id", "record_no": "line_no"}
    records_by_feed = {
        feed.name: read_exports(uploads, feed, outputs) for feed in FEEDS
    }
    for name, df in {**records_by_feed, "statement_files": uploads}.items():
        outputs.table(name).replace(
            df.withColumnsRenamed(column_mapping).to(SCHEMAS[name])
        )


def materialize_parsed_lines(parsed: DataFrame) -> DataFrame:
    """Materialise parsed lines in the shared folder for reuse by quarantine and deduplication."""
    return materialize_as_parquet(clear_valid_raw_text(parsed))


def quarantine(
    parsed: DataFrame,
    name: str,
    outputs: Outputs,
    *,
    strict: bool = False,
    **kinds: Column,
) -> dict[str, int]:
    """Quarantine unparseable lines; return counts for ``loaded``, ``rejected`` and each of ``kinds``.

    If ``strict``, an invalid value raises an error instead, before anything is written. Blank
    values never raise.
    """
    if strict:
        first_invalid = get_rejected_lines(parsed.filter("invalid")).first()
        if first_invalid:
            raise InvalidDataError(
                f"{name} holds an invalid line: {first_invalid.asDict()}"
            )
    metrics = Observation()
    kinds = {"loaded": lit(True), "rejected": ~is_valid_line(), **kinds}
    observed = parsed.observe(
        metrics, *(count_if(kinds[kind]).alias(kind) for kind in kinds)
    )
    outputs.table(f"quarantine/{name}").replace(get_rejected_lines(observed))
    if metrics.get["rejected"]:
        log.warning("%s: %d lines quarantined", name, metrics.get["rejected"])
    return metrics.get


def combine_feeds(outputs: Outputs, feeds: Sequence[Feed] = FEEDS) -> CombineReport:
    """Overwrite the combined output with the deduplicated clean feeds, sorted by household and date.

    A feed that was never loaded is treated as empty, but having no rows at all is an error. Loaded
    uploads are included too; banks that appear only in uploads rank after the feeds, by name.
    """
    feed_tables = [outputs.clean(feed.name) for feed in feeds]
    for table in feed_tables:
        if not table.version:
            log.warning("%s is missing and counts as empty", table.path)
    uploads = outputs.clean(UPLOADS)
    all_lines = union_all(table.read_or_empty() for table in (*feed_tables, uploads))
    if all_lines.isEmpty():
        raise InvalidDataError("no feed holds any transaction")

    all_lines = range_partition(all_lines, TRANSACTION_KEY)
    metrics = Observation()
    outputs.combined().replace(
        deduplicate(
            all_lines, [feed.source for feed in feeds], other_banks=uploads.version > 0
        )
        .orderBy(*TRANSACTION_KEY)
        .observe(
            metrics,
            count("*").alias("kept"),
            F.sum(col("copies") - 1).alias("cross_feed_duplicates"),
        )
    )
    report = CombineReport(**metrics.get)
    log.info("%s", report)
    return report


def categorize_combined(outputs: Outputs, rule_file: str) -> CategorizeReport:
    """Apply ``rule_file`` to the saved combined transactions and overwrite the categorised output."""
    transactions = outputs.combined().read()
    rules = read_rules(outputs.spark, rule_file)
    unusable_count = quarantine_unusable_rules(rules, outputs)

    metrics = Observation()
    outputs.categorized().replace(
        categorize(transactions, rules).observe(
            metrics,
            count_if(~is_uncategorized()).alias("categorized"),
            count_if(is_uncategorized()).alias("uncategorized"),
        )
    )
    report = CategorizeReport(**metrics.get, unusable_rules=unusable_count)
    log.info("%s", report)
    return report


def quarantine_unusable_rules(rules: DataFrame, outputs: Outputs) -> int:
    """Quarantine the rules that matching ignores and return their count."""
    unusable_count = outputs.save(
        "quarantine/rules", rules.filter(~is_usable())
    ).count()
    if unusable_count:
        log.warning("%d rules have a blank field and are ignored", unusable_count)
    return unusable_count


def _load(
    parsed: DataFrame,
    name: str,
    sources: Sequence[str],
    outputs: Outputs,
    window: DateWindow,
    strict: bool,
) -> LoadReport:
    parsed = materialize_parsed_lines(parsed)
    line_counts = quarantine(parsed, name, outputs, strict=strict)
    in_window = window.holds(col("date"))
    metrics = Observation()
    valid_lines = range_partition(parsed.filter(is_valid_line()), TRANSACTION_KEY)
    deduplicated = deduplicate(valid_lines, sources, other_banks=not sources).observe(
        metrics,
        zeroifnull(F.sum(col("copies") - 1)).alias("duplicates"),
        count_if(~in_window).alias("outside_window"),
        count_if(in_window).alias("kept"),
    )
    outputs.clean(name).replace(deduplicated.filter(in_window))
    report = LoadReport(**line_counts, **metrics.get)
    log.info("%s: %s", name, report)
    return report
