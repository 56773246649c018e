"""End-to-end pipelines from statement files to a reconciled ledger.

:func:`build_ledger` is the cheaper option: all feeds share one deduplication shuffle, and no output
is saved between steps. :class:`StagedBuild` saves every step, so a long build can be resumed and a
rule change does not reload the statements. Both write the same ledger.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, lit

from tallyhouse.errors import InvalidDataError, StepFailedError
from tallyhouse.functions.money import count_and_total_aggs, total
from tallyhouse.functions.predicates import is_uncategorized
from tallyhouse.model import (
    DEFAULT_WINDOW,
    TRANSACTION_KEY,
    TRANSACTION_SCHEMA,
    DateWindow,
)
from tallyhouse.operators.cleaning import deduplicate, is_valid_line, parse_lines
from tallyhouse.operators.frames import range_partition, union_all
from tallyhouse.plans import loading
from tallyhouse.plans.reconciling import ControlTotals
from tallyhouse.plans.run_report import (
    StepReport,
    build_cleaning_reports,
    save_run_report,
)
from tallyhouse.plans.storing import (
    LEDGER_SUMMARY,
    StoreReport,
    assign_transaction_ids,
    replace_ledger,
    store_ledger,
)
from tallyhouse.rules.categorizing import categorize
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.feeds import SOURCES, Feed
from tallyhouse.sources.outputs import Outputs, data_set_folder
from tallyhouse.sources.rule_files import read_rules
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.statements import read_statements
from tallyhouse.sources.stored import CommitLog, StoredTable

log = logging.getLogger(__name__)

Reader = Callable[[], DataFrame]


@dataclass(frozen=True)
class BuildSettings:
    """Input paths, output location and options for a ledger build.

    ``statements`` maps each feed to the path of its files, in order of feed precedence. Each
    ``data_set``, such as real or demo data, has its own folder under ``output_folder``.
    """

    statements: Mapping[Feed, str]
    rule_file: str
    output_folder: str
    data_set: str = "main"
    window: DateWindow = DEFAULT_WINDOW
    strict: bool = False
    consolidated: bool = False

    def __post_init__(self):
        if not self.statements:
            raise ValueError("name the statement files of at least one feed")
        for path in (*self.statements.values(), self.rule_file):
            if not path:
                raise ValueError("input paths must not be empty")
            if f"{self.folder}/".startswith(f"{path.rstrip('/')}/"):
                raise ValueError(
                    f"outputs inside {path} would be read as inputs next time"
                )

    @property
    def folder(self) -> str:
        """The folder that receives all outputs of this build."""
        return data_set_folder(self.output_folder, self.data_set)


@dataclass(frozen=True)
class BuildReport:
    """Line counts for a build; ``loaded`` is the sum of the other counts and the stored rows.

    ``duplicates`` counts duplicates within a feed, including those outside the date window.
    """

    loaded: int
    rejected: int
    outside_window: int
    duplicates: int
    cross_feed_duplicates: int
    stored: StoreReport


def build_ledger(spark: SparkSession, settings: BuildSettings) -> BuildReport:
    """Build the ledger from statement files and a rule file; see :func:`build_from_lines`."""
    line_readers = {
        feed: partial(
            read_statements, spark, feed, path, consolidated=settings.consolidated
        )
        for feed, path in settings.statements.items()
    }
    rule_reader = partial(read_rules, spark, settings.rule_file)
    outputs = Outputs(spark, settings.folder)
    return build_from_lines(
        line_readers, rule_reader, outputs, settings.window, strict=settings.strict
    )


def build_from_lines(
    line_readers: Mapping[Feed, Reader],
    rule_reader: Reader,
    outputs: Outputs,
    window: DateWindow = DEFAULT_WINDOW,
    *,
    strict: bool = False,
) -> BuildReport:
    """Load, combine, categorise and store transactions, stopping at the first failed step.

    Each input is opened by the step that needs it. Whether or not the build succeeds, the counts
    of its completed steps are saved to the run report table.
    """
    step_reports: list[StepReport] = []
    try:
        transactions, combine_report = _load_feeds(
            line_readers, outputs, window, strict, step_reports
        )
        with _wrap_step_errors("combine_feeds"):
            if not combine_report.rows_out:
                raise InvalidDataError(f"no feed holds any transaction in {window}")
            with_ids, expected_totals = assign_transaction_ids(transactions)
        step_reports.append(combine_report)
        store_report = _categorize_and_store(
            with_ids, expected_totals, rule_reader, outputs, step_reports
        )
    finally:
        save_run_report(step_reports, outputs)
    load_reports = step_reports[: len(line_readers)]
    report = BuildReport(
        loaded=sum(load.rows_in for load in load_reports),
        rejected=sum(load.rejected for load in load_reports),
        outside_window=sum(load.outside_window for load in load_reports),
        duplicates=sum(load.duplicates for load in load_reports),
        cross_feed_duplicates=combine_report.duplicates,
        stored=store_report,
    )
    log.info("%s", report)
    return report


def _load_feeds(
    line_readers: Mapping[Feed, Reader],
    outputs: Outputs,
    window: DateWindow,
    strict: bool,
    step_reports: list[StepReport],
) -> tuple[DataFrame, StepReport]:
    """Return the combined transactions and their report; add completed loads to ``step_reports``."""
    is_outside_window = is_valid_line() & ~window.holds(col("date"))
    quarantine = partial(
        loading.quarantine, outputs=outputs, strict=strict, outside=is_outside_window
    )
    valid_dfs, feed_counts, load_error = [], {}, None
    try:
        for feed, read_lines in line_readers.items():
            with _wrap_step_errors(f"load_{feed.name}"):
                parsed = loading.materialize_parsed_lines(
                    parse_lines(read_lines(), feed)
                )
                feed_counts[feed] = quarantine(parsed, feed.name)
                valid_dfs.append(parsed.filter(is_valid_line()))
    except StepFailedError as error:
        if not valid_dfs:
            raise
        load_error = error
    if outside_count := sum(counts["outside"] for counts in feed_counts.values()):
        log.warning("%d lines are dated outside %s", outside_count, window)
    with _wrap_step_errors("combine_feeds"):
        feed_flags = [
            bool_or(col("source") == feed.source).alias(feed.name)
            for feed in feed_counts
        ]
        sources = [feed.source for feed in feed_counts]
        all_lines = range_partition(union_all(valid_dfs), TRANSACTION_KEY)
        deduplicated = materialize(deduplicate(all_lines, sources, *feed_flags))
        *load_reports, combine_report = build_cleaning_reports(
            deduplicated, feed_counts, window
        )
    step_reports.extend(load_reports)
    if load_error:
        raise load_error
    return (
        deduplicated.filter(window.holds(col("date"))).select(
            *TRANSACTION_SCHEMA.names
        ),
        combine_report,
    )


def _categorize_and_store(
    transactions: DataFrame,
    expected_totals: ControlTotals,
    rule_reader: Reader,
    outputs: Outputs,
    step_reports: list[StepReport],
) -> StoreReport:
    """Categorise and store in one pass. On failure, rerun categorisation to find the failed step."""
    with _wrap_step_errors("categorize_transactions"):
        rules = rule_reader()
        loading.quarantine_unusable_rules(rules, outputs)
        categorized = categorize(transactions, rules)
    try:
        with _wrap_step_errors("store_ledger"):
            store_report = replace_ledger(categorized, expected_totals, outputs)
    except StepFailedError:
        with _wrap_step_errors("categorize_transactions"):
            uncategorized_count = categorized.filter(is_uncategorized()).count()
        step_reports.append(
            step_reports[-1].followed_by("categorize_transactions", uncategorized_count)
        )
        raise
    uncategorized = (
        outputs.table(LEDGER_SUMMARY).read().filter(is_uncategorized()).first()
    )
    for step in ("categorize_transactions", "store_ledger"):
        step_reports.append(
            step_reports[-1].followed_by(
                step, uncategorized.row_count if uncategorized else 0
            )
        )
    return store_report


def build_summary(ledger: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Summarise a ledger by household and category, including a row count for each bank."""
    return ledger.groupBy("household_id", "category").agg(
        *count_and_total_aggs(),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *(
            count_if(col("source") == name).alias(f"{name.lower()}_count")
            for name in sources
        ),
    )


@dataclass(frozen=True)
class Stage:
    """A step whose output is saved. ``inputs`` describes everything the output depends on."""

    name: str
    inputs: Callable[[], object]
    run: Callable[[], object]
    output: Callable[[], StoredTable]


class StagedBuild:
    """A resumable build that records its completed stages in the ``progress`` commit log.

    A stage is up to date while its inputs and output match the recorded state. Every write goes to
    new folders, so rerunning a stage invalidates all stages that read its output.
    Each transaction is stored by several stages, so their CSV files are gzipped.
    """

    def __init__(self, spark: SparkSession, settings: BuildSettings):
        self.outputs = Outputs(spark, settings.folder, gzipped=True)
        self.stages = _build_stages(self.outputs, settings)

    def run(self) -> None:
        """Make one build attempt, running each stage that is unfinished or out of date."""
        progress = self._progress()
        attempt = progress.record.get("attempt", 0) + 1
        finished_stages = progress.record.get("finished", {})
        progress.commit({"attempt": attempt, "finished": finished_stages})
        for stage in self.stages:
            with _wrap_step_errors(stage.name):
                state = {
                    "inputs": repr(stage.inputs()),
                    "output": stage.output().folders(),
                }
                if state.items() <= finished_stages.get(stage.name, {}).items():
                    log.info("%s is up to date", stage.name)
                    continue
                stage.run()
                outcome = {"output": stage.output().folders(), "attempt": attempt}
                finished_stages[stage.name] = state | outcome
                progress.commit({"attempt": attempt, "finished": finished_stages})

    def summary(self) -> DataFrame:
        """Return each stage's output counts and total, and the attempt that finished it, if any."""
        finished_stages = self._progress().record.get("finished", {})
        attempt_by_stage = {
            name: state["attempt"] for name, state in finished_stages.items()
        }
        return union_all(
            stage.output()
            .read_or_empty()
            .agg(
                lit(stage_no).alias("stage_no"),
                lit(stage.name).alias("stage"),
                lit(attempt_by_stage.get(stage.name))
                .cast("int")
                .alias("finished_in_attempt"),
                count("*").alias("row_count"),
                count_distinct("household_id").alias("household_count"),
                total().alias("total_amount"),
            )
            for stage_no, stage in enumerate(self.stages, start=1)
        )

    def _progress(self) -> CommitLog:
        return CommitLog(self.outputs.spark, self.outputs.path("progress"))


def _build_stages(outputs: Outputs, settings: BuildSettings) -> list[Stage]:
    spark = outputs.spark
    feeds = list(settings.statements)
    rule_file = settings.rule_file
    options = {"strict": settings.strict, "consolidated": settings.consolidated}
    clean_table_names = [*(feed.name for feed in feeds), loading.UPLOADS]

    def build_load_stage(feed: Feed, path: str) -> Stage:
        return Stage(
            f"load_{feed.name}",
            inputs=lambda: (
                CsvFiles(spark, path).fingerprint(),
                feed,
                settings.window,
                options,
            ),
            run=lambda: loading.load_statements(
                spark,
                feed,
                path,
                outputs.folder,
                settings.window,
                gzipped=True,
                **options,
            ),
            output=partial(outputs.clean, feed.name),
        )

    return [
        *(build_load_stage(feed, path) for feed, path in settings.statements.items()),
        Stage(
            "combine_feeds",
            inputs=lambda: [
                outputs.clean(name).folders() for name in clean_table_names
            ],
            run=lambda: loading.combine_feeds(outputs, feeds),
            output=outputs.combined,
        ),
        Stage(
            "categorize_transactions",
            inputs=lambda: (
                outputs.combined().folders(),
                CsvFiles(spark, rule_file).fingerprint(),
            ),
            run=lambda: loading.categorize_combined(outputs, rule_file),
            output=outputs.categorized,
        ),
        Stage(
            "store_ledger",
            inputs=lambda: outputs.categorized().folders(),
            run=lambda: store_ledger(outputs.categorized().read(), outputs),
            output=outputs.ledger,
        ),
    ]


@contextmanager
def _wrap_step_errors(name: str) -> Iterator[None]:
    log.info("step %s", name)
    try:
        yield
    except Exception as error:
        raise StepFailedError(name, error) from error
