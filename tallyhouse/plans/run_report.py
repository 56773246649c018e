"""Input, dropped and output row counts for each step of a build."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from tallyhouse.functions.money import total
from tallyhouse.model import DATE, INT, LONG, TEXT, TOTAL, DateWindow, schema
from tallyhouse.operators.frames import create_small_dataframe
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.stored import StoredTable

log = logging.getLogger(__name__)

_REPORT_SCHEMA = schema(
    step_no=INT,
    step=TEXT,
    rows_in=LONG,
    rejected=LONG,
    duplicates=LONG,
    before_window=LONG,
    after_window=LONG,
    rows_out=LONG,
    uncategorized=LONG,
    total_amount=TOTAL,
    first_date=DATE,
    last_date=DATE,
)


@dataclass(frozen=True)
class StepReport:
    """Metrics for one build step.

    ``rows_in`` is the sum of the next five counts; the remaining fields describe the output.
    Duplicates are counted before the date window filter is applied.
    """

    step: str
    rows_in: int
    rejected: int = 0
    duplicates: int = 0
    before_window: int = 0
    after_window: int = 0
    rows_out: int = 0
    uncategorized: int = 0
    total_amount: Decimal = Decimal(0)
    first_date: date | None = None
    last_date: date | None = None

    @property
    def outside_window(self) -> int:
        """The number of transactions dropped for falling outside the date window."""
        return self.before_window + self.after_window

    def followed_by(self, step: str, uncategorized: int) -> "StepReport":
        """Build the report for a downstream step that drops no rows."""
        return StepReport(
            step,
            rows_in=self.rows_out,
            rows_out=self.rows_out,
            uncategorized=uncategorized,
            total_amount=self.total_amount,
            first_date=self.first_date,
            last_date=self.last_date,
        )


def build_cleaning_reports(
    transactions: DataFrame,
    line_counts: Mapping[Feed, Mapping[str, int]],
    window: DateWindow,
) -> list[StepReport]:
    """Build the reports for each feed's load step and for the combine step in a single pass.

    ``transactions`` must be deduplicated but not filtered by date, with a boolean membership column
    named after each feed. ``line_counts`` holds each feed's ``loaded`` and ``rejected`` counts.
    """
    date_col = col("date")

    def build_metrics(in_feed: Column) -> Column:
        is_retained = in_feed & window.holds(date_col)
        return struct(
            count_if(in_feed & (date_col < window.first_day)).alias("before_window"),
            count_if(in_feed & (date_col > window.last_day)).alias("after_window"),
            count_if(is_retained).alias("rows_out"),
            total(where=is_retained).alias("total_amount"),
            F.min(when(is_retained, date_col)).alias("first_date"),
            F.max(when(is_retained, date_col)).alias("last_date"),
        )

    def build_report(
        step: str, metrics: dict, loaded: int, rejected: int = 0
    ) -> StepReport:
        distinct_count = (
            metrics["before_window"] + metrics["after_window"] + metrics["rows_out"]
        )
        return StepReport(
            step, loaded, rejected, loaded - rejected - distinct_count, **metrics
        )

    step_filters = [*(col(feed.name) for feed in line_counts), window.holds(date_col)]
    *feed_metrics, combined_metrics = map(
        Row.asDict, transactions.agg(*map(build_metrics, step_filters)).first()
    )
    load_reports = [
        build_report(f"load_{feed.name}", metrics, counts["loaded"], counts["rejected"])
        for (feed, counts), metrics in zip(line_counts.items(), feed_metrics)
    ]
    return [
        *load_reports,
        build_report(
            "combine_feeds",
            combined_metrics,
            sum(report.rows_out for report in load_reports),
        ),
    ]


def run_report_table(outputs: Outputs) -> StoredTable:
    """Return the table of steps completed by the last build, numbered from 1."""
    return outputs.table("run_report", _REPORT_SCHEMA)


def save_run_report(steps: Sequence[StepReport], outputs: Outputs) -> None:
    """Overwrite the :func:`run_report_table` with ``steps`` and log its path."""
    rows = [(step_no, *astuple(step)) for step_no, step in enumerate(steps, start=1)]
    table = run_report_table(outputs)
    table.replace(create_small_dataframe(outputs.spark, rows, _REPORT_SCHEMA))
    log.info("the counts of each step are in %s", table.path)
