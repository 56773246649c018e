"""Publish the analysis report and the dashboard tables."""

import uuid
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tallyhouse.errors import MissingInputError
from tallyhouse.functions.money import coalesce_total, total
from tallyhouse.model import INCOMPLETE_MONTHS
from tallyhouse.operators.frames import union_all
from tallyhouse.reports import cash_flow, merchants, spending, summaries
from tallyhouse.reports.analysis import analysis_report
from tallyhouse.reports.own_charts import chart_cells
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.stored import CommitLog
from tallyhouse.sources.tables import read_with_schema

CUSTOM_CHARTS = "own_category_charts"

# The column summed for each panel's control total. The pivot sums all of its value columns.
_CONTROL_COLUMNS = {
    "overview_kpis": "month_count",
    "monthly_trends": "net_savings",
    "savings_chart_series": "savings",
    "monthly_category_spend": "category_total",
    "top_merchants": "total_amount",
    "category_stats": "total_amount",
    CUSTOM_CHARTS: "amount",
}


def publish_analysis(ledger_path: str, outputs: Outputs) -> DataFrame:
    """Save every household's analysis report as ``analysis_report``, and return it."""
    ledger = read_with_schema(outputs.spark, ledger_path, "ledger")
    return outputs.save("analysis_report", analysis_report(ledger))


def refresh_dashboard(
    ledger_path: str,
    outputs: Outputs,
    unfinished_months: Collection[str] = INCOMPLETE_MONTHS,
    categories: Sequence[str] | None = None,
    own_charts: bool = False,
) -> None:
    """Publish all seven panels from a snapshot of the ledger taken at job start.

    The pivot has a column for each of ``categories``, by default the ledger's top categories. With
    ``own_charts``, an eighth panel holds each household's chart cells for its custom categories.

    Five panels derive from two monthly aggregates. While those are persisted, Spark reuses the
    cached results in any plan that contains them instead of rescanning the ledger.
    """
    ledger = read_with_schema(outputs.spark, ledger_path, "ledger")
    if categories is None:
        categories = spending.get_top_categories(ledger)
    panels = {
        "overview_kpis": cash_flow.overview(ledger),
        "monthly_trends": cash_flow.monthly_trends(ledger),
        "savings_chart_series": cash_flow.savings_series(ledger, unfinished_months),
        "category_pivot": spending.category_pivot(ledger, categories),
        "monthly_category_spend": spending.monthly_category_spend(ledger),
        "top_merchants": merchants.top_merchants(ledger),
        "category_stats": summaries.category_stats(ledger),
    }
    if own_charts:
        panels[CUSTOM_CHARTS] = chart_cells(ledger)
    with ExitStack() as stack:
        for shared_agg in (
            cash_flow.monthly_cash_flow(ledger),
            spending.category_totals(ledger),
        ):
            stack.callback(shared_agg.persist().unpersist)
        publish_panels(panels, outputs)


def publish_panels(panels: Mapping[str, DataFrame], outputs: Outputs) -> None:
    """Write ``panels`` concurrently to a new release, then commit it atomically.

    If any write fails, nothing is committed and the previous release stays readable.
    """
    commit_log = CommitLog(outputs.spark, outputs.path("dashboard"))
    release = f"dashboard/release-{uuid.uuid4().hex}"

    def write_panel(name: str) -> None:
        outputs.table(f"{release}/{name}").replace(panels[name])

    with ThreadPoolExecutor(len(panels)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(outputs.spark)(write_panel), name)
            for name in panels
        ]
    for future in futures:
        future.result()
    commit_log.commit({"release": release, "panels": list(panels)})


def read_dashboard(outputs: Outputs) -> dict[str, DataFrame]:
    """Read the panels of the current release, keyed by name."""
    latest_commit = CommitLog(outputs.spark, outputs.path("dashboard")).record
    if not latest_commit:
        raise MissingInputError(f"no dashboard has been published in {outputs.folder}")
    release = latest_commit["release"]
    return {
        name: outputs.table(f"{release}/{name}").read()
        for name in latest_commit["panels"]
    }


def read_custom_charts(outputs: Outputs) -> DataFrame:
    """Read the households' custom chart cells from the current release."""
    panels = read_dashboard(outputs)
    if CUSTOM_CHARTS not in panels:
        raise MissingInputError(f"the dashboard in {outputs.folder} has no own charts")
    return panels[CUSTOM_CHARTS]


def dashboard_digest(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Compute a row count and a control total per household and panel."""

    def select_control_values(name: str, panel: DataFrame) -> DataFrame:
        if name in _CONTROL_COLUMNS:
            value = col(_CONTROL_COLUMNS[name])
        else:
            value = sum(
                col(column) for column in panel.drop("household_id", "month").columns
            )
        labelled = panel.withColumn("panel", lit(name))
        return labelled.select(
            "household_id", "panel", coalesce_total(value).alias("value")
        )

    return (
        union_all(select_control_values(name, panel) for name, panel in panels.items())
        .groupBy("household_id", "panel")
        .agg(count("*").alias("row_count"), total("value").alias("control_total"))
    )
