"""Tests for the physical plan properties that let jobs scale to a large, skewed ledger."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from tallyhouse.catalog import QUERIES
from tallyhouse.operators import joins
from tallyhouse.plans import publishing
from tallyhouse.plans.storing import import_ledger
from tallyhouse.reports.analysis import analysis_report
from tallyhouse.reports.explorer import run_sql
from tallyhouse.sources.tables import read_table
from tests.comparing import physical_plan
from tests.inputs import make_ledger_row, make_ledger_df


@pytest.fixture
def plan_of(spark, small_dir):
    return lambda name: physical_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize(
    "name",
    [
        "statements_to_spend_shares",
        "cleaning_funnel",
        "feed_profile",
        "export_overlaps",
    ],
)
def test_scan_and_date_parsing_run_once_per_feed(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == plan.count("$3-$2-$1") == 2
    assert plan.count("ArrowEvalPython") <= 1


@pytest.mark.parametrize(
    "name",
    [
        "top_merchants",
        "category_merchants",
        "top_uncategorized",
        "ledger_preview",
        "audit_sample",
    ],
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


def test_analysis_report_reuses_cash_flow_across_sections(spark, small_dir):
    report = analysis_report(read_table(spark, small_dir, "ledger"))
    report.collect()
    assert physical_plan(report).partition("Initial Plan")[0].count("FileScan") == 4


def test_dashboard_panels_share_cached_aggregates(
    spark, small_dir, outputs, monkeypatch
):
    plans = []

    def capture_plans(panels, _):
        plans.extend(map(physical_plan, panels.values()))

    monkeypatch.setattr(publishing, "publish_panels", capture_plans)
    publishing.refresh_dashboard(f"{small_dir}/ledger.parquet", outputs)
    assert sum("InMemoryTableScan" in plan for plan in plans) == 5


def test_reports_use_column_pruning_and_predicate_pushdown(plan_of, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = plan_of("monthly_category_spend")
    assert "description" not in plan
    assert "EqualTo(transaction_type,expense)" in plan


def test_sql_month_filter_prunes_partitions(spark, outputs):
    import_ledger(
        make_ledger_df(
            spark, make_ledger_row("2025-01-01", -1), make_ledger_row("2025-02-01", -2)
        ),
        outputs,
    )
    result = run_sql(
        outputs.ledger().read(), "SELECT id FROM transactions WHERE month = '2025-02'"
    )
    assert re.search(r"PartitionFilters: \[[^]]*= 2025-02", physical_plan(result))


@pytest.mark.parametrize("name", ["adhoc_sql", "month_breakdown"])
def test_single_month_query_prunes_stored_ledger_partitions(spark, outputs, name):
    import_ledger(
        make_ledger_df(
            spark, make_ledger_row("2025-01-01", -1), make_ledger_row("2025-02-01", -2)
        ),
        outputs,
    )
    result = QUERIES[name](spark, outputs.folder, month="2025-02")
    assert re.search(r"PartitionFilters: \[[^]]*= 2025-02", physical_plan(result))
    assert result.count() == 1


def test_store_ledger_matches_rules_only_after_sorting(plan_of, job_plans):
    plan_of("store_ledger")
    (rule_matching_plan,) = (plan for plan in job_plans if "ArrowEvalPython" in plan)
    assert "rangepartitioning" not in rule_matching_plan


@pytest.mark.parametrize(
    ("name", "scans"),
    [("corrected_cash_flow", 3), ("categorize_with_household_rules", 2)],
)
def test_queries_avoid_redundant_ledger_scans(
    plan_of, job_plans, configure, name, scans
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "".join([plan_of(name), *job_plans]).count("/ledger.parquet") == scans


def test_sketches_are_partially_merged_before_final_aggregation(plan_of):
    plan = plan_of("approx_frequent_merchants")
    steps = re.findall("Exchange|(?<=partial_approx_top_k_)[a-z]+", plan)
    assert steps == ["Exchange", "combine", "Exchange", "accumulate"]


@pytest.mark.parametrize("listed", [3, 2])
def test_semi_join_filter_keeps_only_batch_households(
    spark, small_dir, monkeypatch, listed
):
    monkeypatch.setattr(joins, "MAX_LISTED_VALUES", listed)
    ledger = read_table(spark, small_dir, "ledger").select("household_id")
    batch_keys = [*sorted(ledger.distinct().collect())[:2], (None,)]
    batch = spark.createDataFrame(batch_keys, ledger.schema)
    filtered = joins.semi_join_filter(batch, "household_id")(ledger.union(batch))
    assert set(filtered.collect()) == set(batch_keys)
    assert ("In(household_id" in physical_plan(filtered)) == (listed == 3)


def test_skewed_join_key_is_split_between_two_aggregations(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    skewed_key = when(col("id") % 3 > 0, col("id") % 1000).otherwise(0)
    df = spark.range(150_000).select(
        skewed_key.alias("key"), xxhash64("id").alias("value")
    )
    key_counts = df.groupBy("key").count()

    def uses_skew_join(joined) -> bool:
        result = joined.groupBy("key").agg(F.max("value"), F.max("count"))
        result.collect()
        return "skew=true" in physical_plan(result)

    assert uses_skew_join(joins.skew_safe_join(df, key_counts, ["key"]))
    assert not uses_skew_join(df.join(key_counts, "key"))


def test_broadcast_if_small_respects_row_limit(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for row_count, expected in ((10, True), (joins.MAX_BROADCAST_ROWS + 1, False)):
        joined = spark.range(99).join(
            joins.broadcast_if_small(spark.range(row_count), row_count), "id"
        )
        assert ("BroadcastHashJoin" in physical_plan(joined)) == expected
