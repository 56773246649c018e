import re
from datetime import datetime

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.publishing import read_dashboard
from tests.inputs import (
    STATEMENT_FILES,
    make_ledger_row,
    values,
    write_files,
    write_tables,
)


@pytest.fixture
def inputs(spark, tmp_path):
    return write_files(tmp_path / "in", STATEMENT_FILES)


@pytest.fixture
def run(spark, tmp_path):
    return lambda *args: main(
        [*args, "--output", str(tmp_path), "--data-set", "outputs"]
    )


def test_build_then_report(run, inputs, outputs, capsys):
    feed_args = [
        "--signed-feed",
        f"{inputs}/cards",
        "--debit-credit-feed",
        f"{inputs}/accounts",
    ]
    assert run("build", *feed_args, "--rules", f"{inputs}/rules.csv") == 0
    assert "Eating Out" in capsys.readouterr().out

    query = "SELECT sum(amount) FROM transactions WHERE month = :month"
    assert run("sql", query, "--set", "month", "2025-01") == 0
    assert "1995.50" in capsys.readouterr().out
    assert main(["query", "monthly_savings", "--data", outputs.folder]) == 0
    assert "99.8" in capsys.readouterr().out
    assert [run(command) for command in ("analyze", "dashboard", "export")] == [0, 0, 0]


def test_stepwise_build_with_uploads_and_incremental_updates(
    run, inputs, outputs, small_dir, tmp_path
):
    rule_args = ["--rules", f"{inputs}/rules.csv"]
    upload_dir = write_files(
        tmp_path / "c", {"a.csv": "Booked;Details;Sum\n05.01.2025;Tea Hut;-2,50"}
    )
    layout_args = ["--layouts", f"{small_dir}/feed_layouts.parquet"]
    review = {"review_id": 1, "transaction_id": 3, "reviewed_at": datetime(2025, 3, 1)}
    write_tables(tmp_path, category_reviews=[{**review, "category": "Home"}])
    review_args = ["--reviews", str(tmp_path / "category_reviews.parquet")]
    steps = [
        ["load", "--signed-feed", f"{inputs}/cards"],
        ["load-uploads", "--uploads", upload_dir, "--source", "Bank_C", *layout_args],
        ["combine"],
        ["categorize", *rule_args],
        ["store"],
        ["merge", "--debit-credit-feed", f"{inputs}/accounts", *rule_args],
        ["apply-reviews", *review_args],
        ["recategorize", *rule_args, *review_args],
    ]
    assert [run(*step) for step in steps] == [0] * len(steps)
    assert values(outputs.ledger().read().orderBy("id"), "source", "category") == [
        ("Bank_A", "Eating Out"),
        ("Bank_C", "Eating Out"),
        ("Bank_A", "Home"),
        ("Bank_B", "Income"),
    ]


def test_landed_statements_can_be_audited(run, inputs, outputs, tmp_path):
    feed_args = [
        "--signed-feed",
        f"{inputs}/cards",
        "--debit-credit-feed",
        f"{inputs}/accounts",
    ]
    assert run("land", *feed_args, "--rules", f"{inputs}/rules.csv") == 0
    counts_path = str(tmp_path / "counts")
    assert (
        main(
            [
                "query",
                "file_row_counts",
                "--data",
                outputs.folder,
                "--save",
                counts_path,
            ]
        )
        == 0
    )
    counts = values(
        outputs.spark.read.parquet(counts_path), "file_name", "line_count", "feed_total"
    )
    assert sorted(counts) == [
        ("first.csv", 2, 5),
        ("only.csv", 3, 3),
        ("second.csv", 3, 5),
    ]


def test_import_restate_compact_and_list_unused_partitions(
    run, inputs, outputs, tmp_path, capsys
):
    write_tables(
        tmp_path, ledger=[make_ledger_row("2025-01-20", -7, household_id=0, id=40)]
    )
    assert run("import", "--ledger", str(tmp_path / "ledger.parquet")) == 0
    assert (
        run(
            "restate",
            "--signed-feed",
            f"{inputs}/cards",
            "--rules",
            f"{inputs}/rules.csv",
        )
        == 0
    )
    assert sorted(values(outputs.ledger().read(), "id")) == [41, 42]
    assert main(["compact", outputs.path("ledger")]) == 0
    assert sorted(values(outputs.ledger().read(), "id")) == [41, 42]
    capsys.readouterr()
    assert main(["unused", outputs.path("ledger")]) == 0
    assert [line[-13:] for line in capsys.readouterr().out.splitlines()] == [
        "month=2025-01"
    ] * 2


def test_pivot_and_drill_downs_respect_cli_options(run, outputs, tmp_path, capsys):
    rows = [
        make_ledger_row("2025-01-02", -7, "MARKET", id=1),
        make_ledger_row("2025-02-03", -9, "FLAT", "Rent", id=2),
    ]
    write_tables(
        tmp_path,
        ledger=[*rows, make_ledger_row("2025-02-04", -1, "ODD", "rent ", id=3)],
    )
    assert run("import", "--ledger", str(tmp_path / "ledger.parquet")) == 0
    for category_args, columns in (
        ([], ["rent", "groceries"]),
        (["--categories", "Rent"], ["rent"]),
    ):
        assert run("dashboard", *category_args) == 0
        assert read_dashboard(outputs)["category_pivot"].columns[2:] == [
            *columns,
            "other",
        ]

    def query_categories(query, *param_args):
        assert (
            main(["query", query, "--data", outputs.folder, "--set", *param_args]) == 0
        )
        return re.findall("Groceries|Rent", capsys.readouterr().out)

    assert query_categories("month_breakdown", "month", "2025-01") == ["Groceries"]
    assert query_categories(
        "category_merchants", "category", "Rent", "--set", "n", "1"
    ) == ["Rent"]
    with pytest.raises(SystemExit):
        query_categories("month_breakdown", "year", "2025")


def test_reorder_rules_writes_csv_to_output_directory(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, category_rules=[dict(rule_no=4, pattern="VET", category="Pets")]
    )
    assert (
        main(
            [
                "query",
                "reorder_rules",
                "--data",
                data_dir,
                "--set",
                "output",
                f"{data_dir}/out",
            ]
        )
        == 0
    )
    (file,) = tmp_path.glob("out/reordered_rules/data/*/*.csv")
    assert file.read_text() == "pattern,category\nVET,Pets\n"


def test_failure_reports_step_name_and_returns_nonzero_exit_code(run, inputs, capsys):
    rules_path = f"{inputs}/rules.csv"
    assert (
        run(
            "build",
            "--signed-feed",
            f"{inputs}/cards",
            "--rules",
            rules_path,
            "--strict",
        )
        == 1
    )
    assert "step 'load_signed_feed' failed" in capsys.readouterr().err
    assert run("sql", "SELECT 1") == 1


@pytest.mark.parametrize(
    "arguments",
    [
        ["build", "--rules", "rules.csv"],
        ["load", "--signed-feed", "cards", "--start", "tomorrow"],
        [
            "build",
            "--signed-feed",
            "cards",
            "--rules",
            "rules.csv",
            "--start",
            "2030-01-01",
        ],
        ["stream", "unheard_of", "--inbox", "inbox"],
    ],
)
def test_rejects_invalid_arguments(run, arguments):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments)
    assert exc_info.value.code == 2


def test_history_sharing_charts_and_screening(run, inputs, outputs, tmp_path, capsys):
    tea_rows = [
        make_ledger_row(f"2024-03-{n}", -1 - n % 2 / 4, "TEA 77", "Eating Out")
        for n in range(10, 22)
    ]
    review = {"review_id": 1, "transaction_id": 1, "reviewed_at": datetime(2025, 3, 1)}
    write_tables(
        tmp_path,
        ledger=[
            {**row, "id": n, "household_id": 0}
            for n, row in enumerate([*tea_rows, tea_rows[0]])
        ],
        category_reviews=[{**review, "category": "Treats"}],
        accounts=[{"account_number": "77"}],
    )
    ledger_path, reviews_path, accounts_path = (
        str(tmp_path / f"{name}.parquet")
        for name in ("ledger", "category_reviews", "accounts")
    )
    # Dummy secret used only in this test.
    secret_path = write_files(tmp_path, {"secret": "pepper\n"}) + "/secret"
    model_args = ["--models", str(tmp_path / "models")]
    screen_args = [
        "screen",
        "--signed-feed",
        f"{inputs}/cards",
        "--rules",
        f"{inputs}/rules.csv",
    ]
    assert [run(*screen_args, *model_args), run("chart", "0")] == [1, 1]
    steps = [
        ["import", "--ledger", ledger_path],
        ["remove-duplicates", "--reviews", reviews_path],
        ["history", "--reviews", reviews_path],
        [
            "sql",
            "SELECT category FROM transactions WHERE id = 1",
            "--as-of",
            "2025-04-01",
        ],
        ["share", "--accounts", accounts_path, "--secret-file", secret_path],
        ["dashboard", "--own-charts"],
        ["chart", "0"],
        ["learn", "--reviews", reviews_path, *model_args],
        [*screen_args, *model_args],
    ]
    assert [run(*step) for step in steps] == [0] * len(steps)
    assert re.search(r"Treats.*\|2024-03\|13.50", capsys.readouterr().out, re.DOTALL)
    assert (
        values(outputs.table("shared_ledger").read(), "description") == ["TEA XX"] * 12
    )
    review_queue = outputs.table("review_queue").read().orderBy("date")
    assert values(review_queue, "description", "baseline", "suggested_category") == [
        ("TEA ROOM", "household", None),
        ("SOFA, RED", None, "Eating Out"),
    ]
