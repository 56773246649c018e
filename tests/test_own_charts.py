from tallyhouse.reports.own_charts import chart_cells, household_chart
from tests.inputs import make_ledger_row, make_ledger_df, values


def test_household_chart_uses_category_labels_verbatim_as_columns(spark):
    labels = ["", "Pets", "Pets ", "a.`b`", "month", "pets"]
    ledger = make_ledger_df(
        spark,
        *(
            make_ledger_row("2025-02-01", -n, category=label)
            for n, label in enumerate(labels, start=1)
        ),
        make_ledger_row("2025-01-01", -7, category="pets"),
        make_ledger_row("2025-03-01", -8, category="Transfer"),
        make_ledger_row("2025-04-01", -9, category="Boat", household_id=2),
    )
    chart = household_chart(chart_cells(ledger), household_id=1)
    assert chart.columns == ["month", *labels]
    assert values(chart) == [
        ("2025-01", 0, 0, 0, 0, 0, 7),
        ("2025-02", 1, 2, 3, 4, 5, 6),
    ]
    assert values(household_chart(chart_cells(ledger), household_id=3)) == []
