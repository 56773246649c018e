"""Edge-case input tables, sampled from small value pools to force ties, duplicates and nulls.

All data is synthetic, and much of it is deliberately malformed.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tallyhouse.sources.feeds import DEBIT_CREDIT_FEED
from tallyhouse.sources.tables import SCHEMAS

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NON_BMP_LETTER = "\N{DESERET CAPITAL LETTER LONG I}"

HOUSEHOLDS = [1, 1, 1, 2, 3, -4, 2**40]
SOURCES = ["Bank_A", "Bank_A", "Bank_B", "Bank_B", "bank_c"]
CATEGORIES = [
    *("Home", "Home", "Pets", "Eating Out", "Eating Out ", "transfer", "", None),
    *(
        "Transfer",
        "Income",
        "Income",
        "Uncategorized",
        "Uncategorized",
        "Uncategorized",
    ),
]
DESCRIPTIONS = [
    *(
        None,
        "",
        " ",
        "NA",
        "NULL",
        "tea",
        "TEA",
        " Tea\t",
        "\xa0tea room\x1f",
        "STEAM",
        "TEAM TEA",
    ),
    *(
        "Straße 5",
        "STRASSE 5",
        "crêpe, sons",
        'THE "BAR" ',
        "BAR\nONE",
        "A\r\nB",
        "BARBAR",
        "a\\b",
    ),
    *(
        "GR.CER",
        "GROCER ELMTON",
        "GROCER ELMTOM",
        "GROCER #12 ELMTON",
        "GRCER ELMTOM",
        "100% VET",
    ),
    *(
        f"{NON_BMP_LETTER}TEA",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "PAY 0000000002",
        "#1 WAGES",
    ),
    *(
        "PAY 00000000033",
        "0000000001/0000000003",
        "MEMO " * 300 + "VET",
        "OTTER YOGA",
        "OTTER HUT",
    ),
]
UNMATCHED_DESCRIPTIONS = [
    "heron kiosk",
    "HERON/HERON MILL",
    "KIOSK MILL",
    "WREN7MILL",
    "GROCR ELMTOWN",
]
PATTERNS = [
    *(
        None,
        "",
        " ",
        "\xa0",
        "tea",
        "TEA",
        "TEA ROOM",
        "bar ",
        "ARB",
        "BARBAR",
        "straße",
        "GR.CER",
    ),
    *(
        "100%",
        '"BAR"',
        ", SONS",
        "vet",
        "#12",
        "\\",
        "R\nO",
        "WAGES",
        "never",
        "CRÊPE",
        "NA",
    ),
]
AMOUNTS = [
    "-10",
    "-10",
    "10",
    "-0.01",
    "0",
    "-2.5",
    "2.5",
    "-40",
    "500",
    "499.99",
    "-800",
]
BAD_DATES = [
    None,
    "",
    " ",
    "30/02/2025",
    "2025-03-04",
    "1/1/25",
    "001/1/2025",
    "1/1/0000",
    "1/1/",
]
EDGE_CASE_AMOUNTS = [
    *(
        None,
        "",
        "\t",
        ",",
        "+1,0,0",
        "-0.005",
        "0.004",
        "2.4951",
        " -10\xa0",
        "999999999999.995",
    ),
    *(
        "1000000000000",
        "4e2",
        "NaN",
        ".5",
        "5.",
        "(1)",
        "- 1",
        "1 0",
        "\N{ARABIC-INDIC DIGIT ONE}",
    ),
]
LAYOUTS = [
    (
        "Bank_A",
        ["date", "amount", "description"],
        ",",
        "DMY",
        ".",
        "date",
        "description",
        "amount",
    ),
    (
        "Bank_B",
        None,
        ",",
        "DMY",
        ".",
        "Transaction Date",
        "Narration",
        None,
        "Debit",
        "Credit",
    ),
    ("Bank_C", None, ";", "MDY", ",", "On", "Text", "Sum"),
    ("Bank_D", None, "|", "YMD", ".", "On", "Text", None, "Out", "In", True),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice
    card_rows = _generate_feed_rows(
        rng,
        lambda: (
            _random_date_string(rng),
            _random_amount_string(rng),
            choice(DESCRIPTIONS),
        ),
    )
    ledger = _generate_ledger_rows(rng)
    tables = {
        "signed_feed": card_rows,
        "debit_credit_feed": _generate_feed_rows(
            rng, lambda: _generate_account_fields(rng, choice(card_rows)[4:])
        ),
        "statement_files": [
            _generate_statement_file_row(rng, file_id) for file_id in range(3, 60)
        ],
        "uploads": [_generate_upload_row(rng, upload_id) for upload_id in range(150)],
        "feed_layouts": [
            (*layout, *(None, None, False)[len(layout) - 8 :]) for layout in LAYOUTS
        ],
        "accounts": [
            _generate_account_row(rng, account_id) for account_id in range(12)
        ],
        "ledger": ledger,
        "category_reviews": _reviews(rng, ledger),
        "category_rules": _generate_rule_rows(rng, lambda: ()),
        "draft_rules": _generate_rule_rows(rng, lambda: ()),
        "household_rules": _generate_rule_rows(rng, lambda: (choice(HOUSEHOLDS),)),
    }
    return {
        name: [
            dict(zip(SCHEMAS[name].names, row)) for row in rng.sample(rows, len(rows))
        ]
        for name, rows in tables.items()
    }


def _random_date(rng: Random) -> date:
    """Return a date near a month boundary, covering the bounds of the date window."""
    year = rng.choice([2024, 2025])
    month = rng.choice([1, 2, 3, 4, 7, 8])
    month_start = date(2026, 1, 1) if rng.random() < 0.1 else date(year, month, 1)
    return month_start + timedelta(days=rng.randint(-2, 2))


def _random_timestamp(rng: Random) -> datetime:
    midnight = datetime.combine(_random_date(rng), datetime.min.time())
    return midnight + timedelta(microseconds=rng.choice([0, 0, 1, -1]))


def _random_date_string(rng: Random, date_format: str = "{d}/{m}/{y}") -> str | None:
    if rng.random() < 0.1:
        return rng.choice(BAD_DATES)
    day = _random_date(rng)
    text = date_format.format(
        d=str(day.day).zfill(rng.randint(1, 2)), m=day.month, y=day.year
    )
    return rng.choice([text, text, f" {text}\n"])


def _random_amount_string(rng: Random) -> str | None:
    return rng.choice(EDGE_CASE_AMOUNTS if rng.random() < 0.25 else AMOUNTS)


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _generate_feed_rows(rng: Random, make_fields) -> list[tuple]:
    """Generate files with line number gaps, duplicates, and mixed households and timestamps."""
    rows = []
    for file_id in range(25):
        household_id = rng.choice(HOUSEHOLDS)
        received_at = _random_timestamp(rng)
        line = make_fields()
        for line_no in rng.sample(range(1, 34), 30):
            line = line if rng.random() < 0.1 else make_fields()
            is_mismatched = rng.random() < 0.05
            lineage = (
                (rng.choice(HOUSEHOLDS), _random_timestamp(rng))
                if is_mismatched
                else (household_id, received_at)
            )
            rows.append((file_id, line_no, *lineage, *line))
    return _with_duplicates(rng, rows)


def _generate_account_fields(rng: Random, card_line: tuple) -> tuple:
    date_str, amount, description = card_line
    credit = rng.choice([None, None, None, _random_amount_string(rng)])
    account_number = rng.choice(["007", " 007 ", "7", " ", None])
    return (
        None,
        account_number,
        date_str,
        description,
        None,
        amount,
        credit,
        _random_amount_string(rng),
        "DBT",
    )


def _generate_statement_file_row(rng: Random, file_id: int) -> tuple:
    owner_ids = (
        rng.choice([*HOUSEHOLDS, 99]),
        rng.choice([1, 2, 3, 4, 5, 6, 7, 8, None]),
    )
    start = _random_date(rng)
    end = start + timedelta(days=rng.choice([-1, 0, 3, 28, 70]))
    period = rng.choice([(start, end)] * 6 + [(None, end), (start, None), (None, None)])
    return (
        file_id,
        *owner_ids,
        rng.choice(SOURCES),
        "same.csv",
        *period,
        _random_timestamp(rng),
    )


def _generate_account_row(rng: Random, account_id: int) -> tuple:
    account_number = rng.choice(["0000000001", "0000000002", "0000000003", "2", None])
    opening_balance = rng.choice([None, Decimal("100.50"), Decimal(-3)])
    household_id = rng.choice([*HOUSEHOLDS, 98])
    return (
        account_id,
        household_id,
        rng.choice(SOURCES),
        None,
        account_number,
        opening_balance,
    )


def _generate_rule_rows(rng: Random, make_owner_ids) -> list[tuple]:
    rule_ids = rng.sample(range(-5, 200), 40)
    return [
        (n, *make_owner_ids(), rng.choice(PATTERNS), rng.choice(CATEGORIES))
        for n in rule_ids
    ]


def _generate_ledger_rows(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(1500):
        amount = Decimal(rng.choice(AMOUNTS)) * rng.choice([1] * 200 + [10**9])
        expected_type = "income" if amount > 0 else "expense"
        transaction_type = rng.choice(
            [expected_type] * 20 + ["income", "expense", "other"]
        )
        description = rng.choice(DESCRIPTIONS)
        source = rng.choice(SOURCES)
        leading_fields = (rng.choice(HOUSEHOLDS), _random_date(rng), amount)
        rows.append(
            (
                *leading_fields,
                description,
                transaction_type,
                source,
                rng.choice(CATEGORIES),
            )
        )
    for name, gaps in {
        "RENT": (7, 8, 6, 30),
        "GYM": (14, 14, 2),
        "FEE": (88, 94, 90),
    }.items():
        days = [
            date(2024, 2, 1) + timedelta(sum(gaps[:n])) for n in range(len(gaps) + 1)
        ]
        rows += [
            (5, day, Decimal(-day.day), name, "expense", "Bank_B", "Home")
            for day in days
        ]
    for description in UNMATCHED_DESCRIPTIONS * 3:
        rows.append(
            (
                2,
                _random_date(rng),
                Decimal(-1),
                description,
                "expense",
                "Bank_A",
                "Uncategorized",
            )
        )
    rows = _with_duplicates(rng, rows)
    return [
        (id_, *row) for id_, row in zip(rng.sample(range(-9, 1800), len(rows)), rows)
    ]


def _reviews(rng: Random, ledger: list[tuple]) -> list[tuple]:
    """Generate random reviews, some orphaned, and consistent ones for some rows no rule matches."""
    labels = [(rng.randrange(-9, 1850), rng.choice(CATEGORIES)) for _ in range(900)]
    labels += [
        (row[0], "Home") for row in ledger if row[4] in UNMATCHED_DESCRIPTIONS[:3]
    ] * 9
    rows = [
        (n, id_, _random_timestamp(rng), label) for n, (id_, label) in enumerate(labels)
    ]
    return _with_duplicates(rng, rows)


def _generate_upload_row(rng: Random, upload_id: int) -> tuple:
    source, field_names, separator, date_order, decimal_mark, *roles = rng.choice(
        LAYOUTS
    )
    date_field, description_field = roles[:2]
    header = [] if field_names else [role for role in roles if isinstance(role, str)]
    if header:
        header += rng.sample([*DEBIT_CREDIT_FEED.titles, "", date_field], 3)
        header = rng.sample(header, len(header) - (rng.random() < 0.2))

    def generate_value(name: str) -> str:
        if name == date_field:
            return _random_date_string(
                rng, rng.choice("/.-").join(f"{{{c}}}" for c in date_order.lower())
            )
        if name == description_field:
            return rng.choice(DESCRIPTIONS)
        return (rng.choice([None, _random_amount_string(rng), "-2.5"]) or "").replace(
            ".", decimal_mark
        )

    def format_csv_field(text: str | None) -> str:
        needs_quotes = (
            set(text or "") & {separator, '"', "\r", "\n"} or rng.random() < 0.1
        )
        return (
            '"' + (text or "").replace('"', '""') + '"' if needs_quotes else text or ""
        )

    records = [header] if header else []
    for _ in range(rng.choice([0, 1, 8, 8])):
        record = [generate_value(name) for name in field_names or header]
        records.append(rng.choice([record] * 9 + [record + [""], record[:-1], []]))
    newline = rng.choice(["\n", "\r\n"])
    text = newline.join(
        separator.join(map(format_csv_field, record)) for record in records
    )
    text = rng.choice(
        [text, BOM + text, newline + text, text + newline, text + newline * 2]
    )
    text = rng.choice(
        [text] * 25 + [None, "", BOM, newline, text + '"cut', 'a"b"' + text]
    )
    source = rng.choice([source] * 15 + [None, "bank_a"])
    return (
        upload_id,
        rng.choice(HOUSEHOLDS),
        source,
        "same.csv",
        _random_timestamp(rng),
        text,
    )
