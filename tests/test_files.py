"""Tests for reading statement and rule files. The files are synthetic, and some are malformed."""

import csv
import io
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.errors import InvalidDataError, MissingInputError
from tallyhouse.plans.loading import LoadReport, load_statements
from tallyhouse.sources.feeds import DEBIT_CREDIT_FEED, SIGNED_FEED
from tallyhouse.sources.rule_files import read_rules, write_rules
from tallyhouse.sources.statements import read_statements
from tallyhouse.sources.uploads import read_upload_files
from tests.awkward_tables import BOM
from tests.inputs import make_rules_df, values, write_files


def test_reads_headerless_files_without_altering_values(spark, tmp_path):
    files = {
        "household_id=7/2025/may.csv": f'{BOM}1/5/2025,"-1,000","a ""q"", b"\r\n2/5/2025,2,NA\r\n',
        "household_id=8/june (1).CSV": '3/6/2025,3,"two\nlines"\n\n4/6/2025,4\n5/6/2025,5,a,b',
        "household_id=8/notes.txt": "not a statement",
    }
    lines = read_statements(spark, SIGNED_FEED, write_files(tmp_path, files))
    assert values(lines.drop("file").orderBy("date")) == [
        (7, "1/5/2025", "-1,000", 'a "q", b', None),
        (7, "2/5/2025", "2", "NA", None),
        (8, "3/6/2025", "3", "two\nlines", None),
        (8, "4/6/2025", "4", None, None),
        (8, "5/6/2025", "5", "a", "overlong_record"),
    ]


def test_quoted_newline_in_first_record_does_not_determine_line_ending(spark, tmp_path):
    files = {
        "a.csv": '1/5/2025,1,"a\rb"\n2/5/2025,2,c\n',
        "b.csv": '3/5/2025,3,"a\r\nb"\n4/5/2025,4,c\n',
        "c.csv": '5/5/2025,5,"a\nb"\r\n\r\n6/5/2025,6,c\r\n',
    }
    lines = read_statements(spark, SIGNED_FEED, write_files(tmp_path, files))
    descriptions = values(lines.orderBy("amount"), "description")
    assert descriptions == ["a\rb", "c", "a\r\nb", "c", "a\nb", "c"]


def test_rejects_record_truncated_inside_quoted_amount(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"cut [1].csv": '1/5/2025,"-1,200"\n2/5/2025,"-1,2'}
    )
    lines = read_statements(spark, SIGNED_FEED, f"{input_dir}/*.csv")
    assert values(lines.orderBy("date"), "reason") == [None, "broken_quotes"]


def test_glob_selects_one_bank_from_shared_directory(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"Bank_A_1.csv": "1/5/2025,1,A", "Bank_B.csv": "x,y,z"}
    )
    lines = read_statements(spark, SIGNED_FEED, f"{input_dir}/Bank_A*.csv")
    assert values(lines, "household_id", "description") == [(0, "A")]


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    files = {
        "plain.csv": "Transaction Date,Narration,Debit,Credit\n1/5/2025,A,-1,\n1/5/2025,B,-2,,9\n",
        "other.csv": f'{BOM}Credit,Via,Debit,Narration,"Transaction Date",Balance\r\n'
        "3,web,,Transaction Date,2/5/2025,30\r\n",
        "renamed.csv": "Transaction Date,Particulars,Debit,Credit\n3/5/2025,D,-4,\n",
    }
    lines = read_statements(spark, DEBIT_CREDIT_FEED, write_files(tmp_path, files))
    assert values(
        lines.orderBy("narration"), "narration", "debit", "credit", "reason"
    ) == [
        (None, None, None, "missing_field"),
        (None, None, None, "missing_field"),
        ("A", "-1", None, None),
        ("B", "-2", None, "overlong_record"),
        ("Transaction Date", None, "3", None),
    ]


def test_reads_household_id_from_consolidated_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"all.csv": "7,1/5/2025,1,A\nseven,1/5/2025,2,B\n"}
    )
    lines = read_statements(spark, SIGNED_FEED, input_dir, consolidated=True)
    assert values(lines, "household_id", "reason") == [
        (7, None),
        (None, "bad_household"),
    ]


@pytest.mark.parametrize(
    ("feed", "header", "gap"),
    [
        (SIGNED_FEED, "", ","),
        (DEBIT_CREDIT_FEED, "Transaction Date,Debit,Credit,Narration\n", ",,"),
    ],
)
def test_unclosed_quote_invalidates_only_its_own_line(
    spark, tmp_path, outputs, feed, header, gap
):
    lines = [
        "1/5/2025,-1;A",
        '2/5/2025,-2;"CUT OFF',
        "3/5/2025,-300;RENT",
        "4/5/2025,900;PAY",
    ]
    input_dir = write_files(
        tmp_path / "in", {"a.csv": header + "\n".join(lines).replace(";", gap)}
    )
    with pytest.raises(InvalidDataError, match="broken_quotes"):
        load_statements(spark, feed, input_dir, outputs.folder, strict=True)
    assert load_statements(spark, feed, input_dir, outputs.folder) == LoadReport(
        4, 1, 0, 0, 3
    )
    (rejected,) = outputs.table(f"quarantine/{feed.name}").read().collect()
    assert rejected.raw[feed.description_field] == '"CUT OFF'


def test_stray_quotes_do_not_merge_lines(spark, tmp_path):
    lines = [
        '1/5/2025,-1","A',
        "2/5/2025,2,B",
        '3/5/2025,3,5" NAIL',
        '4/5/2025,4,"a"b',
        '5,"5",',
    ]
    actual = read_statements(
        spark, SIGNED_FEED, write_files(tmp_path, {"a.csv": "\n".join(lines)})
    )
    assert values(actual.orderBy("date"), "description", "reason") == [
        ('"A', "broken_quotes"),
        ("B", None),
        ('5" NAIL', None),
        ('"a"b', "broken_quotes"),
        (None, None),
    ]


def test_large_file_is_partitioned_when_read_with_multiline_file(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    header = f"{BOM}Narration,Transaction Date,Debit,Credit\r\n"
    records = "".join(f'"a, b",1/5/2025,,{i}\r\n' for i in range(200))
    files = {
        "large.csv": f"{header}{records}\r\n",
        "small.csv": f'{header}"a\nb",1/5/2025,,7',
    }
    lines = read_statements(spark, DEBIT_CREDIT_FEED, write_files(tmp_path, files))
    actual = values(lines, "narration", "credit", "reason", spark_partition_id())
    expected = [("a\nb", "7", None), *(("a, b", str(i), None) for i in range(200))]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert len({row[3] for row in actual if row[0] == "a, b"}) > 3


@pytest.mark.parametrize("task_bytes", ["700", "1m"])
def test_parses_multiline_records_across_split_boundaries(
    spark, tmp_path, configure, task_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": task_bytes})
    rng, buffer = Random(3), io.StringIO()
    fragments = ["a", "é", " ", ",", '"', "\n", "\n", "\r\n", "\r"]
    rows = [
        tuple("".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(3))
        for _ in range(400)
    ]
    csv.writer(buffer).writerows(rows)
    lines = read_statements(
        spark, SIGNED_FEED, write_files(tmp_path, {"a.csv": buffer.getvalue()})
    )
    actual = values(lines, *SIGNED_FEED.fields, "reason")
    assert sorted(actual) == sorted((*row, None) for row in rows)


@pytest.mark.parametrize("path", ["", "/absent", "/Bank_A*.csv"])
def test_raises_when_no_files_match(spark, tmp_path, path):
    with pytest.raises(MissingInputError):
        read_statements(
            spark, SIGNED_FEED, write_files(tmp_path, {"notes.txt": "x"}) + path
        )


def test_reads_each_file_as_one_upload(spark, tmp_path):
    input_dir = write_files(tmp_path, {"household_id=3/a.csv": "x;y\r\n1;2\r\n"})
    uploads = read_upload_files(spark, input_dir, "Bank_C").drop(
        "upload_id", "received_at"
    )
    assert values(uploads) == [(3, "Bank_C", "a.csv", "x;y\r\n1;2\r\n")]


def test_rule_priority_follows_file_order(spark, tmp_path):
    rules_dir = write_files(
        tmp_path, {"r.csv": 'category,pattern\r\nZ,"a, ""b"""\r\n\r\nY,\r\nX,c '}
    )
    rules = read_rules(spark, f"{rules_dir}/r.csv")
    assert sorted(values(rules)) == [(1, 'a, "b"', "Z"), (2, None, "Y"), (3, "c ", "X")]
    with pytest.raises(InvalidDataError, match="blank field in rule 2"):
        read_rules(spark, rules_dir, strict=True)


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("pattern,label\nA,B", "missing field"),
        ('pattern,category\n"A,B', "broken quotes"),
        ("pattern,category\nA,B\nC, D,E", "overlong record in rule 2"),
        ("", "empty"),
    ],
)
def test_rejects_malformed_rule_file(spark, tmp_path, text, message):
    with pytest.raises(InvalidDataError, match=message):
        read_rules(spark, write_files(tmp_path, {"rules.csv": text}))


def test_preserves_rule_order_across_multiple_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    rules = make_rules_df(spark, *((f"P{i * 37 % 100}", "C") for i in range(100)))
    rules_dir = write_rules(rules.repartition(4), str(tmp_path))
    assert len(list(tmp_path.rglob("*.csv"))) > 1
    assert sorted(values(read_rules(spark, rules_dir))) == values(rules)
