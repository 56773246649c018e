"""Read and write rule files: CSV with the header ``pattern,category``, in priority order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when

from tallyhouse.errors import InvalidDataError
from tallyhouse.model import TEXT, schema
from tallyhouse.operators.numbering import number_rows
from tallyhouse.rules.matching import is_usable
from tallyhouse.sources.csv_files import CsvFiles
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.whole_files import explode_file_records, split_files

RULE_FILE_SCHEMA = schema(pattern=TEXT, category=TEXT)


def read_rules(spark: SparkSession, path: str, *, strict: bool = False) -> DataFrame:
    """Read a rule file, adding each rule's 1-based position as ``rule_no``.

    Files in a directory are ordered by name. A missing or malformed file raises an error.
    A rule with a blank field raises only if ``strict``; otherwise it keeps its position.

    Spark's CSV reader does not expose a row's position in its file, so the text is parsed here.
    """
    files = CsvFiles(spark, path).read("text", wholetext=True)
    if files.isEmpty():
        raise InvalidDataError(f"the rule file {path} is empty")
    parsed_files = split_files(
        files.withColumnRenamed("value", "csv_text"),
        separator=lit(","),
        names=lit(None).cast("array<string>"),
        needed=lit(RULE_FILE_SCHEMA.names),
    )
    records = explode_file_records(
        parsed_files, {name: lit(name) for name in RULE_FILE_SCHEMA.names}
    )
    rules = number_rows(records, ["file", "record_no"], "rule_no")

    error_reason = coalesce("reason", when(lit(strict) & ~is_usable(), "blank_field"))
    invalid_row = (
        rules.withColumn("fault", error_reason)
        .dropna(subset="fault")
        .orderBy("rule_no")
        .first()
    )
    if invalid_row:
        location = (
            f"rule {invalid_row.record_no} of {invalid_row.file}"
            if invalid_row.record_no
            else invalid_row.file
        )
        raise InvalidDataError(f"{invalid_row.fault.replace('_', ' ')} in {location}")
    return rules.select("rule_no", *RULE_FILE_SCHEMA.names)


def write_rules(rules: DataFrame, path: str, order: str = "rule_no") -> str:
    """Overwrite the rule file at ``path`` and return the directory for :func:`read_rules`."""
    table = StoredTable(rules.sparkSession, path, RULE_FILE_SCHEMA, file_format="csv")
    table.replace(rules.orderBy(order))
    return table.folders()[0]
