"""Helpers for building small synthetic test corpora."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import create_small_dataframe

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
# Names that collide with the operators' temporary columns, plus one that requires quoting.
CONFLICTING_COLUMNS = "row document fingerprint chunks hash count bucket token draw copy winner a.b".split()


def make_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_small_dataframe(spark, list(rows), StructType.fromDDL(schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def check_and_drop_conflicting_columns(df: DataFrame) -> list[tuple]:
    """Assert that the conflicting columns are unchanged and return the rows without them."""
    rows = [row.asDict() for row in df.collect()]
    assert all(row.pop(name) == name for row in rows for name in CONFLICTING_COLUMNS)
    return [tuple(row.values()) for row in rows]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate ``num_words`` random alphabetic words separated by spaces."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "taneroshil")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digit_to_letter)
        for _ in range(num_words)
    )


def write_corpus(folder, **tables) -> str:
    """Write the corpus tables as Parquet and return the folder path. Omitted tables are empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    values = (
        pq.read_table(f"{data_dir}/{table}.parquet")
        .select(columns)
        .to_pydict()
        .values()
    )
    return list(zip(*values))


def run_in_duckdb(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).fetchall()
