"""Discover and read the CSV files at a path."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, regexp_extract, when, xxhash64
from pyspark.sql.types import StructType

from tallyhouse.errors import MissingInputError
from tallyhouse.sources.filesystem import Folder, expand_glob, glob_literal

DEFAULT_HOUSEHOLD_ID = 0

_CSV_GLOB = "*.{[cC][sS][vV],[cC][sS][vV].gz}"


class CsvFiles:
    """The plain or gzipped CSV files at a file path, glob or recursively searched directory.

    Raises ``MissingInputError`` if none are found.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._roots = expand_glob(spark, path)
        if not any(
            Folder(spark, root).holds_file((".csv", ".csv.gz")) for root in self._roots
        ):
            raise MissingInputError(f"there is no CSV file at {path}")

    def read(
        self, file_format: str, schema: StructType | None = None, **options
    ) -> DataFrame:
        """Read the files as ``file_format``, adding each row's source path as ``file``."""
        reader = self._spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=_CSV_GLOB
        )
        df = reader.load(
            list(map(glob_literal, self._roots)), file_format, schema, **options
        )
        return df.withColumn("file", col("_metadata.file_path"))

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when a file is added, removed or rewritten."""
        metadata_hash = xxhash64("path", "length", "modificationTime")
        count, digest = (
            self.read("binaryFile").agg(F.count("*"), bit_xor(metadata_hash)).first()
        )
        return f"{count} files, {digest}"


def household_id_from_path(file_path: Column | str) -> Column:
    """Extract the ID from a ``household_id=<number>`` partition directory, or use the default."""
    raw_id = regexp_extract(file_path, r"/household_id=(-?[0-9]+)/", 1)
    return when(raw_id == "", DEFAULT_HOUSEHOLD_ID).otherwise(raw_id.cast("long"))
