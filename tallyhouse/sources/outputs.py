"""Output paths and tables for job results."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.model import (
    CATEGORIZED_SCHEMA,
    LEDGER_SCHEMA,
    TEXT,
    TRANSACTION_SCHEMA,
    schema,
)
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.stored import StoredTable

log = logging.getLogger(__name__)


def data_set_folder(output_dir: str, dataset_name: str) -> str:
    """Return the output directory for one dataset, such as real or demo data."""
    if not output_dir:
        raise ValueError("the output folder must not be empty")
    if not re.fullmatch(r"[A-Za-z0-9][\w-]*", dataset_name):
        raise ValueError(f"{dataset_name!r} is not a plain name for a data set")
    return f"{output_dir.rstrip('/')}/{dataset_name}"


class Outputs:
    """The output directory of one dataset. Each accessor opens a table in its current state."""

    def __init__(self, spark: SparkSession, folder: str, *, gzipped: bool = False):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._gzipped = gzipped

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Outputs":
        """Return empty outputs at a new path in the cluster's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "outputs"))

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> "Outputs":
        """Open the outputs in ``folder``, defaulting to a scratch path, and log the location."""
        outputs = cls(spark, folder) if folder else cls.scratch(spark)
        log.info("saving to %s", outputs.folder)
        return outputs

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        table_schema: StructType | None = None,
        monthly_by: str | None = None,
    ) -> StoredTable:
        """Open the dataset's Parquet table ``name``."""
        return StoredTable(
            self.spark, self.path(name), table_schema, monthly_by=monthly_by
        )

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the Parquet table ``name`` with ``rows`` and read it back."""
        table = self.table(name)
        table.replace(rows)
        return table.read()

    def clean(self, name: str) -> StoredTable:
        """Open the CSV table of cleaned transactions for one feed."""
        return self._csv(f"clean/{name}", TRANSACTION_SCHEMA)

    def combined(self) -> StoredTable:
        """Open the CSV table of transactions from all feeds."""
        return self._csv("combined", TRANSACTION_SCHEMA)

    def categorized(self) -> StoredTable:
        """Open the CSV table of combined transactions with their categories."""
        return self._csv("categorized", CATEGORIZED_SCHEMA)

    def ledger(self) -> StoredTable:
        """Open the ledger table used by reports, partitioned by its last column, ``month``."""
        return self.table(
            "ledger", schema(LEDGER_SCHEMA, month=TEXT), monthly_by="date"
        )

    def _csv(self, name: str, table_schema: StructType) -> StoredTable:
        path = self.path(name)
        return StoredTable(
            self.spark, path, table_schema, file_format="csv", gzipped=self._gzipped
        )
