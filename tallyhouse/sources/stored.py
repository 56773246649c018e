"""Output tables with atomic commits.

Overwriting a directory deletes the old files first, so a job that fails midway leaves nothing to
read. Here every write goes to a new directory, and a small commit record then lists the
directories that make up the table::

    <table>/data/write=<id>/[month=<yyyy-MM>/]part-*
    <table>/commits/<number>.json

Readers see only the latest commit, and a DataFrame stays pinned to the snapshot it was opened on.
Nothing is ever deleted; :meth:`StoredTable.unused_folders` lists the directories that can be
expired. A table supports one writer at a time.

Row-level changes are appended like any other rows and merged on read until
:meth:`StoredTable.compact` rewrites their month partition.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, lit
from pyspark.sql.types import StructType

from tallyhouse.errors import MissingInputError
from tallyhouse.functions.months import month_label
from tallyhouse.model import BOOLEAN, TEXT, schema
from tallyhouse.operators.frames import create_small_dataframe
from tallyhouse.sources.filesystem import Folder, glob_literal
from tallyhouse.sources.folding import MergePolicy

# RFC 4180 with ISO dates, configured so that all strings round-trip exactly.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV is not splittable, so a single task has to read each file.
    "maxRecordsPerFile": 2_000_000,
}
CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "mode": "FAILFAST",
    # An unquoted empty field stays null. With the default nullValue, a quoted "" would be null too.
    "nullValue": "\x00null\x00",
}
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

Check = Callable[[DataFrame], None]

_BASE_PARTITION = "write=w"
_CHANGES_PARTITION = "write=changes"
# Month partitions are sorted by these columns, where present, to enable data skipping.
_OWNER_COLUMNS = ("household_id", "file_id")


class CommitLog:
    """Versioned JSON commit records in ``<path>/commits``; the latest is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, f"{path}/commits")
        name = self._folder.last_name("[0-9]*.json")
        self.version = int(name.removesuffix(".json")) if name else 0
        self.record: dict[str, Any] = (
            json.loads(self._folder.read_text(name)) if name else {}
        )

    def commit(self, record: dict[str, Any]) -> None:
        """Commit ``record`` as the next version, unless a concurrent writer committed first."""
        self._folder.create_text(
            f"{self.version + 1:010d}.json", json.dumps(record, indent=1)
        )
        self.version, self.record = self.version + 1, record


class StoredTable:
    """A Parquet or CSV table with atomic writes.

    ``columns`` is the declared schema; if omitted, the schema of the written DataFrame is used.
    ``monthly_by`` names the date column, or the ``month`` label column, to partition by, so that
    jobs can read and rewrite only the affected months. ``gzipped`` compresses CSV output; both
    compressed and uncompressed files can be read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType | None = None,
        *,
        monthly_by: str | None = None,
        file_format: str = "parquet",
        gzipped: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._columns = columns and columns.toNullable()
        self._format = file_format
        self._csv_options = CSV_WRITE_OPTIONS | (GZIP_OPTIONS if gzipped else {})
        self._log = CommitLog(spark, self.path)
        self.monthly_by = monthly_by or self._log.record.get("monthly by")

    @staticmethod
    def lies_at(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains any stored table writes, committed or not."""
        return bool(Folder(spark, path).last_name("data/write=*"))

    @property
    def version(self) -> int:
        """The number of commits so far; 0 if the table does not exist."""
        return self._log.version

    @property
    def notes(self) -> dict[str, Any]:
        """The commit metadata, with the latest value for each key."""
        return self._log.record.get("notes", {})

    @property
    def months(self) -> list[str]:
        """The non-empty month partitions, oldest first."""
        return sorted(
            {_parse_partition_month(folder) for folder in self._folders} - {None}
        )

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot."""
        return [f"{self.path}/data/{folder}" for folder in self._folders]

    def unused_folders(self) -> list[str]:
        """Return the data directories that are no longer referenced or were never committed."""
        data_dir = Folder(self.spark, f"{self.path}/data")
        used, unused = set(self._folders), []
        for write_dir in data_dir.names("write=*"):
            month_dirs = Folder(self.spark, f"{data_dir.path}/{write_dir}").names(
                "month=*"
            )
            folders = [f"{write_dir}/{month_dir}" for month_dir in month_dirs] or [
                write_dir
            ]
            unused += [
                f"{data_dir.path}/{folder}" for folder in folders if folder not in used
            ]
        return unused

    def require(self) -> "StoredTable":
        """Return this table, or raise ``MissingInputError`` if it does not exist."""
        if not self.version:
            raise MissingInputError(f"there is no stored table at {self.path}")
        return self

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally only ``months``. Raise if the table is missing."""
        return self.require().read_or_empty(months)

    def read_or_empty(self, months: Collection[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but treat a missing table with a declared schema as empty."""
        table_schema = self._columns or StructType.fromJson(self._log.record["columns"])
        folders = [
            f
            for f in self._folders
            if months is None or _parse_partition_month(f) in months
        ]
        return self._current(folders, table_schema, self._folding)

    def replace(
        self,
        rows: DataFrame,
        months: Collection[str] | None = None,
        *,
        notes: Mapping[str, Any] | None = None,
        check: Check | None = None,
        in_date_order: bool = False,
        folding: MergePolicy | None = None,
        new_rows: DataFrame | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given ``months``, with ``rows``.

        ``notes`` is metadata committed with the rows. ``check`` validates a fresh read of the
        pending snapshot and aborts the commit by raising. If ``in_date_order`` is set, the rows
        are written without a shuffle; otherwise they are first rebalanced by month. If a merge
        policy is given as ``folding``, the rows are change records; the policy must be the same
        for every write. ``new_rows`` are inserted in the same commit and bypass the merge. They
        must be in date order, with keys the table has never held, and the table must be Parquet.
        """
        table_schema = self._columns or rows.schema.toNullable()
        retained_folders = (
            []
            if months is None
            else [f for f in self._folders if _parse_partition_month(f) not in months]
        )
        prefix = (
            f"{_CHANGES_PARTITION}{self.version:010d}-" if folding else _BASE_PARTITION
        )
        write_dir = prefix + uuid.uuid4().hex
        new_folders = self._write(rows, table_schema, in_date_order, write_dir)
        if new_rows is not None:
            # Write inserts alongside the changes so that a commit adds one directory per month.
            inserts_df = new_rows.withColumn("_is_new", lit(True))
            new_folders = self._write(
                inserts_df, schema(table_schema, _is_new=BOOLEAN), True, write_dir
            )
        folders = retained_folders + new_folders
        folding = folding or self._folding
        if check:
            check(self._current(folders, table_schema, folding))
        self._log.commit(
            {
                "notes": {**self.notes, **(notes or {})},
                "folders": folders,
                "columns": table_schema.jsonValue(),
                "monthly by": self.monthly_by,
                "folding": folding and asdict(folding),
            }
        )

    def append(self, rows: DataFrame, **options: Any) -> None:
        """Append ``rows`` without rewriting any files. Accepts the options of :meth:`replace`."""
        self.replace(rows, months=(), **options)

    def compact(self, max_folders: int = 16) -> None:
        """Rewrite month partitions fragmented across more than ``max_folders`` directories."""
        folder_counts = Counter(
            _parse_partition_month(folder) for folder in self._folders
        )
        months = [
            month for month, count in folder_counts.items() if count > max_folders
        ]
        if months:
            self.replace(self.read(months), months)

    @property
    def _folders(self) -> list[str]:
        return self._log.record.get("folders", [])

    @property
    def _folding(self) -> MergePolicy | None:
        policy_config = self._log.record.get("folding")
        return policy_config and MergePolicy(**policy_config)

    def _write(
        self, rows: DataFrame, columns: StructType, in_date_order: bool, write_dir: str
    ) -> list[str]:
        target = f"{self.path}/data/{write_dir}"
        options = (
            self._csv_options if self._format == "csv" else {"compression": "zstd"}
        )
        if self.monthly_by not in (None, "month"):
            # Delete records have no date, so fall back to their month column.
            fallback_cols = {"month"} & set(rows.columns)
            rows = rows.withColumn(
                "month", coalesce(month_label(self.monthly_by), *fallback_cols)
            )
        write_schema = self._with_partition(columns)
        rows = rows.select(write_schema.names).to(write_schema)
        if not self.monthly_by:
            rows.write.save(target, self._format, "append", **options)
            return [write_dir]
        if not in_date_order:
            # Rebalancing merges small months into few files and splits large ones over many tasks.
            sort_cols = [column for column in _OWNER_COLUMNS if column in columns.names]
            rows = rows.hint("rebalance", "month").sortWithinPartitions(
                "month", *sort_cols
            )
        rows.write.save(target, self._format, "append", partitionBy="month", **options)
        return [
            f"{write_dir}/{month}"
            for month in Folder(self.spark, target).names("month=*")
        ]

    def _current(
        self, folders: list[str], columns: StructType, folding: MergePolicy | None
    ) -> DataFrame:
        change_folders = [
            folder for folder in folders if folder.startswith(_CHANGES_PARTITION)
        ]
        base_df = self._scan(
            [f for f in folders if not f.startswith(_CHANGES_PARTITION)], columns
        )
        if not change_folders:
            return base_df
        if self._format == "csv":
            return folding.fold(
                base_df, self._scan(change_folders, schema(columns, write=TEXT))
            )
        changes_df = self._scan(
            change_folders, schema(columns, _is_new=BOOLEAN, write=TEXT)
        )
        base_df = base_df.unionByName(
            changes_df.filter("_is_new").select(columns.names)
        )
        return folding.fold(
            base_df, changes_df.filter(isnull("_is_new")).drop("_is_new")
        )

    def _scan(self, folders: list[str], columns: StructType) -> DataFrame:
        if not folders:
            return create_small_dataframe(self.spark, [], columns)
        escaped_data_dir = glob_literal(f"{self.path}/data")
        options = CSV_READ_OPTIONS if self._format == "csv" else {}
        df = self.spark.read.load(
            [f"{escaped_data_dir}/{folder}" for folder in folders],
            self._format,
            self._with_partition(columns),
            basePath=f"{self.path}/data",
            **options,
        )
        return df.select(columns.names)

    def _with_partition(self, columns: StructType) -> StructType:
        needs_partition_col = self.monthly_by and "month" not in columns.names
        return schema(columns, month=TEXT) if needs_partition_col else columns


def _parse_partition_month(folder: str) -> str | None:
    return folder.partition("/month=")[2] or None
