"""Versioned table storage for one installation, with atomic multi-table commits."""

import json
from collections.abc import Collection, Mapping
from datetime import date
from functools import partial
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from tillbook.functions.dates import sale_date, is_sold_on
from tillbook.sources import files, schemas
from tillbook.sources.scratch import (
    HIGH_COMPRESSION_CODEC,
    new_scratch_path,
    run_concurrently,
)

Tables = Mapping[str, DataFrame]
CommitMetadata = Mapping[str, int | str | None]

# The outbox is stored as JSON so that senders don't need Spark. The string length limit is raised
# because a busy day's invoice is a single long string.
OUTBOX_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "maxStringLen": 2**31 - 1,
}
# Append-only tables are sorted by the column that routine jobs range-filter on, so that scans can
# skip historical data.
HISTORY_SORT_COLUMNS = {
    "store_payments": "business_date",
    "erp_documents": "doc_entry",
    "carried_lines": "transaction_id",
}
# Tiered compaction factor: this many appends are merged into one folder, this many merged folders
# into another, and so on. Needed because streams append frequently.
MERGED_APPENDS = 16
# Rows per row group for tables used in point lookups, since each match reads a whole row group.
LOOKUP_ROW_GROUP_SIZES = {
    "ledger_keys": 50_000,
    "recorded_replies": 50_000,
    "carried_lines": 50_000,
}
# Older state directories store these tables in a legacy layout, without date partitions or stems.
LEGACY_UNVERSIONED_TABLES = ("ledger_archive", "recorded_replies")


class ChangeSet(NamedTuple):
    """The table changes and metadata produced by one step, as arguments for `Books.commit`."""

    replace: Tables | None = None
    append: Tables | None = None
    notes: CommitMetadata | None = None

    def plus(self, other: Self) -> Self:
        """Merge two change sets. They must affect different tables."""
        return ChangeSet(
            *({**(left or {}), **(right or {})} for left, right in zip(self, other))
        )


class Books:
    """A table store that starts from `source_dir/<table>.parquet` and writes to `state_dir`.

    A job writes its tables to new folders and then publishes a manifest listing the current
    folders of every table. Until then readers see the previous snapshot, so a job that fails
    partway has no visible effect. Files are never overwritten or deleted.

    Without a `state_dir`, changes go to a scratch directory (a dry run). `source_dir` may itself be
    a state directory, in which case its latest snapshot is the starting point. A state directory
    supports only one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, state_dir: str | None = None
    ):
        self.spark = spark
        self._state_dir = files.qualify_path(spark, state_dir) if state_dir else None
        source_manifest = _read_latest_manifest(spark, source_dir)
        state_manifest = _read_latest_manifest(spark, state_dir) if state_dir else {}
        self.source_dir = source_manifest.get("source") or files.qualify_path(
            spark, source_dir
        )
        defaults = {"tables": {}, "appends": {}, "notes": {}}
        self._state = defaults | (
            state_manifest or source_manifest | {"version": 0, "batches": {}}
        )
        self._state.setdefault(
            "plain",
            [t for t in LEGACY_UNVERSIONED_TABLES if t in self._state["tables"]],
        )

    @property
    def state_dir(self) -> str:
        """The directory that changes are written to."""
        if self._state_dir is None:
            self._state_dir = new_scratch_path(self.spark)
        return self._state_dir

    def __getitem__(self, table: str) -> DataFrame:
        """Read a snapshot of the table with its declared schema. Later commits don't affect it."""
        return self._read(table, self.folders(table))

    def added(self, table: str) -> DataFrame:
        """Read only the data that jobs have written to a table, excluding the source files."""
        written_folders = [
            folder for folder in self.folders(table) if folder != self._source(table)
        ]
        return self._read(table, written_folders)

    def ledger_tables(self) -> list[str]:
        """Return the names of the live ledger table and, if it exists, the archive."""
        return [
            table for table in ("sales_ledger", "ledger_archive") if self.folders(table)
        ]

    def ledger(self, days: Collection[date] | None = None) -> DataFrame:
        """Read live and archived ledger lines, optionally only those sold on `days`.

        The archive is partitioned by day, so partitions for other days are pruned.
        """
        live_df = (
            self["sales_ledger"]
            if days is None
            else self["sales_ledger"].filter(is_sold_on(days))
        )
        if not self.folders("ledger_archive"):
            return live_df
        return live_df.unionByName(
            self._read_archive(self.folders("ledger_archive"), days)
        )

    def folders(self, table: str) -> list[str]:
        """Return the folders that hold the table's current files."""
        source_folders = (
            [self._source(table)] if table in schemas.SOURCE_SCHEMAS else []
        )
        return self._state["tables"].get(table, source_folders)

    def plain_tables(self) -> list[str]:
        """Return the tables stored in a legacy layout, which require a full scan."""
        return self._state["plain"]

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return any(files.exists(self.spark, folder) for folder in self.folders(table))

    def last_batch(self, stream: str) -> int:
        """Return the stream's last committed batch ID, or -1 if there is none."""
        return self._state["batches"].get(stream, -1)

    def note(self, name: str) -> int | str | None:
        """Return a metadata value from an earlier commit, or None if unset or invalidated."""
        return self._state["notes"].get(name)

    def commit(
        self,
        replace: Tables | None = None,
        append: Tables | None = None,
        notes: CommitMetadata | None = None,
        batches: Mapping[str, int] | None = None,
    ) -> None:
        """Atomically replace some tables and append to others.

        `notes` is metadata stored in the same commit; a key of the form "<table>.<name>" is
        invalidated when that table next changes. `batches` records which batch of a stream produced
        the change. Raises FileExistsError, leaving the state unchanged, if another job has
        committed in the meantime.
        """
        replace, append = replace or {}, append or {}
        if replace.keys() & append.keys():
            raise ValueError("a commit either replaces a table or appends to it")
        changed_tables = dict(replace)
        retained_folders = {table: [] for table in replace}
        append_counts = self._state["appends"] | dict.fromkeys(replace, 0)
        for table, df in append.items():
            append_counts[table] = append_counts.get(table, 0) + 1
            folders = self.folders(table)
            retained_folders[table] = folders[
                : len(folders) - _count_folders_to_compact(append_counts[table])
            ]
            if folders_to_compact := folders[len(retained_folders[table]) :]:
                df = self._read(table, folders_to_compact).unionByName(
                    schemas.conform_to_schema(df, table)
                )
            changed_tables[table] = df
        commit_id = uuid4().hex
        output_folders = {
            table: f"{self.state_dir}/{table}/{commit_id}" for table in changed_tables
        }
        run_concurrently(
            self.spark,
            *(
                partial(_write_table, df, table, output_folders[table])
                for table, df in changed_tables.items()
            ),
        )
        retained_notes = {
            k: v
            for k, v in self._state["notes"].items()
            if k.split(".")[0] not in changed_tables
        }
        manifest = {
            "version": self._state["version"] + 1,
            "source": self.source_dir,
            "tables": self._state["tables"]
            | {t: [*retained_folders[t], output_folders[t]] for t in changed_tables},
            "appends": append_counts,
            "plain": [table for table in self.plain_tables() if table not in replace],
            "notes": {**retained_notes, **(notes or {})},
            "batches": {**self._state["batches"], **(batches or {})},
        }
        manifest_name = f"{manifest['version']:012}.json"
        files.publish_text(
            self.spark,
            f"{self.state_dir}/versions",
            manifest_name,
            json.dumps(manifest),
        )
        self._state = manifest

    def _source(self, table: str) -> str:
        return f"{self.source_dir}/{table}.parquet"

    def _read(self, table: str, folders: list[str]) -> DataFrame:
        if not folders:
            return schemas.create_empty_table(self.spark, table)
        if table == "ledger_archive":
            return self._read_archive(folders)
        reader = self.spark.read.schema(schemas.get_schema_ddl(table))
        if table != "outbox":
            return reader.parquet(*folders)
        endpoint = regexp_extract("_metadata.file_path", r"/endpoint=(\w+)/[^/]+$", 1)
        requests_df = reader.options(**OUTBOX_OPTIONS, recursiveFileLookup=True).json(
            folders
        )
        return requests_df.withColumn("endpoint", endpoint)

    def _read_archive(
        self, folders: list[str], days: Collection[date] | None = None
    ) -> DataFrame:
        if "ledger_archive" in self.plain_tables():
            reader = self.spark.read.schema(schemas.get_schema_ddl("ledger_archive"))
            lines_df = reader.option("recursiveFileLookup", True).parquet(*folders)
            return lines_df if days is None else lines_df.filter(is_sold_on(days))
        reader = self.spark.read.schema(
            f"{schemas.get_schema_ddl('ledger_archive')}, business_date date"
        )
        # Without this option, partition discovery rejects partitions under multiple base paths.
        lines_df = reader.option("ignoreInvalidPartitionPaths", True).parquet(*folders)
        filtered_df = (
            lines_df
            if days is None
            else lines_df.filter(col("business_date").isin(*days))
        )
        return filtered_df.drop("business_date")


def _read_latest_manifest(spark: SparkSession, folder: str) -> dict:
    versions = files.list_names(spark, f"{folder}/versions")
    if not versions:
        return {}
    return json.loads(files.read_text(spark, f"{folder}/versions/{versions[-1]}"))


def _count_folders_to_compact(appends: int) -> int:
    """Return how many of a table's most recent folders to compact together with this append."""
    quotient, remainder = divmod(appends, MERGED_APPENDS)
    return 0 if remainder else MERGED_APPENDS - 1 + _count_folders_to_compact(quotient)


def _write_table(rows: DataFrame, table: str, folder: str) -> None:
    rows = schemas.conform_to_schema(rows, table)
    if table in HISTORY_SORT_COLUMNS:
        rows = rows.sortWithinPartitions(HISTORY_SORT_COLUMNS[table])
    if table == "outbox":
        rows.write.options(**OUTBOX_OPTIONS).partitionBy("endpoint").json(folder)
    elif table == "ledger_archive":
        dated_df = rows.withColumn("business_date", sale_date())
        dated_df.write.partitionBy("business_date").parquet(
            folder, compression=HIGH_COMPRESSION_CODEC
        )
    elif table in LOOKUP_ROW_GROUP_SIZES:
        writer = rows.write.option(
            "parquet.block.row.count.limit", LOOKUP_ROW_GROUP_SIZES[table]
        )
        writer.parquet(folder, compression=HIGH_COMPRESSION_CODEC)
    else:
        rows.write.parquet(folder, compression=HIGH_COMPRESSION_CODEC)
