"""Atomic publishing of a set of Parquet tables, with snapshot isolation for readers.

Spark writes every change to a new folder. A small numbered JSON manifest, created last, then lists the
folders that make up each table::

    <root>/<table>/write=<id>/[<date column>=<day>/]part-*.parquet
    <root>/snapshots/<number>.json

Updates never overwrite or delete files, so a failed job leaves the published tables unchanged and a
running query keeps the files it started with. A store supports only one writing job at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillwise.sources import files
from tillwise.sources.scratch import generate_scratch_path

Partition = date | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Most of the stored data is IDs, which Spark's default codec cannot compress.
_COMPRESSION = "zstd"

_MAX_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 64


def _parse_partition_value(folder: str) -> Partition:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given columns that the optimizer can prune from unions and joins."""
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
    )


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task keep one file open per partition, avoiding Spark's sort by partition column."""
    previous_limit = spark.conf.get(_MAX_CONCURRENT_WRITERS_SETTING)
    spark.conf.set(
        _MAX_CONCURRENT_WRITERS_SETTING,
        max(int(previous_limit), _MAX_CONCURRENT_WRITERS),
    )
    try:
        yield
    finally:
        spark.conf.set(_MAX_CONCURRENT_WRITERS_SETTING, previous_limit)


@dataclass
class Snapshot:
    """A consistent view of all tables in a store, with writer metadata in ``notes``."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(
        self, name: str, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a table or selected partitions. Other partitions are pruned before file listing."""
        return self._scan(name, self.folders(name, partitions))

    def additions(self, name: str, partitions: Collection[Partition]) -> DataFrame:
        """Read the rows appended to each of the given partitions after its initial write."""
        return self._scan(name, self.added_folders(name, partitions))

    def added_folders(self, name: str, partitions: Collection[Partition]) -> list[str]:
        """List the folders that :meth:`additions` reads."""
        folders = self.folders(name, partitions)
        base_folders = {
            _parse_partition_value(folder): folder for folder in reversed(folders)
        }
        return [folder for folder in folders if folder not in base_folders.values()]

    def folders(
        self, name: str, partitions: Collection[Partition] | None = None
    ) -> list[str]:
        """List the folders of a table or selected partitions, oldest first and relative to :meth:`home`."""
        folders = self._entry(name)["folders"]
        return (
            folders
            if partitions is None
            else [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        )

    def home(self, name: str) -> str:
        """Return a table's base path. Tables that share files have the same base path."""
        return f"{self.root}/{self.tables.get(name, {}).get('home', name)}"

    def schema(self, name: str) -> StructType:
        """Return a table's schema, which is available even if the table is empty."""
        return StructType.fromJson(self._entry(name)["schema"])

    def partitions(self, name: str) -> set[Partition]:
        """Return a table's non-empty partitions; None represents the null-date partition."""
        return set(map(_parse_partition_value, self.folders(name)))

    def partitions_changed_since(
        self, name: str, previous_folders: Collection[str]
    ) -> set[Partition]:
        """Return the partitions written or dropped since the table consisted of ``previous_folders``."""
        return set(
            map(_parse_partition_value, set(self.folders(name)) ^ set(previous_folders))
        )

    def shared_partitions(self, name: str, other_table: str) -> set[Partition]:
        """Return the partitions backed by the same files in both tables."""
        if self.home(name) != self.home(other_table):
            return set()
        return self.partitions(name) - self.partitions_changed_since(
            name, self.folders(other_table)
        )

    def _entry(self, name: str) -> dict:
        if name not in self.tables:
            raise LookupError(f"no table {name} has been published in {self.root}")
        return self.tables[name]

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        schema = self.schema(name)
        if not folders:
            return create_empty_dataframe(self.spark, schema)
        base_path = self.home(name)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(
            *(f"{base_path}/{folder}" for folder in folders)
        ).selectExpr(*schema.names)


@dataclass
class PendingSnapshot(Snapshot):
    """An uncommitted snapshot whose reads include its own pending writes."""

    own_folders: files.OwnedFolderRegistry = field(kw_only=True)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        only: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Overwrite a table, or just the partitions in ``only``, and read back the written rows.

        With ``only``, all other partitions are retained, and any new rows that belong to them are appended.
        """
        retained_folders = []
        if only is not None and name in self:
            retained_folders = [
                folder
                for folder in self.folders(name)
                if _parse_partition_value(folder) not in only
            ]
        return self._write(name, rows, partition_by, retained_folders)

    def revise(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        partition_by: str,
        only: Collection[Partition],
    ) -> None:
        """Rewrite the partitions in ``only`` using ``transform``, writing rows in the order they are read."""
        if only:
            transformed_df = transform(self.read(name, only))
            with _enable_concurrent_writers(self.spark):
                self.replace(name, transformed_df, partition_by, only)

    def append(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append ``rows`` to a table and read back the written rows."""
        return self._write(
            name, rows, partition_by, self.folders(name) if name in self else []
        )

    def declare(self, name: str, schema: StructType) -> None:
        """Register an empty table with the given schema, replacing any existing table of that name."""
        self.tables[name] = {"schema": schema.jsonValue(), "folders": []}

    def share(self, name: str, source: str) -> None:
        """Create a zero-copy clone of ``source``. Later changes to either table do not affect the other."""
        self.tables[name] = {"home": source, **self._entry(source)}

    def share_partitions(
        self, name: str, source: str, only: Collection[Partition]
    ) -> None:
        """Clone selected partitions as in :meth:`share`. Both tables must have the same base path and schema."""
        retained_folders = self.folders(name, self.partitions(name) - set(only))
        self.tables[name] = {
            **self._entry(name),
            "folders": retained_folders + self.folders(source, only),
        }

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None,
        retained_folders: list[str],
    ) -> DataFrame:
        folder = f"write=w{uuid4().hex}"
        output_path = f"{self.home(name)}/{folder}"
        rows.write.parquet(
            output_path, partitionBy=partition_by, compression=_COMPRESSION
        )
        new_folders = [folder]
        if partition_by:
            new_folders = [
                f"{folder}/{child}"
                for child in files.list_folder_entries(self.spark, output_path)
            ]
        self.own_folders.record(
            f"{self.home(name)}/{new_folder}" for new_folder in new_folders
        )
        self.tables[name] = {
            **self.tables.get(name, {}),
            "schema": rows.schema.jsonValue(),
            "folders": retained_folders + new_folders,
        }
        return self._scan(name, new_folders)


class TableStore:
    """A set of tables under one root folder, which defaults to a new path in the shared scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(
            spark, str(root or generate_scratch_path(spark, "tables"))
        )
        self._own_folders = files.OwnedFolderRegistry(spark)

    def child(self, name: str) -> TableStore:
        """Return an independently published store in a subfolder."""
        return TableStore(self.spark, f"{self.root}/{name}")

    def snapshot(self) -> Snapshot:
        """Return the latest published snapshot. Tables read from one snapshot are mutually consistent."""
        manifest_files = self._published()
        return (
            self._load(manifest_files[-1])
            if manifest_files
            else Snapshot(self.spark, self.root)
        )

    def read(
        self, name: str, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a table or selected partitions from the latest snapshot."""
        return self.snapshot().read(name, partitions)

    @contextmanager
    def update(self) -> Iterator[PendingSnapshot]:
        """Yield a pending snapshot and commit it atomically on exit. Nothing is committed if the block raises."""
        latest = self.snapshot()
        draft = PendingSnapshot(
            self.spark,
            self.root,
            latest.number + 1,
            latest.tables,
            latest.notes,
            own_folders=self._own_folders,
        )
        yield draft
        manifest_json = json.dumps(
            {"number": draft.number, "tables": draft.tables, "notes": draft.notes}
        )
        files.create_text_file_atomically(
            self.spark, f"{self.root}/snapshots/{draft.number:012}.json", manifest_json
        )

    def publish(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite one table in a new snapshot and read it back."""
        with self.update() as draft:
            return draft.replace(name, rows, partition_by)

    def superseded_folders(self, retain_last: int = 2) -> list[str]:
        """List the data folders referenced only by snapshots before the last ``retain_last``, for a retention job."""
        if retain_last < 1:
            raise ValueError("the latest snapshot must be kept")
        manifest_files = self._published()
        return sorted(
            self._folders_of(manifest_files[:-retain_last])
            - self._folders_of(manifest_files[-retain_last:])
        )

    def purge(self) -> list[str]:
        """Delete data written by this instance that the latest snapshot does not reference.

        Queries still reading that data will fail. Returns the remaining unreferenced folders, which were
        written by earlier or failed runs and are left for the operator to delete.
        """
        unused_folders = self._unused_folders()
        self._own_folders.remove(lambda folder: folder in unused_folders)
        return sorted(
            folder for folder in unused_folders if files.exists(self.spark, folder)
        )

    def _unused_folders(self) -> set[str]:
        latest, existing_folders = self.snapshot(), set()
        for base_path in set(map(latest.home, latest.tables)):
            for folder in files.list_folder_entries(self.spark, base_path):
                children = files.list_folder_entries(
                    self.spark, f"{base_path}/{folder}"
                )
                existing_folders |= {
                    (
                        f"{base_path}/{folder}/{child}"
                        if "=" in child
                        else f"{base_path}/{folder}"
                    )
                    for child in children
                }
        return existing_folders - self._folders_of(self._published()[-1:])

    def _folders_of(self, manifest_files: list[str]) -> set[str]:
        return {
            f"{snapshot.home(name)}/{folder}"
            for snapshot in map(self._load, manifest_files)
            for name in snapshot.tables
            for folder in snapshot.folders(name)
        }

    def _published(self) -> list[str]:
        return files.list_folder_entries(self.spark, f"{self.root}/snapshots")

    def _load(self, file_name: str) -> Snapshot:
        manifest = json.loads(
            files.read_text(self.spark, f"{self.root}/snapshots/{file_name}")
        )
        return Snapshot(self.spark, self.root, **manifest)
