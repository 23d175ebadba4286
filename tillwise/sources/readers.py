"""Source table locations, and batch and streaming readers with schema validation."""

from __future__ import annotations

import tomllib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.sources import files, schemas

CATALOG_PREFIX = "table:"
FEEDS = ("receipts", "invoices", "details")

# The keys of one entry in a rule file, in the order of the rule table's columns.
RULE_FILE_KEYS = (
    "pattern",
    "name",
    "affiliation_type",
    "merchant_category",
    "sales_channel",
)

# By default a file stream silently skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"

_MAX_CONCURRENT_FOOTER_READS = 32


@dataclass(frozen=True)
class Source:
    """A source table with a declared schema.

    ``location`` is a Parquet file or folder, or ``table:`` followed by a name in the session's catalog.
    ``checked`` caches the paths of files that have passed schema validation.
    """

    location: str
    schema: StructType
    checked: set[str] = field(
        default_factory=set, init=False, compare=False, repr=False
    )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the declared columns of the current data; fail if any file has a missing column or type mismatch."""
        df = self._open(spark)
        self._check_files(df)
        schemas.check_schema(df.schema, self.schema, self.location)
        return df.selectExpr(*self.schema.names)

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as an append-only stream, after the same schema validation as :meth:`read`."""
        self.read(spark)
        reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._table_name:
            df = reader.table(self._table_name)
        else:
            df = reader.schema(self.schema).parquet(self._stream_path(spark))
        return df.selectExpr(*self.schema.names)

    def _check_files(self, df: DataFrame) -> None:
        """Validate each new file's footer. Spark infers the schema from one file and reads missing columns as null."""
        spark = df.sparkSession
        input_files = self._parquet_files(df)
        new_files = sorted(set(input_files) - self.checked)
        if not new_files or (len(input_files) == 1 and not self._table_name):
            return
        with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
            path_by_schema = dict(
                zip(
                    pool.map(partial(files.parquet_layout, spark), new_files),
                    new_files,
                    strict=True,
                )
            )
        for path in map(unquote, path_by_schema.values()):
            data_schema = StructType(
                [column for column in self.schema if f"/{column.name}=" not in path]
            )
            schemas.check_schema(spark.read.parquet(path).schema, data_schema, path)
        self.checked.update(new_files)

    def _parquet_files(self, df: DataFrame) -> list[str]:
        """List the table's Parquet files. Views return none, as their base tables have different schemas."""
        if not self._table_name:
            return df.inputFiles()
        is_view = df.sparkSession.catalog.getTable(self._table_name).tableType in (
            "VIEW",
            "TEMPORARY",
        )
        return (
            []
            if is_view
            else [path for path in df.inputFiles() if path.endswith(".parquet")]
        )

    @property
    def _table_name(self) -> str | None:
        return (
            self.location.removeprefix(CATALOG_PREFIX)
            if self.location.startswith(CATALOG_PREFIX)
            else None
        )

    def _open(self, spark: SparkSession) -> DataFrame:
        if self._table_name:
            if not spark.catalog.tableExists(self._table_name):
                raise FileNotFoundError(f"no table or view named {self._table_name!r}")
            # Refresh the catalog's cached file listing to pick up loads added by other writers.
            spark.catalog.refreshTable(self._table_name)
            return spark.read.table(self._table_name)
        self._require_path(spark)
        try:
            return spark.read.parquet(self.location)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            # The folder has no data files yet, so fall back to the declared schema.
            return spark.read.schema(self.schema).parquet(self.location)

    def _require_path(self, spark: SparkSession) -> None:
        if not self.location.strip() or not files.exists(spark, self.location):
            raise FileNotFoundError(f"no source table at {self.location!r}")

    def _stream_path(self, spark: SparkSession) -> str:
        """Return the path to stream from. File streams require a folder or glob, so a single file becomes a glob."""
        if not files.is_file(spark, self.location):
            return self.location
        folder, separator, name = self.location.rpartition("/")
        return f"{folder}{separator}{{{name}}}"


class RuleFile(Source):
    """A manually maintained TOML file of ``[[rules]]`` entries, listed in priority order."""

    def _open(self, spark: SparkSession) -> DataFrame:
        self._require_path(spark)
        document = tomllib.loads(files.read_text(spark, self.location))
        if "rules" not in document:
            raise schemas.SchemaMismatch(f"{self.location}: the rules array is missing")
        rows = [
            (order, *map(entry.get, RULE_FILE_KEYS))
            for order, entry in enumerate(document["rules"], 1)
        ]
        return spark.createDataFrame(rows, self.schema)


def create_rule_source(location: str) -> Source:
    """Create a rule source backed by a TOML file if ``location`` ends in ``.toml``, or by a table otherwise."""
    source_cls = RuleFile if location.endswith(".toml") else Source
    return source_cls(location, schemas.RULES)


@dataclass(frozen=True)
class Sources:
    """All pipeline inputs. A source is only opened by the jobs that need it."""

    receipts: Source
    invoices: Source
    details: Source
    ledger: Source
    rules: Source
    next_rules: Source
    rule_drafts: Source
    erasure_requests: Source

    @classmethod
    def under(cls, data_dir: str) -> Sources:
        """Create the sources from their default paths under ``data_dir``."""
        return cls(
            receipts=Source(f"{data_dir}/pos_receipts.parquet", schemas.RECEIPTS),
            invoices=Source(f"{data_dir}/einvoices.parquet", schemas.INVOICES),
            details=Source(f"{data_dir}/einvoice_details.parquet", schemas.DETAILS),
            ledger=Source(f"{data_dir}/txn_ledger.parquet", schemas.TRANSACTIONS),
            rules=create_rule_source(f"{data_dir}/merchant_rules.parquet"),
            next_rules=create_rule_source(f"{data_dir}/merchant_rules_next.parquet"),
            rule_drafts=Source(f"{data_dir}/rule_drafts.parquet", schemas.RULE_DRAFTS),
            erasure_requests=Source(
                f"{data_dir}/erasure_requests.parquet", schemas.ERASURE_REQUESTS
            ),
        )

    @contextmanager
    def checked_once(self, spark: SparkSession, store_root: str) -> Iterator[None]:
        """Cache each feed's validated file paths under ``store_root``, so that a run reads only new footers."""
        validated_by_folder = {
            f"{store_root}/checked/{name}": getattr(self, name).checked
            for name in FEEDS
        }
        cached_by_folder = {
            folder: {
                path
                for name in files.list_folder_entries(spark, folder)
                for path in files.read_text(spark, f"{folder}/{name}").splitlines()
            }
            for folder in validated_by_folder
        }
        for folder, validated_files in validated_by_folder.items():
            validated_files.update(cached_by_folder[folder])
        yield
        for folder, validated_files in validated_by_folder.items():
            if new_files := validated_files - cached_by_folder[folder]:
                files.create_text_file_atomically(
                    spark, f"{folder}/{uuid4().hex}", "\n".join(sorted(new_files))
                )
