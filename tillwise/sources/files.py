"""Small-file utilities built on the Hadoop FileSystem API, so they work wherever Spark can write."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, which resolves identically for every client."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file rather than a folder."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.isFile(path)


def list_folder_entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def parquet_layout(spark: SparkSession, uri: str) -> str:
    """Return a Parquet file's footer schema as a string that can be compared across files."""
    jvm = spark._jvm
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(getattr(jvm, "java.net.URI")(uri))
    metadata_filter = getattr(
        jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    ).SKIP_ROW_GROUPS
    reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(spark._jsc.hadoopConfiguration(), path, metadata_filter)
    return footer.getFileMetaData().getSchema().toString()


class OwnedFolderRegistry:
    """Tracks the uniquely named folders created by this run, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession):
        self._spark, self._made = spark, set()

    def record(self, folders: Iterable[str]) -> None:
        """Register newly written folders."""
        self._made.update(folders)

    def remove(self, should_delete: Callable[[str], bool]) -> None:
        """Recursively delete and unregister the folders that match ``should_delete``."""
        for folder in [folder for folder in self._made if should_delete(folder)]:
            fs, path = _get_filesystem_and_path(self._spark, folder)
            fs.delete(path, True)
            self._made.remove(folder)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; fail if the target already exists."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"cannot create {target}")


def create_text_file_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a file that appears complete or not at all; fail if it already exists."""
    temp_location = f"{location.rpartition('/')[0]}/.{uuid4().hex}"
    fs, path = _get_filesystem_and_path(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_location, location)
