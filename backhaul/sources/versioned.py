"""Versioned output tables that can be replaced while they are being read.

``mode("overwrite")`` empties a folder before it writes, so a failed job loses the existing data.
Here every write goes to a new numbered folder, such as ``000002-full.9f3c51d07ab2e864``, which is
committed only once Spark writes its ``_SUCCESS`` marker. An interrupted job therefore leaves the
previous version active. The random suffix isolates concurrent writers on any file system; if they
pick the same version number, the folder that sorts last wins. Nothing is ever deleted:
``superseded()`` lists the folders that a retention policy may expire.
"""

import re
import secrets
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backhaul.errors import NoDataError
from backhaul.frames import union_all
from backhaul.functions.text import column
from backhaul.session import run_concurrently
from backhaul.sources import storage
from backhaul.sources.formats import read_files, write_files

_FOLDER_GLOB = "[0-9]*-*"
_VERSION_FOLDER_PATTERN = re.compile(
    r"(?P<path>.*/(?P<number>\d+)-(?P<label>[^/]+?)(?:\.[0-9a-f]{16})?)"
)
_SUCCESS_MARKER = "/_SUCCESS"
_MERGED_FROM_PREFIX = "merged-from-"


class Version(NamedTuple):
    number: int
    label: str
    path: str


class VersionedTable:
    """A table that reads from its latest committed version."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *names: str,
        file_format: str = "parquet",
        compress_text: bool = False,
    ):
        self.spark = spark
        self.path = storage.join_path(folder, *names)
        self.file_format = file_format
        self.compress_text = compress_text
        self._schemas: dict[str, StructType] = {}

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        markers = storage.glob_paths(
            self.spark, self.path, _FOLDER_GLOB + _SUCCESS_MARKER
        )
        return _parse_versions(
            [marker.removesuffix(_SUCCESS_MARKER) for marker in markers]
        )

    def exists(self) -> bool:
        return bool(self.versions())

    def has(self, label: str) -> bool:
        """Return whether a committed version has this label."""
        return bool(
            storage.glob_paths(
                self.spark, self.path, f"[0-9]*-{label}{{,.*}}{_SUCCESS_MARKER}"
            )
        )

    def current(self) -> Version:
        """Return the latest committed version, or raise ``NoDataError`` if there is none."""
        return self._required_versions()[-1]

    def write(
        self, df: DataFrame, label: str = "full", partition_by: Sequence[str] = ()
    ) -> Version:
        """Write a new version. Folders left by failed writes are skipped, never reused."""
        existing_versions = _parse_versions(
            storage.glob_paths(self.spark, self.path, _FOLDER_GLOB)
        )
        number = existing_versions[-1].number + 1 if existing_versions else 1
        name = f"{number:06d}-{label}.{secrets.token_hex(8)}"
        path = storage.qualify_path(self.spark, storage.join_path(self.path, name))
        write_files(df, path, self.file_format, partition_by, self.compress_text)
        self._schemas[path] = df.schema
        return Version(number, label, path)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with ``df`` and return the data read back from storage."""
        stored_df = self.read_version(self.write(df, partition_by=partition_by))
        return stored_df.select(*map(column, df.columns))

    def read(self) -> DataFrame:
        return self.read_version(self.current())

    def read_version(self, version: Version) -> DataFrame:
        """Read all part files of a version."""
        path = storage.escape_glob(version.path)
        schema = self._schemas.get(version.path)
        return read_files(self.spark, path, self.file_format, schema, multiline=True)

    def superseded(self) -> list[str]:
        """List the folders that are no longer part of the table."""
        return [version.path for version in self.versions()[:-1]]

    def _required_versions(self) -> list[Version]:
        versions = self.versions()
        if not versions:
            raise NoDataError(f"No processed data found at {self.path}")
        return versions


class PartitionedTable(VersionedTable):
    """A versioned table partitioned by a string column.

    A write atomically replaces the partitions present in its data and leaves the files of
    other partitions untouched.
    """

    def __init__(self, spark: SparkSession, folder: str, *names: str, by: str):
        super().__init__(spark, folder, *names)
        self.by = by

    def replace_partitions(self, df: DataFrame) -> list[str]:
        """Replace the partitions present in ``df`` and return their partition values."""
        return sorted(self._folders_of(self.write(df, "partitions", [self.by])))

    def folders(self) -> dict[str, str]:
        """Map each partition value to its active folder."""
        return {
            value: folder
            for version in self.versions()
            for value, folder in self._folders_of(version).items()
        }

    def read(self) -> DataFrame:
        active_folders = self.folders().values()
        dfs = []
        for version in self._required_versions():
            paths = [
                folder
                for folder in active_folders
                if folder.startswith(version.path + "/")
            ]
            if paths:
                reader = self.spark.read.option("basePath", version.path)
                df = reader.parquet(*map(storage.escape_glob, paths))
                dfs.append(df.withColumn(self.by, F.col(self.by).cast("string")))
        if not dfs:
            raise NoDataError(f"No processed data found at {self.path}")
        return union_all(dfs)

    def superseded(self) -> list[str]:
        all_folders = {
            f for version in self.versions() for f in self._folders_of(version).values()
        }
        return sorted(all_folders - set(self.folders().values()))

    def _folders_of(self, version: Version) -> dict[str, str]:
        folders = storage.glob_paths(self.spark, version.path, f"{self.by}=*")
        return {folder.rpartition("=")[2]: folder for folder in folders}


class IncrementalTable(VersionedTable):
    """A merge-on-read table that is updated by writing only the changes.

    Each version holds one change set, and ``merge`` combines a list of them, oldest first. The
    default is a union, which gives an append-only table. The cost of an update therefore scales
    with its changes rather than the table size. Once there are more than ``max_parts`` active
    versions, the small recent ones are compacted into one. Compaction requires a single writer; if
    concurrent runs append to the table, set ``max_parts`` to None and compact between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *names: str,
        merge: Callable[[Sequence[DataFrame]], DataFrame] = union_all,
        max_parts: int | None = 8,
    ):
        super().__init__(spark, folder, *names)
        self.merge = merge
        self.max_parts = max_parts

    def apply(self, changes_df: DataFrame, once_as: str | None = None) -> None:
        """Write a change set. ``once_as`` is an idempotency key: repeating it is a no-op."""
        if once_as and self.has(once_as):
            return
        self.write(changes_df, once_as or "changes")
        parts = self.parts()
        if self.max_parts and len(parts) > self.max_parts:
            sizes = [storage.get_total_size(self.spark, part.path) for part in parts]
            start_indices = (
                i for i in range(len(parts) - 2) if sizes[i] <= sum(sizes[i + 1 :])
            )
            self._rewrite(parts[next(start_indices, -2) :])

    def parts(self) -> list[Version]:
        """List the active versions that make up the table, oldest first."""
        parts: list[Version] = []
        for version in self.versions():
            if version.label.startswith(_MERGED_FROM_PREFIX):
                parts = [
                    part
                    for part in parts
                    if part.number < _oldest_merged_version(version)
                ]
            parts.append(version)
        return parts

    def read(self) -> DataFrame:
        return self._merged(self.parts() or self._required_versions())

    def compact(self) -> Version:
        """Compact the table into a single folder that any Parquet reader can read directly."""
        parts = self.parts() or self._required_versions()
        return parts[0] if len(parts) == 1 else self._rewrite(parts)

    def superseded(self) -> list[str]:
        parts = self.parts()
        return [version.path for version in self.versions() if version not in parts]

    def _merged(self, parts: Sequence[Version]) -> DataFrame:
        dfs = [self.read_version(part) for part in parts]
        return dfs[0] if len(dfs) == 1 else self.merge(dfs)

    def _rewrite(self, parts: Sequence[Version]) -> Version:
        return self.write(
            self._merged(parts),
            f"{_MERGED_FROM_PREFIX}{_oldest_merged_version(parts[0])}",
        )


def replace_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Replace several tables in a folder concurrently and return them read back from storage."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(VersionedTable(spark, folder, name).replace, df)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def _parse_versions(folders: Sequence[str]) -> list[Version]:
    matches = filter(None, map(_VERSION_FOLDER_PATTERN.fullmatch, folders))
    return sorted(Version(int(m["number"]), m["label"], m["path"]) for m in matches)


def _oldest_merged_version(version: Version) -> int:
    """Return the number of the oldest version whose changes are included in ``version``."""
    if version.label.startswith(_MERGED_FROM_PREFIX):
        return int(version.label.removeprefix(_MERGED_FROM_PREFIX))
    return version.number
