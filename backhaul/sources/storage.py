"""File system operations that DataFrame readers and writers do not provide."""

import re
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Join path segments with slashes. Unlike ``pathlib``, this preserves the URI scheme."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, which resolves to the same location on every executor."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_single_file(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path, expanded as a glob the way Spark does, matches exactly one file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or []
    return len(matches) == 1 and matches[0].isFile()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not exist."""
    file_system, target = _resolve_hadoop_path(spark, new_path)
    if file_system.exists(target):
        raise FileExistsError(new_path)
    if not file_system.rename(_resolve_hadoop_path(spark, path)[1], target):
        raise OSError(f"Could not rename {path} to {new_path}")


def copy(spark: SparkSession, path: str, new_path: str) -> None:
    """Copy a file or folder byte for byte. The destination must not exist."""
    delete_source, overwrite = False, False
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_resolve_hadoop_path(spark, path),
        *_resolve_hadoop_path(spark, new_path),
        delete_source,
        overwrite,
        spark._jsc.hadoopConfiguration(),
    )


def read_first_bytes(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Read the first ``n_bytes`` of a file, decompressing it if its extension matches a codec."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    codecs = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    )
    codec = codecs.getCodec(hadoop_path)
    stream = file_system.open(hadoop_path)
    with closing(codec.createInputStream(stream) if codec else stream) as input_stream:
        return bytes(input_stream.readNBytes(n_bytes))


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """List the immediate subfolders of ``folder``, excluding those Spark treats as hidden."""
    entries = _iter_visible_entries(*_resolve_hadoop_path(spark, folder))
    return sorted(
        entry.getPath().toString() for entry in entries if entry.isDirectory()
    )


def first_data_file(spark: SparkSession, folder: str) -> str | None:
    """Search ``folder`` recursively and return any non-empty file Spark would read, or None."""
    for entry in _iter_visible_entries(*_resolve_hadoop_path(spark, folder)):
        path = entry.getPath().toString()
        if entry.isFile() and entry.getLen():
            return path
        if entry.isDirectory() and (data_file := first_data_file(spark, path)):
            return data_file
    return None


def walk(spark: SparkSession, path: str) -> Iterator[tuple[str, int | None, int]]:
    """Yield (relative path, size, mtime in seconds) for ``path`` and everything under it.

    Folders have a size of None and are yielded before their contents.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    pending = [("", file_system.getFileStatus(hadoop_path))]
    while pending:
        relative_path, entry = pending.pop()
        size = None if entry.isDirectory() else entry.getLen()
        yield relative_path, size, entry.getModificationTime() // 1000
        if size is None:
            for child in file_system.listStatus(entry.getPath()):
                pending.append((f"{relative_path}/{child.getPath().getName()}", child))


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under a path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List paths under ``folder`` that match a glob. Intended for table folders, not data files."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, join_path(escape_glob(folder), pattern)
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def _iter_visible_entries(file_system, hadoop_path) -> Iterator:
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        if not entry.getPath().getName().startswith(("_", ".")):
            yield entry


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
