"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any storage that Spark can access."""

from __future__ import annotations

from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` as an OS path, or None if it is not on the local filesystem."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = fs.listStatus(hadoop_path)
    return sorted(entries[index].getPath().getName() for index in range(len(entries)))


def list_partition_folders(
    spark: SparkSession, table_path: str, column: str
) -> dict[str | None, str]:
    """Map each value of the partition ``column``, as a string, to its folder under ``table_path``."""
    prefix = f"{column}="
    names = (name for name in list_names(spark, table_path) if name.startswith(prefix))
    folders = {
        unquote(name.removeprefix(prefix)): f"{table_path}/{name}" for name in names
    }
    return {
        None if value == _NULL_PARTITION else value: folder
        for value, folder in folders.items()
    }


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match the glob ``pattern``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under ``folder``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def create(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a temporary ``folder`` created by this application."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, folder: str) -> None:
    """Mark a temporary ``folder`` that this application has just created for deletion on exit."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist, creating parent folders as needed."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")
