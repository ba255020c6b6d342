"""Hadoop FileSystem helpers that work on any storage Spark supports."""

from __future__ import annotations

import re
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

HIDDEN_PREFIXES = (".", "_")
SUCCESS_MARKER = "_SUCCESS"


def literal(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list file URIs, including empty files and excluding hidden ones."""
    files_df = spark.read.load(literal(path), "binaryFile", recursiveFileLookup=True)
    # Spark lists large trees in parallel. Join the URIs in the JVM to fetch them in one Py4J call.
    joined_uris = spark._jvm.org.apache.hadoop.util.StringUtils.join(
        " \n", files_df._jdf.inputFiles()
    )
    return [
        uri
        for uri in joined_uris.split()
        if not uri.rpartition("/")[2].startswith(HIDDEN_PREFIXES)
    ]


def find_empty_files(spark: SparkSession, uris: Iterable[str]) -> dict[str, int]:
    """Map the URI of each zero-byte file to its modification time in epoch milliseconds."""
    empty_files = {}
    for uri in uris:
        fs, hadoop_path = _resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
        status = fs.getFileStatus(hadoop_path)
        if not status.getLen():
            empty_files[uri] = status.getModificationTime()
    return empty_files


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories if the file does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.create(hadoop_path, True).close()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the ``_SUCCESS`` marker. Spark also writes it unless the cluster disables that."""
    touch(spark, f"{folder}/{SUCCESS_MARKER}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


class ManagedFolders:
    """Tracks directories created by this run so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: set[str] = set()

    def claim(self, folder: str) -> None:
        """Register a directory before writing to it. Pre-existing directories are not tracked."""
        if not exists(self._spark, folder):
            self._folders.add(folder)

    def release(self, folder: str) -> None:
        """Delete the directory if it is tracked; otherwise do nothing."""
        if folder in self._folders:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, folder)
            fs.delete(hadoop_path, True)
            self._folders.remove(folder)

    def release_all(self) -> None:
        for folder in list(self._folders):
            self.release(folder)


def _resolve_hadoop_path(
    spark: SparkSession, path: str | JavaObject
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
