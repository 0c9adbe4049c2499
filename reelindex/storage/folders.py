"""File system helpers built on the Hadoop FileSystem API, so that they work with any cluster storage."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_file_system(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = get_file_system(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if not paths:
        return []
    # Fetch all paths as one "{path,path}" string, since a JVM call per entry is slow for large directories.
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    parent = f"{paths[0].getParent()}/"
    return sorted(listing[1:-1].removeprefix(parent).split(f",{parent}"))


def get_file_fingerprints(
    spark: SparkSession, path: str
) -> frozenset[tuple[str, int, int]]:
    """Return the path, size and modification time of every file at or under ``path``, recursively."""
    fs, hadoop_path = get_file_system(spark, path)
    entries = list(fs.globStatus(hadoop_path) or ())
    fingerprints = set()
    while entries:
        entry = entries.pop()
        if entry.isDirectory():
            entries.extend(fs.listStatus(entry.getPath()))
        else:
            fingerprints.add(
                (
                    entry.getPath().toString(),
                    entry.getLen(),
                    entry.getModificationTime(),
                )
            )
    return frozenset(fingerprints)


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
