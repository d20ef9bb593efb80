"""Path utilities for any file system Spark is configured to use. None of them delete data."""

from __future__ import annotations

import sys
from collections.abc import Iterable
from contextlib import closing
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_hadoop_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def list_existing_paths(
    spark: SparkSession, base_dir: str, names: Iterable[str]
) -> list[str]:
    """Return the path of each name that exists under ``base_dir``."""
    file_system, parent = _get_hadoop_filesystem(spark, base_dir)
    return [
        f"{base_dir}/{name}"
        for name in names
        if file_system.exists(parent.suffix(f"/{name}"))
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory if it does not exist."""
    file_system, hadoop_path = _get_hadoop_filesystem(spark, path)
    file_system.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
    file_system, hadoop_path = _get_hadoop_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        _glob_status(spark, pattern)
    )
    # Join the paths in the JVM to fetch them in a single Py4J call.
    return (
        sorted(_to_scala_seq(spark, paths).mkString("\t\t").split("\t\t"))
        if paths
        else []
    )


def compute_paths_checksum(spark: SparkSession, pattern: str) -> tuple[int, int]:
    """Return the count and a hash of the paths that match a glob pattern."""
    matches = _glob_status(spark, pattern)
    return (
        (len(matches), _to_scala_seq(spark, matches).hashCode()) if matches else (0, 0)
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file without running a Spark job. Fails if the file already exists."""
    file_system, hadoop_path = _get_hadoop_filesystem(spark, path)
    with closing(file_system.create(hadoop_path, False)) as sink:
        sink.write(text.encode())


def get_arrow_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a URI from ``qualify_path`` to a PyArrow file system and path, for Python code on executors."""
    return arrow_fs.FileSystem.from_uri(
        quote(uri.replace("s3a:", "s3:", 1), safe="/:@")
    )


def _to_scala_seq(spark: SparkSession, array):
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        array
    )


def _glob_status(spark: SparkSession, pattern: str):
    file_system, hadoop_path = _get_hadoop_filesystem(spark, pattern)
    return file_system.globStatus(hadoop_path)


def _get_hadoop_filesystem(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
