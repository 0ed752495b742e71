"""File-system helpers that go through Hadoop, so they work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (a stage)."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def sub_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern."""
    fs, hpath = _fs_and_path(spark, pattern)
    return [s.getPath().toString() for s in fs.globStatus(hpath) or []]


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    return fs.getContentSummary(hpath).getLength()


def publish_folder(spark: SparkSession, staged: str, target: str) -> None:
    """Make a finished hidden folder visible under its final name, in one step."""
    fs, hpath = _fs_and_path(spark, staged)
    if not fs.rename(hpath, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"{staged} could not be published as {target}")
