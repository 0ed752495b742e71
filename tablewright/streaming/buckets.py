"""A table of hash buckets that a stream keeps current, one version folder per micro-batch.

A micro-batch adds its rows to the buckets that they fall into, as changes beside the stored content.  Only a bucket
whose changes have outgrown its content is merged and written anew, so over time each row is rewritten a few times,
however large the table is.  A version is written to a hidden folder and published with one rename to
``<table>/v<batch number>``: a stop at any time leaves the last published state readable, and a repeated micro-batch
finds its version and changes nothing.  Readers take each bucket's newest whole content and all changes since.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.files import exists, folder_bytes, publish_folder, sub_folders

BUCKETS = 16
MAX_CHANGES = 64  # change folders of a bucket that readers have to open at most
_BUCKET = "__bucket"


def bucket_of(columns: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


def _current(spark: SparkSession, table: str) -> dict[int, tuple[str | None, list[str]]]:
    """Per bucket the folder of its newest whole content, if any, and the folders of changes since."""
    whole = {_number(path): path for path in sorted(sub_folders(spark, f"{table}/v*/{_BUCKET}=*"))}
    found: dict[int, tuple[str | None, list[str]]] = {bucket: (path, []) for bucket, path in whole.items()}
    for path in sorted(sub_folders(spark, f"{table}/v*/changes/{_BUCKET}=*")):
        content, changes = found.setdefault(_number(path), (None, []))
        if content is None or path > content:  # version numbers have a fixed width
            changes.append(path)
    return found


def _number(folder: str) -> int:
    return int(folder.rsplit("=", 1)[1])


def read_buckets(spark: SparkSession, table: str, schema, only: Sequence[int] | None = None) -> DataFrame:
    """The rows of every bucket, or of those in ``only``: whole content and later changes, not merged."""
    paths = [
        path for bucket, (content, changes) in _current(spark, table).items() if only is None or bucket in only
        for path in [content, *changes] if path
    ]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def superseded_folders(spark: SparkSession, table: str) -> list[str]:
    """Bucket folders that new readers no longer open; storage clean-up may delete them once old readers are done."""
    needed = {path for content, changes in _current(spark, table).values() for path in [content, *changes]}
    stored = sub_folders(spark, f"{table}/v*/{_BUCKET}=*") + sub_folders(spark, f"{table}/v*/changes/{_BUCKET}=*")
    return sorted(set(stored) - needed)


def touched_buckets(batch: DataFrame, columns: Sequence[str], buckets: int) -> list[int]:
    """Numbers of the buckets that the rows fall into, at most ``buckets``."""
    return [r[0] for r in batch.select(bucket_of(columns, buckets)).distinct().collect()]


def publish_buckets(table: str, version: int, columns: Sequence[str], buckets: int,
                    content: Callable[[], DataFrame] | None, spark: SparkSession, changes: DataFrame | None = None) -> None:
    """Write whole new buckets, and changes to others, as one version, unless that version is already there."""
    target = f"{table}/v{version:012d}"
    if exists(spark, target):
        return
    staged = f"{table}/_staged-{uuid.uuid4().hex}"
    for rows, folder in ((content and content(), staged), (changes, f"{staged}/changes")):
        if rows is not None:
            # Rebalancing writes few files per bucket and splits a bucket that holds many rows.
            rows.withColumn(_BUCKET, bucket_of(columns, buckets)).hint("rebalance", _BUCKET).write.partitionBy(
                _BUCKET).parquet(folder)
    publish_folder(spark, staged, target)


def add_rows(table: str, version: int, columns: Sequence[str], buckets: int, rows: DataFrame,
             merge: Callable[[DataFrame], DataFrame]) -> None:
    """Add ``rows`` to their buckets as one version.

    ``merge`` drops what later rows have replaced; applying it again, or to parts first, must not change its result.
    It runs here only for buckets that are new, whose changes take as much space as their content, or that have
    ``MAX_CHANGES`` changes; readers apply it to what ``read_buckets`` returns.  No rows leave no version.
    """
    spark = rows.sparkSession
    current = _current(spark, table)

    def outgrown(bucket: int) -> bool:
        content, changes = current.get(bucket, (None, []))
        return content is None or len(changes) >= MAX_CHANGES or (
            sum(folder_bytes(spark, path) for path in changes) >= folder_bytes(spark, content))

    touched = touched_buckets(rows, columns, buckets)
    due = [bucket for bucket in touched if outgrown(bucket)]
    if not touched:
        return
    among = bucket_of(columns, buckets).isin(due)
    publish_buckets(
        table, version, columns, buckets,
        (lambda: merge(read_buckets(spark, table, rows.schema, due).unionByName(rows.where(among)))) if due else None,
        spark, rows.where(~among) if len(due) < len(touched) else None)
