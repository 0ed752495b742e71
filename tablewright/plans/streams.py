"""Streaming jobs over the workspace tables.

Each job reads its table as a file stream, processes everything available,
then starts again from the same checkpoint (a restart) and returns the
resulting table, which must be the same as after the first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.messages import RUN_SUMMARY_SQL
from tablewright.plans.wide import KEYED_LOAD_SQL, WIDE_SCHEMA
from tablewright.sources.files import is_folder
from tablewright.sources.tables import new_run_dir, table_path
from tablewright.streaming.keyed_upsert import run_keyed_upsert
from tablewright.streaming.message_summary import run_until_caught_up


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder to stream a table from, and the file name to keep there.

    A table stored as a folder of part files is streamed from that folder.  Spark cannot stream a single
    file by its own path, so such a table is streamed from the folder of tables, limited to its name.
    """
    path = table_path(tables_dir, name)
    return (path, None) if is_folder(spark, path) else (tables_dir, f"{name}.parquet")


def message_stream_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain per-run message summaries from the message log read as a stream."""
    out = new_run_dir(spark, "message_stream_run_summary")
    source, glob = stream_source(spark, tables_dir, "message_log")
    run_until_caught_up(spark, source, f"{out}/checkpoint", f"{out}/summary", file_glob=glob)
    return run_until_caught_up(spark, source, f"{out}/checkpoint", f"{out}/summary", file_glob=glob)


def wide_stream_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a keyed wide table current from the wide rows read as a stream."""
    out = new_run_dir(spark, "wide_stream_append")
    source, glob = stream_source(spark, tables_dir, "wide_rows")
    args = (spark, source, WIDE_SCHEMA, "row_id", "loaded_at", f"{out}/tables", f"{out}/checkpoint")
    run_keyed_upsert(*args, file_glob=glob)
    return run_keyed_upsert(*args, file_glob=glob)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# The stream must end equal to the batch results over the same rows.
MESSAGE_STREAM_SUMMARY_SQL = RUN_SUMMARY_SQL
WIDE_STREAM_TABLE_SQL = KEYED_LOAD_SQL
