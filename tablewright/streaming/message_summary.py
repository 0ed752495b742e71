"""Run summaries maintained from a stream of script messages.

Messages arrive as Parquet files in any order, possibly more than once.  Each micro-batch adds its messages to a
stored table in buckets of runs, and then summarises the runs that it brought messages of, each ``(run_id, seq)``
once.  Both tables are published by version, so a stopped query that is started again with the
same checkpoint neither loses nor re-counts a message, and no streaming state is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.plans.messages import SUMMARY_COLUMNS, run_summary
from tablewright.streaming.buckets import BUCKETS, add_rows, read_buckets, touched_buckets

MESSAGE_SCHEMA = "run_id bigint, seq bigint, logged_at timestamp_ntz, severity int, code int, message string"
SUMMARY_SCHEMA = (
    "run_id bigint, messages bigint, warnings bigint, errors bigint, first_error_code int, last_seq bigint, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, outcome string"
)


def _each_message_once(messages: DataFrame) -> DataFrame:
    return messages.dropDuplicates(["run_id", "seq"])


def _newest_summaries(runs: DataFrame) -> DataFrame:
    newest = runs.groupBy("run_id").agg(F.max_by(F.struct(*runs.columns), "version").alias("newest"))
    return newest.select("newest.*")


def start_summary(spark: SparkSession, source: str, checkpoint: str, summary_path: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True,
                  file_glob: str | None = None, buckets: int = BUCKETS) -> StreamingQuery:
    """Start the summary query over the Parquet files in folder ``source``.

    ``file_glob`` limits the stream to matching file names, so a landing folder shared by several tables can feed
    it.  The summary is kept in ``<summary_path>/runs``, the messages in ``<summary_path>/messages``.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arriving = reader.parquet(source).select(*SUMMARY_COLUMNS)

    def update(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        add_rows(f"{summary_path}/messages", epoch_id, ["run_id"], buckets, batch, _each_message_once)
        stored = read_buckets(session, f"{summary_path}/messages", batch.schema, touched_buckets(batch, ["run_id"], buckets))
        runs = batch.select(F.col("run_id").alias("changed")).distinct()
        changed = stored.join(runs, F.col("run_id").eqNullSafe(F.col("changed")), "left_semi")
        summary = run_summary(_each_message_once(changed)).withColumn("version", F.lit(epoch_id).cast("long"))
        add_rows(f"{summary_path}/runs", epoch_id, ["run_id"], buckets, summary, _newest_summaries)

    writer = arriving.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_until_caught_up(spark: SparkSession, source: str, checkpoint: str, summary_path: str,
                        max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Process everything available, stop, and return the summary."""
    query = start_summary(spark, source, checkpoint, summary_path, max_files_per_trigger, file_glob=file_glob)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_summary(spark, summary_path)


def read_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """One row per run, from the last published state."""
    return _newest_summaries(read_buckets(spark, f"{summary_path}/runs", f"{SUMMARY_SCHEMA}, version bigint")).drop("version")
