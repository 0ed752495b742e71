"""A keyed table kept current from a stream of arriving rows.

A micro-batch adds its rows to the stored ones; readers pick the latest version of every key by the same selection
as a batch load.  Older versions go when a bucket is merged.  No streaming state is kept, and what a micro-batch
writes follows its own rows, not the table.
Rows with a NULL key go to their own quarantine through an append-only file sink, which is exactly-once through
its own commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.current import latest_versions
from tablewright.streaming.buckets import BUCKETS, add_rows, read_buckets


def start_keyed_upsert(spark: SparkSession, source: str, schema: str, key: str, time_col: str,
                       out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
                       file_glob: str | None = None, buckets: int = BUCKETS) -> list[StreamingQuery]:
    """Start the keyed-table query and the NULL-key quarantine query (available-now triggers).

    ``source`` is a folder of Parquet files; ``file_glob`` limits it to matching file names.  ``buckets`` must
    stay the same for the life of the table.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source)

    def update(batch: DataFrame, epoch_id: int) -> None:
        # All distinct rows of a key's latest version stay, so that conflicts remain visible.
        add_rows(f"{out_dir}/table", epoch_id, [key], buckets, batch,
                 lambda found: latest_versions(found, key, time_col).counted.select(*batch.columns))

    table_query = (
        rows.where(F.col(key).isNotNull()).writeStream.option("checkpointLocation", f"{checkpoint}/table")
        .foreachBatch(update).trigger(availableNow=True).start()
    )
    null_query = (
        rows.where(F.col(key).isNull()).withColumn("reason", F.lit("null key"))
        .writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/null_keys").option("path", f"{out_dir}/quarantine_null_keys")
        .trigger(availableNow=True).start()
    )
    return [table_query, null_query]


def run_keyed_upsert(spark: SparkSession, source: str, schema: str, key: str, time_col: str, out_dir: str,
                     checkpoint: str, max_files_per_trigger: int | None = None,
                     file_glob: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Process everything available, stop, and return the kept keyed table."""
    queries = start_keyed_upsert(spark, source, schema, key, time_col, out_dir, checkpoint, max_files_per_trigger,
                                 file_glob, buckets)
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return read_table(spark, f"{out_dir}/table", schema, key, time_col)


def read_table(spark: SparkSession, table: str, schema: str, key: str, time_col: str, conflicts: bool = False) -> DataFrame:
    """The kept rows, one per key, or the rows of keys whose latest version is in conflict."""
    split = latest_versions(read_buckets(spark, table, schema), key, time_col)
    return split.conflicts if conflicts else split.kept
