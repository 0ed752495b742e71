"""Writing job outputs and reading them back.

Outputs are Parquet folders written once to a new location, so a rerun never
overwrites a path that might still be read.  A manifest lists what was
written with row counts, which are taken while the rows are written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", max_records_per_file: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the rows read back."""
    writer = df.write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_observed(df: DataFrame, path: str, **metrics: Column) -> dict:
    """Write ``df`` as Parquet and return aggregates of the rows written, computed on their way to the files."""
    seen = Observation()
    df.observe(seen, *[value.alias(name) for name, value in metrics.items()]).write.parquet(path)
    return seen.get


def write_outputs(spark: SparkSession, out_dir: str, outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Write each output to a folder of its name and return the manifest."""
    return manifest(spark, [
        (name, write_observed(frame, f"{out_dir}/{name}", n=F.count(F.lit(1)))["n"]) for name, frame in outputs.items()])


def manifest(spark: SparkSession, entries: Sequence[tuple[str, int]], name_col: str = "output") -> DataFrame:
    """A small DataFrame of (output name, row count written)."""
    return spark.createDataFrame([(n, int(c)) for n, c in entries], f"{name_col} string, row_count bigint")
