"""Deterministic and seeded table generators.

Each generator takes a row count and builds its rows from ``spark.range`` in
parallel; no loop runs on the driver.  Random columns are derived from a seed
and the row key (see ``functions.seeded``), so a retried task or a different
partitioning produces the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.seeded import seeded_guid, seeded_int
from tablewright.functions.tsql import choose, concat_skip_nulls, replicate

# Department names chosen by k mod 5, in this order.
DEPARTMENTS = ("Engineering", "Sales", "Finance", "Operations", "Support")

# Base time of generated timestamped rows; times wrap every 86,400 rows.
TIMESTAMP_BASE = "2024-01-01 00:00:00"
SECONDS_PER_DAY = 86400


def series(spark: SparkSession, n: int, start: int = 1, name: str = "n") -> DataFrame:
    """The integers ``start .. start + n - 1`` (``spark.range``, no cross joins)."""
    return spark.range(start, start + max(n, 0)).withColumnRenamed("id", name)


def employees(spark: SparkSession, n: int) -> DataFrame:
    """Stand-in employees ``k = 1..n`` with fixed names, emails, departments and salaries."""
    k = F.col("k")
    return series(spark, n, name="k").select(
        k.alias("id"),
        concat_skip_nulls(F.lit("Employee "), k).alias("name"),
        concat_skip_nulls(F.lit("employee"), k, F.lit("@example.test")).alias("email"),
        choose(F.pmod(k, F.lit(5)) + 1, *[F.lit(d) for d in DEPARTMENTS]).alias("department"),
        (F.lit(50000) + F.pmod(k, F.lit(75)) * 1000).cast("decimal(12,2)").alias("salary"),
    )


def timestamped(spark: SparkSession, n: int, start: int = 0) -> DataFrame:
    """Named rows ``id = start + k`` whose times wrap every 86,400 rows."""
    k = F.col("k")
    ident = F.lit(start).cast("long") + k
    return series(spark, n, name="k").select(
        ident.alias("id"),
        F.concat(F.lit("Dummy "), ident.cast("string")).alias("name"),
        F.timestamp_add("SECOND", F.pmod(k, F.lit(SECONDS_PER_DAY)), F.lit(TIMESTAMP_BASE).cast("timestamp_ntz"))
        .alias("created_date"),
    )


def sparse_labels(spark: SparkSession, n: int) -> DataFrame:
    """Labelled rows with 17 buckets and a NULL text on every 11th row."""
    k = F.col("k")
    return series(spark, n, name="k").select(
        k.alias("id"),
        F.concat(F.lit("row-"), k.cast("string")).alias("label"),
        F.pmod(k, F.lit(17)).alias("bucket"),
        F.when(F.pmod(k, F.lit(11)) != 0, F.concat(F.lit("value-"), F.pmod(k, F.lit(100)).cast("string")))
        .alias("nullable_text"),
    )


def message_log(spark: SparkSession, n: int, seed: int = 0) -> DataFrame:
    """Numbered, GUID-tagged messages ``j = 0..n-1`` as a table."""
    j = F.col("seq")
    guid = seeded_guid(seed, "message", j)
    return series(spark, n, start=0, name="seq").select(
        j, guid.alias("guid"), F.concat(F.lit("Message "), j.cast("string"), F.lit(": "), guid).alias("message")
    )


def wide_random(spark: SparkSession, n: int, seed: int, as_of: dt.datetime) -> DataFrame:
    """Eleven uniform random columns per ``row_id = 1..n`` from ``seed``."""
    r = F.col("row_id")

    def draw(salt: str, m: int):
        return seeded_int(seed, salt, r, m)

    as_of_ts = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return series(spark, n, name="row_id").select(
        r,
        draw("column1", 10000).cast("int").alias("column1"),
        F.concat(F.lit("Value_"), draw("column2", 1000).cast("string")).alias("column2"),
        (draw("column3", 100000).cast("decimal(12,0)") / 100).cast("decimal(10,2)").alias("column3"),
        F.timestamp_add("DAY", -draw("column4", 3650), as_of_ts).alias("column4"),
        (draw("column5", 2) == 1).alias("column5"),
        seeded_guid(seed, "column6", r).alias("column6"),
        F.concat(F.lit("Description_"), draw("column7", 5000).cast("string")).alias("column7"),
        draw("column8", 50000).cast("int").alias("column8"),
        (draw("column9", 1000000).cast("decimal(20,0)") / 100).cast("decimal(18,4)").alias("column9"),
        F.concat(F.lit("LongText_"), replicate(F.lit("X"), draw("column10", 50).cast("int"))).alias("column10"),
    )
