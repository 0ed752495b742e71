"""Gap-free numbering of a whole relation without a single-partition window.

``ROW_NUMBER() OVER (ORDER BY ..)`` with no partition puts every row in one
task.  Instead the rows are range-partitioned on the order, sorted within each
partition and given a local index.  The partitioned rows are checkpointed to
the shared checkpoint folder, so range boundaries and tie order are fixed
before counting (and a lost executor recomputes nothing upstream).  The
per-partition counts, one row per partition and therefore bounded by the
partition count, are turned into offsets and broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.sources.tables import shared_dir

_PID = "__part"
_MID = "__mid"
_TIE = "__tie"


def number_rows(df: DataFrame, order: Sequence[Column], out: str = "row_number",
                partitions: int | None = None, start: int = 1) -> DataFrame:
    """Add ``out``: consecutive numbers from ``start`` in ``order`` (ties in any order)."""
    shared_dir(df.sparkSession)
    # A row identifier from the scan breaks ties last, so even a value held
    # by a third of all rows (exact copies included) spreads over several
    # ranges; ties are interchangeable, so the choice does not matter.
    tied = df.withColumn(_TIE, F.monotonically_increasing_id())
    full_order = list(order) + [F.col(_TIE).asc()]
    # Without an explicit count the range exchange follows
    # spark.sql.shuffle.partitions and adaptive execution may merge
    # neighbouring ranges, which keeps them in order.
    ranged = tied.repartitionByRange(partitions, *full_order) if partitions else tied.repartitionByRange(*full_order)
    local = (
        ranged
        .sortWithinPartitions(*full_order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = local.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"), F.min(_MID).alias("__first"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    numbered = local.join(F.broadcast(offsets), on=_PID)
    value = F.col("__offset") + (F.col(_MID) - F.col("__first")) + F.lit(start)
    return numbered.select(value.cast("long").alias(out), *df.columns)


def dense_rank_classes(df: DataFrame, key: Column, order_desc: bool, out: str = "rank") -> DataFrame:
    """Dense rank of the distinct values of ``key`` (one row per class).

    Classes are first reduced to one row each, then numbered gap-free, which
    is exactly the dense rank of the original rows.
    """
    classes = df.select(key.alias("__class")).distinct()
    order = [F.col("__class").desc_nulls_last()] if order_desc else [F.col("__class").asc_nulls_first()]
    return number_rows(classes, order, out=out)
