"""Telling renamed columns from dropped and added ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TABLE = ["__namespace", "__table"]
_SHAPE = ["data_type", "max_length", "precision", "scale"]


def rename_plan(inventory: DataFrame) -> DataFrame:
    """Columns to rename, drop or add so that the target's tables get the source's columns.

    ``inventory`` lists the columns of both catalogs.  Tables and columns match by name, whatever its case; tables that
    only one catalog has are left to other plans.  An unmatched target column was renamed if an unmatched source column
    of the same type and size stands in its place: as many columns after the same matched column.  A rename keeps
    the column's data, which a drop and an add would lose.  Returns (namespace, table_name, old_name, new_name, change).
    """
    named = inventory.select(
        "*", F.lower("namespace").alias(_TABLE[0]), F.lower("table_name").alias(_TABLE[1]), F.lower("column_name").alias("__column"))
    source, target = (named.where(F.col("catalog") == side) for side in ("source", "target"))
    tables = source.groupBy(*_TABLE).agg(F.min("namespace").alias("namespace"), F.min("table_name").alias("table_name"))
    before = Window.partitionBy(*_TABLE).orderBy("ordinal").rowsBetween(Window.unboundedPreceding, -1)
    order = Window.partitionBy(*_TABLE).orderBy("ordinal")

    def unmatched(side: DataFrame, other: DataFrame, name: str) -> DataFrame:
        names = other.select(*_TABLE, "__column", F.lit(True).alias("__matched")).distinct()
        placed = side.join(names, [*_TABLE, "__column"], "left").withColumn("__at", F.row_number().over(order)).withColumn(
            "__after", F.last(F.when(F.col("__matched"), F.struct("__column", "__at")), ignorenulls=True).over(before))
        return placed.where(F.col("__matched").isNull()).join(other.select(*_TABLE).distinct(), _TABLE, "left_semi").select(
            *_TABLE, F.col("column_name").alias(name), *_SHAPE, F.col("__after.__column").alias("place"),
            (F.col("__at") - F.coalesce("__after.__at", F.lit(0))).alias("distance"))

    old, new = unmatched(target, source, "old_name").alias("o"), unmatched(source, target, "new_name").alias("n")
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in [*_TABLE, "place", "distance", *_SHAPE]]
    pairs = old.join(new, same, "full").select(*[F.coalesce(f"o.{c}", f"n.{c}").alias(c) for c in _TABLE], "old_name", "new_name")
    change = F.when(F.col("old_name").isNull(), "add").when(F.col("new_name").isNull(), "drop").otherwise("rename")
    return pairs.join(tables, _TABLE).select("namespace", "table_name", "old_name", "new_name", change.alias("change"))
