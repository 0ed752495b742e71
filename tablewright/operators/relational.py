"""Relational building blocks: top-n per group, positional union, lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def top_n_per_group(df: DataFrame, group_cols: Sequence[Column | str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order`` with their 1-based rank.

    ``row_number() <= n`` is planned as a group limit that runs before the
    shuffle, so a hot group moves at most ``n`` rows per map partition.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def union_by_position(frames: Sequence[DataFrame]) -> DataFrame:
    """``UNION ALL``: positional, keeps repeats and all-NULL rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


def inline_rows(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType | str) -> DataFrame:
    """A small relation from literal rows (``VALUES (..), (..)``)."""
    return spark.createDataFrame(list(rows), schema)


def lookup_join(df: DataFrame, lookup: DataFrame, left_key: Column, right_key: Column,
                how: str = "inner") -> DataFrame:
    """Join to a literal lookup; the lookup is broadcast, its size fixed by its rows."""
    return df.join(F.broadcast(lookup), left_key == right_key, how)


def always_false(df: DataFrame) -> DataFrame:
    """``WHERE 1 = 0``: no rows, schema kept; planned without a file scan."""
    return df.where(F.lit(1) == F.lit(0))
