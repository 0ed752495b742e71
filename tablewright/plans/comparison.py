"""What changed in the wide table between two times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.current import latest_versions
from tablewright.sources.tables import load

COMPARED = [f"column{i}" for i in range(1, 11)]


def data_compare(rows: DataFrame, since: dt.datetime, key: str = "row_id", time_col: str = "loaded_at",
                 columns: list[str] | None = None) -> DataFrame:
    """Keys that differ between the table's state at ``since`` and its state now: (key, change, changed_columns).

    A state holds each key's latest row; keys whose latest rows contradict each other are absent from it.  ``change`` is
    ``add``, ``drop`` or ``change``, the last with the names of the differing columns.  Only keys delivered since
    then can differ, so the versions of all others are never compared.
    """
    columns = columns or COMPARED
    late = F.col(time_col) >= F.lit(since.isoformat(" ")).cast("timestamp_ntz")
    touched = rows.join(rows.where(late).select(key).distinct(), key, "left_semi")

    def state(of: DataFrame, name: str) -> DataFrame:
        return latest_versions(of, key, time_col).kept.select(key, F.struct(*columns).alias(name))

    both = state(touched.where(~late), "old").join(state(touched, "new"), key, "full")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    return both.select(
        key,
        F.when(F.col("old").isNull(), "add").when(F.col("new").isNull(), "drop").when(F.size(changed) > 0, "change").alias("change"),
        F.when(F.col("old").isNotNull() & F.col("new").isNotNull(), F.array_join(changed, ",")).alias("changed_columns"),
    ).where(F.col("change").isNotNull())


def wide_data_compare(spark: SparkSession, tables_dir: str, since: dt.datetime = dt.datetime(2025, 3, 1)) -> DataFrame:
    """Rows of the wide table that were added, changed or dropped since the given time."""
    return data_compare(load(spark, tables_dir, "wide_rows"), since)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_STATE = """SELECT * FROM (SELECT *, rank() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) AS r FROM
  (SELECT DISTINCT * FROM wide_rows {when})) WHERE r = 1 QUALIFY count(*) OVER (PARTITION BY row_id) = 1"""

DATA_COMPARE_SQL = f"""
WITH a AS ({_STATE.format(when="WHERE loaded_at < TIMESTAMP '2025-03-01'")}), b AS ({_STATE.format(when="")}),
d AS (SELECT coalesce(a.row_id, b.row_id) AS row_id,
             CASE WHEN a.row_id IS NULL THEN 'add' WHEN b.row_id IS NULL THEN 'drop' ELSE 'change' END AS change,
             CASE WHEN a.row_id IS NOT NULL AND b.row_id IS NOT NULL THEN concat_ws(',', {', '.join(
                 f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in COMPARED)}) END AS changed_columns
      FROM a FULL JOIN b ON a.row_id = b.row_id)
SELECT * FROM d WHERE changed_columns IS NULL OR changed_columns <> ''
"""
