"""Constraint checks: keys, NULLs, declared lengths, type narrowing and coded rules.

Parquet tables enforce neither keys nor ``NOT NULL`` nor declared text
lengths, so loads check them explicitly.  Column checks run as one pass of
conditional counts; key checks aggregate with map-side combine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import code_points
from tablewright.sources.sinks import write_table
from tablewright.sources.tables import new_run_dir


class RuleViolationError(RuntimeError):
    """Raised after the violations are written when an error-level rule is broken."""


@dataclass(frozen=True)
class Rule:
    code: int
    severity: int
    message: str
    broken: Column  # true when a row breaks the rule; NULL counts as not broken


def key_check(df: DataFrame, key: str, batch_col: str | None = None) -> DataFrame:
    """Key values held by more than one row, plus the NULL key if present.

    ``row_count`` counts rows, ``distinct_versions`` distinct rows (NULL equal
    to NULL) and, with ``batch_col``, ``batches`` distinct batches.  Repeated
    keys are found from the key column alone and written, so that Spark knows
    their size; whole rows are then compared for those keys only.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    if batch_col:
        aggs.append(F.count_distinct(batch_col).alias("batches"))
    counts = df.groupBy(key).agg(*aggs).where((F.col("row_count") > 1) | F.col(key).isNull())
    bad = write_table(counts, f"{new_run_dir(df.sparkSession, 'key_check')}/repeated_keys")
    versions = (
        df.join(bad.select(F.col(key).alias("__key")), F.col(key).eqNullSafe(F.col("__key")), "left_semi")
        .dropDuplicates().groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("distinct_versions"))
    )
    cols = [key, "row_count", "distinct_versions"] + (["batches"] if batch_col else [])
    return bad.join(versions, F.col(key).eqNullSafe(F.col("__key"))).select(*cols)


def store_by_key(df: DataFrame, table: str, key: str, buckets: int) -> DataFrame:
    """Store rows as the catalog table ``ns.name``, dealt and sorted by ``key``, for joins that need not move them again."""
    df.write.bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    return df.sparkSession.table(table)


def new_key_check(batch: DataFrame, stored: DataFrame, key: str, buckets: int) -> DataFrame:
    """Keys of a new batch that the declared primary key would refuse: (key, batch_rows, stored_rows).

    A key is refused if it is NULL, repeats within the batch or is stored already.  With ``stored`` from
    ``store_by_key`` in as many ``buckets`` only the batch's keys are shuffled, so a check costs what the batch costs, not
    what the table does.
    """
    keys = batch.select(F.col(key).alias("__key")).repartition(buckets, "__key")
    counts = keys.groupBy("__key").agg(F.count(F.lit(1)).alias("batch_rows"))
    # One row per stored match of a key; no row of the stored side is dealt anew.
    held = stored.select(key).join(counts, F.col(key) == F.col("__key"), "right")
    return held.groupBy("__key", "batch_rows").agg(F.count(key).alias("stored_rows")).where(
        F.col("__key").isNull() | (F.col("batch_rows") > 1) | (F.col("stored_rows") > 0)
    ).select(F.col("__key").alias(key), "batch_rows", "stored_rows")


def column_checks(df: DataFrame, declared_lengths: Mapping[str, int], not_null: Sequence[str] = ()) -> DataFrame:
    """Per column: NULL count, declared length, over-length count, declared NOT NULL."""
    checks = []
    for name in df.columns:
        limit = declared_lengths.get(name)
        over = F.count_if(code_points(name) > limit) if limit is not None else F.lit(0).cast("long")
        checks.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(F.col(name).isNull()).alias("null_count"),
                F.lit(limit).cast("int").alias("declared_length"),
                over.alias("over_length"),
                F.lit(name in not_null).alias("declared_not_null"),
            )
        )
    return df.agg(F.array(*checks).alias("c")).select(F.inline("c"))


def rule_violations(df: DataFrame, rules: Sequence[Rule], carry: Sequence[str]) -> DataFrame:
    """One row per (input row, broken rule) with the rule's code, severity and message."""
    broken = [
        F.when(F.coalesce(r.broken, F.lit(False)),
               F.struct(F.lit(r.code).alias("code"), F.lit(r.severity).alias("severity"),
                        F.lit(r.message).alias("message")))
        for r in rules
    ]
    exploded = df.select(*carry, F.explode(F.filter(F.array(*broken), lambda x: x.isNotNull())).alias("v"))
    return exploded.select(*carry, "v.code", "v.severity", "v.message")


def narrowing_damage(df: DataFrame, changes: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Rows damaged by each planned change: ``(column, change, damaged predicate)``."""
    items = [
        F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("change"),
                 F.count_if(F.coalesce(pred, F.lit(False))).alias("damaged_rows"))
        for c, kind, pred in changes
    ]
    return df.agg(F.array(*items).alias("c")).select(F.inline("c"))


def not_null_damage(column: str) -> Column:
    return F.col(column).isNull()


def length_damage(column: str, max_chars: int) -> Column:
    return code_points(column) > max_chars


def decimal_damage(column: str, precision: int, scale: int) -> Column:
    """Value overflows ``decimal(precision, scale)`` or changes when cast and cast back."""
    c = F.col(column)
    narrowed = c.try_cast(f"decimal({precision},{scale})")
    return c.isNotNull() & (narrowed.isNull() | (narrowed != c))


def drop_damage(column: str) -> Column:
    return F.col(column).isNotNull()
