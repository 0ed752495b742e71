"""Workspace catalog: registering tables in a namespace and listing them.

Tables are declared as external Parquet tables in the session catalog, so
listing uses ``spark.catalog``.  Row and NULL counts come from one aggregate
per table, combined with ``unionByName`` into a single Spark job.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import quoted
from tablewright.sources.tables import table_path

_PLAIN_NAME = re.compile(r"^[A-Za-z0-9_]+$")


def quote_part(name: str) -> str:
    """Quote a name part with backticks when it has characters other than letters, digits and ``_``."""
    if _PLAIN_NAME.match(name):
        return name
    return "`" + name.replace("`", "``") + "`"


def full_name(namespace: str, table: str) -> str:
    return f"{quote_part(namespace)}.{quote_part(table)}"


def register_workspace(spark: SparkSession, namespace: str, tables_dir: str, tables: Sequence[str]) -> None:
    """Create the namespace if absent and declare each table over its files.

    An existing declaration of the same name is replaced, so the namespace
    always describes ``tables_dir``; only external tables are, whose files
    stay when the declaration goes.  A managed table of that name is an error.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_part(namespace)}")
    for name in tables:
        qualified = f"{quote_part(namespace)}.{quote_part(name)}"
        if spark.catalog.tableExists(qualified):
            if spark.catalog.getTable(qualified).tableType != "EXTERNAL":
                raise ValueError(f"{qualified} exists and is not an external table")
            spark.sql(f"DROP TABLE {qualified}")
        spark.catalog.createTable(qualified, path=table_path(tables_dir, name), source="parquet")


def catalog_tables(spark: SparkSession, namespace: str, tables: Sequence[str] | None = None) -> DataFrame:
    """One row per table: namespace, name, kind, quoted full name, column and row counts."""
    names = tables or [t.name for t in spark.catalog.listTables(namespace)]
    parts = []
    for name in names:
        df = spark.table(f"{quote_part(namespace)}.{quote_part(name)}")
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(namespace).alias("namespace"),
            F.lit(name).alias("table_name"),
            F.lit("table").alias("kind"),
            F.lit(full_name(namespace, name)).alias("full_name"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            "row_count",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_columns(spark: SparkSession, namespace: str, tables: Sequence[str] | None = None) -> DataFrame:
    """One row per column of every table: position, type name and NULL count."""
    names = tables or [t.name for t in spark.catalog.listTables(namespace)]
    parts = []
    for name in names:
        df = spark.table(f"{quote_part(namespace)}.{quote_part(name)}")
        items = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.count_if(F.col(quoted(field.name)).isNull()).alias("null_count"),
            )
            for i, field in enumerate(df.schema.fields)
        ]
        parts.append(df.agg(F.array(*items).alias("c")).select(F.inline("c")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
