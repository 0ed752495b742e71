"""Catalog inventory jobs: the workspace tables and their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources import catalog
from tablewright.sources.tables import WORKSPACE_TABLES

WORKSPACE_NAMESPACE = "workspace"


def catalog_tables(spark: SparkSession, tables_dir: str, namespace: str = WORKSPACE_NAMESPACE) -> DataFrame:
    """Register the eight workspace tables in ``namespace`` and list them with counts."""
    catalog.register_workspace(spark, namespace, tables_dir, WORKSPACE_TABLES)
    return catalog.catalog_tables(spark, namespace, WORKSPACE_TABLES)


def catalog_columns(spark: SparkSession, tables_dir: str, namespace: str = WORKSPACE_NAMESPACE) -> DataFrame:
    """Every column of every workspace table with position, type and NULL count."""
    catalog.register_workspace(spark, namespace, tables_dir, WORKSPACE_TABLES)
    return catalog.catalog_columns(spark, namespace, WORKSPACE_TABLES)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CATALOG_TABLES_SQL = " UNION ALL ".join(
    f"SELECT 'workspace' AS namespace, '{t}' AS table_name, 'table' AS kind, 'workspace.{t}' AS full_name, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = '{t}') AS column_count, "
    f"(SELECT count(*) FROM {t}) AS row_count"
    for t in WORKSPACE_TABLES
)


_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, column_name, null_count FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) "
    f"FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE null_count)"
    for t in WORKSPACE_TABLES
)

CATALOG_COLUMNS_SQL = f"""
SELECT c.table_name, c.column_name, CAST(c.ordinal_position AS INTEGER) AS position,
       CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(c.data_type) END AS data_type,
       CAST(n.null_count AS BIGINT) AS null_count
FROM information_schema.columns c
JOIN ({_NULL_COUNTS}) n ON n.table_name = c.table_name AND n.column_name = c.column_name
"""
