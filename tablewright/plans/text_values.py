"""Jobs over all text columns of the workspace: searching them, and finding values that a new collation would merge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import DEFAULT_COLLATION
from tablewright.sources.tables import WORKSPACE_TABLES, load

# Columns that name a row together; elsewhere the first column does.
ROW_KEYS = {"message_log": ["run_id", "seq"], "schema_columns": ["catalog", "namespace", "table_name", "column_name"]}

# Columns that move to the case-insensitive default collation.
COLLATED_COLUMNS = {
    "wide_rows": ["column2", "column6", "column7", "column10"],
    "dummy_rows": ["name"],
    "staff": ["name", "email", "department"],
    "product_docs": ["product_name"],
    "long_texts": ["label"],
}


def occurrences(value: Column, text: str) -> Column:
    """How often ``text`` occurs in ``value``, ignoring case, counted from the left without overlap."""
    lower = text.lower()
    return ((F.length(F.lower(value)) - F.length(F.replace(F.lower(value), F.lit(lower), F.lit("")))) / len(lower)).cast("int")


def search_table(rows: DataFrame, table: str, text: str) -> DataFrame:
    """One row per row and text column that holds ``text``: table_name, column_name, row_key, occurrences."""
    if not text:
        raise ValueError("the text sought must not be empty")
    columns = [name for name, kind in rows.dtypes if kind == "string"]
    found = F.filter(F.array(*[F.struct(F.lit(c).alias("column_name"), occurrences(F.col(c), text).alias("occurrences"))
                               for c in columns]), lambda hit: hit.occurrences > 0)
    key = F.concat_ws("/", *[F.col(c).cast("string") for c in ROW_KEYS.get(table, rows.columns[:1])])
    return rows.select(key.alias("row_key"), F.inline(found)).select(
        F.lit(table).alias("table_name"), "column_name", "row_key", "occurrences")


def workspace_text_search(spark: SparkSession, tables_dir: str, text: str = "note") -> DataFrame:
    """Every place in the workspace's text columns that holds ``text``, whatever its case."""
    return reduce(DataFrame.unionByName, [search_table(load(spark, tables_dir, t), t, text) for t in WORKSPACE_TABLES])


def collisions(rows: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Values of ``columns`` that are spelled differently but equal under the default collation, one row per group.

    Rows are counted by exact spelling first, so a value that most rows hold moves once per task.
    """
    values = rows.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])))
    spellings = values.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    groups = spellings.groupBy("column_name", F.collate("value", DEFAULT_COLLATION).alias("equal")).agg(
        F.min("value").alias("first_spelling"), F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("row_count"))
    return groups.where("spellings > 1").select(
        F.lit(table).alias("table_name"), "column_name", "first_spelling", "spellings", "row_count")


def collation_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that the move to the default collation would make equal."""
    return reduce(DataFrame.unionByName, [collisions(load(spark, tables_dir, t), t, c) for t, c in COLLATED_COLUMNS.items()])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TEXT_COLUMNS = {
    "wide_rows": ("row_id", ["column2", "column6", "column7", "column10"]),
    "dummy_rows": ("id", ["name"]),
    "staff": ("id", ["name", "email", "department"]),
    "product_docs": ("product_id", ["product_name", "json_data", "xml_data"]),
    "user_docs": ("doc_id", ["body"]),
    "long_texts": ("id", ["label", "long_text"]),
    "message_log": ("run_id || '/' || seq", ["message"]),
    "schema_columns": ("catalog || '/' || namespace || '/' || table_name || '/' || column_name",
                       ["catalog", "namespace", "table_name", "column_name", "data_type", '"collation"', "default_expr"]),
}

TEXT_SEARCH_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c.strip(chr(34))}' AS column_name, CAST({key} AS VARCHAR) AS row_key, "
    f"len(string_split(lower({c}), 'note')) - 1 AS occurrences FROM {table} WHERE contains(lower({c}), 'note')"
    for table, (key, columns) in _TEXT_COLUMNS.items() for c in columns)

COLLATION_COLLISIONS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, min({c}) AS first_spelling, count(DISTINCT {c}) AS spellings, "
    f"count(*) AS row_count FROM {table} WHERE {c} IS NOT NULL GROUP BY lower(rtrim({c}, ' ')) HAVING count(DISTINCT {c}) > 1"
    for table, columns in COLLATED_COLUMNS.items() for c in columns)
