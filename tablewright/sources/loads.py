"""Catalog tables filled by loads that every reader sees as a whole or not at all.

A table ``ns.name`` is a view over a stored table with one partition per load.  An append writes its files first
and registers the partition last; a replacement fills a new stored table and then points the view to it.  Either way the
rows appear in one catalog step, to ``spark.table``, SQL and every other session alike, and a stopped load leaves
the table as it was.  Columns may declare a ``DEFAULT``, which fills them where a load leaves them out.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.catalog import quote_part

_STORED = "stored_as"


def _quoted(name: str) -> str:
    return ".".join(quote_part(part) for part in name.split("."))


def _point_view(spark: SparkSession, table: str, stored: str) -> None:
    columns = ", ".join(quote_part(c) for c in spark.table(_quoted(stored)).columns if c != "load")
    spark.sql(f"CREATE OR REPLACE VIEW {_quoted(table)} TBLPROPERTIES ('{_STORED}' = '{stored}') "
              f"AS SELECT {columns} FROM {_quoted(stored)}")


def _stored(spark: SparkSession, table: str) -> str:
    return spark.sql(f"SHOW TBLPROPERTIES {_quoted(table)} ('{_STORED}')").first()["value"]


def create_table(spark: SparkSession, table: str, columns: str) -> bool:
    """Create ``ns.name`` with the declared ``columns`` unless it exists; True when created."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_part(table.split('.')[0])}")
    if spark.catalog.tableExists(_quoted(table)):
        return False
    stored = f"{table}__{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {_quoted(stored)} ({columns}, load string) USING parquet PARTITIONED BY (load)")
    _point_view(spark, table, stored)
    return True


def _insert(df: DataFrame, stored: str, load: str) -> None:
    columns = ", ".join(quote_part(c) for c in df.columns)
    df.sparkSession.sql(
        f"INSERT INTO {_quoted(stored)} PARTITION (load = '{load}') ({columns}) SELECT {columns} FROM {{rows}}", rows=df)


def append_rows(df: DataFrame, table: str) -> None:
    """Add rows, matching columns by name.

    Columns that ``df`` lacks get their declared default, or NULL; an explicit NULL stays NULL.  Columns that the table
    lacks are an error, as are values that its types cannot hold.
    """
    extra = set(df.columns) - set(df.sparkSession.table(_quoted(table)).columns)
    if extra:
        raise ValueError(f"columns not in {table}: {sorted(extra)}")
    _insert(df, _stored(df.sparkSession, table), uuid.uuid4().hex)


def replace_rows(df: DataFrame, table: str) -> None:
    """Exchange all rows for those of ``df``, which may be read from the table itself.

    The former rows stay in their stored table, so queries that still read them can finish; nothing refers to it
    afterwards, and its owner may drop it.
    """
    spark = df.sparkSession
    stored = f"{table}__{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {_quoted(stored)} LIKE {_quoted(_stored(spark, table))}")
    _insert(df, stored, uuid.uuid4().hex)
    _point_view(spark, table, stored)
