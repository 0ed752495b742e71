"""Dummy table (``dummy_rows``) jobs: top-up loads, key checks and generators.

``dummy_rows`` is topped up to a target row count by appending generated rows
whose keys continue from the current maximum.  Every job derives its sizes
from the table itself, so its work grows with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators import generate
from tablewright.operators.checks import key_check
from tablewright.operators.relational import union_by_position
from tablewright.sources.loads import append_rows, create_table
from tablewright.sources.sinks import write_observed, write_table
from tablewright.sources.tables import load, new_run_dir

TOP_UP_TARGET = 1_000_000
CROSS_TOP_ROWS = 1000


def _dummy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "dummy_rows")


def high_water_mark(df: DataFrame, key: str = "id") -> DataFrame:
    """The largest key (0 for an empty table) and the row count, in one aggregate."""
    return df.agg(
        F.coalesce(F.max(key), F.lit(0).cast("long")).alias("max_id"),
        F.count(F.lit(1)).alias("row_count"),
    )


def dummy_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest id of the dummy table (0 when empty) and its row count."""
    return high_water_mark(_dummy(spark, tables_dir))


def dummy_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the dummy table held by more than one row, with their distinct versions."""
    df = _dummy(spark, tables_dir)
    return key_check(df, "id").where(F.col("id").isNotNull())


DUMMY_SCHEMA = "id bigint, name string, created_date timestamp_ntz"


def missing_rows(spark: SparkSession, rows: DataFrame, target: int) -> DataFrame | None:
    """Generated rows that bring ``rows`` to the target count, with ids after the largest; None when it is reached."""
    stats = high_water_mark(rows).first()
    missing = target - stats["row_count"]
    return generate.timestamped(spark, missing, start=stats["max_id"]) if missing > 0 else None


def top_up(spark: SparkSession, table: str, target: int) -> DataFrame:
    """Append ``target - count`` generated rows to the catalog table ``ns.name``, which is created if absent.

    The rows appear in one step, so a stopped run leaves the table as it was.  Count and maximum are read on
    every run, so a rerun after success appends nothing and a rerun after a stop cannot reuse an id.
    Returns the rows appended by this run.
    """
    create_table(spark, table, DUMMY_SCHEMA)
    last_id = high_water_mark(spark.table(table)).first()["max_id"]
    missing = missing_rows(spark, spark.table(table), target)
    if missing is None:
        return spark.createDataFrame([], DUMMY_SCHEMA)
    append_rows(missing, table)
    return spark.table(table).where(F.col("id") > F.lit(last_id))


# Columns of the five scans written from the topped-up table.
SCANS = [["id", "name", "created_date"]] * 3 + [["id", "created_date"], ["id", "name", "created_date"]]


def repeated_scans(spark: SparkSession, rows: DataFrame, out_dir: str, target: int) -> DataFrame:
    """Write the topped-up table once, then each scan from it; one row per scan written."""
    missing = missing_rows(spark, write_table(rows, f"{out_dir}/table"), target)
    if missing is not None:
        missing.write.mode("append").parquet(f"{out_dir}/table")
    table = spark.read.parquet(f"{out_dir}/table")
    written = []
    for scan, columns in enumerate(SCANS, start=1):
        stats = write_observed(table.select(*columns), f"{out_dir}/scan_{scan}",
                               row_count=F.count(F.lit(1)), max_id=F.max("id"))
        written.append((scan, ",".join(columns), stats["row_count"], stats["max_id"] or 0))
    return spark.createDataFrame(written, "scan int, column_names string, row_count bigint, max_id bigint")


def dummy_repeated_scans(spark: SparkSession, tables_dir: str, target: int = TOP_UP_TARGET) -> DataFrame:
    """Compute the topped-up dummy table once and write five full scans of it."""
    return repeated_scans(spark, _dummy(spark, tables_dir), new_run_dir(spark, "dummy_repeated_scans"), target)


def dummy_gen_timestamped(spark: SparkSession, tables_dir: str, start: int = 0) -> DataFrame:
    """Stand-in named rows, one per dummy row, whose times wrap every 86,400 rows."""
    n = _dummy(spark, tables_dir).count()
    return generate.timestamped(spark, n, start=start)


def cross_product_top(df: DataFrame, key: str = "id", k: int = CROSS_TOP_ROWS) -> DataFrame:
    """The first ``k`` rows of ``df x df x df`` in key order, without the product.

    Position p (0-based) of the ordered product is the triple of sorted keys
    at indexes (p / N^2, p / N mod N, p mod N), all below ``k``.  So only the
    ``k`` smallest keys are needed (a bounded top-k), and each output row is
    three lookups into that list, which is broadcast with its size bounded by
    ``k``.
    """
    spark = df.sparkSession
    n = df.count()
    total = min(k, n ** 3)
    smallest = df.select(key).orderBy(F.col(key).asc_nulls_first()).limit(k)
    indexed = smallest.withColumn(
        "__i", F.row_number().over(Window.orderBy(F.col(key).asc_nulls_first())) - 1
    )
    # Every p is below k, so capping N and N^2 at k + 1 leaves the indexes exact
    # and keeps the arithmetic in range for any table size.
    n1, n2 = min(n, k + 1), min(n * n, k + 1)
    p = F.col("id")
    positions = spark.range(total).select(
        p.alias("p"),
        F.call_function("div", p, F.lit(n2)).alias("ia"),
        F.pmod(F.call_function("div", p, F.lit(n1)), F.lit(n1)).alias("ib"),
        F.pmod(p, F.lit(n1)).alias("ic"),
    )
    lookup = F.broadcast(indexed)
    out = positions
    for side in ("a", "b", "c"):
        out = out.join(lookup.select(F.col("__i").alias(f"i{side}"), F.col(key).alias(f"{side}_id")), f"i{side}")
    return out.select((F.col("p") + 1).cast("int").alias("position"), "a_id", "b_id", "c_id")


def dummy_cross_product_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 1,000 rows of the three-way self product of the dummy table in id order."""
    return cross_product_top(_dummy(spark, tables_dir))


def union_all_names(dummy: DataFrame, staff: DataFrame) -> DataFrame:
    """Positional union of (source, id, name) over both tables, repeats and NULLs kept."""
    return union_by_position([
        dummy.select(F.lit("dummy_rows").alias("source"), "id", "name"),
        staff.select(F.lit("staff").alias("source"), "id", "name"),
    ])


def dummy_union_all_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stack ids and names of dummy rows and employee rows."""
    return union_all_names(_dummy(spark, tables_dir), load(spark, tables_dir, "staff"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

HIGH_WATER_MARK_SQL = "SELECT coalesce(max(id), 0) AS max_id, count(*) AS row_count FROM dummy_rows"

KEY_CHECK_SQL = """
WITH c AS (SELECT id, count(*) AS row_count FROM dummy_rows GROUP BY id HAVING count(*) > 1),
v AS (SELECT id, count(*) AS distinct_versions FROM (SELECT DISTINCT * FROM dummy_rows) GROUP BY id)
SELECT c.id, row_count, distinct_versions FROM c JOIN v USING (id) WHERE c.id IS NOT NULL
"""

GEN_TIMESTAMPED_SQL = """
SELECT range AS id, 'Dummy ' || range AS name,
       TIMESTAMP '2024-01-01 00:00:00' + to_seconds(range % 86400) AS created_date
FROM range(1, (SELECT count(*) + 1 FROM dummy_rows))
"""


CROSS_PRODUCT_TOP_SQL = """
WITH s AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS i FROM (SELECT id FROM dummy_rows ORDER BY id LIMIT 1000)),
n AS (SELECT count(*) AS n FROM dummy_rows),
p AS (SELECT range AS p FROM range(0, 1000))
SELECT CAST(p + 1 AS INTEGER) AS position, a.id AS a_id, b.id AS b_id, c.id AS c_id
FROM p, n
JOIN s a ON a.i = p // (n * n) JOIN s b ON b.i = (p // n) % n JOIN s c ON c.i = p % n
WHERE p < n * n * n
"""

UNION_ALL_NAMES_SQL = """
SELECT 'dummy_rows' AS source, id, name FROM dummy_rows UNION ALL SELECT 'staff', id, name FROM staff
"""

REPEATED_SCANS_SQL = f"""
WITH s AS (SELECT count(*) AS c, coalesce(max(id), 0) AS h FROM dummy_rows)
SELECT CAST(n AS INTEGER) AS scan, CASE WHEN n = 4 THEN 'id,created_date' ELSE 'id,name,created_date' END AS column_names,
       greatest(c, {TOP_UP_TARGET}) AS row_count, h + greatest({TOP_UP_TARGET} - c, 0) AS max_id
FROM s, range(1, 6) AS t(n)
"""
