"""Wide random table (``wide_rows``) jobs: counts, top rows, group statistics,
checks, keyed loads, batch publishing, exports and numbering.

``wide_rows`` is a random eleven-column table loaded in batches; ``row_id`` is
its declared key and ``column2``, ``column7`` and ``column10`` have declared
lengths of 50, 100 and 255 characters.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.text import code_points
from tablewright.functions.tsql import exact_mean_truncated, int_div, integer_mean_truncated
from tablewright.operators import generate
from tablewright.operators.checks import (
    Rule,
    RuleViolationError,
    column_checks,
    decimal_damage,
    drop_damage,
    key_check,
    length_damage,
    narrowing_damage,
    new_key_check,
    not_null_damage,
    rule_violations,
    store_by_key,
)
from tablewright.operators.current import latest_versions
from tablewright.operators.numbering import number_rows
from tablewright.operators.relational import always_false
from tablewright.plans.sqlparts import latest_rows, truncated_mean
from tablewright.sources.sinks import manifest, write_observed, write_table
from tablewright.sources.tables import load, new_run_dir, table_path

# Declared text lengths of the wide table, in characters.
DECLARED_LENGTHS = {"column2": 50, "column7": 100, "column10": 255}
KEY = "row_id"
WIDE_COLUMNS = [
    "row_id", "column1", "column2", "column3", "column4", "column5", "column6",
    "column7", "column8", "column9", "column10", "batch_id", "loaded_at",
]
# The wide table's declared schema.
WIDE_SCHEMA = (
    "row_id bigint, column1 int, column2 string, column3 decimal(10,2), column4 timestamp_ntz, "
    "column5 boolean, column6 string, column7 string, column8 int, column9 decimal(18,4), "
    "column10 string, batch_id bigint, loaded_at timestamp_ntz"
)
EXPORT_FILE_ROWS = 100_000


def _wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "wide_rows")


def row_order() -> list[Column]:
    """row_id, loaded_at, batch_id, column1, column3 ascending, NULLs first."""
    return [F.col(c).asc_nulls_first() for c in ["row_id", "loaded_at", "batch_id", "column1", "column3"]]


def full_row_order() -> list[Column]:
    """``row_order`` completed by every other column, so only equal rows tie."""
    rest = [c for c in WIDE_COLUMNS if c not in ("row_id", "loaded_at", "batch_id", "column1", "column3")]
    return row_order() + [F.col(c).asc_nulls_first() for c in rest]


def with_position(top: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number an already limited result (at most a few thousand rows) in ``order``."""
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- reports


def count_cells(df: DataFrame) -> DataFrame:
    """Row count and the reported cell count (rows times ten)."""
    return df.agg(F.count(F.lit(1)).alias("total_rows")).select(
        "total_rows", (F.col("total_rows") * 10).alias("total_cells")
    )


def wide_count_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the wide table's rows and its cells as ten per row."""
    return count_cells(_wide(spark, tables_dir))


def first_rows(df: DataFrame, n: int = 100) -> DataFrame:
    top = df.orderBy(*full_row_order()).limit(n)
    ranked = with_position(top, full_row_order())
    return ranked.select("position", *df.columns)


def wide_first_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100 rows in row_id order, numbered."""
    return first_rows(_wide(spark, tables_dir))


def group_stats(df: DataFrame) -> DataFrame:
    """Per column5: count, truncated integer mean, min and max column3, exact mean column9."""
    agg = df.groupBy("column5").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.sum("column1").alias("__s1"),
        F.count("column1").alias("__n1"),
        F.min("column3").alias("min_column3"),
        F.max("column3").alias("max_column3"),
        F.sum("column9").alias("__s9"),
        F.count("column9").alias("__n9"),
    )
    return agg.select(
        "column5",
        "record_count",
        integer_mean_truncated("__s1", "__n1").alias("avg_column1"),
        "min_column3",
        "max_column3",
        exact_mean_truncated("__s9", "__n9", 6).alias("avg_column9"),
    )


def wide_group_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group statistics of the wide table per column5 value."""
    return group_stats(_wide(spark, tables_dir))


def filtered_top(df: DataFrame, k: int = 1000) -> DataFrame:
    """Rows with column1 > 5000 and column5 true, the ``k`` highest column3 first."""
    order = [F.col("column3").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ["row_id", "loaded_at", "batch_id", "column1", "column2", "column4"]
    ]
    kept = df.where((F.col("column1") > 5000) & F.col("column5"))
    top = kept.select("row_id", "column1", "column2", "column3", "column4", "loaded_at", "batch_id").orderBy(*order).limit(k)
    return with_position(top, order).select("position", "row_id", "column1", "column2", "column3", "column4")


def wide_filtered_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1000 rows with the highest column3 among column1 > 5000 and column5 true."""
    return filtered_top(_wide(spark, tables_dir))


def wide_empty_result_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No rows, the wide table's full schema (``WHERE 1 = 0``)."""
    return always_false(_wide(spark, tables_dir))


def wide_number_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integers 1..n, n being the wide table's row count."""
    n = _wide(spark, tables_dir).count()
    return generate.series(spark, n, start=1, name="n")


def wide_cross_product_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the four-way self product as decimal digits, computed from the row count alone."""
    rows = _wide(spark, tables_dir).count()
    return spark.createDataFrame([(rows, str(rows**4))], "base_rows bigint, product_rows string")


def wide_row_numbering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row numbered 1..n in row order, without a single-partition window."""
    return number_rows(_wide(spark, tables_dir), full_row_order(), out="row_number")


# ---------------------------------------------------------------- checks


def wide_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """row_id values held by more than one row (and the NULL key), with versions and batches."""
    return key_check(_wide(spark, tables_dir), KEY, batch_col="batch_id")


def wide_new_batch_keys(spark: SparkSession, tables_dir: str, buckets: int = 8) -> DataFrame:
    """Keys of the latest load batch that the rows stored before it, or the batch itself, already have.

    The earlier batches are stored by key once; checking a batch then moves only the batch.
    """
    rows = _wide(spark, tables_dir)
    latest = rows.agg(F.max("batch_id")).first()[0]
    spark.sql("CREATE NAMESPACE IF NOT EXISTS wide_checks")
    table = f"wide_checks.stored_{uuid.uuid4().hex}"
    stored = store_by_key(rows.where(F.col("batch_id") < F.lit(latest)), table, KEY, buckets)
    refused = write_table(new_key_check(rows.where(F.col("batch_id") == F.lit(latest)), stored, KEY, buckets),
                          f"{new_run_dir(spark, 'wide_new_batch_keys')}/refused")
    spark.sql(f"DROP TABLE {table}")
    return refused


def wide_column_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and over-length counts of every column against the declared schema."""
    return column_checks(_wide(spark, tables_dir), DECLARED_LENGTHS, not_null=[KEY])


def wide_rules() -> list[Rule]:
    """Coded row rules: (code, severity, message, broken-when)."""
    return [
        Rule(50001, 16, "row_id is NULL", F.col("row_id").isNull()),
        Rule(50002, 16, "column2 longer than 50", code_points("column2") > 50),
        Rule(50003, 16, "column10 longer than 255", code_points("column10") > 255),
        Rule(50004, 10, "column1 outside 0..9999", (F.col("column1") < 0) | (F.col("column1") > 9999)),
        Rule(50005, 10, "column4 more than 3650 days before loaded_at",
             F.col("column4") < F.timestamp_add("DAY", F.lit(-3650), F.col("loaded_at"))),
        Rule(50006, 10, "column3 is NULL", F.col("column3").isNull()),
    ]


def check_wide_rules(spark: SparkSession, wide: DataFrame, out_path: str, fail_on_error: bool = True) -> DataFrame:
    """Write every rule violation to ``out_path``; raise afterwards on any error-level one.

    Severity 10 and below is a warning and only reported.  The run's outcome,
    'succeeded' or 'failed', is written beside the violations, after them.
    """
    violations = rule_violations(wide, wide_rules(), carry=["row_id", "batch_id"]).select(
        "row_id", "batch_id", F.col("code").cast("int"), F.col("severity").cast("int"), "message"
    )
    written = write_table(violations, out_path)
    failed = not written.where(F.col("severity") > 10).isEmpty()
    write_table(spark.createDataFrame([("failed" if failed else "succeeded",)], "outcome string"), f"{out_path}_outcome")
    if fail_on_error and failed:
        raise RuleViolationError(f"error-level rule violations written to {out_path}")
    return written


def wide_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return every (row, broken rule) of the wide table.

    The run's pass/fail outcome is reported by ``check_wide_rules`` with
    ``fail_on_error=True``; this entry returns the written violations.
    """
    out = new_run_dir(spark, "wide_rule_violations")
    return check_wide_rules(spark, _wide(spark, tables_dir), f"{out}/violations", fail_on_error=False)


def checked_division(df: DataFrame, strict: bool = False) -> DataFrame:
    """column8 / column1 truncated, flagging zero divisors; strict mode fails instead."""
    zero = F.coalesce(F.col("column1") == 0, F.lit(False))
    quotient = int_div("column8", "column1").cast("int")
    if strict:
        quotient = F.when(zero, F.raise_error(F.lit("[DIVIDE_BY_ZERO] Division by zero in column8 / column1")).cast("int")).otherwise(quotient)
    return df.select("row_id", "batch_id", "column8", "column1", quotient.alias("quotient"), zero.alias("divide_error"))


def wide_checked_division(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncating integer division with divide-by-zero rows flagged."""
    return checked_division(_wide(spark, tables_dir))


def json_document(df: DataFrame) -> DataFrame:
    """One compact JSON document per row: id, value and a 0/1 flag; NULLs written as null."""
    flag = F.when(F.col("column5"), F.lit(1)).when(~F.col("column5"), F.lit(0))
    doc = F.to_json(
        F.struct(F.col("column1").alias("id"), F.col("column6").alias("value"), flag.alias("flag")),
        {"ignoreNullFields": "false"},
    )
    return df.select("row_id", "batch_id", doc.alias("json"))


def wide_json_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a small JSON document per wide row."""
    return json_document(_wide(spark, tables_dir))


def narrowing_plan() -> list[tuple[str, str, Column]]:
    """Narrower target schema whose damage is counted before any change."""
    return [
        ("column1", "not_null", not_null_damage("column1")),
        ("column2", "narrow_length", length_damage("column2", 20)),
        ("column10", "narrow_length", length_damage("column10", 100)),
        ("column3", "narrow_decimal", decimal_damage("column3", 4, 2)),
        ("column9", "narrow_decimal", decimal_damage("column9", 18, 1)),
        ("column7", "drop", drop_damage("column7")),
    ]


def wide_data_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a narrower target schema would damage, per planned change."""
    return narrowing_damage(_wide(spark, tables_dir), narrowing_plan())


def column_profile_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: exact NULL count and a HyperLogLog++ distinct estimate.

    Rows are unpivoted to (column, 64-bit hash of the value) and aggregated by
    column name.  One small aggregate keeps whole-stage code generation (a
    single aggregate with two functions per column does not compile into one
    method for wide tables), and partial aggregation leaves one sketch per
    column and task before the shuffle.  With a relative standard deviation
    of 1% the estimate stays well inside 5% of the exact count.
    """
    items = [
        F.struct(F.lit(c).alias("column_name"), F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias("h"))
        for c in df.columns
    ]
    # One more entry per column, marked as no row, so that an empty table still has its columns.
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string").select(
        "column_name", F.lit(None).cast("long").alias("h"), F.lit(False).alias("is_row"))
    values = df.select(F.inline(F.array(*items))).withColumn("is_row", F.lit(True)).unionByName(names)
    return values.groupBy("column_name").agg(
        F.count_if(F.col("h").isNull() & F.col("is_row")).alias("null_count"),
        F.approx_count_distinct("h", rsd).alias("approx_distinct"),
    )


def wide_column_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct counts (within a few percent) and exact NULL counts per column."""
    return column_profile_approx(_wide(spark, tables_dir))


def wide_gen_random(spark: SparkSession, tables_dir: str, seed: int = 42,
                    as_of: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """A seeded stand-in wide table with one row per wide_rows row."""
    n = _wide(spark, tables_dir).count()
    return generate.wide_random(spark, n, seed, as_of)


# ---------------------------------------------------------------- loads and exports


def full_export(df: DataFrame, folder: str, max_rows_per_file: int = EXPORT_FILE_ROWS) -> DataFrame:
    """Write every row to size-capped files in ``folder`` and return the rows read back."""
    return write_table(df, folder, max_records_per_file=max_rows_per_file)


def wide_full_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the whole wide table to files of at most 100,000 rows and read it back."""
    out = new_run_dir(spark, "wide_full_export")
    return full_export(_wide(spark, tables_dir), f"{out}/export")


def declare_external_table(spark: SparkSession, name: str, schema_ddl: str, location: str) -> DataFrame:
    """Declare a catalog table with an explicit schema over existing Parquet files.

    No data is copied; dropping the declaration leaves the files in place.  A
    declared column that the files lack reads as NULL; a declared type other
    than the files' own is an error, since the reader would cast silently.
    """
    stored = {f.name.lower(): f.dataType for f in spark.read.parquet(location).schema}
    for field in StructType.fromDDL(schema_ddl):
        found = stored.get(field.name.lower(), field.dataType)
        if found != field.dataType:
            raise TypeError(f"{field.name} is declared {field.dataType.simpleString()} but stored as {found.simpleString()}")
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING parquet LOCATION '{location}'")
    return spark.table(name)


def drop_declaration(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def wide_external_table_declare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the wide table over its existing files and read it through the catalog."""
    import uuid

    name = f"wide_rows_external_{uuid.uuid4().hex[:12]}"
    rows = declare_external_table(spark, name, WIDE_SCHEMA, table_path(tables_dir, "wide_rows"))
    # The rows keep pointing at the files, so the declaration need not outlive this call.
    drop_declaration(spark, name)
    return rows


def declared_valid(df: DataFrame) -> Column:
    ok = F.col(KEY).isNotNull()
    for c, n in DECLARED_LENGTHS.items():
        ok = ok & F.coalesce(code_points(c) <= n, F.lit(True))
    return ok


def keyed_load(delivered: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Keep the latest version per row_id; quarantine NULL keys and conflicting versions."""
    split = latest_versions(delivered, KEY, "loaded_at").staged(f"{out_dir}/_candidates")
    kept = write_table(split.kept, f"{out_dir}/table")
    quarantine = delivered.where(F.col(KEY).isNull()).withColumn("reason", F.lit("null key")).unionByName(
        split.conflicts.withColumn("reason", F.lit("conflict"))
    )
    write_table(quarantine, f"{out_dir}/quarantine")
    return {"table": kept}


def wide_keyed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the wide table keyed by row_id and return the stored rows."""
    out = new_run_dir(spark, "wide_keyed_load")
    return keyed_load(_wide(spark, tables_dir), out)["table"]


def load_and_report(spark: SparkSession, delivered: DataFrame, out_dir: str) -> DataFrame:
    """Validate, key, store and report the wide table; return the manifest of outputs."""
    valid = declared_valid(delivered)
    bad = delivered.where(~valid)
    good = delivered.where(valid)
    split = latest_versions(good, KEY, "loaded_at").staged(f"{out_dir}/_candidates")
    conflicts = split.conflicts_as_delivered(good, KEY, "loaded_at")
    rows = F.count(F.lit(1))
    quarantined = write_observed(bad.unionByName(conflicts), f"{out_dir}/quarantine", n=rows)["n"]
    stored = write_table(split.kept, f"{out_dir}/stored")
    outputs = {
        "counts": count_cells(stored),
        "first_rows": first_rows(stored),
        "group_stats": group_stats(stored),
        "filtered_top": filtered_top(stored),
    }
    entries = []
    for name, frame in outputs.items():
        entries.append((name, write_observed(frame, f"{out_dir}/{name}", n=rows)["n"]))
    entries.append(("full_export", full_export(stored, f"{out_dir}/full_export").count()))
    entries.append(("quarantine", quarantined))
    return manifest(spark, entries)


def wide_load_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the wide table under its declared schema and write the five reports."""
    out = new_run_dir(spark, "wide_load_and_report")
    return load_and_report(spark, _wide(spark, tables_dir).select(*WIDE_COLUMNS), out)


def publish_batches(spark: SparkSession, delivered: DataFrame, out_dir: str) -> DataFrame:
    """Publish each batch, in ascending batch_id, only when none of its rows is faulty.

    A row is faulty when its key is NULL, repeats within its batch, was
    published by an earlier batch, or exceeds a declared length.  The faults
    that a batch has on its own are counted per batch and key.  Whether a batch
    without any is published depends on the batches published before it, but
    only through the keys that several batches delivered: those are reduced to
    the pairs of batches that share one, and the batches are decided in order
    from these pairs alone.  So the number of passes over the rows does not
    grow with the number of batches.  Clean batches are appended to the
    published table in one write, and the log gets one row per batch.
    """
    staged = write_table(delivered, f"{out_dir}/staged")
    rows = F.count(F.lit(1))
    faults = F.when(F.col(KEY).isNull() | (rows > 1), rows).otherwise(F.count_if(~declared_valid(staged)))
    keys = write_table(staged.groupBy("batch_id", KEY).agg(rows.alias("n"), faults.alias("faults")), f"{out_dir}/keys")
    summary = keys.groupBy("batch_id").agg(F.sum("n").alias("n"), F.sum("faults").alias("faults")).orderBy("batch_id").collect()

    several = keys.groupBy(KEY).agg(F.min("batch_id").alias("__first"), F.max("batch_id").alias("__last")).where("__first < __last")
    shared = write_table(keys.join(several.hint("merge"), KEY, "left_semi"), f"{out_dir}/shared_keys")
    # Many keys are shared by the same batches, so only the distinct sets of batches are taken apart into pairs.
    together = shared.groupBy(KEY).agg(F.sort_array(F.collect_set("batch_id")).alias("batches")).select("batches").distinct()
    pairs = together.select("batches", F.explode("batches").alias("later")).select(
        "later", F.explode(F.filter("batches", lambda b: b < F.col("later"))).alias("earlier")).distinct()
    published = {row["batch_id"] for row in summary if row["faults"] == 0}
    for pair in pairs.orderBy("later").toLocalIterator():
        if pair["earlier"] in published:
            published.discard(pair["later"])

    chosen = F.broadcast(spark.createDataFrame([(b,) for b in sorted(published - {None})], "batch_id bigint"))
    # Published batches share no key, so a key has one publishing batch at most.
    owners = shared.join(chosen, "batch_id").select(KEY, F.col("batch_id").alias("owner"))
    again = dict(shared.join(owners.hint("merge"), KEY).where("batch_id > owner").groupBy("batch_id").agg(
        F.sum(F.col("n") - F.col("faults"))).collect())
    staged.join(chosen, "batch_id", "left_semi").select(*delivered.columns).write.parquet(f"{out_dir}/published")
    log = [(row["batch_id"], row["n"], row["faults"] + again.get(row["batch_id"], 0), row["batch_id"] in published) for row in summary]
    log_df = spark.createDataFrame(log, "batch_id bigint, rows_in bigint, error_rows bigint, published boolean")
    return write_table(log_df, f"{out_dir}/log")


def wide_batch_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish clean load batches of the wide table and log every batch."""
    out = new_run_dir(spark, "wide_batch_publish")
    return publish_batches(spark, _wide(spark, tables_dir), out)


# ---------------------------------------------------------------- reference SQL (DuckDB)

COUNT_CELLS_SQL = "SELECT count(*) AS total_rows, count(*) * 10 AS total_cells FROM wide_rows"

_FULL_ORDER_SQL = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in ["row_id", "loaded_at", "batch_id", "column1", "column3", "column2", "column4", "column5", "column6",
              "column7", "column8", "column9", "column10"]
)

FIRST_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_FULL_ORDER_SQL}) AS INTEGER) AS position, *
FROM wide_rows ORDER BY {_FULL_ORDER_SQL} LIMIT 100
"""

GROUP_STATS_SQL = f"""
SELECT column5, count(*) AS record_count,
       CAST(CASE WHEN count(column1) > 0 THEN sum(column1)::HUGEINT // count(column1) END AS INTEGER) AS avg_column1,
       min(column3) AS min_column3, max(column3) AS max_column3,
       {truncated_mean('column9', 4)} AS avg_column9
FROM wide_rows GROUP BY column5
"""

FILTERED_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY column3 DESC NULLS LAST, row_id NULLS FIRST, loaded_at NULLS FIRST, batch_id NULLS FIRST, column1 NULLS FIRST,
         column2 NULLS FIRST, column4 NULLS FIRST)
       AS INTEGER) AS position, row_id, column1, column2, column3, column4
FROM wide_rows WHERE column1 > 5000 AND column5
ORDER BY column3 DESC NULLS LAST, row_id NULLS FIRST, loaded_at NULLS FIRST, batch_id NULLS FIRST, column1 NULLS FIRST,
         column2 NULLS FIRST, column4 NULLS FIRST LIMIT 1000
"""

WHOLE_TABLE_SQL = "SELECT * FROM wide_rows"

EMPTY_RESULT_SQL = "SELECT * FROM wide_rows WHERE 1 = 0"

NUMBER_SERIES_SQL = "SELECT range AS n FROM range(1, (SELECT count(*) + 1 FROM wide_rows))"

CROSS_PRODUCT_COUNT_SQL = """
SELECT count(*) AS base_rows, CAST(count(*)::HUGEINT * count(*) * count(*) * count(*) AS VARCHAR) AS product_rows FROM wide_rows
"""

ROW_NUMBERING_SQL = f"SELECT row_number() OVER (ORDER BY {_FULL_ORDER_SQL}) AS row_number, * FROM wide_rows"

NEW_BATCH_KEYS_SQL = """
WITH l AS (SELECT max(batch_id) AS b FROM wide_rows),
n AS (SELECT row_id, count(*) AS batch_rows FROM wide_rows, l WHERE batch_id = b GROUP BY row_id),
s AS (SELECT row_id, count(*) AS stored_rows FROM wide_rows, l WHERE batch_id < b GROUP BY row_id)
SELECT row_id, batch_rows, coalesce(stored_rows, 0) AS stored_rows FROM n LEFT JOIN s USING (row_id)
WHERE row_id IS NULL OR batch_rows > 1 OR stored_rows > 0
"""

KEY_CHECK_SQL = """
WITH c AS (SELECT row_id, count(*) AS row_count, count(DISTINCT batch_id) AS batches FROM wide_rows GROUP BY row_id),
v AS (SELECT row_id, count(*) AS distinct_versions FROM (SELECT DISTINCT * FROM wide_rows) GROUP BY row_id)
SELECT c.row_id, row_count, distinct_versions, batches
FROM c JOIN v ON c.row_id IS NOT DISTINCT FROM v.row_id WHERE row_count > 1 OR c.row_id IS NULL
"""

COLUMN_CHECKS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"CAST({DECLARED_LENGTHS.get(c, 'NULL')} AS INTEGER) AS declared_length, "
    + (f"count(*) FILTER (WHERE length({c}) > {DECLARED_LENGTHS[c]})" if c in DECLARED_LENGTHS else "0::BIGINT")
    + f" AS over_length, {'true' if c == KEY else 'false'} AS declared_not_null FROM wide_rows"
    for c in WIDE_COLUMNS
)

RULE_VIOLATIONS_SQL = """
SELECT row_id, batch_id, code, severity, message FROM (
  SELECT row_id, batch_id, 50001 AS code, 16 AS severity, 'row_id is NULL' AS message FROM wide_rows WHERE row_id IS NULL
  UNION ALL SELECT row_id, batch_id, 50002, 16, 'column2 longer than 50' FROM wide_rows WHERE length(column2) > 50
  UNION ALL SELECT row_id, batch_id, 50003, 16, 'column10 longer than 255' FROM wide_rows WHERE length(column10) > 255
  UNION ALL SELECT row_id, batch_id, 50004, 10, 'column1 outside 0..9999' FROM wide_rows
            WHERE column1 < 0 OR column1 > 9999
  UNION ALL SELECT row_id, batch_id, 50005, 10, 'column4 more than 3650 days before loaded_at' FROM wide_rows
            WHERE column4 < loaded_at - INTERVAL 3650 DAY
  UNION ALL SELECT row_id, batch_id, 50006, 10, 'column3 is NULL' FROM wide_rows WHERE column3 IS NULL)
"""

CHECKED_DIVISION_SQL = """
SELECT row_id, batch_id, column8, column1,
       CAST(CASE WHEN column1 <> 0 THEN column8 // column1 END AS INTEGER) AS quotient,
       coalesce(column1 = 0, false) AS divide_error
FROM wide_rows
"""

JSON_BUILD_SQL = """
SELECT row_id, batch_id,
       '{"id":' || coalesce(column1::VARCHAR, 'null') || ',"value":' || coalesce(to_json(column6)::VARCHAR, 'null')
       || ',"flag":' || coalesce(CASE WHEN column5 THEN '1' WHEN NOT column5 THEN '0' END, 'null') || '}' AS json
FROM wide_rows
"""

DATA_LOSS_SQL = """
SELECT 'column1' AS column_name, 'not_null' AS change, count(*) FILTER (WHERE column1 IS NULL) AS damaged_rows FROM wide_rows
UNION ALL SELECT 'column2', 'narrow_length', count(*) FILTER (WHERE length(column2) > 20) FROM wide_rows
UNION ALL SELECT 'column10', 'narrow_length', count(*) FILTER (WHERE length(column10) > 100) FROM wide_rows
UNION ALL SELECT 'column3', 'narrow_decimal',
  count(*) FILTER (WHERE column3 IS NOT NULL AND (abs(round(column3, 2)) >= 100 OR round(column3, 2) <> column3))
  FROM wide_rows
UNION ALL SELECT 'column9', 'narrow_decimal',
  count(*) FILTER (WHERE column9 IS NOT NULL AND round(column9, 1) <> column9) FROM wide_rows
UNION ALL SELECT 'column7', 'drop', count(*) FILTER (WHERE column7 IS NOT NULL) FROM wide_rows
"""

KEYED_LOAD_SQL = "WITH " + latest_rows("wide_rows", "row_id", "loaded_at DESC") + " SELECT * FROM cur"
