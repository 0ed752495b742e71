"""Long text (``long_texts``) jobs: seeding, bounded casts, checks, text
round trips through CSV, JSON Lines and Parquet, and literal folder names.

Long values (up to 70,000 characters), CR/LF, tabs, non-ASCII text, empty
strings and NULLs must all survive unchanged, so every writer and reader is
configured explicitly rather than left to its defaults.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import code_points, is_blank
from tablewright.functions.tsql import replicate
from tablewright.operators.numbering import number_rows
from tablewright.sources.loads import append_rows, create_table
from tablewright.sources.sinks import write_table
from tablewright.sources.tables import load, new_run_dir

LONG_TEXT_SCHEMA = "id bigint, label string, long_text string, created_date timestamp_ntz"
# The table's declaration: a row that leaves out its creation time gets the run's UTC time.
LONG_TEXT_TABLE = (LONG_TEXT_SCHEMA + " DEFAULT date_trunc('SECOND', convert_timezone('UTC', localtimestamp()))")
LABEL_LENGTH = 50
TEXT_CAST_LENGTH = 8000

# Seed rows of an empty long-text table: (label, phrase, repeat count).
SEED_ROWS = [
    ("short", "A few words. ", 25),
    ("medium", "Enough words to fill several lines of a cell. ", 250),
    ("large", "Many words that show whether long values survive being stored and read. ", 1000),
]

# Folder names that must be taken literally by writers and readers.
LITERAL_FOLDERS = ["(hello world)", "[backup]", "`[backup]`", "hello world space", "test%test", "folder%20to%20workspace"]

# Marker written for NULL text in delimited files, so NULL and '' stay apart.
# Text that starts with the marker's first character gets that character once more.
CSV_ESCAPE = "␀"
CSV_NULL_MARKER = "␀NULL␀"
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "long_texts")


# ---------------------------------------------------------------- seed and read


def _stamped(rows: DataFrame, now: dt.datetime | None) -> DataFrame:
    """Rows with ``now`` as creation time; without it the column is left to its default."""
    return rows if now is None else rows.withColumn(
        "created_date", F.lit(now.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))


def seed_rows(spark: SparkSession) -> DataFrame:
    """The three seed rows with ids from 1."""
    base = spark.createDataFrame([(i, *row) for i, row in enumerate(SEED_ROWS, start=1)],
                                 "id long, label string, phrase string, times int")
    return base.select("id", "label", replicate(F.col("phrase"), F.col("times")).alias("long_text"))


def ensure_seeded(spark: SparkSession, table: str, now: dt.datetime | None = None) -> DataFrame:
    """Create the catalog table if absent, insert the seed rows only when it has no rows, and read it."""
    create_table(spark, table, LONG_TEXT_TABLE)
    if spark.table(table).isEmpty():
        append_rows(_stamped(seed_rows(spark), now), table)
    return spark.table(table)


def archive_documents(spark: SparkSession, docs: DataFrame, table: str, out_dir: str,
                      now: dt.datetime | None = None) -> DataFrame:
    """Append user documents to the long-text table and return the inserted rows.

    Ids continue the table's own without gaps in order of arrival, and every row is stamped with the run's UTC time in
    whole seconds, or with ``now``.  Documents without a body go to ``<out_dir>/quarantine``.  The rows appear in one
    step, so a stopped run leaves the table as it was.
    """
    create_table(spark, table, LONG_TEXT_TABLE)
    write_table(docs.where(F.col("body").isNull()), f"{out_dir}/quarantine")
    last_id = spark.table(table).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    rows = number_rows(docs.where(F.col("body").isNotNull()), [F.col("received_at").asc(), F.col("doc_id").asc()],
                       out="id", start=last_id + 1)
    append_rows(_stamped(rows.select(
        "id", F.concat(F.lit("Document "), F.col("doc_id").cast("string")).alias("label"), F.col("body").alias("long_text"),
    ), now), table)
    return spark.table(table).where(F.col("id") > last_id)


# ---------------------------------------------------------------- casts and checks


def bounded_cast(df: DataFrame) -> DataFrame:
    """Label cut to 50 and text cut to 8,000 code points; NULL and '' kept apart."""
    return df.select(
        "id",
        F.substring("label", 1, LABEL_LENGTH).alias("label_50"),
        F.substring("long_text", 1, TEXT_CAST_LENGTH).alias("text_8000"),
        code_points("long_text").cast("long").alias("full_length"),
    )


def long_text_bounded_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast long texts to bounded text types."""
    return bounded_cast(_texts(spark, tables_dir))


def text_column_checks(df: DataFrame, declared: dict[str, int | None]) -> DataFrame:
    """Per text column: NULL, empty, blank and over-length counts and the longest value."""
    items = []
    for name, limit in declared.items():
        over = F.count_if(code_points(name) > limit) if limit is not None else F.lit(0).cast("long")
        items.append(F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.count_if(F.col(name) == "").alias("empty_count"),
            F.count_if(is_blank(name)).alias("blank_count"),
            over.alias("over_length"),
            F.max(code_points(name)).cast("long").alias("max_length"),
        ))
    return df.agg(F.array(*items).alias("c")).select(F.inline("c"))


def long_text_column_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the long-text columns against their declared lengths."""
    return text_column_checks(_texts(spark, tables_dir), {"label": LABEL_LENGTH, "long_text": None})


# ---------------------------------------------------------------- round trips


def _text_columns(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def write_csv(df: DataFrame, path: str) -> None:
    marked = _text_columns(df, lambda c: F.when(c.startswith(CSV_ESCAPE), F.concat(F.lit(CSV_ESCAPE), c)).otherwise(c))
    (marked.write.option("header", True).option("quoteAll", True).option("escape", '"')
     .option("nullValue", CSV_NULL_MARKER).option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("lineSep", "\n").option("timestampNTZFormat", TIMESTAMP_TEXT_FORMAT).csv(path))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    marked = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
            .option("nullValue", CSV_NULL_MARKER).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("lineSep", "\n").option("timestampNTZFormat", TIMESTAMP_TEXT_FORMAT).option("mode", "FAILFAST")
            .csv(path))
    return _text_columns(marked, lambda c: F.when(c.startswith(CSV_ESCAPE), F.substring(c, 2, 2**31 - 1)).otherwise(c))


def write_jsonl(df: DataFrame, path: str) -> None:
    df.write.option("timestampNTZFormat", TIMESTAMP_TEXT_FORMAT).option("ignoreNullFields", False).json(path)


def read_jsonl(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (spark.read.schema(schema).option("timestampNTZFormat", TIMESTAMP_TEXT_FORMAT)
            .option("mode", "FAILFAST").json(path))


def matching_rows(original: DataFrame, reread: DataFrame) -> DataFrame:
    """Rows of ``reread`` that pair one-to-one with an equal row of ``original``.

    Both sides are counted per distinct row (NULL equal to NULL) and joined;
    each distinct row contributes the smaller of its two counts.
    """
    cols = original.columns
    a = original.groupBy(*cols).agg(F.count(F.lit(1)).alias("__a"))
    b = reread.groupBy(*cols).agg(F.count(F.lit(1)).alias("__b"))
    cond = [a[c].eqNullSafe(b[c]) for c in cols]
    joined = a.join(b, cond, "inner")
    return joined.agg(F.coalesce(F.sum(F.least("__a", "__b")), F.lit(0)).alias("rows_matching"))


def roundtrip(spark: SparkSession, df: DataFrame, out_dir: str) -> DataFrame:
    """Write ``df`` as csv, jsonl and parquet, read each back, and count exact matches."""
    staged = write_table(df, f"{out_dir}/input")
    written = staged.count()
    results = []
    write_csv(staged, f"{out_dir}/csv")
    results.append(("csv", read_csv(spark, f"{out_dir}/csv", LONG_TEXT_SCHEMA)))
    write_jsonl(staged, f"{out_dir}/jsonl")
    results.append(("jsonl", read_jsonl(spark, f"{out_dir}/jsonl", LONG_TEXT_SCHEMA)))
    staged.write.parquet(f"{out_dir}/parquet")
    results.append(("parquet", spark.read.schema(LONG_TEXT_SCHEMA).parquet(f"{out_dir}/parquet")))
    rows = []
    for fmt, back in results:
        rows.append((fmt, written, matching_rows(staged, back).first()["rows_matching"]))
    return spark.createDataFrame(rows, "format string, rows_written bigint, rows_matching bigint")


def long_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export long texts to csv, jsonl and parquet and check that every row comes back unchanged."""
    out = new_run_dir(spark, "long_text_roundtrip")
    return roundtrip(spark, _texts(spark, tables_dir).select("id", "label", "long_text", "created_date"), out)


# ---------------------------------------------------------------- literal paths


def literal_path(path: str) -> str:
    """Escape glob characters so that a reader takes ``path`` literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def write_and_read_literal(spark: SparkSession, df: DataFrame, parent: str, folders) -> DataFrame:
    """Write ``df`` to each literally named folder and count the rows read back from it."""
    rows = []
    for name in folders:
        path = f"{parent}/{name}"
        df.write.parquet(path)
        rows.append((name, spark.read.parquet(literal_path(path)).count()))
    return spark.createDataFrame(rows, "folder string, rows_read bigint")


def literal_path_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the long texts to six awkwardly named folders and read each back literally."""
    out = new_run_dir(spark, "literal_path_read")
    return write_and_read_literal(spark, _texts(spark, tables_dir), out, LITERAL_FOLDERS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

BOUNDED_CAST_SQL = """
SELECT id, substr(label, 1, 50) AS label_50, substr(long_text, 1, 8000) AS text_8000,
       CAST(length(long_text) AS BIGINT) AS full_length
FROM long_texts
"""

COLUMN_CHECKS_SQL = """
SELECT 'label' AS column_name, count(*) FILTER (WHERE label IS NULL) AS null_count,
       count(*) FILTER (WHERE label = '') AS empty_count,
       count(*) FILTER (WHERE length(label) > 0 AND regexp_full_match(label, '[ \t\r\n]+')) AS blank_count,
       count(*) FILTER (WHERE length(label) > 50) AS over_length, CAST(max(length(label)) AS BIGINT) AS max_length
FROM long_texts
UNION ALL
SELECT 'long_text', count(*) FILTER (WHERE long_text IS NULL), count(*) FILTER (WHERE long_text = ''),
       count(*) FILTER (WHERE length(long_text) > 0 AND regexp_full_match(long_text, '[ \t\r\n]+')),
       0, CAST(max(length(long_text)) AS BIGINT)
FROM long_texts
"""


ROUNDTRIP_SQL = """
SELECT f AS format, (SELECT count(*) FROM long_texts) AS rows_written, (SELECT count(*) FROM long_texts) AS rows_matching
FROM (VALUES ('csv'), ('jsonl'), ('parquet')) t(f)
"""

LITERAL_PATH_SQL = """
SELECT f AS folder, (SELECT count(*) FROM long_texts) AS rows_read
FROM (VALUES ('(hello world)'), ('[backup]'), ('`[backup]`'), ('hello world space'), ('test%test'),
             ('folder%20to%20workspace')) t(f)
"""
