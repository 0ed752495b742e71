"""Script message log (``message_log``) jobs: run summaries, lost-message gaps
and generated message tables.

Scripts print numbered messages; the log table holds one row per printed
message with its run, sequence number, time, severity (0 print, 10 warning,
16 error) and error code.  Messages may arrive twice or out of order; rows
equal in ``(run_id, seq)`` are copies of one message.  Run sizes are heavily
skewed, so every per-run aggregate combines on the map side before the
shuffle and no job gathers a run's messages in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.tsql import isnull_typed
from tablewright.operators import generate
from tablewright.sources.tables import load

SUMMARY_COLUMNS = ["run_id", "seq", "logged_at", "severity", "code"]


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "message_log")


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per (run_id, seq): redelivered copies collapse (map-side)."""
    return log.select(*SUMMARY_COLUMNS).dropDuplicates(["run_id", "seq"])


def run_summary(messages: DataFrame) -> DataFrame:
    """Per run: counts by severity, first error code, last seq, time span, outcome.

    Every aggregate has a fixed-width buffer (``min_by`` over an int and a
    long included), so Spark plans a hash aggregate with partial aggregation.
    """
    sev = F.col("severity")
    is_error = sev > 10
    agg = messages.groupBy("run_id").agg(
        F.count("seq").alias("messages"),
        F.count_if((sev >= 1) & (sev <= 10)).alias("warnings"),
        F.count_if(is_error).alias("errors"),
        F.min_by("code", F.when(is_error, F.col("seq"))).alias("first_error_code"),
        F.max("seq").alias("last_seq"),
        F.min("logged_at").alias("started_at"),
        F.max("logged_at").alias("ended_at"),
    )
    return agg.select(
        "run_id", "messages", "warnings", "errors", F.col("first_error_code").cast("int"), "last_seq",
        "started_at", "ended_at", F.when(F.col("errors") > 0, "failed").otherwise("succeeded").alias("outcome"),
    )


def message_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise each script run's messages."""
    return run_summary(distinct_messages(_log(spark, tables_dir)))


GAP_BLOCK = 100_000


def sequence_gaps(log: DataFrame, block: int = GAP_BLOCK) -> DataFrame:
    """Maximal ranges of sequence numbers 1..max(seq) missing from each run.

    Numbers are compared with the one before them inside blocks of ``block``
    numbers, so a large run spreads over many tasks.  Each block's first
    number is then compared with the last one of the run's block before it,
    which takes one row per block.
    """
    seqs = log.where(F.col("seq") >= 1).select("run_id", "seq", F.floor(F.col("seq") / block).alias("__block"))
    inside = seqs.withColumn("__before", F.lag("seq").over(Window.partitionBy("run_id", "__block").orderBy("seq")))
    ends = seqs.groupBy("run_id", "__block").agg(F.min("seq").alias("seq"), F.max("seq").alias("__last"))
    between = ends.withColumn("__before", F.lag("__last", 1, 0).over(Window.partitionBy("run_id").orderBy("__block")))
    steps = inside.select("run_id", "seq", "__before").unionByName(between.select("run_id", "seq", "__before"))
    return steps.where(F.col("seq") - F.col("__before") > 1).select(
        "run_id", (F.col("__before") + 1).alias("gap_start"), (F.col("seq") - 1).alias("gap_end"),
        (F.col("seq") - F.col("__before") - 1).alias("missing"),
    )


def message_sequence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost messages of each run as ranges of missing sequence numbers."""
    return sequence_gaps(_log(spark, tables_dir))


def message_gen_log(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A numbered, GUID-tagged message table with one row per logged message."""
    n = _log(spark, tables_dir).count()
    return generate.message_log(spark, n, seed=seed)


def message_gen_sparse_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows with buckets and periodic NULLs, one per logged message."""
    n = _log(spark, tables_dir).count()
    return generate.sparse_labels(spark, n)


# Text that replaces a NULL label text; it keeps the column's text type.
NULL_TEXT_FALLBACK = "(none)"


def sparse_label_nulls(labels: DataFrame) -> DataFrame:
    """Rows whose text is NULL, with the NULL replaced by a fallback of the same type."""
    nulls = labels.where(F.col("nullable_text").isNull())
    filled = isnull_typed(F.col("nullable_text"), F.lit(NULL_TEXT_FALLBACK), "string")
    return nulls.select("id", "bucket", filled.alias("filled_text"))


def message_sparse_label_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter generated sparse labels on NULL and fill the text."""
    return sparse_label_nulls(message_gen_sparse_labels(spark, tables_dir))


# ---------------------------------------------------------------- recurring patterns

_GUID = "[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}"


def patterns(log: DataFrame) -> DataFrame:
    """Messages grouped by their text with GUIDs and numbers replaced by placeholders.

    Messages are first grouped per pattern and run, so that a pattern printed
    by every run is counted in parallel.
    """
    text = F.regexp_replace(F.regexp_replace("message", _GUID, "<guid>"), "[0-9]+", "<n>")
    per_run = log.dropDuplicates(["run_id", "seq"]).groupBy(text.alias("pattern"), "run_id").agg(
        F.count(F.lit(1)).alias("messages"), F.max("severity").alias("max_severity"),
        F.min("logged_at").alias("first_logged_at"), F.max("logged_at").alias("last_logged_at"))
    return per_run.groupBy("pattern").agg(
        F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("runs"), F.max("max_severity").alias("max_severity"),
        F.min("first_logged_at").alias("first_logged_at"), F.max("last_logged_at").alias("last_logged_at"))


def message_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recurring message patterns of all script runs."""
    return patterns(_log(spark, tables_dir))


# ---------------------------------------------------------------- waits between messages

# A pause longer than this between consecutive messages counts as a wait.
WAIT_THRESHOLD_SECONDS = 5


def run_waits(log: DataFrame, threshold_seconds: int = WAIT_THRESHOLD_SECONDS) -> DataFrame:
    """Per run: intervals between consecutive messages, the longest one and how many exceed a threshold.

    Consecutive means sequence numbers s and s + 1, both present.  Pairs are
    formed with an equi-join on (run_id, seq + 1), which shuffles on the pair
    and so spreads a long run over many tasks, instead of a per-run window.
    """
    messages = log.select("run_id", "seq", "logged_at").dropDuplicates(["run_id", "seq"])
    nxt = messages.select("run_id", (F.col("seq") - 1).alias("seq"), F.col("logged_at").alias("__next_at"))
    pairs = messages.join(nxt, ["run_id", "seq"])
    micros = F.timestamp_diff("MICROSECOND", F.col("logged_at"), F.col("__next_at"))
    wait = (micros.cast("decimal(20,0)") / F.lit(1000000)).cast("decimal(18,6)")
    return pairs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.max(wait).alias("longest_wait_seconds"),
        F.count_if(wait > threshold_seconds).alias("waits_over_threshold"),
    )


def message_run_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waits between consecutive messages of each script run, to find runs that stall."""
    return run_waits(_log(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

RUN_SUMMARY_SQL = """
WITH m AS (SELECT DISTINCT ON (run_id, seq) run_id, seq, logged_at, severity, code FROM message_log)
SELECT run_id, count(seq) AS messages,
       count(*) FILTER (WHERE severity BETWEEN 1 AND 10) AS warnings,
       count(*) FILTER (WHERE severity > 10) AS errors,
       CAST(arg_min(code, seq) FILTER (WHERE severity > 10) AS INTEGER) AS first_error_code,
       max(seq) AS last_seq, min(logged_at) AS started_at, max(logged_at) AS ended_at,
       CASE WHEN count(*) FILTER (WHERE severity > 10) > 0 THEN 'failed' ELSE 'succeeded' END AS outcome
FROM m GROUP BY run_id
"""

SEQUENCE_GAPS_SQL = """
WITH s AS (SELECT DISTINCT run_id, seq FROM message_log WHERE seq >= 1),
l AS (SELECT run_id, seq, lag(seq, 1, 0) OVER (PARTITION BY run_id ORDER BY seq) AS prev FROM s)
SELECT run_id, prev + 1 AS gap_start, seq - 1 AS gap_end, seq - prev - 1 AS missing FROM l WHERE seq - prev > 1
"""

GEN_LOG_SQL = """
WITH g AS (SELECT range AS seq, upper(md5('42:message:' || range)) AS h FROM range(0, (SELECT count(*) FROM message_log)))
SELECT seq, substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-'
       || substr(h, 21, 12) AS guid,
       'Message ' || seq || ': ' || substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-'
       || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS message
FROM g
"""

SPARSE_LABELS_SQL = """
SELECT range AS id, 'row-' || range AS label, range % 17 AS bucket,
       CASE WHEN range % 11 <> 0 THEN 'value-' || (range % 100) END AS nullable_text
FROM range(1, (SELECT count(*) + 1 FROM message_log))
"""

SPARSE_LABEL_NULLS_SQL = """
SELECT range AS id, range % 17 AS bucket, '(none)' AS filled_text
FROM range(1, (SELECT count(*) + 1 FROM message_log)) WHERE range % 11 = 0
"""


RUN_WAITS_SQL = """
WITH m AS (SELECT DISTINCT ON (run_id, seq) run_id, seq, logged_at FROM message_log),
p AS (SELECT a.run_id, CAST(epoch_us(b.logged_at) - epoch_us(a.logged_at) AS DECIMAL(20,0)) / 1000000 AS w
      FROM m a JOIN m b ON a.run_id = b.run_id AND b.seq = a.seq + 1)
SELECT run_id, count(*) AS intervals, CAST(max(w) AS DECIMAL(18,6)) AS longest_wait_seconds,
       count(*) FILTER (WHERE w > 5) AS waits_over_threshold
FROM p GROUP BY run_id
"""

MESSAGE_PATTERNS_SQL = f"""
WITH m AS (SELECT DISTINCT ON (run_id, seq) * FROM message_log)
SELECT regexp_replace(regexp_replace(message, '{_GUID}', '<guid>', 'g'), '[0-9]+', '<n>', 'g') AS pattern,
       count(*) AS messages, count(DISTINCT run_id) AS runs, max(severity) AS max_severity,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM m GROUP BY 1
"""
