"""Who held which role from when to when, as the user documents tell it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.plans.users import METADATA_SQL, USERS_SQL, metadata, users
from tablewright.sources.tables import load


def role_periods(docs: DataFrame) -> DataFrame:
    """Periods in which a user held a role: (user_id, role_name, valid_from, valid_to, mentions).

    Documents may arrive in any order and more than once.  Each mention of a user tells all their roles at its event
    time; of several at one time the one received last counts.  A period lasts from the first mention that lists the role
    to the next one that does not, and has no end while the role is held.  Mentions without a user, a time or a
    list of roles tell nothing.
    """
    times = metadata(docs).where(F.col("event_time").isNotNull()).select("doc_id", "event_time", "received_at").dropDuplicates(["doc_id"])
    told = users(docs).where(F.col("user_id").isNotNull() & F.col("roles").isNotNull()).join(times, "doc_id")
    # One state per user and time: repeats and corrections are reduced before any ordering.
    states = told.groupBy("user_id", "event_time").agg(
        F.max_by("roles", F.struct("received_at", "doc_id", "position")).alias("roles"))
    by_time = Window.partitionBy("user_id").orderBy("event_time")
    numbered = states.withColumn("nth", F.row_number().over(by_time)).withColumn("next_time", F.lead("event_time").over(by_time))
    held = numbered.select("user_id", "event_time", "nth", "next_time", F.explode(F.array_distinct("roles")).alias("role_name")).where(
        F.col("role_name").isNotNull())
    # Mentions without a gap between them keep their distance to the role's own numbering.
    run = F.col("nth") - F.row_number().over(Window.partitionBy("user_id", "role_name").orderBy("nth"))
    return held.withColumn("run", run).groupBy("user_id", "role_name", "run").agg(
        F.min("event_time").alias("valid_from"), F.max_by("next_time", "nth").alias("valid_to"), F.count(F.lit(1)).alias("mentions"),
    ).drop("run")


def user_role_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role periods of all users, for access reviews."""
    return role_periods(load(spark, tables_dir, "user_docs"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ROLE_PERIODS_SQL = f"""
WITH us AS (SELECT DISTINCT * FROM ({USERS_SQL})), meta AS (SELECT DISTINCT ON (doc_id) * FROM ({METADATA_SQL})),
m AS (SELECT user_id, event_time, roles FROM us JOIN meta USING (doc_id)
      WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND roles IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id, event_time ORDER BY received_at DESC, doc_id DESC, position DESC) = 1),
n AS (SELECT *, lag(roles) OVER w AS before, lead(event_time) OVER w AS next_time FROM m WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
r AS (SELECT DISTINCT user_id, event_time, next_time, role_name, coalesce(list_contains(before, role_name), false) AS goes_on
      FROM (SELECT *, unnest(roles) AS role_name FROM n) WHERE role_name IS NOT NULL),
p AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY user_id, role_name ORDER BY event_time) AS period FROM r)
SELECT user_id, role_name, min(event_time) AS valid_from,
       CASE WHEN count(next_time) = count(*) THEN max(next_time) END AS valid_to, count(*) AS mentions
FROM p GROUP BY user_id, role_name, period
"""
