"""User document (``user_docs``) jobs: shredding users, roles and metadata.

Each document holds a ``users`` array and a ``metadata`` object.  Documents
are parsed once into a variant (``functions.json_doc``); arrays are turned
into rows with ``posexplode``, so one large document spreads over the
output like any other row and nothing is gathered per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.json_doc import array_at, as_strings, is_container, scalar_text, with_document, written_numbers
from tablewright.functions.tsql import iso8601_to_utc_second
from tablewright.sources.sinks import write_outputs, write_table
from tablewright.sources.tables import load, new_run_dir


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "user_docs")


def parsed_docs(docs: DataFrame) -> DataFrame:
    """Rows whose body is one JSON object, with ``__doc`` the parsed variant; stored ones are not parsed again."""
    return (docs if "__doc" in docs.columns else with_document(docs, "body")).where(F.col("__doc").isNotNull())


def user_rows(docs: DataFrame) -> DataFrame:
    """One row per element of ``$.users`` with the element as ``__u``.

    ``__written`` holds the texts of its roles, for documents with an object or array
    among the roles; in all others it is NULL, as scalars need no second reading.
    """
    parsed = parsed_docs(docs)
    elements = array_at(F.col("__doc"), "$.users")
    nested = F.exists(elements, lambda u: F.exists(array_at(u, "$.roles"), lambda role: is_container(role, "$")))
    written = F.when(nested, as_strings("body", "users array<struct<roles: array<string>>>")["users"]["roles"])
    return parsed.select("doc_id", "received_at", written.alias("__all"), F.posexplode(elements).alias("position", "__u")).select(
        "doc_id", "received_at", "position", "__u", F.get("__all", F.col("position")).alias("__written"))


def role_texts() -> Column:
    """The texts of the roles in ``__u``: a string's content, anything else as written; NULL without a list of roles."""
    return F.transform(array_at(F.col("__u"), "$.roles"), lambda role, i: F.when(
        is_container(role, "$"), written_numbers(F.get("__written", i))).otherwise(F.try_variant_get(role, "$", "string")))


def users(docs: DataFrame) -> DataFrame:
    u = F.col("__u")
    return user_rows(docs).select(
        "doc_id",
        F.col("position").cast("int").alias("position"),
        scalar_text(u, "$.id").try_cast("bigint").alias("user_id"),
        scalar_text(u, "$.name").alias("user_name"),
        scalar_text(u, "$.email").alias("email"),
        scalar_text(u, "$.active").alias("is_active"),
        role_texts().alias("roles"),
    )


def user_json_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user of each valid document."""
    return users(_docs(spark, tables_dir))


def user_roles(docs: DataFrame) -> DataFrame:
    u = F.col("__u")
    rows = user_rows(docs).select(
        "doc_id",
        scalar_text(u, "$.id").try_cast("bigint").alias("user_id"),
        scalar_text(u, "$.name").alias("user_name"),
        F.explode(role_texts()).alias("role_name"),
    )
    return rows


def user_json_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (user, role) pair; users without roles drop out."""
    return user_roles(_docs(spark, tables_dir))


def metadata(docs: DataFrame) -> DataFrame:
    parsed = parsed_docs(docs)
    d = F.col("__doc")
    stamp = scalar_text(d, "$.metadata.timestamp")
    return parsed.select(
        "doc_id", "received_at", stamp.alias("meta_timestamp"), scalar_text(d, "$.metadata.version").alias("version"),
        iso8601_to_utc_second(stamp).alias("event_time"),
    )


def user_json_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata timestamp and version of each valid document, with a whole-second UTC time."""
    return metadata(_docs(spark, tables_dir))


def active_users(docs: DataFrame) -> DataFrame:
    u = F.col("__u")
    rows = user_rows(docs)
    return rows.where(scalar_text(u, "$.active") == "true").select(
        "doc_id",
        scalar_text(u, "$.id").try_cast("bigint").alias("user_id"),
        scalar_text(u, "$.name").alias("user_name"),
        scalar_text(u, "$.email").alias("email"),
    )


def user_json_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users marked active (boolean true or the text "true")."""
    return active_users(_docs(spark, tables_dir))


def role_counts(docs: DataFrame) -> DataFrame:
    """Per role: distinct users holding it and total mentions, in one pass.

    Pairs are first counted per (role, user) with map-side combine, then per
    role: the number of non-NULL users is the distinct holder count and the
    sum of pair counts is the mention count.  A role held by a third of all
    users still aggregates in parallel.
    """
    pairs = user_roles(docs).groupBy("role_name", "user_id").agg(F.count(F.lit(1)).alias("__n"))
    return pairs.groupBy("role_name").agg(
        F.count("user_id").alias("users"), F.sum("__n").alias("mentions")
    )


def user_role_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count distinct holders and mentions of every role."""
    return role_counts(_docs(spark, tables_dir))


def docs_load(spark: SparkSession, docs: DataFrame, out_dir: str) -> DataFrame:
    """Validate documents, quarantine bad ones and write the four shredded tables.

    The documents are stored parsed, so all outputs come from one parse of each.
    """
    parsed = write_table(with_document(docs, "body"), f"{out_dir}/documents")
    good = parsed.where(F.col("__doc").isNotNull())
    return write_outputs(spark, out_dir, {
        "users": users(good),
        "roles": user_roles(good),
        "metadata": metadata(good),
        "active_users": active_users(good),
        "quarantine": parsed.where(F.col("__doc").isNull()).drop("__doc"),
    })


def user_docs_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load user documents into users, roles, metadata and active-user tables."""
    out = new_run_dir(spark, "user_docs_load")
    return docs_load(spark, _docs(spark, tables_dir), out)


# ---------------------------------------------------------------- directory

def directory(docs: DataFrame) -> DataFrame:
    """Each user's latest known state over all documents, late ones included.

    The document with the latest event time wins, then the one received last,
    then the higher doc_id and position.  The best mention is found per user
    and document first, which also makes repeated documents count once and
    spreads a user that most documents mention.
    """
    times = metadata(docs).select("doc_id", "event_time", "received_at").dropDuplicates(["doc_id"])
    fields = ["user_name", "email", "is_active", "roles"]
    mentions = users(docs).where(F.col("user_id").isNotNull())
    per_doc = mentions.groupBy("user_id", "doc_id").agg(F.max(F.struct("position", *fields)).alias("m")).join(times, "doc_id")
    latest = F.max(F.struct("event_time", "received_at", "doc_id", "m"))
    merged = per_doc.groupBy("user_id").agg(latest.alias("k"), F.count(F.lit(1)).alias("documents"))
    return merged.select("user_id", *[F.col(f"k.m.{f}") for f in fields], "k.event_time", "k.doc_id", "documents")


def user_directory_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the user directory, keyed by user, and a quarantine of unreadable documents."""
    out = new_run_dir(spark, "user_directory_load")
    docs = write_table(with_document(_docs(spark, tables_dir), "body"), f"{out}/documents")
    write_table(docs.where(F.col("__doc").isNull()).drop("__doc"), f"{out}/quarantine")
    return write_table(directory(docs), f"{out}/directory")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DOCS_CTE = """WITH p0 AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS j0 FROM user_docs),
p AS (SELECT * EXCLUDE (j0), CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM p0 WHERE json_type(j0) = 'OBJECT'),
u AS (SELECT doc_id, received_at, r.i AS position, json_extract(j, '$.users[' || r.i || ']') AS e
      FROM p, range(0::BIGINT, CASE WHEN json_type(j, '$.users') = 'ARRAY' THEN json_array_length(j, '$.users') ELSE 0 END::BIGINT) r(i))"""


def _s(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string({doc}, '{path}') END"


USERS_SQL = f"""{_DOCS_CTE}
SELECT doc_id, CAST(position AS INTEGER) AS position, TRY_CAST({_s('e', '$.id')} AS BIGINT) AS user_id,
       {_s('e', '$.name')} AS user_name, {_s('e', '$.email')} AS email, {_s('e', '$.active')} AS is_active,
       CASE WHEN json_type(e, '$.roles') = 'ARRAY' THEN json_extract_string(e, '$.roles[*]') END AS roles
FROM u
"""

ROLES_SQL = f"""{_DOCS_CTE}
SELECT doc_id, TRY_CAST({_s('e', '$.id')} AS BIGINT) AS user_id, {_s('e', '$.name')} AS user_name,
       unnest(json_extract_string(e, '$.roles[*]')) AS role_name
FROM u WHERE json_type(e, '$.roles') = 'ARRAY'
"""

ACTIVE_SQL = f"""{_DOCS_CTE}
SELECT doc_id, TRY_CAST({_s('e', '$.id')} AS BIGINT) AS user_id, {_s('e', '$.name')} AS user_name,
       {_s('e', '$.email')} AS email
FROM u WHERE {_s('e', '$.active')} = 'true'
"""

ROLE_COUNTS_SQL = f"""{_DOCS_CTE},
r AS (SELECT TRY_CAST({_s('e', '$.id')} AS BIGINT) AS user_id, unnest(json_extract_string(e, '$.roles[*]')) AS role_name
      FROM u WHERE json_type(e, '$.roles') = 'ARRAY')
SELECT role_name, count(DISTINCT user_id) AS users, count(*) AS mentions FROM r GROUP BY role_name
"""

METADATA_SQL = f"""{_DOCS_CTE}
SELECT doc_id, received_at, {_s('j', '$.metadata.timestamp')} AS meta_timestamp,
       {_s('j', '$.metadata.version')} AS version,
       date_trunc('second', (TRY_CAST(CASE WHEN regexp_matches({_s('j', '$.metadata.timestamp')},
                    '[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]+)?)?(Z|z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$')
                  THEN {_s('j', '$.metadata.timestamp')} ELSE {_s('j', '$.metadata.timestamp')} || 'Z' END
                  AS TIMESTAMPTZ) AT TIME ZONE 'UTC') + INTERVAL 500 MILLISECOND) AS event_time
FROM p
"""

DIRECTORY_SQL = f"""
WITH us AS ({USERS_SQL}), meta AS (SELECT DISTINCT ON (doc_id) * FROM ({METADATA_SQL})),
m AS (SELECT * FROM us JOIN meta USING (doc_id) WHERE user_id IS NOT NULL)
SELECT user_id, user_name, email, is_active, roles, event_time, doc_id,
       (SELECT count(DISTINCT x.doc_id) FROM m x WHERE x.user_id = m.user_id) AS documents
FROM m QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC NULLS LAST, received_at DESC, doc_id DESC,
                                  position DESC) = 1
"""
