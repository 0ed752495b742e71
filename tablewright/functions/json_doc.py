"""Strict JSON document reading on Spark's variant type.

A document is *valid* when it is exactly one JSON object, with optional white
space around it.  ``try_parse_json`` alone accepts trailing content, so the
document is parsed inside a two-element array that ends with a sentinel
string: a truncated document fails to parse, and a document with trailing
values, or one that closes the wrapper early, moves or drops the sentinel.

Numbers keep their spelling (``1.50`` stays ``1.50``): each well-formed number
token is quoted before the parse, so that it is read as text.  A malformed
number stays as it is and fails the parse.  Of a repeated key the last value
counts.

Scalar lookups follow ``JSON_VALUE``: the text of a string, number or boolean,
with escapes decoded; NULL for a missing path, JSON null, objects and arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.tsql import col_of

# Marker placed after the document inside the wrapper array.
SENTINEL = "␞ tablewright end of document ␞"

# Marks numbers that are quoted for reading only.
_MARK = "\u241f"

# What precedes a number (strings are skipped whole), then the number, which is neither followed by more of
# a number nor used as a key.
_NUMBER = (
    r'\G((?:[^"\-0-9]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r'(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?+[0-9]++)?+)(?![0-9.eE+\-]|\s*+:)'
)


def _vget(v: Column, path: str, type_name: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_name)


def with_document(df: DataFrame, text, out: str = "__doc") -> DataFrame:
    """Add ``out``: the document as a variant when it is exactly one JSON object, else NULL.

    The parse sits behind ``explode``, which filters on the document cannot
    pass, so each document is parsed once however many fields are read.  The
    session is set to accept repeated keys.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = col_of(text)
    quoted = F.regexp_replace(text, F.lit(_NUMBER), F.lit('$1"$2"'))
    wrapped = F.try_parse_json(F.concat(F.lit("["), quoted, F.lit(f',"{SENTINEL}"]')))
    w = F.col("__wrapped")
    ok = (
        # The wrapper parsed with the sentinel second and nothing after it ...
        (_vget(w, "$[1]", "string") == F.lit(SENTINEL))
        & _vget(w, "$[2]").isNull()
        # ... so the first element is the whole document; it is an object
        # exactly when the document's first non-blank character opens one.
        & text.rlike("^[ \t\r\n]*[{]")
    )
    parsed = df.select("*", F.explode(F.array(wrapped)).alias("__wrapped"))
    return parsed.withColumn(out, F.when(ok, _vget(w, "$[0]"))).drop("__wrapped")


def as_strings(text, schema: str) -> Column:
    """Read a document by ``schema``, in which a string may stand for any value.

    Objects and arrays read so keep their key order and, after ``written_numbers``, the spelling of their numbers.
    """
    return F.from_json(F.regexp_replace(col_of(text), F.lit(_NUMBER), F.lit(f'$1"{_MARK}$2"')), schema)


def written_numbers(text) -> Column:
    """Text from ``as_strings`` with its numbers as they stand in the document."""
    return F.regexp_replace(col_of(text), f'"{_MARK}([^"]*)"', "$1")


def is_container(v, path: str) -> Column:
    """True when the value at ``path`` is an object or an array."""
    v = col_of(v)
    return _vget(v, path, "map<string,variant>").isNotNull() | _vget(v, path, "array<variant>").isNotNull()


def scalar_text(v, path: str) -> Column:
    """Text of the scalar at ``path``; NULL when missing, null or a container."""
    v = col_of(v)
    return F.when(~is_container(v, path), _vget(v, path, "string"))


def array_at(v, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; NULL when not an array."""
    return _vget(col_of(v), path, "array<variant>")


def object_text_map(v, path: str) -> Column:
    """The object at ``path`` as a map of key to scalar text.

    An empty object gives an empty map; a missing path, null or a non-object
    gives NULL; values that are themselves objects or arrays map to NULL.
    """
    m = _vget(col_of(v), path, "map<string,variant>")
    return F.transform_values(
        m,
        lambda _k, x: F.when(
            F.try_variant_get(x, "$", "map<string,variant>").isNull()
            & F.try_variant_get(x, "$", "array<variant>").isNull(),
            F.try_variant_get(x, "$", "string"),
        ),
    )
