"""Column expressions with T-SQL value semantics.

Spark's defaults differ from T-SQL in a handful of places that matter for
exact results: integer division and ``AVG`` truncate toward zero, ``CONCAT``
skips NULLs while ``+`` propagates them, ``REPLICATE`` and ``CHAR`` return
NULL for out-of-range arguments, ``FORMAT(x, 'N2')`` rounds halves away from
zero, ``CHOOSE`` returns NULL out of range and ``DATETIME2(0)`` rounds to the
second.  Every helper here is a built-in expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def concat_skip_nulls(*parts) -> Column:
    """``CONCAT(a, b, ..)``: a NULL part counts as empty text; never NULL."""
    return F.concat_ws("", *[col_of(p).cast("string") for p in parts])


def concat_propagate(*parts) -> Column:
    """``a + b + ..`` on text: NULL when any part is NULL."""
    return F.concat(*[col_of(p).cast("string") for p in parts])


def replicate(text, count, max_chars: int | None = None) -> Column:
    """``REPLICATE(s, n)``: NULL for a negative count, optionally capped."""
    text, count = col_of(text), col_of(count)
    out = F.when(count >= 0, F.repeat(text, count))
    if max_chars is not None:
        out = F.substring(out, 1, max_chars)
    return out


def char_code(code) -> Column:
    """``CHAR(n)``: the character with code n for 0..255, NULL otherwise."""
    code = col_of(code)
    return F.when((code >= 0) & (code <= 255), F.call_function("char", code))


def format_n2(value) -> Column:
    """``FORMAT(x, 'N2')``: halves rounded away from zero, comma thousands."""
    return F.format_number(F.round(col_of(value).cast("decimal(38,6)"), 2), 2)


def choose(index, *values) -> Column:
    """``CHOOSE(i, v1, v2, ..)``: 1-based pick, NULL when out of range."""
    return F.get(F.array(*[col_of(v) for v in values]), col_of(index) - 1)


def isnull_typed(value, fallback, data_type: DataType | str) -> Column:
    """``ISNULL(x, y)``: replace NULL, keeping the first argument's type."""
    return F.coalesce(col_of(value), col_of(fallback).cast(data_type))


def int_div(numerator, denominator) -> Column:
    """Integer ``/``: truncates toward zero; NULL on a zero or NULL divisor."""
    numerator, denominator = col_of(numerator), col_of(denominator)
    return F.when(denominator != 0, F.call_function("div", numerator, denominator))


def exact_mean_truncated(total, count, scale: int = 6) -> Column:
    """Exact ``total / count`` truncated toward zero to ``scale`` decimals.

    ``AVG`` of a decimal in T-SQL keeps at least six decimals and truncates.
    Spark's own decimal division rounds, which can carry into the last kept
    digit, so the quotient is split into an integer part and a remainder:
    both divisions are exact integer divisions.  NULL when ``count`` is 0.
    """
    total, count = col_of(total), col_of(count)
    whole = F.call_function("div", total, count)
    remainder = total - whole * count
    factor = 10 ** scale
    fraction = F.call_function("div", remainder * F.lit(factor), count)
    out_type = f"decimal(38,{scale})"
    value = whole.cast(out_type) + (fraction.cast(out_type) / F.lit(factor)).cast(out_type)
    return F.when(count > 0, value.cast(out_type))


def integer_mean_truncated(total, count) -> Column:
    """``AVG(int)``: integer mean truncated toward zero; NULL for no values."""
    return F.when(col_of(count) > 0, F.call_function("div", col_of(total), col_of(count)).cast("int"))


def micros_since_epoch(ts) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, zone free.

    Built from the calendar date and the time-of-day fields, which are read
    from a ``timestamp_ntz`` without any zone, so that the session time zone
    (and its daylight-saving gaps) cannot reorder values.
    """
    t = col_of(ts).cast("timestamp_ntz")
    days = F.unix_date(t.cast("date")).cast("long")
    seconds = F.extract(F.lit("SECOND"), t)
    return (
        days * F.lit(86400000000)
        + F.hour(t).cast("long") * F.lit(3600000000)
        + F.minute(t).cast("long") * F.lit(60000000)
        + (seconds * F.lit(1000000)).cast("long")
    )


def seconds_to_ntz(seconds) -> Column:
    """The wall-clock timestamp ``seconds`` after 1970-01-01."""
    return F.timestamp_add("SECOND", col_of(seconds), epoch_ntz())


def round_to_second(ts) -> Column:
    """``DATETIME2(0)``: round a wall-clock timestamp to the nearest second, halves up."""
    micros = micros_since_epoch(ts)
    seconds = F.floor((micros + F.lit(500000)) / F.lit(1000000))
    return seconds_to_ntz(seconds)


# Date, optionally with a time and a zone, in the extended or the basic ISO 8601 format.
_ISO8601 = (r"^(\d{4})-?(\d{2})-?(\d{2})(?:[Tt ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?)?"
            r"(?:[Zz]|([+-]\d{2})(?::?(\d{2}))?)?)?$")


def iso8601_to_utc_second(text) -> Column:
    """ISO 8601 text to a UTC wall-clock time rounded to the second.

    Text carrying ``Z`` or an offset is converted to UTC; text without one is taken as UTC already, and a date alone as its
    first second.  Unreadable text gives NULL.  The session time zone plays no part: the instant is read with an
    explicit zone and turned into epoch microseconds.
    """
    text = F.trim(col_of(text))

    def part(i: int, missing: str) -> Column:
        found = F.regexp_extract(text, _ISO8601, i)
        return F.when(found == "", missing).otherwise(found)

    written = F.concat(part(1, ""), F.lit("-"), part(2, ""), F.lit("-"), part(3, ""), F.lit("T"), part(4, "00"), F.lit(":"),
                       part(5, "00"), F.lit(":"), part(6, "00"), F.lit("."), F.substring(part(7, "0"), 1, 6), part(8, "+00"),
                       F.lit(":"), part(9, "00"))
    micros = F.unix_micros(F.when(text.rlike(_ISO8601), written.try_cast("timestamp")))
    return seconds_to_ntz(F.floor((micros + F.lit(500000)) / F.lit(1000000)))
