"""Text helpers: the workspace collation, XML escaping and length checks.

The workspace's default collation compares text ignoring case and trailing
spaces, but not leading spaces or accents.  ``ci_key`` builds a plain string
key with that equality, which keeps grouping and joining on hash operators;
``collated`` returns the value under Spark's ICU collation for ordering.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.tsql import col_of

# Spark collation matching the workspace default: Unicode root order, case
# insensitive, trailing spaces ignored, accents significant.
DEFAULT_COLLATION = "UNICODE_CI_RTRIM"


def quoted(name: str) -> str:
    """A column name quoted for Spark, whatever brackets, dots, slashes or backticks it holds."""
    return "`" + name.replace("`", "``") + "`"


def rtrim_spaces(value) -> Column:
    """Remove trailing space characters (U+0020) only, as padding comparison does."""
    return F.regexp_replace(col_of(value), " +$", "")


def ci_key(value) -> Column:
    """Grouping key under the default collation: lower case, no trailing spaces."""
    return F.lower(rtrim_spaces(value))


def collated(value) -> Column:
    """The value under the default collation, for ordering and comparison."""
    return F.collate(col_of(value), DEFAULT_COLLATION)


def xml_escape_text(value) -> Column:
    """Escape element text: ``&``, ``<`` and ``>``."""
    v = col_of(value)
    v = F.replace(v, F.lit("&"), F.lit("&amp;"))
    v = F.replace(v, F.lit("<"), F.lit("&lt;"))
    return F.replace(v, F.lit(">"), F.lit("&gt;"))


def xml_escape_attr(value) -> Column:
    """Escape attribute text: ``&``, ``<``, ``>`` and ``"``."""
    return F.replace(xml_escape_text(value), F.lit('"'), F.lit("&quot;"))


def xml_attr(name: str, value) -> Column:
    """`` name="value"`` with the value escaped, or empty text when NULL."""
    return F.coalesce(F.concat(F.lit(f' {name}="'), xml_escape_attr(value), F.lit('"')), F.lit(""))


def xml_element(name: str, value, escape: bool = True) -> Column:
    """``<name>value</name>``, or NULL when the value is NULL."""
    body = xml_escape_text(value) if escape else col_of(value)
    return F.concat(F.lit(f"<{name}>"), body, F.lit(f"</{name}>"))


def code_points(value) -> Column:
    """Length in Unicode code points (CR and LF count one each)."""
    return F.length(col_of(value))


def is_blank(value) -> Column:
    """Non-empty text made only of spaces, tabs, CR and LF."""
    v = col_of(value)
    return (F.length(v) > 0) & v.rlike("^[ \t\r\n]+$")
