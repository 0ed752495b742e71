"""Shared pieces of the reference SQL that states what each job returns.

The SQL is written for DuckDB over the workspace tables registered as views
under their own names.  It is a second, independent statement of each job's
result, used by the tests; the jobs themselves never run it.
"""

from __future__ import annotations


def dept_key(column: str = "department") -> str:
    """Department under the workspace collation: lower case, trailing spaces removed."""
    return f"lower(regexp_replace({column}, ' +$', ''))"


def xml_attr_escape(expr: str) -> str:
    return f"replace(replace(replace(replace({expr}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '\"', '&quot;')"


def xml_text_escape(expr: str) -> str:
    return f"replace(replace(replace({expr}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


def xml_attr(name: str, expr: str) -> str:
    return f"coalesce(' {name}=\"' || {xml_attr_escape(expr)} || '\"', '')"


def xml_elem(name: str, expr: str) -> str:
    return f"('<{name}>' || {xml_text_escape(expr)} || '</{name}>')"


def truncated_mean(column: str, scale: int) -> str:
    """Exact mean of a non-negative decimal column with ``scale`` decimals, truncated to 6."""
    return (
        f"CASE WHEN count({column}) > 0 THEN "
        f"((CAST(sum({column}) * {10 ** scale} AS HUGEINT) * {10 ** (6 - scale)} // count({column}))"
        f"::DECIMAL(38,0) * 0.000001::DECIMAL(7,6)) END"
    )


def latest_rows(table: str, key: str, order: str) -> str:
    """CTE bodies ``d``/``c``/``cur``: distinct rows, latest candidates, single-version keys."""
    return (
        f"d AS (SELECT DISTINCT * FROM {table} WHERE {key} IS NOT NULL), "
        f"c AS (SELECT * FROM d QUALIFY rank() OVER (PARTITION BY {key} ORDER BY {order}) = 1), "
        f"cur AS (SELECT * FROM c QUALIFY count(*) OVER (PARTITION BY {key}) = 1)"
    )


CURRENT_STAFF_CTE = "WITH " + latest_rows("staff", "id", "loaded_at DESC, batch_id DESC")
