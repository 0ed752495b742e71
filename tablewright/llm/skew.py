"""Joins whose keys may be very unevenly spread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SHARE = 1000


def lookup(rows: DataFrame, table: DataFrame, key: list[str], weight: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per key and in ``weight`` its number of ``rows``.

    A key that holds over a thousandth of all rows would overload the task it is dealt to.  There are fewer than
    a thousand such keys, so they are broadcast; only the others are dealt by key.  ``table`` is read
    several times and should be a written one.
    """
    limit = (table.agg(F.sum(weight)).first()[0] or 0) // _SHARE
    frequent = F.broadcast(table.where(F.col(weight) > limit))
    others = rows.join(frequent.select(*key), key, "left_anti").join(table.where(F.col(weight) <= limit), key)
    return rows.join(frequent, key).unionByName(others)
