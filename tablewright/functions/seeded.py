"""Seeded, partition-independent random values.

T-SQL draws ``NEWID()`` afresh for every row and every run.  Reproducible
generators instead derive each value from ``md5(seed:salt:key)``: the same
seed gives the same rows whatever the partitioning or retry, and another
seed gives other values.  Everything is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.tsql import col_of


def _digest(seed, salt: str, key) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), col_of(key).cast("string")))


def seeded_guid(seed, salt: str, key) -> Column:
    """A 36-character upper-case GUID text: 8-4-4-4-12 hex digits."""
    h = F.upper(_digest(seed, salt, key))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def seeded_int(seed, salt: str, key, modulus: int) -> Column:
    """A uniform integer in ``[0, modulus)`` from 60 bits of the digest."""
    bits = F.conv(F.substring(_digest(seed, salt, key), 1, 15), 16, 10).cast("long")
    return F.pmod(bits, F.lit(modulus))
