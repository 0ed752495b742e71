"""Current versions of keyed rows delivered in batches.

Loads deliver the same key several times: exact repeats, re-sends with a
later load time, and occasionally conflicting rows at the same load time.
``latest_versions`` splits a delivery into the rows to keep (one per key) and
the conflicting rows to quarantine:

1. The latest version per key is found with a hash aggregate over a single
   decimal that orders versions.  Partial aggregation runs before the shuffle,
   so a hot key costs one row per map partition.
2. The rows at that version are selected with a merge join on the key; the
   aggregated side has one row per key, and adaptive execution splits a
   skewed key on the other side.  The maxima are never broadcast: their number
   grows with the table, and compressed they look far smaller than they are.
3. Exact repeats among those candidates are removed with ``dropDuplicates``
   (map-side combine, so copies of a hot key collapse before the shuffle).
4. Keys whose candidates are all equal keep that row; the others go to the
   quarantine with every candidate.  Candidates are few per key, so they
   are counted with a window over the key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.tsql import micros_since_epoch

_VERSION = "__version"
_TOP = "__top_version"
_COUNT = "__candidates"


@dataclass
class VersionSplit:
    kept: DataFrame
    conflicts: DataFrame
    conflict_keys: DataFrame  # key and the conflicting latest version
    counted: DataFrame  # distinct candidates with the candidate count of their key
    key: str

    def staged(self, path: str) -> "VersionSplit":
        """Write the candidates once to ``path`` and split from the written table.

        Jobs that write both the kept rows and the quarantine then compute the
        versions once instead of once per output, and the written table cuts
        the lineage.
        """
        self.counted.write.parquet(path)
        return _split(self.counted.sparkSession.read.schema(self.counted.schema).parquet(path), self.key,
                      [c for c in self.counted.columns if c not in (_TOP, _COUNT)])

    def conflicts_as_delivered(self, delivered: DataFrame, key: str, time_col: str,
                               tiebreak_col: str | None = None) -> DataFrame:
        """Delivered rows (repeats kept) that belong to a conflicting latest version."""
        versioned = delivered.withColumn(_VERSION, version_order(time_col, tiebreak_col))
        return versioned.join(self.conflict_keys, on=key, how="inner").where(
            F.col(_VERSION) == F.col(_TOP)
        ).select(*delivered.columns)


def version_order(time_col: str, tiebreak_col: str | None = None) -> Column:
    """One decimal that orders (time, tiebreak) lexicographically.

    Wall-clock microseconds take the high digits and the tiebreak, shifted to
    be non-negative, the low twenty digits.  A decimal buffer keeps the
    aggregate on the hash path, which a struct would not.
    """
    # A row without a time is older than any other.
    micros = F.coalesce(micros_since_epoch(time_col), F.lit(-(10**17))).cast("decimal(38,0)")
    if tiebreak_col is None:
        return micros
    # Likewise for a row without a tiebreak: the others start at 1.
    shifted = F.coalesce(
        F.col(tiebreak_col).cast("decimal(38,0)") + F.lit("9223372036854775809").cast("decimal(38,0)"), F.lit(0))
    return (micros * F.lit(str(10**20)).cast("decimal(38,0)") + shifted).cast("decimal(38,0)")


def latest_versions(df: DataFrame, key: str, time_col: str, tiebreak_col: str | None = None) -> VersionSplit:
    """Split ``df`` into the kept latest row per key and the conflicting rows.

    Rows with a NULL key are neither kept nor counted as conflicts; callers
    that need them quarantine them separately.  Only the join moves whole
    rows, and it sends none of them through the driver.  Exact repeats
    are removed among the candidates only, after the join has cut the rows
    down to the latest version of each key.
    """
    columns = df.columns
    versioned = df.where(F.col(key).isNotNull()).withColumn(_VERSION, version_order(time_col, tiebreak_col))
    top = versioned.groupBy(key).agg(F.max(_VERSION).alias(_TOP))
    candidates = (
        versioned.join(top.hint("merge"), on=key, how="inner")
        .where(F.col(_VERSION) == F.col(_TOP))
        .select(*columns, _TOP)
        .dropDuplicates()
    )
    # Candidates are few per key (one unless versions conflict), so counting
    # them with a window over the key is cheap and keeps a single pipeline.
    counted = candidates.withColumn(_COUNT, F.count(F.lit(1)).over(Window.partitionBy(key)))
    return _split(counted, key, columns)


def _split(counted: DataFrame, key: str, columns: list[str]) -> VersionSplit:
    return VersionSplit(
        kept=counted.where(F.col(_COUNT) == 1).select(*columns),
        conflicts=counted.where(F.col(_COUNT) > 1).select(*columns),
        conflict_keys=counted.where(F.col(_COUNT) > 1).select(key, _TOP).distinct(),
        counted=counted,
        key=key,
    )


def current_staff(staff: DataFrame) -> DataFrame:
    """Current employees: per id the row with the latest load time, then the
    highest batch; exact repeats count once; ids whose remaining rows differ
    are left out."""
    return latest_versions(staff, "id", "loaded_at", "batch_id").kept
