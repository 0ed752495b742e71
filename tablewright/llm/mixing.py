"""Mixing sources of documents to target weights by exact word budgets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.textwork import word_count
from tablewright.operators.numbering import number_rows
from tablewright.sources.tables import new_run_dir

_ROWS_PER_RANGE = 20_000


def water_level(sources: DataFrame, total: float) -> float:
    """The level at which ``least(cap, level * weight)`` over all sources sums to ``total``.

    Excess of the capped sources is shared again by weight until no source is above its cap.
    Only sums over the sources reach the driver.
    """
    level, capped = 0.0, -1
    while True:
        over = F.col("cap") <= F.lit(level) * F.col("weight")
        held, free, n = sources.agg(
            F.coalesce(F.sum(F.when(over, F.col("cap"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0)),
            F.count(F.when(over, 1)),
        ).first()
        if n == capped or not free:
            return level
        level, capped = (total - held) / free, n


def mixing_plan(docs: DataFrame, source_col: str, size: Column, key: Column,
                weights: Sequence[int], share: float, max_epochs: int) -> DataFrame:
    """One row per source: its size, target and the place in random order where its last epoch ends.

    Columns: source, source_size, target, epochs (whole passes), then ``cut_key`` and ``cut_size`` of
    the document in which the budget runs out and ``cut_words``, the words taken of it.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "mixing")
    docs.select(F.col(source_col).alias("source"), size.alias("size"), key.alias("key")).write.parquet(f"{run}/sizes")
    sizes = spark.read.parquet(f"{run}/sizes")

    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    pick = F.lit(list(weights))[(F.col("nth") % len(weights)).cast("int")]
    ranked = number_rows(totals, [F.col("source").asc_nulls_last()], out="nth", start=0)
    ranked.select("*", pick.alias("weight"), (F.col("source_size") * max_epochs).alias("cap")).write.parquet(f"{run}/sources")
    sources = spark.read.parquet(f"{run}/sources")
    words = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    level = water_level(sources, share * words)

    target = F.least(F.col("cap").cast("double"), F.lit(level) * F.col("weight"))
    budget = F.floor(target + 0.5)
    planned = sources.select(
        "source", "source_size", target.alias("target"),
        F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).alias("epochs"),
        F.when(F.col("source_size") > 0, budget % F.col("source_size")).otherwise(0).alias("rest"),
        F.ceil(F.col("rows") / _ROWS_PER_RANGE).alias("ranges"),
    )
    planned.write.parquet(f"{run}/planned")
    planned = spark.read.parquet(f"{run}/planned")

    # Random keys split a source into ranges of about equal rows; prefix sums over the ranges find
    # the one range where the budget ends, and only that range is sorted row by row.
    same = F.col("s.source").eqNullSafe(F.col("p.source"))
    place = F.floor((F.col("key") / float(2**63)) * F.col("ranges"))
    placed = (
        sizes.alias("s").join(planned.where("rest > 0").alias("p"), same)
        .select("p.source", "p.rest", "size", "key", place.alias("range"))
    )
    by_source = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ends = (
        placed.groupBy("source", "rest", "range").agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(by_source) - F.col("words"))
        .where("before < rest and before + words >= rest")
        .select("source", "range", "before")
    )
    # Repeats of one (key, size) are alike: they share what is left of the budget.
    groups = (
        placed.alias("r")
        .join(ends.alias("e"), F.col("r.source").eqNullSafe(F.col("e.source")) & (F.col("r.range") == F.col("e.range")))
        .select("r.source", "rest", "before", "key", "size")
        .groupBy("source", "rest", "before", "key", "size").agg(F.count(F.lit(1)).alias("alike"))
    )
    in_range = Window.partitionBy("source").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, 0)
    group_words = F.col("size") * F.col("alike")
    cuts = (
        groups.withColumn("to", F.col("before") + F.sum(group_words).over(in_range))
        .withColumn("left", F.col("rest") - (F.col("to") - group_words))
        .where((F.col("left") > 0) & (F.col("to") >= F.col("rest")))
        .select("source", F.col("key").alias("cut_key"), F.col("size").alias("cut_size"),
                F.floor(F.col("left") / F.col("alike")).alias("cut_words"))
    )
    (
        planned.alias("p").join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
        .select("p.source", "source_size", "target", "epochs", "cut_key", "cut_size", "cut_words")
        .write.parquet(f"{run}/plan")
    )
    return spark.read.parquet(f"{run}/plan")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[int] = (5, 2, 1), share: float = 1.5, max_epochs: int = 2,
                seed: int = 17) -> DataFrame:
    """Decide how many words a weighted mix takes of every document.

    Sources, ordered by code point with NULL last, weigh ``weights`` in turn and share ``share`` times
    the words of all documents.  No source gives more than ``max_epochs`` times its words; what it
    cannot give is shared again by weight.  Documents stand in a seeded random order: a source is taken
    in whole passes, then up to the word at which its budget ends.

    Returns for every input row ``doc`` (the row as a struct, so no column can clash), ``size`` (words),
    ``source_size`` and ``target`` (both of the source) and ``taken`` (words taken, repeats counted).  A
    NULL or empty text has size 0 and gives nothing; a NULL source is a source; repeated rows count as
    often as they occur and are taken alike; an empty table gives an empty result.  Reruns agree.
    """
    size = word_count(F.col(text_col))
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(id_col).isNull()), 1)
    plan = mixing_plan(docs, source_col, size, key, weights, share, max_epochs)
    rows = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("from"), size.alias("size"), key.alias("key"))
    mine, cut = F.struct("key", "size"), F.struct("cut_key", "cut_size")
    last = F.when(F.col("cut_key").isNull() | (mine > cut), 0).when(mine < cut, F.col("size")).otherwise(F.col("cut_words"))
    return rows.join(plan, F.col("from").eqNullSafe(F.col("source"))).select(
        "doc", "size", "source_size", "target", (F.col("epochs") * F.col("size") + last).cast("long").alias("taken")
    )
