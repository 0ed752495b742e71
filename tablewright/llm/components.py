"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sources.tables import new_run_dir


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Smallest reachable node of every linked node: rows (node, component).

    ``links`` has two long columns ``a`` and ``b``.  Nodes without a link to another node are absent.
    Alternating star contraction: first every node hands its larger neighbours to its smallest one,
    then every node hands its smaller neighbours to the smallest, until nothing changes.  Minima are
    aggregated before they are joined back, so a node with very many links is never gathered in one
    place, and each round is a written table, so a lost executor repeats one round at most.
    """
    spark = links.sparkSession
    run = new_run_dir(spark, "components")

    def written(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.distinct().write.parquet(f"{run}/{name}")
        saved = spark.read.parquet(f"{run}/{name}")
        mark = saved.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        return saved, tuple(mark)

    stars, mark = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")), "start"
    )
    for i in range(max_rounds):
        if mark[0] == 0:
            break
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # Dealt by node, the links need no other shuffle for the minima and the join below.
        large = (
            both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .repartition("u").distinct()
        )
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(
            F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                              F.struct(F.col("u"), F.col("m").alias("v")))).alias("e")
        ).select("e.u", "e.v").where("u <> v")
        stars, new_mark = written(small, f"round{i}")
        if new_mark == mark:
            break
        mark = new_mark
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
