"""Near-duplicate documents by a chosen-path similarity join on word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.groups import fixed_rows, links_to_least, map_whole_groups, smallest_linked
from tablewright.llm.textwork import mix64, row_key, seeded64, shingle_sets
from tablewright.sources.tables import new_run_dir

_U = np.uint64
POSITIONS = 64  # minwise tokens kept of every document
_NODE_ROWS = 500  # larger nodes branch again
_BLOCK_SHINGLES = 1_500_000


def shingle_features(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Per row: id, key (row_key), n_shingles, set (a hash of the shingle set) and its minwise tokens."""
    id_type = docs.schema[id_col].dataType.simpleString()
    scale, shift = seeded64(POSITIONS, 5) | _U(1), seeded64(POSITIONS, 6)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, whole, tokens = [], [], []
            for shingles in shingle_sets(batch.column(2), width):
                n.append(len(shingles))
                whole.append(int((mix64(shingles).sum(dtype=_U, keepdims=True) + _U(len(shingles))).astype(np.int64)[0]))
                least = np.full(POSITIONS, 2**32 - 1, _U)
                for at in range(0, len(shingles), 4096):
                    some = (shingles[at: at + 4096, None] * scale + shift) >> _U(32)
                    least = np.minimum(least, some.min(0))
                tokens.append(least.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(whole, pa.int64()),
                 pa.array(tokens, pa.binary())], names=["id", "key", "n_shingles", "set", "tokens"])

    return docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
                       ).mapInArrow(features, f"id {id_type}, key long, n_shingles long, set long, tokens binary")


def _branch(rows: DataFrame, similarity: float) -> DataFrame:
    """Send each (node, set, tokens) to the node's children.

    Every node chooses ``1 / similarity`` token positions on average, the same for all of its documents;
    documents with an equal token at a chosen position meet again in that child.
    """

    def children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch.column(0).to_numpy().astype(_U)
            tokens = fixed_rows(batch.column(2), "<u4")
            # The first position always, a second one often enough to reach the mean.
            chance = mix64(node + _U(3)).astype(float) / 2.0**64
            for turn, chosen in ((1, np.ones(len(node), bool)), (2, chance < 1 / similarity - 1)):
                mine = np.flatnonzero(chosen)
                path = mix64(node[mine] + _U(turn))
                token = tokens[mine, (path % _U(POSITIONS)).astype(int)].astype(_U)
                child = mix64(path ^ mix64(token + _U(11)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(child.astype(np.int64)), batch.column(1).take(pa.array(mine))], names=["node", "set"])

    return rows.select("node", "set", "tokens").mapInArrow(children, "node long, set long")


def least_shared_tokens(similarity: float, missed: float = 1e-7) -> int:
    """Fewest equal minwise tokens of a pair at ``similarity``, but for a chance of ``missed``.

    Each of the tokens is equal with a chance of ``similarity``, so their number is binomial.
    """
    below = 0.0
    for n in range(POSITIONS + 1):
        below += comb(POSITIONS, n) * similarity**n * (1 - similarity) ** (POSITIONS - n)
        if below > missed:
            return n
    return POSITIONS


def candidate_groups(sets: DataFrame, similarity: float, trees: int, depth: int) -> DataFrame:
    """Groups that hold every pair of similar sets, found by chosen paths: rows (node, component).

    ``sets`` has one row (set, tokens) per distinct shingle set.  Nodes of up to 500 sets are compared
    exhaustively by their minwise tokens; larger ones branch again.  What is still together after ``depth``
    branchings agrees on that many random tokens and becomes one group as it is.  Independent trees repeat
    the search, so a pair is missed only if all of them part it.
    """
    spark = sets.sparkSession
    run = new_run_dir(spark, "paths")
    enough = least_shared_tokens(similarity)

    def compare(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        tokens = fixed_rows(table.column("tokens"), "<u4")
        size = np.repeat(np.diff(starts), np.diff(starts))
        left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(size))  # rows from here to the node's end
        a, b = [np.zeros(0, int)], [np.zeros(0, int)]
        for lag in range(1, int(size.max(initial=1))):
            i = np.flatnonzero(left > lag)
            for part in np.array_split(i, len(i) // 50_000 + 1):
                alike = part[(tokens[part] == tokens[part + lag]).sum(1) >= enough]
                a.append(alike)
                b.append(alike + lag)
        label = smallest_linked(len(size), np.concatenate(a), np.concatenate(b))
        linked, least = links_to_least(table.column("set").to_numpy(), label)
        return pa.RecordBatch.from_arrays([pa.array(linked), pa.array(least)], names=["a", "b"])

    roots = [int(x) for x in seeded64(trees, 9).astype(np.int64)]
    rows = sets.select(F.explode(F.lit(roots)).alias("node"), "set", "tokens")
    levels, together = [], []
    for level in range(depth):
        size = F.count(F.lit(1)).over(Window.partitionBy("node"))
        _branch(rows, similarity).withColumn("size", size).where("size > 1").write.parquet(f"{run}/level{level}")
        levels.append(f"{run}/level{level}")
        large = spark.read.parquet(levels[-1]).where(F.col("size") > _NODE_ROWS)
        if large.isEmpty():
            break
        rows = large.join(sets, "set").select("node", "set", "tokens")
    else:
        first = large.groupBy("node").agg(F.min("set").alias("b"))
        together = [large.join(first, "node").select(F.col("set").alias("a"), "b")]
    # The small nodes of all levels are compared in one pass.
    small = spark.read.parquet(*levels).where(F.col("size") <= _NODE_ROWS).join(sets, "set").select("node", "set", "tokens")
    found = map_whole_groups(small, "node", compare, "a long, b long")
    for links in together:
        found = found.unionByName(links)
    return connected_components(found)


def confirmed_links(docs: DataFrame, groups: DataFrame, text_col: str, width: int,
                    percent: int) -> DataFrame:
    """Links between sets of one group whose full shingle sets are similar enough, as spanning stars.

    ``groups`` has (key, set, n_shingles, component) with one row of ``docs`` for each set.  A large group is
    split into blocks of bounded size, and every two of its blocks meet in one task.
    """
    sized = groups.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    blocks = F.ceil(F.col("total") / _BLOCK_SHINGLES).cast("int")
    other = F.transform(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0))), lambda j: F.xxhash64(
        "component", F.least(j, F.col("block")), F.greatest(j, F.col("block"))))
    placed = (
        groups.join(sized.select("component", blocks.alias("blocks")), "component")
        .withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
        # With several blocks, two different ones always meet and each block is compared within there.
        .withColumn("units", F.when(F.col("blocks") == 1, other).otherwise(
            F.array_remove(other, F.xxhash64("component", "block", "block"))))
        .select("key", "set", "units")
    )
    texts = (
        docs.select(row_key("id", text_col).alias("key"), text_col).join(placed, "key")
        .select(F.explode("units").alias("unit"), "set", F.col(text_col).alias("text"))
    )

    def confirm(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        ids = table.column("set").to_numpy()
        texts = table.column("text").combine_chunks()
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for first, last in zip(starts[:-1], starts[1:]):
            label = linked_sets(list(shingle_sets(texts.slice(first, last - first), width)), percent)
            linked, least = links_to_least(ids[first:last], label)
            a.append(linked)
            b.append(least)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return map_whole_groups(texts, "unit", confirm, "a long, b long", max_rows=2_000)


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label each set with the first set that links of at least ``percent`` Jaccard similarity lead to.

    Components are walked one by one and a set is only compared with sets that nothing has reached yet,
    so a dense group takes about one pass over its shingles.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(codes, np.cumsum(sizes)[:-1])
    member = np.zeros(int(codes.max(initial=0)) + 1, bool)
    label = np.full(len(sets), -1)
    rest, flat, begin = np.arange(len(sets)), codes, np.r_[0, np.cumsum(sizes)[:-1]]
    for root in range(len(sets)):
        if label[root] >= 0:
            continue
        label[root] = root
        waiting = [root]
        while waiting:
            free = label[rest] < 0
            if not free.any():
                break
            if free.sum() * 2 < len(rest):
                flat, rest = flat[np.repeat(free, sizes[rest])], rest[free]
                begin, free = np.r_[0, np.cumsum(sizes[rest])[:-1]], np.ones(len(rest), bool)
            mine = own[waiting.pop()]
            member[mine] = True
            shared = np.add.reduceat(member[flat].astype(np.int64), begin)
            member[mine] = False
            near = rest[free & (100 * shared >= percent * (sizes[rest] + len(mine) - shared))]
            label[near] = root
            waiting += near.tolist()
    return label


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80, trees: int = 12, depth: int = 6) -> DataFrame:
    """Connect documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are runs without ASCII white space, A-Z folded; a shorter text is one shingle as a whole.  Equal
    sets are one class from the start, chosen-path trees propose groups, and every link is confirmed on
    the full sets.

    Returns one row per input row: ``id_col``, n_shingles, component_id (the smallest id reachable, its own
    included), kept (the id is its component's), then ``key`` (``row_key``) and ``first``, true for the one
    id and text that stands for the component.  Texts that are NULL, empty or without words are alone.
    Rows that repeat an id with another text are documents of their own; NULL ids join groups but do not
    name them.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "near-duplicates")
    shingle_features(docs, id_col, text_col, width).write.parquet(f"{run}/features")
    rows = spark.read.parquet(f"{run}/features")
    rows.where("n_shingles > 0").groupBy("set").agg(
        F.min("key").alias("key"), F.max("n_shingles").alias("n_shingles"), F.any_value("tokens").alias("tokens"),
    ).write.parquet(f"{run}/sets")
    sets = spark.read.parquet(f"{run}/sets")

    proposed = candidate_groups(sets.select("set", "tokens"), percent / 100, trees, depth)
    groups = proposed.withColumnRenamed("node", "set").join(sets.drop("tokens"), "set")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    linked = connected_components(confirmed_links(texts, groups, "text", width, percent))

    members = rows.drop("tokens").join(linked.withColumnRenamed("node", "set"), "set", "left").select(
        "id", "key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set")).alias("component"))
    members.write.parquet(f"{run}/members")
    members = spark.read.parquet(f"{run}/members")
    lowest = members.where("component is not null").groupBy("component").agg(
        F.min("id").alias("low"), F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("head"))
    component_id = F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("low"))
    return members.join(lowest, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"), "key",
        (F.col("component").isNull() | (F.col("key") == F.col("head.key"))).alias("first"),
    )
