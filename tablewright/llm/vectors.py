"""Near-duplicate vectors: random-hyperplane signatures, exact cosines and connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.groups import fixed_rows, map_whole_groups, smallest_linked
from tablewright.llm.textwork import mix64
from tablewright.sources.tables import new_run_dir

_U = np.uint64
_BLOCK_ROWS = 1000


def signature_shape(rows: int, threshold: float, missed: float) -> tuple[int, int]:
    """Bits per table and number of tables for ``rows`` vectors.

    Buckets of unrelated vectors hold about 16 rows at any table size.  A pair at exactly ``threshold``
    is parted by every table with a probability of at most ``missed``.
    """
    bits = min(30, max(4, round(math.log2(rows + 1)) - 4))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log(1 - agree))


def vector_features(vectors: DataFrame, id_col: str, vector_col: str, bits: int, tables: int, seed: int) -> DataFrame:
    """Per row: id, node (hash of the vector, NULL if it has no direction), its doubles and its signatures."""
    id_type = vectors.schema[id_col].dataType.simpleString()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        weights = (1 << np.arange(bits)).astype(np.int64)
        for batch in batches:
            node, raw, codes = [], [], []
            for value in batch.column(1):
                v = value.values.to_numpy(zero_copy_only=False).astype("<f8") if value.is_valid else np.zeros(0)
                size = np.abs(v).max(initial=0)
                if not size or not np.isfinite(size):
                    node.append(None)
                    raw.append(None)
                    codes.append(None)
                    continue
                if len(v) not in planes:
                    planes[len(v)] = np.random.default_rng([seed, len(v)]).standard_normal((tables * bits, len(v)))
                v = v + 0.0  # one zero
                words = v.view(_U)
                place = np.arange(len(v), dtype=_U) * _U(0x9E3779B97F4A7C15)
                node.append(int(mix64(mix64(words + place).sum(dtype=_U, keepdims=True) + _U(len(v))).astype(np.int64)[0]))
                v = v / size
                raw.append((v / np.sqrt(v @ v)).tobytes())
                codes.append((((planes[len(v)] @ v) > 0).reshape(tables, bits) @ weights).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(node, pa.int64()), pa.array(raw, pa.binary()), pa.array(codes, pa.binary())],
                names=["id", "node", "vector", "codes"])

    return vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).mapInArrow(
        features, f"id {id_type}, node long, vector binary, codes binary")


def _buckets(nodes: DataFrame, tables: int) -> DataFrame:
    """Rows (bucket, at, node): the bucket of each distinct vector in each table."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = fixed_rows(batch.column(1), "<u4").astype(_U)
            dims = batch.column(2).to_numpy().astype(_U)
            for at in range(tables):
                bucket = mix64(mix64(codes[:, at] + _U(at << 32)) + dims)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.astype(np.int64)), pa.array(np.full(len(codes), at), pa.int32()), batch.column(0)],
                    names=["bucket", "at", "node"])

    return nodes.select("node", "codes", F.octet_length("vector").cast("long").alias("dim")).mapInArrow(
        rows, "bucket long, at int, node long")


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95,
                 missed: float = 1e-4, seed: int = 23) -> DataFrame:
    """Link all vectors whose cosine, in double precision, is at least ``threshold``.

    Vectors that agree in all signature bits of a table meet in its bucket, where every pair is compared
    exactly; a pair that meets in several tables counts in the first one.  Equal vectors are one node with
    a weight.  Large buckets are split into blocks, and every two blocks meet in one task, so no task
    holds a whole bucket; tasks return counts and spanning links, never all pairs.

    Returns one row per input row: ``id_col``, n_links (other rows linked directly), component_id (smallest
    id reachable, its own included) and kept (the id is its component's).  Vectors that are NULL, empty or
    zero or hold NULL or non-finite numbers link with nothing; vectors of different lengths never link.
    Repeated rows are rows of their own and link with each other.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    run = new_run_dir(spark, "vectors")
    bits, tables = signature_shape(vectors.count(), threshold, missed)
    vector_features(vectors, id_col, vector_col, bits, tables, seed).write.parquet(f"{run}/features")
    rows = spark.read.parquet(f"{run}/features")
    rows.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("weight"), F.any_value("vector").alias("vector"), F.any_value("codes").alias("codes"),
    ).write.parquet(f"{run}/nodes")
    nodes = spark.read.parquet(f"{run}/nodes")

    _buckets(nodes, tables).write.parquet(f"{run}/buckets")
    places = spark.read.parquet(f"{run}/buckets")
    shared = places.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "bucket", F.ceil(F.col("n") / _BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # side: -1 in a block's own task, else 0 or 1 to tell the two blocks apart.
    units = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(
        F.xxhash64("bucket", F.least(j, F.col("block")), F.greatest(j, F.col("block"))).alias("unit"),
        F.when(j == F.col("block"), -1).when(j < F.col("block"), 1).otherwise(0).alias("side")))
    met = (
        places.join(shared, "bucket").withColumn("block", block)
        .select("at", "node", F.explode(units).alias("u")).select("u.unit", "u.side", "at", "node")
        .join(nodes, "node").select("unit", "side", "at", "node", "weight", "vector", "codes")
    )

    def compare(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        ids, weight, side, at = (table.column(c).to_numpy() for c in ("node", "weight", "side", "at"))
        out: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
        for first, last in zip(starts[:-1], starts[1:]):
            here = slice(first, last)
            x = fixed_rows(table.column("vector").slice(first, last - first), "<f8")
            near = x @ x.T >= threshold
            np.fill_diagonal(near, False)
            if side[first] >= 0:
                near &= side[here, None] != side[None, here]
            if not near.any():
                continue
            codes = fixed_rows(table.column("codes").slice(first, last - first), "<u4")
            for earlier in range(at[first]):
                near &= codes[:, earlier, None] != codes[None, :, earlier]
                if not near.any():
                    break
            a, b = np.nonzero(near)
            label = smallest_linked(last - first, a, b)
            linked = np.unique(a)
            out.append((ids[here][linked], (near[linked] @ weight[here]).astype(np.int64), ids[here][label[linked]]))
        node, links, root = (np.concatenate(c) for c in zip(*out))
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(links), pa.array(root)], names=["a", "links", "b"])

    map_whole_groups(met, "unit", compare, "a long, links long, b long", max_rows=5_000).write.parquet(f"{run}/links")
    links = spark.read.parquet(f"{run}/links")
    linked = connected_components(links.select("a", "b").distinct())
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    outcome = nodes.select("node", "weight").join(counts, "node", "left").join(linked, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"))
    rows.select("id", "node").join(outcome, "node", "left").select("id", "n_links", "component").write.parquet(f"{run}/members")
    members = spark.read.parquet(f"{run}/members")
    lowest = members.where("component is not null").groupBy("component").agg(F.min("id").alias("low"))
    component_id = F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("low"))
    return members.join(lowest, "component", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component_id.alias("component_id"), F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"))
