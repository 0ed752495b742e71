"""Compressing vectors to short codes: product quantisation with an exact equal-average codebook search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.skew import lookup
from tablewright.sources.tables import new_run_dir

# Scaled components are below this size, so that squared distances fit in 64 bits.
_LARGEST = 2**23


def whole_numbers(column: pa.Array, dims: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the vectors that can be coded, and those vectors as a matrix of ``floor(scale * x)``.

    A vector can be coded if it has ``dims`` finite components whose scaled size is below 2**23.
    """
    rows = np.flatnonzero(pc.equal(pc.list_value_length(column), dims).fill_null(False).to_numpy(zero_copy_only=False))
    flat = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
    scaled = flat.astype(np.float64).reshape(len(rows), dims) * scale
    usable = np.all(np.abs(scaled) < _LARGEST, axis=1)
    return rows[usable], np.floor(scaled[usable]).astype(np.int64)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each part, and its squared distance; ties go to the lower index.

    Entries are sorted by the sum of their components, and the search moves outwards from a part's own sum.
    The squared gap between two sums, divided by the number of components, is never more than the squared
    distance, so a side is finished once that bound strictly exceeds the best distance found.
    """
    dims = entries.shape[1]
    sums = entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums = sums[order]
    own = parts.sum(axis=1)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    found = np.full(len(parts), len(entries))
    above = np.searchsorted(sums, own)
    # Per side: direction, the parts still searching there, and the next entry for each of them.
    sides = [(1, np.arange(len(parts)), above), (-1, np.arange(len(parts)), above - 1)]
    while sides:
        going = []
        for step, part, at in sides:
            inside = (at >= 0) & (at < len(sums))
            part, at = part[inside], at[inside]
            gap = sums[at] - own[part]
            near = gap * gap // dims + (gap * gap % dims > 0) <= best[part]
            part, at = part[near], at[near]
            if not len(part):
                continue
            entry = order[at]
            distance = ((parts[part] - entries[entry]) ** 2).sum(axis=1)
            better = (distance < best[part]) | ((distance == best[part]) & (entry < found[part]))
            best[part[better]] = distance[better]
            found[part[better]] = entry[better]
            going.append((step, part, at + step))
        sides = going
    return found, best


def _assigned(matrix: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of every part of every vector."""
    width = codebooks.shape[2]
    pairs = [nearest_entries(matrix[:, i * width: (i + 1) * width], book) for i, book in enumerate(codebooks)]
    return np.stack([p[0] for p in pairs], axis=1), np.stack([p[1] for p in pairs], axis=1)


def train_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 16,
                    size: int = 64, rounds: int = 2, scale: int = 256) -> np.ndarray:
    """Codebooks as an array (part, entry, component), empty if no vector can be coded.

    The first entries are the parts of the ``size`` vectors with the smallest ids.  Each round assigns all vectors and
    moves every used entry to the rounded-down mean of its parts.  Tasks send back one sum per entry, never
    vectors.  The number of components is that of the first vector; it must be divisible by ``parts``.
    """
    usable = vectors.where(F.col(vector_col).isNotNull() & F.forall(vector_col, lambda x: F.coalesce(
        F.abs(x * F.lit(scale).cast("double")) < _LARGEST, F.lit(False))) & (F.size(vector_col) > 0))
    first = usable.orderBy(F.col(id_col).asc_nulls_last(), vector_col).select(vector_col).first()
    if first is None:
        return np.zeros((parts, 0, 1), np.int64)
    dims = len(first[0])
    if dims % parts:
        raise ValueError(f"{dims} components cannot be cut into {parts} equal parts")
    width = dims // parts
    seeds = usable.where(F.size(vector_col) == dims).orderBy(F.col(id_col).asc_nulls_last(), vector_col).select(
        vector_col).limit(size).collect()
    matrix = np.floor(np.array([row[0] for row in seeds], np.float64) * scale).astype(np.int64)
    codebooks = np.ascontiguousarray(matrix.reshape(len(matrix), parts, width).transpose(1, 0, 2))

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts * books.shape[1], width + 1), np.int64)
            for batch in batches:
                _, vectors = whole_numbers(batch.column(0), dims, scale)
                entries, _ = _assigned(vectors, books)
                for part in range(parts):
                    slots = part * books.shape[1] + entries[:, part]
                    np.add.at(total, slots, np.c_[vectors[:, part * width: (part + 1) * width], np.ones(len(vectors), np.int64)])
            used = np.flatnonzero(total[:, -1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), *(pa.array(column) for column in total[used].T)], ["slot", *(f"s{i}" for i in range(width + 1))])

        names = [f"s{i}" for i in range(width + 1)]
        totals = vectors.select(vector_col).mapInArrow(sums, ", ".join(f"{n} long" for n in ["slot", *names])).groupBy("slot").agg(
            *[F.sum(F.col(n).cast("decimal(28,0)")).alias(n) for n in names]).collect()
        codebooks = codebooks.copy()
        for row in totals:
            part, entry = divmod(row["slot"], codebooks.shape[1])
            codebooks[part, entry] = [int(row[n]) // int(row[names[-1]]) for n in names[:-1]]
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", scale: int = 256) -> DataFrame:
    """Code of every vector that can be coded, with its squared error and that of all vectors of its label.

    Returns ``vec_id``, ``code`` (the nearest entry of each part), ``error`` and ``label_error``.  Vectors that are
    NULL, have NULL, non-finite or huge components (2**23 and more after scaling) or another length are left
    out.  NULL labels count as one label.  Repeated rows stay; other columns are not read.
    """
    parts, _, width = codebooks.shape

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, matrix = whole_numbers(batch.column(2), parts * width, scale)
            entries, errors = _assigned(matrix, codebooks)
            rows = pa.array(usable)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows),
                 pa.array(list(entries.astype(np.int32)), pa.list_(pa.int32())), pa.array(errors.sum(axis=1), pa.int64())],
                ["vec_id", "label", "code", "error"])

    types = {field.name: field.dataType.simpleString() for field in vectors.schema}
    spark = vectors.sparkSession
    run = new_run_dir(spark, "codes")
    source = vectors if codebooks.size else vectors.limit(0)
    source.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), vector_col).mapInArrow(
        codes, f"vec_id {types[id_col]}, label {types[label_col]}, code array<int>, error long",
    ).write.parquet(f"{run}/codes")
    coded = spark.read.parquet(f"{run}/codes").withColumn("no_label", F.col("label").isNull()).withColumn(
        "label", F.coalesce("label", F.lit(0).cast(types[label_col])))
    coded.groupBy("no_label", "label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("vectors")).write.parquet(
        f"{run}/labels")
    return lookup(coded, spark.read.parquet(f"{run}/labels"), ["no_label", "label"], "vectors").select(
        "vec_id", "code", "error", "label_error")
