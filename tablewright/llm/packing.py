"""Packing tokenised documents into sequences of a fixed length with little padding."""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.sources.tables import new_run_dir

# The split pattern of the byte-level vocabulary: contractions, words, numbers, marks and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ROWS_PER_BUCKET = 20_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that a byte-level vocabulary writes for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@functools.cache
def byte_tokenizer(vocabulary: str):
    """An encoder for the byte-level BPE file with this JSON text.

    Its ids rise in the order of the merges, so the ids are the merge ranks that ``tiktoken`` wants;
    it gives the same ids as the ``tokenizers`` library several times faster.
    """
    import tiktoken

    spec = json.loads(vocabulary)
    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encoded(vocabulary: str, text: str) -> list[int]:
    """The ids of a text of any kind.

    The fast encoder gives up on very long runs of white space, which the slower library reads.
    """
    try:
        return byte_tokenizer(vocabulary).encode(text, allowed_special="all")
    except BaseException as stopped:  # a panic of the encoder is no Exception
        if isinstance(stopped, (KeyboardInterrupt, SystemExit, MemoryError)):
            raise
        return plain_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids


@functools.cache
def plain_tokenizer(vocabulary: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary)


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise every whole text and cut only documents longer than ``capacity``.

    ``tokenizer_file`` (byte-level BPE, JSON) is read on the driver and sent with the tasks.  A document's
    ids end with ``end_id``; NULL text is empty text, so it is that one id.  Of a long document all pieces
    are full but the first, which takes the remainder.

    Returns (``id_col``, piece, start, length, ids): ``ids`` holds little-endian unsigned 32-bit ids.
    The file's added tokens are recognised within texts.  Repeated rows give repeated pieces.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema[id_col].dataType

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = functools.partial(encoded, vocabulary.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                row, piece, start, length, ids = [], [], [], [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    tokens = np.array([*encode(text or ""), end_id], "<u4")
                    ends = range((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity)
                    for k, end in enumerate(ends):
                        begin = max(0, end - capacity)
                        begin = 0 if k == 0 else begin
                        row.append(i)
                        piece.append(k)
                        start.append(begin)
                        length.append(end - begin)
                        ids.append(tokens[begin:end].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    names=["id", "piece", "start", "length", "ids"],
                )

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        pieces, f"id {id_type.simpleString()}, piece int, start long, length long, ids binary"
    ).withColumnRenamed("id", id_col)


def exact_fill(counts: np.ndarray, gap: int) -> tuple[int, ...]:
    """One, two or three available lengths that sum to ``gap`` exactly, longest first; () if there are none."""
    if counts[gap] > 0:
        return (gap,)
    free = np.minimum(counts, 3)

    def pair(total: int, below: int) -> tuple[int, ...]:
        high = np.arange(min(total - 1, below), (total - 1) // 2, -1)
        low = total - high
        fits = (free[high] > 0) & (free[low] > 0) & ((high != low) | (free[high] > 1))
        at = int(np.argmax(fits)) if len(fits) else 0
        return (int(high[at]), int(low[at])) if len(fits) and fits[at] else ()

    if found := pair(gap, gap):
        return found
    for first in np.flatnonzero(free[: gap - 1])[::-1]:
        if 3 * first < gap:
            break
        free[first] -= 1
        found = pair(gap - int(first), int(first))
        free[first] += 1
        if found:
            return (int(first), *found)
    return ()


def fill_plan(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """How to fill sequences, given how many pieces there are of each length 0..capacity.

    Each entry is a combination of lengths and how many sequences it fills.  A sequence starts with the
    longest piece left; its gap is closed exactly by one, two or three lengths where counts allow, else
    the longest fitting piece goes in and the smaller gap is tried again.  Each entry uses a combination
    as often as its counts allow, so the work depends on the number of lengths, not of pieces.
    """
    counts = counts.astype(np.int64).copy()
    plan = []
    while (lengths := np.flatnonzero(counts)).size:
        taken = [int(lengths[-1])]
        counts[taken[0]] -= 1
        gap = capacity - taken[0]
        while gap > 0:
            found = exact_fill(counts, gap)
            if not found:
                fitting = np.flatnonzero(counts[: gap + 1])
                if not fitting.size:
                    break
                found = (int(fitting[-1]),)
            for length in found:
                counts[length] -= 1
            taken += found
            gap -= sum(found)
        used = np.bincount(taken, minlength=len(counts))
        more = int((counts[used > 0] // used[used > 0]).min())
        counts -= more * used
        plan.append((tuple(taken), 1 + more))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place every piece of ``length`` 1..capacity in a sequence.

    Adds ``sequence_id`` and ``offset`` (a sequence's pieces stand without gaps from 0).  Only the number
    of pieces of each length reaches the driver, ``capacity`` numbers at most; it plans combinations of
    lengths.  Pieces of one length are interchangeable: each gets a number among its length by
    distributed counting and takes the place planned for that number.  An empty table gives an empty
    result.
    """
    spark = pieces.sparkSession
    buckets = max(1, pieces.count() // _ROWS_PER_BUCKET)
    # Buckets follow the content, so a rerun of a lost task deals the rows out alike.
    content = [c for c, kind in pieces.dtypes if kind != "binary"]
    dealt = pieces.withColumn("__bucket", F.pmod(F.xxhash64(*content), F.lit(buckets)))
    sizes = dealt.groupBy("length", "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("length").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "__bucket", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__first"))
    within = Window.partitionBy("length", "__bucket").orderBy(*content)
    ranked = dealt.withColumn("__rank", F.row_number().over(within) - 1).join(firsts, ["length", "__bucket"])
    ranked = ranked.withColumn("__rank", (F.col("__rank") + F.col("__first")).cast("long"))

    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("__n")).collect():
        counts[length] = n
    places: dict[int, list[tuple[int, int, int]]] = {}
    next_rank = np.zeros(capacity + 1, np.int64)
    sequence = 0
    for lengths, times in fill_plan(counts, capacity):
        offset = 0
        for length in lengths:
            places.setdefault(length, []).append((int(next_rank[length]), sequence, offset))
            next_rank[length] += times
            offset += length
        sequence += times
    slots = spark.sparkContext.broadcast({k: np.array(v, np.int64) for k, v in places.items()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column(batch.schema.get_field_index("length")).to_numpy()
            rank = batch.column(batch.schema.get_field_index("__rank")).to_numpy()
            sequence_id, offset = np.zeros_like(rank), np.zeros_like(rank)
            for one in np.unique(length):
                mine = length == one
                first, base, start = slots.value[int(one)].T
                at = np.searchsorted(first, rank[mine], "right") - 1
                sequence_id[mine] = base[at] + rank[mine] - first[at]
                offset[mine] = start[at]
            kept = [batch.column(batch.schema.get_field_index(c)) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence_id), pa.array(offset)],
                                             names=[*columns, "sequence_id", "offset"])

    columns = pieces.columns
    schema = ", ".join(f"`{c}` {kind}" for c, kind in pieces.dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048) -> DataFrame:
    """Tokenise and pack all documents; one row per piece with a checksum of its ids.

    The ids themselves are not shuffled: ``token_pieces`` makes them again where they are wanted.
    """
    run = new_run_dir(docs.sparkSession, "packing")
    token_pieces(docs, tokenizer_file, id_col, text_col, capacity).select(
        id_col, "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    ).write.parquet(f"{run}/pieces")
    return pack_pieces(docs.sparkSession.read.parquet(f"{run}/pieces"), capacity)
