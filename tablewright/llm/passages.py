"""Removing passages that a document with a smaller id has: factors of documents relative to the rest of the corpus.

Every text is cut into blocks where its rarest-looking short word run changes, so equal passages are cut alike
wherever they stand.  All blocks are indexed with the first document that has them.  A document is then read as a
sequence of factors, each the longest run of blocks that earlier documents have.  A factor rarely ends exactly
where a block does, so blocks at its ends are compared once more, window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.skew import lookup
from tablewright.llm.textwork import mix64, row_key, run_hashes, text_chunks, word_hashes
from tablewright.sources.tables import new_run_dir

_U = np.uint64
_NO_ID = 2**63 - 1


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _windows(texts: pa.Array, min_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk of texts: the first text's index and, for every window of ``min_words`` words that lies within a
    text, the text's index in the chunk, the window's first word in it, its anchor and its hash.

    The anchor is the smallest hash of the short word runs in the window: equal windows have equal anchors, and
    neighbouring windows mostly share theirs.
    """
    gram = max(1, min_words // 6)
    for first, data, offsets in text_chunks(texts, 4_000_000):
        words, firsts = word_hashes(data, offsets, fold=False)
        if len(words) < min_words:
            continue
        owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        at = np.flatnonzero(owner[min_words - 1:] == owner[: len(owner) - min_words + 1])
        anchors = _least_of(run_hashes(words, gram), min_words - gram + 1)
        yield first, owner[at], at - firsts[owner[at]], anchors[at], run_hashes(words, min_words)[at]


def _own_repeats(text: np.ndarray, at: np.ndarray, window: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of runs of windows that their own text has before, without overlap."""
    order = np.lexsort((at, window, text))
    new = np.r_[True, (text[order][1:] != text[order][:-1]) | (window[order][1:] != window[order][:-1])][: len(order)]
    first = at[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    again = np.zeros(len(at) + 2, bool)
    again[1:-1][order] = at[order] >= first + min_words
    # Windows of two texts are never neighbours in one run: the first window of a text has nothing before it.
    return np.flatnonzero(again[1:-1] & ~again[:-2]), np.flatnonzero(again[1:-1] & ~again[2:])


def _blocks(min_words: int, own_repeats: bool):
    """Arrow mapper from (key, id, text) to the text's blocks: runs of windows with one anchor.

    A block has at most ``min_words`` windows, so its first and last window and their distance tell its words.  With
    ``own_repeats`` there are also rows without anchor and block for runs that the same text has before.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, text, at, anchor, window in _windows(batch.column(2), min_words):
                new = np.r_[True, (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])][: len(at)]
                begin = np.flatnonzero(new)
                since = np.arange(len(at)) - np.repeat(begin, np.diff(np.r_[begin, len(at)]))
                begin = np.flatnonzero(since % min_words == 0)
                end = np.r_[begin[1:], len(at)][: len(begin)] - 1
                row = pa.array(text[begin] + first)
                content = mix64(window[begin] * _U(3) + mix64(window[end] + (end - begin).astype(_U)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), pa.array(anchor[begin].view(np.int64)),
                     pa.array(content.view(np.int64)), pa.array(at[begin].astype(np.int32)), pa.array(at[end].astype(np.int32))],
                    ["key", "id", "anchor", "block", "start", "last"])
                if own_repeats:
                    begin, end = _own_repeats(text, at, window, min_words)
                    row, nothing = pa.array(text[begin] + first), pa.nulls(len(begin), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(row), batch.column(1).take(row), nothing, nothing,
                         pa.array(at[begin].astype(np.int32)), pa.array(at[end].astype(np.int32))],
                        ["key", "id", "anchor", "block", "start", "last"])

    return blocks


def _marked_windows(min_words: int):
    """Arrow mapper from (key, id, text, starts, lasts) to the windows that begin within the marked word ranges."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, text, at, anchor, window in _windows(batch.column(2), min_words):
                begins = np.searchsorted(text, np.arange(text[-1] + 2)) if len(text) else np.zeros(1, int)
                counts = np.zeros(len(at) + 1, np.int64)
                for t in range(len(begins) - 1):
                    # A text's windows begin at its words 0, 1, 2 ..
                    if begins[t] < begins[t + 1]:
                        np.add.at(counts, begins[t] + batch.column(3)[first + t].values.to_numpy(), 1)
                        np.add.at(counts, begins[t] + batch.column(4)[first + t].values.to_numpy() + 1, -1)
                found = np.flatnonzero(np.cumsum(counts)[:-1])
                row = pa.array(text[found] + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), pa.array(anchor[found].view(np.int64)),
                     pa.array(window[found].view(np.int64)), pa.array(at[found].astype(np.int32))],
                    ["key", "id", "anchor", "window", "start"])

    return windows


def known_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50,
                   own_repeats: bool = False) -> DataFrame:
    """Windows of ``min_words`` words that a document with a smaller id has, as rows (key, start, last).

    ``key`` is the ``row_key`` of the document; ``start`` and ``last`` are the first words of the first and last
    window of a range.  A NULL id counts as the largest.  Blocks and windows are compared by 128 bits of hashes.
    With ``own_repeats`` windows count too that begin in the same text at least ``min_words`` words before.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "passages")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    texts = docs.select(row_key(id_col, text_col).alias("key"),
                        F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_col).alias("text"))
    found = written(texts.mapInArrow(
        _blocks(min_words, own_repeats), "key long, id long, anchor long, block long, start int, last int"), "blocks")
    blocks = found.where("block is not null")
    index = written(blocks.groupBy("anchor", "block").agg(
        F.min("id").alias("first"), (F.max("id") > F.min("id")).alias("again"), F.count(F.lit(1)).alias("places")), "index")
    # Different blocks with one anchor may share windows if they come from different documents.
    anchors = written(index.groupBy("anchor").agg(
        F.min("first").alias("low"), F.max("first").alias("high"), F.count(F.lit(1)).alias("blocks"),
    ).where("low < high").select("anchor", "blocks"), "anchors")
    partly = written(lookup(index, anchors, ["anchor"], "blocks").select("anchor", "block", "first", "places"), "partly")
    whole = index.where("again").select("anchor", "block", "first", "places")

    factors = lookup(blocks, whole, ["anchor", "block"], "places").where("first < id").select("key", "start", "last")
    ends = lookup(blocks, partly, ["anchor", "block"], "places").where("first = id").groupBy("key").agg(
        F.collect_list("start").alias("starts"), F.collect_list("last").alias("lasts"))
    windows = written(texts.join(ends, "key").select("key", "id", "text", "starts", "lasts").mapInArrow(
        _marked_windows(min_words), "key long, id long, anchor long, window long, start int"), "windows")
    seen = written(windows.groupBy("anchor", "window").agg(
        F.min("id").alias("first"), F.max("id").alias("high"), F.count(F.lit(1)).alias("places"),
    ).where("first < high").drop("high"), "seen")
    passages = factors.unionByName(lookup(windows, seen, ["anchor", "window"], "places").where("first < id").select(
        "key", "start", F.col("start").alias("last")))
    return passages.unionByName(found.where("block is null").select("key", "start", "last")) if own_repeats else passages


def remove_known_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Every document without the passages of ``min_words`` words or more that a document with a smaller id has.

    Returns ``doc_id``, ``n_words``, ``spans`` (removed runs as 0-based first word and number of words) and
    ``text``, the remaining words joined by one space.  Passages are judged on the input: what an earlier document
    loses still counts as its text.  Repeats within one document stay, as do those in rows of equal id.  NULL reads
    as an empty text; a NULL id counts as the largest.  Other columns are not read.
    """
    passages = known_passages(docs, id_col, text_col, min_words).groupBy("key").agg(
        F.collect_list("start").alias("starts"), F.collect_list("last").alias("lasts"))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("key"))

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, kept = [], [], []
            for text, starts, lasts in zip(*(batch.column(i) for i in (1, 2, 3))):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                gone: list[dict] = []
                if starts.is_valid:
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, starts.values.to_numpy(), 1)
                    np.add.at(depth, lasts.values.to_numpy() + min_words, -1)
                    edges = np.flatnonzero(np.diff(np.r_[False, np.cumsum(depth) > 0, False]))
                    gone = [{"start": a, "length": b - a} for a, b in edges.reshape(-1, 2).tolist()]
                    for span in reversed(gone):
                        del words[span["start"]: span["start"] + span["length"]]
                spans.append(gone)
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "spans", "text"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return texts.join(passages, "key", "left").select("doc_id", "text", "starts", "lasts").mapInArrow(
        rest, f"doc_id {id_type}, n_words long, spans array<struct<start: long, length: long>>, text string")


def words_removed(spans: str = "spans") -> Column:
    """Number of words in a column of removed runs."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span.length)
