"""Removing byte strings that occur more than once in a corpus, by a hash-compared suffix sort."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.groups import map_whole_groups
from tablewright.llm.textwork import mix64, powers, seeded64, text_chunks
from tablewright.sources.tables import new_run_dir

_U = np.uint64
_GRAM = 24  # bytes of an anchor
_SEGMENT = 1_000_000
_GROUP_PLACES = 20_000
_SORTED_WINDOWS = 300_000
_SORTED, _APART = 1, 2
_BYTE = seeded64(256, 31)
_BASE = 0x2545F4914F6CDD1D
_OTHER_BYTE = seeded64(256, 32)
_OTHER_BASE = 0x6A09E667F3BCC90D


class PrefixHashes:
    """Hashes of all substrings of one buffer, from prefix sums of a polynomial."""

    def __init__(self, data: np.ndarray, values: np.ndarray = _BYTE, base: int = _BASE):
        self.data = data
        self.sums = np.zeros(len(data) + 1, _U)
        np.cumsum(values[data] * powers(base, len(data)), out=self.sums[1:])
        self.scale = powers(pow(base, -1, 2**64), len(data) + 1)

    def of(self, start: np.ndarray, length) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.scale[start]

    def compare(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """-1, 0 or 1 as the ``length`` bytes at ``a`` sort before, with or after those at ``b``.

        A binary search over hashes finds the common extension, so a comparison takes
        log2(length) steps.
        """
        sign = np.zeros(len(a), np.int8)
        differ = np.flatnonzero(self.of(a, length) != self.of(b, length))
        x, y = a[differ], b[differ]
        common, above = np.zeros(len(differ), np.int64), np.full(len(differ), length)
        while (above - common > 1).any():
            middle = (common + above) // 2
            same = self.of(x, middle) == self.of(y, middle)
            common, above = np.where(same, middle, common), np.where(same, above, middle)
        sign[differ] = np.where(self.data[x + common] < self.data[y + common], -1, 1)
        return sign


def suffix_order(hashes: PrefixHashes, start: np.ndarray, first: np.ndarray, size: np.ndarray, length: int) -> np.ndarray:
    """Sort suffixes by their first ``length`` bytes within groups, by a bottom-up mergesort.

    ``start`` lists the suffixes group after group; ``first`` and ``size`` give each one's group.  All runs of
    all groups merge at once: an item's new place is its place in its own run plus its rank in the
    neighbouring run.  Returns ``start`` in order.
    """
    start, width, index = start.copy(), 1, np.arange(len(start))
    while (active := index[size > width]).size:
        begin, place = first[active], active - first[active]
        run = place // width
        other = begin + (run ^ 1) * width
        end = begin + size[active]
        low, high = np.minimum(other, end), np.minimum(other + width, end)
        base = low.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            sign = hashes.compare(start[middle], start[active[open_]], length)
            # Items of the left run come first among equals.
            before = (sign < 0) | ((sign == 0) & (run[open_] % 2 == 1))
            low[open_[before]], high[open_[~before]] = middle[before] + 1, middle[~before]
        merged = start.copy()
        merged[begin + (run & ~1) * width + place % width + low - base] = start[active]
        start, width = merged, width * 2
    return start


def repeated_windows(table: pa.Table, starts: np.ndarray, length: int) -> pa.RecordBatch:
    """Byte ranges of texts covered by windows that another place in the same group repeats.

    Every row holds the bytes of ``n`` neighbouring windows around one occurrence of an anchor.  Equal
    windows have the anchor at the same offset, so suffixes are sorted per anchor and offset.
    """
    n, offset = table.column("n").to_numpy().astype(np.int64), table.column("offset").to_numpy().astype(np.int64)
    group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    row, first, last = _sorted_matches(table.column("bytes").to_pylist(), n, offset, group, length)
    at = table.column("start").to_numpy()[row]
    return pa.RecordBatch.from_arrays(
        [table.column("text_hash").combine_chunks().take(pa.array(row)), pa.array(at + first), pa.array(at + last + length)],
        names=["text_hash", "from", "to"])


def _sorted_matches(texts: list[bytes], n: np.ndarray, offset: np.ndarray, group: np.ndarray,
                    length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the suffixes at all windows; runs (row, first window, last window) that another row repeats."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    begin = np.r_[0, np.cumsum([len(t) for t in texts])[:-1]].astype(np.int64)
    row = np.repeat(np.arange(len(n)), n)
    step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    bucket = group[row] * (length + 1) + offset[row] - step
    hashes = PrefixHashes(data)
    start = begin[row] + step
    # A window whose hash no other one in its bucket has repeats nothing and needs no place in the order.
    value = mix64(hashes.of(start, length) + mix64(bucket.astype(_U)))
    order = np.argsort(value)
    equal = value[order][1:] == value[order][:-1]
    order = np.sort(order[np.r_[equal, False] | np.r_[False, equal]])
    order = order[np.argsort(bucket[order], kind="stable")]
    edge = np.r_[0, np.flatnonzero(np.diff(bucket[order])) + 1, len(order)]
    size = np.diff(edge)
    kept = np.repeat(size > 1, size)
    order, size = order[kept], size[size > 1]
    repeated = np.zeros(len(data) + 1, bool)
    # Offsets are independent of each other, so few windows need to be in memory at once.
    ends = np.cumsum(size)
    done = at = 0
    while done < len(size):
        more = max(done + 1, int(np.searchsorted(ends, at + _SORTED_WINDOWS, "right")))
        _mark_repeated(hashes, start[order[at: ends[more - 1]]], size[done:more], length, repeated)
        done, at = more, int(ends[more - 1])

    hit = repeated[start]
    opens = np.flatnonzero(hit & ~np.r_[False, hit[:-1] & (row[1:] == row[:-1])])
    closes = np.flatnonzero(hit & ~np.r_[hit[1:] & (row[1:] == row[:-1]), False])
    return row[opens], step[opens], step[closes]


def _mark_repeated(hashes: PrefixHashes, start: np.ndarray, size: np.ndarray, length: int, repeated: np.ndarray) -> None:
    """Sort suffixes within groups of the given sizes and mark those whose ``length`` bytes another one has."""
    first = np.repeat(np.cumsum(size) - size, size)
    ordered = suffix_order(hashes, start, first, np.repeat(size, size), length)
    # Equal suffixes are neighbours now; their bytes are compared too, lest two hashes collide.
    pair = np.flatnonzero((first[1:] == first[:-1]) & (hashes.of(ordered[1:], length) == hashes.of(ordered[:-1], length)))
    a, b = np.minimum(ordered[pair], ordered[pair + 1]), np.maximum(ordered[pair], ordered[pair + 1])
    by = np.lexsort((a, b - a))
    a, b, data = a[by], b[by], hashes.data
    # A window that follows one with the same partner adds one byte to check.
    follows = np.r_[False, (np.diff(a) == 1) & (np.diff(b) == 1)] if len(a) else np.zeros(0, bool)
    same = data[a + length - 1] == data[b + length - 1]
    heads = np.flatnonzero(~follows)
    for some in np.array_split(heads, len(heads) // 20_000 + 1):
        span = np.arange(length)
        same[some] = (data[a[some, None] + span] == data[b[some, None] + span]).all(1)
    repeated[a[same]] = repeated[b[same]] = True


def text_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all windows of ``length`` bytes: (text, first window, windows, anchor's offset in it, hash,
    two hashes of all bytes that its windows cover).

    The anchor of a window is its ``_GRAM``-byte string with the smallest hash, the leftmost of equals.
    """
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 7
    width = length - _GRAM + 1
    hashes = PrefixHashes(data)
    grams = mix64(hashes.of(np.arange(len(data) - _GRAM + 1), _GRAM))
    ranked = (grams >> _U(32) << _U(32)) | np.arange(len(grams), dtype=_U)
    blocks = np.full(-(-len(ranked) // width) * width, ~_U(0))
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:n], ahead[width - 1: width - 1 + n]) & _U(2**32 - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = np.flatnonzero(text[:n] == text[length - 1:])
    new = np.flatnonzero(np.r_[True, (np.diff(anchor[whole]) != 0) | (np.diff(text[whole]) != 0)][: len(whole)])
    first, windows = whole[new], np.diff(np.r_[new, len(whole)])
    around = [h.of(first, windows - 1 + length).view(np.int64) for h in (hashes, PrefixHashes(data, _OTHER_BYTE, _OTHER_BASE))]
    return (text[first], first - offsets[text[first]], windows, anchor[first] - first, grams[anchor[first]].view(np.int64), *around)


def _anchor_places(docs: DataFrame, length: int) -> DataFrame:
    """Every anchor of every text: (gram, around, rest, text_hash, start, n, offset)."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, data, offsets in text_chunks(batch.column(1), _SEGMENT):
                if not len(data):
                    continue
                # A text beyond the segment size is read in overlapping segments.
                for at in range(0, len(data), _SEGMENT if len(offsets) == 2 else len(data)):
                    part = data[at: at + _SEGMENT + length - 1] if len(offsets) == 2 else data
                    text, start, n, offset, gram, around, rest = text_anchors(
                        part, np.array([0, len(part)]) if len(offsets) == 2 else offsets, length)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(gram), pa.array(around), pa.array(rest), batch.column(0).take(pa.array(text + index)),
                         pa.array(start + at), pa.array(n, pa.int32()), pa.array(offset, pa.int32())],
                        names=["gram", "around", "rest", "text_hash", "start", "n", "offset"])

    return docs.select("text_hash", "text").mapInArrow(
        anchors, "gram long, around long, rest long, text_hash long, start long, n int, offset int")


def _repeated(places: DataFrame, key: str, *more: str) -> DataFrame:
    """Rows whose ``key`` occurs at another (text_hash, start) too, each place once.

    ``again`` tells whether another place also has equal ``more`` columns, and ``first`` marks one row of those
    that do.  Sorted rows are compared with their neighbours as they pass, so a very frequent key needs no memory.
    """

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = None, np.zeros((2, 1), bool)  # the last row so far and whether it shares its key, and more, with the one before
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches(([held] if held is not None else []) + [batch]).combine_chunks()
            values = np.stack([rows.column(c).to_numpy() for c in (key, *more, "text_hash", "start")])
            at = np.flatnonzero(np.r_[True, (values[:, 1:] != values[:, :-1]).any(0)])
            equal = values[:, at[1:]] == values[:, at[:-1]]
            after = np.stack([equal[0], equal[:-2].all(0)])
            before = np.c_[before, after]
            yield from marked(rows.take(pa.array(at[:-1])), before[:, :-1], after)
            held, before = rows.slice(at[-1], 1).to_batches()[0], before[:, -1:]
        if held is not None:
            yield from marked(pa.Table.from_batches([held]), before, np.zeros((2, 1), bool))

    def marked(rows: pa.Table, before: np.ndarray, after: np.ndarray) -> list[pa.RecordBatch]:
        shared, again = before | after
        rows = rows.append_column("again", pa.array(again)).append_column("first", pa.array(~before[1]))
        return rows.filter(pa.array(shared)).to_batches()

    schema = ", ".join(f"{c} {kind}" for c, kind in places.dtypes)
    return places.repartition(key).sortWithinPartitions(key, *more, "text_hash", "start").mapInArrow(
        neighbours, f"{schema}, again boolean, first boolean")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Find every byte covered by a ``length``-byte string that also starts anywhere else in the corpus.

    Texts are UTF-8 bytes (NULL is empty); strings never cross texts and are judged on the input.  Each
    window of ``length`` bytes has an anchor in it, so equal windows share their anchor.  Places with the same
    bytes all around their anchor, by 128 bits of hashes, repeat each other in full.  One of them stands for all in
    the suffix sort, which compares the different surroundings of each anchor.  Anchors with very many different
    surroundings take their windows apart by 128 bits of hashes instead, so no group outgrows a task.

    Returns one row per input row: ``id_col``, n_bytes, spans (the maximal removed byte ranges, from and to),
    n_removed and kept_sha256 of the remaining bytes.  Texts under ``length`` bytes stay; repeated rows and
    copies are removed wholly, the first one too; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "repeats")
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    row = F.xxhash64("id", "text_hash")
    texts.select("id", "text_hash", row.alias("row"), F.octet_length("text").cast("long").alias("n_bytes"),
                 F.sha2("text", 256).alias("sha256")).write.parquet(f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    distinct = rows.groupBy("text_hash").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"))

    _repeated(_anchor_places(texts, length), "gram", "around", "rest").drop("around", "rest").write.parquet(f"{run}/anchors")
    anchors = spark.read.parquet(f"{run}/anchors")
    kinds = anchors.where("first").groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"), F.every("again").alias("settled"))
    # How a place is compared: not at all, in the suffix sort or window by window.
    way = F.when(~F.col("first") | F.col("settled"), 0).when(F.col("kinds") <= _GROUP_PLACES, _SORTED).otherwise(_APART)
    marks = anchors.join(kinds, "gram").groupBy("text_hash").agg(
        F.collect_list(F.struct("gram", "start", "n", "offset", "again", way.alias("way"))).alias("marks"))
    # One row of each text brings its bytes.  Copies go wholly, so theirs only serve to compare others.
    needed = marks.join(distinct, "text_hash").where((F.col("copies") == 1) | F.exists("marks", lambda m: m.way > 0))
    texts.select(row.alias("row"), "text").join(needed, "row").dropDuplicates(
        ["row"]).select("text_hash", "copies", "text", "marks").write.parquet(f"{run}/marked")
    marked = spark.read.parquet(f"{run}/marked")

    def places(batches: Iterator[pa.RecordBatch], way: int) -> Iterator[tuple[pa.RecordBatch, pa.StructArray, np.ndarray]]:
        """Up to 100 texts at a time with their places of one way and the index of each place's text."""
        for batch in (b.slice(at, 100) for b in batches for at in range(0, len(b), 100)):
            found, text = batch.column(2).flatten(), np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column(2)).to_numpy())
            chosen = np.flatnonzero(found.field("way").to_numpy() == way)
            if len(chosen):
                yield batch, found.take(pa.array(chosen)), text[chosen]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found, text in places(batches, _SORTED):
            data = [t.encode() for t in batch.column(1).to_pylist()]
            spans = zip(text.tolist(), found.field("start").to_pylist(), found.field("n").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [found.field("gram"), batch.column(0).take(pa.array(text)), found.field("start"), found.field("n"),
                 found.field("offset"), pa.array([data[i][a: a + k - 1 + length] for i, a, k in spans], pa.binary())],
                names=["gram", "text_hash", "start", "n", "offset", "bytes"])

    def windows_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found, text in places(batches, _APART):
            start, n = found.field("start").to_numpy(), found.field("n").to_numpy()
            for index, data, offsets in text_chunks(batch.column(1), _SEGMENT):
                here = np.flatnonzero((text >= index) & (text < index + len(offsets) - 1))
                if not len(here):
                    continue
                hashes = PrefixHashes(data), PrefixHashes(data, _OTHER_BYTE, _OTHER_BASE)
                for some in np.array_split(here, len(here) // 5_000 + 1):
                    step = np.arange(n[some].sum()) - np.repeat(np.cumsum(n[some]) - n[some], n[some])
                    owner, at = np.repeat(text[some], n[some]), np.repeat(start[some], n[some]) + step
                    window, rest = (h.of(offsets[owner - index] + at, length).view(np.int64) for h in hashes)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(window), pa.array(rest), batch.column(0).take(pa.array(owner)), pa.array(at)],
                        names=["window", "rest", "text_hash", "start"])

    sources = marked.select("text_hash", "text", "marks")
    sorted_ = map_whole_groups(
        sources.mapInArrow(windows, "gram long, text_hash long, start long, n int, offset int, bytes binary"), "gram",
        lambda table, starts: repeated_windows(table, starts, length), "text_hash long, `from` long, `to` long", max_rows=4_000)
    apart = _repeated(
        sources.where(F.exists("marks", lambda m: m.way == _APART)).mapInArrow(
            windows_apart, "window long, rest long, text_hash long, start long"), "window", "rest",
    ).where("again").select("text_hash", F.col("start").alias("from"), (F.col("start") + length).alias("to"))
    ranges = sorted_.unionByName(apart).groupBy("text_hash").agg(F.collect_list(F.struct("from", "to")).alias("ranges"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, ranges = batch.column(2), batch.column(3)
            whole, found = marks.flatten(), ranges.flatten()
            again = whole.field("again").to_numpy(zero_copy_only=False)
            text = np.r_[np.repeat(np.arange(len(batch)), pc.list_value_length(marks).to_numpy())[again],
                         np.repeat(np.arange(len(batch)), pc.list_value_length(ranges).fill_null(0).to_numpy())]
            start = whole.field("start").to_numpy()[again]
            opens = np.r_[start, found.field("from").to_numpy()]
            closes = np.r_[start + whole.field("n").to_numpy()[again] - 1 + length, found.field("to").to_numpy()]
            order = np.lexsort((opens, text))
            text, opens, closes = text[order], opens[order], closes[order]
            # Texts lie so far apart that no range reaches into the next one.
            reach = np.maximum.accumulate(closes + (text << 32))
            new = np.flatnonzero(np.r_[True, (opens + (text << 32))[1:] > reach[:-1]][: len(text)])
            closes = reach[np.r_[new[1:], len(text)][: len(new)] - 1] - (text[new] << 32)
            edge = np.searchsorted(text[new], np.arange(len(batch) + 1))
            spans = pa.StructArray.from_arrays([pa.array(opens[new]), pa.array(closes)], ["from", "to"])
            digests, pairs = [], list(zip(opens[new].tolist(), closes.tolist()))
            for i, value in enumerate(batch.column(1).to_pylist()):
                data, kept, at = value.encode(), hashlib.sha256(), 0
                for start, end in pairs[edge[i]: edge[i + 1]]:
                    kept.update(data[at:start])
                    at = end
                kept.update(data[at:])
                digests.append(kept.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(edge, pa.int32()), spans), pa.array(digests, pa.string())],
                names=["text_hash", "spans", "kept_sha256"])

    outcomes = marked.where("copies = 1").select("text_hash", "text", "marks").join(ranges, "text_hash", "left").mapInArrow(
        removed, "text_hash long, spans array<struct<`from`: long, `to`: long>>, kept_sha256 string")
    copied = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    all_of_it = F.array(F.struct(F.lit(0).cast("long").alias("from"), F.col("n_bytes").alias("to")))
    spans = F.when(copied, all_of_it).otherwise(F.coalesce("spans", F.slice(all_of_it, 1, 0)))
    return (
        rows.join(distinct.drop("row"), "text_hash").join(outcomes, "text_hash", "left")
        .select(F.col("id").alias(id_col), "n_bytes", spans.alias("spans"),
                F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"))
        .withColumn("n_removed", F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["to"] - s["from"]))
    )
