"""Finding phrases whose words occur together more often than chance: Toivonen's sampling method and exact scores."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.skew import lookup
from tablewright.llm.textwork import mix64, text_chunks
from tablewright.sources.tables import new_run_dir

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 1_500_000
# A filter has at most 2**28 bits (32 MB), whatever the corpus size.  A full filter only means more counting.
_FILTER_BITS = 28

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_BLANK, _STOP = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _STOP


def _string_hashes(values: pa.Array) -> np.ndarray:
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def _extended(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases that are one word longer."""
    return mix64(hashes * _STEP + words)


def _holds(filter_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes & _U(len(filter_) * 64 - 1)
    return (filter_[slot >> _U(6)] >> (slot & _U(63))) & _U(1) == 1


class _Words:
    """The words of a chunk of texts in order: piece of text, number of the distinct word and its (language, text, hash)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lang_of_text: np.ndarray, lang_hashes: np.ndarray, every: int):
        kind = _KIND[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = kind == 0
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        owner = np.searchsorted(offsets, starts, "right") - 1
        piece = np.cumsum(kind == _STOP, dtype=np.int32)[np.minimum(starts, len(data) - 1)] + owner
        if every > 1:
            taken = piece % every == 0
            starts, ends, owner, piece = starts[taken], ends[taken], owner[taken], piece[taken]
        self.piece = piece
        # Every other string is a word, the ones between are the gaps.
        cuts = np.stack([starts, ends], axis=1).ravel()
        strings = pa.LargeStringArray.from_buffers(max(0, len(cuts) - 1), pa.py_buffer(cuts), pa.py_buffer(_FOLD[data]))
        coded = strings.take(pa.array(np.arange(0, len(cuts) - 1, 2))).dictionary_encode()
        vocabulary = max(1, len(coded.dictionary))
        self.number, distinct = pd.factorize(lang_of_text[owner] * vocabulary + coded.indices.to_numpy())
        self.lang, word = np.divmod(distinct, vocabulary)
        self.text = coded.dictionary.take(pa.array(word))
        self.hashes = mix64(_string_hashes(coded.dictionary)[word] + lang_hashes[self.lang])

    def joined(self, at: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` words that begin at the given words."""
        words = [self.text.take(pa.array(self.number[at + i])) for i in range(length)]
        return pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string())).cast(pa.string())


def _phrases(batch: pa.RecordBatch, longest: int, proposed: np.ndarray | None = None, frequent: np.ndarray | None = None,
             missed: np.ndarray | None = None, every: int = 1) -> Iterator[tuple[pa.Array, _Words, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Count the phrases in a batch of (lang, text) chunk by chunk.

    Yields (language names, words of the chunk, length of the phrases, a word at which each begins, their hashes, their
    counts).  All three filters are optional and hold phrase hashes:

    * A phrase grows if ``proposed`` holds it and both phrases inside it grow; a phrase is counted if both phrases inside
      it grow.
    * With ``frequent``, only phrases that it holds are counted,
    * and all that contain one of ``missed``, phrases that should have grown.
    """
    langs = batch.column(0).cast(pa.string()).fill_null("und").dictionary_encode()
    lang_of_text, lang_hashes = langs.indices.to_numpy().astype(np.int64), _string_hashes(langs.dictionary)

    def within(filter_: np.ndarray | None, hashes: np.ndarray, otherwise: bool) -> np.ndarray:
        return np.full(len(hashes), otherwise) if filter_ is None else _holds(filter_, hashes)

    for first, data, offsets in text_chunks(batch.column(1), _CHUNK_BYTES):
        words = _Words(data, offsets, lang_of_text[first: first + len(offsets) - 1], lang_hashes, every)
        size = len(words.number)
        if not size:
            continue
        hashes = words.hashes
        grows, around = within(proposed, hashes, True), within(missed, hashes, False)
        example = np.empty(len(hashes), np.int64)
        example[words.number[::-1]] = np.arange(size)[::-1]
        yield langs.dictionary, words, 1, example, hashes, np.bincount(words.number)
        phrase, at = words.number, np.arange(size)
        for length in range(2, longest + 1):
            # ``phrase`` numbers the phrase that begins at each word; it is -1 where none can be part of a counted one.
            phrase = np.where((phrase >= 0) & (grows | around)[phrase], phrase, -1)
            at = at[at + length <= size]
            at = at[(phrase[at] >= 0) & (words.piece[at] == words.piece[at + length - 1])]
            at = at[phrase[at + 1] >= 0]
            if not len(at):
                break
            number, distinct = pd.factorize(phrase[at] * len(words.hashes) + words.number[at + length - 1])
            example = np.empty(len(distinct), np.int64)
            example[number[::-1]] = at[::-1]
            before, after = phrase[example], phrase[example + 1]
            hashes = _extended(hashes[before], words.hashes[words.number[example + length - 1]])
            inside = around[before] | around[after]
            asked = np.flatnonzero(within(frequent, hashes, True) | inside)
            yield langs.dictionary, words, length, example[asked], hashes[asked], np.bincount(number)[asked]
            grows, around = grows[before] & grows[after] & within(proposed, hashes, True), inside | within(missed, hashes, False)
            phrase = np.full(size, -1)
            phrase[at] = number


def _hash_counts(docs: DataFrame, longest: int, proposed: Broadcast | None = None, every: int = 1) -> DataFrame:
    """Counts of phrases by hash: all of them in every ``every``-th piece of text, or those that ``proposed`` lets in."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, _, hashes, counts in _phrases(batch, longest, proposed.value if proposed else None, every=every):
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["hash", "n"])

    return docs.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _text_counts(docs: DataFrame, longest: int, proposed: Broadcast, frequent: Broadcast, missed: Broadcast) -> DataFrame:
    """Counts of the phrases that the filters ask for: (lang, phrase, words, n); ``words`` is 0 for all words of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for langs, words, length, at, hashes, counts in _phrases(
                    batch, longest, proposed.value, frequent.value, missed.value):
                lang = words.lang[words.number[at]]
                if length == 1:
                    total = np.bincount(lang, counts).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [langs.take(pa.array(np.arange(len(total)))), pa.array([""] * len(total)),
                         pa.array(np.zeros(len(total), np.int32)), pa.array(total)], ["lang", "phrase", "words", "n"])
                    asked = np.flatnonzero(_holds(frequent.value, hashes))
                    lang, at, counts = lang[asked], at[asked], counts[asked]
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(lang)), words.joined(at, length), pa.array(np.full(len(at), length, np.int32)),
                     pa.array(counts)], ["lang", "phrase", "words", "n"])

    return docs.mapInArrow(count, "lang string, phrase string, words int, n long").groupBy("lang", "phrase", "words").agg(
        F.sum("n").alias("n"))


def _filter(spark: SparkSession, hashes: DataFrame) -> Broadcast:
    """A bit per hash value, in a table of bounded size that every task gets."""
    bits = min(_FILTER_BITS, max(16, math.ceil(math.log2(hashes.count() + 1)) + 5))
    slot = F.col("hash").bitwiseAND(F.lit(2**bits - 1))
    rows = hashes.select(F.shiftright(slot, 6).cast("int").alias("at"), F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bit")).groupBy(
        "at").agg(F.bit_or("bit").alias("bits")).toArrow()
    filter_ = np.zeros(2 ** (bits - 6), _U)
    filter_[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(_U)
    return spark.sparkContext.broadcast(filter_)


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5, min_count: int = 100,
                     every: int = 12) -> DataFrame:
    """Exact counts of all phrases of 1 to ``longest`` words that occur ``min_count`` times or more in their language.

    Returns (lang, phrase, words, n, total), with the number of all words of the language as ``total``.

    A sample of every ``every``-th piece of text proposes phrases, with a lowered count so that few are missed.  One
    pass over all texts counts them and their negative border by hash: the border are phrases that were not proposed
    although both phrases inside them were.  Any frequent phrase still uncounted contains a border phrase that is frequent
    too.  A last pass counts by text all phrases found frequent and all around such border phrases, so none is missing.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "phrases")
    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    expected = min_count / every
    lowered = max(1, math.floor(expected - 1.5 * math.sqrt(expected)))
    _hash_counts(rows, longest, every=every).where(F.col("n") >= lowered).write.parquet(f"{run}/proposed")
    sample = spark.read.parquet(f"{run}/proposed")
    proposed = _filter(spark, sample)
    _hash_counts(rows, longest, proposed).where(F.col("n") >= min_count).write.parquet(f"{run}/frequent")
    frequent = spark.read.parquet(f"{run}/frequent")
    missed = frequent.join(sample, "hash", "left_anti")
    _text_counts(rows, longest, proposed, _filter(spark, frequent), _filter(spark, missed)).where(
        (F.col("n") >= min_count) | (F.col("words") == 0)).write.parquet(f"{run}/counts")
    counts = spark.read.parquet(f"{run}/counts")
    # A language's phrases are limited by its words, so its share of the words tells whether it is a frequent key.
    return lookup(counts.where("words > 0"), counts.where("words = 0").select("lang", F.col("n").alias("total")), ["lang"], "total")


def _joined(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def association(a: Column, n: Column, l: Column, r: Column) -> Column:
    """``1000 * a * n / (l * r)`` rounded down, exact for counts of up to 17 digits."""
    a, n, l, r = (x.cast("decimal(17,0)") for x in (a, n, l, r))
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * a * n, l * r)


def find_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5, min_count: int = 100,
                      top: int = 2000, every: int = 12) -> DataFrame:
    """The ``top`` phrases of every language whose words occur together most often beyond chance.

    Texts are cut into pieces at punctuation and line ends, A-Z is lower-cased, and words are parted by spaces and
    tabs.  Returns lang (``und`` for NULL), rank, phrase, a (its count), l and r (the counts of its two parts), n (all
    words of the language) and score, ``1000 * a * n / (l * r)`` rounded down, for the cut with the lowest score.
    Phrases that a longer one explains, being as frequent, are left out.  Ties are ordered by count, then by phrase.
    NULL reads as an empty text; other columns are not read.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "collocations")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    known = written(frequent_phrases(docs, text_col, lang_col, longest, min_count, every), "phrases")
    split = F.split("phrase", " ")
    phrases = known.where("words > 1").withColumn("split", split)
    longer = known.where("words > 2").withColumn("split", split).select("lang", "n", F.explode(F.array(
        _joined(F.col("split"), F.lit(1), F.col("words") - 1), _joined(F.col("split"), F.lit(2), F.col("words") - 1))).alias("phrase"),
    ).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    left = phrases.join(longer, ["lang", "phrase"], "left").where("longer is null or longer < n")

    cuts = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda i: F.struct(
        i.alias("cut"), _joined(F.col("split"), F.lit(1), i).alias("l"), _joined(F.col("split"), i + 1, F.col("words") - i).alias("r")))
    parts = written(left.select("lang", "phrase", "words", F.col("n").alias("a"), F.col("total").alias("n"), F.inline(cuts)).select(
        "lang", "phrase", "words", "a", "n", "cut", F.stack(F.lit(2), F.lit("l"), "l", F.lit("r"), "r").alias("side", "part")), "parts")
    uses = parts.groupBy("lang", "part").agg(F.count(F.lit(1)).alias("uses"))
    sizes = written(uses.join(known.select("lang", F.col("phrase").alias("part"), F.col("n").alias("size")), ["lang", "part"]), "sizes")
    scored = lookup(parts, sizes, ["lang", "part"], "uses").groupBy("lang", "phrase", "a", "n", "cut").agg(
        F.max(F.when(F.col("side") == "l", F.col("size"))).alias("l"), F.max(F.when(F.col("side") == "r", F.col("size"))).alias("r"),
    ).withColumn("score", association(F.col("a"), F.col("n"), F.col("l"), F.col("r")))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return lowest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")
