"""Shared text helpers: the word pattern, row identities and vectorised word hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

_U = np.uint64
_STEP = 0x9E3779B97F4A7C15


def word_count(text: Column) -> Column:
    """Number of words in ``text`` (0 for NULL)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_key(id_col: str, text_col: str) -> Column:
    """Identity of a row for joins: equal for exact repeats of a row, different when only the id repeats."""
    return F.xxhash64(F.col(id_col), F.col(text_col), F.col(text_col).isNull())


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (splitmix64's finaliser)."""
    x = np.atleast_1d(x)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def seeded64(n: int, seed: int) -> np.ndarray:
    """``n`` reproducible 64-bit values."""
    start = (seed * _STEP) % 2**64
    return mix64(np.arange(1, n + 1, dtype=_U) * _U(_STEP) + _U(start))


_BYTE_VALUE = seeded64(256, 1)
_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
_FOLDED_VALUE = _BYTE_VALUE[_FOLDED]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    steps = np.full(n, base, _U)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def text_chunks(texts: pa.Array, max_bytes: int = 2_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split an Arrow string array into runs of at most ``max_bytes`` (one text at least).

    Yields (index of the first text, its bytes as uint8, offsets of every text within them);
    NULL reads as empty text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (A-Z folded unless told otherwise) and, per text, the index of its first word.

    Prefix sums of a polynomial give every word's hash without a loop over words.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, _U), np.zeros(len(offsets), np.int64)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    prefix = np.zeros(n + 1, _U)
    np.cumsum((_FOLDED_VALUE if fold else _BYTE_VALUE)[data] * powers(_BASE, n), out=prefix[1:])
    hashes = mix64((prefix[ends] - prefix[starts]) * powers(_BASE_INVERSE, n)[starts] + (ends - starts).astype(_U))
    return hashes, np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """64-bit hashes of every ``width`` neighbouring word hashes."""
    prefix = np.zeros(len(words) + 1, _U)
    np.cumsum(words * powers(_BASE, len(words)), out=prefix[1:])
    return mix64((prefix[width:] - prefix[:-width]) * powers(_BASE_INVERSE, max(0, len(words) + 1 - width)))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of every text's ``width``-word shingles.

    A text with fewer words has its whole word sequence as one shingle; a text without words has none.
    """
    for _, data, offsets in text_chunks(texts):
        words, firsts = word_hashes(data, offsets)
        rolled = np.zeros(max(0, len(words) - width + 1), _U)
        for i in range(width):
            rolled = mix64(rolled * _U(_STEP) + words[i: i + len(rolled)] + _U(i + 1))
        for a, b in zip(firsts[:-1], firsts[1:]):
            if b - a >= width:
                yield np.unique(rolled[a: b - width + 1])
            else:
                whole = np.full(min(1, b - a), b - a, _U)
                for word in words[a:b]:
                    whole = mix64(whole * _U(_STEP) + word)
                yield whole


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later expressions read without computing them again.

    A generator stands between the two projections, so the optimiser cannot copy an expression into
    each of its uses, which inside a lambda would mean once per array element.
    """
    packed = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", F.explode(F.array(packed)).alias("__once")).select(*df.columns, "__once.*")
