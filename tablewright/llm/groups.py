"""Helpers for tasks that handle whole groups of rows in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def map_whole_groups(df: DataFrame, key: str, fn: Callable[[pa.Table, np.ndarray], pa.RecordBatch], schema: str,
                     max_rows: int = 20_000) -> DataFrame:
    """Apply ``fn`` to runs of complete groups of ``key``, a long column.

    Rows are dealt and sorted by ``key``.  ``fn`` gets a table of one or more whole groups, about
    ``max_rows`` rows at a time, and the index at which each group starts (with the row count last), so
    small groups can be handled together.  Groups must have a size bound of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0

        def handled(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(parts).combine_chunks()
            keys = table.column(key).to_numpy()
            return fn(table, np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)])

        for batch in (whole.slice(at, max_rows) for whole in batches for at in range(0, len(whole), max_rows)):
            keys = batch.column(batch.schema.get_field_index(key)).to_numpy()
            # Everything before the last key is complete; that key may go on in the next batch.
            last = int(np.searchsorted(keys, keys[-1]))
            before = held[-1].column(held[-1].schema.get_field_index(key))[-1].as_py() if held else None
            if held and before != keys[-1] and rows + last >= max_rows:
                yield handled([*held, batch.slice(0, last)] if last else held)
                held, rows = [], 0
                batch = batch.slice(last)
            held.append(batch)
            rows += len(batch)
        if held:
            yield handled(held)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each of ``n`` items with the smallest item that the links ``a[i]``-``b[i]`` connect it to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(jumped := new[new], new):
            new = jumped
        new = new[label]
        if np.array_equal(new, label):
            return label
        label = new


def links_to_least(ids: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link every item to the smallest of the ``ids`` with its label, as two arrays of ids."""
    least = ids.copy()
    np.minimum.at(least, label, ids)
    far = np.flatnonzero(ids != least[label])
    return ids[far], least[label[far]]


def fixed_rows(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """A binary column of equally long values as a matrix."""
    flat = b"".join(column.to_pylist())
    return np.frombuffer(flat, dtype).reshape(len(column), -1)
