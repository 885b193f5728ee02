"""Right and wrong answers of many students at once, added up before they leave a task.

A student's marks are one string, in which a booklet's item stands at its
position: 1 is right, 0 wrong and anything else no answer.  Whole batches are
read as tables of students by items, so no row is made per answer.

This small module is pickled by value, so executors run it without the
package being installed there.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# For each booklet its items in ascending order, and their positions from 1.
Places = dict[int, tuple[np.ndarray, np.ndarray]]
Batches = Iterable[pa.RecordBatch]
# Sums that a task holds before it hands them on.
MOST_SUMS = 1 << 21
SCORE_GROUPS = "co_caderno bigint, grupo bigint, r bigint, w bigint, items array<bigint>, answered array<bigint>, right array<bigint>"


def marked(batch: pa.RecordBatch, places: Places) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each booklet with its rows in ``batch`` (``co_caderno``, marks) and their table: 1 right, 0 wrong, above 1 no answer."""
    booklets, strings = batch.column(0).to_numpy(), batch.column(1).cast(pa.large_binary())
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)
    if len(data) and data.max() > 127:
        # Positions count characters, so each must be one byte.
        strings = pa.array([s.decode().encode("ascii", "replace") for s in strings.to_pylist()], pa.large_binary())
        data = np.frombuffer(strings.buffers()[2], np.uint8)
    data = np.append(data, np.uint8(0))
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset:strings.offset + len(strings) + 1]
    for booklet in np.unique(booklets).tolist():
        rows, at = np.flatnonzero(booklets == booklet), places[booklet][1] - 1
        starts, ends = offsets[rows][:, None], offsets[rows + 1][:, None]
        found = starts + at
        yield booklet, rows, data[np.where((at >= 0) & (found < ends), found, len(data) - 1)] - np.uint8(48)


def score_groups(places: Places, patterns: bool) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """``mapInArrow`` body that counts students (``co_caderno``, marks, ``grupo``) of equal score.

    A row gives the ``w`` students of a booklet and ``grupo`` with ``r`` right
    answers, and for each item how many of them answered it and got it right.
    With ``patterns`` they also answered the same items.  Several rows may
    belong to one group, also within a task.
    """
    def rows(sums: dict) -> pa.RecordBatch:
        columns: list[list] = [[] for _ in range(7)]
        for (booklet, group, r, _), (w, answered, right) in sums.items():
            given = answered > 0
            for column, value in zip(columns, (booklet, group, r, w, places[booklet][0][given], answered[given], right[given])):
                column.append(value)
        types = [pa.int64()] * 4 + [pa.list_(pa.int64())] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["co_caderno", "grupo", "r", "w", "items", "answered", "right"])

    def count(batches: Batches) -> Iterator[pa.RecordBatch]:
        sums, held = {}, 0
        for batch in batches:
            groups = batch.column(2).to_numpy()
            for booklet, at, marks in marked(batch, places):
                known, right = marks < 2, marks == 1
                keys = np.stack([groups[at], right.sum(axis=1)], axis=1).astype(np.int64).view(np.uint8).reshape(len(at), 16)
                if patterns:
                    keys = np.concatenate([keys, np.packbits(known, axis=1)], axis=1)
                keys = np.ascontiguousarray(keys).view(f"V{keys.shape[1]}").ravel()
                order = np.argsort(keys, kind="stable")
                keys = keys[order]
                starts = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
                counts = np.diff(np.append(starts, len(keys)))
                each = [np.add.reduceat(table[order], starts, axis=0, dtype=np.int64) for table in (known, right)]
                for key, w, answered, hits in zip(keys[starts].tolist(), counts.tolist(), *each):
                    if not answered.any():
                        continue
                    group, r = np.frombuffer(key[:16], np.int64).tolist()
                    total = sums.get(name := (booklet, group, r, key[16:]))
                    if total is None:
                        sums[name] = [w, answered.copy(), hits.copy()]
                        held += 2 * len(hits)
                    else:
                        total[0] += w
                        total[1] += answered
                        total[2] += hits
            if held > MOST_SUMS:
                yield rows(sums)
                sums, held = {}, 0
        if sums:
            yield rows(sums)

    return count


cloudpickle.register_pickle_by_value(sys.modules[__name__])
