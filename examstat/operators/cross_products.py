"""Joint counts of right answers per booklet, and their principal components.

This small module is pickled by value, so executors run it without the
package being installed there.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from examstat.operators.marks import Batches, Places, marked


def joint_counts(places: Places) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """``mapInArrow`` body that adds up, for each booklet, how many students got both of two items right.

    The rows hold ``co_caderno`` and the student's marks; students who did not
    answer every item are left out.  One table of items by items per booklet
    leaves the task.
    """
    def count(batches: Batches) -> Iterator[pa.RecordBatch]:
        tables: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for booklet, _, marks in marked(batch, places):
                marks = marks[(marks < 2).all(axis=1)]
                if len(marks):
                    n, both = tables.get(booklet, (0, 0))
                    # Sums of a batch are small whole numbers, so floats hold them exactly.
                    answers = marks.astype(np.float64)
                    tables[booklet] = n + len(marks), both + (answers.T @ answers).astype(np.int64)
        for booklet, (n, both) in tables.items():
            k = len(both)
            i, j = np.divmod(np.arange(k * k), k)
            columns = [np.full(k * k, booklet), np.full(k * k, k), i.astype(np.int32), j.astype(np.int32), np.full(k * k, n), both.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["co_caderno", "k", "i", "j", "n", "both_right"])

    return count


def principal_components(pairs: pd.DataFrame) -> pd.DataFrame:
    """Eigenvalues of the item correlations of one booklet, in descending order."""
    size, n = int(pairs["i"].max()) + 1, int(pairs["n"].iloc[0])
    both = np.zeros((size, size))
    both[pairs["i"], pairs["j"]] = pairs["both"]
    right = np.diag(both)
    varies = np.flatnonzero((right > 0) & (right < n))
    right, both = right[varies], both[np.ix_(varies, varies)]
    spread = np.sqrt(right * (n - right))
    values = np.linalg.eigvalsh((n * both - np.outer(right, right)) / np.outer(spread, spread))[::-1]
    values = np.where(np.abs(values) < 1e-9, 0.0, values)
    return pd.DataFrame({"co_caderno": int(pairs["co_caderno"].iloc[0]), "componente": np.arange(1, len(values) + 1),
                         "autovalor": values, "parcela": values / max(1, len(values))})


cloudpickle.register_pickle_by_value(sys.modules[__name__])
