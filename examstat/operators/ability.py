"""Newton solve of Rasch abilities, run inside ``mapInPandas`` and ``mapInArrow``.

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

MAX_NEWTON_STEPS = 100


def solve_abilities(b: np.ndarray, answered: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Maximum-likelihood abilities for item difficulties ``b``.

    Each row of ``answered`` tells which items count, ``r`` how many of them
    were right: more than none and fewer than all.  Newton's method on the
    concave log-likelihood, steps capped at 1.
    """
    n = answered.sum(axis=1)
    theta = np.log(r / (n - r)) + (answered * b).sum(axis=1) / n
    live = np.arange(len(r))
    for _ in range(MAX_NEWTON_STEPS):
        if not len(live):
            return theta
        p = answered[live] / (1.0 + np.exp(b - theta[live, None]))
        step = np.clip((r[live] - p.sum(axis=1)) / (p * (1.0 - p)).sum(axis=1), -1.0, 1.0)
        theta[live] += step
        live = live[~(np.abs(step) < 1e-12)]
    if len(live):
        raise ArithmeticError(f"ability for {r[live[0]]} of {n[live[0]]} items did not settle in {MAX_NEWTON_STEPS} steps")
    return theta


def solve_ability(b: np.ndarray, r: float) -> float:
    """Maximum-likelihood ability for difficulties ``b`` and raw score ``0 < r < len(b)``."""
    return float(solve_abilities(b, np.ones((1, len(b)), bool), np.array([r]))[0])


def abilities(difficulties: dict[int, float]):
    """``mapInPandas`` body that adds ``theta`` and ``p`` to groups of students.

    A group has its answered ``items`` and raw score ``r``; ``p`` is the chance
    of a right answer to each item at the group's ability.
    """
    def solve(batches):
        for pdf in batches:
            thetas, chances = [], []
            for items, r in zip(pdf["items"], pdf["r"]):
                b = np.array([difficulties[i] for i in items])
                thetas.append(solve_ability(b, float(r)))
                chances.append(1.0 / (1.0 + np.exp(b - thetas[-1])))
            yield pdf.assign(theta=thetas, p=chances)

    return solve


def student_abilities(places: Places, difficulties: dict[int, float]) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """``mapInArrow`` body: items answered, right answers and ability of each student (``co_caderno``, marks, id).

    Students of a batch who answered the same items and got as many right are
    solved once.  No ability is finite if all were right or all wrong.
    """
    b = {booklet: np.array([difficulties[i] for i in items.tolist()]) for booklet, (items, _) in places.items()}

    def solve(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for booklet, rows, marks in marked(batch, places):
                known = marks < 2
                n, r = known.sum(axis=1), (marks == 1).sum(axis=1)
                theta = np.full(len(rows), np.nan)
                finite = np.flatnonzero((r > 0) & (r < n))
                if len(finite):
                    keys = np.concatenate([np.packbits(known[finite], axis=1), r[finite, None].view(np.uint8)], axis=1)
                    _, first, group = np.unique(np.ascontiguousarray(keys).view(f"V{keys.shape[1]}").ravel(),
                                                return_index=True, return_inverse=True)
                    theta[finite] = solve_abilities(b[booklet], known[finite[first]], r[finite[first]])[group]
                some = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2).take(pa.array(rows[some])), pa.array(n[some]), pa.array(r[some]),
                     pa.array(theta[some], from_pandas=True)], ["co_estudante", "n_itens", "n_acertos", "theta"])

    return solve


cloudpickle.register_pickle_by_value(sys.modules[__name__])
