"""Item response models: student abilities and item difficulties (Rasch model).

Model: P(correct) = 1 / (1 + exp(b_item - theta_student)).

The likelihood of a student's ability depends only on which items the student
answered and how many were correct.  Both are read from the student's line, a
batch of lines at a time, so answers are never rows of their own.  The
calibration compresses students to distinct ``(answered items, raw score)``
groups with a count, and each item's right answers in the group.  In practice
a booklet fixes the answered items, so the groups number about booklets x
scores, whatever the population.  Abilities are solved by Newton's method in
small helpers, which Spark runs in parallel; the sums that update difficulties
are Spark aggregates per item.  Only the items, their positions in the
booklets and their difficulties are brought to the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examstat.operators.ability import abilities, student_abilities
from examstat.operators.marks import SCORE_GROUPS, Places, score_groups
from examstat.plans.model import Model, model_query
from examstat.session import materialize

MAX_CALIBRATION_ROUNDS = 500
TOLERANCE = 1e-9


def group_abilities(groups: DataFrame, difficulties: dict[int, float]) -> DataFrame:
    """``groups`` (``items``, ``r``, ``w``, ``right``) with their ability and chances per item."""
    return groups.select("items", "r", "w", "right").mapInPandas(
        abilities(difficulties),
        "items array<bigint>, r bigint, w bigint, right array<bigint>, theta double, p array<double>")


def item_places(composicao: DataFrame, items: DataFrame) -> Places:
    """The ``items`` of each booklet and their positions, bounded by the item table."""
    placed: dict[int, list[tuple[int, int]]] = {}
    for r in composicao.join(items.select("co_item"), "co_item").select("co_caderno", "co_item", "posicao").collect():
        placed.setdefault(r["co_caderno"], []).append((r["co_item"], r["posicao"] or 0))
    return {booklet: tuple(np.array(sorted(pairs), np.int64).T) for booklet, pairs in placed.items()}


def with_marks(students: DataFrame, places: Places, *keep: Column | str) -> DataFrame:
    """``co_caderno``, marks and ``keep`` of the students whose booklet is among ``places``.

    An answer counts under the rules of the answer table: its position lies
    within the choice string and its correctness character is 1 or 0.
    """
    marks = F.coalesce(F.substring("ds_vt_ace_obj", F.lit(1), F.length("ds_vt_esc_obj")), F.lit(""))
    return students.where(F.col("co_caderno").isin(list(places))).select("co_caderno", marks.alias("marks"), *keep)


@model_query
def student_theta_estimates(m: Model) -> DataFrame:
    """Maximum-likelihood ability of each student given the published difficulties.

    NULL when the student answered every counted item right or every one wrong.
    """
    items = m.item_prova.where((F.col("item_mantido") == 1) & F.col("parametro_b").isNotNull())
    given = {r["co_item"]: r["parametro_b"] for r in items.select("co_item", "parametro_b").collect()}
    places = item_places(m.placements, items)
    return with_marks(m.student_vectors(), places, "co_estudante").mapInArrow(
        student_abilities(places, given), "co_estudante bigint, n_itens bigint, n_acertos bigint, theta double")


def _groups(students: DataFrame, places: Places) -> DataFrame:
    """Distinct (answered items, raw score) groups whose ability is finite, with their students and right answers."""
    parts = with_marks(students, places, F.lit(0).cast("bigint").alias("grupo")).mapInArrow(
        score_groups(places, patterns=True), SCORE_GROUPS)
    merged = (parts.where((F.col("r") > 0) & (F.col("r") < F.size("items"))).groupBy("items", "r")
              .agg(F.sum("w").alias("w"), F.collect_list("right").alias("parts")))
    none = F.transform("items", lambda item: F.lit(0).cast("bigint"))
    return merged.select("items", "r", "w", F.aggregate(
        "parts", none, lambda total, part: F.zip_with(total, part, lambda a, b: a + b)).alias("right"))


def _centred(b: dict[int, float]) -> dict[int, float]:
    mean = sum(b.values()) / len(b)
    return {i: v - mean for i, v in b.items()}


def calibrate(m: Model) -> tuple[DataFrame, dict[int, float], dict[int, tuple[int, int]]]:
    """Joint maximum-likelihood Rasch calibration.

    Students and items whose answers are all right or all wrong are dropped
    repeatedly first.  Returns the groups of the remaining students, the
    centred difficulty of each remaining item and each one's (answers,
    correct) totals; there are no difficulties when nothing remains.
    """
    items = m.item_prova.where(F.col("item_mantido") == 1).select("co_item")
    while True:
        groups = materialize(_groups(m.student_vectors(keyed=False), item_places(m.placements, items)), "rasch_groups")
        counted = (groups.select("w", F.explode(F.arrays_zip("items", "right")).alias("x")).groupBy("x.items")
                   .agg(F.sum("w").alias("n"), F.sum("x.right").alias("s")).collect())
        totals = {r["items"]: (r["n"], r["s"]) for r in counted if 0 < r["s"] < r["n"]}
        if len(totals) == len(counted):
            break
        items = items.where(F.col("co_item").isin(sorted(totals)))
    if not totals:
        return groups, {}, {}
    b = _centred({i: math.log((n - s) / s) for i, (n, s) in totals.items()})
    for _ in range(MAX_CALIBRATION_ROUNDS):
        chance = F.explode(F.arrays_zip("items", "p")).alias("x")
        expected = (group_abilities(groups, b).select("w", chance).groupBy("x.items")
                    .agg(F.sum(F.col("w") * F.col("x.p")).alias("right"),
                         F.sum(F.col("w") * F.col("x.p") * (1 - F.col("x.p"))).alias("information")).collect())
        last, b = b, _centred({i: b[i] + (right - totals[i][1]) / information for i, right, information in expected})
        if max(abs(b[i] - last[i]) for i in b) < TOLERANCE:
            return groups, b, totals
    raise ArithmeticError(f"item difficulties did not settle in {MAX_CALIBRATION_ROUNDS} rounds")


@model_query
def rasch_item_calibration(m: Model) -> DataFrame:
    """Joint maximum-likelihood difficulties of the kept items, centred on 0.

    Students and items with only right or only wrong answers are removed
    repeatedly first.  Abilities (per student group) and difficulties (per
    item) are then updated in turn until the difficulties stop moving.
    """
    _, b, totals = calibrate(m)
    estimates = m.spark.createDataFrame([(i, totals[i][0], b[i]) for i in sorted(b)],
                                        "co_item bigint, n bigint, b_estimado double")
    given = m.item_prova.select("co_item", F.col("parametro_b").alias("b_dado"))
    return estimates.join(given, "co_item", "left").select("co_item", "n", "b_estimado", "b_dado")


@model_query
def item_fit_statistics(m: Model) -> DataFrame:
    """Infit and outfit mean squares of each calibrated item, beside the given ones.

    Over the answers kept by the calibration, with each student's ability and
    each item's difficulty at the joint maximum: outfit = mean of squared
    standardised residuals (x - P)^2 / (P (1 - P)); infit = sum of squared
    residuals over the sum of variances P (1 - P).  Students of a group share
    P, so their residuals follow from the group's right answers.
    """
    groups, b, _ = calibrate(m)
    if not b:
        return m.spark.createDataFrame([], "co_item bigint, n bigint, infit double, outfit double, "
                                           "infit_dado double, outfit_dado double")
    rows = group_abilities(groups, b).select("w", F.explode(F.arrays_zip("items", "right", "p")).alias("x"))
    p, right, w = F.col("x.p"), F.col("x.right"), F.col("w")
    squares, variance = right * (1 - p) * (1 - p) + (w - right) * p * p, p * (1 - p)
    fit = rows.groupBy(F.col("x.items").alias("co_item")).agg(
        F.sum("w").alias("n"), (F.sum(squares) / F.sum(w * variance)).alias("infit"),
        (F.sum(squares / variance) / F.sum("w")).alias("outfit"))
    given = m.item_prova.select("co_item", F.col("infit").alias("infit_dado"), F.col("outfit").alias("outfit_dado"))
    return fit.join(given, "co_item", "left").select("co_item", "n", "infit", "outfit", "infit_dado", "outfit_dado")
