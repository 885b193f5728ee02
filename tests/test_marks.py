"""Answers added up in the tasks: few rows leave them, and positions count characters."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from examstat.operators.marks import SCORE_GROUPS, score_groups
from examstat.plans import irt, psychometrics
from examstat.plans.model import ExamModel

PLACES = {1: (np.array([5, 7, 9]), np.array([2, 1, 4]))}


def grouped(spark, rows, patterns):
    students = spark.createDataFrame(rows, "co_caderno bigint, ds_vt_esc_obj string, ds_vt_ace_obj string, grupo bigint").coalesce(1)
    return irt.with_marks(students, PLACES, "grupo").mapInArrow(score_groups(PLACES, patterns), SCORE_GROUPS).collect()


def test_answers_are_read_by_character(spark):
    # Made-up strings: a letter of two bytes, a choice string that ends early, a missing one and an unknown booklet.
    rows = [(1, "ABCD", "1é01", 0), (1, "AB", "0111", 0), (1, None, "1111", 0), (2, "ABCD", "1111", 0)]
    found = {(r.r, r.w, tuple(r.items), tuple(r.right)) for r in grouped(spark, rows, True)}
    assert found == {(2, 1, (7, 9), (1, 1)), (1, 1, (5, 7), (1, 0))}


def test_a_task_gives_one_row_for_each_score(spark):
    rnd = random.Random(4)
    rows = [(1, "AAAA", "".join(rnd.choice("01.") for _ in range(4)), rnd.randrange(2)) for _ in range(3000)]
    found = grouped(spark, rows, False)
    expected = Counter()
    for _, _, marks, group in rows:
        used = [marks[1], marks[0], marks[3]]
        if used != [".", ".", "."]:
            expected.update({(group, used.count("1"), item): 1 for item, mark in zip((5, 7, 9), used) if mark != "."})
    assert len(found) == len({(r.grupo, r.r) for r in found}) <= 8
    assert {(r.grupo, r.r, i): n for r in found for i, n in zip(r.items, r.answered)} == expected


def test_students_are_not_shuffled_for_their_ability(spark, data_dir):
    plan = irt.student_theta_estimates(ExamModel.from_folder(spark, f"{data_dir}/sf0.001"))
    assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()


def test_the_calibration_keeps_groups_of_students(spark, data_dir):
    model = ExamModel.from_folder(spark, f"{data_dir}/sf0.001")
    groups, b, totals = irt.calibrate(model)
    assert groups.count() < model.lines.count() / 2
    assert groups.agg(F.sum("w")).first()[0] == max(n for n, _ in totals.values()) and set(b) == set(totals)


def plan_of(spark, data_dir, query):
    return query(ExamModel.from_folder(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().optimizedPlan().toString()


def test_bias_explodes_only_sums(spark, data_dir):
    plan = plan_of(spark, data_dir, psychometrics.item_bias_by_sex)
    assert "MapInArrow" in plan and "lambda" not in plan


def test_dimensions_read_answers_in_batches(spark, data_dir):
    assert "lambda" not in plan_of(spark, data_dir, psychometrics.exam_dimensionality)


def test_reliability_reads_answers_in_batches(spark, data_dir):
    assert "lambda" not in plan_of(spark, data_dir, psychometrics.exam_reliability)


def test_fit_needs_no_row_for_a_student(spark, data_dir):
    model = ExamModel.from_folder(spark, f"{data_dir}/sf0.001")
    fit = irt.item_fit_statistics(model)
    assert "rasch_students" not in "".join(fit.inputFiles()) and fit.count() > 0
