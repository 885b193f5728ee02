"""Copied answers against a comparison of all pairs, and two editions in one store."""

from __future__ import annotations

import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F
from examstat.plans.editions import compare_editions
from examstat.plans.load import load_model
from examstat.plans.model import Model
from examstat.plans.profiling import profile_columns
from examstat.plans.store import StoredModel, editions


class Students(Model):
    """A model of made-up students with answer strings."""

    def __init__(self, spark, rows):
        self.spark = spark
        self.rows = spark.createDataFrame(
            rows, "co_estudante bigint, co_curso bigint, co_caderno bigint, ds_vt_gab_obj string, ds_vt_esc_obj string")

    def student_vectors(self, keyed=True):
        return self.rows


def errors(key: str, choices: str) -> set:
    return {(i, c) for i, (k, c) in enumerate(zip(key, choices)) if k in "ABCDE" and c in "ABCDE" and k != c}


def test_editions_are_kept_side_by_side(spark, data_dir, tmp_path):
    out = str(tmp_path / "store")
    load_model(spark, f"{data_dir}/odd", out, edition="2025")
    first = {t: StoredModel(spark, out, "2025").table(t).count() for t in ("estudante", "curso")}
    load_model(spark, f"{data_dir}/sf0.001", out, edition="2026")
    assert editions(spark, out) == ["2025", "2026"]
    before, after = (StoredModel(spark, out, edition) for edition in ("2025", "2026"))
    assert {t: before.table(t).count() for t in first} == first

    def scores(m):
        found = {}
        for r in m.student_scores().collect():
            if r.co_curso is not None:
                found.setdefault(r.co_curso, []).append(r.nt_ger)
        return found

    one, two = scores(before), scores(after)
    found = {r.co_curso: tuple(r)[1:] for r in compare_editions(before, after).collect()}
    assert set(found) == set(one) | set(two)
    for course, values in found.items():
        a, b = ([s for s in edition.get(course, []) if s is not None] for edition in (one, two))
        means = [statistics.fmean(x) if x else None for x in (a, b)]
        change = means[1] - means[0] if a and b else None
        error = (statistics.variance(a) / len(a) + statistics.variance(b) / len(b)) ** 0.5 if min(len(a), len(b)) > 1 else None
        assert values == pytest.approx((len(one.get(course, [])), len(two.get(course, [])), *means, change, error), abs=1e-9)


def test_profile_of_text_columns(spark):
    rows = [("1,5", None), (" 1.5", "x"), ("1,5", " "), ("", "-2"), (None, "1e3"), ("1,5", "7")]
    df = spark.createDataFrame(rows, "Valor string, b string").withColumn("nu_linha", F.lit(1))
    found = {r.coluna: tuple(r)[2:] for r in profile_columns("t", df).collect()}
    assert found == {"valor": (6, 1, 1, 4, 1.5, 1.5, 3), "b": (6, 1, 1, 2, -2.0, 7.0, 5)}
