"""Queries without a SQL statement, checked against brute-force computations,
plus sort orders and edge rules the statements do not assert."""

from __future__ import annotations

import math

import numpy as np
import pytest

from examstat.plans import dashboard, irt, normalize, scores
from examstat.plans.model import ExamModel


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return ExamModel.from_folder(spark, f"{data_dir}/odd")


def test_flagship_is_sorted_by_mean(model):
    rows = dashboard.proficiency_by_region(model).collect()
    means = [r["prof_media"] for r in rows if r["prof_media"] is not None]
    assert means == sorted(means, reverse=True)


def test_histogram_bins_cover_scores_in_range(model):
    hist = dashboard.score_histogram(model).collect()
    assert [r["label"] for r in hist][:2] == ["(0, 5]", "(5, 10]"] and len(hist) == 20
    scores_in = [r["nt_ger"] for r in model.notas.collect() if r["nt_ger"] is not None and 0 < r["nt_ger"] <= 100]
    assert sum(r["n"] for r in hist) == len(scores_in)


def test_totals_agree_between_place_queries(model):
    total = sum(r["total"] for r in dashboard.proficiency_by_region(model).collect())
    assert total == dashboard.student_region_scores(model).count()
    by_name = sum(r["total_estudantes"] for r in dashboard.students_per_municipality(model).collect())
    by_code = sum(r["total_estudantes"] for r in dashboard.students_per_municipality_code(model).collect())
    assert by_name == by_code


def test_course_municipalities_sort_by_bytes(model):
    names = [r["municipio"] for r in dashboard.course_municipalities(model).collect()]
    assert names == sorted(names, key=lambda s: s.encode("utf-8"))


def test_approximate_quantiles_are_within_rank_tolerance(model):
    rows = dashboard.student_region_scores(model).collect()
    by_region: dict[str, list[float]] = {}
    for r in rows:
        if r["nt_ger"] is not None:
            by_region.setdefault(r["regiao"], []).append(r["nt_ger"])
    for r in scores.approx_score_quantiles_by_region(model).collect():
        values = sorted(by_region[r["regiao"]])
        n = len(values)
        target = math.ceil(r["quantil"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["valor"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_approximate_medians_per_course(model):
    lines = model.student_scores(keyed=False).collect()
    per_course: dict[int, list[float]] = {}
    for r in lines:
        if r["co_curso"] is not None and r["nt_ger"] is not None:
            per_course.setdefault(r["co_curso"], []).append(r["nt_ger"])
    got = scores.approx_course_median_scores(model).collect()
    assert len(got) == len(per_course)
    for r in got:
        values = sorted(per_course[r["co_curso"]])
        n = len(values)
        assert r["n"] == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r["mediana_aprox"]]
        assert min(abs(k - math.ceil(n / 2)) for k in ranks) <= max(1.0, 0.01 * n)


def test_distinct_patterns_within_five_percent(model):
    rows = model.student_vectors(keyed=False).collect()
    exact: dict[int, set] = {}
    for r in rows:
        if r["ds_vt_esc_obj"]:
            exact.setdefault(r["co_caderno"], set()).add(r["ds_vt_esc_obj"])
    for r in scores.approx_distinct_answer_patterns(model).collect():
        assert abs(r["n_padroes"] - len(exact[r["co_caderno"]])) <= 0.05 * len(exact[r["co_caderno"]])
        assert r["n_padroes"] <= r["n_estudantes"]


def test_regression_matches_numpy(model):
    rows = [r for r in model.notas.collect()
            if r["proficiencia"] is not None and all(r[f"qt_acerto_a_{i}"] is not None for i in range(1, 6))]
    x = np.array([[1.0] + [r[f"qt_acerto_a_{i}"] for i in range(1, 6)] for r in rows])
    y = np.array([r["proficiencia"] for r in rows])
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    r2 = 1 - ((y - x @ coef) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    got = {r["termo"]: r for r in scores.proficiency_regression(model).collect()}
    assert [got[t]["coeficiente"] for t in scores.REGRESSION_TERMS] == pytest.approx(list(coef), abs=1e-8)
    assert got["intercepto"]["n"] == len(rows) and got["intercepto"]["r2"] == pytest.approx(r2)


def test_course_effects_match_plain_computation(model):
    notes = {r["co_nota"]: r["nt_ger"] for r in model.notas.collect()}
    courses: dict[int, list[float]] = {}
    for r in model.estudante.collect():
        if r["co_curso"] is not None and notes[r["co_nota"]] is not None:
            courses.setdefault(r["co_curso"], []).append(notes[r["co_nota"]])
    every = np.concatenate(list(courses.values()))
    n, c, mean = len(every), len(courses), every.mean()
    within = sum(((np.array(v) - np.mean(v)) ** 2).sum() for v in courses.values()) / (n - c)
    between = sum(len(v) * (np.mean(v) - mean) ** 2 for v in courses.values()) / (c - 1)
    effect = max(0.0, (between - within) / ((n - sum(len(v) ** 2 for v in courses.values()) / n) / (c - 1)))
    got = {r["co_curso"]: r for r in scores.course_effects(model).collect()}
    assert set(got) == set(courses)
    for code, v in courses.items():
        weight = effect / (effect + within / len(v))
        assert tuple(got[code])[1:] == pytest.approx(
            (len(v), np.mean(v), weight, mean + weight * (np.mean(v) - mean), effect / (effect + within)), abs=1e-9)


def test_flat_table_normalises_back(model):
    flat = normalize.flatten_students(model)
    tables = normalize.normalize_flat(flat)
    assert tables["estudante"].count() == model.estudante.count()
    original = {r["co_nota"]: r for r in model.notas.collect()}
    for r in tables["notas"].collect():
        assert r == original[r["co_nota"]]
    # Courses that students cite come back with their attributes; a cited code
    # the course table lacks comes back with NULL attributes, since the flat
    # row cannot tell it from a course whose attributes are all NULL.
    courses = {r["co_curso"]: r for r in model.curso.collect()}
    rebuilt = {r["co_curso"]: r for r in tables["curso"].collect()}
    assert set(rebuilt) == {r["co_curso"] for r in model.estudante.collect() if r["co_curso"] is not None}
    for code, row in rebuilt.items():
        if code in courses:
            assert row == courses[code]
        else:
            assert [row[c] for c in ("modalidade", "qtd_vagas", "co_ies", "co_municipio")] == [None] * 4


def _ability(b, r):
    lo, hi = -20.0, 20.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if sum(1 / (1 + math.exp(bi - mid)) for bi in b) < r:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def test_theta_estimates_solve_the_likelihood_equation(model):
    rows = irt.student_theta_estimates(model).limit(200).collect()
    items = {r["co_item"]: r for r in model.item_prova.collect()}
    answers = model.resposta.collect()
    by_student: dict[int, list] = {}
    for a in answers:
        it = items[a["co_item"]]
        if a["acerto"] is not None and it["item_mantido"] == 1 and it["parametro_b"] is not None:
            by_student.setdefault(a["co_vetor"], []).append((it["parametro_b"], a["acerto"]))
    for r in rows:
        pairs = by_student[r["co_estudante"]]
        rr = sum(x for _, x in pairs)
        assert (r["n_itens"], r["n_acertos"]) == (len(pairs), rr)
        if 0 < rr < len(pairs):
            assert r["theta"] == pytest.approx(_ability([b for b, _ in pairs], rr), abs=1e-6)
        else:
            assert r["theta"] is None


def test_rasch_calibration_solves_joint_equations(model):
    got = {r["co_item"]: r for r in irt.rasch_item_calibration(model).collect()}
    assert abs(sum(r["b_estimado"] for r in got.values())) < 1e-6
    # At the joint maximum each kept student's ability solves its own equation
    # and each item's expected correct count equals its observed count.
    items = {r["co_item"]: r for r in model.item_prova.collect()}
    answers = [a for a in model.resposta.collect()
               if a["acerto"] is not None and a["co_item"] in got and items[a["co_item"]]["item_mantido"] == 1]
    by_student: dict[int, list] = {}
    for a in answers:
        by_student.setdefault(a["co_vetor"], []).append((a["co_item"], a["acerto"]))
    expected = {i: 0.0 for i in got}
    observed = {i: 0 for i in got}
    information = {i: 0.0 for i in got}
    for pairs in by_student.values():
        r = sum(x for _, x in pairs)
        if 0 < r < len(pairs):
            theta = _ability([got[i]["b_estimado"] for i, _ in pairs], r)
            for i, x in pairs:
                p = 1 / (1 + math.exp(got[i]["b_estimado"] - theta))
                expected[i] += p
                information[i] += p * (1 - p)
                observed[i] += x
    # What is left, over the item's information, is how far a Newton step would still move its difficulty.
    for i in got:
        assert abs(expected[i] - observed[i]) < 1e-6 * information[i]


def test_item_fit_matches_direct_computation(model):
    b = {r["co_item"]: r["b_estimado"] for r in irt.rasch_item_calibration(model).collect()}
    fit = {r["co_item"]: r for r in irt.item_fit_statistics(model).collect()}
    assert set(fit) == set(b)
    items = {r["co_item"]: r for r in model.item_prova.collect()}
    by_student: dict[int, list] = {}
    for a in model.resposta.collect():
        if a["acerto"] is not None and a["co_item"] in b and items[a["co_item"]]["item_mantido"] == 1:
            by_student.setdefault(a["co_vetor"], []).append((a["co_item"], a["acerto"]))
    sq = {i: 0.0 for i in b}
    var = {i: 0.0 for i in b}
    z2 = {i: [] for i in b}
    for pairs in by_student.values():
        r = sum(x for _, x in pairs)
        if 0 < r < len(pairs):
            theta = _ability([b[i] for i, _ in pairs], r)
            for i, x in pairs:
                p = 1 / (1 + math.exp(b[i] - theta))
                sq[i] += (x - p) ** 2
                var[i] += p * (1 - p)
                z2[i].append((x - p) ** 2 / (p * (1 - p)))
    for i, row in fit.items():
        assert row["n"] == len(z2[i])
        assert row["infit"] == pytest.approx(sq[i] / var[i], rel=1e-4)
        assert row["outfit"] == pytest.approx(sum(z2[i]) / len(z2[i]), rel=1e-4)
