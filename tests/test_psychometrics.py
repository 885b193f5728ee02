"""Reliability, dimensions, item analysis and item bias against numpy and plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from examstat.operators.stats import value_at_rank
from examstat.plans import psychometrics
from examstat.plans.load import load_model
from examstat.plans.model import ExamModel


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def model(request, spark, data_dir):
    return ExamModel.from_folder(spark, f"{data_dir}/{request.param}")


@pytest.fixture(scope="module")
def answers(model):
    """All answers as (student, item, right, status, choice), and the students' rows."""
    return [tuple(r) for r in model.resposta.select("co_vetor", "co_item", "acerto", "status", "alternativa_marcada").collect()]


def complete_answers(model, answers):
    """Per booklet the matrix of right answers of students who answered all kept items."""
    kept = {r.co_item for r in model.item_prova.collect() if r.item_mantido == 1}
    places = defaultdict(list)
    for r in model.composicao.collect():
        if r.co_item in kept:
            places[r.co_caderno].append(r.co_item)
    given = defaultdict(dict)
    for student, item, right, *_ in answers:
        if right is not None:
            given[student][item] = right
    rows = defaultdict(list)
    for r in model.estudante_bare.select("co_vetor", "co_caderno").collect():
        items = places.get(r.co_caderno)
        if items and all(i in given[r.co_vetor] for i in items):
            rows[r.co_caderno].append([given[r.co_vetor][i] for i in items])
    return {booklet: np.array(matrix) for booklet, matrix in rows.items()}


def test_reliability(model, answers):
    found = {r.co_caderno: r for r in psychometrics.exam_reliability(model).collect()}
    expected = complete_answers(model, answers)
    assert expected and set(found) == set(expected)
    for booklet, x in expected.items():
        total, k, r = x.sum(axis=1), x.shape[1], found[booklet]
        alpha = k / (k - 1) * (1 - x.var(axis=0).sum() / total.var())
        assert (r.k, r.n) == (k, len(x))
        assert [r.media, r.desvio, r.alfa, r.erro_medida] == pytest.approx(
            [total.mean(), total.std(), alpha, total.std() * math.sqrt(1 - alpha)])


def test_dimensions(model, answers):
    found = defaultdict(list)
    for r in psychometrics.exam_dimensionality(model).orderBy("co_caderno", "componente").collect():
        found[r.co_caderno].append((r.autovalor, r.parcela))
    for booklet, x in complete_answers(model, answers).items():
        x = x[:, x.std(axis=0) > 0]
        values = np.sort(np.linalg.eigvalsh(np.corrcoef(x.T)))[::-1]
        assert [v for v, _ in found[booklet]] == pytest.approx(values, abs=1e-8)
        assert sum(v for v, _ in found[booklet]) == pytest.approx(x.shape[1])


class FewStudents(ExamModel):
    """The item tables of a folder with a handful of made-up students."""

    def student_vectors(self, keyed=True):
        return self.rows


def test_reliability_of_equal_totals(spark, data_dir):
    model = FewStudents.from_folder(spark, f"{data_dir}/sf0.001")
    width = model.composicao.where("co_caderno = 1").agg({"posicao": "max"}).first()[0]
    model.rows = spark.createDataFrame([(1, "A" * width, "1" * width)] * 3, "co_caderno long, ds_vt_esc_obj string, ds_vt_ace_obj string")
    (row,) = psychometrics.exam_reliability(model).collect()
    assert (row.n, row.media, row.desvio, row.alfa, row.erro_medida) == (3, row.k, 0.0, None, None)
    assert psychometrics.exam_dimensionality(model).collect() == []


def test_item_analysis_of_stored_models(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    empty = load_model(spark, folder, str(tmp_path / "empty"))
    filled = load_model(spark, folder, str(tmp_path / "filled"), responses=True)
    found = {r.co_item: tuple(r)[1:] for r in psychometrics.item_analysis_report(empty).collect()}
    assert found == {r.co_item: tuple(r)[1:] for r in psychometrics.item_analysis_report(filled).collect()}

    score = {r.co_nota: r.nt_ger for r in empty.table("notas").collect()}
    ranked = sorted(s for s in score.values() if s is not None)
    group = math.ceil(27 * len(ranked) / 100)
    weak_to, strong_from = ranked[group - 1], ranked[-group]
    items = defaultdict(list)
    for r in filled.table("resposta").collect():
        items[r.co_item].append((r.acerto, r.status, r.alternativa_marcada, score[r.co_vetor]))

    def share(rows):
        given = [right for right, *_ in rows if right is not None]
        return sum(given) / len(given) if given else None

    for item, rows in items.items():
        strong = share([r for r in rows if r[3] is not None and r[3] >= strong_from])
        weak = share([r for r in rows if r[3] is not None and r[3] <= weak_to])
        wrong = Counter(choice for right, _, choice, _ in rows if right == 0 and choice in "ABCDE")
        expected = (len(rows), sum(r[1] == "BLANK" for r in rows) / len(rows), share(rows), strong, weak,
                    None if strong is None or weak is None else strong - weak)
        assert found[item][:-1] == pytest.approx(expected)
        assert found[item][-1] == (min(wrong, key=lambda c: (-wrong[c], c)) if wrong else None)
    assert set(found) == set(items)


def test_item_bias(model, answers):
    kept = {r.co_item for r in model.item_prova.collect() if r.item_mantido == 1}
    people = {r.co_vetor: (r.tp_sexo, r.co_caderno) for r in model.estudante.collect() if r.tp_sexo}
    totals, rows = Counter(), []
    for student, item, right, *_ in answers:
        if right is not None and item in kept and student in people:
            totals[student] += right
            rows.append((student, item, right))
    tables = defaultdict(lambda: defaultdict(Counter))
    for student, item, right in rows:
        sex, booklet = people[student]
        tables[item][booklet, totals[student]][sex, right] += 1
    found = {r.co_item: tuple(r)[1:] for r in psychometrics.item_bias_by_sex(model).collect()}
    assert set(found) == set(tables)
    for item, strata in tables.items():
        men = women = excess = variance = 0.0
        n = Counter()
        for cell in strata.values():
            a, b, c, d = cell["M", 1], cell["M", 0], cell["F", 1], cell["F", 0]
            t = a + b + c + d
            n["M"] += a + b
            n["F"] += c + d
            men += a * d / t
            women += b * c / t
            excess += a - (a + b) * (a + c) / t
            variance += (a + b) * (c + d) * (a + c) * (b + d) / (t * t * (t - 1)) if t > 1 else 0
        delta = -2.35 * math.log(men / women) if men and women else None
        chi = max(0, abs(excess) - 0.5) ** 2 / variance if variance else None
        assert found[item] == pytest.approx((n["M"], n["F"], delta, chi), abs=1e-8)


def test_value_at_rank(spark):
    rnd = random.Random(2)
    values = [rnd.choice([0.0, 1.5, rnd.random() * 100, rnd.gauss(0, 1e6)]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for rank in (1, 700, 1501, 2999, 3000):
        assert value_at_rank(df, "x", rank, cuts=5) == sorted(values)[rank - 1]
