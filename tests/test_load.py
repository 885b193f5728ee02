"""The whole load: publication, strict failure, reruns and ad-hoc SQL."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from examstat.plans.load import IntegrityError, StoredModel, load_model, row_counts, run_sql
from examstat.plans.model import MODEL_TABLES


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _rounded(df):
    # Sums may add in another order on another layout: compare to 9 digits.
    rows = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_load_publishes_all_tables_and_reruns_identically(spark, folder):
    out = tempfile.mkdtemp(prefix="model-")
    first = load_model(spark, folder, out)
    counts = {r["tabela"]: r["linhas"] for r in row_counts(first).collect()}
    assert set(counts) == set(MODEL_TABLES) and counts["resposta"] == 0
    assert counts["estudante"] == counts["notas"] == counts["vetores"] == 1000
    second = load_model(spark, folder, out)
    assert StoredModel(spark, out).run == second.run != first.run
    for t in MODEL_TABLES:
        assert _rows(first.table(t)) == _rows(second.table(t)), t


def test_strict_load_keeps_previous_model(spark, folder, data_dir):
    out = tempfile.mkdtemp(prefix="model-")
    good = load_model(spark, folder, out)
    # The odd tables hold courses whose first line lacks an institution: a
    # NOT NULL violation that must stop a strict load.
    with pytest.raises(IntegrityError):
        load_model(spark, f"{data_dir}/odd", out, strict=True)
    assert StoredModel(spark, out).run == good.run


def test_stored_tables_have_declared_types(spark, folder):
    stored = load_model(spark, folder, tempfile.mkdtemp(prefix="model-"), responses=True)
    assert dict(stored.table("notas").dtypes)["nt_ger"] == "double"
    assert stored.table("resposta").count() > 0


def test_run_sql_binds_parameters(spark, folder):
    stored = load_model(spark, folder, tempfile.mkdtemp(prefix="model-"))
    df = run_sql(stored, "SELECT count(*) AS n FROM notas WHERE nt_ger >= :cutoff", {"cutoff": 70})
    expected = stored.table("notas").where(F.col("nt_ger") >= 70).count()
    assert df.collect()[0]["n"] == expected


def test_stub_courses_join_their_candidates(spark, data_dir):
    from examstat.plans.normalize import missing_courses
    from examstat.plans.model import ExamModel

    folder = f"{data_dir}/odd"
    stored = load_model(spark, folder, tempfile.mkdtemp(prefix="model-"), stub_courses=True)
    missing = {r["co_curso"] for r in missing_courses(ExamModel.from_folder(spark, folder)).collect()}
    assert missing
    codes = {r["co_curso"] for r in stored.table("curso").collect()}
    assert missing <= codes
    cited = {r["co_curso"] for r in stored.table("estudante").where(F.col("co_curso").isNotNull()).collect()}
    assert cited <= codes


def test_queries_run_on_the_stored_model(spark, folder):
    from examstat.plans import dashboard, items, scores
    from examstat.plans.model import ExamModel

    stored = load_model(spark, folder, tempfile.mkdtemp(prefix="model-"), responses=True)
    raw = ExamModel.from_folder(spark, folder)
    for query in (dashboard.proficiency_by_region, dashboard.students_per_municipality,
                  dashboard.student_region_scores, scores.score_by_state, items.item_correct_rates,
                  scores.score_by_sex):
        assert _rounded(query(stored)) == _rounded(query(raw)), query.__name__
