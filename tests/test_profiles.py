"""Profile periods, students as of a day, and the published extract."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from examstat.plans import quality
from examstat.plans.model import ExamModel
from examstat.plans.profiles import grouped_for_publication, periods, public_student_extract, students_as_of
from examstat.plans.quality import profile_correction_audit

FIELDS = "tp_sexo string, nu_idade string, ano_fim_em string, ano_in_grad string, co_turno_grad string"


def cleaned(record):
    sex = record[0].strip().upper() if record[0] is not None else None
    return (sex if sex in ("F", "M") else None,
            *(int(v) if v is not None and v.strip().isdigit() else None for v in record[1:]))


def test_periods_of_returning_values(spark):
    """Made-up profile records: returning values, equal times, repeated rows, padding and nulls."""
    rnd, start = random.Random(4), datetime(2025, 1, 1)
    rows = [(line, rnd.choice([None, *(start + timedelta(days=d) for d in range(6))]), rnd.choice([None, "F", " f ", "M", "x"]),
             rnd.choice([None, "20", " 20", ""]), None, "2019", rnd.choice("12")) for line in range(40) for _ in range(rnd.randrange(9))]
    rows += rows[:50] + [(99, start, None, None, None, None, None)]
    expected, dated = set(), defaultdict(dict)
    for line, time, *record in rows:
        if time is not None:
            key = tuple((v is not None, v or "") for v in record)
            dated[line][time] = max(dated[line].get(time, (key, record)), (key, record))
    for line, times in dated.items():
        found = []
        for time in sorted(times):
            values = cleaned(times[time][1])
            if not found or found[-1][1] != values:
                found.append((time, values))
        for (time, values), after in zip(found, [*(t for t, _ in found[1:]), None]):
            expected.add((line, time, after, *values))
    df = spark.createDataFrame(rows, f"nu_linha bigint, atualizado_em timestamp, {FIELDS}")
    got = [tuple(r) for r in periods(df.repartition(7)).collect()]
    assert len(got) == len(expected)
    assert {tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in r) for r in got} == expected


def test_students_as_of_the_last_day_have_their_latest_profile(spark, data_dir):
    model = ExamModel.from_folder(spark, f"{data_dir}/odd")
    dated = {r[0] for r in model.raw["perfil_estudante"].where("atualizado_em IS NOT NULL").select("nu_linha").distinct().collect()}
    lines = {r.co_estudante: r.nu_linha for r in model.keyed_lines.select("co_estudante", "nu_linha").collect()}
    latest = {r.co_estudante: tuple(r) for r in model.estudante.collect()}
    found = {r.co_estudante: tuple(r) for r in students_as_of(model, "2999-01-01").collect()}
    assert set(found) == set(latest)
    assert all(found[s] == latest[s] for s in latest if lines[s] in dated)
    assert all(r.nu_idade is None for r in students_as_of(model, "1999-01-01").collect())


@pytest.mark.parametrize("k", [1, 5, 40])
def test_every_published_combination_is_shared(spark, k):
    rnd = random.Random(k)
    people = [(rnd.choice([None, 1, 1, 1, 2, 3, rnd.randrange(60)]), rnd.choice(["F", "M", None]), rnd.choice([None, *range(20, 30)]), float(i))
              for i in range(700)]
    df = spark.createDataFrame(people, "co_curso bigint, tp_sexo string, nu_idade bigint, nt_ger double")
    found = [tuple(r) for r in grouped_for_publication(df, k).collect()]
    left, expected = people, []
    for width in (3, 2, 1, 0):
        sizes = Counter(p[:width] for p in left)
        expected += [(*p[:width], *[None] * (3 - width), p[3]) for p in left if sizes[p[:width]] >= k]
        left = [p for p in left if sizes[p[:width]] < k]
    assert sorted(found, key=lambda r: r[3]) == sorted(expected, key=lambda r: r[3])
    assert min(Counter(r[:3] for r in found).values()) >= k


def test_the_published_file_hides_the_order_of_lines(spark, data_dir, tmp_path):
    model = ExamModel.from_folder(spark, f"{data_dir}/sf0.001")
    found = public_student_extract(model, out=str(tmp_path / "extract"))
    assert found.columns == ["co_curso", "tp_sexo", "nu_idade", "nt_ger"]
    rows = [tuple((v is not None, v) for v in r) for part in sorted((tmp_path / "extract").glob("part-*"))
            for r in spark.read.parquet(str(part)).coalesce(1).collect()]
    assert rows == sorted(rows) and len(rows) == found.count()


def test_corrections_meet_in_one_shuffle(spark, data_dir):
    """Made-up records: nulls count as a value, blanks and case do not."""
    rows = [(1, "F", "20"), (1, " f ", "20"), (2, None, "20"), (2, "M", "21"), (3, None, None), (3, None, "x"), (4, "M", "20"), (4, "M", "20")]
    records = spark.createDataFrame(rows, "nu_linha bigint, tp_sexo string, nu_idade string").selectExpr("*", "timestamp'2025-01-01' AS atualizado_em")
    audit = profile_correction_audit(ExamModel(spark, {"perfil_estudante": records}))
    found = {r.nu_linha: (r.n_registros, r.mudou_sexo, r.mudou_idade) for r in audit.collect()}
    assert found == {1: (2, False, False), 2: (2, True, True), 3: (2, False, False)}
    assert audit._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hash") == 1


def test_more_records_are_compared_in_more_tasks(spark, monkeypatch):
    """Made-up records: each third candidate was corrected once."""
    monkeypatch.setattr(quality, "TASK_PROFILES", 50)
    records = spark.range(300).selectExpr("id AS nu_linha", "'F' AS tp_sexo", "'20' AS nu_idade", "timestamp'2025-01-01' AS atualizado_em")
    records = records.union(records.where("nu_linha % 3 = 0").withColumn("nu_idade", F.lit("21")))
    audit = profile_correction_audit(ExamModel(spark, {"perfil_estudante": records}))
    assert audit.rdd.getNumPartitions() == 8
    assert {tuple(r)[:2] + tuple(r)[3:] for r in audit.collect()} == {(line, 2, False, True) for line in range(0, 300, 3)}
