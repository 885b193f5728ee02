"""Constant data, tied means, odd widths, fits that do not settle, and loading a release from text."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from examstat.operators.stats import pearson
from examstat.plans import dashboard, items, load
from examstat.plans.editions import municipality_item_results
from examstat.plans.model import Model, explode_responses
from examstat.plans.scores import course_score_ranking
from examstat.streaming.jobs import read_arrivals


def test_correlation_of_constant_data_is_null(spark):
    rows = spark.createDataFrame([("same", 1.0, 2.0), ("same", 1.0, 3.0), ("one", 1.0, 1.0), ("one", None, 5.0),
                                  ("line", 1.0, 2.0), ("line", 2.0, 4.0), ("line", 3.0, 6.0)], "k string, x double, y double")
    found = dict(rows.groupBy("k").agg(pearson(F.col("x"), F.col("y"))).collect())
    assert found == {"same": None, "one": None, "line": pytest.approx(1.0)}


class Scores(Model):
    """A model of students' scores only."""

    def __init__(self, spark, rows):
        self.spark = spark
        self.rows = spark.createDataFrame(rows, "co_curso bigint, nt_ger double").withColumn("proficiencia", F.lit(0.0))

    def student_scores(self, keyed=True):
        return self.rows

    def course_places(self):
        return self.rows.select("co_curso", F.lit(1).cast("bigint").alias("co_uf")).distinct()


def test_equal_means_share_a_rank(spark):
    rows = [(1, 0.1), (1, 0.2), (2, 0.15), (3, 0.1), (3, 0.1), (3, 0.25)]
    assert {r["co_curso"]: r["rank_uf"] for r in course_score_ranking(Scores(spark, rows)).collect()} == {1: 1, 2: 1, 3: 1}


def test_every_score_falls_in_a_bin(spark):
    rows = [(1, float(x)) for x in (1, 30, 31, 90, 95, 100)]
    bins = [(r["label"], r["n"]) for r in dashboard.score_histogram(Scores(spark, rows), width=30).collect()]
    assert bins == [("(0, 30]", 2), ("(30, 60]", 1), ("(60, 90]", 1), ("(90, 100]", 2)]


def test_unsettled_ability_is_an_error(monkeypatch):
    from examstat.operators import ability
    monkeypatch.setattr(ability, "MAX_NEWTON_STEPS", 1)
    with pytest.raises(ArithmeticError):
        ability.solve_ability(np.array([-1.0, 0.5, 2.0]), 1.0)


def test_answers_are_the_same_with_and_without_broadcast(spark):
    students = spark.createDataFrame([(i, i % 3, "ABC.E"[: 3 + i % 3], "10101") for i in range(40)],
                                     "co_vetor bigint, co_caderno bigint, ds_vt_esc_obj string, ds_vt_ace_obj string")
    bridge = spark.createDataFrame([(c, c * 10 + p, p) for c in (1, 2) for p in range(1, 6)],
                                   "co_caderno bigint, co_item bigint, posicao bigint")
    small = sorted(explode_responses(students, bridge).collect())
    assert small and small == sorted(explode_responses(students, bridge, max_broadcast_rows=0).collect())


def test_stream_takes_all_waiting_files(spark, tmp_path):
    folder = str(tmp_path / "arrivals")
    spark.range(100).repartition(7).write.parquet(folder)
    sizes = []
    (read_arrivals(spark, folder, spark.range(1)).writeStream.foreachBatch(lambda df, _: sizes.append(df.count()))
     .option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True).start().awaitTermination())
    assert sizes == [100]


# A made-up release: two candidates of a known course, one of an unknown course.
RELEASE = {
    "microdados_1_arq1.txt": "﻿CO_CURSO;CO_IES;CO_MUNIC_CURSO;CO_UF_CURSO;CO_REGIAO_CURSO;CO_CATEGAD;CO_ORGACAD\n7;70;3550308;35;3;1;2\n\n7;71;3550308;35;3;1;2\n",
    "microdados_1_arq3.txt": "NU_ANO;CO_CADERNO;CO_CURSO;NU_ITEM;NU_ITEM_X;NU_ITEM_Z;QT_ACERTO_AREA_1;QT_ACERTO_AREA_2;QT_ACERTO_AREA_3;QT_ACERTO_AREA_4;QT_ACERTO_AREA_5;"
                             "PROFICIENCIA;NT_GER;PER_ACERTO_ENARE;DS_VT_GAB_OBJ;DS_VT_ACE_OBJ;DS_VT_ESC_OBJ;TP_PR_GER\n"
                             "2026;1;7;2;0;0;1;0;0;0;0;0,5;50,5;50,0;\"AB\";\"10\";\"AC\";555\n2026;;8;2;0;0;;;;;;;;;\"\";\"\";\"\";222\n"
                             "2026;1;7;2;0;0;1;1;0;0;0;1.5;100;100;\"AB\";\"11\";\"AB\";555\n",
    "microdados_1_parametros_itens.txt": "NU_ITEM_PROVA_1;NU_ITEM_PROVA_2;OUTFIT;INFIT;COR_BISSERIAL;PARAMETRO_B;ITEM_MANTIDO\n1;2;1,0;1,0;0,3;-1,5;1\n2;1;1,0;1,0;0,3;0,5;1\n",
}


def test_release_is_loaded_from_its_text_files(spark, tmp_path):
    files = tmp_path / "release" / "DADOS"
    files.mkdir(parents=True)
    names = spark.createDataFrame([(1, "", "3550308", "SÃO PAULO")], "nu_linha bigint, celula_a string, celula_b string, celula_c string")
    out = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError, match="arq1"):
        load.load_release(spark, str(tmp_path / "release"), names, out)
    for name, text in RELEASE.items():
        (files / name).write_text(text, encoding="utf-8")
    stored = load.load_release(spark, str(tmp_path / "release"), names, out)
    students = [tuple(r) for r in load.released_students(stored).orderBy("co_estudante").collect()]
    assert [s[:8] for s in students] == [
        (1, 7, 70, "São Paulo", "Sudeste", 1, 50.5, 0.5), (2, 8, None, None, None, 1, None, None),
        (3, 7, 70, "São Paulo", "Sudeste", 1, 100.0, 1.5)]
    assert [s[8] or "" for s in students] == ["AC", "", "AB"]
    # The answers table was left out of the load; item queries read the stored strings.
    assert stored.table("resposta").isEmpty()
    rates = {r["co_item"]: r["p_acerto"] for r in items.item_correct_rates(stored).collect()}
    assert rates == {1: 1.0, 2: 0.5}
    # Without a name sheet or workbook the places have no name; the answers can be stored too.
    unnamed = load.load_release(spark, str(tmp_path / "release"), out=str(tmp_path / "unnamed"), responses=True)
    assert {tuple(r) for r in municipality_item_results(unnamed).collect()} == {
        (3550308, "N/D", 1, 2, 2, 0), (3550308, "N/D", 2, 2, 1, 0)}
    (files / "microdados_1_arq1.txt").write_text("CO_CURSO\n7\n", encoding="utf-8")
    with pytest.raises(ValueError, match="co_ies"):
        load.load_release(spark, str(tmp_path / "release"), names, out)
    assert load.StoredModel(spark, out).run == stored.run
