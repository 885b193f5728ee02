"""Integrity rules on small tables with one planted violation after another."""

from __future__ import annotations

import pytest

from examstat.plans import quality
from examstat.plans.model import MODEL_SCHEMAS
from examstat.plans.quality import integrity_report

# A consistent model of two students; columns left out are null.
SOUND = {
    "uf": [{"co_uf": 35, "nome": "São Paulo", "regiao": "Sudeste"}],
    "municipio": [{"co_municipio": 7, "nome": "Campinas", "co_uf": 35}],
    "ies": [{"co_ies": 3}],
    "curso": [{"co_curso": 5, "co_ies": 3, "co_municipio": 7}],
    "caderno": [{"co_caderno": 1}],
    "item_prova": [{"co_item": 1, "item_mantido": 1}, {"co_item": 2, "item_mantido": 0}],
    "composicao": [{"co_caderno": 1, "co_item": 1, "posicao": 1}, {"co_caderno": 1, "co_item": 2, "posicao": 2}],
    "notas": [{"co_nota": 1}, {"co_nota": 2}],
    "vetores": [{"co_vetor": 1}, {"co_vetor": 2}],
    "estudante": [{"co_estudante": i, "co_curso": 5, "co_caderno": 1, "co_nota": i, "co_vetor": i} for i in (1, 2)],
    "resposta": [{"co_vetor": v, "co_item": i, "acerto": 1} for v in (1, 2) for i in (1, 2)],
}

RULES = """
not_null:uf.co_uf not_null:uf.nome not_null:uf.regiao
not_null:municipio.co_municipio not_null:municipio.nome not_null:municipio.co_uf
not_null:ies.co_ies not_null:curso.co_curso not_null:curso.co_ies not_null:curso.co_municipio
not_null:caderno.co_caderno not_null:item_prova.co_item not_null:notas.co_nota not_null:vetores.co_vetor
not_null:estudante.co_estudante not_null:estudante.co_curso not_null:estudante.co_caderno
not_null:estudante.co_nota not_null:estudante.co_vetor
not_null:composicao.co_caderno not_null:composicao.co_item not_null:resposta.co_vetor not_null:resposta.co_item
unique:uf.co_uf unique:municipio.co_municipio unique:ies.co_ies unique:curso.co_curso
unique:caderno.co_caderno unique:item_prova.co_item unique:notas.co_nota unique:vetores.co_vetor
unique:estudante.co_estudante unique:estudante.co_nota unique:estudante.co_vetor
unique:composicao.co_caderno,co_item unique:resposta.co_vetor,co_item
fk:municipio.co_uf fk:curso.co_ies fk:curso.co_municipio fk:estudante.co_curso fk:estudante.co_caderno
fk:estudante.co_nota fk:estudante.co_vetor fk:composicao.co_caderno fk:composicao.co_item
fk:resposta.co_vetor fk:resposta.co_item
domain:uf.regiao domain:item_prova.item_mantido domain:resposta.acerto
""".split()


def report(spark, **changed) -> dict[str, int]:
    tables = {}
    for name, schema in MODEL_SCHEMAS.items():
        rows = changed.get(name, SOUND[name])
        tables[name] = spark.createDataFrame([tuple(row.get(c) for c, _ in schema) for row in rows],
                                             ", ".join(f"{c} {t}" for c, t in schema))
    found = integrity_report(tables).collect()
    for row in found:
        assert row["regra"].split(":")[1].split(".")[0] == row["tabela"]
    assert sorted(row["regra"] for row in found) == sorted(RULES)
    return {row["regra"]: row["n_violacoes"] for row in found if row["n_violacoes"]}


def test_sound_and_empty_models_have_no_violation(spark):
    assert report(spark) == {}
    assert report(spark, **{name: [] for name in SOUND}) == {}


@pytest.mark.parametrize("table,extra,expected", [
    ("uf", {"co_uf": 99, "regiao": "Lua"}, {"not_null:uf.nome": 1, "domain:uf.regiao": 1}),
    ("curso", SOUND["curso"][0], {"unique:curso.co_curso": 2}),
    ("estudante", {"co_estudante": 3, "co_curso": 6, "co_caderno": 1, "co_nota": 2, "co_vetor": 9},
     {"fk:estudante.co_curso": 1, "unique:estudante.co_nota": 2, "fk:estudante.co_vetor": 1}),
    ("estudante", {"co_estudante": 2, "co_curso": 5}, {
        "unique:estudante.co_estudante": 2, "not_null:estudante.co_caderno": 1,
        "not_null:estudante.co_nota": 1, "not_null:estudante.co_vetor": 1}),
    ("resposta", {"co_vetor": 2, "co_item": 2, "acerto": 5}, {
        "unique:resposta.co_vetor,co_item": 2, "domain:resposta.acerto": 1}),
    ("resposta", {"co_vetor": 8, "co_item": 8}, {"fk:resposta.co_vetor": 1, "fk:resposta.co_item": 1}),
])
def test_planted_violation_is_counted(spark, table, extra, expected):
    assert report(spark, **{table: [*SOUND[table], extra]}) == expected


def test_items_with_equal_bits_are_told_apart(spark):
    """Items far apart may share a bit; only a repeated one breaks the rule."""
    items = [{"co_item": i} for i in (1, 2, 258, 514)]
    answers = [{"co_vetor": v, "co_item": i["co_item"], "acerto": 1} for v in (1, 2) for i in items]
    assert report(spark, item_prova=items, composicao=[], resposta=answers) == {}
    assert report(spark, item_prova=items, composicao=[], resposta=[*answers, answers[2]]) == {"unique:resposta.co_vetor,co_item": 2}


def test_answers_are_counted_per_owner(spark):
    """A key of several columns keeps no row of owners whose members differ."""
    rows = spark.range(4000).selectExpr("id DIV 40 AS co_vetor", "id % 40 AS co_item")
    assert quality._of_doubtful_owners(rows, "co_vetor", "co_item").isEmpty()
    assert quality._of_doubtful_owners(rows.unionAll(rows.limit(1)), "co_vetor", "co_item").count() == 41
