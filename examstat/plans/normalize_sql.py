"""Model tables and derived tables stated in plain SQL (DuckDB dialect).

Each constant computes what the query of the same name in
:mod:`examstat.plans.normalize` returns.
"""

from examstat.plans.model_sql import with_model

BUILD_UF_SQL = with_model("SELECT * FROM uf")
BUILD_MUNICIPIO_SQL = with_model("SELECT * FROM municipio")
BUILD_IES_SQL = with_model("SELECT * FROM ies")
BUILD_CURSO_SQL = with_model("SELECT * FROM curso")
BUILD_CADERNO_SQL = with_model("SELECT * FROM caderno")
BUILD_ITEM_PROVA_SQL = with_model("SELECT * FROM item_prova")
BUILD_COMPOSICAO_SQL = with_model("SELECT * FROM composicao")
BUILD_NOTAS_SQL = with_model("SELECT * FROM notas")
BUILD_VETORES_SQL = with_model("SELECT * FROM vetores")
BUILD_ESTUDANTE_SQL = with_model("SELECT * FROM estudante_base")
MERGE_STUDENT_PROFILES_SQL = with_model("SELECT * FROM estudante")
MUNICIPALITY_NAME_LOOKUP_SQL = with_model("SELECT * FROM nomes")
EXPLODE_RESPONSES_SQL = with_model("SELECT * FROM resposta")

MISSING_COURSES_SQL = with_model("""
SELECT co_curso, count(*) AS n_linhas FROM dl
WHERE co_curso IS NOT NULL AND co_curso NOT IN (SELECT co_curso FROM curso)
GROUP BY co_curso
""")

BUILD_CURSO_WITH_STUBS_SQL = with_model("""
SELECT co_curso, modalidade, qtd_vagas, co_ies, co_municipio, false AS es_stub FROM curso
UNION ALL
SELECT DISTINCT co_curso, CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT),
       CAST(NULL AS BIGINT), true FROM dl
WHERE co_curso IS NOT NULL AND co_curso NOT IN (SELECT co_curso FROM curso)
""")

FLATTEN_STUDENTS_SQL = with_model("""
SELECT e.co_estudante, e.tp_inscricao, e.tp_sexo, e.nu_idade, e.ano_fim_em, e.ano_in_grad,
       e.co_turno_grad, e.tp_pr_ger, e.co_curso, c.modalidade, c.qtd_vagas, c.co_ies, i.co_categad,
       i.co_orgacad, m.co_municipio, m.nome AS municipio_nome, m.idh, m.co_uf, u.nome AS uf_nome, u.regiao,
       e.co_caderno, k.nu_item, k.nu_item_x, k.nu_item_z, n.qt_acerto_a_1, n.qt_acerto_a_2,
       n.qt_acerto_a_3, n.qt_acerto_a_4, n.qt_acerto_a_5, n.proficiencia, n.nt_ger, n.per_acerto_enare,
       v.nu_ano, v.ds_vt_gab_obj, v.ds_vt_ace_obj, v.ds_vt_esc_obj
FROM estudante e
LEFT JOIN notas n ON n.co_nota = e.co_nota
LEFT JOIN vetores v ON v.co_vetor = e.co_vetor
LEFT JOIN curso c ON c.co_curso = e.co_curso
LEFT JOIN ies i ON i.co_ies = c.co_ies
LEFT JOIN municipio m ON m.co_municipio = c.co_municipio
LEFT JOIN uf u ON u.co_uf = m.co_uf
LEFT JOIN caderno k ON k.co_caderno = e.co_caderno
""")
