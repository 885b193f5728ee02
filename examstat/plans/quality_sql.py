"""Audits of the raw extracts stated in plain SQL (DuckDB dialect).

Each constant computes what the query of the same name in
:mod:`examstat.plans.quality` returns.
"""

from examstat.functions.codes import REGION_NAMES, STATE_NAMES
from examstat.plans.model_sql import sql_long, sql_strip, with_model

_STATES = ", ".join(str(c) for c in STATE_NAMES)
_REGIONS = ", ".join(str(c) for c in REGION_NAMES)

UNKNOWN_CODES_REPORT_SQL = with_model(f"""
SELECT 'curso_nulo_cursos' AS regra, count(*) FILTER (WHERE co_curso IS NULL) AS n_linhas FROM cl
UNION ALL
SELECT 'uf_desconhecida', count(*) FILTER (WHERE co_uf IS NULL OR co_uf NOT IN ({_STATES})) FROM clk
UNION ALL
SELECT 'regiao_desconhecida', count(*) FILTER (WHERE co_regiao IS NULL OR co_regiao NOT IN ({_REGIONS})) FROM clk
UNION ALL
SELECT 'curso_nulo_desempenho', count(*) FILTER (WHERE co_curso IS NULL) FROM dl
UNION ALL
SELECT 'caderno_padrao', count(*) FILTER (WHERE coalesce(co_caderno_lido, 0) = 0) FROM dl
UNION ALL
SELECT 'caderno_sem_itens', count(*) FILTER (WHERE co_caderno NOT IN (SELECT co_caderno FROM composicao)) FROM dl
""")

DUPLICATE_PERFORMANCE_LINES_SQL = """
SELECT min(nu_linha) AS primeira_linha, count(*) AS n_linhas, list_sort(list(nu_linha)) AS linhas
FROM desempenho
GROUP BY nu_ano, co_curso, co_caderno, nu_item, nu_item_x, nu_item_z, qt_acerto_area_1, qt_acerto_area_2,
         qt_acerto_area_3, qt_acerto_area_4, qt_acerto_area_5, proficiencia, nt_ger, per_acerto_enare,
         ds_vt_gab_obj, ds_vt_ace_obj, ds_vt_esc_obj, tp_pr_ger
HAVING count(*) >= 2
"""

COURSE_ATTRIBUTE_CONFLICTS_SQL = with_model("""
SELECT c.co_curso, count(*) AS n_linhas, count(DISTINCT (c.co_ies, c.co_municipio)) AS n_variantes,
       any_value(f.co_ies) AS co_ies_mantido, any_value(f.co_municipio) AS co_municipio_mantido
FROM clk c
JOIN (SELECT co_curso, co_ies, co_municipio FROM (
        SELECT *, row_number() OVER (PARTITION BY co_curso ORDER BY nu_linha) AS rn FROM clk) WHERE rn = 1) f
  ON f.co_curso = c.co_curso
GROUP BY c.co_curso
HAVING count(DISTINCT (c.co_ies, c.co_municipio)) >= 2
""")

VECTOR_CONSISTENCY_CHECK_SQL = with_model("""
SELECT co_estudante, len_gab, len_ace, len_esc, n_divergencias FROM (
  SELECT e.co_estudante, length(v.ds_vt_gab_obj) AS len_gab, length(v.ds_vt_ace_obj) AS len_ace,
         length(v.ds_vt_esc_obj) AS len_esc,
         (SELECT count(*) FROM range(1, least(length(v.ds_vt_gab_obj), length(v.ds_vt_ace_obj),
                                              length(v.ds_vt_esc_obj)) + 1) t(p)
          WHERE (substr(v.ds_vt_ace_obj, CAST(p AS INTEGER), 1) = '1') <>
                (substr(v.ds_vt_esc_obj, CAST(p AS INTEGER), 1) = substr(v.ds_vt_gab_obj, CAST(p AS INTEGER), 1)
                 AND substr(v.ds_vt_esc_obj, CAST(p AS INTEGER), 1) IN ('A', 'B', 'C', 'D', 'E'))) AS n_divergencias
  FROM estudante_base e JOIN vetores v ON v.co_vetor = e.co_vetor
  WHERE length(v.ds_vt_esc_obj) > 0)
WHERE len_gab <> len_ace OR len_ace <> len_esc OR n_divergencias > 0
""")

BOOKLET_KEY_CHECK_SQL = with_model("""
SELECT e.co_caderno, count(DISTINCT v.ds_vt_gab_obj) AS n_chaves, count(*) AS n_estudantes
FROM estudante_base e JOIN vetores v ON v.co_vetor = e.co_vetor
WHERE length(v.ds_vt_gab_obj) > 0 GROUP BY e.co_caderno HAVING count(DISTINCT v.ds_vt_gab_obj) >= 2
""")

SCORE_CONSISTENCY_CHECK_SQL = with_model("""
SELECT co_nota, acertos, per_acerto_enare, esperado FROM (
  SELECT co_nota, qt_acerto_a_1 + qt_acerto_a_2 + qt_acerto_a_3 + qt_acerto_a_4 + qt_acerto_a_5 AS acertos,
         per_acerto_enare,
         100.0 * (qt_acerto_a_1 + qt_acerto_a_2 + qt_acerto_a_3 + qt_acerto_a_4 + qt_acerto_a_5)
           / (SELECT nullif(count(*), 0) FROM item_prova WHERE item_mantido = 1) AS esperado
  FROM notas
  WHERE per_acerto_enare IS NOT NULL AND qt_acerto_a_1 IS NOT NULL AND qt_acerto_a_2 IS NOT NULL
    AND qt_acerto_a_3 IS NOT NULL AND qt_acerto_a_4 IS NOT NULL AND qt_acerto_a_5 IS NOT NULL)
WHERE abs(per_acerto_enare - esperado) > 0.05
""")

PROFILE_CORRECTION_AUDIT_SQL = f"""
SELECT nu_linha, count(*) AS n_registros, max(atualizado_em) AS ultima,
       count(DISTINCT coalesce(upper({sql_strip('tp_sexo')}), chr(0))) > 1 AS mudou_sexo,
       count(DISTINCT coalesce(CAST({sql_long('nu_idade')} AS VARCHAR), chr(0))) > 1 AS mudou_idade
FROM (SELECT DISTINCT * FROM perfil_estudante WHERE nu_linha IS NOT NULL)
GROUP BY nu_linha HAVING count(*) >= 2
"""

IDENTICAL_ANSWER_GROUPS_SQL = with_model("""
SELECT e.co_curso, v.ds_vt_esc_obj, count(*) AS n_estudantes, min(e.co_estudante) AS primeiro,
       list_sort(list(e.co_estudante)) AS estudantes
FROM estudante_base e JOIN vetores v ON v.co_vetor = e.co_vetor
WHERE e.co_curso IS NOT NULL AND length(v.ds_vt_esc_obj) > 0
GROUP BY e.co_curso, v.ds_vt_esc_obj HAVING count(*) >= 2
""")


def _integrity_sql() -> str:
    from examstat.plans.quality import DOMAIN_RULES, FK_RULES, NOT_NULL_RULES, UNIQUE_RULES

    def lit(v):
        return f"'{v}'" if isinstance(v, str) else str(v)

    parts = []
    for table, col in NOT_NULL_RULES:
        parts.append(f"SELECT '{table}' AS tabela, 'not_null:{table}.{col}' AS regra, "
                     f"count(*) FILTER (WHERE {col} IS NULL) AS n_violacoes FROM {table}")
    for table, col, allowed in DOMAIN_RULES:
        values = ", ".join(lit(v) for v in allowed)
        parts.append(f"SELECT '{table}', 'domain:{table}.{col}', "
                     f"count(*) FILTER (WHERE {col} NOT IN ({values})) FROM {table}")
    for table, keys in UNIQUE_RULES:
        cols = ", ".join(keys)
        present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        parts.append(f"SELECT '{table}', 'unique:{table}.{','.join(keys)}', coalesce(sum(c), 0) FROM "
                     f"(SELECT count(*) AS c FROM {table} WHERE {present} GROUP BY {cols} HAVING count(*) > 1)")
    for child, col, parent, key in FK_RULES:
        parts.append(f"SELECT '{child}', 'fk:{child}.{col}', count(*) FROM {child} "
                     f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)")
    body = "\nUNION ALL\n".join(parts)
    return with_model(f"""
SELECT tabela, regra, CAST(n_violacoes AS BIGINT) AS n_violacoes FROM ({body})
""")


CHECK_MODEL_INTEGRITY_SQL = _integrity_sql()


def _validate_sql() -> str:
    from examstat.plans.quality import REQUIRED_COLUMNS

    parts = []
    for name, cols in REQUIRED_COLUMNS.items():
        listed = ", ".join(f"('{c}', {i})" for i, c in enumerate(cols))
        parts.append(f"""
SELECT '{name}' AS fonte, 'colunas' AS regra, '{",".join(cols)}' AS esperado,
       coalesce((SELECT string_agg(r.c, ',' ORDER BY r.i) FROM (VALUES {listed}) r(c, i)
                 WHERE r.c NOT IN (SELECT lower(column_name) FROM information_schema.columns
                                   WHERE table_name = '{name}')), '') AS obtido,
       NOT EXISTS (SELECT 1 FROM (VALUES {listed}) r(c, i)
                   WHERE r.c NOT IN (SELECT lower(column_name) FROM information_schema.columns
                                     WHERE table_name = '{name}')) AS ok
UNION ALL
SELECT '{name}', 'linhas', CAST(NULL AS VARCHAR), CAST(count(*) AS VARCHAR), true FROM {name}""")
    return "\nUNION ALL\n".join(parts)


VALIDATE_RAW_EXTRACT_SQL = _validate_sql()
