"""The exam model stated in plain SQL (DuckDB dialect), as an independent check.

``MODEL_CTES`` defines every model table as a common table expression over
the raw extracts registered under their own names (``desempenho``,
``curso_linhas`` ...).  Query checks append one ``SELECT`` to it.  The SQL
restates the build rules directly (window ``row_number`` for ordinals and
first lines, ``CASE`` maps for codes), so it shares no plan with the Spark
build it checks; only the literal code lists are shared.
"""

from __future__ import annotations

from examstat.functions.codes import FALLBACK_REGION, REGION_NAMES, STATE_NAMES, UNKNOWN_MUNICIPALITY
from examstat.functions.parsing import INTEGER_PATTERN, NUMBER_PATTERN, WHITESPACE_CLASS


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def sql_strip(x: str) -> str:
    return f"regexp_replace({x}, {_q(f'^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$')}, '', 'g')"


def sql_token(x: str) -> str:
    t = f"replace({sql_strip(x)}, ',', '.')"
    return f"(CASE WHEN regexp_matches({t}, {_q(NUMBER_PATTERN)}) THEN {t} END)"


def sql_double(x: str) -> str:
    return f"TRY_CAST({sql_token(x)} AS DOUBLE)"


def sql_long(x: str) -> str:
    t = sql_token(x)
    d = f"TRY_CAST({t} AS DOUBLE)"
    return (f"(CASE WHEN regexp_matches({t}, {_q(INTEGER_PATTERN)}) THEN TRY_CAST({t} AS BIGINT) "
            f"WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END)")


def sql_blank_to_null(x: str) -> str:
    return f"nullif({sql_strip(x)}, '')"


def sql_title_case(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
            f"lambda p: upper(p[1]) || lower(p[2:])), '')")


STATE_CASE = ("CASE co_uf " + " ".join(f"WHEN {k} THEN {_q(v)}" for k, v in STATE_NAMES.items())
              + " ELSE 'UF ' || CAST(co_uf AS VARCHAR) END")
REGION_CASE = ("CASE co_regiao " + " ".join(f"WHEN {k} THEN {_q(v)}" for k, v in REGION_NAMES.items())
               + f" ELSE {_q(FALLBACK_REGION)} END")
BOOKLET = f"coalesce(nullif({sql_long('co_caderno')}, 0), 1)"

MODEL_CTES = f"""
cl AS (
  SELECT nu_linha, {sql_long('co_curso')} AS co_curso, {sql_long('co_ies')} AS co_ies,
         {sql_long('co_munic_curso')} AS co_municipio, {sql_long('co_uf_curso')} AS co_uf,
         {sql_long('co_regiao_curso')} AS co_regiao, {sql_long('co_categad')} AS co_categad,
         {sql_long('co_orgacad')} AS co_orgacad
  FROM curso_linhas),
clk AS (SELECT * FROM cl WHERE co_curso IS NOT NULL),
dl AS (
  SELECT nu_linha, row_number() OVER (ORDER BY nu_linha) AS co_estudante,
         {sql_long('nu_ano')} AS nu_ano, {sql_long('co_curso')} AS co_curso,
         {sql_long('co_caderno')} AS co_caderno_lido, {BOOKLET} AS co_caderno,
         {sql_long('nu_item')} AS nu_item, {sql_long('nu_item_x')} AS nu_item_x,
         {sql_long('nu_item_z')} AS nu_item_z,
         {', '.join(f"{sql_long(f'qt_acerto_area_{i}')} AS qt_acerto_a_{i}" for i in range(1, 6))},
         {sql_double('proficiencia')} AS proficiencia, {sql_double('nt_ger')} AS nt_ger,
         {sql_double('per_acerto_enare')} AS per_acerto_enare,
         coalesce(ds_vt_gab_obj, '') AS ds_vt_gab_obj, coalesce(ds_vt_ace_obj, '') AS ds_vt_ace_obj,
         coalesce(ds_vt_esc_obj, '') AS ds_vt_esc_obj, {sql_blank_to_null('tp_pr_ger')} AS tp_pr_ger
  FROM desempenho),
il AS (
  SELECT row_number() OVER (ORDER BY nu_linha) AS co_item,
         {sql_long('nu_item_prova_1')} AS posicao_1, {sql_long('nu_item_prova_2')} AS posicao_2,
         {sql_double('outfit')} AS outfit, {sql_double('infit')} AS infit,
         {sql_double('cor_bisserial')} AS cor_bisserial, {sql_double('parametro_b')} AS parametro_b,
         {sql_long('item_mantido')} AS item_mantido
  FROM parametros_itens),
nomes AS (
  SELECT co_municipio, nome FROM (
    SELECT CAST({sql_strip('celula_b')} AS BIGINT) AS co_municipio,
           {sql_title_case(sql_strip('celula_c'))} AS nome,
           row_number() OVER (PARTITION BY CAST({sql_strip('celula_b')} AS BIGINT) ORDER BY nu_linha DESC) AS rn
    FROM planilha_municipios
    WHERE regexp_matches({sql_strip('celula_b')}, {_q(INTEGER_PATTERN)}) AND {sql_strip('celula_c')} <> '')
  WHERE rn = 1),
uf AS (
  SELECT co_uf, {STATE_CASE} AS nome, {REGION_CASE} AS regiao FROM (
    SELECT co_uf, co_regiao, row_number() OVER (PARTITION BY co_uf ORDER BY nu_linha) AS rn
    FROM clk WHERE co_uf IS NOT NULL) WHERE rn = 1),
municipio AS (
  SELECT f.co_municipio, coalesce(n.nome, {_q(UNKNOWN_MUNICIPALITY)}) AS nome,
         CAST(h.idh AS DOUBLE) AS idh, f.co_uf
  FROM (SELECT co_municipio, co_uf, row_number() OVER (PARTITION BY co_municipio ORDER BY nu_linha) AS rn
        FROM clk WHERE co_municipio IS NOT NULL) f
  LEFT JOIN nomes n ON n.co_municipio = f.co_municipio
  LEFT JOIN municipio_idh h ON h.co_municipio = f.co_municipio
  WHERE f.rn = 1),
ies AS (
  SELECT co_ies, co_categad, co_orgacad FROM (
    SELECT co_ies, co_categad, co_orgacad, row_number() OVER (PARTITION BY co_ies ORDER BY nu_linha) AS rn
    FROM clk WHERE co_ies IS NOT NULL) WHERE rn = 1),
cadastro AS (
  SELECT CAST(co_curso AS BIGINT) AS co_curso,
         max(CASE lower({sql_strip('modalidade')}) WHEN 'presencial' THEN 'Presencial'
                                                  WHEN 'ead' THEN 'EAD' END) AS modalidade,
         max(CAST(qtd_vagas AS BIGINT)) AS qtd_vagas
  FROM curso_cadastro WHERE co_curso IS NOT NULL GROUP BY 1),
curso AS (
  SELECT f.co_curso, c.modalidade, c.qtd_vagas, f.co_ies, f.co_municipio
  FROM (SELECT co_curso, co_ies, co_municipio, row_number() OVER (PARTITION BY co_curso ORDER BY nu_linha) AS rn
        FROM clk) f
  LEFT JOIN cadastro c ON c.co_curso = f.co_curso WHERE f.rn = 1),
caderno AS (
  SELECT co_caderno, nu_item, nu_item_x, nu_item_z FROM (
    SELECT co_caderno, nu_item, nu_item_x, nu_item_z,
           row_number() OVER (PARTITION BY co_caderno ORDER BY nu_linha) AS rn FROM dl) WHERE rn = 1),
item_prova AS (
  SELECT co_item, outfit, infit, cor_bisserial, parametro_b, item_mantido FROM il),
composicao AS (
  SELECT * FROM (
    SELECT CAST(1 AS BIGINT) AS co_caderno, co_item, posicao_1 AS posicao FROM il
    UNION ALL
    SELECT CAST(2 AS BIGINT) AS co_caderno, co_item, posicao_2 AS posicao FROM il)
  WHERE posicao IS NOT NULL AND co_caderno IN (SELECT co_caderno FROM caderno)),
notas AS (
  SELECT co_estudante AS co_nota, qt_acerto_a_1, qt_acerto_a_2, qt_acerto_a_3, qt_acerto_a_4,
         qt_acerto_a_5, proficiencia, nt_ger, per_acerto_enare FROM dl),
vetores AS (
  SELECT co_estudante AS co_vetor, nu_ano, ds_vt_gab_obj, ds_vt_ace_obj, ds_vt_esc_obj FROM dl),
perfil AS (
  SELECT nu_linha, tp_sexo, nu_idade, ano_fim_em, ano_in_grad, co_turno_grad FROM (
    SELECT *, row_number() OVER (PARTITION BY nu_linha ORDER BY atualizado_em DESC NULLS LAST,
             tp_sexo DESC NULLS LAST, nu_idade DESC NULLS LAST, ano_fim_em DESC NULLS LAST,
             ano_in_grad DESC NULLS LAST, co_turno_grad DESC NULLS LAST) AS rn
    FROM perfil_estudante WHERE nu_linha IS NOT NULL) WHERE rn = 1),
estudante_base AS (
  SELECT co_estudante, '1' AS tp_inscricao, CAST(NULL AS VARCHAR) AS tp_sexo,
         CAST(NULL AS BIGINT) AS nu_idade, CAST(NULL AS BIGINT) AS ano_fim_em,
         CAST(NULL AS BIGINT) AS ano_in_grad, CAST(NULL AS BIGINT) AS co_turno_grad,
         tp_pr_ger, co_curso, co_caderno, co_estudante AS co_nota, co_estudante AS co_vetor
  FROM dl),
estudante AS (
  SELECT d.co_estudante, '1' AS tp_inscricao,
         CASE WHEN upper({sql_strip('p.tp_sexo')}) IN ('F', 'M') THEN upper({sql_strip('p.tp_sexo')}) END AS tp_sexo,
         {sql_long('p.nu_idade')} AS nu_idade, {sql_long('p.ano_fim_em')} AS ano_fim_em,
         {sql_long('p.ano_in_grad')} AS ano_in_grad, {sql_long('p.co_turno_grad')} AS co_turno_grad,
         d.tp_pr_ger, d.co_curso, d.co_caderno, d.co_estudante AS co_nota, d.co_estudante AS co_vetor
  FROM dl d LEFT JOIN perfil p ON p.nu_linha = d.nu_linha),
resposta AS (
  SELECT e.co_vetor, c.co_item, substr(v.ds_vt_esc_obj, CAST(c.posicao AS INTEGER), 1) AS alternativa_marcada,
         CAST(CASE substr(v.ds_vt_ace_obj, CAST(c.posicao AS INTEGER), 1) WHEN '1' THEN 1 WHEN '0' THEN 0 END
              AS BIGINT) AS acerto,
         CASE WHEN substr(v.ds_vt_esc_obj, CAST(c.posicao AS INTEGER), 1) IN ('A', 'B', 'C', 'D', 'E') THEN 'OK'
              WHEN substr(v.ds_vt_esc_obj, CAST(c.posicao AS INTEGER), 1) IN ('.', ' ') THEN 'BLANK'
              ELSE 'INVALID' END AS status
  FROM estudante_base e JOIN vetores v ON v.co_vetor = e.co_vetor
  JOIN composicao c ON c.co_caderno = e.co_caderno
  WHERE c.posicao >= 1 AND c.posicao <= length(v.ds_vt_esc_obj)),
places AS (
  SELECT c.co_curso, c.co_ies, c.modalidade, c.co_municipio, m.nome AS municipio, m.idh,
         m.co_uf, u.nome AS uf, u.regiao
  FROM curso c JOIN municipio m ON m.co_municipio = c.co_municipio JOIN uf u ON u.co_uf = m.co_uf),
five AS (
  SELECT e.co_estudante, e.co_curso, e.co_caderno, e.tp_pr_ger, n.*, p.co_ies, p.modalidade,
         p.co_municipio, p.municipio, p.idh, p.co_uf, p.uf, p.regiao
  FROM estudante_base e JOIN notas n ON n.co_nota = e.co_nota JOIN places p ON p.co_curso = e.co_curso)
"""


def with_model(select: str) -> str:
    """A complete statement: the model's CTEs followed by ``select``.

    ``select`` may open with its own ``WITH`` list, which is appended to the
    model's.
    """
    body = select.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {MODEL_CTES.strip()},\n{body[5:]}"
    return f"WITH {MODEL_CTES.strip()}\n{body}"
