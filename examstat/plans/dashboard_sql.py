"""The dashboard queries stated in plain SQL (DuckDB dialect) over the raw extracts.

Each constant is a complete statement that computes what the query of the same
name in :mod:`examstat.plans.dashboard` returns, with default parameters.
"""

from examstat.plans.model_sql import with_model

STUDENTS_OLDER_THAN_SQL = with_model("""
SELECT co_estudante, nu_idade FROM estudante WHERE nu_idade > 25
""")

COURSES_WITH_SEATS_SQL = with_model("""
SELECT co_curso, qtd_vagas FROM curso WHERE modalidade = 'Presencial' AND qtd_vagas >= 80
ORDER BY qtd_vagas DESC, co_curso
""")

COURSES_OF_INSTITUTION_SQL = with_model("""
SELECT co_curso FROM curso
WHERE modalidade = 'Presencial' AND co_ies = (
  SELECT co_ies FROM curso WHERE co_ies IS NOT NULL GROUP BY co_ies ORDER BY count(*) DESC, co_ies LIMIT 1)
""")

HIGH_SCORES_SQL = with_model("""
SELECT co_nota, nt_ger FROM notas WHERE nt_ger >= 70 ORDER BY nt_ger DESC, co_nota
""")

EASY_ITEMS_SQL = with_model("""
SELECT co_item, parametro_b, item_mantido FROM item_prova
WHERE parametro_b < 0.0 AND item_mantido = 1 ORDER BY parametro_b, co_item
""")

MUNICIPALITIES_IN_REGION_SQL = with_model("""
SELECT m.nome AS municipio, u.nome AS uf, u.regiao
FROM municipio m JOIN uf u ON u.co_uf = m.co_uf WHERE u.regiao = 'Sudeste'
""")

STUDENTS_ABOVE_PROFICIENCY_SQL = with_model("""
SELECT e.co_estudante, n.proficiencia FROM estudante_base e JOIN notas n ON n.co_nota = e.co_nota
WHERE n.proficiencia > 1.5 ORDER BY n.proficiencia DESC, e.co_estudante
""")

COURSES_BY_IDH_SQL = with_model("""
SELECT c.co_curso, m.nome AS municipio, m.idh FROM curso c JOIN municipio m ON m.co_municipio = c.co_municipio
ORDER BY m.idh DESC NULLS LAST, c.co_curso
""")

COURSE_MUNICIPALITIES_SQL = with_model("""
SELECT c.co_curso, m.nome AS municipio FROM curso c JOIN municipio m ON m.co_municipio = c.co_municipio
ORDER BY municipio, c.co_curso
""")

STUDENT_MODALITY_SQL = with_model("""
SELECT e.co_estudante, c.modalidade, i.co_categad
FROM estudante_base e JOIN curso c ON c.co_curso = e.co_curso JOIN ies i ON i.co_ies = c.co_ies
""")

STUDENT_INSTITUTION_SQL = with_model("""
SELECT e.co_estudante, i.co_categad, i.co_orgacad
FROM estudante_base e JOIN curso c ON c.co_curso = e.co_curso JOIN ies i ON i.co_ies = c.co_ies
""")

STUDENT_REGION_SCORES_SQL = with_model("""
SELECT co_estudante, regiao, nt_ger FROM five
""")

BOOKLET_ITEMS_SQL = with_model("""
SELECT k.co_caderno, c.co_item, c.posicao, i.parametro_b
FROM caderno k JOIN composicao c ON c.co_caderno = k.co_caderno JOIN item_prova i ON i.co_item = c.co_item
ORDER BY k.co_caderno, c.posicao, c.co_item
""")

STUDENTS_PER_MUNICIPALITY_SQL = with_model("""
SELECT m.nome AS municipio, count(*) AS total_estudantes
FROM municipio m JOIN curso c ON c.co_municipio = m.co_municipio JOIN estudante_base e ON e.co_curso = c.co_curso
GROUP BY m.nome ORDER BY total_estudantes DESC, municipio
""")

STUDENTS_PER_MUNICIPALITY_CODE_SQL = with_model("""
SELECT m.co_municipio, m.nome AS municipio, m.co_uf, count(*) AS total_estudantes
FROM municipio m JOIN curso c ON c.co_municipio = m.co_municipio JOIN estudante_base e ON e.co_curso = c.co_curso
GROUP BY m.co_municipio, m.nome, m.co_uf
""")

TOP_MUNICIPALITIES_SQL = with_model("""
SELECT m.nome AS municipio, count(*) AS total_estudantes
FROM municipio m JOIN curso c ON c.co_municipio = m.co_municipio JOIN estudante_base e ON e.co_curso = c.co_curso
GROUP BY m.nome ORDER BY total_estudantes DESC, municipio LIMIT 15
""")

PROFICIENCY_BY_REGION_SQL = with_model("""
SELECT regiao, count(*) AS total, round(avg(proficiencia), 3) + 0.0 AS prof_media
FROM five GROUP BY regiao ORDER BY prof_media DESC NULLS LAST, regiao
""")

INSTITUTION_CATEGORY_COUNTS_SQL = with_model("""
SELECT i.co_categad, count(*) AS n
FROM estudante_base e JOIN curso c ON c.co_curso = e.co_curso JOIN ies i ON i.co_ies = c.co_ies
WHERE i.co_categad IS NOT NULL GROUP BY 1 ORDER BY 1
""")

INSTITUTION_ORGANISATION_COUNTS_SQL = with_model("""
SELECT i.co_orgacad, count(*) AS n
FROM estudante_base e JOIN curso c ON c.co_curso = e.co_curso JOIN ies i ON i.co_ies = c.co_ies
WHERE i.co_orgacad IS NOT NULL GROUP BY 1 ORDER BY 1
""")

SCORE_HISTOGRAM_SQL = with_model("""
SELECT CAST((b.i - 1) * 5 AS DOUBLE) AS bin_lo, CAST(b.i * 5 AS DOUBLE) AS bin_hi,
       '(' || CAST((b.i - 1) * 5 AS VARCHAR) || ', ' || CAST(b.i * 5 AS VARCHAR) || ']' AS label,
       (SELECT count(*) FROM notas WHERE nt_ger > (b.i - 1) * 5 AND nt_ger <= b.i * 5) AS n
FROM range(1, 21) b(i) ORDER BY bin_lo
""")

AGE_HISTOGRAM_SQL = with_model("""
WITH older AS (SELECT nu_idade FROM estudante WHERE nu_idade > 25)
SELECT CAST(a.nu_idade AS BIGINT) AS nu_idade, (SELECT count(*) FROM older o WHERE o.nu_idade = a.nu_idade) AS n
FROM (SELECT unnest(range((SELECT min(nu_idade) FROM older), (SELECT max(nu_idade) FROM older) + 1)) AS nu_idade) a
ORDER BY nu_idade
""")

MEAN_SCORE_BY_REGION_SQL = with_model("""
SELECT regiao, round_even(avg(nt_ger) * 10, 0) / 10 AS nt_ger
FROM five WHERE nt_ger IS NOT NULL GROUP BY regiao ORDER BY regiao
""")

MEDIAN_SCORE_BY_REGION_SQL = with_model("""
SELECT regiao, median, row_number() OVER (ORDER BY median ASC NULLS LAST, regiao) AS position
FROM (SELECT regiao, quantile_cont(nt_ger, 0.5) AS median FROM five GROUP BY regiao)
ORDER BY position
""")

SCORE_BOXPLOT_BY_REGION_SQL = with_model("""
WITH s AS (SELECT regiao, nt_ger FROM five WHERE nt_ger IS NOT NULL),
q AS (SELECT regiao, quantile_cont(nt_ger, 0.25) AS q1, quantile_cont(nt_ger, 0.5) AS median,
             quantile_cont(nt_ger, 0.75) AS q3 FROM s GROUP BY regiao),
w AS (SELECT q.regiao, q.q1, q.median, q.q3,
             least(min(s.nt_ger) FILTER (WHERE s.nt_ger >= q.q1 - 1.5 * (q.q3 - q.q1)), q.q1) AS whisker_lo,
             greatest(max(s.nt_ger) FILTER (WHERE s.nt_ger <= q.q3 + 1.5 * (q.q3 - q.q1)), q.q3) AS whisker_hi
      FROM q JOIN s ON s.regiao = q.regiao GROUP BY q.regiao, q.q1, q.median, q.q3)
SELECT w.regiao, w.q1, w.median, w.q3, w.whisker_lo, w.whisker_hi,
       count(*) FILTER (WHERE s.nt_ger < w.whisker_lo OR s.nt_ger > w.whisker_hi) AS n_outliers
FROM w JOIN s ON s.regiao = w.regiao
GROUP BY w.regiao, w.q1, w.median, w.q3, w.whisker_lo, w.whisker_hi
""")
