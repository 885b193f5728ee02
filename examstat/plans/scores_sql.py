"""Score summaries stated in plain SQL (DuckDB dialect) over the raw extracts.

Each constant computes what the query of the same name in
:mod:`examstat.plans.scores` returns, with default parameters.  The
approximate queries and the regression have no constant: their checks compare
against exact computations in the tests instead.
"""

from examstat.plans.model_sql import with_model

BOOKLET_BALANCE_SQL = with_model("""
SELECT co_caderno, count(*) AS n_estudantes, count(nt_ger) AS n_com_nota,
       avg(nt_ger) AS media_nt_ger, avg(proficiencia) AS media_proficiencia
FROM dl GROUP BY co_caderno
""")

SCORE_BY_STATE_SQL = with_model("""
SELECT co_uf, uf, regiao, count(*) AS total, count(nt_ger) AS n_com_nota,
       avg(nt_ger) AS media_nt_ger, avg(proficiencia) AS media_proficiencia
FROM five GROUP BY co_uf, uf, regiao
""")

SCORE_BY_INSTITUTION_CATEGORY_SQL = with_model("""
SELECT i.co_categad, count(*) AS total, count(n.nt_ger) AS n_com_nota, avg(n.nt_ger) AS media_nt_ger
FROM estudante_base e JOIN notas n ON n.co_nota = e.co_nota JOIN curso c ON c.co_curso = e.co_curso
JOIN ies i ON i.co_ies = c.co_ies GROUP BY i.co_categad
""")

MODALITY_SCORE_COMPARISON_SQL = with_model("""
SELECT c.modalidade, count(*) AS total, count(n.nt_ger) AS n_com_nota, avg(n.nt_ger) AS media_nt_ger
FROM estudante_base e JOIN notas n ON n.co_nota = e.co_nota JOIN curso c ON c.co_curso = e.co_curso
GROUP BY c.modalidade
""")

COURSE_SCORE_RANKING_SQL = with_model("""
SELECT co_curso, co_uf, n, media, rank() OVER (PARTITION BY co_uf ORDER BY media DESC) AS rank_uf
FROM (SELECT co_curso, co_uf, count(*) AS n, avg(nt_ger) AS media FROM five
      WHERE nt_ger IS NOT NULL GROUP BY co_curso, co_uf)
""")

TOP_INSTITUTIONS_SQL = with_model("""
SELECT c.co_ies, count(*) AS n, avg(n.nt_ger) AS media
FROM estudante_base e JOIN notas n ON n.co_nota = e.co_nota JOIN curso c ON c.co_curso = e.co_curso
WHERE n.nt_ger IS NOT NULL AND c.co_ies IS NOT NULL
GROUP BY c.co_ies HAVING count(*) >= 30 ORDER BY media DESC, c.co_ies LIMIT 10
""")

ATTENDANCE_BY_COURSE_SQL = with_model("""
SELECT co_curso, tp_pr_ger, count(*) AS n FROM estudante_base GROUP BY co_curso, tp_pr_ger
""")

ATTENDANCE_RATE_BY_STATE_SQL = with_model("""
SELECT p.co_uf, count(*) AS inscritos, count(*) FILTER (WHERE e.tp_pr_ger = '555') AS presentes,
       count(*) FILTER (WHERE e.tp_pr_ger = '555') / count(*) AS taxa
FROM estudante_base e JOIN places p ON p.co_curso = e.co_curso GROUP BY p.co_uf
""")

LARGEST_COURSES_SQL = with_model("""
SELECT co_curso, count(*) AS n FROM estudante_base WHERE co_curso IS NOT NULL
GROUP BY co_curso ORDER BY n DESC, co_curso LIMIT 20
""")

INSTITUTION_COURSE_COUNTS_SQL = with_model("""
SELECT i.co_ies,
       (SELECT count(*) FROM curso c WHERE c.co_ies = i.co_ies) AS n_cursos,
       (SELECT count(*) FROM estudante_base e JOIN curso c ON c.co_curso = e.co_curso
        WHERE c.co_ies = i.co_ies) AS n_estudantes
FROM ies i
""")

AREA_HITS_BY_REGION_SQL = with_model("""
SELECT regiao,
       count(*) FILTER (WHERE qt_acerto_a_1 IS NOT NULL AND qt_acerto_a_2 IS NOT NULL AND qt_acerto_a_3 IS NOT NULL
                        AND qt_acerto_a_4 IS NOT NULL AND qt_acerto_a_5 IS NOT NULL) AS n,
       avg(qt_acerto_a_1) FILTER (WHERE qt_acerto_a_1 IS NOT NULL AND qt_acerto_a_2 IS NOT NULL AND qt_acerto_a_3 IS NOT NULL
                        AND qt_acerto_a_4 IS NOT NULL AND qt_acerto_a_5 IS NOT NULL) AS media_a_1,
       avg(qt_acerto_a_2) FILTER (WHERE qt_acerto_a_1 IS NOT NULL AND qt_acerto_a_2 IS NOT NULL AND qt_acerto_a_3 IS NOT NULL
                        AND qt_acerto_a_4 IS NOT NULL AND qt_acerto_a_5 IS NOT NULL) AS media_a_2,
       avg(qt_acerto_a_3) FILTER (WHERE qt_acerto_a_1 IS NOT NULL AND qt_acerto_a_2 IS NOT NULL AND qt_acerto_a_3 IS NOT NULL
                        AND qt_acerto_a_4 IS NOT NULL AND qt_acerto_a_5 IS NOT NULL) AS media_a_3,
       avg(qt_acerto_a_4) FILTER (WHERE qt_acerto_a_1 IS NOT NULL AND qt_acerto_a_2 IS NOT NULL AND qt_acerto_a_3 IS NOT NULL
                        AND qt_acerto_a_4 IS NOT NULL AND qt_acerto_a_5 IS NOT NULL) AS media_a_4,
       avg(qt_acerto_a_5) FILTER (WHERE qt_acerto_a_1 IS NOT NULL AND qt_acerto_a_2 IS NOT NULL AND qt_acerto_a_3 IS NOT NULL
                        AND qt_acerto_a_4 IS NOT NULL AND qt_acerto_a_5 IS NOT NULL) AS media_a_5
FROM five GROUP BY regiao
""")

SCORE_BY_SEX_SQL = with_model("""
SELECT e.tp_sexo, count(*) AS total, count(n.nt_ger) AS n_com_nota, avg(n.nt_ger) AS media_nt_ger,
       avg(n.proficiencia) AS media_proficiencia
FROM estudante e JOIN notas n ON n.co_nota = e.co_nota GROUP BY e.tp_sexo
""")

SCORE_BY_AGE_BAND_SQL = with_model("""
SELECT CAST(floor(e.nu_idade / 5) * 5 AS BIGINT) AS faixa_inicio, count(*) AS total,
       count(n.nt_ger) AS n_com_nota, avg(n.nt_ger) AS media_nt_ger
FROM estudante e JOIN notas n ON n.co_nota = e.co_nota GROUP BY 1
""")

IDH_SCORE_CORRELATION_SQL = with_model("""
SELECT count(*) AS n, CASE WHEN count(*) >= 2 AND NOT isnan(corr(m.idh, n.nt_ger)) THEN corr(m.idh, n.nt_ger) END AS r
FROM estudante_base e JOIN notas n ON n.co_nota = e.co_nota JOIN curso c ON c.co_curso = e.co_curso
JOIN municipio m ON m.co_municipio = c.co_municipio
WHERE m.idh IS NOT NULL AND n.nt_ger IS NOT NULL
""")

SCORE_PERCENTILE_IN_COURSE_SQL = with_model("""
SELECT co_estudante, co_curso, nt_ger,
       CASE WHEN count(*) OVER (PARTITION BY co_curso) > 1
            THEN (rank() OVER (PARTITION BY co_curso ORDER BY nt_ger) - 1)
                 / (count(*) OVER (PARTITION BY co_curso) - 1)
            ELSE 0.0 END AS pct
FROM (SELECT e.co_estudante, e.co_curso, n.nt_ger FROM estudante_base e JOIN notas n ON n.co_nota = e.co_nota
      WHERE e.co_curso IS NOT NULL AND n.nt_ger IS NOT NULL)
""")

PROFICIENCY_DECILES_SQL = with_model("\nUNION ALL\n".join(
    f"SELECT CAST({q} AS DOUBLE) AS quantil, quantile_cont(proficiencia, {q}) AS valor FROM notas "
    f"WHERE proficiencia IS NOT NULL HAVING count(*) > 0"
    for q in ("0.1", "0.2", "0.3", "0.4", "0.5", "0.6", "0.7", "0.8", "0.9")))

BOOKLET_SCORE_LINKING_SQL = with_model("""
WITH per AS (SELECT co_caderno, count(*) AS n, avg(nt_ger) AS media, stddev_samp(nt_ger) AS desvio
             FROM dl WHERE nt_ger IS NOT NULL GROUP BY co_caderno),
ref AS (SELECT media AS rm, desvio AS rd FROM per WHERE n >= 2 AND desvio > 0 ORDER BY co_caderno LIMIT 1)
SELECT co_caderno, n, media, desvio,
       CASE WHEN desvio > 0 THEN (SELECT rd FROM ref) / desvio END AS a_link,
       CASE WHEN desvio > 0 THEN (SELECT rm FROM ref) - (SELECT rd FROM ref) / desvio * media END AS b_link
FROM per
""")

COURSE_PROFICIENCY_PASS_RATES_SQL = with_model("""
SELECT co_curso, co_ies, co_uf, count(*) AS n, count(*) FILTER (WHERE proficiencia > 0.0) AS acima,
       count(*) FILTER (WHERE proficiencia > 0.0) / count(*) AS taxa
FROM five WHERE proficiencia IS NOT NULL GROUP BY co_curso, co_ies, co_uf
""")
