"""Item analyses stated in plain SQL (DuckDB dialect) over the raw extracts.

Each constant computes what the query of the same name in
:mod:`examstat.plans.items` returns.
"""

from examstat.plans.model_sql import with_model

ITEM_CORRECT_RATES_SQL = with_model("""
SELECT co_item, count(*) AS n_respostas, count(*) FILTER (WHERE acerto = 1) AS n_acertos,
       count(acerto) AS n_com_acerto,
       CASE WHEN count(acerto) > 0 THEN (count(*) FILTER (WHERE acerto = 1)) / count(acerto) END AS p_acerto
FROM resposta GROUP BY co_item
""")

ITEM_POINT_BISERIAL_SQL = with_model("""
SELECT r.co_item, count(*) FILTER (WHERE r.acerto IS NOT NULL AND n.nt_ger IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE r.acerto IS NOT NULL AND n.nt_ger IS NOT NULL) >= 2
                 AND NOT isnan(corr(CAST(r.acerto AS DOUBLE), n.nt_ger))
            THEN corr(CAST(r.acerto AS DOUBLE), n.nt_ger) END AS r_pb,
       any_value(i.cor_bisserial) AS cor_bisserial_dado
FROM resposta r JOIN estudante_base e ON e.co_vetor = r.co_vetor JOIN notas n ON n.co_nota = e.co_nota
LEFT JOIN item_prova i ON i.co_item = r.co_item
GROUP BY r.co_item
""")

DISTRACTOR_COUNTS_SQL = with_model("""
SELECT co_item, alternativa_marcada, count(*) AS n, count(*) FILTER (WHERE acerto = 1) AS n_acertos
FROM resposta GROUP BY co_item, alternativa_marcada
""")

ITEM_RATES_BY_BOOKLET_SQL = with_model("""
SELECT r.co_item, e.co_caderno, c.posicao, count(r.acerto) AS n,
       CASE WHEN count(r.acerto) > 0 THEN (count(*) FILTER (WHERE r.acerto = 1)) / count(r.acerto) END AS p_acerto
FROM resposta r JOIN estudante_base e ON e.co_vetor = r.co_vetor
JOIN composicao c ON c.co_caderno = e.co_caderno AND c.co_item = r.co_item
GROUP BY r.co_item, e.co_caderno, c.posicao
""")

KEPT_ITEM_SUMMARY_SQL = with_model("""
SELECT item_mantido, count(*) AS n_itens, count(parametro_b) AS n_com_b, avg(parametro_b) AS media_b,
       min(parametro_b) AS min_b, max(parametro_b) AS max_b
FROM item_prova GROUP BY item_mantido
""")
