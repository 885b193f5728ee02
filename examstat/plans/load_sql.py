"""Row counts of a load stated in plain SQL (DuckDB dialect) over the raw extracts.

The constants compute what :func:`examstat.plans.load.load_exam_model`,
:func:`~examstat.plans.load.model_row_counts` and
:func:`~examstat.plans.load.run_sql_example` return: the loaded model has no
answer rows (responses are off by default).
"""

from examstat.plans.model_sql import with_model

MODEL_ROW_COUNTS_SQL = with_model("\nUNION ALL\n".join(
    [f"SELECT '{t}' AS tabela, count(*) AS linhas FROM {t if t != 'estudante' else 'estudante_base'}"
     for t in ("uf", "municipio", "ies", "curso", "caderno", "item_prova", "composicao", "notas", "vetores",
               "estudante")]
    + ["SELECT 'resposta' AS tabela, CAST(0 AS BIGINT) AS linhas"]))

LOAD_EXAM_MODEL_SQL = MODEL_ROW_COUNTS_SQL

HIGH_SCORES_STATEMENT_SQL = with_model("""
SELECT co_nota, nt_ger FROM notas WHERE nt_ger >= 70.0 ORDER BY nt_ger DESC, co_nota
""")
