"""Comparing editions of the exam that are stored side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examstat.plans.model import Model


def _courses(m: Model, edition: str) -> DataFrame:
    """Students and score figures of every course that students of ``m`` cite."""
    score = F.col("nt_ger")
    return (m.student_scores(keyed=False).where(F.col("co_curso").isNotNull()).groupBy("co_curso").agg(
        F.count(F.lit(1)).alias(f"inscritos_{edition}"), F.avg(score).alias(f"media_{edition}"),
        F.count(score).alias(f"n_{edition}"), F.var_samp(score).alias(f"v_{edition}")))


def compare_editions(before: Model, after: Model) -> DataFrame:
    """How each course changed from one edition to the next, closed and new courses included.

    ``variacao`` is the change of the mean overall score and ``erro_padrao``
    its standard error, NULL where an edition has fewer than two scores.
    """
    both = _courses(before, "antes").join(_courses(after, "depois"), "co_curso", "full")
    change = F.col("media_depois") - F.col("media_antes")
    error = F.sqrt(F.col("v_antes") / F.col("n_antes") + F.col("v_depois") / F.col("n_depois"))
    return both.select(
        "co_curso", *[F.coalesce(f"inscritos_{e}", F.lit(0)).cast("bigint").alias(f"inscritos_{e}") for e in ("antes", "depois")],
        "media_antes", "media_depois", F.when(F.abs(change) < 1e-9, 0.0).otherwise(change).alias("variacao"),
        F.when((F.col("n_antes") >= 2) & (F.col("n_depois") >= 2), error).alias("erro_padrao"))


def municipality_item_results(m: Model) -> DataFrame:
    """Answers, right answers and omissions per municipality of the course and item.

    Students whose course is unknown or has no municipality are left out;
    municipalities of the same name stay apart.
    """
    places = m.table("curso").select("co_curso", "co_municipio").join(
        m.table("municipio").select("co_municipio", F.col("nome").alias("municipio")), "co_municipio")
    # Counted per course first, so the places join counts and not answers.
    per_course = (m.table("resposta").join(m.table("estudante").select("co_vetor", "co_curso"), "co_vetor")
                  .groupBy("co_curso", "co_item").agg(
                      F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("acerto") == 1, 1)).alias("right"),
                      F.count(F.when(F.col("status") == "BLANK", 1)).alias("blank")))
    return per_course.join(places, "co_curso").groupBy("co_municipio", "municipio", "co_item").agg(
        F.sum("n").alias("n_respostas"), F.sum("right").alias("n_acertos"), F.sum("blank").alias("n_brancos"))
