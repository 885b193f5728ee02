"""Item analysis over the answers read from the answer strings.

Answer rows number students x items, the largest relation of the model.  The
statistics here are aggregates per item (a few hundred keys at most), so each
runs as one scan of the performance lines, a broadcast join with the
booklet-item bridge, and a partial aggregate; the student's score rides along
on each answer row instead of being joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examstat.plans.model import Model, model_query


@model_query
def item_correct_rates(m: Model) -> DataFrame:
    """Share of correct answers per item, booklets pooled."""
    return (m.answers().groupBy("co_item")
            .agg(F.count(F.lit(1)).alias("n_respostas"),
                 F.count(F.when(F.col("acerto") == 1, F.lit(1))).alias("n_acertos"),
                 F.count("acerto").alias("n_com_acerto"))
            .withColumn("p_acerto", F.when(F.col("n_com_acerto") > 0,
                                           F.col("n_acertos") / F.col("n_com_acerto"))))


@model_query
def item_point_biserial(m: Model) -> DataFrame:
    """Correlation of item correctness with the overall score, beside the given value.

    Correctness is 0 or 1, so the scores of the right and of the wrong answers,
    each by number, mean and variance, determine it.  It is NULL where answers
    or scores do not vary.
    """
    def of(value: int) -> list:
        score = F.when(F.col("acerto") == value, F.col("nt_ger"))
        return [F.count(score).alias(f"n{value}"), F.avg(score).alias(f"m{value}"), F.var_pop(score).alias(f"v{value}")]

    score = F.when(F.col("acerto").isNotNull(), F.col("nt_ger"))
    n = F.col("n0") + F.col("n1")
    apart = F.col("m1") - F.col("m0")
    between = F.col("n0") * F.col("n1") / (n * n)
    variance = (F.col("n0") * F.col("v0") + F.col("n1") * F.col("v1")) / n + between * apart * apart
    per_item = m.answers(keep=("nt_ger",)).groupBy("co_item").agg(
        *of(0), *of(1), (F.min(score) < F.max(score)).alias("varies")).select(
        "co_item", n.alias("n"), F.when(F.col("varies"), apart * F.sqrt(between / variance)).alias("r_pb"))
    given = m.item_prova.select("co_item", F.col("cor_bisserial").alias("cor_bisserial_dado"))
    return per_item.join(given, "co_item", "left").select("co_item", "n", "r_pb", "cor_bisserial_dado")


@model_query
def distractor_counts(m: Model) -> DataFrame:
    """How often each choice character was marked on each item."""
    return (m.answers().groupBy("co_item", "alternativa_marcada")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("acerto") == 1, F.lit(1))).alias("n_acertos")))


@model_query
def item_rates_by_booklet(m: Model) -> DataFrame:
    """Share correct per item in each booklet, with the item's position there."""
    return (m.answers(with_placement=True).groupBy("co_item", "co_caderno", "posicao")
            .agg(F.count("acerto").alias("n"),
                 F.count(F.when(F.col("acerto") == 1, F.lit(1))).alias("_ok"))
            .select("co_item", "co_caderno", "posicao", "n",
                    F.when(F.col("n") > 0, F.col("_ok") / F.col("n")).alias("p_acerto")))


@model_query
def kept_item_summary(m: Model) -> DataFrame:
    """Item count and difficulty summary for kept versus discarded items."""
    return (m.item_prova.groupBy("item_mantido")
            .agg(F.count(F.lit(1)).alias("n_itens"), F.count("parametro_b").alias("n_com_b"),
                 F.avg("parametro_b").alias("media_b"), F.min("parametro_b").alias("min_b"),
                 F.max("parametro_b").alias("max_b")))
