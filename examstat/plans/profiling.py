"""A profile of the raw extracts' text columns, to look at before a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examstat.functions import parse_double, strip_ws
from examstat.plans.model import ExamModel, model_query

PROFILED_EXTRACTS = ("desempenho", "curso_linhas", "parametros_itens", "perfil_estudante")


def profile_columns(source: str, rows: DataFrame) -> DataFrame:
    """One row per text column of ``rows`` with its gaps, numbers, range and distinct values.

    All columns share one pass: each row gives its values by column, which are
    counted before the shuffle.  Everything else then runs once per distinct
    value, and a value that fills a column costs one row per task.
    """
    names = [name for name, kind in rows.dtypes if kind == "string"]
    values = F.array(*[F.struct(F.lit(name.lower()).alias("coluna"), F.col(name).alias("value")) for name in names])
    counts = (rows.select(F.explode(values).alias("v")).groupBy("v.coluna", "v.value").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("number", parse_double("value")))

    def lines(condition) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return counts.groupBy("coluna").agg(
        F.sum("n").alias("n_linhas"), lines(F.col("value").isNull()).alias("n_nulos"),
        lines(strip_ws("value") == "").alias("n_brancos"), lines(F.col("number").isNotNull()).alias("n_numeros"),
        F.min("number").alias("minimo"), F.max("number").alias("maximo"), F.count("value").alias("n_distintos"),
    ).select(F.lit(source).alias("fonte"), "*")


@model_query
def raw_column_profile(m: ExamModel) -> DataFrame:
    """Every text column of the raw extracts: gaps, unreadable numbers, ranges and distinct values.

    An extract without lines has no rows here.
    """
    return reduce(DataFrame.unionByName, [profile_columns(name, m.raw[name]) for name in PROFILED_EXTRACTS])
