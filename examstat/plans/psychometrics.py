"""Classical test theory over the booklets: reliability, dimensions, item analysis and item bias.

Reliability and dimensions both follow from how often each pair of items was
answered right together.  Each task adds up that square table for its own
students, so only tables of items by items leave the tasks, whatever the
number of students.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examstat.operators.cross_products import joint_counts, principal_components
from examstat.operators.marks import SCORE_GROUPS, score_groups
from examstat.operators.stats import value_at_rank
from examstat.plans.irt import item_places, with_marks
from examstat.plans.load import load_model
from examstat.plans.model import Model, model_query
from examstat.session import work_dir

LETTERS = "ABCDE"
STRONG_SHARE = 27  # percent of the scored students in the strong and in the weak group


def right_together(m: Model) -> DataFrame:
    """``co_caderno, i, j, n, k, both``: students who got items ``i`` and ``j`` of a booklet right.

    Items count if they are kept in scoring (``k`` of them in the booklet), and
    students if they answered all of these right or wrong (``n`` of them).
    """
    places = item_places(m.placements, m.item_prova.where(F.col("item_mantido") == 1))
    partial = with_marks(m.student_vectors(keyed=False), places).mapInArrow(
        joint_counts(places), "co_caderno bigint, k bigint, i int, j int, n bigint, both_right bigint")
    return partial.groupBy("co_caderno", "k", "i", "j").agg(F.sum("n").alias("n"), F.sum("both_right").alias("both"))


@model_query
def exam_reliability(m: Model) -> DataFrame:
    """Cronbach's alpha and measurement error of the total score of each booklet.

    NULL where all totals are equal.  Totals, their squares and the items'
    right answers are whole numbers, so no precision is lost in their sums.
    """
    own = F.when(F.col("i") == F.col("j"), F.col("both"))
    sums = (right_together(m).where("k >= 2").groupBy("co_caderno", "k", "n")
            .agg(F.sum(own).alias("total"), F.sum("both").alias("squares"), F.sum(own * (F.col("n") - own)).alias("items")))
    # Variances times n squared.
    spread = F.col("n") * F.col("squares") - F.col("total") * F.col("total")
    deviation = F.sqrt(spread) / F.col("n")
    alpha = F.when(spread > 0, F.col("k") / (F.col("k") - 1) * (1 - F.col("items") / spread))
    return sums.select("co_caderno", "k", "n", (F.col("total") / F.col("n")).alias("media"), deviation.alias("desvio"),
                       alpha.alias("alfa"), (deviation * F.sqrt(1 - alpha)).alias("erro_medida"))


@model_query
def exam_dimensionality(m: Model) -> DataFrame:
    """Principal components of the item correlations in each booklet, the strongest first.

    One strong component means that one ability explains the answers.  Items
    that all students got right, or all wrong, are left out.  A booklet's table
    of items by items is solved in one task.
    """
    return (right_together(m).select("co_caderno", "i", "j", "n", "both").groupBy("co_caderno")
            .applyInPandas(principal_components, "co_caderno bigint, componente bigint, autovalor double, parcela double"))


def _share(hits: Column, of: Column) -> Column:
    return F.try_divide(F.count(F.when(hits & of, 1)), F.count(F.when(of, 1)))


@model_query
def item_analysis_report(m: Model) -> DataFrame:
    """Classical item analysis: difficulty, omissions, discrimination and the most tempting wrong choice.

    The strong group holds everyone at or above the score that 27 % of the
    scored students reach, the weak group everyone at or below its
    counterpart; ties at the bound belong, so a student may be in both.  Works
    on stored models whose answer table is filled or empty.
    """
    scores = m.table("notas").select("nt_ger").where(F.col("nt_ger").isNotNull())
    n = scores.count()
    group = -(-STRONG_SHARE * n // 100)
    weak_to, strong_from = (value_at_rank(scores, "nt_ger", rank) if n else None for rank in (group, n - group + 1))
    answered = F.col("acerto").isNotNull()
    right = F.col("acerto") == 1
    strong, weak = (F.coalesce(inside, F.lit(False)) for inside in (
        F.col("nt_ger") >= F.lit(strong_from).cast("double"), F.col("nt_ger") <= F.lit(weak_to).cast("double")))
    wrong = [F.count(F.when((F.col("acerto") == 0) & (F.col("alternativa_marcada") == letter), 1)) for letter in LETTERS]
    # The greatest count first, then the first letter.
    tempting = F.greatest(*[F.struct(count.alias("n"), F.lit(-i).alias("order"), F.lit(letter).alias("letter"))
                            for i, (count, letter) in enumerate(zip(wrong, LETTERS))])
    report = m.answers(keep=("nt_ger",)).groupBy("co_item").agg(
        F.count(F.lit(1)).alias("n_respostas"), _share(F.col("status") == "BLANK", F.lit(True)).alias("p_branco"),
        _share(right, answered).alias("p_acerto"), _share(right, answered & strong).alias("p_forte"),
        _share(right, answered & weak).alias("p_fraco"), tempting.alias("tempting"))
    return report.select("co_item", "n_respostas", "p_branco", "p_acerto", "p_forte", "p_fraco",
                         (F.col("p_forte") - F.col("p_fraco")).alias("discriminacao"),
                         F.when(F.col("tempting.n") > 0, F.col("tempting.letter")).alias("distrator"))


def item_analysis_of_stored_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the model into ``out`` (default: a fresh folder) and analyse its items from the stored tables."""
    return item_analysis_report(load_model(spark, root, out or work_dir(spark, "exam_model")))


def _near_zero(value: Column) -> Column:
    return F.when(F.abs(value) < 1e-9, F.lit(0.0)).otherwise(value)


@model_query
def item_bias_by_sex(m: Model) -> DataFrame:
    """Items that favour men or women of equal overall performance (Mantel-Haenszel).

    Students who answered an item are compared within the same booklet and
    total of right answers on kept items.  ``delta_mh`` is negative where women
    do worse; ``qui2_mh`` is the test's chi-square with continuity correction.
    """
    places = item_places(m.placements, m.item_prova.where(F.col("item_mantido") == 1))
    students = m.lines_with_profiles().where(F.col("tp_sexo").isNotNull())
    men = (F.col("tp_sexo") == "M").cast("bigint")
    counted = with_marks(students, places, men.alias("grupo")).mapInArrow(score_groups(places, patterns=False), SCORE_GROUPS)
    answers = counted.select("co_caderno", "grupo", "r", F.explode(F.arrays_zip("items", "answered", "right")).alias("x"))

    def people(man: int, n: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("grupo") == man, n)), F.lit(0)).cast("double")

    right, wrong = F.col("x.right"), F.col("x.answered") - F.col("x.right")
    strata = answers.groupBy(F.col("x.items").alias("co_item"), "co_caderno", "r").agg(
        people(1, right).alias("a"), people(1, wrong).alias("b"), people(0, right).alias("c"), people(0, wrong).alias("d"))
    a, b, c, d = (F.col(x) for x in "abcd")
    t = a + b + c + d
    variance = F.when(t > 1, (a + b) * (c + d) * (a + c) * (b + d) / (t * t * (t - 1))).otherwise(F.lit(0.0))
    sums = strata.groupBy("co_item").agg(
        F.sum(a + b).cast("bigint").alias("n_m"), F.sum(c + d).cast("bigint").alias("n_f"),
        F.sum(a * d / t).alias("men"), F.sum(b * c / t).alias("women"),
        F.sum(a - (a + b) * (a + c) / t).alias("excess"), F.sum(variance).alias("variance"))
    beyond = F.greatest(F.lit(0.0), F.abs("excess") - 0.5)
    delta = F.when((F.col("men") > 0) & (F.col("women") > 0), -2.35 * F.log(F.col("men") / F.col("women")))
    return sums.select("co_item", "n_m", "n_f", _near_zero(delta).alias("delta_mh"),
                       _near_zero(F.when(F.col("variance") > 0, beyond * beyond / F.col("variance"))).alias("qui2_mh"))
