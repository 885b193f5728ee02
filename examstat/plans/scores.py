"""Score summaries by booklet, place, institution, course, sex and age.

Plan shape: student rows are first reduced per course (or per booklet) with
partial aggregation, carrying counts and sums rather than rows; the reduced
rows then meet the small dimensions.  Means are sums over counts of the
non-NULL values, so the result equals the mean over the full join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examstat.operators.stats import exact_quantiles, pearson, value_counts
from examstat.plans.dashboard import region_scores
from examstat.plans.model import Model, lookup, model_query

# Decile levels reported by the quantile queries.
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]

# Rank accuracy of the approximate quantiles: 1 / accuracy of the rows.
APPROX_ACCURACY = 10_000


def _mean(sum_col: str, count_col: str):
    return F.when(F.col(count_col) > 0, F.col(sum_col) / F.col(count_col))


def course_score_sums(m: Model, where=None) -> DataFrame:
    """Per course: students, scored students and sums of nt_ger and proficiencia."""
    rows = m.student_scores(keyed=False).where(F.col("co_curso").isNotNull())
    if where is not None:
        rows = rows.where(where)
    return rows.groupBy("co_curso").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("nt_ger").alias("n_nt"), F.sum("nt_ger").alias("s_nt"),
        F.sum(F.col("nt_ger").try_cast("decimal(18,6)")).alias("d_nt"),
        F.count("proficiencia").alias("n_prof"), F.sum("proficiencia").alias("s_prof"))


def _exact_mean() -> Column:
    """Mean overall score as a decimal: equal means are equal numbers, whatever the order of the sums."""
    return F.col("d_nt") / F.col("n_nt")


def _merge_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("n_nt").cast("bigint").alias("n_nt"),
        F.sum("s_nt").alias("s_nt"), F.sum("d_nt").alias("d_nt"), F.sum("n_prof").cast("bigint").alias("n_prof"),
        F.sum("s_prof").alias("s_prof"))


@model_query
def booklet_balance(m: Model) -> DataFrame:
    """Students, scored students and mean scores per booklet."""
    return (m.student_scores(keyed=False).groupBy("co_caderno")
            .agg(F.count(F.lit(1)).alias("n_estudantes"), F.count("nt_ger").alias("n_com_nota"),
                 F.avg("nt_ger").alias("media_nt_ger"), F.avg("proficiencia").alias("media_proficiencia")))


@model_query
def score_by_state(m: Model) -> DataFrame:
    """Students and mean scores per state over the five-table join."""
    places = m.course_places().select("co_curso", "co_uf", "uf", "regiao")
    per = _merge_sums(course_score_sums(m).join(places, "co_curso"), ["co_uf", "uf", "regiao"])
    return per.select("co_uf", "uf", "regiao", F.col("n").alias("total"), F.col("n_nt").alias("n_com_nota"),
                      _mean("s_nt", "n_nt").alias("media_nt_ger"),
                      _mean("s_prof", "n_prof").alias("media_proficiencia"))


@model_query
def score_by_institution_category(m: Model) -> DataFrame:
    """Students and mean overall score per institution category (NULL its own group)."""
    curso = m.curso.select("co_curso", "co_ies")
    per = _merge_sums(course_score_sums(m).join(curso, "co_curso").join(m.ies, "co_ies"), ["co_categad"])
    return per.select("co_categad", F.col("n").alias("total"), F.col("n_nt").alias("n_com_nota"),
                      _mean("s_nt", "n_nt").alias("media_nt_ger"))


@model_query
def modality_score_comparison(m: Model) -> DataFrame:
    """Students and mean overall score per course modality (NULL its own group)."""
    curso = m.curso.select("co_curso", "modalidade")
    per = _merge_sums(course_score_sums(m).join(curso, "co_curso"), ["modalidade"])
    return per.select("modalidade", F.col("n").alias("total"), F.col("n_nt").alias("n_com_nota"),
                      _mean("s_nt", "n_nt").alias("media_nt_ger"))


@model_query
def course_score_ranking(m: Model) -> DataFrame:
    """Mean overall score per course and its rank among the state's courses.

    The window runs over one row per course, partitioned by state.
    """
    places = m.course_places().select("co_curso", "co_uf")
    per = (course_score_sums(m, F.col("nt_ger").isNotNull()).join(places, "co_curso")
           .select("co_curso", "co_uf", F.col("n_nt").alias("n"), _exact_mean().alias("media")))
    rank = F.rank().over(Window.partitionBy("co_uf").orderBy(F.col("media").desc()))
    return per.select("co_curso", "co_uf", "n", F.col("media").cast("double").alias("media"), rank.cast("bigint").alias("rank_uf"))


@model_query
def top_institutions(m: Model, min_n: int = 30, k: int = 10) -> DataFrame:
    """The ``k`` institutions with the best mean score among those with ``min_n`` scored students."""
    curso = m.curso.select("co_curso", "co_ies").where(F.col("co_ies").isNotNull())
    per = _merge_sums(course_score_sums(m, F.col("nt_ger").isNotNull()).join(curso, "co_curso"), ["co_ies"])
    return (per.where(F.col("n_nt") >= F.lit(min_n))
            .select("co_ies", F.col("n_nt").alias("n"), _exact_mean().alias("media"))
            .orderBy(F.col("media").desc(), "co_ies").limit(k).withColumn("media", F.col("media").cast("double")))


@model_query
def attendance_by_course(m: Model) -> DataFrame:
    """Candidates per course and trimmed attendance code (NULLs their own groups)."""
    return (m.student_scores(keyed=False).groupBy("co_curso", "tp_pr_ger")
            .agg(F.count(F.lit(1)).alias("n")))


@model_query
def attendance_rate_by_state(m: Model) -> DataFrame:
    """Share of candidates present (code 555) per state."""
    per_course = (m.student_scores(keyed=False).where(F.col("co_curso").isNotNull()).groupBy("co_curso")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.count(F.when(F.col("tp_pr_ger") == "555", F.lit(1))).alias("p")))
    places = m.course_places().select("co_curso", "co_uf")
    return (per_course.join(places, "co_curso").groupBy("co_uf")
            .agg(F.sum("n").cast("bigint").alias("inscritos"), F.sum("p").cast("bigint").alias("presentes"))
            .withColumn("taxa", F.col("presentes") / F.col("inscritos")))


@model_query
def largest_courses(m: Model, k: int = 20) -> DataFrame:
    """The ``k`` courses with the most candidates (ties by code)."""
    return (m.student_scores(keyed=False).where(F.col("co_curso").isNotNull())
            .groupBy("co_curso").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), "co_curso").limit(k))


@model_query
def institution_course_counts(m: Model) -> DataFrame:
    """Courses and candidates per institution of the institution dimension."""
    per_course = (m.student_scores(keyed=False).where(F.col("co_curso").isNotNull())
                  .groupBy("co_curso").agg(F.count(F.lit(1)).alias("n")))
    courses = m.curso.select("co_curso", "co_ies").join(per_course, "co_curso", "left")
    per_ies = courses.groupBy("co_ies").agg(F.count(F.lit(1)).alias("n_cursos"),
                                           F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_estudantes"))
    return (m.ies.select("co_ies").join(per_ies, "co_ies", "left")
            .select("co_ies", F.coalesce("n_cursos", F.lit(0)).cast("bigint").alias("n_cursos"),
                    F.coalesce("n_estudantes", F.lit(0)).cast("bigint").alias("n_estudantes")))


@model_query
def area_hits_by_region(m: Model) -> DataFrame:
    """Mean correct answers per content area and region, over students with all five."""
    areas = [f"qt_acerto_a_{i}" for i in range(1, 6)]
    complete = F.lit(True)
    for a in areas:
        complete = complete & F.col(a).isNotNull()
    per_course = (m.student_scores(keyed=False).where(F.col("co_curso").isNotNull()).groupBy("co_curso")
                  .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(complete, F.lit(1))).alias("n"),
                       *[F.sum(F.when(complete, F.col(a))).alias(a) for a in areas]))
    places = m.course_places().select("co_curso", "regiao")
    per = (per_course.join(places, "co_curso").groupBy("regiao")
           .agg(F.sum("n").cast("bigint").alias("n"), *[F.sum(a).alias(a) for a in areas]))
    return per.select("regiao", "n", *[(F.when(F.col("n") > 0, F.col(a) / F.col("n"))).alias(f"media_a_{i}")
                                       for i, a in enumerate(areas, 1)])


@model_query
def score_by_sex(m: Model) -> DataFrame:
    """Students and mean scores by sex after the profile merge (NULL its own group)."""
    return (m.student_profile_scores().groupBy("tp_sexo")
            .agg(F.count(F.lit(1)).alias("total"), F.count("nt_ger").alias("n_com_nota"),
                 F.avg("nt_ger").alias("media_nt_ger"), F.avg("proficiencia").alias("media_proficiencia")))


@model_query
def score_by_age_band(m: Model) -> DataFrame:
    """Mean overall score per five-year age band (NULL age its own band)."""
    band = (F.floor(F.col("nu_idade") / 5) * 5).cast("bigint")
    return (m.student_profile_scores().groupBy(band.alias("faixa_inicio"))
            .agg(F.count(F.lit(1)).alias("total"), F.count("nt_ger").alias("n_com_nota"),
                 F.avg("nt_ger").alias("media_nt_ger")))


@model_query
def idh_score_correlation(m: Model) -> DataFrame:
    """Pearson correlation between a municipality's index and its students' scores."""
    mun = m.municipio.select("co_municipio", "idh").where(F.col("idh").isNotNull())
    courses = lookup(m.curso.select("co_curso", "co_municipio").join(mun, "co_municipio"))
    rows = (m.student_scores(keyed=False).where(F.col("nt_ger").isNotNull())
            .select("co_curso", "nt_ger").join(courses, "co_curso"))
    return rows.agg(F.count(F.lit(1)).alias("n"), pearson(F.col("idh"), F.col("nt_ger")).alias("r"))


@model_query
def score_percentile_in_course(m: Model) -> DataFrame:
    """Each scored student's percentile rank of overall score within the course.

    ``pct`` = students of the course with a strictly lower score / (n - 1).
    Scores are first counted per (course, score); a running sum over those
    counts (at most one row per distinct score in a course) gives the number
    below, which joins back to the students.  No window ever holds a whole
    course's students.
    """
    scored = (m.student_scores().where(F.col("co_curso").isNotNull() & F.col("nt_ger").isNotNull())
              .select("co_estudante", "co_curso", "nt_ger"))
    counts = value_counts(scored, ["co_curso"], "nt_ger")
    w = Window.partitionBy("co_curso").orderBy("nt_ger")
    below = counts.select(
        "co_curso", "nt_ger",
        F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("below"),
        F.sum("n").over(Window.partitionBy("co_curso")).alias("total"))
    return (scored.join(below, ["co_curso", "nt_ger"])
            .select("co_estudante", "co_curso", "nt_ger",
                    F.when(F.col("total") > 1, F.col("below") / (F.col("total") - 1))
                    .otherwise(F.lit(0.0)).alias("pct")))


@model_query
def approx_score_quantiles_by_region(m: Model) -> DataFrame:
    """Approximate deciles of the overall score per region (rank error <= n / 10,000)."""
    rows = region_scores(m, keyed=False).where(F.col("nt_ger").isNotNull())
    q = rows.groupBy("regiao").agg(
        F.percentile_approx("nt_ger", F.array(*[F.lit(p) for p in DECILES]), APPROX_ACCURACY).alias("v"))
    levels = F.array(*[F.lit(p) for p in DECILES])
    return q.select("regiao", F.posexplode(levels).alias("i", "quantil"), "v").select(
        "regiao", "quantil", F.col("v")[F.col("i")].alias("valor"))


@model_query
def approx_distinct_answer_patterns(m: Model) -> DataFrame:
    """Approximate distinct choice strings per booklet (HyperLogLog++, 1% target error)."""
    rows = m.student_vectors(keyed=False).where(F.length("ds_vt_esc_obj") > 0)
    return (rows.groupBy("co_caderno")
            .agg(F.count(F.lit(1)).alias("n_estudantes"),
                 F.approx_count_distinct("ds_vt_esc_obj", 0.01).alias("_est"))
            .select("co_caderno", "n_estudantes", F.least("_est", "n_estudantes").alias("n_padroes")))


@model_query
def approx_course_median_scores(m: Model) -> DataFrame:
    """Approximate median overall score of every course."""
    rows = m.student_scores(keyed=False).where(F.col("co_curso").isNotNull() & F.col("nt_ger").isNotNull())
    return rows.groupBy("co_curso").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("nt_ger", 0.5, APPROX_ACCURACY).alias("mediana_aprox"))


@model_query
def proficiency_deciles(m: Model) -> DataFrame:
    """Exact deciles of proficiency (linear interpolation), over value counts."""
    counts = value_counts(m.student_scores(keyed=False), [], "proficiencia")
    q = exact_quantiles(counts, [], "proficiencia", DECILES)
    levels = F.array(*[F.lit(p) for p in DECILES])
    return (q.where(F.col("q").isNotNull())
            .select(F.posexplode(levels).alias("i", "quantil"), "q")
            .select("quantil", F.col("q")[F.col("i")].alias("valor")))


REGRESSION_TERMS = ["intercepto"] + [f"qt_acerto_a_{i}" for i in range(1, 6)]


@model_query
def proficiency_regression(m: Model) -> DataFrame:
    """Least-squares fit of proficiency on the five area hit counts.

    One aggregate pass sums the cross products (a 6 x 6 matrix and a 6-vector,
    fixed size whatever the data); the driver solves the normal equations;
    a second pass sums the squared residuals for ``r2``.
    """
    xs = [F.lit(1.0)] + [F.col(f"qt_acerto_a_{i}").cast("double") for i in range(1, 6)]
    y = F.col("proficiencia")
    complete = y.isNotNull()
    for i in range(1, 6):
        complete = complete & F.col(f"qt_acerto_a_{i}").isNotNull()
    rows = m.student_scores(keyed=False).where(complete)
    sums = [F.sum(a * b).alias(f"xx_{i}_{j}") for i, a in enumerate(xs) for j, b in enumerate(xs) if j >= i]
    sums += [F.sum(a * y).alias(f"xy_{i}") for i, a in enumerate(xs)]
    sums += [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    row = rows.agg(*sums).collect()[0]
    n = int(row["n"])
    spark = m.spark
    schema = "termo string, coeficiente double, n bigint, r2 double"
    if n == 0:
        return spark.createDataFrame([], schema)
    k = len(xs)
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
    xty = np.array([row[f"xy_{i}"] for i in range(k)])
    coef = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    fitted = sum(F.lit(float(c)) * x for c, x in zip(coef, xs))
    mean = F.lit(float(row["sy"]) / n)
    res = rows.agg(F.sum((y - fitted) * (y - fitted)).alias("sse"),
                   F.sum((y - mean) * (y - mean)).alias("sst")).collect()[0]
    r2 = float(1 - res["sse"] / res["sst"]) if res["sst"] > 0 else None
    return spark.createDataFrame([(t, float(c), n, r2) for t, c in zip(REGRESSION_TERMS, coef)], schema)


@model_query
def booklet_score_linking(m: Model) -> DataFrame:
    """Mean and standard deviation of overall scores per booklet, with the
    mean-sigma link of each booklet to the reference booklet (the lowest code
    with two or more scores): a score x on a booklet maps to a * x + b.
    """
    per = (m.student_scores(keyed=False).where(F.col("nt_ger").isNotNull()).groupBy("co_caderno")
           .agg(F.count(F.lit(1)).alias("n"), F.avg("nt_ger").alias("media"),
                F.stddev_samp("nt_ger").alias("desvio")))
    # One row per booklet, so the reference can be read with a window over
    # all booklets.
    every = Window.orderBy("co_caderno").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    usable = (F.col("n") >= 2) & (F.col("desvio") > 0)
    ref = F.first(F.when(usable, F.struct("media", "desvio")), ignorenulls=True).over(every)
    a = ref["desvio"] / F.col("desvio")
    return per.select("co_caderno", "n", "media", "desvio",
                      F.when(F.col("desvio") > 0, a).alias("a_link"),
                      F.when(F.col("desvio") > 0, ref["media"] - a * F.col("media")).alias("b_link"))


@model_query
def course_proficiency_pass_rates(m: Model, cutoff: float = 0.0) -> DataFrame:
    """Share of each course's candidates with a proficiency above ``cutoff``.

    Over the courses of the five-table join: ``n`` = candidates with a
    proficiency, ``acima`` = those strictly above the cutoff, ``taxa`` =
    acima / n; with the course's institution and state.  Reduced per course
    before meeting the dimensions.
    """
    per_course = (m.student_scores(keyed=False)
                  .where(F.col("co_curso").isNotNull() & F.col("proficiencia").isNotNull())
                  .groupBy("co_curso")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.count(F.when(F.col("proficiencia") > F.lit(cutoff), F.lit(1))).alias("acima")))
    places = m.course_places().select("co_curso", "co_ies", "co_uf")
    return (per_course.join(places, "co_curso")
            .select("co_curso", "co_ies", "co_uf", "n", "acima", (F.col("acima") / F.col("n")).alias("taxa")))


@model_query
def course_effects(m: Model) -> DataFrame:
    """How much scores differ between courses, and each course mean corrected for chance.

    One-way random effects: ``icc`` is the share of the score variance that
    lies between courses, ``peso`` the trust in a course's own mean (small
    courses get less), and ``media_ajustada`` the mean drawn towards that of
    all students by it.  The three are null when they cannot be told: fewer
    than two courses, one student in each, or all scores equal.  The windows
    run over one row per course.
    """
    per = (m.student_scores(keyed=False).where(F.col("co_curso").isNotNull() & F.col("nt_ger").isNotNull())
           .groupBy("co_curso")
           .agg(F.count(F.lit(1)).alias("n"), F.avg("nt_ger").alias("media"), F.var_pop("nt_ger").alias("var"),
                F.min("nt_ger").alias("low"), F.max("nt_ger").alias("high")))
    every = Window.partitionBy(F.lit(0))
    students, courses = F.sum("n").over(every), F.count(F.lit(1)).over(every)
    per = (per.withColumn("geral", F.sum(F.col("n") * F.col("media")).over(every) / students)
           .withColumn("differ", F.min("low").over(every) < F.max("high").over(every)))
    between = F.try_divide(F.sum(F.col("n") * F.pow(F.col("media") - F.col("geral"), 2)).over(every), courses - 1)
    size = F.try_divide(students - F.sum(F.col("n") * F.col("n")).over(every) / students, courses - 1)
    per = (per.withColumn("within", F.try_divide(F.sum(F.col("n") * F.col("var")).over(every), students - courses))
           .withColumn("effect", F.when(F.col("differ"), F.try_divide(between - F.col("within"), size)))
           .withColumn("effect", F.when(F.col("effect") < 0, 0.0).otherwise(F.col("effect")))
           .withColumn("peso", F.try_divide(F.col("effect"), F.col("effect") + F.col("within") / F.col("n"))))
    return per.select("co_curso", "n", "media", "peso",
                      (F.col("geral") + F.col("peso") * (F.col("media") - F.col("geral"))).alias("media_ajustada"),
                      F.try_divide(F.col("effect"), F.col("effect") + F.col("within")).alias("icc"))
