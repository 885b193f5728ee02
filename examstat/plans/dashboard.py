"""The dashboard's and report's queries: filters, joins, rankings, distributions.

Each query takes a :class:`~examstat.plans.model.Model` (or a session and a
folder of raw extracts) and returns a lazy DataFrame.

Plan shape for scale: queries that count or average students per course,
municipality, state or region first reduce the performance lines by course
with map-side partial aggregation, then join the reduced rows to the small
course-place dimension.  The large fact table is therefore scanned once, never
shuffled whole, and the course that holds a tenth of all lines costs no more
than any other.  Joins between a student and the dimensions are left to the
adaptive planner, which broadcasts the dimension side when its measured size
is small and splits skewed partitions otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examstat.operators.stats import box_plot, exact_quantiles, right_closed_bins, value_counts
from examstat.plans.model import Model, lookup, model_query


# --------------------------------------------------------------------------
# Filters over one table
# --------------------------------------------------------------------------

@model_query
def students_older_than(m: Model, age: int = 25) -> DataFrame:
    """Students strictly older than ``age`` (NULL ages excluded)."""
    return (m.estudante.where(F.col("nu_idade") > F.lit(age))
            .select("co_estudante", "nu_idade"))


@model_query
def courses_with_seats(m: Model, modality: str = "Presencial", min_seats: int = 80) -> DataFrame:
    """Courses of ``modality`` with at least ``min_seats`` seats, most seats first."""
    return (m.curso.where((F.col("modalidade") == F.lit(modality)) & (F.col("qtd_vagas") >= F.lit(min_seats)))
            .select("co_curso", "qtd_vagas")
            .orderBy(F.col("qtd_vagas").desc(), "co_curso"))


def largest_institution(m: Model) -> DataFrame:
    """One-row frame with the institution that has the most courses (ties: smallest code)."""
    counts = m.curso.where(F.col("co_ies").isNotNull()).groupBy("co_ies").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min_by("co_ies", F.struct(-F.col("n"), F.col("co_ies"))).alias("co_ies"))


@model_query
def courses_of_institution(m: Model, co_ies: int | None = None, modality: str = "Presencial") -> DataFrame:
    """Courses of one institution in one modality.

    Without ``co_ies``, the institution with the most courses is used; it is
    found inside the plan, not on the driver.
    """
    curso = m.curso.where(F.col("modalidade") == F.lit(modality))
    if co_ies is not None:
        return curso.where(F.col("co_ies") == F.lit(co_ies)).select("co_curso")
    return curso.join(largest_institution(m), "co_ies", "left_semi").select("co_curso")


@model_query
def high_scores(m: Model, cutoff: float = 70) -> DataFrame:
    """Score rows with ``nt_ger >= cutoff``, highest first."""
    return (m.notas.where(F.col("nt_ger") >= F.lit(cutoff)).select("co_nota", "nt_ger")
            .orderBy(F.col("nt_ger").desc(), "co_nota"))


@model_query
def easy_items(m: Model, max_b: float = 0.0, kept_only: bool = True) -> DataFrame:
    """Items with difficulty strictly below ``max_b``, optionally kept ones only."""
    cond = F.col("parametro_b") < F.lit(max_b)
    if kept_only:
        cond = cond & (F.col("item_mantido") == F.lit(1))
    return (m.item_prova.where(cond).select("co_item", "parametro_b", "item_mantido")
            .orderBy("parametro_b", "co_item"))


# --------------------------------------------------------------------------
# Joins
# --------------------------------------------------------------------------

@model_query
def municipalities_in_region(m: Model, region: str = "Sudeste") -> DataFrame:
    """Municipalities of one region with their state name."""
    uf = m.uf.where(F.col("regiao") == F.lit(region)).select("co_uf", F.col("nome").alias("uf"), "regiao")
    return (m.municipio.join(uf, "co_uf")
            .select(F.col("nome").alias("municipio"), "uf", "regiao"))


@model_query
def students_above_proficiency(m: Model, cutoff: float = 1.5) -> DataFrame:
    """Students whose proficiency is strictly above ``cutoff``, highest first."""
    return (m.student_scores().where(F.col("proficiencia") > F.lit(cutoff))
            .select("co_estudante", "proficiencia")
            .orderBy(F.col("proficiencia").desc(), "co_estudante"))


@model_query
def courses_by_idh(m: Model) -> DataFrame:
    """Courses with their municipality's name and index, highest index first."""
    mun = m.municipio.select("co_municipio", F.col("nome").alias("municipio"), "idh")
    return (m.curso.join(mun, "co_municipio").select("co_curso", "municipio", "idh")
            .orderBy(F.col("idh").desc_nulls_last(), "co_curso"))


@model_query
def course_municipalities(m: Model) -> DataFrame:
    """Courses with their municipality's name, by name (UTF-8 byte order)."""
    mun = m.municipio.select("co_municipio", F.col("nome").alias("municipio"))
    return (m.curso.join(mun, "co_municipio").select("co_curso", "municipio")
            .orderBy("municipio", "co_curso"))


def _student_institutions(m: Model, keyed: bool = True) -> DataFrame:
    """Students with their institution; ``keyed=False`` leaves out their key, which costs a pass."""
    courses = lookup(m.curso.select("co_curso", "modalidade", "co_ies").join(m.ies, "co_ies"))
    students = m.student_scores(keyed=keyed).select(*(["co_estudante"] if keyed else []), "co_curso")
    return students.join(courses, "co_curso")


def region_scores(m: Model, keyed: bool = True) -> DataFrame:
    """Students with the region of their course; ``keyed`` as above."""
    places = lookup(m.course_places().select("co_curso", "regiao"))
    return m.student_scores(keyed=keyed).join(places, "co_curso")


@model_query
def student_modality(m: Model, limit: int | None = None) -> DataFrame:
    """Students with their course's modality and institution's category.

    ``limit`` keeps the ``limit`` lowest student keys (a top-k, not a sample).
    """
    rows = _student_institutions(m).select("co_estudante", "modalidade", "co_categad")
    if limit is not None:
        rows = rows.orderBy("co_estudante").limit(limit)
    return rows


@model_query
def student_institution(m: Model) -> DataFrame:
    """Students with their institution's category and academic organisation."""
    return _student_institutions(m).select("co_estudante", "co_categad", "co_orgacad")


@model_query
def student_region_scores(m: Model) -> DataFrame:
    """Students with their course's region and their overall score."""
    return region_scores(m).select("co_estudante", "regiao", "nt_ger")


@model_query
def booklet_items(m: Model) -> DataFrame:
    """Items of each booklet in position order, with their difficulty."""
    items = m.item_prova.select("co_item", "parametro_b")
    return (m.caderno.select("co_caderno").join(m.composicao, "co_caderno").join(items, "co_item")
            .select("co_caderno", "co_item", "posicao", "parametro_b")
            .orderBy("co_caderno", "posicao", "co_item"))


# --------------------------------------------------------------------------
# Counts and means per place (pre-aggregated by course)
# --------------------------------------------------------------------------

def students_per_course(m: Model) -> DataFrame:
    """``(co_curso, n)`` over students with a course; one partial aggregate."""
    return (m.student_scores(keyed=False).where(F.col("co_curso").isNotNull())
            .groupBy("co_curso").agg(F.count(F.lit(1)).alias("n")))


@model_query
def students_per_municipality(m: Model) -> DataFrame:
    """Students per municipality *name*: same-named places merge, largest first."""
    mun = m.municipio.select("co_municipio", F.col("nome").alias("municipio"))
    per_course = students_per_course(m).join(m.curso.select("co_curso", "co_municipio"), "co_curso")
    return (per_course.join(mun, "co_municipio").groupBy("municipio")
            .agg(F.sum("n").cast("bigint").alias("total_estudantes"))
            .orderBy(F.col("total_estudantes").desc(), "municipio"))


@model_query
def students_per_municipality_code(m: Model) -> DataFrame:
    """Students per municipality code, so same-named places stay apart."""
    mun = m.municipio.select("co_municipio", F.col("nome").alias("municipio"), "co_uf")
    per_course = students_per_course(m).join(m.curso.select("co_curso", "co_municipio"), "co_curso")
    return (per_course.join(mun, "co_municipio").groupBy("co_municipio", "municipio", "co_uf")
            .agg(F.sum("n").cast("bigint").alias("total_estudantes")))


@model_query
def top_municipalities(m: Model, k: int = 15) -> DataFrame:
    """The ``k`` municipality names with the most students (ties by name)."""
    return students_per_municipality(m).orderBy(F.col("total_estudantes").desc(), "municipio").limit(k)


def region_score_sums(m: Model) -> DataFrame:
    """Per region: joined students and the count and sum of proficiency."""
    per_course = (m.student_scores(keyed=False).where(F.col("co_curso").isNotNull())
                  .groupBy("co_curso")
                  .agg(F.count(F.lit(1)).alias("n"), F.count("proficiencia").alias("n_prof"),
                       F.sum("proficiencia").alias("s_prof")))
    places = m.course_places().select("co_curso", "regiao")
    return (per_course.join(places, "co_curso").groupBy("regiao")
            .agg(F.sum("n").cast("bigint").alias("total"), F.sum("n_prof").alias("n_prof"),
                 F.sum("s_prof").alias("s_prof")))


@model_query
def proficiency_by_region(m: Model, digits: int = 3) -> DataFrame:
    """Students and mean proficiency per region over the five-table join.

    ``total`` counts every joined student; the mean ignores missing
    proficiency and is rounded half away from zero to ``digits`` decimals.
    Best mean first, regions without any proficiency last.
    """
    sums = region_score_sums(m)
    mean = F.when(F.col("n_prof") > 0, F.col("s_prof") / F.col("n_prof"))
    return (sums.select("regiao", "total", F.round(mean, digits).alias("prof_media"))
            .orderBy(F.col("prof_media").desc_nulls_last(), "regiao"))


# --------------------------------------------------------------------------
# Summaries and distributions
# --------------------------------------------------------------------------

def _frequency(rows: DataFrame, col: str) -> DataFrame:
    return (rows.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(col))


@model_query
def institution_category_counts(m: Model) -> DataFrame:
    """Frequency of each institution category over student-institution rows."""
    return _frequency(_student_institutions(m, keyed=False), "co_categad")


@model_query
def institution_organisation_counts(m: Model) -> DataFrame:
    """Frequency of each academic organisation over student-institution rows."""
    return _frequency(_student_institutions(m, keyed=False), "co_orgacad")


@model_query
def score_histogram(m: Model, lo: float = 0, hi: float = 100, width: float = 5) -> DataFrame:
    """Counts of overall scores in right-closed bins ``(lo, lo+w] ... (hi-w, hi]``.

    A width that does not divide the range gives a narrower last bin.
    """
    n_bins = math.ceil(round((hi - lo) / width, 9))
    x = F.col("nt_ger")
    counts = (m.student_scores(keyed=False).where((x > F.lit(lo)) & (x <= F.lit(hi)))
              .groupBy(right_closed_bins(x, lo, width).alias("i")).agg(F.count(F.lit(1)).alias("n")))
    bins = m.spark.range(1, n_bins + 1).withColumnRenamed("id", "i")
    bin_lo = (F.lit(lo) + (F.col("i") - 1) * F.lit(width)).cast("double")
    bin_hi = F.least(F.lit(lo) + F.col("i") * F.lit(width), F.lit(hi)).cast("double")

    def show(v):
        return F.when(v == F.floor(v), v.cast("bigint").cast("string")).otherwise(v.cast("string"))

    return (bins.join(counts, "i", "left")
            .select(bin_lo.alias("bin_lo"), bin_hi.alias("bin_hi"),
                    F.concat(F.lit("("), show(bin_lo), F.lit(", "), show(bin_hi), F.lit("]")).alias("label"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
            .orderBy("bin_lo"))


@model_query
def age_histogram(m: Model, age: int = 25) -> DataFrame:
    """Students per integer age above ``age``, gaps between min and max filled with 0."""
    counts = students_older_than(m, age).groupBy("nu_idade").agg(F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.min("nu_idade").alias("lo"), F.max("nu_idade").alias("hi"))
    ages = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("nu_idade"))
    return (ages.join(counts, "nu_idade", "left")
            .select(F.col("nu_idade").cast("bigint"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
            .orderBy("nu_idade"))


def region_score_counts(m: Model) -> DataFrame:
    """``(regiao, nt_ger, n)``: distinct non-NULL scores per region with counts."""
    per_course = value_counts(m.student_scores(keyed=False).where(F.col("co_curso").isNotNull()),
                              ["co_curso"], "nt_ger")
    places = m.course_places().select("co_curso", "regiao")
    return (per_course.join(places, "co_curso").groupBy("regiao", "nt_ger")
            .agg(F.sum("n").cast("bigint").alias("n")))


@model_query
def mean_score_by_region(m: Model) -> DataFrame:
    """Mean overall score per region to one decimal, halves to even.

    Regions with only missing scores are omitted.
    """
    counts = region_score_counts(m)
    mean = F.sum(F.col("nt_ger") * F.col("n")) / F.sum("n")
    return (counts.groupBy("regiao").agg((F.rint(mean * 10) / 10).alias("nt_ger"))
            .orderBy("regiao"))


@model_query
def median_score_by_region(m: Model) -> DataFrame:
    """Exact median overall score per region, ranked ascending (missing last)."""
    # A region counts if a candidate took one of its courses, scored or not.
    taken = m.student_scores(keyed=False).select("co_curso").distinct()
    regions = m.course_places().join(taken, "co_curso", "left_semi").select("regiao").distinct()
    med = exact_quantiles(region_score_counts(m), ["regiao"], "nt_ger", [0.5]).select(
        "regiao", F.col("q")[0].alias("median"))
    rows = regions.join(med, "regiao", "left")
    # One row per region: the ranking window sees a handful of rows.
    rank = F.row_number().over(Window.orderBy(F.col("median").asc_nulls_last(), "regiao"))
    return rows.select("regiao", "median", rank.cast("bigint").alias("position")).orderBy("position")


@model_query
def score_boxplot_by_region(m: Model, whis: float = 1.5) -> DataFrame:
    """Box-plot figures of the overall score per region."""
    return box_plot(region_score_counts(m), ["regiao"], "nt_ger", whis).select(
        "regiao", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")
