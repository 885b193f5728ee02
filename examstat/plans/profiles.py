"""Candidate profiles over time, and students fit for publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examstat.plans.model import (
    DEMOGRAPHIC_COLUMNS,
    ExamModel,
    Model,
    conform,
    demographics,
    lookup,
    model_query,
)
from examstat.session import materialize, work_dir

PROFILE_TIME = "atualizado_em"


def periods(records: DataFrame) -> DataFrame:
    """Dated periods of equal profile values per ``nu_linha``.

    ``records`` has the columns of the profile feed.  Records without a time
    are left out; of those with equal time the greatest by their raw text
    counts.  A record equal to the one before it (after cleaning, nulls being
    equal) prolongs its period, any other begins a new one, which lasts until
    the candidate's next period begins.
    """
    raw = F.struct(*DEMOGRAPHIC_COLUMNS)
    dated = (records.where(F.col("nu_linha").isNotNull() & F.col(PROFILE_TIME).isNotNull())
             .groupBy("nu_linha", PROFILE_TIME).agg(F.max(raw).alias("raw")).select("nu_linha", PROFILE_TIME, "raw.*"))
    typed = dated.select("nu_linha", PROFILE_TIME, *[value.alias(c) for c, value in demographics().items()])
    in_time = Window.partitionBy("nu_linha").orderBy(PROFILE_TIME)
    # A first record has no predecessor, so it differs from it even if all its values are null.
    before = F.lag(F.struct(*DEMOGRAPHIC_COLUMNS)).over(in_time)
    begins = typed.withColumn("new", ~F.struct(*DEMOGRAPHIC_COLUMNS).eqNullSafe(before)).where("new")
    return begins.select("nu_linha", F.col(PROFILE_TIME).alias("valido_de"),
                         F.lead(PROFILE_TIME).over(in_time).alias("valido_ate"), *DEMOGRAPHIC_COLUMNS)


@model_query
def profile_history(m: ExamModel) -> DataFrame:
    """Dated history of every candidate's profile (see :func:`periods`)."""
    return periods(m.raw["perfil_estudante"])


@model_query
def students_as_of(m: ExamModel, time: str) -> DataFrame:
    """The student table with the profiles that were valid at ``time``.

    A candidate without a profile yet has NULL demographics.
    """
    at = F.lit(time).cast("timestamp")
    valid = profile_history(m).where((F.col("valido_de") <= at) & (F.col("valido_ate").isNull() | (F.col("valido_ate") > at)))
    bare = m.estudante_bare.drop(*DEMOGRAPHIC_COLUMNS).join(m.keyed_lines.select("co_estudante", "nu_linha"), "co_estudante")
    return conform(bare.join(valid, "nu_linha", "left"), "estudante")


# What a published student is described by, the most telling column last.
TELLING_COLUMNS = ("co_curso", "tp_sexo", "nu_idade")
GROUP_SIZE = 5


def grouped_for_publication(students: DataFrame, k: int = GROUP_SIZE, columns: tuple = TELLING_COLUMNS) -> DataFrame:
    """``students`` with ``columns`` blanked from the last on until ``k`` people share what remains.

    In each step the students not settled yet are grouped by the columns left,
    null being a value like any other.  Groups of at least ``k`` keep these
    columns and lose the others; whoever remains after the last step, without
    any column, is left out.  The steps run over the number of students per
    combination, not over the students.
    """
    groups = materialize(students.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")), "publication_groups")
    kept = groups.withColumn("kept", F.when(F.col("n") >= k, len(columns)))
    open_people = F.when(F.col("kept").isNull(), F.col("n"))
    for width in range(len(columns) - 1, 0, -1):
        people = F.sum(open_people).over(Window.partitionBy(*columns[:width]))
        kept = kept.withColumn("kept", F.coalesce("kept", F.when(people >= k, width)))
    if (kept.agg(F.sum(open_people)).first()[0] or 0) >= k:
        kept = kept.fillna(0, ["kept"])
    settled = lookup(kept.where("kept IS NOT NULL").select(*[F.col(c).alias(f"_{c}") for c in columns], "kept"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    joined = students.join(settled, same)
    shown = {c: F.when(F.col("kept") > i, F.col(c)).alias(c) for i, c in enumerate(columns)}
    return joined.select(*[shown.get(c, F.col(c)) for c in students.columns])


@model_query
def public_student_extract(m: Model, k: int = GROUP_SIZE, out: str | None = None) -> DataFrame:
    """Students for publication: course, sex, age and score, no combination of the first three held by fewer than ``k``.

    Written to ``out`` (default: a fresh folder in the work folder) without
    line numbers or answer strings.  The file is sorted by the published
    values, so its order tells nothing about the order of the lines.
    """
    students = materialize(m.student_profile_scores().select(*TELLING_COLUMNS, "nt_ger"), "public_students")
    columns = [*TELLING_COLUMNS, "nt_ger"]
    folder = out or work_dir(m.spark, "public_extract")
    grouped_for_publication(students, k).repartitionByRange(*columns).sortWithinPartitions(*columns).write.parquet(folder)
    return m.spark.read.parquet(folder)
