"""Model tables as queries, plus the derived tables of the load.

The ``build_*`` queries return one model table each.  The others derive
tables from them: the municipality name map, the courses cited but absent,
the course dimension with placeholder rows, the profile merge, the answer
expansion, the flat one-row-per-student table and its normalisation back into
the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examstat.operators.dedup import first_per_key
from examstat.plans.model import ExamModel, Model, conform, lookup, model_query, stored_students
from examstat.plans.store import Store, write_students
from examstat.session import materialize, work_dir

# Columns of the flat one-row-per-student table, in order.
FLAT_COLUMNS = (
    "co_estudante", "tp_inscricao", "tp_sexo", "nu_idade", "ano_fim_em", "ano_in_grad",
    "co_turno_grad", "tp_pr_ger", "co_curso", "modalidade", "qtd_vagas", "co_ies", "co_categad",
    "co_orgacad", "co_municipio", "municipio_nome", "idh", "co_uf", "uf_nome", "regiao",
    "co_caderno", "nu_item", "nu_item_x", "nu_item_z", "qt_acerto_a_1", "qt_acerto_a_2",
    "qt_acerto_a_3", "qt_acerto_a_4", "qt_acerto_a_5", "proficiencia", "nt_ger",
    "per_acerto_enare", "nu_ano", "ds_vt_gab_obj", "ds_vt_ace_obj", "ds_vt_esc_obj",
)


@model_query
def build_uf(m: Model) -> DataFrame:
    """States seen in the course extract, with official name and region."""
    return m.uf


@model_query
def build_municipio(m: Model) -> DataFrame:
    """Municipalities seen in the course extract, with name, index and state."""
    return m.municipio


@model_query
def build_ies(m: Model) -> DataFrame:
    """Institutions with the category and organisation of their first line."""
    return m.ies


@model_query
def build_curso(m: Model) -> DataFrame:
    """Courses with first-line institution and municipality, modality and seats."""
    return m.curso


@model_query
def build_caderno(m: Model) -> DataFrame:
    """Booklets that candidates took, with the item counts of their first line."""
    return m.caderno


@model_query
def build_item_prova(m: Model) -> DataFrame:
    """Items of the parameter extract keyed by line ordinal, discarded ones included."""
    return m.item_prova


@model_query
def build_composicao(m: Model) -> DataFrame:
    """Position of each item in each booklet that candidates took."""
    return m.composicao


@model_query
def build_notas(m: Model) -> DataFrame:
    """One score row per performance line."""
    return m.notas


@model_query
def build_vetores(m: Model) -> DataFrame:
    """One answer-string row per performance line, strings untrimmed."""
    return m.vetores


@model_query
def build_estudante(m: Model) -> DataFrame:
    """One student row per performance line, demographics still NULL."""
    return m.estudante_bare if isinstance(m, ExamModel) else m.estudante


@model_query
def merge_student_profiles(m: Model, out: str | None = None) -> DataFrame:
    """Rewrite the student table with the demographics of each latest profile record.

    The table becomes the current one of the model store ``out`` (default: a
    fresh store in the work folder) and is returned as stored.  A stored model
    was merged when it was loaded and is returned as it is.
    """
    if not isinstance(m, ExamModel):
        return m.table("estudante")
    store = Store(m.spark, out or work_dir(m.spark, "exam_model"))
    version = store.next_version()
    version.tables["estudante"] = write_students(store, version, stored_students(m))
    store.publish(version)
    return conform(store.read("estudante", version), "estudante")


@model_query
def municipality_name_lookup(m: ExamModel) -> DataFrame:
    """Clean code-to-name map of the municipality sheet (last row per code wins)."""
    return m.names


@model_query
def missing_courses(m: Model) -> DataFrame:
    """Courses that performance lines cite but the course dimension lacks.

    Lines are counted per course with a partial aggregate before the anti
    join, so the join sees one row per cited course.
    """
    cited = (m.student_scores(keyed=False).where(F.col("co_curso").isNotNull())
             .groupBy("co_curso").agg(F.count(F.lit(1)).alias("n_linhas")))
    return cited.join(m.curso.select("co_curso"), "co_curso", "left_anti").select("co_curso", "n_linhas")


@model_query
def build_curso_with_stubs(m: Model) -> DataFrame:
    """Course dimension plus a NULL-attribute placeholder per missing course."""
    stubs = missing_courses(m).select("co_curso")
    base = m.curso.withColumn("es_stub", F.lit(False))
    placeholders = conform(stubs.select("co_curso", *[F.lit(None).alias(c) for c in
                                                       ("modalidade", "qtd_vagas", "co_ies", "co_municipio")]),
                           "curso").withColumn("es_stub", F.lit(True))
    return base.unionByName(placeholders)


@model_query
def explode_responses(m: Model, out: str | None = None) -> DataFrame:
    """Write the answer table, one row per student and booklet item, and return it as stored.

    It becomes the current one of the model store ``out``: by default that of
    a stored model, whose own answer strings are read, or else a fresh store
    in the work folder.
    """
    if isinstance(m, ExamModel):
        return Store(m.spark, out or work_dir(m.spark, "exam_model")).replace("resposta", conform(m.resposta, "resposta"))
    store = Store(m.spark, out) if out else m.store
    return store.replace("resposta", conform(m.answers(), "resposta"))


@model_query
def flatten_students(m: Model) -> DataFrame:
    """The 36-column one-row-per-student table; left joins keep orphans.

    The dimensions are joined to each other first (they are small), so the
    student rows meet one course-place table and one booklet table.
    """
    mun = m.municipio.select("co_municipio", F.col("nome").alias("municipio_nome"), "idh", "co_uf")
    uf = m.uf.select("co_uf", F.col("nome").alias("uf_nome"), "regiao")
    places = (m.curso.join(m.ies, "co_ies", "left")
              .join(mun, "co_municipio", "left").join(uf, "co_uf", "left"))
    return (m.lines_with_profiles()
            .join(lookup(places), "co_curso", "left")
            .join(lookup(m.caderno.select("co_caderno", "nu_item", "nu_item_x", "nu_item_z")
                         .withColumnsRenamed({"nu_item": "_nu_item", "nu_item_x": "_nu_item_x",
                                              "nu_item_z": "_nu_item_z"})), "co_caderno", "left")
            .drop("nu_item", "nu_item_x", "nu_item_z")
            .withColumnsRenamed({"_nu_item": "nu_item", "_nu_item_x": "nu_item_x", "_nu_item_z": "nu_item_z"})
            .select(*FLAT_COLUMNS))


def normalize_flat(flat: DataFrame) -> dict[str, DataFrame]:
    """Split a flat student table back into the eight model tables it covers.

    Dimensions take the attributes of their lowest-``co_estudante`` row
    (first-wins, like the load); facts are projections with ``co_nota`` and
    ``co_vetor`` set to ``co_estudante``.  Item tables are not covered.  A
    course code that students cite but the course table lacks comes back as a
    course with NULL attributes: the flat row cannot tell it apart from a
    course whose attributes are all NULL.
    """
    key = "co_estudante"
    uf = first_per_key(flat, ["co_uf"], ["uf_nome", "regiao"], key).select(
        "co_uf", F.col("uf_nome").alias("nome"), "regiao")
    municipio = first_per_key(flat, ["co_municipio"], ["municipio_nome", "idh", "co_uf"], key).select(
        "co_municipio", F.col("municipio_nome").alias("nome"), "idh", "co_uf")
    ies = first_per_key(flat, ["co_ies"], ["co_categad", "co_orgacad"], key)
    curso = first_per_key(flat, ["co_curso"], ["modalidade", "qtd_vagas", "co_ies", "co_municipio"], key)
    caderno = first_per_key(flat, ["co_caderno"], ["nu_item", "nu_item_x", "nu_item_z"], key)
    notas = flat.select(F.col(key).alias("co_nota"), "qt_acerto_a_1", "qt_acerto_a_2", "qt_acerto_a_3",
                        "qt_acerto_a_4", "qt_acerto_a_5", "proficiencia", "nt_ger", "per_acerto_enare")
    vetores = flat.select(F.col(key).alias("co_vetor"), "nu_ano", "ds_vt_gab_obj", "ds_vt_ace_obj",
                          "ds_vt_esc_obj")
    estudante = flat.select(key, "tp_inscricao", "tp_sexo", "nu_idade", "ano_fim_em", "ano_in_grad",
                            "co_turno_grad", "tp_pr_ger", "co_curso", "co_caderno",
                            F.col(key).alias("co_nota"), F.col(key).alias("co_vetor"))
    tables = {"uf": uf, "municipio": municipio, "ies": ies, "curso": curso, "caderno": caderno,
              "notas": notas, "vetores": vetores, "estudante": estudante}
    return {name: conform(df, name) for name, df in tables.items()}


@model_query
def normalize_flat_students(m: Model) -> DataFrame:
    """Normalise the flat table and report each rebuilt table's row count."""
    tables = normalize_flat(materialize(flatten_students(m), "flat_students"))
    counts = [df.agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(name).alias("tabela"), "linhas")
              for name, df in tables.items()]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
