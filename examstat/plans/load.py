"""The whole load: raw extracts to a validated, written model.

A load writes a new version into a store (see :mod:`examstat.plans.store`),
checks it, and only then makes it current, so readers never see a half-written
model and a failed strict load leaves the previous model in place.  The lines
are parsed and numbered once and written, so the fact tables share their keys
and a rerun yields identical tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from examstat.plans.model import (
    MODEL_TABLES,
    ExamModel,
    Model,
    conform,
    lookup,
    stored_items,
    stored_students,
    with_optional,
)
from examstat.plans.normalize import build_curso_with_stubs, missing_courses
from examstat.plans.quality import BLOCKING_KINDS, rule_counts
from examstat.plans.store import Store, StoredModel, row_counts, write_students
from examstat.session import in_parallel, work_dir
from examstat.sources.raw import read_release, require_columns
from examstat.sources.workbook import read_lookup_sheet

log = logging.getLogger(__name__)

# Where a release keeps its municipality names.
DICTIONARY_FILES = "Dicion*.xlsx"
MUNICIPALITY_SHEET = "MUNICÍPIOS"


# Tables that are written first, since they take longest.
LARGE_TABLES = ("estudante", "resposta", "notas", "vetores")


class IntegrityError(RuntimeError):
    """A strict load found blocking rule violations; nothing was published."""


def build_tables(m: ExamModel, responses: bool = False, stub_courses: bool = False) -> dict[str, DataFrame]:
    """The tables of a load, facts read from materialised keyed lines; ``resposta`` only with ``responses``.

    ``stub_courses`` appends a placeholder course (NULL attributes) for every
    course that performance lines cite but the course extract lacks.
    """
    m.checkpoint_keys()
    tables = {t: conform(m.table(t), t) for t in MODEL_TABLES if t not in ("estudante", "item_prova", "resposta")}
    # Students and items keep what a later refresh compares new lines with.
    tables["estudante"], tables["item_prova"] = stored_students(m), stored_items(m.item_lines)
    if stub_courses:
        tables["curso"] = conform(build_curso_with_stubs(m), "curso")
    if responses:
        tables["resposta"] = conform(m.resposta, "resposta")
    return tables


def load_model(spark: SparkSession, root: str, out: str, strict: bool = False,
               responses: bool = False, profiles: bool = True, stub_courses: bool = False,
               edition: str | None = None) -> StoredModel:
    """Build the model from the raw extracts under ``root`` and publish it in ``out``.

    The integrity rules run on the written tables before publication; with ``strict`` any NOT NULL, key or
    domain violation raises :class:`IntegrityError` and the previous model
    stays current.  ``stub_courses`` adds placeholder courses for codes that
    candidates cite but the course extract lacks (exempt from the course
    NOT NULL rules), so those candidates join their course.  Models of several
    ``edition`` names are kept side by side in ``out``.
    """
    return publish_model(ExamModel.from_folder(spark, root, profiles=profiles), out, strict, responses, stub_courses,
                         edition)


def release_model(spark: SparkSession, root: str, names: DataFrame | None = None, encoding: str = "UTF-8") -> ExamModel:
    """The model of an official release, derived from its text files.

    ``root`` holds the extracted files at any depth.  Municipality names come
    from ``names``, the rows of the municipality sheet, or else from the
    dictionary workbook among the files; without either, places have no name.
    Profiles, course registry and development index are no part of a release,
    so their columns stay NULL.  A missing file or column raises at once.
    """
    extracts = require_columns(read_release(spark, root, encoding))
    if names is None:
        names = read_lookup_sheet(spark, root, DICTIONARY_FILES, MUNICIPALITY_SHEET)
    return ExamModel(spark, with_optional(spark, extracts | {"planilha_municipios": names}))


def load_release(spark: SparkSession, root: str, names: DataFrame | None = None, out: str | None = None,
                 strict: bool = False, encoding: str = "UTF-8", responses: bool = False,
                 edition: str | None = None) -> StoredModel:
    """Load an official release (see :func:`release_model`) into a model published in ``out``."""
    return publish_model(release_model(spark, root, names, encoding), out or work_dir(spark, "exam_model"), strict,
                         responses, edition=edition)


def released_students(m: Model) -> DataFrame:
    """Students of a stored model with their institution, place, scores and choices.

    Students whose course or place the model lacks stay, with NULLs.
    """
    mun = m.table("municipio").select("co_municipio", F.col("nome").alias("municipio"), "co_uf")
    places = lookup(m.table("curso").select("co_curso", "co_ies", "co_municipio").join(mun, "co_municipio", "left")
                    .join(m.table("uf").select("co_uf", "regiao"), "co_uf", "left"))
    return (m.lines_with_profiles().join(places, "co_curso", "left")
            .select("co_estudante", "co_curso", "co_ies", "municipio", "regiao", "co_caderno", "nt_ger",
                    "proficiencia", "ds_vt_esc_obj"))


def _collected(count: Callable[[], DataFrame]) -> list[Row]:
    return count().collect()


def publish_model(m: ExamModel, out: str, strict: bool = False, responses: bool = False,
                  stub_courses: bool = False, edition: str | None = None) -> StoredModel:
    """Write the tables of ``m`` as a new version in ``out``, check them, then make the version current.

    The counts of the check and of the rows stay with the returned model, as
    ``violations`` and ``counts``.  A
    strict load that fails removes what it wrote; the previous model was never
    touched.
    """
    store = Store(m.spark, out, edition)
    version = store.next_version()
    version.tables = {}
    tables = build_tables(m, responses=responses, stub_courses=stub_courses)
    tables["perfis_adiantados"] = m.profiles_after_last_line()

    def write(name: str) -> tuple[str, list[str]]:
        if name == "estudante":
            return name, write_students(store, version, tables[name])
        return name, [store.write(version, name, tables[name])]

    version.tables = dict(in_parallel(partial(write, name) for name in sorted(tables, key=LARGE_TABLES.__contains__, reverse=True)))
    version.applied = m.lines_read()
    staged = StoredModel(m.spark, out, edition=edition, version=version)
    stubs = missing_courses(m) if stub_courses else None
    counts = rule_counts({t: staged.table(t) for t in MODEL_TABLES}, stubs)
    report = [row for rows in in_parallel(partial(_collected, count) for count in counts) for row in rows]
    for row in report:
        if row["n_violacoes"]:
            log.warning("rule %s: %d violations", row["regra"], row["n_violacoes"])
    blocking = [r for r in report if r["n_violacoes"] and r["regra"].split(":")[0] in BLOCKING_KINDS]
    if strict and blocking:
        store.discard(version)
        raise IntegrityError("; ".join(f"{r['regra']}={r['n_violacoes']}" for r in blocking))
    store.publish(version)
    staged.violations, staged.counts = report, row_counts(staged).collect()
    for row in staged.counts:
        log.info("loaded %s: %d rows", row["tabela"], row["linhas"])
    return staged


def load_exam_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the whole load into ``out`` (default: a fresh folder under the checkpoint root).

    Returns the row count of each written table.
    """
    target = out or work_dir(spark, "exam_model")
    return spark.createDataFrame(load_model(spark, root, target).counts, "tabela string, linhas bigint")


def model_row_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Row counts of the stored model tables, as the dashboard's overview shows them."""
    target = out or work_dir(spark, "exam_model")
    try:
        stored = StoredModel(spark, target)
    except FileNotFoundError:
        stored = load_model(spark, root, target)
    return row_counts(stored)


def run_sql(model: Model, sql: str, args: dict | list | None = None) -> DataFrame:
    """Ad-hoc SQL with bound parameters over the model tables.

    The tables are registered as temporary views under their own names;
    parameters bind by name (``:cutoff`` with a dict) or position (``?`` with
    a list), never by string formatting.
    """
    for t in MODEL_TABLES:
        model.table(t).createOrReplaceTempView(t)
    return model.spark.sql(sql, args=args)


# An example of the dashboard's parameterised statements: score rows at or
# above a cutoff, highest first.
HIGH_SCORES_STATEMENT = "SELECT co_nota, nt_ger FROM notas WHERE nt_ger >= :cutoff ORDER BY nt_ger DESC, co_nota"


def run_sql_example(spark: SparkSession, root: str, cutoff: float = 70.0) -> DataFrame:
    """Load the model, then run the parameterised high-score statement on it."""
    stored = load_model(spark, root, work_dir(spark, "exam_model"))
    return run_sql(stored, HIGH_SCORES_STATEMENT, {"cutoff": cutoff})


def loaded_model_integrity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the model with answers into ``out`` (default: a fresh folder) and
    return the violations of every declared rule that the load counted.
    """
    stored = load_model(spark, root, out or work_dir(spark, "exam_model"), responses=True)
    return spark.createDataFrame(stored.violations, "tabela string, regra string, n_violacoes bigint")
