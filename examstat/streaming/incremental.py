"""Refreshing a stored model with newly arrived lines.

Performance, course and item lines arrive in batches whose line numbers are
all higher than those of earlier batches of the same extract; profile records
arrive in any batches.  After the last batch the store holds the tables that a
full load of all lines would build:

- facts are appended: a new line's key continues the ordinals of the lines
  already applied;
- a dimension gains only the keys first seen in the batch: earlier keys keep
  their first line, which came earlier;
- of the student table only those parts are rewritten in which a newer profile
  record arrived (a part covers a fixed range of lines); records for lines yet
  to come wait in a table of their own;
- stored answers are appended too, and read anew only if the items' places
  changed.

A batch is one version of the store (see :mod:`examstat.plans.store`), so
readers see all of it or nothing, and it starts from whatever version is
current: one that a full load wrote, or an earlier batch.  Lines at or below
the highest line applied are skipped and an equal profile record changes
nothing, so a batch applied twice leaves the store as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examstat.operators.dedup import first_per_key
from examstat.operators.ordinals import with_ordinal
from examstat.plans.model import (
    MODEL_SCHEMAS,
    OPTIONAL_EXTRACTS,
    PART_LINES,
    SCORE_COLUMNS,
    VECTOR_COLUMNS,
    ExamModel,
    columns_of,
    conform,
    explode_responses,
    latest_profiles,
    parse_item_lines,
    parse_performance_lines,
    placements_of,
    stored_items,
    typed_students,
    with_record,
)
from examstat.plans.store import Store, StoredModel, Version, row_counts, write_students
from examstat.session import materialize
from examstat.sources.raw import read_extract

STATIC_EXTRACTS = ("planilha_municipios", "curso_cadastro", "municipio_idh")
PENDING = "perfis_adiantados"


class IncrementalStore:
    """A model store refreshed batch by batch (see the module notes).

    ``static_root`` holds the registries and the name sheet from which new
    courses and places take their attributes.
    """

    def __init__(self, spark: SparkSession, store: str, static_root: str, edition: str | None = None):
        self.spark = spark
        self.root, self.edition = store, edition
        self.store = Store(spark, store, edition)
        self.static = {name: read_extract(spark, static_root, name) for name in STATIC_EXTRACTS}

    def apply(self, batch: dict[str, DataFrame]) -> bool:
        """Apply a batch: any of desempenho, curso_linhas, parametros_itens, perfil_estudante.

        Publishes one new version, or none if the batch brings nothing new;
        returns whether it did.
        """
        step = _Refresh(self, self.store.next_version())
        if "curso_linhas" in batch:
            step.add_courses(batch["curso_linhas"])
        if "parametros_itens" in batch:
            step.add_items(batch["parametros_itens"])
        lines = step.add_performance(batch["desempenho"]) if "desempenho" in batch else None
        if lines is not None or "perfil_estudante" in batch:
            step.add_profiles(batch.get("perfil_estudante"), lines)
        step.add_answers(lines)
        if step.changed:
            self.store.publish(step.version)
        return step.changed

    def model(self) -> StoredModel:
        return StoredModel(self.spark, self.root, self.edition)

    def table(self, name: str) -> DataFrame:
        return self.model().table(name)

    def row_counts(self) -> DataFrame:
        return row_counts(self.model())


class _Refresh:
    """One batch on its way into a new version."""

    def __init__(self, target: IncrementalStore, version: Version):
        self.spark, self.store, self.static, self.version = target.spark, target.store, target.static, version
        self.before = StoredModel(target.spark, target.root, target.edition, version=Version(
            version.run, {name: list(parts) for name, parts in version.tables.items()}))
        self.changed = self.moved = False

    def _append(self, name: str, rows: DataFrame) -> bool:
        """Add ``rows``, if there are any, to a table of the version."""
        folder = self.store.write(self.version, name, rows)
        if self.store.read_folder(folder).isEmpty():
            return False
        self.version.tables.setdefault(name, []).append(folder)
        self.changed = True
        return True

    def _append_new_keys(self, name: str, rows: DataFrame) -> bool:
        key = MODEL_SCHEMAS[name][0][0]
        return self._append(name, conform(rows, name).join(self.before.table(name).select(key), key, "left_anti")
                            .select(*columns_of(name)))

    def _fresh(self, extract: str, lines: DataFrame) -> tuple[DataFrame, int] | None:
        """Lines not applied yet and the number of those that are."""
        last, applied = self.version.applied.get(extract, [None, 0])
        fresh = lines if last is None else lines.where(F.col("nu_linha") > last)
        high, n = fresh.agg(F.max("nu_linha"), F.count(F.lit(1))).first()
        if not n:
            return None
        self.version.applied[extract] = [high, applied + n]
        self.changed = True
        return fresh, applied

    def add_courses(self, lines: DataFrame) -> None:
        if found := self._fresh("curso_linhas", lines):
            courses = ExamModel(self.spark, self.static | {"curso_linhas": found[0]})
            for name in ("uf", "municipio", "ies", "curso"):
                self._append_new_keys(name, courses.table(name))

    def add_items(self, lines: DataFrame) -> None:
        if found := self._fresh("parametros_itens", lines):
            items = parse_item_lines(found[0]).withColumn("co_item", F.col("co_item") + found[1])
            self.moved |= self._append("item_prova", stored_items(items))

    def add_performance(self, lines: DataFrame) -> DataFrame | None:
        """Append the facts of new lines and return these with their keys."""
        found = self._fresh("desempenho", lines)
        if not found:
            return None
        keyed = with_ordinal(parse_performance_lines(found[0]), "nu_linha", "co_estudante")
        keyed = materialize(keyed.withColumn("co_estudante", F.col("co_estudante") + found[1]), "refresh_lines")
        self._append("notas", conform(keyed.select(F.col("co_estudante").alias("co_nota"), *SCORE_COLUMNS), "notas"))
        self._append("vetores", conform(keyed.select(F.col("co_estudante").alias("co_vetor"), *VECTOR_COLUMNS), "vetores"))
        booklets = first_per_key(keyed, ["co_caderno"], ["nu_item", "nu_item_x", "nu_item_z"], "nu_linha")
        self.moved |= self._append_new_keys("caderno", booklets)
        return keyed

    def add_profiles(self, records: DataFrame | None, lines: DataFrame | None) -> None:
        """Give new students their record, and known ones a newer record if there is one."""
        waiting = self.version.tables.get(PENDING)
        arrived = [] if records is None else [records.select(*self._record_columns())]
        if waiting:
            arrived.append(self.store.read(PENDING, self.version).select(*self._record_columns()))
        if not arrived:
            arrived = [self.spark.createDataFrame([], OPTIONAL_EXTRACTS["perfil_estudante"])]
        all_records = arrived[0].unionByName(arrived[1]) if len(arrived) == 2 else arrived[0]
        winners = materialize(latest_profiles(all_records), "refresh_profiles")
        if records is not None:
            self._update_students(winners)
        if lines is not None:
            self._add_students(with_record(lines, winners))
        last = self.version.applied.get("desempenho", [0])[0]
        ahead = winners.where(F.col("nu_linha") > last)
        if lines is not None or records is not None:
            kept = self.store.read(PENDING, self.version) if waiting else None
            if kept is None or not ahead.exceptAll(kept).isEmpty() or not kept.exceptAll(ahead).isEmpty():
                self.version.tables[PENDING] = [self.store.write(self.version, PENDING, ahead)]
                self.changed = True

    @staticmethod
    def _record_columns() -> list[str]:
        return [column.split()[0] for column in OPTIONAL_EXTRACTS["perfil_estudante"].split(", ")]

    def _add_students(self, students: DataFrame) -> None:
        self.version.tables.setdefault("estudante", []).extend(write_students(self.store, self.version, students))
        self.changed = True

    def _update_students(self, winners: DataFrame) -> None:
        """Rewrite the parts of the student table in which a record is newer than the one known."""
        parts = self.version.tables.get("estudante", [])
        if not parts:
            return
        record = winners.select("nu_linha", F.struct(*winners.columns[1:]).alias("newer"))
        part = F.floor(F.col("nu_linha") / PART_LINES)
        reached = {f"parte={r[0]}" for r in record.select(part).distinct().collect()}
        read = [p for p in parts if p.rsplit("/", 1)[1] in reached]
        if not read:
            return
        joined = self.store.read_folder(*read).join(record, "nu_linha", "left")
        newer = F.col("newer").isNotNull() & (F.col("perfil").isNull() | (F.col("newer") > F.col("perfil")))
        changed = {f"parte={r[0]}" for r in joined.where(newer).select(part).distinct().collect()}
        if not changed:
            return
        old = [p for p in read if p.rsplit("/", 1)[1] in changed]
        merged = (self.store.read_folder(*old).join(record, "nu_linha", "left")
                  .withColumn("perfil", F.when(newer, F.col("newer")).otherwise(F.col("perfil"))).drop("newer"))
        self.version.tables["estudante"] = [p for p in parts if p not in old]
        self.version.tables["estudante"] += write_students(self.store, self.version, typed_students(merged), "estudante_novo")
        self.changed = True

    def add_answers(self, lines: DataFrame | None) -> None:
        """Place new items in the booklets taken, and keep a filled answer table complete."""
        now = StoredModel(self.spark, self.store.root, version=self.version)
        if self.moved:
            placed = placements_of(self.store.read("item_prova", self.version)) if self.version.tables.get("item_prova") else None
            if placed is not None:
                taken = placed.join(now.table("caderno").select("co_caderno"), "co_caderno", "left_semi")
                self.version.tables["composicao"] = [self.store.write(self.version, "composicao", conform(taken, "composicao"))]
        if not self.version.tables.get("resposta"):
            return
        if self.moved:
            answers = explode_responses(now.student_vectors(), now.table("composicao"))
            self.version.tables["resposta"] = [self.store.write(self.version, "resposta", conform(answers, "resposta"))]
        elif lines is not None:
            vectors = lines.withColumn("co_vetor", F.col("co_estudante"))
            self._append("resposta", conform(explode_responses(vectors, now.table("composicao")), "resposta"))
