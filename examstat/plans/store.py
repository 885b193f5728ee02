"""Versioned storage of model tables.

Layout of a store (``root``):

- ``root/v=<run>/<table>/...``: Parquet files that one run wrote;
- ``root/v=<run>/_version.json``: the folders that make up each table from
  that run on, and how many lines of each extract they cover;
- ``root/_CURRENT``: the run that readers use.

A run writes only what it changes and refers to earlier folders for the rest,
so appending facts or replacing one table copies nothing else.  Readers find
the new version once ``_CURRENT`` is replaced, in one step, and never a table
half written or missing.  Several editions of the exam live side by side in
``root/edicao=<name>``, each with its own versions.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examstat.plans.model import MODEL_SCHEMAS, MODEL_TABLES, PART_LINES, Model, explode_responses

CURRENT_MARKER = "_CURRENT"
VERSION_FILE = "_version.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path`` atomically (temporary file, then rename)."""
    fs, target, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    # One step that replaces the old file; it raises if it fails.
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri() if target.toUri().getScheme() else fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(tmp, target, options)


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, target, jvm = _fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text.strip()


@dataclass
class Version:
    """What a store holds after a run."""

    run: str
    tables: dict[str, list[str]] = field(default_factory=dict)  # folders below the store's root
    applied: dict[str, list[int]] = field(default_factory=dict)  # highest line and number of lines of each extract


class Store:
    """The tables below ``root`` and their versions."""

    def __init__(self, spark: SparkSession, root: str, edition: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") + (f"/edicao={edition}" if edition else "")

    def current(self) -> Version | None:
        run = _read_text(self.spark, f"{self.root}/{CURRENT_MARKER}")
        return self.version(run) if run else None

    def version(self, run: str) -> Version:
        return Version(run, **json.loads(_read_text(self.spark, f"{self.root}/v={run}/{VERSION_FILE}")))

    def next_version(self) -> Version:
        """A version of a new run that holds what the current one holds."""
        now = self.current() or Version("")
        return Version(uuid.uuid4().hex, {name: list(parts) for name, parts in now.tables.items()}, dict(now.applied))

    def write(self, version: Version, name: str, rows: DataFrame) -> str:
        """Write ``rows`` as a folder of ``version``'s run and return it; :meth:`publish` makes it count."""
        folder = f"v={version.run}/{name}"
        rows.write.parquet(f"{self.root}/{folder}")
        return folder

    def write_parts(self, version: Version, name: str, rows: DataFrame, by: str) -> list[str]:
        """Write ``rows`` in one folder for each value of ``by`` and return these folders."""
        folder = f"v={version.run}/{name}"
        rows.write.partitionBy(by).parquet(f"{self.root}/{folder}")
        fs, target, _ = _fs(self.spark, f"{self.root}/{folder}/{by}=*")
        return sorted(f"{folder}/{status.getPath().getName()}" for status in fs.globStatus(target))

    def publish(self, version: Version) -> None:
        content = json.dumps({"tables": version.tables, "applied": version.applied})
        _write_text(self.spark, f"{self.root}/v={version.run}/{VERSION_FILE}", content)
        _write_text(self.spark, f"{self.root}/{CURRENT_MARKER}", version.run)

    def discard(self, version: Version) -> None:
        """Remove what an unpublished run wrote."""
        fs, target, _ = _fs(self.spark, f"{self.root}/v={version.run}")
        if fs.exists(target):
            fs.delete(target, True)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Publish ``rows`` as the table ``name``, all else unchanged, and return it as stored."""
        version = self.next_version()
        version.tables[name] = [self.write(version, name, rows)]
        self.publish(version)
        return self.read(name, version)

    def read(self, name: str, version: Version | None = None) -> DataFrame:
        """A table by its stored columns."""
        return self.read_folder(*(version or self.current()).tables[name])

    def read_folder(self, *folders: str) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{folder}" for folder in folders])


def editions(spark: SparkSession, root: str) -> list[str]:
    """Names of the editions stored side by side in ``root``."""
    fs, target, jvm = _fs(spark, f"{root.rstrip('/')}/edicao=*")
    return sorted(status.getPath().getName().split("=", 1)[1] for status in fs.globStatus(target) or [])


class StoredModel(Model):
    """One version of a stored model, read with the declared schemas."""

    def __init__(self, spark: SparkSession, root: str, edition: str | None = None, version: Version | None = None):
        self.spark = spark
        self.store = Store(spark, root, edition)
        self.version = version or self.store.current()
        if not self.version:
            raise FileNotFoundError(f"no published model under {self.store.root}")

    @property
    def run(self) -> str:
        return self.version.run

    def table(self, name: str) -> DataFrame:
        schema = ", ".join(f"{c} {t}" for c, t in MODEL_SCHEMAS[name])
        parts = self.version.tables.get(name, [])
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.store.root}/{part}" for part in parts])

    def answers(self, keep: tuple = (), with_placement: bool = False) -> DataFrame:
        """Answer rows; read from the stored answer strings if the load left the answers out."""
        if not self.table("resposta").isEmpty():
            return super().answers(keep, with_placement)
        students = self.student_vectors()
        if keep:
            students = students.join(self.table("notas").select("co_nota", *keep), "co_nota")
        return explode_responses(students, self.table("composicao"), keep=keep, with_placement=with_placement)

    def __getattr__(self, name: str):
        if name in MODEL_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def write_students(store: Store, version: Version, students: DataFrame, folder: str = "estudante") -> list[str]:
    """Write ``students`` (with ``nu_linha``) in parts of ``PART_LINES`` lines each and return their folders."""
    parted = students.withColumn("parte", F.floor(F.col("nu_linha") / PART_LINES))
    return store.write_parts(version, folder, parted.repartition("parte", F.col("nu_linha") % 16), "parte")


def row_counts(m: Model) -> DataFrame:
    """``(tabela, linhas)`` for every model table, empty ones included."""
    frames = [m.table(t).agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(t).alias("tabela"), "linhas")
              for t in MODEL_TABLES]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
