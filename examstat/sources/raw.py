"""Readers for the raw extracts of an exam edition.

Two layouts are supported:

- a folder of Parquet extracts, one per table (``desempenho.parquet``,
  ``curso_linhas.parquet`` ...), each already carrying its line number
  ``nu_linha``: :func:`read_extract` and :func:`read_extracts`;
- the delimited text files of an official release (``;``-separated, header
  line, optional BOM, CSV quoting): :func:`read_delimited` scans them as
  all-text columns found by name and numbers their lines in file order, and
  :func:`read_release` finds the three files of a release at any depth.  A
  large file may be a folder of its name with parts in order of their names,
  each under the header.

Every value stays text; typing happens in the model build, so a malformed
value becomes NULL instead of failing the scan.
"""

from __future__ import annotations

from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Names of the raw extracts the model is built from.
EXTRACTS = (
    "desempenho", "curso_linhas", "perfil_estudante", "curso_cadastro",
    "parametros_itens", "planilha_municipios", "municipio_idh",
)

# File name patterns of the three delimited files in an extracted release:
# course lines, performance lines and item parameters.
RELEASE_FILES = {
    "curso_linhas": "microdados_*_arq1.txt",
    "desempenho": "microdados_*_arq3.txt",
    "parametros_itens": "microdados*_parametros_itens.txt",
}


# Columns that each file of a release must have.
RELEASE_COLUMNS = {
    "curso_linhas": ("co_curso", "co_ies", "co_munic_curso", "co_uf_curso", "co_regiao_curso", "co_categad", "co_orgacad"),
    "desempenho": ("nu_ano", "co_curso", "co_caderno", "nu_item", "nu_item_x", "nu_item_z",
                   *(f"qt_acerto_area_{i}" for i in range(1, 6)), "proficiencia", "nt_ger", "per_acerto_enare",
                   "ds_vt_gab_obj", "ds_vt_ace_obj", "ds_vt_esc_obj", "tp_pr_ger"),
    "parametros_itens": ("nu_item_prova_1", "nu_item_prova_2", "outfit", "infit", "cor_bisserial", "parametro_b",
                         "item_mantido"),
}

# Largest table of input splits that is broadcast to number their lines.
MAX_BROADCAST_SPLITS = 1_000_000


def read_extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet extract of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_extracts(spark: SparkSession, root: str, names=EXTRACTS) -> dict[str, DataFrame]:
    return {name: read_extract(spark, root, name) for name in names}


def read_delimited(spark: SparkSession, path: str, encoding: str = "UTF-8",
                   sep: str = ";", glob: str | None = None) -> DataFrame:
    """Scan delimited text as all-string columns with lower-case names.

    Adds ``nu_linha``, the 1-based number of each data line within its file
    (header excluded).  Lines are numbered per input split: each row is tagged
    at the scan with its file, the split's start offset and a monotonic id, the
    rows per split are counted, and a running sum over that small table (one
    row per split) gives each split's offset.  Files are split freely, so the
    scan stays parallel.
    """
    reader = (spark.read.option("header", True).option("sep", sep).option("quote", '"')
              .option("escape", '"').option("encoding", encoding)
              .option("inferSchema", False).option("mode", "PERMISSIVE"))
    if glob:
        reader = reader.option("recursiveFileLookup", True).option("pathGlobFilter", glob)
    raw = reader.csv(path)
    named = raw.select(*[F.col(f"`{c}`").alias(c.strip().lstrip("﻿").lower()) for c in raw.columns],
                       F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_block_start").alias("_split"),
                       F.monotonically_increasing_id().alias("_mid"))
    splits = named.groupBy("_file", "_split").agg(F.count(F.lit(1)).alias("_rows"),
                                                  F.min("_mid").alias("_first"))
    # The parts of a file in a folder of its name follow one another; other files are numbered on their own.
    whole = F.regexp_extract("_file", r"^(.*\.(?i:txt|csv))/[^/]+$", 1)
    before = (Window.partitionBy(F.coalesce(F.nullif(whole, F.lit("")), "_file")).orderBy("_file", "_split")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("_file", "_split", "_first",
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    if offsets.count() <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    numbered = named.join(offsets, ["_file", "_split"])
    line = F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return numbered.withColumn("nu_linha", line.cast("bigint")).drop("_split", "_mid", "_first", "_offset")


def read_release(spark: SparkSession, root: str, encoding: str = "UTF-8") -> dict[str, DataFrame]:
    """The three delimited files of an extracted release, found at any depth.

    Fails when a file is absent or when several releases match one pattern.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[str, DataFrame] = {}
    for name, pattern in RELEASE_FILES.items():
        files, folders = [], [path(root)]
        while folders:
            for status in fs.listStatus(folders.pop()):
                file = status.getPath().getName()
                if fnmatchcase(file, pattern):
                    files.append(status.getPath().toString())
                elif status.isDirectory() and file[0] not in "._":
                    folders.append(status.getPath())
        if not files:
            raise FileNotFoundError(f"no file matching {pattern} under {root}")
        if len(files) > 1:
            raise ValueError(f"several files match {pattern} under {root}: {files}")
        found[name] = read_delimited(spark, files[0], encoding=encoding).drop("_file")
    return found


def require_columns(release: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``release`` as it is, or an error that names the columns a file lacks."""
    for name, df in release.items():
        missing = sorted(set(RELEASE_COLUMNS[name]) - set(df.columns))
        if missing:
            raise ValueError(f"the release file {RELEASE_FILES[name]} lacks the columns {', '.join(missing)}")
    return release
