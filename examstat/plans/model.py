"""The eleven-table exam model, built from the raw extracts.

Tables (keys in brackets):

- ``uf`` [co_uf], ``municipio`` [co_municipio], ``ies`` [co_ies] and
  ``curso`` [co_curso]: dimensions from the course extract, each taking the
  attributes of its *first* line (lowest line number);
- ``caderno`` [co_caderno]: booklets that candidates took;
- ``item_prova`` [co_item] and ``composicao`` [co_caderno, co_item]: items
  from the item parameter extract and their positions in each booklet;
- ``notas`` [co_nota], ``vetores`` [co_vetor] and ``estudante``
  [co_estudante]: one row per performance line, all keyed by the line's
  ordinal, so the three facts of a candidate share one key;
- ``resposta`` [co_vetor, co_item]: one answer per candidate and booklet item,
  read by position from the answer strings (built on request).

Design notes for scale:

- Every raw column is parsed by JVM-side expressions (see
  :mod:`examstat.functions.parsing`); no Python runs per row.
- Dimensions are ``groupBy`` + ``min_by`` aggregates with map-side partial
  aggregation, so the course that holds a tenth of all lines is reduced in
  every map task before the shuffle.
- The three facts come from one scan of the performance extract.  Queries
  that need a candidate together with the scores use
  :meth:`ExamModel.student_scores`, which selects both from the same line
  instead of joining two fact tables on their shared key.
- The booklet-item bridge is bounded by twice the number of item lines; it
  is broadcast after its size is checked, with a salted shuffle join beyond
  the limit (booklet codes are too few to hash-partition students on).
"""

from __future__ import annotations

import functools
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examstat.functions import (
    UNKNOWN_MUNICIPALITY,
    blank_to_null,
    parse_long,
    region_name,
    state_name,
    strip_ws,
    title_case,
)
from examstat.functions.parsing import double_of_token, long_of_token, tokenize
from examstat.operators.dedup import first_per_key, last_per_key
from examstat.operators.ordinals import with_ordinal
from examstat.session import materialize
from examstat.sources.raw import read_extract

# Model tables in load order: dimensions before facts.
MODEL_TABLES = (
    "uf", "municipio", "ies", "curso", "caderno", "item_prova", "composicao",
    "notas", "vetores", "estudante", "resposta",
)

# Declared column types of every model table, in declaration order.
MODEL_SCHEMAS = {
    "uf": [("co_uf", "bigint"), ("nome", "string"), ("regiao", "string")],
    "municipio": [("co_municipio", "bigint"), ("nome", "string"), ("idh", "double"),
                  ("co_uf", "bigint")],
    "ies": [("co_ies", "bigint"), ("co_categad", "bigint"), ("co_orgacad", "bigint")],
    "curso": [("co_curso", "bigint"), ("modalidade", "string"), ("qtd_vagas", "bigint"),
              ("co_ies", "bigint"), ("co_municipio", "bigint")],
    "caderno": [("co_caderno", "bigint"), ("nu_item", "bigint"), ("nu_item_x", "bigint"),
                ("nu_item_z", "bigint")],
    "item_prova": [("co_item", "bigint"), ("outfit", "double"), ("infit", "double"),
                   ("cor_bisserial", "double"), ("parametro_b", "double"),
                   ("item_mantido", "bigint")],
    "composicao": [("co_caderno", "bigint"), ("co_item", "bigint"), ("posicao", "bigint")],
    "notas": [("co_nota", "bigint")] + [(f"qt_acerto_a_{i}", "bigint") for i in range(1, 6)]
             + [("proficiencia", "double"), ("nt_ger", "double"), ("per_acerto_enare", "double")],
    "vetores": [("co_vetor", "bigint"), ("nu_ano", "bigint"), ("ds_vt_gab_obj", "string"),
                ("ds_vt_ace_obj", "string"), ("ds_vt_esc_obj", "string")],
    "estudante": [("co_estudante", "bigint"), ("tp_inscricao", "string"), ("tp_sexo", "string"),
                  ("nu_idade", "bigint"), ("ano_fim_em", "bigint"), ("ano_in_grad", "bigint"),
                  ("co_turno_grad", "bigint"), ("tp_pr_ger", "string"), ("co_curso", "bigint"),
                  ("co_caderno", "bigint"), ("co_nota", "bigint"), ("co_vetor", "bigint")],
    "resposta": [("co_vetor", "bigint"), ("co_item", "bigint"), ("alternativa_marcada", "string"),
                 ("acerto", "bigint"), ("status", "string")],
}

DEMOGRAPHIC_COLUMNS = ("tp_sexo", "nu_idade", "ano_fim_em", "ano_in_grad", "co_turno_grad")
SCORE_COLUMNS = tuple(c for c, _ in MODEL_SCHEMAS["notas"][1:])
VECTOR_COLUMNS = tuple(c for c, _ in MODEL_SCHEMAS["vetores"][1:])

# Largest bridge (booklet x item rows) broadcast to the answer expansion.
MAX_BROADCAST_BRIDGE_ROWS = 1_000_000


# Largest dimension (one row per course or booklet) broadcast to the fact.
MAX_BROADCAST_LOOKUP_ROWS = 1_000_000


def lookup(table: DataFrame) -> DataFrame:
    """A dimension stored once, and broadcast to joins if its size allows.

    A broadcast spares the fact a shuffle by course or booklet, where one key
    may hold a large share of all lines.  Larger tables are joined by key, and
    adaptive execution splits the skewed partitions.
    """
    stored = materialize(table, "lookup")
    return F.broadcast(stored) if stored.count() <= MAX_BROADCAST_LOOKUP_ROWS else stored


def columns_of(table: str) -> list[str]:
    return [c for c, _ in MODEL_SCHEMAS[table]]


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast ``df`` to the declared columns of ``table``."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in MODEL_SCHEMAS[table]])


# --------------------------------------------------------------------------
# Parsed raw extracts
# --------------------------------------------------------------------------

COURSE_CODE_COLUMNS = ("co_curso", "co_ies", "co_munic_curso", "co_uf_curso", "co_regiao_curso",
                       "co_categad", "co_orgacad")
PERFORMANCE_NUMBER_COLUMNS = ("nu_ano", "co_curso", "co_caderno", "nu_item", "nu_item_x", "nu_item_z",
                              "qt_acerto_area_1", "qt_acerto_area_2", "qt_acerto_area_3",
                              "qt_acerto_area_4", "qt_acerto_area_5", "proficiencia", "nt_ger",
                              "per_acerto_enare")
ITEM_NUMBER_COLUMNS = ("nu_item_prova_1", "nu_item_prova_2", "outfit", "infit", "cor_bisserial",
                       "parametro_b", "item_mantido")


def parse_course_lines(curso_linhas: DataFrame, keep: tuple = ()) -> DataFrame:
    """Course extract with typed codes; lines keep their line number (and ``keep``)."""
    t = tokenize(curso_linhas.select("nu_linha", *keep, *COURSE_CODE_COLUMNS), COURSE_CODE_COLUMNS)
    return t.select(
        "nu_linha", *keep,
        long_of_token("co_curso").alias("co_curso"),
        long_of_token("co_ies").alias("co_ies"),
        long_of_token("co_munic_curso").alias("co_municipio"),
        long_of_token("co_uf_curso").alias("co_uf"),
        long_of_token("co_regiao_curso").alias("co_regiao"),
        long_of_token("co_categad").alias("co_categad"),
        long_of_token("co_orgacad").alias("co_orgacad"),
    )


def parse_performance_lines(desempenho: DataFrame) -> DataFrame:
    """Performance extract typed as the fact columns, one row per line."""
    raw = desempenho.select("nu_linha", *PERFORMANCE_NUMBER_COLUMNS, "ds_vt_gab_obj", "ds_vt_ace_obj",
                            "ds_vt_esc_obj", "tp_pr_ger")
    t = tokenize(raw, PERFORMANCE_NUMBER_COLUMNS)
    caderno = long_of_token("co_caderno")
    return t.select(
        "nu_linha",
        long_of_token("nu_ano").alias("nu_ano"),
        long_of_token("co_curso").alias("co_curso"),
        caderno.alias("co_caderno_lido"),
        F.coalesce(F.nullif(caderno, F.lit(0)), F.lit(1).cast("bigint")).alias("co_caderno"),
        long_of_token("nu_item").alias("nu_item"),
        long_of_token("nu_item_x").alias("nu_item_x"),
        long_of_token("nu_item_z").alias("nu_item_z"),
        *[long_of_token(f"qt_acerto_area_{i}").alias(f"qt_acerto_a_{i}") for i in range(1, 6)],
        double_of_token("proficiencia").alias("proficiencia"),
        double_of_token("nt_ger").alias("nt_ger"),
        double_of_token("per_acerto_enare").alias("per_acerto_enare"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c)
          for c in ("ds_vt_gab_obj", "ds_vt_ace_obj", "ds_vt_esc_obj")],
        blank_to_null("tp_pr_ger").alias("tp_pr_ger"),
    )


def parse_item_lines(parametros_itens: DataFrame) -> DataFrame:
    """Item parameter extract, keyed by the line's ordinal (``co_item``).

    The extract has one line per item and a fixed size, so its ordinal is
    computed in a single block.
    """
    t = tokenize(parametros_itens.select("nu_linha", *ITEM_NUMBER_COLUMNS), ITEM_NUMBER_COLUMNS)
    typed = t.select(
        "nu_linha",
        long_of_token("nu_item_prova_1").alias("posicao_1"),
        long_of_token("nu_item_prova_2").alias("posicao_2"),
        double_of_token("outfit").alias("outfit"),
        double_of_token("infit").alias("infit"),
        double_of_token("cor_bisserial").alias("cor_bisserial"),
        double_of_token("parametro_b").alias("parametro_b"),
        long_of_token("item_mantido").alias("item_mantido"),
    )
    return with_ordinal(typed, "nu_linha", "co_item", blocks=1)


def placements_of(item_lines: DataFrame) -> DataFrame:
    """One row for each booklet and item with the item's position there."""
    booklets = [F.struct(F.lit(k).cast("bigint").alias("co_caderno"), F.col(f"posicao_{k}").alias("posicao")) for k in (1, 2)]
    return (item_lines.select("co_item", F.explode(F.array(*booklets)).alias("p"))
            .select("p.co_caderno", "co_item", "p.posicao").where(F.col("posicao").isNotNull()))


def stored_items(item_lines: DataFrame) -> DataFrame:
    """``item_prova`` with the positions in both booklets, which a refresh needs for new booklets."""
    return item_lines.select(*[F.col(c).cast(t).alias(c) for c, t in MODEL_SCHEMAS["item_prova"]], "posicao_1", "posicao_2")


def municipality_names(planilha_municipios: DataFrame) -> DataFrame:
    """Code-to-name map from the municipality sheet; the last row per code wins.

    A row counts when its code cell is an integer and its name cell is not
    blank.  Names are title-cased (see :func:`title_case`).
    """
    code_text = strip_ws("celula_b")
    name_text = strip_ws("celula_c")
    rows = (planilha_municipios
            .where(code_text.rlike(r"^[+-]?\d+$") & (name_text != ""))
            .select("nu_linha", code_text.try_cast("bigint").alias("co_municipio"),
                    title_case(name_text).alias("nome")))
    return last_per_key(rows, ["co_municipio"], ["nome"], "nu_linha")


def normalise_modality(c) -> F.Column:
    """'Presencial' or 'EAD' whatever the case and padding; anything else NULL."""
    v = F.lower(strip_ws(c))
    return F.when(v == "presencial", F.lit("Presencial")).when(v == "ead", F.lit("EAD"))


# --------------------------------------------------------------------------
# The model
# --------------------------------------------------------------------------

# Columns of the inputs that a model can do without.
OPTIONAL_EXTRACTS = {
    "perfil_estudante": "nu_linha bigint, atualizado_em timestamp, tp_sexo string, nu_idade string, "
                        "ano_fim_em string, ano_in_grad string, co_turno_grad string",
    "curso_cadastro": "co_curso bigint, modalidade string, qtd_vagas bigint",
    "municipio_idh": "co_municipio bigint, idh double",
}


def with_optional(spark: SparkSession, extracts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``extracts`` with an empty table for each optional input that is absent."""
    return {name: spark.createDataFrame([], schema) for name, schema in OPTIONAL_EXTRACTS.items()} | extracts


class LazyExtracts(dict):
    """Raw extracts of a folder, each opened on first use."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__()
        self.spark, self.root = spark, root

    def __missing__(self, name: str) -> DataFrame:
        df = read_extract(self.spark, self.root, name)
        self[name] = df
        return df


class Model:
    """Named model tables plus the joins queries share.

    Subclasses provide the eleven tables.  The default joins below work on any
    stored copy of the model; :class:`ExamModel` overrides them where the
    tables come from one line of the same extract.
    """

    spark: SparkSession

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def student_scores(self, keyed: bool = True) -> DataFrame:
        """``estudante`` with the columns of its ``notas`` row (1:1 on co_nota)."""
        notas = self.table("notas").withColumnRenamed("co_nota", "_co_nota")
        return self.estudante_base.join(notas, F.col("co_nota") == F.col("_co_nota")).drop("_co_nota")

    def student_vectors(self, keyed: bool = True) -> DataFrame:
        """``estudante`` with the answer strings of its ``vetores`` row."""
        vetores = self.table("vetores").withColumnRenamed("co_vetor", "_co_vetor")
        return self.estudante_base.join(vetores, F.col("co_vetor") == F.col("_co_vetor")).drop("_co_vetor")

    @property
    def estudante_base(self) -> DataFrame:
        return self.table("estudante")

    @property
    def placements(self) -> DataFrame:
        """Position of each item in the booklets, for reading answers."""
        return self.table("composicao")

    def lines_with_profiles(self) -> DataFrame:
        """Students with demographics, scores and answer strings (1:1 joins)."""
        notas = self.table("notas").withColumnRenamed("co_nota", "_co_nota")
        vetores = self.table("vetores").withColumnRenamed("co_vetor", "_co_vetor")
        return (self.table("estudante").join(notas, F.col("co_nota") == F.col("_co_nota"), "left")
                .join(vetores, F.col("co_vetor") == F.col("_co_vetor"), "left")
                .drop("_co_nota", "_co_vetor"))

    def student_profile_scores(self) -> DataFrame:
        """Students with demographics and score columns (1:1 on co_nota)."""
        notas = self.table("notas").withColumnRenamed("co_nota", "_co_nota")
        return self.table("estudante").join(notas, F.col("co_nota") == F.col("_co_nota")).drop("_co_nota")

    def answers(self, keep: tuple = (), with_placement: bool = False) -> DataFrame:
        """Answer rows with ``keep`` student score columns and, optionally, placement."""
        rows = self.table("resposta")
        if keep:
            scores = self.student_scores().select("co_vetor", *keep)
            rows = rows.join(scores, "co_vetor")
        if with_placement:
            booklet = self.table("estudante").select("co_vetor", "co_caderno")
            rows = rows.join(booklet, "co_vetor").join(self.table("composicao"), ["co_caderno", "co_item"])
        return rows

    def course_places(self) -> DataFrame:
        """Courses with their municipality and state (inner joins, dimension only).

        Columns: co_curso, co_ies, modalidade, co_municipio, municipio, idh,
        co_uf, uf, regiao.  Built on the small dimensions, so a fact joins it
        once instead of joining three tables.
        """
        curso = self.table("curso").select("co_curso", "co_ies", "modalidade", "co_municipio")
        mun = self.table("municipio").select("co_municipio", F.col("nome").alias("municipio"),
                                             "idh", "co_uf")
        uf = self.table("uf").select("co_uf", F.col("nome").alias("uf"), "regiao")
        return curso.join(mun, "co_municipio").join(uf, "co_uf")


class ExamModel(Model):
    """The model derived lazily from the raw extracts.

    Every table is a lazy DataFrame.  Three steps run a job when first used,
    once per model: the block boundaries of the line ordinals, the course
    variants (written to the shared folder), and the size check of the
    booklet-item bridge before answers are expanded.
    ``profiles`` chooses whether ``estudante`` carries the merged profile
    demographics (the load's default) or the nulls of the bare build.
    """

    def __init__(self, spark: SparkSession, extracts: dict[str, DataFrame], profiles: bool = True):
        self.spark = spark
        self.raw = extracts
        self.profiles = profiles

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, profiles: bool = True) -> ExamModel:
        return cls(spark, LazyExtracts(spark, root), profiles=profiles)

    # ---- parsed extracts ------------------------------------------------
    @cached_property
    def course_lines(self) -> DataFrame:
        """Parsed course lines whose course code is present."""
        return parse_course_lines(self.raw["curso_linhas"]).where(F.col("co_curso").isNotNull())

    @cached_property
    def course_variants(self) -> DataFrame:
        """Distinct code combinations of the course lines, each with its first line.

        Every dimension of the course extract takes the attributes of the
        first line of its key.  That line is the first line of the
        combination it belongs to, so the dimensions can be built from this
        reduction instead of the raw lines: one partial aggregate over the
        extract (a course with many lines collapses to its few variants in
        every map task), shared by all four dimensions.
        """
        # Group by the raw text first: parsing then runs once per distinct
        # text combination instead of once per line.  Texts that parse to the
        # same codes (padding, leading zeros) stay separate rows here and
        # merge again in the first-line aggregates, which take the minimum.
        raw = (self.raw["curso_linhas"].groupBy(*COURSE_CODE_COLUMNS)
               .agg(F.min("nu_linha").alias("nu_linha"), F.max("nu_linha").alias("ultima_linha"),
                    F.count(F.lit(1)).alias("n_linhas")))
        variants = parse_course_lines(raw, keep=("ultima_linha", "n_linhas")).where(F.col("co_curso").isNotNull())
        return materialize(variants, "course_variants")

    @cached_property
    def lines(self) -> DataFrame:
        """Parsed performance lines without ordinals (for aggregate queries)."""
        return parse_performance_lines(self.raw["desempenho"])

    @cached_property
    def keyed_lines(self) -> DataFrame:
        """Parsed performance lines with ``co_estudante`` = the line's ordinal."""
        return with_ordinal(self.lines, "nu_linha", "co_estudante")

    def checkpoint_keys(self) -> None:
        """Materialise the keyed lines with a reliable checkpoint.

        Facts and booklets then read the same stored lines, the extract is
        parsed once, and lineage is cut before the writes.
        """
        keyed = materialize(self.keyed_lines, "keyed_lines")
        self.__dict__["keyed_lines"] = self.__dict__["lines"] = keyed

    @cached_property
    def item_lines(self) -> DataFrame:
        return parse_item_lines(self.raw["parametros_itens"])

    @cached_property
    def names(self) -> DataFrame:
        return municipality_names(self.raw["planilha_municipios"])

    # ---- dimensions -------------------------------------------------------
    @cached_property
    def uf(self) -> DataFrame:
        first = first_per_key(self.course_variants, ["co_uf"], ["co_regiao"], "nu_linha")
        return first.select("co_uf", state_name(F.col("co_uf")).alias("nome"),
                            region_name(F.col("co_regiao")).alias("regiao"))

    @cached_property
    def municipio(self) -> DataFrame:
        first = first_per_key(self.course_variants, ["co_municipio"], ["co_uf"], "nu_linha")
        idh = self.raw["municipio_idh"].select("co_municipio", "idh")
        return (first.join(self.names, "co_municipio", "left")
                .join(idh, "co_municipio", "left")
                .select("co_municipio", F.coalesce("nome", F.lit(UNKNOWN_MUNICIPALITY)).alias("nome"),
                        F.col("idh").cast("double").alias("idh"), "co_uf"))

    @cached_property
    def ies(self) -> DataFrame:
        return first_per_key(self.course_variants, ["co_ies"], ["co_categad", "co_orgacad"], "nu_linha")

    @cached_property
    def curso_registry(self) -> DataFrame:
        """Modality and seats per course from the course registry (copies merged)."""
        reg = self.raw["curso_cadastro"]
        return (reg.where(F.col("co_curso").isNotNull())
                .groupBy(F.col("co_curso").cast("bigint").alias("co_curso"))
                .agg(F.max(normalise_modality("modalidade")).alias("modalidade"),
                     F.max(F.col("qtd_vagas").cast("bigint")).alias("qtd_vagas")))

    @cached_property
    def curso(self) -> DataFrame:
        first = first_per_key(self.course_variants, ["co_curso"], ["co_ies", "co_municipio"], "nu_linha")
        return conform(first.join(self.curso_registry, "co_curso", "left"), "curso")

    @cached_property
    def caderno(self) -> DataFrame:
        return first_per_key(self.lines, ["co_caderno"], ["nu_item", "nu_item_x", "nu_item_z"], "nu_linha")

    @cached_property
    def item_prova(self) -> DataFrame:
        return conform(self.item_lines, "item_prova")

    @cached_property
    def placements(self) -> DataFrame:
        """Position of each item in both booklets, whether candidates took them or not.

        Answers are read with this table: students only have booklets that
        were taken, and it comes from the item extract alone.
        """
        return placements_of(self.item_lines)

    @cached_property
    def composicao(self) -> DataFrame:
        return self.placements.join(self.caderno.select("co_caderno"), "co_caderno", "left_semi").select(
            *columns_of("composicao"))

    # ---- facts ------------------------------------------------------------
    @cached_property
    def notas(self) -> DataFrame:
        return self.keyed_lines.select(F.col("co_estudante").alias("co_nota"), *SCORE_COLUMNS)

    @cached_property
    def vetores(self) -> DataFrame:
        return self.keyed_lines.select(F.col("co_estudante").alias("co_vetor"), *VECTOR_COLUMNS)

    def _student_columns(self, lines: DataFrame, demographics: dict) -> list:
        key = F.col("co_estudante")
        return [key.alias("co_estudante"), F.lit("1").alias("tp_inscricao"),
                *[demographics[c].alias(c) for c in DEMOGRAPHIC_COLUMNS],
                "tp_pr_ger", "co_curso", "co_caderno", key.alias("co_nota"), key.alias("co_vetor")]

    @cached_property
    def estudante_bare(self) -> DataFrame:
        """Students as the performance extract gives them, demographics NULL."""
        nulls = {c: F.lit(None).cast("string" if c == "tp_sexo" else "bigint") for c in DEMOGRAPHIC_COLUMNS}
        return conform(self.keyed_lines.select(*self._student_columns(self.keyed_lines, nulls)), "estudante")

    @cached_property
    def profile_winners(self) -> DataFrame:
        return latest_profiles(self.raw["perfil_estudante"])

    @cached_property
    def estudante(self) -> DataFrame:
        if not self.profiles:
            return self.estudante_bare
        return conform(self.lines_with_profiles(), "estudante")

    def lines_with_profiles(self) -> DataFrame:
        """Keyed performance lines with the winning profile's typed demographics.

        The profiles join the lines on the line number, so the merge costs one
        join of the lines with the (one row per candidate) winners and never
        a join of the lines with themselves.
        """
        typed = profile_demographics(self.profile_winners)
        key = F.col("co_estudante")
        lines = self.keyed_lines.select(
            "*", F.lit("1").alias("tp_inscricao"), key.alias("co_nota"), key.alias("co_vetor"))
        return lines.join(typed, "nu_linha", "left")

    @cached_property
    def resposta(self) -> DataFrame:
        return explode_responses(self.student_vectors(), self.placements)

    def answers(self, keep: tuple = (), with_placement: bool = False) -> DataFrame:
        """Answer rows for item statistics, carrying ``keep`` student columns.

        ``co_vetor`` holds the line number instead of the ordinal, so no
        ordinal is computed; statistics per item never look at it.
        """
        lines = self.lines.select(F.col("nu_linha").alias("co_vetor"), "co_caderno", "ds_vt_esc_obj",
                                  "ds_vt_ace_obj", *SCORE_COLUMNS)
        return explode_responses(lines, self.placements, keep=keep, with_placement=with_placement)

    # ---- what a later refresh needs ---------------------------------------
    def lines_read(self) -> dict[str, list[int]]:
        """Highest line and number of lines of each extract that arrives in batches."""
        counts = [lines.agg(F.max(last).alias("last"), F.sum(n).alias("n")).select(F.lit(name).alias("name"), "last", "n")
                  for name, lines, last, n in (("desempenho", self.lines, "nu_linha", F.lit(1)),
                                               ("curso_linhas", self.course_variants, "ultima_linha", "n_linhas"),
                                               ("parametros_itens", self.item_lines, "nu_linha", F.lit(1)))]
        return {r["name"]: [r["last"], r["n"]] for r in counts[0].unionByName(counts[1]).unionByName(counts[2]).collect() if r["n"]}

    def profiles_after_last_line(self) -> DataFrame:
        """Winning profile records of lines that have not arrived yet."""
        last = self.lines.agg(F.max("nu_linha")).first()[0] or 0
        return latest_profiles(self.raw["perfil_estudante"].where(F.col("nu_linha") > last))

    # ---- shared line views ------------------------------------------------
    @property
    def estudante_base(self) -> DataFrame:
        return self.estudante

    def student_scores(self, keyed: bool = True) -> DataFrame:
        """Students with their score columns, read from the same line.

        ``keyed=False`` skips the ordinal (and its action) for queries that
        only aggregate.  Demographics are not included; use
        :attr:`estudante` for them.
        """
        src = self.keyed_lines if keyed else self.lines
        cols = ["co_curso", "co_caderno", "tp_pr_ger", *SCORE_COLUMNS]
        if keyed:
            return src.select(F.col("co_estudante"), F.col("co_estudante").alias("co_nota"), *cols)
        return src.select(*cols)

    def student_profile_scores(self) -> DataFrame:
        """Performance lines with merged demographics, without ordinals.

        The profile winners join the lines on the line number, so aggregate
        queries by sex or age need neither the ordinal nor a fact-to-fact join.
        """
        demo = profile_demographics(self.profile_winners)
        return (self.lines.select("nu_linha", "co_curso", "co_caderno", "tp_pr_ger", *SCORE_COLUMNS)
                .join(demo, "nu_linha", "left"))

    def student_vectors(self, keyed: bool = True) -> DataFrame:
        src = self.keyed_lines if keyed else self.lines
        cols = ["co_curso", "co_caderno", "nu_ano", "ds_vt_gab_obj", "ds_vt_ace_obj", "ds_vt_esc_obj"]
        if keyed:
            return src.select(F.col("co_estudante"), F.col("co_estudante").alias("co_vetor"), *cols)
        return src.select(*cols)


# --------------------------------------------------------------------------
# Profiles
# --------------------------------------------------------------------------

def latest_profiles(perfil_estudante: DataFrame) -> DataFrame:
    """The winning profile record per line number, raw text.

    The winner has the latest ``atualizado_em`` (NULL oldest); among equal
    times, the record greatest by its five fields compared as text, NULL
    lowest.  That is the maximum of one struct whose first field is the time,
    which Spark orders field by field with NULL lowest, so file order never
    matters.
    """
    rec = F.struct(F.col("atualizado_em").alias("t"), *[F.col(c) for c in DEMOGRAPHIC_COLUMNS])
    return (perfil_estudante.where(F.col("nu_linha").isNotNull())
            .groupBy("nu_linha").agg(F.max(rec).alias("w"))
            .select("nu_linha", F.col("w.t").alias("atualizado_em"),
                    *[F.col(f"w.{c}").alias(c) for c in DEMOGRAPHIC_COLUMNS]))


def demographics() -> dict[str, F.Column]:
    """The raw demographic columns typed: sex 'F'/'M' or NULL, the rest integers."""
    sexo = F.upper(strip_ws("tp_sexo"))
    return {"tp_sexo": F.when(sexo.isin("F", "M"), sexo), **{c: parse_long(c) for c in DEMOGRAPHIC_COLUMNS[1:]}}


def profile_demographics(winners: DataFrame) -> DataFrame:
    """Typed demographics of the winning records."""
    return winners.select("nu_linha", *[typed.alias(c) for c, typed in demographics().items()])


# Lines that one part of the stored student table covers.
PART_LINES = 1 << 20


def stored_students(m: ExamModel) -> DataFrame:
    """``estudante`` with each student's line and winning profile record, which a refresh compares."""
    winners = m.profile_winners if m.profiles else m.profile_winners.where("false")
    return with_record(m.keyed_lines, winners)


def with_record(keyed_lines: DataFrame, winners: DataFrame) -> DataFrame:
    """Students of ``keyed_lines`` with their ``perfil`` record, typed into the demographic columns."""
    record = winners.select("nu_linha", F.struct("atualizado_em", *DEMOGRAPHIC_COLUMNS).alias("perfil"))
    key = F.col("co_estudante")
    students = keyed_lines.select("nu_linha", key, F.lit("1").alias("tp_inscricao"), "tp_pr_ger", "co_curso", "co_caderno",
                                  key.alias("co_nota"), key.alias("co_vetor"))
    return typed_students(students.join(record, "nu_linha", "left"))


def typed_students(students: DataFrame) -> DataFrame:
    """``students`` with the demographic columns read from their ``perfil`` record."""
    raw = students.select(*[c for c in students.columns if c not in DEMOGRAPHIC_COLUMNS], "perfil.*").drop("atualizado_em")
    typed = demographics()
    return raw.select(*[typed.get(c, F.col(c)).cast(t).alias(c) for c, t in MODEL_SCHEMAS["estudante"]], "nu_linha", "perfil")


# --------------------------------------------------------------------------
# Responses
# --------------------------------------------------------------------------

def explode_responses(student_vectors: DataFrame, composicao: DataFrame, keep: tuple = (),
                      with_placement: bool = False,
                      max_broadcast_rows: int = MAX_BROADCAST_BRIDGE_ROWS) -> DataFrame:
    """One answer per candidate and booklet item, read by position.

    ``student_vectors`` needs co_vetor, co_caderno, ds_vt_esc_obj and
    ds_vt_ace_obj; columns named in ``keep`` are carried to every answer (a
    student's score, for example, so item statistics need no join back), and
    ``with_placement`` adds the booklet and position.  Position ``p``
    (1-based) gives the choice character ``p`` and the correctness character
    ``p`` (1 or 0, else NULL).  Status is OK for A-E, BLANK for '.' or a
    space, else INVALID; positions past the choice string's end give no row.
    """
    bridge = composicao.select("co_caderno", "co_item", "posicao")
    students = student_vectors.select("co_vetor", "co_caderno", "ds_vt_esc_obj", "ds_vt_ace_obj", *keep)
    n_bridge = bridge.count()
    if n_bridge <= max_broadcast_rows:
        paired = students.join(F.broadcast(bridge), "co_caderno")
    else:
        # Too large to broadcast: spread each booklet over salts so no task
        # receives every candidate of a booklet.
        salts = int(student_vectors.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        salted = students.withColumn("_salt", F.pmod(F.xxhash64("co_vetor"), F.lit(salts)))
        copies = bridge.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                                 F.lit(salts - 1).cast("bigint"))))
        paired = salted.join(copies, ["co_caderno", "_salt"]).drop("_salt")
    pos = F.col("posicao")
    choice = F.substring(F.col("ds_vt_esc_obj"), pos.cast("int"), 1)
    right = F.substring(F.col("ds_vt_ace_obj"), pos.cast("int"), 1)
    placement = [F.col("co_caderno"), F.col("posicao")] if with_placement else []
    return (paired.where((pos >= 1) & (pos <= F.length("ds_vt_esc_obj")))
            .select(F.col("co_vetor").cast("bigint"), F.col("co_item").cast("bigint"),
                    choice.alias("alternativa_marcada"),
                    F.when(right == "1", F.lit(1)).when(right == "0", F.lit(0)).cast("bigint").alias("acerto"),
                    F.when(choice.isin("A", "B", "C", "D", "E"), F.lit("OK"))
                    .when(choice.isin(".", " "), F.lit("BLANK"))
                    .otherwise(F.lit("INVALID")).alias("status"),
                    *placement, *keep))


# --------------------------------------------------------------------------
# Query entry points
# --------------------------------------------------------------------------

def model_query(fn):
    """Let a query over a :class:`Model` also be called as ``fn(spark, root, ...)``.

    With a session and a folder of raw extracts, the model is derived from that
    folder; with a model (raw-derived or stored), it is used as is.
    """
    @functools.wraps(fn)
    def run(source, *args, **kwargs):
        if isinstance(source, SparkSession):
            root, *rest = args
            return fn(ExamModel.from_folder(source, root), *rest, **kwargs)
        return fn(source, *args, **kwargs)

    return run
