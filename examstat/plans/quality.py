"""Integrity checks of the model and audits of the raw extracts.

Parquet tables do not enforce keys, NOT NULL or CHECK rules, so each declared
rule runs as a job that counts its violations.  Rules are batched: all
NOT NULL and domain rules of a table share one aggregate pass, and all rules
about one key share another, which counts each value in the table that owns
the key and in those that refer to it.  Values are counted before the shuffle,
so a course that holds a third of all students is one row per task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examstat.functions import REGION_NAMES, STATE_NAMES, parse_long, strip_ws
from examstat.plans.model import MODEL_TABLES, Model, lookup, model_query

# Declared NOT NULL columns, including every one-column primary key and the
# key columns of the two bridges.
NOT_NULL_RULES = [
    ("uf", "co_uf"), ("uf", "nome"), ("uf", "regiao"),
    ("municipio", "co_municipio"), ("municipio", "nome"), ("municipio", "co_uf"),
    ("ies", "co_ies"),
    ("curso", "co_curso"), ("curso", "co_ies"), ("curso", "co_municipio"),
    ("caderno", "co_caderno"), ("item_prova", "co_item"), ("notas", "co_nota"), ("vetores", "co_vetor"),
    ("estudante", "co_estudante"), ("estudante", "co_curso"), ("estudante", "co_caderno"),
    ("estudante", "co_nota"), ("estudante", "co_vetor"),
    ("composicao", "co_caderno"), ("composicao", "co_item"),
    ("resposta", "co_vetor"), ("resposta", "co_item"),
]

# Primary keys and the two one-to-one links that must be unique.
UNIQUE_RULES = [
    ("uf", ["co_uf"]), ("municipio", ["co_municipio"]), ("ies", ["co_ies"]), ("curso", ["co_curso"]),
    ("caderno", ["co_caderno"]), ("item_prova", ["co_item"]), ("notas", ["co_nota"]),
    ("vetores", ["co_vetor"]), ("estudante", ["co_estudante"]), ("estudante", ["co_nota"]),
    ("estudante", ["co_vetor"]), ("composicao", ["co_caderno", "co_item"]),
    ("resposta", ["co_vetor", "co_item"]),
]

# Foreign keys: (child table, column, parent table, parent key).
FK_RULES = [
    ("municipio", "co_uf", "uf", "co_uf"), ("curso", "co_ies", "ies", "co_ies"),
    ("curso", "co_municipio", "municipio", "co_municipio"), ("estudante", "co_curso", "curso", "co_curso"),
    ("estudante", "co_caderno", "caderno", "co_caderno"), ("estudante", "co_nota", "notas", "co_nota"),
    ("estudante", "co_vetor", "vetores", "co_vetor"), ("composicao", "co_caderno", "caderno", "co_caderno"),
    ("composicao", "co_item", "item_prova", "co_item"), ("resposta", "co_vetor", "vetores", "co_vetor"),
    ("resposta", "co_item", "item_prova", "co_item"),
]

# Domain rules: (table, column, allowed values); NULL passes.
DOMAIN_RULES = [
    ("uf", "regiao", list(REGION_NAMES.values())),
    ("item_prova", "item_mantido", [0, 1]),
    ("resposta", "acerto", [0, 1]),
]

# Rule kinds whose violations stop a strict load before it writes.
BLOCKING_KINDS = ("not_null", "unique", "domain")

# Words of 64 bits in which the items of one owner are told apart.
KEY_WORDS = 4

# Profile records that one task compares, about.
TASK_PROFILES = 100_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _violations(rows: DataFrame, rules: list[tuple[str, str, Column, Column]]) -> DataFrame:
    """One row per rule (table, name, condition, weight): the weight of the rows that meet its condition."""
    sums = rows.agg(*[F.coalesce(F.sum(F.when(broken, weight)), F.lit(0)).cast("bigint").alias(f"r{i}")
                      for i, (_, _, broken, weight) in enumerate(rules)])
    stack = ", ".join(f"'{table}', '{name}', r{i}" for i, (table, name, _, _) in enumerate(rules))
    return sums.selectExpr(f"stack({len(rules)}, {stack}) AS (tabela, regra, n_violacoes)")


def _key_violations(tables: dict[str, DataFrame], columns: list[tuple[str, str]]) -> DataFrame:
    """Uniqueness and reference rules of a key: its own column first, then those that refer to it."""
    values = _union([tables[table].select(F.col(col).alias("value"), *[F.lit(int(i == k)).alias(f"n{k}") for k in range(len(columns))])
                     for i, (table, col) in enumerate(columns)])
    counts = (values.where(F.col("value").isNotNull()).groupBy("value")
              .agg(*[F.sum(f"n{k}").alias(f"n{k}") for k in range(len(columns))]))
    rules = [(table, f"unique:{table}.{col}", F.col(f"n{k}") > 1, F.col(f"n{k}"))
             for k, (table, col) in enumerate(columns) if (table, [col]) in UNIQUE_RULES]
    rules += [(table, f"fk:{table}.{col}", F.col("n0") == 0, F.col(f"n{k}"))
              for k, (table, col) in enumerate(columns) if k]
    return _violations(counts, rules)


def _repeated_keys(rows: DataFrame, table: str, keys: list[str]) -> DataFrame:
    rows = rows.dropna(subset=keys)
    if len(keys) > 1:
        rows = _of_doubtful_owners(rows, *keys)
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return _violations(groups, [(table, f"unique:{table}.{','.join(keys)}", F.col("n") > 1, F.col("n"))])


def _of_doubtful_owners(rows: DataFrame, owner: str, member: str) -> DataFrame:
    """``rows`` without those of owners whose whole-numbered members surely all differ.

    Each member sets one bit of its owner; where there are as many bits as
    rows, no member came twice.  So a table with many rows for each owner is
    reduced to one row per owner before the shuffle.
    """
    slot, none = F.pmod(F.col(member), F.lit(64 * KEY_WORDS)), F.lit(0).cast("bigint")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (slot % 64).cast("int"))
    words = [F.bit_or(F.when(slot.between(64 * i, 64 * i + 63), bit).otherwise(none)).alias(f"w{i}") for i in range(KEY_WORDS)]
    bits = reduce(lambda a, b: a + b, [F.bit_count(f"w{i}") for i in range(KEY_WORDS)])
    doubtful = rows.groupBy(owner).agg(F.count(F.lit(1)).alias("n"), *words).where(F.col("n") > bits)
    return rows.join(lookup(doubtful.select(owner)), owner, "left_semi")


def integrity_report(tables: dict[str, DataFrame], stub_courses: DataFrame | None = None) -> DataFrame:
    """``(tabela, regra, n_violacoes)`` for every declared rule, zeros included (see :func:`rule_counts`)."""
    return _union([count() for count in rule_counts(tables, stub_courses)])


def rule_counts(tables: dict[str, DataFrame], stub_courses: DataFrame | None = None) -> list[Callable[[], DataFrame]]:
    """Functions that each give the violations of the rules that share a pass.

    ``stub_courses`` (a ``co_curso`` column) names placeholder courses, which
    are exempt from the course table's NOT NULL rules.
    """
    if stub_courses is not None:
        tables = dict(tables)
        real = tables["curso"].join(stub_courses.select("co_curso"), "co_curso", "left_anti")
        not_null_tables = {**tables, "curso": real}
    else:
        not_null_tables = tables
    per_table: dict[str, list] = {}
    for table, col in NOT_NULL_RULES:
        per_table.setdefault(table, []).append((table, f"not_null:{table}.{col}", F.col(col).isNull(), F.lit(1)))
    for table, col, allowed in DOMAIN_RULES:
        per_table.setdefault(table, []).append((table, f"domain:{table}.{col}", ~F.col(col).isin(allowed), F.lit(1)))
    parts = [partial(_violations, not_null_tables[table], rules) for table, rules in per_table.items()]
    references: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for child, col, parent, key in FK_RULES:
        references.setdefault((parent, key), []).append((child, col))
    parts += [partial(_key_violations, tables, [owner, *children]) for owner, children in references.items()]
    counted = {column for owner, children in references.items() for column in (owner, *children)}
    parts += [partial(_repeated_keys, tables[table], table, keys) for table, keys in UNIQUE_RULES
              if len(keys) > 1 or (table, keys[0]) not in counted]
    return parts


@model_query
def check_model_integrity(m: Model) -> DataFrame:
    """Violation counts of every declared rule over the model, answers included."""
    return integrity_report({t: m.table(t) for t in MODEL_TABLES})


# Columns each raw extract must provide to the load, in order.
REQUIRED_COLUMNS = {
    "curso_linhas": ["co_curso", "co_ies", "co_munic_curso", "co_uf_curso", "co_regiao_curso",
                     "co_categad", "co_orgacad"],
    "desempenho": ["nu_ano", "co_curso", "co_caderno", "nu_item", "nu_item_x", "nu_item_z",
                   "qt_acerto_area_1", "qt_acerto_area_2", "qt_acerto_area_3", "qt_acerto_area_4",
                   "qt_acerto_area_5", "proficiencia", "nt_ger", "per_acerto_enare", "ds_vt_gab_obj",
                   "ds_vt_ace_obj", "ds_vt_esc_obj", "tp_pr_ger"],
    "parametros_itens": ["nu_item_prova_1", "nu_item_prova_2", "outfit", "infit", "cor_bisserial",
                         "parametro_b", "item_mantido"],
}


def validate_extract(name: str, df: DataFrame, required: list[str]) -> DataFrame:
    """Missing required columns (case-insensitive) and the line count of one extract."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in required if c.lower() not in present]
    columns = df.sparkSession.createDataFrame(
        [(name, "colunas", ",".join(required), ",".join(missing), not missing)],
        "fonte string, regra string, esperado string, obtido string, ok boolean")
    lines = df.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(name).alias("fonte"), F.lit("linhas").alias("regra"), F.lit(None).cast("string").alias("esperado"),
        F.col("n").cast("string").alias("obtido"), F.lit(True).alias("ok"))
    return columns.unionByName(lines)


@model_query
def validate_raw_extract(m: Model) -> DataFrame:
    """Required columns and line counts of the three main extracts."""
    return _union([validate_extract(name, m.raw[name], cols) for name, cols in REQUIRED_COLUMNS.items()])


@model_query
def unknown_codes_report(m: Model) -> DataFrame:
    """Raw lines the load silently defaults or drops, per reason (zeros included)."""
    courses = m.raw["curso_linhas"].select(
        parse_long("co_curso").alias("c"), parse_long("co_uf_curso").alias("u"),
        parse_long("co_regiao_curso").alias("r"))
    has_course = F.col("c").isNotNull()
    course_counts = courses.agg(
        F.count(F.when(~has_course, F.lit(1))).alias("curso_nulo_cursos"),
        F.count(F.when(has_course & (F.col("u").isNull() | ~F.col("u").isin(list(STATE_NAMES))), F.lit(1)))
        .alias("uf_desconhecida"),
        F.count(F.when(has_course & (F.col("r").isNull() | ~F.col("r").isin(list(REGION_NAMES))), F.lit(1)))
        .alias("regiao_desconhecida"))
    booklets = m.composicao.select("co_caderno").distinct().withColumn("_has_items", F.lit(True))
    lines = m.lines.select("co_curso", "co_caderno_lido", "co_caderno").join(booklets, "co_caderno", "left")
    line_counts = lines.agg(
        F.count(F.when(F.col("co_curso").isNull(), F.lit(1))).alias("curso_nulo_desempenho"),
        F.count(F.when(F.coalesce(F.col("co_caderno_lido"), F.lit(0)) == 0, F.lit(1))).alias("caderno_padrao"),
        F.count(F.when(F.col("_has_items").isNull(), F.lit(1))).alias("caderno_sem_itens"))
    rules = ["curso_nulo_cursos", "uf_desconhecida", "regiao_desconhecida"]
    rules2 = ["curso_nulo_desempenho", "caderno_padrao", "caderno_sem_itens"]

    def long_form(df, names):
        stack = ", ".join(f"'{n}', {n}" for n in names)
        return df.selectExpr(f"stack({len(names)}, {stack}) AS (regra, n_linhas)")

    return long_form(course_counts, rules).unionByName(long_form(line_counts, rules2)).select(
        "regra", F.col("n_linhas").cast("bigint"))


@model_query
def duplicate_performance_lines(m: Model) -> DataFrame:
    """Groups of performance lines equal in every raw column but the line number."""
    raw = m.raw["desempenho"]
    cols = [c for c in raw.columns if c != "nu_linha"]
    return (raw.groupBy(*cols)
            .agg(F.min("nu_linha").alias("primeira_linha"), F.count(F.lit(1)).alias("n_linhas"),
                 F.sort_array(F.collect_list("nu_linha")).alias("linhas"))
            .where(F.col("n_linhas") >= 2)
            .select("primeira_linha", "n_linhas", "linhas"))


@model_query
def course_attribute_conflicts(m: Model) -> DataFrame:
    """Courses whose lines disagree on institution or municipality, with the kept pair.

    Two partial aggregates: first per (course, institution, municipality)
    variant, then per course, so a course with many lines shuffles one row per
    variant and map task.
    """
    variants = (m.course_variants.groupBy("co_curso", "co_ies", "co_municipio")
                .agg(F.sum("n_linhas").alias("n"), F.min("nu_linha").alias("first")))
    per_course = variants.groupBy("co_curso").agg(
        F.sum("n").cast("bigint").alias("n_linhas"), F.count(F.lit(1)).alias("n_variantes"),
        F.min_by("co_ies", "first").alias("co_ies_mantido"),
        F.min_by("co_municipio", "first").alias("co_municipio_mantido"))
    return per_course.where(F.col("n_variantes") >= 2)


@model_query
def vector_consistency_check(m: Model) -> DataFrame:
    """Students whose key, correctness and choice strings disagree.

    A position disagrees when "correct" in the correctness string differs
    from "the choice equals the key and is a letter A-E".  Positions are
    compared up to the shortest string, with a higher-order function per row.
    """
    rows = m.student_vectors().where(F.length("ds_vt_esc_obj") > 0)
    gab, ace, esc = F.col("ds_vt_gab_obj"), F.col("ds_vt_ace_obj"), F.col("ds_vt_esc_obj")
    shortest = F.least(F.length(gab), F.length(ace), F.length(esc))

    def differs(p):
        e = F.substring(esc, p, 1)
        says_right = F.substring(ace, p, 1) == F.lit("1")
        is_right = (e == F.substring(gab, p, 1)) & e.isin("A", "B", "C", "D", "E")
        return F.when(says_right != is_right, F.lit(1)).otherwise(F.lit(0))

    n_div = F.when(shortest >= 1, F.aggregate(F.sequence(F.lit(1), shortest), F.lit(0),
                                              lambda acc, p: acc + differs(p))).otherwise(F.lit(0))
    out = rows.select("co_estudante", F.length(gab).cast("bigint").alias("len_gab"),
                      F.length(ace).cast("bigint").alias("len_ace"), F.length(esc).cast("bigint").alias("len_esc"),
                      n_div.cast("bigint").alias("n_divergencias"))
    unequal = (F.col("len_gab") != F.col("len_ace")) | (F.col("len_ace") != F.col("len_esc"))
    return out.where(unequal | (F.col("n_divergencias") > 0))


@model_query
def booklet_key_check(m: Model) -> DataFrame:
    """Booklets whose candidates carry more than one answer-key string."""
    keys = (m.student_vectors(keyed=False).where(F.length("ds_vt_gab_obj") > 0)
            .groupBy("co_caderno", "ds_vt_gab_obj").agg(F.count(F.lit(1)).alias("n")))
    return (keys.groupBy("co_caderno")
            .agg(F.count(F.lit(1)).alias("n_chaves"), F.sum("n").cast("bigint").alias("n_estudantes"))
            .where(F.col("n_chaves") >= 2))


@model_query
def score_consistency_check(m: Model) -> DataFrame:
    """Score rows whose area hit counts disagree with the percentage correct.

    Expected percentage = 100 x hits / number of kept items; rows more than
    0.05 points away are reported.
    """
    kept = m.item_prova.where(F.col("item_mantido") == 1).count()
    areas = [F.col(f"qt_acerto_a_{i}") for i in range(1, 6)]
    complete = reduce(lambda a, b: a & b, [a.isNotNull() for a in areas]) & F.col("per_acerto_enare").isNotNull()
    hits = reduce(lambda a, b: a + b, areas)
    expected = F.try_divide(F.lit(100.0) * hits, F.lit(kept))
    rows = m.notas.where(complete).select("co_nota", hits.cast("bigint").alias("acertos"), "per_acerto_enare",
                                          expected.alias("esperado"))
    return rows.where(F.abs(F.col("per_acerto_enare") - F.col("esperado")) > F.lit(0.05))


@model_query
def profile_correction_audit(m: Model) -> DataFrame:
    """Candidates with several distinct profile records and what the corrections changed."""
    # Records of a candidate meet first, so they are compared and counted where they are.
    profiles = m.raw["perfil_estudante"]
    tasks = max(2, -(-profiles.count() // TASK_PROFILES))
    records = profiles.where(F.col("nu_linha").isNotNull()).repartition(tasks, "nu_linha").distinct()
    typed = records.select("nu_linha", "atualizado_em", F.upper(strip_ws("tp_sexo")).alias("sexo"), parse_long("nu_idade").alias("idade"))

    def varies(value: str) -> Column:
        some_null = F.count(value).between(1, F.count(F.lit(1)) - 1)
        return some_null | F.coalesce(F.min(value) < F.max(value), F.lit(False))

    return (typed.groupBy("nu_linha")
            .agg(F.count(F.lit(1)).alias("n_registros"), F.max("atualizado_em").alias("ultima"),
                 varies("sexo").alias("mudou_sexo"), varies("idade").alias("mudou_idade"))
            .where(F.col("n_registros") >= 2))


@model_query
def identical_answer_groups(m: Model) -> DataFrame:
    """Students of one course sharing an identical choice string (copying screen)."""
    rows = m.student_vectors().where(F.col("co_curso").isNotNull() & (F.length("ds_vt_esc_obj") > 0))
    return (rows.groupBy("co_curso", "ds_vt_esc_obj")
            .agg(F.count(F.lit(1)).alias("n_estudantes"), F.min("co_estudante").alias("primeiro"),
                 F.sort_array(F.collect_list("co_estudante")).alias("estudantes"))
            .where(F.col("n_estudantes") >= 2))
