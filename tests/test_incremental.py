"""Incremental refresh: batches of later lines rebuild the full load's tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F


from examstat.plans import store as storage
from examstat.plans.load import load_model
from examstat.plans.model import MODEL_TABLES, ExamModel, conform
from examstat.plans.store import StoredModel
from examstat.streaming import incremental
from examstat.streaming.incremental import IncrementalStore


def test_batches_rebuild_the_full_model(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    tables = {t: spark.read.parquet(f"{root}/{t}.parquet")
              for t in ("desempenho", "curso_linhas", "parametros_itens", "perfil_estudante")}
    cuts = {t: df.agg(F.max("nu_linha")).collect()[0][0] // 2 for t, df in tables.items()}

    def half(name, first):
        df = tables[name]
        if name == "perfil_estudante":
            side = F.pmod(F.xxhash64(*df.columns), F.lit(2)) == 0
        else:
            side = F.col("nu_linha") <= cuts[name]
        return df.where(side if first else ~side)

    store = IncrementalStore(spark, tempfile.mkdtemp(prefix="incremental-"), root)
    first = {t: half(t, True) for t in tables}
    second = {t: half(t, False) for t in tables}
    store.apply(first)
    store.apply(second)
    store.apply(first)  # a replayed batch changes nothing
    full = ExamModel.from_folder(spark, root)
    for t in MODEL_TABLES:
        if t == "resposta":
            continue
        got = sorted(tuple(r) for r in store.table(t).collect())
        expected = sorted(tuple(r) for r in conform(full.table(t), t).collect())
        assert got == expected, t


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _cut(spark, root, folder, upto):
    """A copy of the extracts in ``root`` with the lines up to a share of the highest number only."""
    for t in ("desempenho", "curso_linhas", "parametros_itens", "perfil_estudante", *incremental.STATIC_EXTRACTS):
        df = spark.read.parquet(f"{root}/{t}.parquet")
        if t in ("desempenho", "curso_linhas", "parametros_itens"):
            df = df.where(F.col("nu_linha") <= int(upto * df.agg(F.max("nu_linha")).first()[0]))
        df.write.parquet(f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("responses", [False, True])
def test_a_loaded_model_is_taken_over(spark, data_dir, tmp_path, monkeypatch, responses):
    monkeypatch.setattr(storage, "PART_LINES", 200)
    monkeypatch.setattr(incremental, "PART_LINES", 200)
    root, out = f"{data_dir}/odd", str(tmp_path / "store")
    load_model(spark, _cut(spark, root, str(tmp_path / "first"), 0.6), out, responses=responses)
    refresh = incremental.IncrementalStore(spark, out, root)
    batch = {t: spark.read.parquet(f"{root}/{t}.parquet") for t in ("desempenho", "curso_linhas", "parametros_itens")}
    old = StoredModel(spark, out)
    before = _rows(old.table("notas"))
    assert refresh.apply(batch)
    full = load_model(spark, root, str(tmp_path / "full"), responses=responses)
    for t in MODEL_TABLES:
        assert _rows(refresh.table(t)) == _rows(full.table(t)), t
    assert not refresh.apply(batch)  # applied twice, it changes nothing
    # Facts were appended beside the files of the load, and its version can still be read.
    assert set(old.version.tables["notas"]) < set(refresh.model().version.tables["notas"])
    assert _rows(old.table("notas")) == before


def test_only_parts_with_newer_profiles_are_rewritten(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "PART_LINES", 200)
    monkeypatch.setattr(incremental, "PART_LINES", 200)
    root, out = f"{data_dir}/sf0.001", str(tmp_path / "store")
    load_model(spark, root, out)
    refresh = incremental.IncrementalStore(spark, out, root)
    before = refresh.model()
    # Made-up records: a newer one for line 250, an outdated one for line 450.
    records = spark.createDataFrame([(250, "2999-01-01", "M", "77", None, None, None), (450, "1999-01-01", "F", "11", None, None, None)],
                                    "nu_linha bigint, t string, tp_sexo string, nu_idade string, ano_fim_em string, ano_in_grad string, "
                                    "co_turno_grad string").withColumn("atualizado_em", F.col("t").cast("timestamp")).drop("t")
    known = spark.read.parquet(f"{root}/perfil_estudante.parquet").where("nu_linha = 450 AND atualizado_em IS NOT NULL").count()
    assert refresh.apply({"perfil_estudante": records})
    old, new = (set(m.version.tables["estudante"]) for m in (before, refresh.model()))
    assert {p.rsplit("/", 1)[1] for p in old - new} == ({"parte=1"} if known else {"parte=1", "parte=2"})
    changed = set(_rows(refresh.table("estudante"))) - set(_rows(before.table("estudante")))
    assert (250, "M", 77) in {(r[0], r[2], r[3]) for r in changed} and len(changed) == (1 if known else 2)
