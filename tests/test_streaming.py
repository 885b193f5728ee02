"""Streaming jobs: results equal the batch queries, restarts neither lose nor repeat."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from examstat.plans import dashboard
from examstat.plans.model import ExamModel
from examstat.plans.store import Store, StoredModel
from examstat.streaming.jobs import line_problems, start_profile_upsert, start_quarantine, start_region_scores


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


def _arrive(spark, folder, table, pieces, target=None):
    target = target or tempfile.mkdtemp(prefix="arrivals-")
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    for i in range(pieces):
        part = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(pieces)) == i)
        part.write.mode("append").parquet(target)
    return target


def test_region_scores_survive_a_restart(spark, folder):
    arrivals = tempfile.mkdtemp(prefix="arrivals-")
    store = tempfile.mkdtemp(prefix="store-")
    df = spark.read.parquet(f"{folder}/desempenho.parquet")
    first = df.where(F.col("nu_linha") % 3 == 0)
    first.write.mode("append").parquet(arrivals)
    start_region_scores(spark, arrivals, folder, store)
    # Run again on the same files (a restart): nothing is counted twice.
    start_region_scores(spark, arrivals, folder, store)
    df.where(F.col("nu_linha") % 3 != 0).write.mode("append").parquet(arrivals)
    start_region_scores(spark, arrivals, folder, store)
    got = sorted(tuple(r) for r in Store(spark, store).read("current").collect())
    expected = sorted(tuple(r) for r in dashboard.proficiency_by_region(ExamModel.from_folder(spark, folder)).collect())
    assert got == expected


def test_profile_upsert_equals_batch_merge(spark, folder):
    arrivals = _arrive(spark, folder, "perfil_estudante", 3)
    store = tempfile.mkdtemp(prefix="store-")
    start_profile_upsert(spark, arrivals, folder, store)
    start_profile_upsert(spark, arrivals, folder, store)
    got = sorted(tuple(r) for r in StoredModel(spark, store).table("estudante").collect())
    expected = sorted(tuple(r) for r in ExamModel.from_folder(spark, folder).estudante.collect())
    assert got == expected


def test_quarantine_equals_batch_validation(spark, folder):
    arrivals = _arrive(spark, folder, "desempenho", 2)
    store = tempfile.mkdtemp(prefix="store-")
    start_quarantine(spark, arrivals, folder, store)
    raw = spark.read.parquet(f"{folder}/desempenho.parquet")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{store}/quarantine").collect())
    assert got == sorted(tuple(r) for r in line_problems(raw).collect())
    accepted = spark.read.parquet(f"{store}/accepted").count()
    flagged = line_problems(raw).select("nu_linha").distinct().count()
    assert accepted + flagged == raw.count()


def test_item_rates_equal_batch_rates(spark, folder):
    from examstat.plans import items
    from examstat.streaming.jobs import start_item_rates

    arrivals = _arrive(spark, folder, "desempenho", 3)
    store = tempfile.mkdtemp(prefix="store-")
    start_item_rates(spark, arrivals, folder, store)
    got = sorted(tuple(r) for r in Store(spark, store).read("current")
                 .select("co_item", "n_respostas", "n_acertos", "n_com_acerto", "p_acerto").collect())
    expected = sorted(tuple(r) for r in items.item_correct_rates(ExamModel.from_folder(spark, folder)).collect())
    assert got == expected
