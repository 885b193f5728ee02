"""Every query with a SQL statement of its result matches that statement.

The statements restate the build rules in DuckDB SQL over the same raw
extracts.  They run on the small scale and on the odd tables (nulls, repeated
rows, repeated keys).
"""

from __future__ import annotations

import importlib

import pytest

from compare import assert_same
from examstat.plans.model import ExamModel

MODULES = ["dashboard", "normalize", "scores", "items", "quality"]


def _cases():
    for name in MODULES:
        sql_mod = importlib.import_module(f"examstat.plans.{name}_sql")
        for const in sorted(dir(sql_mod)):
            if const.endswith("_SQL"):
                yield name, const[:-4].lower(), const


CASES = list(_cases())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def model(spark, folder):
    return ExamModel.from_folder(spark, folder)


@pytest.mark.parametrize("module,query,const", CASES, ids=[c[1] for c in CASES])
def test_query_matches_statement(model, folder, module, query, const):
    fn = getattr(importlib.import_module(f"examstat.plans.{module}"), query)
    sql = getattr(importlib.import_module(f"examstat.plans.{module}_sql"), const)
    assert_same(fn(model), folder, sql)


def test_every_statement_has_a_query():
    for module, query, _ in CASES:
        assert hasattr(importlib.import_module(f"examstat.plans.{module}"), query), query
