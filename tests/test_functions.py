"""Parsing, trimming, title case and code decoding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from examstat.functions import blank_to_null, booklet_code, parse_double, parse_long, region_name, state_name, title_case


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_decimal_comma_and_dot(spark):
    got = _one(spark, parse_double, ["-3,655", "007", "+7", ".5", "5.", "1.5e3", " \t2,5 "])
    assert got == [-3.655, 7.0, 7.0, 0.5, 5.0, 1500.0, 2.5]


def test_malformed_numbers_are_null(spark):
    got = _one(spark, parse_double, ["", ".", ",", "NA", "1,234.5", "1e3", "NaN", "1.5d", "inf", None, "  "])
    assert got == [None] * 11


def test_integers_accept_zero_fractions_only(spark):
    got = _one(spark, parse_long, ["3.0", "3,0", "3.5", "007", "-12", "1.5e3", "x", "99999999999999999999"])
    assert got == [3, 3, None, 7, -12, 1500, None, None]


def test_booklet_defaults_to_one(spark):
    assert _one(spark, booklet_code, ["", None, "0", " 2 ", "3", "abc"]) == [1, 1, 1, 2, 3, 1]


def test_blank_to_null_strips_unicode_space(spark):
    assert _one(spark, blank_to_null, [" 555 ", "\t555 ", " ", "", None]) == ["555", "555", None, None, None]


def test_title_case_capitalises_after_any_non_letter(spark):
    got = _one(spark, title_case, ["SANTA BÁRBARA D'OESTE", "EMBU-GUAÇU", "RIO DE JANEIRO", "são joão"])
    assert got == ["Santa Bárbara D'Oeste", "Embu-Guaçu", "Rio De Janeiro", "São João"]


@pytest.mark.parametrize("code,name", [(11, "Rondônia"), (53, "Distrito Federal"), (99, "UF 99"), (0, "UF 0")])
def test_state_names(spark, code, name):
    assert _one(spark, state_name, [code], "bigint") == [name]


def test_unknown_region_falls_back(spark):
    assert _one(spark, region_name, [1, 5, 9, None], "bigint") == ["Norte", "Centro-Oeste", "Centro-Oeste",
                                                                   "Centro-Oeste"]
