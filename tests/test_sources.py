"""Delimited release files: header by name, BOM, quoting and line numbers."""

from __future__ import annotations

import os
import tempfile

from examstat.sources.raw import read_delimited, read_release


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_header_bom_quotes_and_blank_lines(spark):
    # Invented rows with a byte-order mark, CRLF ends, a doubled quote and a blank line.
    root = tempfile.mkdtemp(prefix="raw-")
    _write(f"{root}/f.txt", '﻿CO_CURSO;NOME;EXTRA\r\n1;"a""b";x\r\n\r\n2;c;y\r\n')
    rows = [r.asDict() for r in read_delimited(spark, f"{root}/f.txt").orderBy("nu_linha").collect()]
    assert [(r["co_curso"], r["nome"], r["nu_linha"]) for r in rows] == [("1", 'a"b', 1), ("2", "c", 2)]


def test_line_numbers_do_not_depend_on_splits(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    lines = ["A;B"] + [f"{i};{'x' * 50}" for i in range(1, 20001)]
    _write(f"{root}/big.txt", "\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("64k", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            df = read_delimited(spark, f"{root}/big.txt")
            got = {int(r["a"]): r["nu_linha"] for r in df.select("a", "nu_linha").collect()}
            assert got == {i: i for i in range(1, 20001)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_release_files_found_at_any_depth(spark):
    # A made-up miniature release: three files with invented rows.
    root = tempfile.mkdtemp(prefix="release-")
    _write(f"{root}/DADOS/exame/microdados_exame_2025_arq1.txt", "CO_CURSO;CO_IES\n10;20\n")
    _write(f"{root}/DADOS/exame/microdados_exame_2025_arq3.txt", "NU_ANO;CO_CURSO\n2025;10\n2025;11\n")
    _write(f"{root}/DADOS/microdados2025_parametros_itens.txt", "NU_ITEM_PROVA_1;PARAMETRO_B\n1;0,5\n")
    found = read_release(spark, root)
    assert found["desempenho"].count() == 2
    assert found["curso_linhas"].columns[:2] == ["co_curso", "co_ies"]


def test_parts_of_a_file_follow_one_another(spark):
    # A made-up release whose performance lines come in three parts, each under the header.
    root = tempfile.mkdtemp(prefix="release-")
    _write(f"{root}/microdados_2025_arq1.txt", "CO_CURSO;CO_IES\n10;20\n")
    _write(f"{root}/microdados2025_parametros_itens.txt", "NU_ITEM_PROVA_1;PARAMETRO_B\n1;0,5\n")
    for part in range(3):
        lines = "".join(f"2025;{part * 4 + i}\n" for i in range(1, 5))
        _write(f"{root}/microdados_2025_arq3.txt/part-0000{part}.txt", f"﻿NU_ANO;CO_CURSO\n{lines}")
    found = read_release(spark, root)["desempenho"].collect()
    assert sorted((r["nu_linha"], int(r["co_curso"])) for r in found) == [(i, i) for i in range(1, 13)]
