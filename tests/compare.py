"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math

import duckdb

RAW_TABLES = (
    "desempenho", "curso_linhas", "perfil_estudante", "curso_cadastro",
    "parametros_itens", "planilha_municipios", "municipio_idh",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def _row_close(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    def key(r):
        return tuple((x is None, str(type(x)), round(x, digits) if isinstance(x, float) else
                      (x if x is not None else 0)) for x in r)
    return sorted(out, key=key)


def assert_same(spark_df, root: str, sql: str, digits: int = 6, ordered: bool = False):
    cols, expected = duckdb_rows(root, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        assert [tuple(_norm(v, digits) for v in r) for r in got] == \
               [tuple(_norm(v, digits) for v in r) for r in expected]
    else:
        a, b = normalise(got, digits), normalise(expected, digits)
        assert len(a) == len(b), (len(a), len(b))
        diff = [(x, y) for x, y in zip(a, b) if not _row_close(x, y)]
        assert not diff, diff[:5]
