"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value).hex()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=sort_key)


def duck_rows(sql: str, folder: str, tables=("aluno", "escola", "turma", "frequencia", "avaliacao")) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (a, e)
            elif isinstance(x, datetime.date) and isinstance(y, datetime.date):
                assert x == y, (a, e)
            else:
                assert x == y, (a, e)
