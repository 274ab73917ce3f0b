"""Exploration jobs against pandas computations of the same definitions."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from boletim import jobs
from boletim.plans import exploration as ex


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _raw(folder, table):
    return pd.read_parquet(f"{folder}/{table}.parquet")


def _clean_pandas(folder):
    raw = _raw(folder, "avaliacao")
    raw["id_aluno"] = raw["id_aluno"].map(lambda b: None if b is None else bytes(b))
    raw = raw.drop_duplicates().drop(columns=["disciplina_3"])
    for c in ("disciplina_1", "disciplina_2", "disciplina_4", "frequencia"):
        raw[c] = raw[c].fillna(raw[c].median())
    return raw.rename(columns={"disciplina_1": "lingua_portuguesa", "disciplina_2": "ciencias", "disciplina_4": "matematica"})


def test_clean_assessments(spark, folder):
    got = jobs.clean_assessments(spark, folder).toPandas()
    want = _clean_pandas(folder)
    assert len(got) == len(want)
    for c in ("lingua_portuguesa", "ciencias", "matematica", "frequencia"):
        assert got[c].isna().sum() == 0
        assert np.isclose(got[c].sum(), want[c].sum())


def test_grade_matrix_sums(spark, folder):
    got = jobs.grade_matrix(spark, folder).toPandas()
    assert len(got) == 15
    clean = _clean_pandas(folder)
    students = _raw(folder, "aluno").dropna()
    students["id_aluno"] = students["id_aluno"].map(lambda b: None if b is None else bytes(b))
    merged = clean.merge(students[["id_aluno", "id_turma", "faixa_etaria"]], on=["id_aluno", "id_turma"])
    v = merged["matematica"]
    q1, q2, q3 = np.percentile(clean["matematica"], [25, 50, 75])
    merged["cat"] = np.select([v <= q1, v <= q2, v <= q3], [0, 1, 2], 3)
    row = got[(got.disciplina == "matematica") & (got.faixa_etaria == "15-17")].iloc[0]
    sub = merged[(merged.faixa_etaria == "15-17")]
    if len(sub):
        assert np.isclose(row["muito_abaixo_da_media"], sub[sub.cat == 0]["matematica"].sum())
        assert np.isclose(row["muito_acima_da_media"], sub[sub.cat == 3]["matematica"].sum())


def test_profile_counts_every_copy(spark, folder):
    got = jobs.profile_tables(spark, folder).toPandas()
    raw = _raw(folder, "aluno")
    raw["id_aluno"] = raw["id_aluno"].map(lambda b: None if b is None else bytes(b))
    dup = int(raw.duplicated(keep=False).sum())
    rows = got[got.tabela == "aluno"].set_index("coluna")
    assert (rows["linhas_duplicadas"] == dup).all()
    assert (rows["linhas"] == len(raw)).all()
    assert rows.loc["bairro", "nulos"] == raw["bairro"].isna().sum()


def test_approximate_jobs_hold_their_bounds(spark, folder):
    clean = _clean_pandas(folder)
    got = jobs.approx_grade_quartiles(spark, folder).toPandas().set_index("disciplina")
    for c in (*ex.CLEAN_GRADES, "frequencia"):
        v = np.sort(clean[c].to_numpy())
        n = len(v)
        for col, p in (("q1", 0.25), ("mediana", 0.5), ("q3", 0.75)):
            lo, hi = np.searchsorted(v, got.loc[c, col], "left"), np.searchsorted(v, got.loc[c, col], "right")
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
    est = jobs.approx_distinct_students_by_school(spark, folder).toPandas()
    exact = jobs.attendance_by_school(spark, folder).toPandas().set_index("id_escola")
    for r in est.itertuples():
        assert abs(r.alunos_estimados - exact.loc[r.id_escola, "alunos"]) <= 0.05 * exact.loc[r.id_escola, "alunos"]
