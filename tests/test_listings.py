"""Listings, quarantines, estimates and attendance histories, against answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from boletim import jobs
from boletim.plans import outcomes as out
from tests import fixtures as fx


@pytest.fixture(scope="module")
def extract(spark):
    return fx.write_extract(spark, tempfile.mkdtemp(prefix="extract-"))


def test_orphan_rows(spark, extract):
    rows = jobs.orphan_attendance_rows(spark, extract).collect()
    assert [(r.id_escola, r.id_turma, r.escola_orfa, r.aluno_orfa, r.turma_orfa) for r in rows] == [(9, 99, True, False, True)]
    rows = jobs.orphan_assessment_rows(spark, extract).collect()
    assert [(r.id_aluno, r.aluno_orfa, r.turma_orfa) for r in rows] == [(fx.hexid("a5"), False, True)]


def test_out_of_range_values(spark, extract):
    found = {(r.tabela, r.coluna, r.valor) for r in jobs.out_of_range_values(spark, extract).collect()}
    assert found == {("frequencia", "frequencia", 101.0), ("avaliacao", "lingua_portuguesa", 10.2)}


def test_attendance_check_flags(spark, extract):
    flags = [c for c in jobs.attendance_check_flags(spark, extract).columns if c.startswith("ok_")]
    failed = sorted(tuple(f[3:] for f in flags if not r[f]) for r in jobs.attendance_check_flags(spark, extract).collect())
    assert failed == [(), (), ("data_fim",), ("nao_nulo",), ("nao_nulo", "frequencia", "escola", "turma"), *[("unico",)] * 3]


def test_quarantines_hold_rows_with_their_reasons(spark, extract):
    held = {r.id_aluno: r.motivos for r in jobs.quarantine_assessments(spark, extract).collect()}
    assert held == {fx.hexid("a3"): ["nulo"], fx.hexid("a5"): ["turma_orfa"], fx.hexid("a6"): ["nulo", "nota_fora"]}
    assert spark.table("quarantine.avaliacao_aceita").count() == len(fx.AVALIACAO) - 3
    held = {r.id_aluno: r.motivos for r in jobs.quarantine_attendance(spark, extract).collect()}
    assert held == {
        fx.hexid("a2"): ["nulo", "fora_do_intervalo", "escola_orfa", "turma_orfa"],
        fx.hexid("a3"): ["data_fora_de_2000"],
        fx.hexid("a6"): ["nulo"],
    }
    assert spark.table("quarantine.frequencia_aceita").count() == len(fx.FREQUENCIA) - 3


def test_marts_pass_their_checks_and_reconcile(spark, extract):
    report = jobs.check_report_marts(spark, extract).collect()
    assert len(report) == 35 and {(r.violacoes, r.estado) for r in report} == {(0, "pass")}
    columns = ("grupos", "soma_total_alunos", "linhas_resultado", "grupos_fora_de_100", "ok")
    assert [tuple(r[c] for c in columns) for r in jobs.mart_reconciliation(spark, extract).collect()] == [(2, 4, 4, 0, True)] * 2
    outcomes = jobs.student_outcomes(spark, extract)
    short = out.pass_rates_by_age_band(outcomes).where("faixa_etaria = '18+'")
    assert not out.mart_reconciliation(outcomes, {"short": short}).first().ok


def test_largest_neighbourhoods_and_estimates(spark, extract):
    best = jobs.top_neighbourhoods_by_outcomes(spark, extract).collect()
    assert [(r.posicao, r.bairro, r.total_alunos) for r in best] == [(1, 100, 3), (2, fx.BIG_NEGATIVE, 1)]
    best = jobs.approx_top_neighbourhoods_by_students(spark, extract).collect()
    assert [(r.posicao, r.bairro, r.alunos_estimados) for r in best] == [(1, 100, 5.0), (2, fx.BIG_NEGATIVE, 1.0)]
    medians = {r.disciplina: (r.linhas, r.mediana) for r in jobs.approx_attendance_median_by_subject(spark, extract).collect()}
    assert medians == {"lingua_portuguesa": (4, 90.0), "ciencias": (1, 80.0), "ingles": (1, 70.0), "matematica": (1, 60.0)}
