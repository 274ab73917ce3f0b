"""Outcomes, marts and checks on the hand-made extract, against answers worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from boletim.plans import checks as chk
from boletim.plans import outcomes as out
from boletim.plans.staging import stage
from tests import fixtures as fx


@pytest.fixture(scope="module")
def staged(spark):
    raw = fx.raw_frames(spark)
    return {f"stg_{t}": stage(df, t) for t, df in raw.items()}


@pytest.fixture(scope="module")
def outcomes(staged):
    return out.student_outcomes(staged["stg_avaliacao"], staged["stg_aluno"], staged["stg_turma"])


def test_staging_normalises_ids_and_terms(staged):
    turma = {r.id_aluno for r in staged["stg_turma"].collect()}
    assert fx.hexid("a2") in turma
    terms = sorted((r.bimestre is None) for r in staged["stg_avaliacao"].collect())
    assert terms.count(True) == 1
    codes = [r.disciplina for r in staged["stg_frequencia"].collect()]
    assert codes.count(None) == 1 and "ingles" in codes


def test_outcomes_round_before_comparing(outcomes):
    got = {
        (r.id_aluno, r.resultado_lingua_portuguesa, r.resultado_matematica, r.resultado_ciencias)
        for r in outcomes.collect()
    }
    assert got == {
        (fx.hexid("a1"), "Aprovado", "Aprovado", "Reprovado"),
        (fx.hexid("a2"), "Aprovado", "Reprovado", "Aprovado"),
        (fx.hexid("a3"), "Reprovado", "Reprovado", "Aprovado"),
        (fx.hexid("a6"), "Aprovado", "Reprovado", "Aprovado"),
    }


def _pass(mart, key):
    return {
        getattr(r, key): (
            r.total_alunos,
            r.pct_alunos_aprovados_lingua_portuguesa,
            r.pct_alunos_aprovados_matematica,
            r.pct_alunos_aprovados_ciencias,
        )
        for r in mart.collect()
    }


def test_age_band_mart(outcomes):
    assert _pass(out.pass_rates_by_age_band(outcomes), "faixa_etaria") == {
        "15-17": (3, Decimal("66.67"), Decimal("33.33"), Decimal("66.67")),
        "18+": (1, Decimal("100.00"), Decimal("0.00"), Decimal("100.00")),
    }


def test_neighbourhood_mart_keeps_64_bit_keys(outcomes):
    assert _pass(out.pass_rates_by_neighbourhood(outcomes), "bairro") == {
        fx.BIG_NEGATIVE: (1, Decimal("0.00"), Decimal("0.00"), Decimal("100.00")),
        100: (3, Decimal("100.00"), Decimal("33.33"), Decimal("66.67")),
    }


def test_percent_rounds_exactly(spark):
    from boletim.functions import safe_percent

    row = spark.range(1).select(
        safe_percent(F.lit(23), F.lit(160)).alias("a"),
        safe_percent(F.lit(1), F.lit(32)).alias("b"),
        safe_percent(F.lit(31), F.lit(32)).alias("c"),
        safe_percent(F.lit(1), F.lit(0)).alias("d"),
    ).first()
    assert (row.a, row.b, row.c, row.d) == (Decimal("14.38"), Decimal("3.13"), Decimal("96.88"), None)


def test_period_checks(staged):
    f, t = staged["stg_frequencia"], staged["stg_turma"]
    assert chk.period_order_violations(f).count() == 2
    assert chk.period_sequence_violations(f).count() == 1
    assert chk.year_coherence_violations(f, t).count() == 2


def test_generic_checks_find_one_violation_each(staged):
    expected_ones = {
        "stg_aluno": {("not_null", "bairro"), ("unique", "id_aluno"), ("unique_combination", "id_aluno,id_turma,faixa_etaria,bairro")},
        "stg_escola": {("unique", "bairro")},
        "stg_turma": {("unique", "id_aluno"), ("unique_combination", "ano,id_turma,id_aluno"), ("accepted_values", "ano")},
        "stg_frequencia": {
            ("not_null", "data_fim"),
            ("not_null", "disciplina"),
            ("unique_combination", ",".join(chk.ATTENDANCE_COLUMNS)),
            ("accepted_range", "frequencia"),
            ("relationship", "id_escola"),
            ("relationship", "id_turma"),
            ("expression", "data_fim"),
        },
        "stg_avaliacao": {
            ("not_null", "frequencia"),
            ("not_null", "bimestre"),
            ("accepted_range", "lingua_portuguesa"),
            ("relationship", "id_turma"),
        },
    }
    for model, ones in expected_ones.items():
        report = {(r.verificacao, r.colunas): r.violacoes for r in chk.relation_report(model, staged[model], staged).collect()}
        assert {k for k, v in report.items() if v == 1} == ones, model
        assert all(v == 0 for k, v in report.items() if k not in ones), model


def test_quality_report_has_85_checks(staged, outcomes):
    marts = {
        "mart_resultado_por_faixa_etaria": out.pass_rates_by_age_band(outcomes),
        "mart_resultado_por_bairro": out.pass_rates_by_neighbourhood(outcomes),
    }
    report = chk.quality_report(staged, marts)
    assert report.count() == 85
    states = {r.estado for r in report.collect()}
    assert states <= {"pass", "warn", "error"}


def test_alternative_subject_map_swaps_science_and_mathematics(spark):
    from boletim.plans.staging import SUBJECTS_SWAPPED, assessments_sql

    raw = fx.raw_frames(spark)["avaliacao"]
    swapped = raw.selectExpr(*assessments_sql(raw.schema, SUBJECTS_SWAPPED)).where("bimestre = 3").first()
    assert (swapped.matematica, swapped.ciencias) == (7.0, 6.0)


def test_column_helpers(spark):
    from boletim.functions import default_if_null, flag, recode_keep, recode_strict

    df = spark.createDataFrame([("a", None), ("z", 2)], "code string, n int")
    rows = df.select(
        recode_strict("code", {"a": "A"}).alias("strict"),
        recode_keep("code", {"a": "A"}).alias("keep"),
        default_if_null("n", 0).alias("n"),
        flag(F.col("n") > 1).alias("f"),
    ).collect()
    assert [tuple(r) for r in rows] == [("A", "A", 0, 0), (None, "z", 2, 1)]
