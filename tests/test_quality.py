"""Check grading at threshold boundaries and violation units."""

from __future__ import annotations

import pytest

from boletim import jobs
from boletim.operators.quality import Check, check_report
from boletim.plans.checks import accepted_range, not_null, unique, unique_combination


@pytest.mark.parametrize("nulls,state", [(0, "pass"), (1, "pass"), (10, "pass"), (11, "warn"), (1000, "warn"), (1001, "error")])
def test_not_null_thresholds(spark, nulls, state):
    df = spark.range(1200).selectExpr(f"CASE WHEN id < {nulls} THEN NULL ELSE id END AS x")
    row = check_report(df, [not_null("x")]).first()
    assert (row.violacoes, row.estado) == (nulls, state)


def test_other_kinds_error_on_one(spark):
    df = spark.createDataFrame([(1, 5.0), (1, 11.0), (2, None)], "k bigint, v double")
    rows = {r.verificacao: (r.violacoes, r.estado) for r in check_report(df, [unique("k"), accepted_range("v", 0, 10)]).collect()}
    assert rows == {"unique": (1, "error"), "accepted_range": (1, "error")}


def test_unique_combination_counts_keys_and_groups_nulls(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), (None, 1), (2, 2)], "a bigint, b bigint")
    assert check_report(df, [unique_combination("a", "b")]).first().violacoes == 1


def test_relationship_skips_null_keys(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (2,)], "k bigint")
    parent = spark.createDataFrame([(1,), (None,)], "k bigint")
    check = Check("relationship", ("k",), parent="p", parent_column="k")
    assert check_report(child, [check], {"p": parent}).first().violacoes == 2


def test_quality_report_reads_attendance_twice(spark, data_root):
    folder = f"{data_root}/sf0.001"
    report = jobs.quality_report(spark, folder)
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    # Once here, and once for the stored periods.
    assert sum("Relation [" in line and "data_inicio" in line for line in plan.splitlines()) == 1
    rows = [tuple(r)[1:] for r in report.where("modelo = 'stg_frequencia'").collect()]
    assert len(rows) == 18 and report.count() == 85
    assert set(map(tuple, jobs.check_report_frequencia(spark, folder).collect())) <= set(rows)
