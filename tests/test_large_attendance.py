"""Attendance too large to be joined or grouped as a whole: what is shuffled, and the same answers either way."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from boletim import jobs, session
from boletim.operators import quality
from boletim.plans import anomalies as an
from boletim.plans import checks as chk
from boletim.plans import incremental as inc
from boletim.streaming import jobs as sj
from tests import fixtures as fx
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def extract(spark):
    return fx.write_extract(spark, tempfile.mkdtemp(prefix="extract-"))


@pytest.fixture
def no_small_tables(spark):
    """Spark takes no table for small by itself, as with large extracts."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_stay_in_place_when_orphans_are_sought(spark, extract, no_small_tables):
    plan = plan_of(jobs.orphan_attendance_rows(spark, extract))
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


@pytest.fixture
def looked_up(monkeypatch):
    """Plans of all tables that are looked up."""
    plans, lookup = [], quality.lookup
    monkeypatch.setattr(quality, "lookup", lambda df: plans.append(plan_of(df)) or lookup(df))
    return plans


def test_keys_are_made_distinct_before_their_parents_are_sought(spark, extract, looked_up):
    jobs.orphan_attendance_rows(spark, extract)
    assert len(looked_up) == 3
    assert all(-1 < plan.find("Join") < plan.find("HashAggregate") for plan in looked_up)


def test_hashes_are_not_held_in_a_table_of_counts(spark, extract, looked_up):
    jobs.duplicate_attendance_rows(spark, extract)
    assert len(looked_up) == 1 and "HashAggregate" not in looked_up[0]


def test_a_shared_hash_is_found_once(spark):
    rows = spark.createDataFrame([(None, 1)] * 3 + [(2, 2)] * 2 + [(3, 3), (None, 4)], "a bigint, b bigint")
    expected = rows.distinct().where("b < 3").selectExpr("xxhash64(a, b) AS h")
    assert_same_rows(rows_of(quality.repeated_hashes(rows, ["a", "b"], "h")), rows_of(expected))


#: Jobs that look up keys or repeated records.
LOOKING_UP = [
    "orphan_attendance_rows",
    "failing_records",
    "quality_report",
    "repair_attendance_classes",
    "attendance_check_flags",
    "merge_attendance_corrections",
    "quarantine_attendance",
    "check_report_frequencia",
    "attendance_rate_conflicts",
    "duplicate_attendance_rows",
    "attendance_by_subject",
]


@pytest.mark.parametrize("name", LOOKING_UP)
def test_same_answer_when_too_many_keys_are_looked_up(spark, extract, monkeypatch, name):
    expected = rows_of(getattr(jobs, name)(spark, extract))
    monkeypatch.setattr(session, "LOOKUP_BYTES", 0)
    assert_same_rows(rows_of(getattr(jobs, name)(spark, extract)), expected)


@pytest.mark.parametrize(
    "find", [an.duplicate_attendance_rows, an.attendance_rate_conflicts, lambda rows: inc.latest_rates(rows, "data_fim"), sj.first_arrivals]
)
def test_only_repeated_records_are_grouped(spark, extract, no_small_tables, find):
    plan = plan_of(find(jobs.staged(spark, extract, "frequencia")))
    assert "LeftSemi, BuildRight" in plan


def test_quality_report_shuffles_few_rows_of_attendance(spark, data_root, monkeypatch):
    stored, cut = [], chk.cut_lineage
    monkeypatch.setattr(chk, "cut_lineage", lambda df: stored.append(cut(df)) or stored[-1])
    jobs.quality_report(spark, f"{data_root}/sf0.001")
    periods = jobs.staged(spark, f"{data_root}/sf0.001", "frequencia").select("id_aluno", "id_turma", "data_inicio", "data_fim").distinct()
    assert len(stored) == 1 and 2 * stored[0].count() < periods.count()


@pytest.mark.parametrize("most", [session.LOOKUP_BYTES, 0])
def test_condensed_attendance_answers_the_period_checks(spark, monkeypatch, most):
    monkeypatch.setattr(session, "LOOKUP_BYTES", most)
    years = [(2000, 1, "a"), (2000, 1, "b"), (2000, 2, "a"), (2001, 2, "b"), (None, 3, "a"), (2000, 3, "b"), (2001, 4, "a"), (2000, None, "a"), (2000, 5, None)]
    enrolments = spark.createDataFrame(years, "ano int, id_turma bigint, id_aluno string")
    dates = [("2000-02-01", "2000-02-29"), ("2000-12-01", "2001-01-15"), ("2000-03-01", None), (None, None), ("2001-02-01", "2001-02-28")]
    rows = [(1, who, group, *period, "ingles", 90.0) for who in ("a", "b", None) for group in (1, 2, 3, 4, 5, 6, None) for period in dates]
    schema = "id_escola bigint, id_aluno string, id_turma bigint, data_inicio string, data_fim string, disciplina string, frequencia double"
    attendance = spark.createDataFrame(rows + rows[::7] + rows[::14], schema).withColumns({c: F.col(c).cast("date") for c in ("data_inicio", "data_fim")})
    condensed = chk.condensed_attendance(attendance, enrolments)
    assert chk.repeated_records_report(condensed).first().violacoes == len(rows[::7])
    assert_same_rows(rows_of(chk.year_coherence_violations(condensed, enrolments)), rows_of(chk.year_coherence_violations(attendance, enrolments)))
    assert_same_rows(rows_of(chk.period_checks_report(condensed, enrolments)), rows_of(chk.period_checks_report(attendance, enrolments)))
