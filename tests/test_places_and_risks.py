"""Flows between neighbourhoods, re-identification, school results given the intake, and the risk of failing."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest

from boletim import jobs
from boletim.plans import population as pop
from boletim.plans import risk
from boletim.plans.staging import CORE_SUBJECTS
from tests.helpers import assert_same_rows, rows_of

SIZES = pytest.mark.parametrize("size", ["sf0.001", "odd"])


def schools_attended(attendance):
    attended = defaultdict(set)
    for r in attendance:
        if r.id_aluno is not None and r.id_escola is not None:
            attended[r.id_aluno].add(r.id_escola)
    return attended


@SIZES
def test_flows_equal_counting_students(spark, data_root, size):
    folder = f"{data_root}/{size}"
    students, attendance, schools = (jobs.staged(spark, folder, t).collect() for t in ("aluno", "frequencia", "escola"))
    attended, flows, residents = schools_attended(attendance), defaultdict(set), defaultdict(set)
    for r in students:
        for s in schools:
            if r.bairro is not None and s.bairro is not None and s.id_escola in attended.get(r.id_aluno, ()):
                flows[r.bairro, s.bairro].add(r.id_aluno)
                residents[r.bairro].add(r.id_aluno)
    share = lambda k, n: float((Decimal(100 * k) / n).quantize(Decimal("0.01"), ROUND_HALF_UP))
    expected = sorted((home, school, len(ids), share(len(ids), len(residents[home]))) for (home, school), ids in flows.items())
    assert expected
    assert_same_rows(rows_of(jobs.home_to_school_flows(spark, folder)), expected)


@SIZES
def test_reidentification_equals_counting_profiles(spark, data_root, size):
    folder = f"{data_root}/{size}"
    students, attendance = (jobs.staged(spark, folder, t).collect() for t in ("aluno", "frequencia"))
    attended = schools_attended(attendance)
    profiles = {(r.id_aluno, r.faixa_etaria, r.bairro, r.id_turma, e) for r in students if r.id_aluno is not None for e in attended.get(r.id_aluno, {None})}
    expected = []
    for n in range(1, 5):
        for chosen in combinations(range(4), n):
            groups = defaultdict(set)
            for p in profiles:
                groups[tuple(p[1 + i] for i in chosen)].add(p[0])
            alone = {next(iter(ids)) for ids in groups.values() if len(ids) == 1}
            expected.append(("+".join(pop.ATTRIBUTES[i] for i in chosen), len(groups), min(map(len, groups.values())), len(alone)))
    assert_same_rows(rows_of(jobs.reidentification_risk(spark, folder)), sorted(expected))


def test_nobody_is_identified_without_students(spark, data_root):
    students, attendance = (jobs.staged(spark, f"{data_root}/sf0.001", t) for t in ("aluno", "frequencia"))
    rows = rows_of(pop.reidentification_risk(students.limit(0), attendance))
    assert len(rows) == 15 and {r[1:] for r in rows} == {(0, None, 0)}


@SIZES
def test_expected_passes_equal_adding_shares(spark, data_root, size):
    folder = f"{data_root}/{size}"
    outcomes, attendance = jobs.student_outcomes(spark, folder).collect(), jobs.staged(spark, folder, "frequencia").collect()
    links = defaultdict(set)
    for r in attendance:
        if None not in (r.id_aluno, r.id_turma, r.id_escola):
            links[r.id_aluno, r.id_turma].add(r.id_escola)
    expected = []
    for s in CORE_SUBJECTS:
        passed = lambda o: o[f"resultado_{s}"] == "Aprovado"
        cells, schools = defaultdict(list), defaultdict(list)
        for o in outcomes:
            cells[o.faixa_etaria, o.bairro].append(passed(o))
            for school in links[o.id_aluno, o.id_turma]:
                schools[school].append(o)
        for school, own in schools.items():
            k = sum(map(passed, own))
            wanted = sum(sum(c) / len(c) for c in (cells[o.faixa_etaria, o.bairro] for o in own))
            expected.append((school, s, len(own), k, wanted, k / wanted if wanted else None))
    assert_same_rows(rows_of(jobs.school_results_given_intake(spark, folder)), sorted(expected))


def chance_of_order(risks, failed):
    """Chance that a failed row has the higher risk than a passed one; ties count half."""
    lost, won = ([r for r, f in zip(risks, failed) if f is wanted] for wanted in (True, False))
    return sum((a > b) + (a == b) / 2 for a in lost for b in won) / (len(lost) * len(won))


def test_risks_are_calibrated_and_follow_the_grades(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = jobs.failure_risk(spark, folder).collect()
    terms = {(r.id_aluno, r.id_turma, r.bimestre): r for r in jobs.outcomes_by_term(spark, folder).collect()}
    pairs = {key[:2] for key in terms if key[2] in (1, 2, 3)}
    assert {(r.id_aluno, r.id_turma, r.disciplina) for r in rows} == {(*p, s) for p in pairs for s in CORE_SUBJECTS}
    assert len(rows) == 3 * len(pairs) and all(0 <= r.risco <= 1 for r in rows)
    for r in rows:
        last = terms.get((r.id_aluno, r.id_turma, 4))
        assert r.reprovado == (None if last is None else last[f"resultado_{r.disciplina}"] == "Reprovado")
    grades = risk.term_grades(jobs.staged(spark, folder, "avaliacao"), jobs.student_outcomes(spark, folder)).collect()
    means = {(g.id_aluno, g.id_turma, g.disciplina): g.sinais[1] for g in grades}
    for s in CORE_SUBJECTS:
        known = [r for r in rows if r.disciplina == s and r.reprovado is not None]
        failed = [r.reprovado for r in known]
        assert abs(sum(r.risco for r in known) - sum(failed)) <= 0.03 * len(known)
        by_mean = chance_of_order([-means[r.id_aluno, r.id_turma, s] for r in known], failed)
        assert chance_of_order([r.risco for r in known], failed) >= by_mean - 0.03
    # The stored weights score an extract without learning anew.
    stored = spark.table("models.pesos_risco_reprovacao").inputFiles()
    scored = jobs.score_failures(spark, f"{data_root}/sf0.001").collect()
    assert scored and all(0 <= r.risco <= 1 for r in scored)
    assert spark.table("models.pesos_risco_reprovacao").inputFiles() == stored


def test_risk_with_few_results(spark):
    """Two students with results in one group learn from each other; a lone one has nobody to learn from."""
    schema = "id_aluno string, id_turma long, disciplina string, sinais array<double>, reprovado boolean, grupo int"
    row = lambda student, failed: (student, 1, "matematica", [1.0, 0.0, 0.0, 0.0], failed, 0)
    rows = spark.createDataFrame([row("a", True), row("b", False), row("c", None)], schema)
    risks = {r.id_aluno: r.risco for r in risk.failure_risk(rows, risk.learn_weights(rows)).collect()}
    assert risks == {"a": 0.0, "b": 1.0, "c": 0.5}
    alone = spark.createDataFrame([row("a", True)], schema)
    assert risk.failure_risk(alone, risk.learn_weights(alone)).first().risco is None
