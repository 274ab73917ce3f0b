"""Outcomes by term and by the school's neighbourhood, against hand-made rows."""

from boletim.plans import outcomes as out

GRADES = "id_aluno string, id_turma long, bimestre int, lingua_portuguesa double, matematica double, ciencias double"


def test_terms_are_judged_apart(spark):
    grades = spark.createDataFrame([("a", 1, 1, 4.0, 9.0, 5.0), ("a", 1, 2, 8.0, 9.0, 4.0), ("a", 1, None, 5.0, 5.0, 5.0), ("b", 1, 1, 9.0, 9.0, 9.0), ("a", 1, 3, None, 9.0, 9.0)], GRADES)
    judged = spark.createDataFrame([("a", 1), ("a", 1)], "id_aluno string, id_turma long")
    found = {r.bimestre: r[3:] for r in out.outcomes_by_term(grades, judged).collect()}
    assert found == {1: ("Reprovado", "Aprovado", "Aprovado"), 2: ("Aprovado", "Aprovado", "Reprovado"), None: ("Aprovado",) * 3}


def test_outcomes_count_once_in_each_school_neighbourhood(spark):
    results = "resultado_lingua_portuguesa string, resultado_matematica string, resultado_ciencias string"
    outcomes = spark.createDataFrame([("a", 1, 7, *["Aprovado"] * 3), ("b", 1, 7, *["Reprovado"] * 3), ("c", 1, 7, *["Aprovado"] * 3)], f"id_aluno string, id_turma long, bairro long, {results}")
    attendance = spark.createDataFrame([("a", 1, 10), ("a", 1, 10), ("a", 1, 11), ("b", 1, 10), ("b", 1, 12), ("c", 1, None)], "id_aluno string, id_turma long, id_escola long")
    schools = spark.createDataFrame([(10, 100), (11, 100), (12, 200), (12, None)], "id_escola long, bairro long")
    found = {r.bairro: (r.total_alunos, float(r.pct_alunos_aprovados_matematica)) for r in out.pass_rates_by_school_neighbourhood(outcomes, attendance, schools).collect()}
    assert found == {100: (2, 50.0), 200: (1, 0.0)}
