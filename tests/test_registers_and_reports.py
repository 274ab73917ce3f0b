"""Failing records, the student-class register, absence concentration and the exploration report."""

from __future__ import annotations

import json
import math
import random
import shutil
import tempfile

import pytest
from pyspark.errors import PySparkException

from boletim import jobs
from boletim.plans import exploration as ex
from boletim.plans.staging import SUBJECTS, stage
from boletim.sources.raw import MissingInputError, find_extracts
from tests import fixtures as fx
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def extract(spark):
    return fx.write_extract(spark, tempfile.mkdtemp(prefix="extract-"))


def test_failing_records_list_every_copy(spark, extract):
    found = [(r.tabela, r.verificacao, r.coluna, r.id_aluno) for r in jobs.failing_records(spark, extract).collect()]
    count = lambda *row: found.count(row)
    assert count("aluno", "unique", "id_aluno", fx.hexid("a1")) == 2
    assert count("aluno", "unique_combination", None, fx.hexid("a1")) == 2
    assert count("aluno", "not_null", "bairro", fx.hexid("a4")) == 1
    assert count("escola", "unique", "bairro", None) == 2
    assert count("turma", "accepted_values", "ano", fx.hexid("a6")) == 1
    assert count("frequencia", "unique_combination", None, fx.hexid("a1")) == 3
    assert count("frequencia", "relationship", "id_escola", fx.hexid("a2")) == 1
    assert count("avaliacao", "accepted_range", "lingua_portuguesa", fx.hexid("a6")) == 1
    record = spark.table("audit.registros_reprovados").where("tabela = 'aluno' AND coluna = 'bairro'").first().registro
    assert json.loads(record) == {"id_aluno": fx.hexid("a4"), "id_turma": 20, "faixa_etaria": "11-14", "bairro": None}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_failing_records_agree_with_the_reports(spark, data_root, size):
    folder = f"{data_root}/{size}"
    found = {(r.tabela, r.verificacao, r.coluna): r["count"] for r in jobs.failing_records(spark, folder).groupBy("tabela", "verificacao", "coluna").count().collect()}
    for table in ("aluno", "escola", "turma", "frequencia", "avaliacao"):
        for r in getattr(jobs, f"check_report_{table}")(spark, folder).collect():
            column = None if r.verificacao == "unique_combination" else r.colunas
            n = found.get((table, r.verificacao, column), 0)
            if r.verificacao in ("unique", "unique_combination"):
                assert n >= 2 * r.violacoes and (n > 0) == (r.violacoes > 0)
            elif r.verificacao == "accepted_values":
                assert n >= r.violacoes and (n > 0) == (r.violacoes > 0)
            else:
                assert n == r.violacoes


def test_register_names_each_reason(spark, extract):
    rows = {(r.id_aluno, r.id_turma): r for r in jobs.student_class_register(spark, extract).collect()}
    reasons = {("a1", 10): [], ("a3", 10): [], ("a4", 20): ["sem_bairro"], ("a5", 30): ["sem_matricula"], ("a2", 99): ["sem_notas", "sem_cadastro", "sem_matricula"]}
    assert {key: rows[fx.hexid(key[0]), key[1]].motivos for key in reasons} == reasons
    assert rows[fx.hexid("a2"), 99].frequencia_media is None and rows[fx.hexid("a2"), 99].na_frequencia
    assert rows[fx.hexid("a1"), 10].resultado_lingua_portuguesa == "Aprovado"
    assert rows[fx.hexid("a4"), 20].resultado_lingua_portuguesa is None


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_register_holds_the_outcomes_in_stored_order(spark, data_root, size):
    folder = f"{data_root}/{size}"
    register = jobs.student_class_register(spark, folder)
    results = ["id_aluno", "id_turma", "resultado_lingua_portuguesa", "resultado_matematica", "resultado_ciencias"]
    assert_same_rows(rows_of(register.where("size(motivos) = 0").select(results)), rows_of(jobs.student_outcomes(spark, folder).select(results).distinct()))
    means = jobs.student_attendance_summary(spark, folder).select("id_aluno", "id_turma", "frequencia_media")
    assert_same_rows(rows_of(register.where("na_frequencia").select(means.columns)), rows_of(means))
    keys = [(r.id_aluno, r.id_turma) for r in register.collect()]
    assert keys == sorted(set(keys))
    stored = spark.table("marts.cadastro_aluno_turma").selectExpr("id_aluno", "id_turma", "_metadata.file_name AS f", "_metadata.row_index AS i").collect()
    assert [(r.id_aluno, r.id_turma) for r in sorted(stored, key=lambda r: (r.f, r.i))] == keys


def test_exploration_report_reads_every_layout(spark, data_root):
    source, folder = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="extract-")
    shutil.copy(f"{source}/aluno.parquet", f"{folder}/aluno")
    shutil.copy(f"{source}/escola.parquet", folder)
    spark.read.parquet(f"{source}/turma.parquet").repartition(3).write.parquet(f"{folder}/turma")
    spark.read.parquet(f"{source}/avaliacao.parquet").repartition(3).write.parquet(f"{folder}/avaliacao.parquet")
    with pytest.raises(MissingInputError):
        find_extracts(spark, folder)
    shutil.copy(f"{source}/frequencia.parquet", f"{folder}/frequencia")
    report = rows_of(jobs.exploration_report(spark, folder))
    assert_same_rows(report, rows_of(jobs.exploration_report(spark, source)))
    assert len({r[:5] for r in report}) == len(report)
    usual = rows_of(ex.exploration_report(find_extracts(spark, source), SUBJECTS))
    swap = {"matematica": "ciencias", "ciencias": "matematica"}
    assert sorted(map(repr, usual)) == sorted(repr((r[0], swap.get(r[1], r[1]), *r[2:])) for r in report)


def test_equal_quartiles_are_an_error(spark):
    rows = [(b"a", 1, 50.0, "1", 5.0, float(i), None, float(i)) for i in range(9)]
    raw = spark.createDataFrame(rows, fx.SCHEMAS["avaliacao"])
    with pytest.raises(PySparkException, match="equal quartile cut points for lingua_portuguesa"):
        ex.grade_distribution(ex.grade_histogram(raw)).collect()


def test_staging_views_follow_their_files(spark):
    folder = tempfile.mkdtemp(prefix="extract-")
    students = fx.raw_frames(spark)["aluno"]
    students.write.parquet(f"{folder}/aluno.parquet")
    staged = jobs.stage_aluno(spark, folder)
    assert staged.count() == spark.table("stg_aluno").count() == len(fx.ALUNO)
    students.limit(2).write.mode("append").parquet(f"{folder}/aluno.parquet")
    assert spark.table("stg_aluno").count() == len(fx.ALUNO) + 2


def test_terms_are_read_alike_from_files_and_tables(spark):
    terms = [" 2", "04", "\t2", "2\n", "1º", "x", "", None, "2-", "+3"]
    raw = spark.createDataFrame([(b"a", 1, 1.0, t, None, None, None, None) for t in terms], fx.SCHEMAS["avaliacao"])
    assert [r.bimestre for r in stage(raw, "avaliacao").collect()] == [2, 4, None, None, None, None, None, None, None, 3]
