"""Streams and increments end equal to the batch jobs, whatever the split and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from boletim import jobs
from boletim.plans import incremental as inc
from boletim.plans import outcomes as out
from boletim.plans.anomalies import attendance_reasons, split_quarantine, with_attendance_orphan_flags
from boletim.plans.staging import stage
from boletim.sources.pieces import PieceTable
from boletim.sources.raw import read_raw
from boletim.streaming import jobs as sj
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.001")


def split_into_files(path: str, parts: int, folder: str, reverse: bool = False) -> str:
    """Write a Parquet table as ``parts`` files whose names order the arrival (optionally reversed)."""
    table = pq.read_table(path)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    if reverse:
        chunks.reverse()
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, f"{folder}/parte-{i:03d}.parquet")
    return folder


def run_twice(start, first_files: int):
    """Run a stream over the first files only, stop, then restart over all of them."""
    q = start(first_files)
    q.processAllAvailable()
    q.stop()
    sj.run(start(None))


def test_stream_stage_assessments_survives_restart(spark, source):
    tmp = tempfile.mkdtemp(prefix="stream-")
    folder = split_into_files(f"{source}/avaliacao.parquet", 5, f"{tmp}/in", reverse=True)
    schema = read_raw(spark, source, "avaliacao").schema

    def start(max_files):
        arrivals = sj.read_arrivals(spark, folder, schema, max_files=max_files or 1)
        return sj.stage_to_table(arrivals, "avaliacao", f"{tmp}/out", f"{tmp}/ck", interval=None if max_files is None else "1 second")

    run_twice(start, 1)
    assert_same_rows(rows_of(spark.read.parquet(f"{tmp}/out")), rows_of(jobs.staged(spark, source, "avaliacao")))


def test_stream_dedupe_and_aggregates(spark, source):
    tmp = tempfile.mkdtemp(prefix="stream-")
    folder = split_into_files(f"{source}/frequencia.parquet", 4, f"{tmp}/in")
    schema = read_raw(spark, source, "frequencia").schema

    def arrivals():
        return sj.read_arrivals(spark, folder, schema, max_files=1)

    sj.run(sj.dedupe_to_table(arrivals(), f"{tmp}/dedupe", f"{tmp}/ck1"))
    staged = jobs.staged(spark, source, "frequencia")
    assert_same_rows(rows_of(spark.read.parquet(f"{tmp}/dedupe")), rows_of(staged.distinct()))

    sj.run(sj.attendance_by_school_month(arrivals(), f"{tmp}/escola_mes", f"{tmp}/ck2"))
    batch = staged.where("id_escola IS NOT NULL AND data_inicio IS NOT NULL").selectExpr(
        "id_escola", "trunc(data_inicio, 'month') AS mes", "CASE WHEN frequencia BETWEEN 0 AND 100 THEN frequencia END AS f"
    ).groupBy("id_escola", "mes").agg(F.count(F.lit(1)), F.avg("f"))
    assert_same_rows(rows_of(spark.read.parquet(f"{tmp}/escola_mes")), rows_of(batch))

    sj.run(sj.attendance_check_counts(arrivals(), f"{tmp}/contagens", f"{tmp}/ck3"))
    counts = {(r.verificacao, r.coluna): r.violacoes for r in spark.read.parquet(f"{tmp}/contagens").collect()}
    report = {(r.verificacao, r.colunas): r.violacoes for r in jobs.check_report_frequencia(spark, source).collect()}
    for key, n in counts.items():
        assert report[key] == n, key


@pytest.mark.parametrize("most", [sj.MOST_HASHES, 0])
def test_stream_dedupe_completes_a_batch_that_was_written_in_part(spark, source, monkeypatch, most):
    monkeypatch.setattr(sj, "MOST_HASHES", most)
    tmp = tempfile.mkdtemp(prefix="stream-")
    folder = split_into_files(f"{source}/frequencia.parquet", 2, f"{tmp}/in")
    distinct = jobs.staged(spark, source, "frequencia").distinct()
    distinct.where("id_turma % 2 = 0").write.parquet(f"{tmp}/out")
    arrivals = sj.read_arrivals(spark, folder, read_raw(spark, source, "frequencia").schema, max_files=1)
    sj.run(sj.dedupe_to_table(arrivals, f"{tmp}/out", f"{tmp}/ck"))
    part_files = [name for name in os.listdir(f"{tmp}/out") if name.startswith("part-")]
    assert_same_rows(rows_of(spark.read.parquet(*[f"{tmp}/out/{name}" for name in part_files])), rows_of(distinct))


def test_stream_quarantine_equals_batch(spark, source):
    tmp = tempfile.mkdtemp(prefix="stream-")
    folder = split_into_files(f"{source}/frequencia.parquet", 3, f"{tmp}/in", reverse=True)
    schema = read_raw(spark, source, "frequencia").schema
    p = jobs.staged_all(spark, source, ("escola", "aluno", "turma"))
    sj.run(
        sj.quarantine_to_tables(
            sj.read_arrivals(spark, folder, schema, max_files=1),
            p["stg_escola"], p["stg_aluno"], p["stg_turma"],
            f"{tmp}/aceitas", f"{tmp}/quarentena", f"{tmp}/ck",
        )
    )
    judged = attendance_reasons(with_attendance_orphan_flags(jobs.staged(spark, source, "frequencia"), p["stg_escola"], p["stg_aluno"], p["stg_turma"]))
    accepted, held = split_quarantine(judged)
    assert_same_rows(rows_of(spark.read.parquet(f"{tmp}/quarentena").drop("lote")), rows_of(held))
    assert spark.read.parquet(f"{tmp}/aceitas").count() == accepted.count()


def test_stream_age_band_mart_equals_batch(spark, source):
    tmp = tempfile.mkdtemp(prefix="stream-")
    folder = split_into_files(f"{source}/avaliacao.parquet", 4, f"{tmp}/in", reverse=True)
    schema = read_raw(spark, source, "avaliacao").schema
    students, enrolments = jobs.staged(spark, source, "aluno"), jobs.staged(spark, source, "turma")

    def start(max_files):
        arrivals = sj.read_arrivals(spark, folder, schema, max_files=max_files or 1)
        return sj.pass_rates_by_age_band_stream(
            arrivals, students, enrolments, f"{tmp}/estado", f"{tmp}/mart", f"{tmp}/ck", interval=None if max_files is None else "1 second"
        )

    run_twice(start, 2)
    expected = out.pass_rates_by_age_band(jobs.outcomes_from(spark, source))
    assert_same_rows(rows_of(spark.read.parquet(f"{tmp}/mart")), rows_of(expected))


def test_month_partitioned_increments_with_rerun(spark, source):
    tmp = tempfile.mkdtemp(prefix="inc-")
    raw = read_raw(spark, source, "frequencia")
    pieces = raw.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, piece in enumerate(pieces):
        inc.load_attendance_increment(spark, piece, f"parte-{i}", f"{tmp}/tabela")
    result = inc.load_attendance_increment(spark, pieces[1], "parte-1", f"{tmp}/tabela")
    expected = jobs.staged(spark, source, "frequencia").selectExpr("trunc(data_inicio, 'month') AS mes").groupBy("mes").count()
    assert_same_rows(rows_of(result), rows_of(expected))


def test_outcome_increments_with_rerun(spark, source):
    tmp = tempfile.mkdtemp(prefix="inc-")
    raw = read_raw(spark, source, "avaliacao")
    students, enrolments = jobs.staged(spark, source, "aluno"), jobs.staged(spark, source, "turma")
    pieces = raw.randomSplit([1.0, 2.0, 1.0], seed=11)
    order = [0, 1, 2, 1]
    for i in order:
        stored = inc.refresh_outcomes(spark, pieces[i], f"parte-{i}", f"{tmp}/recebidas", f"{tmp}/resultados", students, enrolments)
    assert_same_rows(rows_of(stored), rows_of(jobs.outcomes_from(spark, source)))


def test_latest_rate_wins(spark):
    rows = [
        (1, "a", 10, None, None, "ciencias", 50.0, 0),
        (1, "a", 10, None, None, "ciencias", 70.0, 5),
        (1, "a", 10, None, None, "ciencias", 60.0, 3),
        (2, "b", 10, None, None, None, 10.0, 1),
    ]
    df = spark.createDataFrame(
        rows,
        "id_escola bigint, id_aluno string, id_turma bigint, data_inicio date, data_fim date, disciplina string, frequencia double, chegada bigint",
    )
    got = {(r.id_escola, r.frequencia, r.envios) for r in inc.latest_rates(df, "chegada").collect()}
    assert got == {(1, 70.0, 3), (2, 10.0, 1)}


def test_held_results_survive_a_rerun_and_a_stop_changes_nothing(spark, source):
    tmp = tempfile.mkdtemp(prefix="inc-")
    raw = read_raw(spark, source, "avaliacao")
    students, enrolments = jobs.staged(spark, source, "aluno"), jobs.staged(spark, source, "turma")
    apply = lambda rows, name: inc.refresh_outcomes(spark, rows, name, f"{tmp}/recebidas", f"{tmp}/resultados", students, enrolments)
    held = apply(raw, "tudo")
    expected = rows_of(jobs.outcomes_from(spark, source))
    # The same increment arrives again with fewer rows: pairs that only the first copy had disappear.
    fewer = raw.where("id_turma % 2 = 0")
    again = apply(fewer, "tudo")
    assert_same_rows(rows_of(held), expected)
    left = out.student_outcomes(stage(fewer, "avaliacao"), students, enrolments)
    assert_same_rows(rows_of(again), rows_of(left))
    # Rows and a list of pieces that a stopped run left behind are not part of the table.
    os.makedirs(f"{tmp}/resultados/versions/0000000009/_temporary")
    shutil.copytree(f"{tmp}/resultados/rows", f"{tmp}/resultados/rows/stopped")
    assert_same_rows(rows_of(PieceTable(spark, f"{tmp}/resultados").read(again.schema)), rows_of(left))
    assert_same_rows(rows_of(apply(raw, "tudo")), expected)


def test_an_increment_writes_only_the_buckets_it_touches(spark, source):
    tmp = tempfile.mkdtemp(prefix="inc-")
    raw = read_raw(spark, source, "avaliacao")
    students, enrolments = jobs.staged(spark, source, "aluno"), jobs.staged(spark, source, "turma")
    apply = lambda rows, name: inc.refresh_outcomes(spark, rows, name, f"{tmp}/recebidas", f"{tmp}/resultados", students, enrolments)
    apply(raw, "tudo")
    before = set(PieceTable(spark, f"{tmp}/resultados").pieces())
    one = raw.where("id_aluno IS NOT NULL").orderBy("id_aluno").limit(1)
    apply(one, "uma")
    assert len(before - set(PieceTable(spark, f"{tmp}/resultados").pieces())) <= 1
