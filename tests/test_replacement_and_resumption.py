"""Published tables keep their readers, and jobs go on from the state of their input folder."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from boletim import jobs
from boletim.functions import lenient_int, round_decimal, safe_percent
from boletim.operators.quality import orphan_flag
from tests import fixtures as fx
from tests.helpers import assert_same_rows, rows_of


def split_into_parts(spark, folder: str, tables=("frequencia", "avaliacao")) -> str:
    """The extract again, with large tables as folders of part files."""
    target = tempfile.mkdtemp(prefix="parts-")
    for table in fx.ROWS:
        rows = spark.read.parquet(f"{folder}/{table}.parquet")
        (rows.repartition(3) if table in tables else rows.coalesce(1)).write.parquet(f"{target}/{table}.parquet")
    return target


def test_held_results_survive_reruns(spark):
    folder = fx.write_extract(spark, tempfile.mkdtemp(prefix="extract-"))
    held = [jobs.load_raw_tables(spark, folder), jobs.pass_rates_by_age_band(spark, folder), jobs.end_to_end_refresh(spark, folder)]
    before = [sorted(map(str, df.collect())) for df in held]
    jobs.load_raw_tables(spark, folder)
    jobs.pass_rates_by_age_band(spark, folder)
    jobs.end_to_end_refresh(spark, folder)
    assert [sorted(map(str, df.collect())) for df in held] == before


def test_refresh_answers_for_its_folder(spark):
    first = fx.write_extract(spark, tempfile.mkdtemp(prefix="extract-"))
    second = tempfile.mkdtemp(prefix="extract-")
    for table in fx.ROWS:
        rows = spark.read.parquet(f"{first}/{table}.parquet")
        (rows.limit(2) if table == "frequencia" else rows).write.parquet(f"{second}/{table}.parquet")
    jobs.load_raw_tables(spark, first)
    report = {r.relacao: r.linhas for r in jobs.refresh_marts(spark, second).collect()}
    assert report["stg_frequencia"] == 2


def test_streams_read_folders_of_parts_and_resume(spark):
    folder = split_into_parts(spark, fx.write_extract(spark, tempfile.mkdtemp(prefix="extract-")))
    as_rows = lambda df: sorted(map(str, df.collect()))
    for _ in range(2):  # the second run finds nothing new and adds nothing
        assert as_rows(jobs.stream_stage_attendance(spark, folder)) == as_rows(jobs.stage_frequencia(spark, folder))
        assert as_rows(jobs.stream_pass_rates_by_age_band(spark, folder)) == as_rows(jobs.pass_rates_by_age_band(spark, folder))
        assert as_rows(jobs.incremental_outcomes_refresh(spark, folder)) == as_rows(jobs.student_outcomes(spark, folder))


def test_later_files_win_whatever_their_size(spark):
    folder = fx.write_extract(spark, tempfile.mkdtemp(prefix="extract-"))
    rows = spark.read.parquet(f"{folder}/frequencia.parquet").limit(1)
    extract = tempfile.mkdtemp(prefix="extract-")
    for rate, copies in ((50.0, 1), (70.0, 400)):
        again = rows.withColumn("frequencia", F.lit(rate)).crossJoin(spark.range(copies)).drop("id")
        again.coalesce(1).write.mode("append").parquet(f"{extract}/frequencia.parquet")
        time.sleep(1.1)
    assert os.listdir(extract) == ["frequencia.parquet"]
    assert [r.frequencia for r in jobs.merge_attendance_corrections(spark, extract).collect()] == [70.0]


def test_exact_arithmetic(spark):
    row = spark.range(1).select(
        safe_percent(F.lit(500), F.lit(10_000_001)).alias("below"),
        safe_percent(F.lit(1), F.lit(0)).alias("empty"),
        round_decimal(F.lit(12_345.25), 1).alias("large"),
        lenient_int(F.lit(" 2")).alias("space"),
        lenient_int(F.lit("\t2")).alias("tab"),
    ).first()
    assert (str(row.below), row.empty, float(row.large), row.space, row.tab) == ("0.00", None, 12345.3, 2, None)


def test_orphans_of_a_dominant_parent(spark):
    child = spark.createDataFrame([(i, 1 if i % 3 else i) for i in range(60)] + [(60, None)], "row long, owner long")
    parent = spark.createDataFrame([(1,), (1,), (None,), (3,)], "owner long")
    found = {r.row for r in orphan_flag(child, "owner", parent, "owner", "lost").where("lost").collect()}
    assert found == {i for i in range(60) if i % 3 == 0 and i != 3}


def test_streams_read_single_files(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    staged = jobs.stage_frequencia(spark, folder)
    assert_same_rows(rows_of(jobs.stream_stage_attendance(spark, folder)), rows_of(staged))
    assert_same_rows(rows_of(jobs.stream_dedupe_attendance(spark, folder)), rows_of(staged.distinct()))
    assert_same_rows(rows_of(jobs.stream_stage_assessments(spark, folder)), rows_of(jobs.stage_avaliacao(spark, folder)))
    assert_same_rows(rows_of(jobs.stream_pass_rates_by_age_band(spark, folder)), rows_of(jobs.pass_rates_by_age_band(spark, folder)))
    held = jobs.quarantine_attendance(spark, folder)
    assert_same_rows(rows_of(jobs.stream_quarantine_attendance(spark, folder)), rows_of(held))


def test_streams_take_up_parts_that_arrive_later(spark):
    folder = split_into_parts(spark, fx.write_extract(spark, tempfile.mkdtemp(prefix="extract-")))
    before = jobs.stream_stage_attendance(spark, folder).count()
    jobs.stream_attendance_by_school_month(spark, folder)
    spark.read.parquet(f"{folder}/frequencia.parquet").coalesce(1).limit(2).write.mode("append").parquet(f"{folder}/frequencia.parquet")
    assert jobs.stream_stage_attendance(spark, folder).count() == before + 2
    totals = jobs.stream_attendance_by_school_month(spark, folder).agg(F.sum("linhas")).first()[0]
    assert totals == jobs.staged(spark, folder, "frequencia").where("id_escola IS NOT NULL AND data_inicio IS NOT NULL").count()
