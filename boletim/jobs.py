"""Runnable jobs: each takes a SparkSession and the folder of raw extracts.

A job reads the raw Parquet files it needs (``<folder>/<table>.parquet``),
runs the library's DataFrame plan on them and returns the result as a lazy
DataFrame.  Jobs whose purpose is to publish (marts, staging views, raw
tables, quarantines) also write, to the session's warehouse, before returning
what they wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.plans import anomalies as an
from boletim.plans import attendance as att
from boletim.plans import exploration as ex
from boletim.plans import incremental as inc
from boletim.plans import population as pop
from boletim.plans import refresh as rf
from boletim.plans import risk
from boletim.streaming import jobs as sj
from boletim.plans import checks as chk
from boletim.plans import outcomes as out
from boletim.plans.register import student_class_register as register_of
from boletim.plans.staging import STAGING_TABLES, SUBJECTS_SWAPPED, publish_file_view, stage
from boletim.operators.metrics import top_k
from boletim.sources.raw import find_extracts, ingest, read_raw, read_raw_tables, table_path
from boletim.sources.raw import raw_schema_report as raw_schema_report_of
from boletim.session import checkpoint_root, cut_lineage
from boletim.sources.warehouse import Warehouse

AGE_MART = "mart_resultado_por_faixa_etaria"
NEIGHBOURHOOD_MART = "mart_resultado_por_bairro"
RISK_WEIGHTS = "pesos_risco_reprovacao"


def staged(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The staging model of one raw extract, read lazily from its file."""
    return stage(read_raw(spark, data_dir, table), table)


def staged_all(spark: SparkSession, data_dir: str, tables=tuple(STAGING_TABLES)) -> dict[str, DataFrame]:
    """Staged relations keyed by their staging names (stg_aluno, ...)."""
    return {STAGING_TABLES[t]: staged(spark, data_dir, t) for t in tables}


# ---------------------------------------------------------------- staging


def _stage_job(table: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return publish_file_view(spark, table_path(data_dir, table), table)

    job.__name__ = f"stage_{table}"
    job.__doc__ = f"Stage raw {table} and publish it as the session view {STAGING_TABLES[table]}."
    return job


stage_aluno = _stage_job("aluno")
stage_escola = _stage_job("escola")
stage_turma = _stage_job("turma")
stage_frequencia = _stage_job("frequencia")
stage_avaliacao = _stage_job("avaliacao")


# ---------------------------------------------------------------- outcomes and marts


def outcomes_from(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_all(spark, data_dir, ("avaliacao", "aluno", "turma"))
    return out.student_outcomes(s["stg_avaliacao"], s["stg_aluno"], s["stg_turma"])


def student_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail per core subject for each student and class."""
    return outcomes_from(spark, data_dir)


def pass_rates_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age-band mart and replace it in namespace marts."""
    mart = out.pass_rates_by_age_band(outcomes_from(spark, data_dir))
    return Warehouse(spark).replace_table(mart, "marts", AGE_MART)


def pass_rates_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the neighbourhood mart and replace it in namespace marts."""
    mart = out.pass_rates_by_neighbourhood(outcomes_from(spark, data_dir))
    return Warehouse(spark).replace_table(mart, "marts", NEIGHBOURHOOD_MART)


def pass_rates_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    return out.pass_rates_by_school(outcomes_from(spark, data_dir), staged(spark, data_dir, "frequencia"))


def pass_rates_by_school_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return out.pass_rates_by_school_neighbourhood(
        outcomes_from(spark, data_dir), staged(spark, data_dir, "frequencia"), staged(spark, data_dir, "escola")
    )


def outcomes_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    return out.outcomes_by_term(staged(spark, data_dir, "avaliacao"), outcomes_from(spark, data_dir))


def school_results_given_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return out.school_results_given_intake(outcomes_from(spark, data_dir), staged(spark, data_dir, "frequencia"))


def failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the risk of failing the last term; the weights replace models.pesos_risco_reprovacao, for ``score_failures``."""
    grades = risk.term_grades(staged(spark, data_dir, "avaliacao"), outcomes_from(spark, data_dir))
    rows = cut_lineage(risk.labelled(grades))
    weights = Warehouse(spark).replace_table(risk.learn_weights(rows), "models", RISK_WEIGHTS)
    return risk.failure_risk(rows, weights)


def score_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the students of a new extract by the weights that ``failure_risk`` stored, without learning anew."""
    grades = risk.term_grades(staged(spark, data_dir, "avaliacao"), outcomes_from(spark, data_dir))
    return risk.score_failures(grades, Warehouse(spark).table("models", RISK_WEIGHTS))


def pass_rates_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return out.pass_rates_rollup(outcomes_from(spark, data_dir))


def student_class_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the register in namespace marts; its files are stored in the order of student and class."""
    s = staged_all(spark, data_dir, ("aluno", "turma", "avaliacao", "frequencia"))
    register = register_of(s["stg_aluno"], s["stg_turma"], s["stg_avaliacao"], s["stg_frequencia"])
    stored = Warehouse(spark).replace_table(register.orderBy("id_aluno", "id_turma"), "marts", "cadastro_aluno_turma")
    return stored.orderBy("id_aluno", "id_turma")


# ---------------------------------------------------------------- students and places


def home_to_school_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    s = staged_all(spark, data_dir, ("aluno", "frequencia", "escola"))
    return pop.home_to_school_flows(s["stg_aluno"], s["stg_frequencia"], s["stg_escola"])


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return pop.reidentification_risk(staged(spark, data_dir, "aluno"), staged(spark, data_dir, "frequencia"))


# ---------------------------------------------------------------- data checks


def _check_job(model: str, table: str, parents: tuple[str, ...]):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        s = staged_all(spark, data_dir, (table, *parents))
        return chk.relation_report(model, s[model], s)

    job.__name__ = f"check_report_{table}"
    job.__doc__ = f"Grade the declared checks of {model}."
    return job


check_report_aluno = _check_job("stg_aluno", "aluno", ())
check_report_escola = _check_job("stg_escola", "escola", ())
check_report_turma = _check_job("stg_turma", "turma", ("aluno",))
check_report_frequencia = _check_job("stg_frequencia", "frequencia", ("escola", "aluno", "turma"))
check_report_avaliacao = _check_job("stg_avaliacao", "avaliacao", ("aluno", "turma"))


def mart_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Both marts, stored because each check reads them again; outcomes are computed once for both."""
    outcomes = cut_lineage(outcomes_from(spark, data_dir))
    return {
        AGE_MART: cut_lineage(out.pass_rates_by_age_band(outcomes)),
        NEIGHBOURHOOD_MART: cut_lineage(out.pass_rates_by_neighbourhood(outcomes)),
    }


def check_report_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the declared checks of both marts against the staged registry."""
    parents = {"stg_aluno": staged(spark, data_dir, "aluno")}
    result = None
    for model, mart in mart_frames(spark, data_dir).items():
        rep = chk.relation_report(model, mart, parents).select(F.lit(model).alias("modelo"), "*")
        result = rep if result is None else result.unionByName(rep)
    return result


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 85 checks on the staged tables and both marts."""
    return chk.quality_report(staged_all(spark, data_dir), mart_frames(spark, data_dir))


def failing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every staged record with each check it fails, and replace the list in namespace audit."""
    return Warehouse(spark).replace_table(chk.failing_records(staged_all(spark, data_dir)), "audit", "registros_reprovados")


def period_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return chk.period_order_violations(staged(spark, data_dir, "frequencia"))


def period_sequence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return chk.period_sequence_violations(staged(spark, data_dir, "frequencia"))


def year_coherence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return chk.year_coherence_violations(staged(spark, data_dir, "frequencia"), staged(spark, data_dir, "turma"))


# ---------------------------------------------------------------- listings behind the checks


def _parents(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return staged_all(spark, data_dir, ("escola", "aluno", "turma"))


def orphan_enrolment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.orphan_enrolment_rows(staged(spark, data_dir, "turma"), staged(spark, data_dir, "aluno"))


def orphan_attendance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _parents(spark, data_dir)
    return an.orphan_attendance_rows(staged(spark, data_dir, "frequencia"), p["stg_escola"], p["stg_aluno"], p["stg_turma"])


def orphan_assessment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _parents(spark, data_dir)
    return an.orphan_assessment_rows(staged(spark, data_dir, "avaliacao"), p["stg_aluno"], p["stg_turma"])


def duplicate_attendance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.duplicate_attendance_rows(staged(spark, data_dir, "frequencia"))


def attendance_rate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.attendance_rate_conflicts(staged(spark, data_dir, "frequencia"))


def duplicate_student_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.duplicate_student_ids(staged(spark, data_dir, "aluno"))


def unknown_subject_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.unknown_subject_codes(read_raw(spark, data_dir, "frequencia"))


def unknown_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.unknown_age_bands(staged(spark, data_dir, "aluno"))


def out_of_range_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.out_of_range_values(staged(spark, data_dir, "frequencia"), staged(spark, data_dir, "avaliacao"))


def students_without_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.students_without_enrolment(staged(spark, data_dir, "aluno"), staged(spark, data_dir, "turma"))


def attendance_check_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every staged attendance row per row check; published as view stg_frequencia_verificada."""
    p = _parents(spark, data_dir)
    flagged = an.attendance_check_flags(staged(spark, data_dir, "frequencia"), p["stg_escola"], p["stg_aluno"], p["stg_turma"])
    flagged.createOrReplaceTempView("stg_frequencia_verificada")
    return flagged


def _quarantine(spark: SparkSession, judged: DataFrame, clean_name: str, quarantine_name: str) -> DataFrame:
    """Write accepted and quarantined rows to two tables in namespace quarantine.

    Each write judges the rows anew, which takes less than storing them all in
    between: whatever a judgement looks up is stored already.
    """
    accepted, held = an.split_quarantine(judged)
    wh = Warehouse(spark)
    wh.replace_table(accepted, "quarantine", clean_name)
    return wh.replace_table(held, "quarantine", quarantine_name)


def quarantine_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _parents(spark, data_dir)
    flagged = an.with_attendance_orphan_flags(staged(spark, data_dir, "frequencia"), p["stg_escola"], p["stg_aluno"], p["stg_turma"])
    return _quarantine(spark, an.attendance_reasons(flagged), "frequencia_aceita", "frequencia_quarentena")


def quarantine_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _parents(spark, data_dir)
    flagged = an.with_assessment_orphan_flags(staged(spark, data_dir, "avaliacao"), p["stg_aluno"], p["stg_turma"])
    return _quarantine(spark, an.assessment_reasons(flagged), "avaliacao_aceita", "avaliacao_quarentena")


# ---------------------------------------------------------------- attendance


ATTENDANCE_MART = "mart_frequencia_por_escola"


def attendance_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the school attendance mart and replace it in namespace marts."""
    mart = att.attendance_by_school(staged(spark, data_dir, "frequencia"))
    return Warehouse(spark).replace_table(mart, "marts", ATTENDANCE_MART)


def attendance_by_school_and_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.attendance_by_school_and_subject(staged(spark, data_dir, "frequencia"))


def attendance_by_month_and_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.attendance_by_month_and_subject(staged(spark, data_dir, "frequencia"))


def attendance_by_school_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.attendance_by_school_neighbourhood(staged(spark, data_dir, "frequencia"), staged(spark, data_dir, "escola"))


def attendance_concentration_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.attendance_concentration_by_school(staged(spark, data_dir, "frequencia"))


def student_attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.student_attendance_summary(staged(spark, data_dir, "frequencia"))


def attendance_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.attendance_periods(staged(spark, data_dir, "frequencia"))


def enrolment_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.enrolment_transfers(staged(spark, data_dir, "turma"))


def grades_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.grades_by_term(staged(spark, data_dir, "avaliacao"))


def pass_rates_by_attendance_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = att.student_attendance_summary(staged(spark, data_dir, "frequencia"))
    return att.pass_rates_by_attendance_quartile(outcomes_from(spark, data_dir), summary)


def attendance_trend_by_student(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.attendance_trend_by_student(staged(spark, data_dir, "frequencia"))


def attendance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.attendance_gaps(staged(spark, data_dir, "frequencia"))


def repair_attendance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the classes of attendance and replace the result in namespace intermediate."""
    repaired = att.repair_attendance_classes(staged(spark, data_dir, "frequencia"), staged(spark, data_dir, "turma"))
    return Warehouse(spark).replace_table(repaired, "intermediate", "int_frequencia_corrigida")


def approx_attendance_median_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.approx_attendance_median_by_subject(staged(spark, data_dir, "frequencia"))


def approx_distinct_students_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.approx_distinct_students_by_school(staged(spark, data_dir, "frequencia"))


# ---------------------------------------------------------------- exploration


def _raw_all(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_raw_tables(spark, data_dir)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.profile_tables(_raw_all(spark, data_dir))


def clean_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.clean_assessments(read_raw(spark, data_dir, "avaliacao"))


def attendance_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.attendance_by_subject(read_raw(spark, data_dir, "frequencia"))


def age_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.age_band_shares(read_raw(spark, data_dir, "aluno"))


def top_neighbourhoods_by_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.top_neighbourhoods_by_students(read_raw(spark, data_dir, "aluno"))


def neighbourhood_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.neighbourhood_counts(read_raw(spark, data_dir, "aluno"))


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.grade_distribution(ex.grade_histogram(read_raw(spark, data_dir, "avaliacao")))


def grade_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir, "avaliacao")
    return ex.grade_matrix(raw, read_raw(spark, data_dir, "aluno"), ex.grade_histogram(raw))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploration under the swapped subject map; extracts may lack a file ending."""
    return ex.exploration_report(find_extracts(spark, data_dir), SUBJECTS_SWAPPED)


def approx_grade_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.approx_grade_quartiles(clean_assessments(spark, data_dir))


def approx_top_neighbourhoods_by_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.approx_top_neighbourhoods_by_students(read_raw(spark, data_dir, "aluno"))


def top_neighbourhoods_by_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest rows of the neighbourhood mart, numbered."""
    mart = out.pass_rates_by_neighbourhood(outcomes_from(spark, data_dir))
    return top_k(mart, [F.col("total_alunos").desc(), F.col("bairro").asc()], 5)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes = cut_lineage(outcomes_from(spark, data_dir))
    return out.mart_reconciliation(
        outcomes,
        {AGE_MART: out.pass_rates_by_age_band(outcomes), NEIGHBOURHOOD_MART: out.pass_rates_by_neighbourhood(outcomes)},
    )


# ---------------------------------------------------------------- load and refresh


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five raw extracts into namespace raw; one row per table with its rows."""
    return ingest(spark, data_dir, Warehouse(spark))


def raw_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_schema_report_of(spark, data_dir)


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract, publish staging views over its raw tables and rewrite both marts."""
    wh = Warehouse(spark)
    ingest(spark, data_dir, wh)
    return rf.refresh_marts(spark, wh)


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.end_to_end_refresh(spark, data_dir, Warehouse(spark))


# ---------------------------------------------------------------- increments


def _state_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job keeps its state for one input folder, so that its next run goes on from there."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:32]
    return f"{checkpoint_root(spark)}/boletim/{job}/{source}"


def incremental_attendance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the attendance extract as one increment into a month-partitioned table."""
    path = _state_folder(spark, "frequencia_por_mes", data_dir)
    raw = read_raw(spark, data_dir, "frequencia")
    return inc.load_attendance_increment(spark, raw, "frequencia", f"{path}/tabela")


def merge_attendance_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attendance record once, with the rate of its latest arrival in the extract."""
    staged_rows = staged(spark, data_dir, "frequencia").withColumn("chegada", inc.arrival_order())
    return inc.latest_rates(staged_rows, "chegada")


def incremental_outcomes_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the assessment extract, as one increment, into stored outcomes."""
    path = _state_folder(spark, "resultados", data_dir)
    return inc.refresh_outcomes(
        spark,
        read_raw(spark, data_dir, "avaliacao"),
        "avaliacao",
        f"{path}/recebidas",
        f"{path}/resultados",
        staged(spark, data_dir, "aluno"),
        staged(spark, data_dir, "turma"),
    )


# ---------------------------------------------------------------- streams


def _arrivals(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    schema = read_raw(spark, data_dir, table).schema
    return sj.read_arrivals(spark, table_path(data_dir, table), schema)


def stream_stage_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _state_folder(spark, "stream_avaliacao", data_dir)
    sj.run(sj.stage_to_table(_arrivals(spark, data_dir, "avaliacao"), "avaliacao", f"{path}/tabela", f"{path}/checkpoint"))
    return spark.read.parquet(f"{path}/tabela")


def stream_stage_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _state_folder(spark, "stream_frequencia", data_dir)
    sj.run(sj.stage_to_table(_arrivals(spark, data_dir, "frequencia"), "frequencia", f"{path}/tabela", f"{path}/checkpoint"))
    return spark.read.parquet(f"{path}/tabela")


def stream_dedupe_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _state_folder(spark, "stream_frequencia_primeiras", data_dir)
    sj.run(sj.dedupe_to_table(_arrivals(spark, data_dir, "frequencia"), f"{path}/tabela", f"{path}/checkpoint"))
    return spark.read.parquet(f"{path}/tabela")


def stream_quarantine_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _state_folder(spark, "stream_quarentena", data_dir)
    p = _parents(spark, data_dir)
    sj.run(
        sj.quarantine_to_tables(
            _arrivals(spark, data_dir, "frequencia"),
            p["stg_escola"],
            p["stg_aluno"],
            p["stg_turma"],
            f"{path}/aceitas",
            f"{path}/quarentena",
            f"{path}/checkpoint",
        )
    )
    return spark.read.parquet(f"{path}/quarentena").drop("lote")


def stream_attendance_by_school_month(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _state_folder(spark, "stream_escola_mes", data_dir)
    sj.run(sj.attendance_by_school_month(_arrivals(spark, data_dir, "frequencia"), f"{path}/resultado", f"{path}/checkpoint"))
    return spark.read.parquet(f"{path}/resultado")


def stream_attendance_check_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _state_folder(spark, "stream_verificacoes", data_dir)
    sj.run(sj.attendance_check_counts(_arrivals(spark, data_dir, "frequencia"), f"{path}/resultado", f"{path}/checkpoint"))
    return spark.read.parquet(f"{path}/resultado")


def stream_pass_rates_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _state_folder(spark, "stream_faixa_etaria", data_dir)
    sj.run(
        sj.pass_rates_by_age_band_stream(
            _arrivals(spark, data_dir, "avaliacao"),
            staged(spark, data_dir, "aluno"),
            staged(spark, data_dir, "turma"),
            f"{path}/estado",
            f"{path}/mart",
            f"{path}/checkpoint",
        )
    )
    return spark.read.parquet(f"{path}/mart")
