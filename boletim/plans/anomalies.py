"""Row listings behind the data checks, for repair at the source.

Each listing returns the offending rows, values or keys of one check, so its
size matches the check's violation count; the quarantine jobs split a staged
table into accepted rows and rows with their reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.functions import date_between, normalize_text
from boletim.operators.quality import orphan_flag, orphans, repeated_flag, split_repeated
from boletim.plans.checks import ATTENDANCE_COLUMNS, GRADE_COLUMNS, YEAR_END, YEAR_START
from boletim.plans.staging import AGE_BANDS, SUBJECT_NAMES, SUBJECTS

ATTENDANCE_KEY = ("id_escola", "id_aluno", "id_turma", "data_inicio", "data_fim", "disciplina")
ASSESSMENT_COLUMNS = ("id_aluno", "id_turma", "frequencia", "bimestre", *GRADE_COLUMNS)


def orphan_enrolment_rows(enrolments: DataFrame, students: DataFrame) -> DataFrame:
    """Enrolment rows whose non-NULL student id is absent from the registry."""
    return orphans(enrolments, "id_aluno", students, "id_aluno")


def with_attendance_orphan_flags(attendance: DataFrame, schools: DataFrame, students: DataFrame, classes: DataFrame) -> DataFrame:
    flagged = orphan_flag(attendance, "id_escola", schools, "id_escola", "escola_orfa")
    flagged = orphan_flag(flagged, "id_aluno", students, "id_aluno", "aluno_orfa")
    return orphan_flag(flagged, "id_turma", classes, "id_turma", "turma_orfa")


def orphan_attendance_rows(attendance: DataFrame, schools: DataFrame, students: DataFrame, classes: DataFrame) -> DataFrame:
    """Attendance rows with at least one orphan key, flagged per key."""
    flagged = with_attendance_orphan_flags(attendance, schools, students, classes)
    return flagged.where(F.col("escola_orfa") | F.col("aluno_orfa") | F.col("turma_orfa")).select(
        *ATTENDANCE_COLUMNS, "escola_orfa", "aluno_orfa", "turma_orfa"
    )


def with_assessment_orphan_flags(assessments: DataFrame, students: DataFrame, classes: DataFrame) -> DataFrame:
    flagged = orphan_flag(assessments, "id_aluno", students, "id_aluno", "aluno_orfa")
    return orphan_flag(flagged, "id_turma", classes, "id_turma", "turma_orfa")


def orphan_assessment_rows(assessments: DataFrame, students: DataFrame, classes: DataFrame) -> DataFrame:
    """Assessment rows whose student or class is unknown, flagged per key."""
    flagged = with_assessment_orphan_flags(assessments, students, classes)
    return flagged.where(F.col("aluno_orfa") | F.col("turma_orfa")).select(
        *ASSESSMENT_COLUMNS, "aluno_orfa", "turma_orfa"
    )


def duplicate_attendance_rows(attendance: DataFrame) -> DataFrame:
    """Seven-column combinations held by two or more rows, with how often."""
    return (
        split_repeated(attendance, ATTENDANCE_COLUMNS)[1]
        .groupBy(*ATTENDANCE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("ocorrencias"))
        .where(F.col("ocorrencias") > 1)
    )


def attendance_rate_conflicts(attendance: DataFrame) -> DataFrame:
    """Record keys sent with two or more distinct rates."""
    return (
        split_repeated(attendance, ATTENDANCE_KEY)[1]
        .groupBy(*ATTENDANCE_KEY)
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.count_distinct("frequencia").alias("taxas"),
            F.min("frequencia").alias("menor"),
            F.max("frequencia").alias("maior"),
        )
        .where(F.col("taxas") > 1)
    )


def duplicate_student_ids(students: DataFrame) -> DataFrame:
    """Student ids on two or more registry rows and how their rows differ."""
    variant = F.struct("id_turma", "faixa_etaria", "bairro")
    return (
        students.where(F.col("id_aluno").isNotNull())
        .groupBy("id_aluno")
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.count_distinct("id_turma").alias("turmas"),
            # A struct is never NULL, so combinations holding NULLs still count.
            F.count_distinct(variant).alias("variantes"),
        )
        .where(F.col("linhas") > 1)
    )


def unknown_subject_codes(raw_attendance: DataFrame) -> DataFrame:
    """Raw subject codes staging cannot decode, exactly as stored, with their rows."""
    code = F.col("disciplina").cast("string")
    unknown = code.isNotNull() & ~normalize_text(code).isin(list(SUBJECTS))
    return (
        raw_attendance.where(unknown)
        .groupBy(code.alias("codigo"))
        .agg(F.count(F.lit(1)).alias("linhas"))
    )


def unknown_age_bands(students: DataFrame) -> DataFrame:
    """Staged age-band values outside the accepted list, with their rows."""
    band = F.col("faixa_etaria")
    return (
        students.where(band.isNotNull() & ~band.isin(list(AGE_BANDS)))
        .groupBy("faixa_etaria")
        .agg(F.count(F.lit(1)).alias("linhas"))
    )


def out_of_range_values(attendance: DataFrame, assessments: DataFrame) -> DataFrame:
    """One row per offending staged row and column: rates, terms and grades out of range.

    Each table is scanned once: its candidate columns become an array of
    (column, value, bounds) entries, exploded, then filtered.
    """

    def offenders(df: DataFrame, table: str, bounds: dict[str, tuple[float, float]]) -> DataFrame:
        entries = F.array(
            *[
                F.struct(F.lit(c).alias("coluna"), F.col(c).cast("double").alias("valor"), F.lit(lo).cast("double").alias("lo"), F.lit(hi).cast("double").alias("hi"))
                for c, (lo, hi) in bounds.items()
            ]
        )
        exploded = df.select("id_aluno", "id_turma", F.explode(entries).alias("e"))
        v = F.col("e.valor")
        return exploded.where(v.isNotNull() & ((v < F.col("e.lo")) | (v > F.col("e.hi")))).select(
            F.lit(table).alias("tabela"), F.col("e.coluna").alias("coluna"), v.alias("valor"), "id_aluno", "id_turma"
        )

    grade_bounds = {c: (0.0, 10.0) for c in GRADE_COLUMNS}
    return offenders(attendance, "frequencia", {"frequencia": (0.0, 100.0)}).unionByName(
        offenders(assessments, "avaliacao", {"frequencia": (0.0, 100.0), "bimestre": (1.0, 4.0), **grade_bounds})
    )


def students_without_enrolment(students: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Registry ids that never occur in enrolments, with their registry rows."""
    enrolled = enrolments.where(F.col("id_aluno").isNotNull()).select("id_aluno").distinct()
    return (
        students.where(F.col("id_aluno").isNotNull())
        .join(enrolled, "id_aluno", "left_anti")
        .groupBy("id_aluno")
        .agg(F.count(F.lit(1)).alias("linhas"))
    )


# ---------------------------------------------------------------- flags and quarantine


def _in_2000(c: str) -> Column:
    return F.coalesce(date_between(c, YEAR_START, YEAR_END), F.lit(True))


def attendance_check_flags(attendance: DataFrame, schools: DataFrame, students: DataFrame, classes: DataFrame) -> DataFrame:
    """Every staged attendance row with one pass/fail boolean per row-level check."""
    flagged = repeated_flag(attendance, ATTENDANCE_COLUMNS, "repetida")
    flagged = with_attendance_orphan_flags(flagged, schools, students, classes)
    no_null = F.lit(True)
    for c in ATTENDANCE_COLUMNS:
        no_null = no_null & F.col(c).isNotNull()
    return flagged.select(
        *ATTENDANCE_COLUMNS,
        no_null.alias("ok_nao_nulo"),
        F.coalesce(F.col("disciplina").isin(list(SUBJECT_NAMES)), F.lit(True)).alias("ok_disciplina"),
        F.coalesce(F.col("frequencia").between(0, 100), F.lit(True)).alias("ok_frequencia"),
        _in_2000("data_inicio").alias("ok_data_inicio"),
        _in_2000("data_fim").alias("ok_data_fim"),
        (~F.col("escola_orfa")).alias("ok_escola"),
        (~F.col("aluno_orfa")).alias("ok_aluno"),
        (~F.col("turma_orfa")).alias("ok_turma"),
        (~F.col("repetida")).alias("ok_unico"),
    )


def _reasons(named: list[tuple[str, Column]]) -> Column:
    """Array of the names whose condition holds, in the given order."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in named]), lambda x: x.isNotNull()
    )


def attendance_reasons(flagged: DataFrame) -> DataFrame:
    """Attendance rows (with orphan flags) and ``motivos``, their failing row checks."""
    any_null = F.lit(False)
    for c in ATTENDANCE_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    reasons = _reasons(
        [
            ("nulo", any_null),
            ("fora_do_intervalo", F.coalesce(~F.col("frequencia").between(0, 100), F.lit(False))),
            ("data_fora_de_2000", ~(_in_2000("data_inicio") & _in_2000("data_fim"))),
            ("escola_orfa", F.col("escola_orfa")),
            ("aluno_orfa", F.col("aluno_orfa")),
            ("turma_orfa", F.col("turma_orfa")),
        ]
    )
    return flagged.select(*ATTENDANCE_COLUMNS, reasons.alias("motivos"))


def assessment_reasons(flagged: DataFrame) -> DataFrame:
    """Assessment rows (with orphan flags) and ``motivos``, their failing row checks."""
    any_null = F.lit(False)
    for c in ("id_aluno", "id_turma", "frequencia", "bimestre"):
        any_null = any_null | F.col(c).isNull()
    grade_out = F.lit(False)
    for c in GRADE_COLUMNS:
        grade_out = grade_out | F.coalesce(~F.col(c).between(0, 10), F.lit(False))
    reasons = _reasons(
        [
            ("nulo", any_null),
            ("frequencia_fora", F.coalesce(~F.col("frequencia").between(0, 100), F.lit(False))),
            ("bimestre_fora", F.coalesce(~F.col("bimestre").between(1, 4), F.lit(False))),
            ("nota_fora", grade_out),
            ("aluno_orfa", F.col("aluno_orfa")),
            ("turma_orfa", F.col("turma_orfa")),
        ]
    )
    return flagged.select(*ASSESSMENT_COLUMNS, reasons.alias("motivos"))


def split_quarantine(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without reasons, quarantined rows with reasons)."""
    has_reason = F.size("motivos") > 0
    accepted = judged.where(~has_reason).drop("motivos")
    return accepted, judged.where(has_reason)
