"""The declared data-quality contract of the staged tables and the marts.

82 generic checks (not-null, unique, unique combination, accepted values,
ranges, expressions and relationships) plus three checks of attendance
periods: that each period ends after it starts, that distinct periods follow
each other in start order, and that period dates fall in the enrolment year.
Not-null and unique-combination checks pass up to 10 violations, warn up to
1000 and error above; every other check errors on any violation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions import flag
from boletim.operators.cleaning import require_values
from boletim.operators.quality import Check, check_report, failing_rows, repeatable_flag
from boletim.plans.staging import AGE_BANDS, CORE_SUBJECTS, STAGING_TABLES, SUBJECT_NAMES
from boletim.session import cut_lineage, lookup

WARN_AFTER = 10
ERROR_AFTER = 1000
YEAR_START, YEAR_END = "2000-01-01", "2000-12-31"
SCHOOL_YEAR = 2000


def not_null(c: str) -> Check:
    return Check("not_null", (c,), warn_after=WARN_AFTER, error_after=ERROR_AFTER)


def unique_combination(*cols: str) -> Check:
    return Check("unique_combination", tuple(cols), warn_after=WARN_AFTER, error_after=ERROR_AFTER)


def unique(c: str) -> Check:
    return Check("unique", (c,))


def accepted_values(c: str, values) -> Check:
    return Check("accepted_values", (c,), values=tuple(values))


def accepted_range(c: str, lo=None, hi=None) -> Check:
    return Check("accepted_range", (c,), lo=lo, hi=hi)


def relationship(c: str, parent: str, parent_column: str | None = None) -> Check:
    return Check("relationship", (c,), parent=parent, parent_column=parent_column or c)


def date_in_year(c: str) -> Check:
    return Check("expression", (c,), expression=f"`{c}` BETWEEN DATE'{YEAR_START}' AND DATE'{YEAR_END}'")


STUDENT_COLUMNS = ("id_aluno", "id_turma", "faixa_etaria", "bairro")
ENROLMENT_COLUMNS = ("ano", "id_turma", "id_aluno")
ATTENDANCE_COLUMNS = ("id_escola", "id_aluno", "id_turma", "data_inicio", "data_fim", "disciplina", "frequencia")
GRADE_COLUMNS = ("lingua_portuguesa", "ciencias", "ingles", "matematica")
PCT_COLUMNS = tuple(
    f"pct_alunos_{outcome}_{s}" for s in CORE_SUBJECTS for outcome in ("aprovados", "reprovados")
)

STUDENT_CHECKS = [
    *[not_null(c) for c in STUDENT_COLUMNS],
    unique("id_aluno"),
    unique_combination(*STUDENT_COLUMNS),
    accepted_values("faixa_etaria", AGE_BANDS),
]
SCHOOL_CHECKS = [
    not_null("id_escola"),
    not_null("bairro"),
    unique("id_escola"),
    unique("bairro"),
    unique_combination("id_escola", "bairro"),
]
ENROLMENT_CHECKS = [
    *[not_null(c) for c in ENROLMENT_COLUMNS],
    unique("id_aluno"),
    unique_combination(*ENROLMENT_COLUMNS),
    accepted_values("ano", [SCHOOL_YEAR]),
    relationship("id_aluno", "stg_aluno"),
]
REPEATED_RECORDS = unique_combination(*ATTENDANCE_COLUMNS)
ATTENDANCE_CHECKS = [
    *[not_null(c) for c in ATTENDANCE_COLUMNS],
    REPEATED_RECORDS,
    accepted_values("disciplina", SUBJECT_NAMES),
    accepted_range("frequencia", 0, 100),
    relationship("id_escola", "stg_escola"),
    relationship("id_aluno", "stg_aluno"),
    relationship("id_turma", "stg_turma"),
    date_in_year("data_inicio"),
    date_in_year("data_fim"),
]
ASSESSMENT_CHECKS = [
    *[not_null(c) for c in ("id_aluno", "id_turma", "frequencia", "bimestre")],
    unique_combination("id_aluno", "id_turma", "bimestre"),
    accepted_range("frequencia", 0, 100),
    accepted_range("bimestre", 1, 4),
    *[accepted_range(c, 0, 10) for c in GRADE_COLUMNS],
    relationship("id_aluno", "stg_aluno"),
    relationship("id_turma", "stg_turma"),
]
AGE_MART_CHECKS = [
    *[not_null(c) for c in ("faixa_etaria", "total_alunos", *PCT_COLUMNS)],
    unique("faixa_etaria"),
    accepted_values("faixa_etaria", AGE_BANDS),
    accepted_range("total_alunos", lo=0),
    *[accepted_range(c, 0, 100) for c in PCT_COLUMNS],
    relationship("faixa_etaria", "stg_aluno"),
]
NEIGHBOURHOOD_MART_CHECKS = [
    *[not_null(c) for c in ("bairro", "total_alunos", *PCT_COLUMNS)],
    unique("bairro"),
    accepted_range("total_alunos", lo=1),
    *[accepted_range(c, 0, 100) for c in PCT_COLUMNS],
    relationship("bairro", "stg_aluno"),
]

# Relation -> its declared generic checks.
CONTRACT = {
    "stg_aluno": STUDENT_CHECKS,
    "stg_escola": SCHOOL_CHECKS,
    "stg_turma": ENROLMENT_CHECKS,
    "stg_frequencia": ATTENDANCE_CHECKS,
    "stg_avaliacao": ASSESSMENT_CHECKS,
    "mart_resultado_por_faixa_etaria": AGE_MART_CHECKS,
    "mart_resultado_por_bairro": NEIGHBOURHOOD_MART_CHECKS,
}


# ---------------------------------------------------------------- period checks


def period_order_violations(attendance: DataFrame) -> DataFrame:
    """Distinct periods that do not end after they start (a NULL date fails)."""
    periods = attendance.select("data_inicio", "data_fim").distinct()
    flagged = periods.withColumn(
        "data_fim_maior_data_inicio", flag(F.col("data_fim") > F.col("data_inicio"))
    )
    return flagged.where(F.col("data_fim_maior_data_inicio") == 0)


def period_sequence_violations(attendance: DataFrame) -> DataFrame:
    """Distinct periods whose successor in (start, end) order does not start later.

    In that order a successor can start no later only when it shares the start,
    so the window is partitioned by start: each start with k distinct ends gives
    k - 1 rows, and no single task ever holds the whole calendar.
    """
    periods = attendance.select("data_inicio", "data_fim").distinct().where(F.col("data_inicio").isNotNull())
    w = Window.partitionBy("data_inicio").orderBy(F.col("data_fim").asc_nulls_last())
    nxt = periods.withColumn("proxima_data_inicio", F.lead("data_inicio").over(w))
    return nxt.where(F.col("proxima_data_inicio").isNotNull()).select(
        "data_inicio",
        "proxima_data_inicio",
        (F.col("proxima_data_inicio") > F.col("data_inicio")).alias("proxima_data_inicio_maior_que_anterior"),
    )


def year_coherence_violations(attendance: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Distinct student-class periods with a date outside the enrolment year.

    Attendance and enrolments are reduced to distinct keys first, then joined on
    (student, class); NULL ids never match, and periods without an enrolment are
    skipped.  The output carries no ids, so equal rows repeat.  Attendance is
    shuffled once, by student and class, for both steps.
    """
    dated = require_values(attendance, ["id_aluno", "id_turma"]).select("id_aluno", "id_turma", "data_inicio", "data_fim")
    periods = dated.repartition("id_aluno", "id_turma").distinct()
    years = enrolments.select("ano", "id_aluno", "id_turma").distinct()
    joined = periods.join(years, ["id_aluno", "id_turma"], "inner")
    out = joined.select(
        "data_inicio",
        "data_fim",
        "ano",
        flag(F.year("data_inicio") == F.col("ano")).alias("data_inicio_coerente_com_ano"),
        flag(F.year("data_fim") == F.col("ano")).alias("data_fim_coerente_com_ano"),
    )
    return out.where((F.col("data_inicio_coerente_com_ano") == 0) | (F.col("data_fim_coerente_com_ano") == 0))


# ---------------------------------------------------------------- reports


def relation_report(model: str, df: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    return check_report(df, CONTRACT[model], parents)


def failing_records(staged: dict[str, DataFrame]) -> DataFrame:
    """Every staged record that fails a declared check, once for each: tabela, verificacao, coluna, its ids, registro.

    ``registro`` holds all columns of the record as JSON, NULLs included.
    """
    ids = {"id_escola": "bigint", "id_aluno": "string", "id_turma": "bigint"}
    out = None
    for table, model in STAGING_TABLES.items():
        df = staged[model]
        record = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("registro")
        own = [F.col(c) if c in df.columns else F.lit(None).cast(kind).alias(c) for c, kind in ids.items()]
        rows = failing_rows(df, CONTRACT[model], staged).select(F.lit(table).alias("tabela"), "verificacao", "coluna", *own, record)
        out = rows if out is None else out.unionByName(rows)
    return out


def period_checks_report(attendance: DataFrame, enrolments: DataFrame) -> DataFrame:
    """The three period checks on attendance, graded like any other check."""
    parts = [
        ("assert_data_inicio_data_fim", "data_inicio,data_fim", period_order_violations(attendance)),
        ("assert_data_inicio_por_mes", "data_inicio,data_fim", period_sequence_violations(attendance)),
        (
            "assert_datas_coerentes_ano_turma",
            "id_aluno,id_turma,data_inicio,data_fim,ano",
            year_coherence_violations(attendance, enrolments),
        ),
    ]
    out = None
    for name, cols, v in parts:
        one = v.agg(F.count(F.lit(1)).alias("violacoes")).select(
            F.lit(name).alias("verificacao"),
            F.lit(cols).alias("colunas"),
            F.col("violacoes"),
            F.when(F.col("violacoes") > 0, "error").otherwise("pass").alias("estado"),
        )
        out = one if out is None else out.unionByName(one)
    return out


def class_years(enrolments: DataFrame) -> DataFrame:
    """Each class with students, as ``turma``, and the year of all its enrolments, as ``ano_turma``: NULL if they differ or one lacks it."""
    one_year = (F.count("ano") == F.count(F.lit(1))) & (F.min("ano") == F.max("ano"))
    enrolled = require_values(enrolments, ["id_aluno", "id_turma"])
    return enrolled.groupBy(F.col("id_turma").alias("turma")).agg(F.when(one_year, F.min("ano")).alias("ano_turma"))


def condensed_attendance(attendance: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Attendance with equal rows counted, as ``copias``, after all that no check of repeats or periods needs is left out.

    Only rows that may be repeated, or whose dates may differ from the year of
    an enrolment, are kept whole (``inteira``).  Of the others only the period
    remains, so that they shrink to a few rows before anything is shuffled.
    """
    rows = repeatable_flag(attendance, ATTENDANCE_COLUMNS, "__repetivel")
    years, other_year = lookup(class_years(enrolments)), F.lit(True)
    if years is not None:
        rows = rows.join(years, F.col("id_turma") == F.col("turma"), "left")
        same = (F.year("data_inicio") == F.col("ano_turma")) & (F.year("data_fim") == F.col("ano_turma"))
        other_year = F.col("turma").isNotNull() & ~F.coalesce(same, F.lit(False))
    rows = rows.withColumn("inteira", F.col("__repetivel") | other_year)
    period = ("data_inicio", "data_fim")
    needed = [F.col(c) if c in period else F.when(F.col("inteira"), F.col(c)).alias(c) for c in ATTENDANCE_COLUMNS]
    return rows.select("inteira", *needed).groupBy("inteira", *ATTENDANCE_COLUMNS).agg(F.count(F.lit(1)).alias("copias"))


def repeated_records_report(condensed: DataFrame) -> DataFrame:
    """The check of attendance for repeated records, from ``condensed_attendance``."""
    repeated = condensed.agg(F.count_if(F.col("inteira") & (F.col("copias") > 1)).alias("violacoes"))
    return repeated.select(
        F.lit(REPEATED_RECORDS.kind).alias("verificacao"),
        F.lit(REPEATED_RECORDS.label).alias("colunas"),
        "violacoes",
        REPEATED_RECORDS.grade(F.col("violacoes")).alias("estado"),
    )


def quality_report(staged: dict[str, DataFrame], marts: dict[str, DataFrame]) -> DataFrame:
    """All 85 checks: one row per check with modelo, verificacao, colunas, violacoes, estado.

    ``staged`` maps stg_* names to staged relations and ``marts`` the two mart
    names to their DataFrames.  Attendance, the largest, is read twice: for the
    checks on its rows, and for a stored table of its periods that answers the
    rest.  Looking up repeated records and keys without a parent reads it besides.
    """
    relations = {**staged, **marts}
    condensed = cut_lineage(condensed_attendance(staged["stg_frequencia"], staged["stg_turma"]))
    reports = []
    for model, checks in CONTRACT.items():
        if model == "stg_frequencia":
            checks = [c for c in checks if c != REPEATED_RECORDS]
        reports.append((model, check_report(relations[model], checks, staged)))
    reports.append(("stg_frequencia", repeated_records_report(condensed)))
    reports.append(("stg_frequencia", period_checks_report(condensed, staged["stg_turma"])))
    return reduce(DataFrame.unionByName, [report.select(F.lit(model).alias("modelo"), "*") for model, report in reports])
