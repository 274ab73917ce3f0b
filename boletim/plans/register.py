"""One register of all students and classes: where each pair is known, its results, and why it may lack them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.functions import in_range_or_null, round_decimal
from boletim.operators.cleaning import require_values
from boletim.operators.metrics import classify_threshold
from boletim.plans.outcomes import FAIL, KEYS, PASS, result_column
from boletim.plans.staging import CORE_SUBJECTS

#: What a pair is known by, in the order of the register's columns.
SOURCES = ("no_cadastro", "na_matricula", "na_avaliacao", "na_frequencia")


def student_class_register(
    students: DataFrame, enrolments: DataFrame, assessments: DataFrame, attendance: DataFrame, subjects: Sequence[str] = CORE_SUBJECTS, cutoff: float = 5.0
) -> DataFrame:
    """One row per student and class found in any of the staged tables.

    Each table adds rows that say what it knows of a pair, and one aggregation
    brings them together, so no table is joined to another.  Grades and
    attendance, the large tables, are reduced to a row per pair before.
    ``motivos`` names what keeps a pair without an outcome; pairs with one have
    the results of ``student_outcomes``.
    """
    keys = list(KEYS)
    known = lambda df, name, *more: require_values(df, keys).select(*keys, F.lit(True).alias(name), *more)
    complete = require_values(assessments, [*keys, *subjects]).select(*keys, *subjects).distinct()
    parts = [
        known(students, "no_cadastro", F.col("bairro").isNotNull().alias("tem_bairro")),
        known(enrolments, "na_matricula"),
        known(assessments, "na_avaliacao"),
        complete.groupBy(*keys).agg(*[F.avg(s).alias(s) for s in subjects]).withColumn("tem_notas", F.lit(True)),
        known(attendance.groupBy(*keys).agg(F.avg(in_range_or_null("frequencia", 0, 100)).alias("frequencia_media")), "na_frequencia", "frequencia_media"),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    flags = [F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in (*SOURCES, "tem_bairro", "tem_notas")]
    pairs = rows.groupBy(*keys).agg(*flags, *[F.max(c).alias(c) for c in (*subjects, "frequencia_media")])
    missing = [
        F.when(~F.col("tem_notas"), "sem_notas"),
        F.when(~F.col("no_cadastro"), "sem_cadastro"),
        F.when(F.col("no_cadastro") & ~F.col("tem_bairro"), "sem_bairro"),
        F.when(~F.col("na_matricula"), "sem_matricula"),
    ]
    pairs = pairs.withColumn("motivos", F.array_compact(F.array(*missing)))
    result = lambda s: F.when(F.size("motivos") == 0, classify_threshold(round_decimal(F.col(s), 1), cutoff, PASS, FAIL))
    return pairs.select(*keys, *SOURCES, "motivos", *[result(s).alias(result_column(s)) for s in subjects], "frequencia_media")
