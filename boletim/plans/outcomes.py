"""Student outcomes and the pass-rate marts built on them.

An outcome is one row per student x class x age band x neighbourhood with
pass/fail in Portuguese, mathematics and science.  Grades are deduplicated on
(student, class, three grades) before averaging, so two terms with the same
grades count once; a row missing any core grade is discarded; students need a
neighbourhood and an enrolment.  The mean is rounded to one decimal (at 15
significant digits, half away from zero) before it is compared with the cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions import round_decimal, safe_percent
from boletim.operators.cleaning import require_values
from boletim.operators.metrics import classify_threshold, conditional_rates
from boletim.plans.staging import CORE_SUBJECTS

PASS = "Aprovado"
FAIL = "Reprovado"
KEYS = ("id_aluno", "id_turma")
OUTCOME_KEYS = ("id_aluno", "id_turma", "faixa_etaria", "bairro")


def result_column(subject: str) -> str:
    return f"resultado_{subject}"


def student_outcomes(
    assessments: DataFrame,
    students: DataFrame,
    enrolments: DataFrame,
    subjects: Sequence[str] = CORE_SUBJECTS,
    cutoff: float = 5.0,
) -> DataFrame:
    """Pass or fail per subject for each student and class, from staged inputs."""
    keys = list(KEYS)
    # Grades and registry rows are hash-partitioned by (student, class) before
    # their deduplication: that one exchange serves the distinct, both joins
    # and the per-student aggregation, instead of one exchange per step.
    # Repeats are rare, so little is lost by skipping the map-side distinct.
    grades = require_values(assessments, [*keys, *subjects]).select(*keys, *subjects).repartition(*keys).distinct()
    registry = require_values(students, [*keys, "bairro"]).select(*OUTCOME_KEYS).repartition(*keys).distinct()
    enrolled = require_values(enrolments, keys).select(*keys)
    joined = grades.join(enrolled, keys, "left_semi").join(registry, keys, "inner")
    means = joined.groupBy(*OUTCOME_KEYS).agg(*[F.avg(s).alias(s) for s in subjects])
    return means.select(
        *OUTCOME_KEYS,
        *[classify_threshold(round_decimal(F.col(s), 1), cutoff, PASS, FAIL).alias(result_column(s)) for s in subjects],
    )


def pass_fail_conditions(subjects: Sequence[str] = CORE_SUBJECTS) -> dict[str, Column]:
    conds: dict[str, Column] = {}
    for s in subjects:
        conds[f"pct_alunos_aprovados_{s}"] = F.col(result_column(s)) == PASS
        conds[f"pct_alunos_reprovados_{s}"] = F.col(result_column(s)) == FAIL
    return conds


def pass_rates(outcomes: DataFrame, keys: Sequence[str], subjects: Sequence[str] = CORE_SUBJECTS) -> DataFrame:
    """Outcome rows per group and the exact pass and fail percentage of each subject."""
    return conditional_rates(outcomes, list(keys), pass_fail_conditions(subjects))


def pass_rates_by_age_band(outcomes: DataFrame) -> DataFrame:
    """The flagship mart: pass and fail shares per age band (NULL band is one group)."""
    return pass_rates(outcomes, ["faixa_etaria"])


def pass_rates_by_neighbourhood(outcomes: DataFrame) -> DataFrame:
    """Pass and fail shares per neighbourhood, with no minimum group size."""
    return pass_rates(outcomes, ["bairro"])


def pass_rates_by_school(outcomes: DataFrame, attendance: DataFrame) -> DataFrame:
    """Pass and fail shares per school, linking outcomes to schools through attendance.

    The link is the distinct (student, class, school) of attendance; an outcome
    linked to two schools counts for both.
    """
    links = require_values(attendance, [*KEYS, "id_escola"]).select(*KEYS, "id_escola").distinct()
    return pass_rates(outcomes.join(links, list(KEYS), "inner"), ["id_escola"])


def pass_rates_by_school_neighbourhood(outcomes: DataFrame, attendance: DataFrame, schools: DataFrame) -> DataFrame:
    """Pass and fail shares per neighbourhood of the schools that students attend.

    An outcome counts once in each neighbourhood that its student and class
    attend a school in; the student's own neighbourhood plays no part.
    """
    attended = require_values(attendance, [*KEYS, "id_escola"]).select(*KEYS, "id_escola").distinct()
    places = require_values(schools, ["id_escola", "bairro"]).select("id_escola", "bairro").distinct()
    links = attended.join(places, "id_escola").select(*KEYS, "bairro").distinct()
    return pass_rates(outcomes.drop("bairro").join(links, list(KEYS)), ["bairro"])


def school_results_given_intake(outcomes: DataFrame, attendance: DataFrame, subjects: Sequence[str] = CORE_SUBJECTS) -> DataFrame:
    """Passes per school and subject beside those its students' age bands and neighbourhoods suggest.

    ``esperados`` adds up, over the school's outcomes, the share of passes among
    all outcomes of the same age band and neighbourhood.  An outcome counts in
    every school its student and class attended, but once in those shares: one
    of its schools is marked, and only marked rows enter them.
    """
    links = require_values(attendance, [*KEYS, "id_escola"]).groupBy(*KEYS).agg(F.collect_set("id_escola").alias("escolas"))
    linked = outcomes.join(links, list(KEYS), "left").select("*", F.posexplode_outer("escolas").alias("posicao", "id_escola"))
    marked = F.coalesce(F.col("posicao"), F.lit(0)) == 0
    passed = {s: F.col(result_column(s)) == PASS for s in subjects}
    cells = linked.groupBy("faixa_etaria", "bairro", "id_escola").agg(
        F.count(F.lit(1)).alias("alunos"),
        F.count_if(marked).alias("marcados"),
        *[F.count_if(p).alias(f"aprovados_{s}") for s, p in passed.items()],
        *[F.count_if(p & marked).alias(f"marcados_{s}") for s, p in passed.items()],
    )
    intake = Window.partitionBy("faixa_etaria", "bairro")
    share = lambda s: F.sum(f"marcados_{s}").over(intake) / F.sum("marcados").over(intake)
    expected = cells.select("*", *[(F.col("alunos") * share(s)).alias(f"esperados_{s}") for s in subjects])
    schools = expected.where(F.col("id_escola").isNotNull()).groupBy("id_escola").agg(
        F.sum("alunos").alias("total_alunos"),
        *[F.sum(f"{kind}_{s}").alias(f"{kind}_{s}") for s in subjects for kind in ("aprovados", "esperados")],
    )
    rows = [F.struct(F.lit(s).alias("disciplina"), F.col(f"aprovados_{s}").alias("aprovados"), F.col(f"esperados_{s}").alias("esperados")) for s in subjects]
    return schools.select("id_escola", "total_alunos", F.inline(F.array(*rows))).select(
        "id_escola", "disciplina", "total_alunos", "aprovados", "esperados", (F.col("aprovados") / F.nullif("esperados", F.lit(0.0))).alias("razao")
    )


def outcomes_by_term(assessments: DataFrame, outcomes: DataFrame, subjects: Sequence[str] = CORE_SUBJECTS, cutoff: float = 5.0) -> DataFrame:
    """Pass or fail per subject for each student, class and term, for the pairs that have an outcome."""
    keys = [*KEYS, "bimestre"]
    grades = require_values(assessments, [*KEYS, *subjects]).select(*keys, *subjects).distinct()
    means = grades.join(outcomes.select(*KEYS), list(KEYS), "left_semi").groupBy(*keys).agg(*[F.avg(s).alias(s) for s in subjects])
    return means.select(*keys, *[classify_threshold(round_decimal(F.col(s), 1), cutoff, PASS, FAIL).alias(result_column(s)) for s in subjects])


def pass_rates_rollup(outcomes: DataFrame) -> DataFrame:
    """Pass and fail shares by age band and neighbourhood, with band subtotals and a total.

    One rollup aggregation; ``grouping_id`` names the level, so a NULL age band
    stays distinct from a subtotal.
    """
    conds = pass_fail_conditions()
    counts = outcomes.rollup("faixa_etaria", "bairro").agg(
        F.grouping_id().alias("__level"),
        F.count(F.lit(1)).alias("total_alunos"),
        *[F.count_if(c).alias(f"__k_{n}") for n, c in conds.items()],
    )
    nivel = (
        F.when(F.col("__level") == 0, "faixa_bairro").when(F.col("__level") == 1, "faixa").otherwise("total")
    )
    return counts.select(
        nivel.alias("nivel"),
        "faixa_etaria",
        "bairro",
        "total_alunos",
        *[safe_percent(F.col(f"__k_{n}"), F.col("total_alunos")).alias(n) for n in conds],
    )


def mart_reconciliation(outcomes: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Per mart: groups, summed totals against the outcome count, and groups not at 100%.

    A subject's pass plus fail share must be 100.00, or 100.01 on a rounding tie.
    """
    rows = outcomes.agg(F.count(F.lit(1)).alias("linhas_resultado"))
    result = None
    for name, mart in marts.items():
        off = F.lit(False)
        for s in CORE_SUBJECTS:
            total = F.col(f"pct_alunos_aprovados_{s}") + F.col(f"pct_alunos_reprovados_{s}")
            off = off | ~F.coalesce(total.isin(100, 100.01), F.lit(False))
        summary = mart.agg(
            F.count(F.lit(1)).alias("grupos"),
            F.coalesce(F.sum("total_alunos"), F.lit(0)).cast("bigint").alias("soma_total_alunos"),
            F.count_if(off).alias("grupos_fora_de_100"),
        ).crossJoin(rows)
        one = summary.select(
            F.lit(name).alias("modelo"),
            "grupos",
            "soma_total_alunos",
            "linhas_resultado",
            "grupos_fora_de_100",
            ((F.col("soma_total_alunos") == F.col("linhas_resultado")) & (F.col("grupos_fora_de_100") == 0)).alias("ok"),
        )
        result = one if result is None else result.unionByName(one)
    return result
