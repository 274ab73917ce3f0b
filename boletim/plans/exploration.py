"""Exploration of the raw extracts: profiles, cleaned assessments, distributions.

This path works on the raw files, not on staging: it imputes missing grades
with medians where the outcome models discard incomplete rows, so its
populations differ from the marts' on purpose.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.functions import safe_percent
from boletim.operators.cleaning import dedupe_rows, drop_null_rows, impute_median, rename_columns
from boletim.operators.metrics import top_k, value_shares
from boletim.operators.profiling import QUARTILE_LABELS, profile_table, quartile_label
from boletim.operators.quality import split_repeated
from boletim.plans.staging import AGE_BANDS, SUBJECTS
from boletim.session import cut_lineage

# Grade columns of the cleaned assessments, in output order, and the subjects
# of the exploration reports.
CLEAN_GRADES = ("lingua_portuguesa", "ciencias", "matematica")
# Exact decimal used to sum grades and rates, which carry at most a few decimals.
SUM_DECIMAL = "decimal(24,6)"


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile of each raw table, one row per table and column."""
    out = None
    for name, df in tables.items():
        p = profile_table(df, name)
        out = p if out is None else out.unionByName(p)
    return out


def clean_assessments(raw: DataFrame, subjects: Mapping[str, str] = SUBJECTS) -> DataFrame:
    """Deduplicate raw assessments, drop English, impute medians, name subjects.

    Medians are exact over the deduplicated rows; grades and rates have bounded
    domains (two decimals), so the percentile buffers stay small at any scale.
    """
    english = [code for code, name in subjects.items() if name == "ingles"]
    kept_codes = [code for code, name in subjects.items() if name != "ingles"]
    deduped = dedupe_rows(raw).drop(*english)
    filled = impute_median(deduped, [*kept_codes, "frequencia"])
    renamed = rename_columns(filled, {code: subjects[code] for code in kept_codes})
    return renamed.select("id_aluno", "id_turma", "frequencia", "bimestre", *CLEAN_GRADES)


def attendance_by_subject(raw: DataFrame, subjects: Mapping[str, str] = SUBJECTS) -> DataFrame:
    """Subjects ranked by exact mean attendance rate, English excluded.

    Codes are matched exactly: case or space variants and unknown codes stay as
    their own groups.  The mean is summed in decimal and rounded half to even.
    """
    english = [code for code, name in subjects.items() if name == "ingles"]
    code = F.col("disciplina").cast("string")
    once, rest = split_repeated(raw, raw.columns)
    rest = dedupe_rows(rest)
    deduped = (rest if once is None else once.unionByName(rest)).where(code.isNotNull() & ~code.isin(english))
    recoded = F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for kv in subjects.items() if kv[1] != "ingles" for x in kv]), code),
        code,
    )
    rate = F.col("frequencia").cast(SUM_DECIMAL)
    means = deduped.groupBy(recoded.alias("disciplina")).agg(
        F.bround(F.sum(rate) / F.count(rate), 2).cast("double").alias("frequencia")
    )
    return means.orderBy(F.col("frequencia").desc_nulls_last(), F.col("disciplina"))


def complete_students(raw_students: DataFrame) -> DataFrame:
    """Raw registry rows with no NULL anywhere; repeated rows stay."""
    return drop_null_rows(raw_students)


def age_band_shares(raw_students: DataFrame) -> DataFrame:
    """Complete rows per age band exactly as written, and each band's share (one decimal)."""
    shares = value_shares(complete_students(raw_students), "faixa_etaria", "alunos", "pct", 1, "decimal(4,1)")
    return shares.orderBy(F.col("alunos").desc(), F.col("faixa_etaria"))


def neighbourhood_counts(raw_students: DataFrame) -> DataFrame:
    """Complete rows per neighbourhood and each one's share (two decimals)."""
    return value_shares(complete_students(raw_students), "bairro", "alunos", "pct", 2, "decimal(5,2)")


def top_neighbourhoods_by_students(raw_students: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` neighbourhoods with the most complete rows, ties by smaller code."""
    counts = complete_students(raw_students).groupBy("bairro").agg(F.count(F.lit(1)).alias("alunos"))
    return top_k(counts, [F.col("alunos").desc(), F.col("bairro").asc()], k)


def grades_long(clean: DataFrame, subjects: Sequence[str] = CLEAN_GRADES, keep: Sequence[str] = ()) -> DataFrame:
    """One row per cleaned row and subject: disciplina, nota (plus ``keep`` columns)."""
    entries = F.array(*[F.struct(F.lit(s).alias("disciplina"), F.col(s).alias("nota")) for s in subjects])
    return clean.select(*keep, F.inline(entries))


def grade_histogram(raw: DataFrame, subjects: Mapping[str, str] = SUBJECTS) -> DataFrame:
    """How many deduplicated raw assessments have each grade: disciplina, nota (NULL too), n.

    Grades have two decimals, so this table stays small at any scale; medians,
    quartiles, counts and shares all come from it.  It is written once.
    """
    named = dedupe_rows(raw).select(*[F.col(code).alias(name) for code, name in subjects.items() if name in CLEAN_GRADES])
    return cut_lineage(grades_long(named).groupBy("disciplina", "nota").agg(F.count(F.lit(1)).alias("n")))


def quartile_cuts(histogram: DataFrame) -> DataFrame:
    """Per subject: the median that fills missing grades, and with them filled q1, q2 (median) and q3.

    Quantiles are exact and interpolated; two that coincide are an error.
    """
    fill = histogram.groupBy("disciplina").agg(F.percentile("nota", F.lit(0.5), F.col("n")).alias("padrao"))
    filled = histogram.join(F.broadcast(fill), "disciplina").withColumn("nota", F.coalesce("nota", "padrao"))
    q = F.percentile(F.col("nota"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n"))
    cuts = filled.groupBy("disciplina", "padrao").agg(q.alias("q"))
    q1, q2, q3 = F.col("q")[0], F.col("q")[1], F.col("q")[2]
    clash = (q1 == q2) | (q2 == q3)
    guard = F.when(clash, F.raise_error(F.concat(F.lit("equal quartile cut points for "), F.col("disciplina"))))
    return cuts.select("disciplina", "padrao", F.coalesce(guard.cast("double"), q1).alias("q1"), q2.alias("q2"), q3.alias("q3"))


def in_quartile_bands(long: DataFrame, cuts: DataFrame) -> DataFrame:
    """Grades in long form, missing ones filled, with their subject's quartile band in ``categoria``.

    The cut points are one row per subject, joined as a broadcast.
    """
    joined = long.join(F.broadcast(cuts), "disciplina").withColumn("nota", F.coalesce("nota", "padrao"))
    return joined.withColumn("categoria", quartile_label(F.col("nota"), F.col("q1"), F.col("q2"), F.col("q3")))


def grade_distribution(histogram: DataFrame) -> DataFrame:
    """Per subject and quartile band: median, row count and share (all four bands listed)."""
    labelled = in_quartile_bands(histogram, quartile_cuts(histogram))
    counts = labelled.groupBy("disciplina").agg(
        F.sum("n").alias("__total"),
        F.first("q2").alias("mediana"),
        F.array(
            *[F.struct(F.lit(x).alias("categoria"), F.coalesce(F.sum(F.when(F.col("categoria") == x, F.col("n"))), F.lit(0)).alias("alunos")) for x in QUARTILE_LABELS]
        ).alias("faixas"),
    )
    return counts.select("disciplina", "mediana", "__total", F.inline("faixas")).select(
        "disciplina", "categoria", "mediana", "alunos", safe_percent(F.col("alunos"), F.col("__total"), 1, "decimal(4,1)").alias("pct")
    )


def _label_column(label: str) -> str:
    import unicodedata

    plain = unicodedata.normalize("NFKD", label).encode("ascii", "ignore").decode()
    return plain.lower().replace(" ", "_")


def grade_matrix(
    raw: DataFrame, raw_students: DataFrame, histogram: DataFrame, subjects: Mapping[str, str] = SUBJECTS, bands: Sequence[str] = AGE_BANDS
) -> DataFrame:
    """Per subject and age band, exact sums of cleaned grades in each quartile band.

    Assessments match complete registry rows on the raw id bytes and class; a
    row matching two registry rows counts twice.  A band with rows but none in a
    quartile gets 0 there; a band with no rows at all gets NULL throughout.
    """
    keys = ["id_aluno", "id_turma"]
    named = dedupe_rows(raw).select(*keys, *[F.col(code).alias(name) for code, name in subjects.items() if name in CLEAN_GRADES])
    students = complete_students(raw_students).where(F.col("faixa_etaria").isin(list(bands))).select(*keys, "faixa_etaria")
    matched = grades_long(named.join(students, keys), keep=["faixa_etaria"])
    labelled = in_quartile_bands(matched, quartile_cuts(histogram))
    grade = F.col("nota").cast(SUM_DECIMAL)
    sums = labelled.groupBy("disciplina", "faixa_etaria").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("categoria") == lab, grade)), F.lit(0)).cast("double").alias(_label_column(lab))
            for lab in QUARTILE_LABELS
        ]
    )
    grid = histogram.select("disciplina").distinct().select("disciplina", F.explode(F.array(*[F.lit(b) for b in bands])).alias("faixa_etaria"))
    return grid.join(sums, ["disciplina", "faixa_etaria"], "left")


# ---------------------------------------------------------------- all in one


def measures(df: DataFrame, analysis: str, names: Sequence[str], subject: str | None = None, group: str | None = None, category: str | None = None) -> DataFrame:
    """Each measure of each row of an analysis as a row: analise, disciplina, grupo, categoria, medida, valor."""
    text = lambda c, name: (F.lit(None) if c is None else F.col(c)).cast("string").alias(name)
    entries = F.array(*[F.struct(F.lit(name).alias("medida"), F.col(name).cast("double").alias("valor")) for name in names])
    return df.select(F.lit(analysis).alias("analise"), text(subject, "disciplina"), text(group, "grupo"), text(category, "categoria"), F.inline(entries))


def exploration_report(tables: Mapping[str, DataFrame], subjects: Mapping[str, str] = SUBJECTS) -> DataFrame:
    """All figures of the exploration of the five raw tables, one row per measure.

    ``subjects`` maps subject codes to names.
    """
    students, assessments = tables["aluno"], tables["avaliacao"]
    histogram = grade_histogram(assessments, subjects)
    parts = [
        measures(profile_tables(tables), "profile_tables", ["linhas", "linhas_duplicadas", "nulos"], group="tabela", category="coluna"),
        measures(age_band_shares(students), "age_band_shares", ["alunos", "pct"], group="faixa_etaria"),
        measures(top_neighbourhoods_by_students(students), "top_neighbourhoods_by_students", ["alunos"], group="bairro"),
        measures(attendance_by_subject(tables["frequencia"], subjects), "attendance_by_subject", ["frequencia"], subject="disciplina"),
        measures(grade_distribution(histogram), "grade_distribution", ["mediana", "alunos", "pct"], subject="disciplina", category="categoria"),
        measures(
            grade_matrix(assessments, students, histogram, subjects), "grade_matrix", [_label_column(x) for x in QUARTILE_LABELS], subject="disciplina", group="faixa_etaria"
        ),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


# ---------------------------------------------------------------- estimates


def approx_grade_quartiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate q1, median and q3 of each cleaned grade and of the rate.

    ``percentile_approx`` keeps a fixed-size sketch per partition and group, so
    it runs in bounded memory on any input; each value returned is a real value
    whose rank is within n/accuracy of the target.
    """
    long = grades_long(clean, [*CLEAN_GRADES, "frequencia"])
    q = F.percentile_approx("nota", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return long.groupBy("disciplina").agg(q.alias("q")).select(
        "disciplina", F.col("q")[0].alias("q1"), F.col("q")[1].alias("mediana"), F.col("q")[2].alias("q3")
    )


def approx_top_neighbourhoods_by_students(raw_students: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest neighbourhoods by complete rows, from one partial-aggregated count.

    Counting per neighbourhood is combined map-side, so each task ships one
    counter per neighbourhood it saw; the final take-ordered keeps k rows per
    partition.  The counts are exact, which satisfies any error bound.
    """
    counts = complete_students(raw_students).groupBy("bairro").agg(F.count(F.lit(1)).cast("double").alias("alunos_estimados"))
    return top_k(counts, [F.col("alunos_estimados").desc(), F.col("bairro").asc()], k)
