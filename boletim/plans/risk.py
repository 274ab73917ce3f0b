"""Which students are likely to fail a core subject in the last term.

A logistic regression per subject reads the grades of the first three terms.
Its weights are a table of a few rows, so next year's students are scored by a
join.  Students of the year it learns from are scored by weights that were
fitted without them: they are dealt into groups, and each group has weights of
its own, learned from the other groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions import round_decimal
from boletim.operators.cleaning import require_values
from boletim.operators.metrics import classify_threshold
from boletim.plans.outcomes import FAIL, KEYS, PASS
from boletim.plans.staging import CORE_SUBJECTS

LAST_TERM = 4
GROUPS = 3
SIGNALS = 4
WEIGHTS_SCHEMA = "grupo int, disciplina string, pesos array<double>"


def term_grades(assessments: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per student, class and core subject with a result in terms 1 to 3: ``sinais`` and the later ``nota_final``.

    ``sinais`` are a constant, the mean grade of the subject over those terms,
    its latest one, and the mean of all core subjects, scaled to -1 to 1.
    ``nota_final`` is the mean grade of the last term, NULL without one.
    """
    keys = [*KEYS, "bimestre"]
    grades = require_values(assessments, [*keys, *CORE_SUBJECTS]).where(F.col("bimestre").between(1, LAST_TERM))
    grades = grades.select(*keys, *CORE_SUBJECTS).distinct().join(outcomes.select(*KEYS), list(KEYS), "left_semi")
    terms = grades.groupBy(*keys).agg(*[F.avg(s).alias(s) for s in CORE_SUBJECTS])
    early = F.col("bimestre") < LAST_TERM
    pairs = terms.groupBy(*KEYS).agg(
        *[F.avg(F.when(early, F.col(s))).alias(f"media_{s}") for s in CORE_SUBJECTS],
        *[F.max_by(s, F.when(early, F.col("bimestre"))).alias(f"recente_{s}") for s in CORE_SUBJECTS],
        *[F.max(F.when(~early, F.col(s))).alias(f"final_{s}") for s in CORE_SUBJECTS],
    )
    scaled = lambda c: F.greatest(F.lit(0.0), F.least(F.lit(10.0), c)) / 5 - 1
    overall = reduce(lambda a, b: a + b, [scaled(F.col(f"media_{s}")) for s in CORE_SUBJECTS]) / len(CORE_SUBJECTS)
    rows = [
        F.struct(
            F.lit(s).alias("disciplina"),
            F.array(F.lit(1.0), scaled(F.col(f"media_{s}")), scaled(F.col(f"recente_{s}")), overall).alias("sinais"),
            F.col(f"final_{s}").alias("nota_final"),
        )
        for s in CORE_SUBJECTS
    ]
    return pairs.where(F.col(f"media_{CORE_SUBJECTS[0]}").isNotNull()).select(*KEYS, F.inline(F.array(*rows)))


def labelled(grades: DataFrame, cutoff: float = 5.0) -> DataFrame:
    """``grades`` with ``reprovado``, whether the last term was failed, and the student's ``grupo``."""
    failed = F.when(F.col("nota_final").isNotNull(), classify_threshold(round_decimal("nota_final", 1), cutoff, PASS, FAIL) == FAIL)
    return grades.select(
        *KEYS, "disciplina", "sinais", failed.alias("reprovado"), F.pmod(F.xxhash64("id_aluno"), F.lit(GROUPS)).cast("int").alias("grupo")
    )


def learn_weights(rows: DataFrame) -> DataFrame:
    """Weights per subject, learned from all students (``grupo`` NULL) and from all but those of each group.

    All subjects are fitted at once, each on signals of its own.  Where there is no known result to
    learn from, there are no weights.
    """
    own = [F.when(F.col("disciplina") == s, F.col("sinais")).otherwise(F.array_repeat(F.lit(0.0), SIGNALS)) for s in CORE_SUBJECTS]
    known = rows.where(F.col("reprovado").isNotNull())
    points = known.select("grupo", F.col("reprovado").cast("double").alias("label"), array_to_vector(F.concat(*own)).alias("features"))
    regression = LogisticRegression(fitIntercept=False, standardization=False, regParam=1e-5, maxIter=50)
    weights = []
    for group in (None, *range(GROUPS)):
        others = points if group is None else points.where(F.col("grupo") != group)
        if others.isEmpty():
            continue
        fitted = regression.fit(others).coefficients.toArray().tolist()
        weights += [(group, s, fitted[i * SIGNALS : (i + 1) * SIGNALS]) for i, s in enumerate(CORE_SUBJECTS)]
    return rows.sparkSession.createDataFrame(weights, WEIGHTS_SCHEMA)


def _probability(signals: Column, weights: Column) -> Column:
    total = F.aggregate(F.zip_with(signals, weights, lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
    return 1 / (1 + F.exp(-total))


def score_failures(grades: DataFrame, weights: DataFrame) -> DataFrame:
    """Risk of failing the last term, for students the stored ``weights`` were not learned from, such as next year's."""
    general = weights.where(F.col("grupo").isNull()).select("disciplina", "pesos")
    scored = grades.join(F.broadcast(general), "disciplina", "left")
    return scored.select(*KEYS, "disciplina", _probability(F.col("sinais"), F.col("pesos")).alias("risco"))


def failure_risk(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Risk and, where known, result of the last term for the students that ``weights`` were learned from.

    Each student is scored by weights learned without their group.  If no other
    group has a result, the risk is the failed share of the other students of
    the group, and NULL if there are none.
    """
    of_group = weights.where(F.col("grupo").isNotNull()).withColumnRenamed("grupo", "sem_grupo")
    scored = rows.alias("r").join(
        F.broadcast(of_group.alias("w")), (F.col("r.disciplina") == F.col("w.disciplina")) & (F.col("r.grupo") == F.col("w.sem_grupo")), "left"
    )
    failed, known = F.count_if("reprovado"), F.count("reprovado")
    totals = rows.groupBy("disciplina").agg(failed.alias("reprovados"), known.alias("conhecidos"))
    own = Window.partitionBy("id_aluno", "disciplina")
    others = F.col("conhecidos") - known.over(own)
    share = (F.col("reprovados") - failed.over(own)) / F.nullif(others, F.lit(0))
    judged = scored.select("r.*", "w.pesos").join(F.broadcast(totals), "disciplina")
    return judged.select(*KEYS, "disciplina", F.coalesce(_probability(F.col("sinais"), F.col("pesos")), share).alias("risco"), "reprovado")
