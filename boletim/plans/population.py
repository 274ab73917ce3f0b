"""Where students live and learn, and how easily the extracts would single them out."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions import safe_percent
from boletim.operators.cleaning import require_values

ATTRIBUTES = ("faixa_etaria", "bairro", "id_turma", "id_escola")


def home_to_school_flows(students: DataFrame, attendance: DataFrame, schools: DataFrame) -> DataFrame:
    """Distinct students per neighbourhood they live in and neighbourhood they attend school in.

    ``pct_do_bairro`` is their share of the students who live in the first and
    attend any school with a known neighbourhood.  Of each student's schools one
    is marked, so that adding the marks counts every student once and the
    shares need no second pass over the students.
    """
    homes = require_values(students, ["id_aluno", "bairro"]).select("id_aluno", F.col("bairro").alias("bairro_aluno")).distinct()
    attended = require_values(attendance, ["id_aluno", "id_escola"]).select("id_aluno", "id_escola").distinct()
    places = require_values(schools, ["id_escola", "bairro"]).select("id_escola", "bairro").distinct()
    reached = attended.join(places, "id_escola").groupBy("id_aluno").agg(F.collect_set("bairro").alias("bairros"))
    trips = homes.join(reached, "id_aluno").select("bairro_aluno", F.posexplode("bairros").alias("posicao", "bairro_escola"))
    flows = trips.groupBy("bairro_aluno", "bairro_escola").agg(
        F.count(F.lit(1)).alias("alunos"), F.count_if(F.col("posicao") == 0).alias("marcados")
    )
    residents = F.sum("marcados").over(Window.partitionBy("bairro_aluno"))
    return flows.select("bairro_aluno", "bairro_escola", "alunos", safe_percent(F.col("alunos"), residents).alias("pct_do_bairro"))


def reidentification_risk(students: DataFrame, attendance: DataFrame) -> DataFrame:
    """For every combination of attributes, how many value groups and how many students alone in one.

    A student has one profile per registry row and school attended, or without
    a school if there is none.  NULL is a value like any other.  All 15
    combinations come from one pass over the profiles; without students their
    counts are 0.
    """
    known = require_values(students, ["id_aluno"]).select("id_aluno", "faixa_etaria", "bairro", "id_turma").distinct()
    attended = require_values(attendance, ["id_aluno", "id_escola"]).select("id_aluno", "id_escola").distinct()
    profiles = known.join(attended, "id_aluno", "left")
    subsets = [c for size in range(1, len(ATTRIBUTES) + 1) for c in combinations(ATTRIBUTES, size)]
    # grouping_id has one bit per column, the last column in the lowest, set where the column is left out.
    level = lambda subset: sum(1 << i for i, c in enumerate(reversed(ATTRIBUTES)) if c not in subset)
    members = profiles.groupingSets([["id_aluno", *s] for s in subsets], "id_aluno", *ATTRIBUTES).agg(F.grouping_id().alias("nivel"))
    groups = members.groupBy("nivel", *ATTRIBUTES).agg(F.count(F.lit(1)).alias("alunos"), F.min("id_aluno").alias("id_aluno"))
    counts = groups.groupBy("nivel").agg(
        F.count(F.lit(1)).alias("combinacoes"),
        F.min("alunos").alias("menor_grupo"),
        F.count_distinct(F.when(F.col("alunos") == 1, F.col("id_aluno"))).alias("alunos_unicos"),
    )
    names = F.array(*[F.struct(F.lit("+".join(s)).alias("atributos"), F.lit(level(s)).cast("bigint").alias("nivel")) for s in subsets])
    listed = students.sparkSession.range(1).select(F.inline(names))
    return listed.join(counts, "nivel", "left").select(
        "atributos",
        F.coalesce("combinacoes", F.lit(0)).cast("bigint").alias("combinacoes"),
        "menor_grupo",
        F.coalesce("alunos_unicos", F.lit(0)).cast("bigint").alias("alunos_unicos"),
    )
