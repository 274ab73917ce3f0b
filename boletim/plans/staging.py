"""Staging models: type and normalise each raw extract into its staging relation.

Each model is a list of SQL select expressions, so the same definition serves
as a DataFrame transformation and as the body of an always-current view.
Staging never filters or deduplicates: one row out per row in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructType

from boletim.functions import NOT_OF_A_NUMBER
from boletim.sources.warehouse import Warehouse

# Subject codes of the school extracts and the names staging gives them.
SUBJECTS = {
    "disciplina_1": "lingua_portuguesa",
    "disciplina_2": "ciencias",
    "disciplina_3": "ingles",
    "disciplina_4": "matematica",
}
# The exploration notebooks read codes 2 and 4 the other way round; kept as a
# named alternative map, never the default.
SUBJECTS_SWAPPED = {
    "disciplina_1": "lingua_portuguesa",
    "disciplina_2": "matematica",
    "disciplina_3": "ingles",
    "disciplina_4": "ciencias",
}
SUBJECT_NAMES = tuple(SUBJECTS.values())
# Subjects with a pass/fail outcome, in mart column order.
CORE_SUBJECTS = ("lingua_portuguesa", "matematica", "ciencias")
# Accepted age bands.
AGE_BANDS = ("0-5", "6-10", "11-14", "15-17", "18+")

STAGING_TABLES = {
    "aluno": "stg_aluno",
    "escola": "stg_escola",
    "turma": "stg_turma",
    "frequencia": "stg_frequencia",
    "avaliacao": "stg_avaliacao",
}


def _text(c: str) -> str:
    return f"trim(lower(CAST(`{c}` AS STRING)))"


def _student_id(schema: StructType, c: str = "id_aluno") -> str:
    # Raw files hold the id as bytes; loaded raw tables already hold hex text.
    if isinstance(schema[c].dataType, BinaryType):
        return f"lower(hex(`{c}`)) AS `{c}`"
    return f"{_text(c)} AS `{c}`"


def _lenient_int(c: str) -> str:
    text = f"trim(CAST(`{c}` AS STRING))"
    return f"CASE WHEN NOT {text} RLIKE '{NOT_OF_A_NUMBER}' THEN try_cast({text} AS INT) END AS `{c}`"


def _decode(c: str, mapping: dict[str, str]) -> str:
    whens = " ".join(f"WHEN '{code}' THEN '{name}'" for code, name in mapping.items())
    return f"CASE {_text(c)} {whens} END"


def students_sql(schema: StructType) -> list[str]:
    return [
        _student_id(schema),
        "CAST(id_turma AS BIGINT) AS id_turma",
        f"{_text('faixa_etaria')} AS faixa_etaria",
        "CAST(bairro AS BIGINT) AS bairro",
    ]


def schools_sql(schema: StructType) -> list[str]:
    return ["CAST(id_escola AS BIGINT) AS id_escola", "CAST(bairro AS BIGINT) AS bairro"]


def enrolments_sql(schema: StructType) -> list[str]:
    return [
        "CAST(ano AS INT) AS ano",
        "CAST(id_turma AS BIGINT) AS id_turma",
        _student_id(schema),
    ]


def attendance_sql(schema: StructType, subjects: dict[str, str] = SUBJECTS) -> list[str]:
    return [
        "CAST(id_escola AS BIGINT) AS id_escola",
        _student_id(schema),
        "CAST(id_turma AS BIGINT) AS id_turma",
        "CAST(data_inicio AS DATE) AS data_inicio",
        "CAST(data_fim AS DATE) AS data_fim",
        f"{_decode('disciplina', subjects)} AS disciplina",
        "CAST(frequencia AS DOUBLE) AS frequencia",
    ]


def assessments_sql(schema: StructType, subjects: dict[str, str] = SUBJECTS) -> list[str]:
    grades = [f"CAST(`{code}` AS DOUBLE) AS `{name}`" for code, name in subjects.items()]
    # Stable column order: Portuguese, science, English, mathematics.
    order = {name: i for i, name in enumerate(SUBJECT_NAMES)}
    grades.sort(key=lambda e: order[e.rsplit("AS ", 1)[1].strip("`")])
    return [
        _student_id(schema),
        "CAST(id_turma AS BIGINT) AS id_turma",
        "CAST(frequencia AS DOUBLE) AS frequencia",
        _lenient_int("bimestre"),
        *grades,
    ]


MODELS = {
    "aluno": students_sql,
    "escola": schools_sql,
    "turma": enrolments_sql,
    "frequencia": attendance_sql,
    "avaliacao": assessments_sql,
}


def stage(raw: DataFrame, table: str) -> DataFrame:
    """Apply the staging model of ``table`` to a raw DataFrame."""
    return raw.selectExpr(*MODELS[table](raw.schema))


def publish_file_view(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Expose the staging model of the extract at ``path`` under its staging name for the session.

    The view is kept as a statement, which lists the files anew at each read:
    part files that arrive later are in it.
    """
    select = ", ".join(MODELS[table](spark.read.parquet(path).schema))
    place = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {STAGING_TABLES[table]} AS SELECT {select} FROM parquet.`{place}`")
    return spark.table(STAGING_TABLES[table])


def publish_staging_views(
    spark: SparkSession, warehouse: Warehouse, raw_namespace: str = "raw", namespace: str = "staging"
) -> dict[str, DataFrame]:
    """Publish the five staging models as catalog views over the loaded raw tables."""
    views = {}
    for table, view in STAGING_TABLES.items():
        raw = warehouse.table(raw_namespace, table)
        select = ", ".join(MODELS[table](raw.schema))
        views[table] = warehouse.replace_view(
            namespace, view, f"SELECT {select} FROM `{raw_namespace}`.`{table}`"
        )
    return views
