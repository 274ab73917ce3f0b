"""Warehouse refreshes: raw load, staging views, marts and the check report.

The chain mirrors a nightly build: raw extracts are loaded whole into
namespace ``raw``; the five staging models are published as catalog views
over them; outcomes are computed (never stored) and both pass-rate marts are
overwritten in ``marts``; the 85 checks are run and their report written.
Failing checks never stop the build.  Every write replaces its table, so a
rerun after a stop midway gives the same relations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.plans import checks as chk
from boletim.plans import outcomes as out
from boletim.plans.staging import STAGING_TABLES, publish_staging_views
from boletim.sources.raw import RAW_TABLES, ingest
from boletim.sources.warehouse import Warehouse, schema_name

AGE_MART = "mart_resultado_por_faixa_etaria"
NEIGHBOURHOOD_MART = "mart_resultado_por_bairro"


def _count(df: DataFrame, **labels: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("linhas")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "linhas"
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def build_marts(
    spark: SparkSession,
    warehouse: Warehouse,
    staging: dict[str, DataFrame],
) -> dict[str, DataFrame]:
    """Compute outcomes once (cached for both marts) and overwrite both marts."""
    outcomes = out.student_outcomes(staging["avaliacao"], staging["aluno"], staging["turma"]).persist()
    try:
        marts = {
            AGE_MART: warehouse.replace_table(out.pass_rates_by_age_band(outcomes), "marts", AGE_MART),
            NEIGHBOURHOOD_MART: warehouse.replace_table(
                out.pass_rates_by_neighbourhood(outcomes), "marts", NEIGHBOURHOOD_MART
            ),
        }
    finally:
        outcomes.unpersist()
    return marts


def refresh_marts(
    spark: SparkSession,
    warehouse: Warehouse,
    raw_namespace: str = "raw",
    target: str = "dev",
    env: str = "dev",
) -> DataFrame:
    """Publish the staging views over the raw tables and rewrite both marts.

    Returns relacao, esquema, linhas for the five staging relations and the two marts.
    """
    staging_ns = schema_name("staging", target, env, raw_namespace)
    staging = publish_staging_views(spark, warehouse, raw_namespace, staging_ns)
    marts = build_marts(spark, warehouse, staging)
    rows = [_count(staging[t], relacao=STAGING_TABLES[t], esquema=staging_ns) for t in STAGING_TABLES]
    rows += [_count(df, relacao=name, esquema="marts") for name, df in marts.items()]
    return _union(rows)


def end_to_end_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse,
    raw_namespace: str = "raw",
    target: str = "dev",
    env: str = "dev",
    audit_namespace: str = "audit",
) -> DataFrame:
    """Load the raw files, publish staging, rebuild both marts, write the check report.

    Returns camada, relacao, linhas for every relation written.  A missing input
    file fails before the first write.
    """
    ingest(spark, data_dir, warehouse, RAW_TABLES, raw_namespace)
    staging_ns = schema_name("staging", target, env, raw_namespace)
    staging = publish_staging_views(spark, warehouse, raw_namespace, staging_ns)
    marts = build_marts(spark, warehouse, staging)
    staged = {STAGING_TABLES[t]: df for t, df in staging.items()}
    warehouse.replace_table(chk.quality_report(staged, marts), audit_namespace, "relatorio_qualidade")
    rows = [_count(warehouse.table(raw_namespace, t), camada="raw", relacao=t) for t in RAW_TABLES]
    rows += [_count(staging[t], camada="staging", relacao=STAGING_TABLES[t]) for t in STAGING_TABLES]
    rows += [_count(df, camada="marts", relacao=name) for name, df in marts.items()]
    return _union(rows)
