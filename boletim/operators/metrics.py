"""Grouped measures: means, pass/fail classification, conditional rates, top-k."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions import safe_percent


def classify_threshold(c: Column, cutoff: float = 5.0, above: str = "Aprovado", below: str = "Reprovado") -> Column:
    """``above`` when the value is at least ``cutoff``, otherwise ``below``."""
    return F.when(c >= F.lit(cutoff), F.lit(above)).otherwise(F.lit(below))


def conditional_rates(
    df: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, Column],
    total_name: str = "total_alunos",
    scale: int = 2,
    out_type: str = "decimal(5,2)",
) -> DataFrame:
    """Group size and, per named condition, its exact percentage of the group.

    Everything is one aggregation: partial counts are combined map-side, so a
    group as large as a third of the input costs no more than any other.
    """
    counts = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(total_name),
        *[F.count_if(cond).alias(f"__k_{name}") for name, cond in conditions.items()],
    )
    return counts.select(
        *keys,
        F.col(total_name),
        *[safe_percent(F.col(f"__k_{name}"), F.col(total_name), scale, out_type).alias(name) for name in conditions],
    )


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Frequency table of one column (NULL is a value)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def value_shares(df: DataFrame, col: str, count_name: str, pct_name: str, scale: int, out_type: str) -> DataFrame:
    """Each value's count and exact percentage of all rows.

    The total is a one-row aggregate joined as a broadcast.
    """
    counts = value_counts(df, col, count_name)
    total = counts.agg(F.sum(count_name).alias("__total"))
    return counts.crossJoin(F.broadcast(total)).select(
        col, count_name, safe_percent(F.col(count_name), F.col("__total"), scale, out_type).alias(pct_name)
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "posicao") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    Planned as a take-ordered: each partition keeps its own k best rows and
    only those k x partitions rows meet in the final sort.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.select(F.row_number().over(w).cast("int").alias(position), *df.columns)
