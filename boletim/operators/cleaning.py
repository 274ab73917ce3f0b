"""Row filters, deduplication and imputation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_values(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Rows where every listed column is non-NULL (NaN is a value here)."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column."""
    return require_values(df, df.columns)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates, keeping one copy of each."""
    return df.distinct()


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill NULLs of each column with its exact median over the non-NULL values.

    One global aggregate computes all medians (each an interpolated percentile
    whose buffer holds the column's distinct values and their counts); the
    single-row result is joined back as a broadcast, so the big side is never
    shuffled.
    """
    medians = df.agg(*[F.median(c).alias(f"__median_{c}") for c in cols])
    filled = df.crossJoin(F.broadcast(medians))
    return filled.select(
        *[
            F.coalesce(F.col(c), F.col(f"__median_{c}")).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )
