"""Incremental maintenance: month-partitioned attendance, corrections, outcomes.

Increments carry an id.  Every store remembers which increment each row came
from, so applying an increment again replaces its own rows instead of adding
them twice.  Stores are updated in one step: a stop midway loses nothing, and
results that someone still holds stay readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.functions import month_start
from boletim.operators.quality import split_repeated
from boletim.plans import outcomes as out
from boletim.plans.anomalies import ATTENDANCE_KEY
from boletim.plans.staging import stage
from boletim.session import cut_lineage
from boletim.sources.pieces import PieceTable

#: Parts into which stores of student-class pairs are dealt.
BUCKETS = 64


# ---------------------------------------------------------------- attendance by month


def load_attendance_increment(spark: SparkSession, raw_increment: DataFrame, increment_id: str, table_path: str) -> DataFrame:
    """Stage an increment of raw attendance into a table partitioned by month.

    The increment's rows are added to the months they belong to and replace
    those of an earlier run of the same increment; nothing else is read or
    written.  Returns mes and linhas per month held in the table.
    """
    rows = stage(raw_increment, "frequencia").withColumn("mes", month_start("data_inicio"))
    table = PieceTable(spark, table_path)
    month = F.coalesce(F.date_format("mes", "yyyy-MM"), F.lit("sem-data"))
    table.update(rows, month, increment_id, lambda piece: piece.source == increment_id)
    return table.read(rows.schema).groupBy("mes").agg(F.count(F.lit(1)).alias("linhas"))


# ---------------------------------------------------------------- corrections


def latest_rates(attendance: DataFrame, order_col: str) -> DataFrame:
    """One row per attendance record key with its latest rate.

    ``order_col`` orders the arrivals; re-sent rows that come later win.
    Records that were sent once are taken as they are.  For the others, an
    aggregation (``max_by``) combines partial results map-side, so a record sent
    many times is never gathered in one place.
    """
    once, rest = split_repeated(attendance, ATTENDANCE_KEY)
    latest = rest.groupBy(*ATTENDANCE_KEY).agg(
        F.max_by("frequencia", order_col).alias("frequencia"),
        F.count(F.lit(1)).alias("envios"),
        F.count_distinct("frequencia").alias("taxas"),
    )
    if once is None:
        return latest
    single = once.select(
        *ATTENDANCE_KEY,
        "frequencia",
        F.lit(1).cast("bigint").alias("envios"),
        F.col("frequencia").isNotNull().cast("bigint").alias("taxas"),
    )
    return single.unionByName(latest)


def arrival_order() -> Column:
    """Arrival order of rows read from Parquet files: by the file's time, its name, and the place in the file."""
    return F.struct("_metadata.file_modification_time", "_metadata.file_name", "_metadata.row_index")


# ---------------------------------------------------------------- outcomes


def refresh_outcomes(
    spark: SparkSession,
    raw_increment: DataFrame,
    increment_id: str,
    received_path: str,
    outcomes_path: str,
    students: DataFrame,
    enrolments: DataFrame,
) -> DataFrame:
    """Merge an increment of raw assessments into stored outcomes.

    The increment's staged rows replace its earlier copy in the store of
    received assessments.  The student-class pairs of either copy are
    recomputed from all rows received for them and replace their stored
    outcomes (pairs that no longer qualify disappear); other pairs keep their
    rows.  Both stores are dealt into buckets of pairs, and only buckets that
    the increment touches are read and written.  After a stop midway, applying
    the increment again completes it.  Returns the stored outcomes.
    """
    keys = list(out.KEYS)
    bucket = F.lpad(F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("string"), 3, "0")
    received, stored = PieceTable(spark, received_path), PieceTable(spark, outcomes_path)
    new = stage(raw_increment, "avaliacao")
    earlier = received.read(new.schema, lambda piece: piece.source == increment_id).select(*keys)
    received.update(new, bucket, increment_id, lambda piece: piece.source == increment_id)
    arrived = received.read(new.schema, lambda piece: piece.source == increment_id).select(*keys)
    touched = cut_lineage(arrived.unionByName(earlier).distinct().withColumn("bucket", bucket))
    buckets = {row.bucket for row in touched.select("bucket").distinct().collect()}
    inside = lambda piece: piece.part in buckets
    pairs = touched.select(*keys)
    recomputed = out.student_outcomes(received.read(new.schema, inside).join(pairs, keys, "left_semi"), students, enrolments)
    kept = stored.read(recomputed.schema, inside).join(pairs, keys, "left_anti")
    stored.update(kept.unionByName(recomputed), bucket, "", inside)
    return stored.read(recomputed.schema)
