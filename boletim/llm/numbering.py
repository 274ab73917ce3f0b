"""Consecutive numbers and running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boletim.llm.storage import Intermediates

#: Parts into which each group is split, so that one huge group is spread over many tasks.
PARTS = 1024


def running_total(rows: DataFrame, group: str, key: str, size: str, order: list[str], store: Intermediates, parts: int = PARTS, part: Column | None = None) -> DataFrame:
    """Add ``before``: the total ``size`` of the rows ahead of each row in its group.

    A group is dealt into parts by a hash of ``key``; rows follow each other by
    part, then by ``order``, which must tell rows apart.  ``part`` deals them
    by another value, for instance one that keeps a given order.  Totals of earlier
    parts are added to the running total within the part, so no task holds a
    whole group.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts)) if part is None else part)
    totals = dealt.groupBy(group, "part").agg(F.sum(size).alias("total"))
    # One row per group and part: a small table.
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = store.write(totals.select(group, "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset")))
    ahead = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    numbered = dealt.withColumn("ahead", F.coalesce(F.sum(size).over(ahead), F.lit(0)))
    return numbered.join(offsets, [group, "part"]).withColumn("before", F.col("offset") + F.col("ahead")).drop("part", "offset", "ahead")
