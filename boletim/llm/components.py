"""Connected components of a graph of links, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm.storage import Intermediates


def connected_components(links: DataFrame, store: Intermediates) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it is connected to: (node, class).

    Each turn points all neighbours of a node at the smallest of them, first
    the larger neighbours and then the smaller ones.  The links shrink towards
    one star per component in a logarithmic number of turns, and no node ever
    gathers its neighbours in one place: only minima are aggregated.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, before = store.write(ordered), None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = store.write(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        large = store.write(large)
        lowest_below = store.write(large.groupBy("a").agg(F.min("b").alias("low")))
        small = large.join(lowest_below, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        after = store.write(small.select("e.a", F.col("e.low").alias("b")).where("a <> b").distinct())
        state = after.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        store.drop(current, lowest, large, lowest_below)
        current = after
        if state == before:
            break
        before = state
    return current.select(F.col("a").alias("node"), F.col("b").alias("class")).unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("class")).distinct())
