"""Interleave sources so that every stretch of the result holds their target weights.

Each source is cut into blocks of text.  In a fair schedule block ``j`` of a
source with weight ``w`` may not start before slot ``j / w`` and must be placed
by slot ``(j + 1) / w``.  Taking, slot by slot, the released block with the
earliest deadline meets every deadline, so after any number of slots a source
is less than one block away from its share.

With whole-number weights the schedule repeats, and one period of it is all
that has to be computed: Spark then places every document by arithmetic.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.llm.numbering import PARTS, running_total
from boletim.llm.storage import Intermediates

BLOCK_CHARS = 65_536
#: Sources with slots of their own; the rest share some, which bounds the schedule.
MAX_SOURCES = 256
#: Exponent that flattens the sizes of sources into target weights.
FLATTEN = 0.7
WEIGHT_UNITS = 1000
OTHERS = "\x00others"


def fair_schedule(weights: dict[str, int]) -> list[str]:
    """One period of earliest-deadline-first: a source name per slot, each as often as its weight."""
    total = sum(weights.values())
    waiting = [(0, -(-total // w), name, 0) for name, w in sorted(weights.items()) if w]  # release, deadline, source, block
    heapq.heapify(waiting)
    ready, slots = [], []
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, deadline, name, block = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, name, block))
        _, name, block = heapq.heappop(ready)
        slots.append(name)
        if (block := block + 1) < weights[name]:
            heapq.heappush(waiting, (block * total // weights[name], -(-(block + 1) * total // weights[name]), name, block))
    return slots


def phases(blocks: dict[str, int], weights: dict[str, int]) -> list[tuple[str, int, int, int, list[int]]]:
    """The whole schedule in runs: (source, first block, end block, first slot, slots in a period ...).

    When a source has no blocks left, the others go on with their weights in
    the same proportion.  A row says that blocks ``first`` to ``end`` of the
    source fill its slots of the periods that start at ``slot``.
    """
    placed, start, out = dict.fromkeys(blocks, 0), 0, []
    while live := {s: weights[s] for s in blocks if placed[s] < blocks[s]}:
        schedule = fair_schedule(live)
        places = {s: [] for s in live}
        for slot, source in enumerate(schedule):
            places[source].append(slot)

        def slot_of(source: str, block: int) -> int:
            period, place = divmod(block, live[source])
            return period * len(schedule) + places[source][place]

        length = min(slot_of(s, blocks[s] - placed[s] - 1) for s in live) + 1
        periods, rest = divmod(length, len(schedule))
        for source, own in places.items():
            count = periods * len(own) + sum(place < rest for place in own)
            out.append((source, placed[source], placed[source] + count, start, len(schedule), own))
            placed[source] += count
        start += length
    return out


def default_weights(sizes: dict[str, int]) -> dict[str, int]:
    """Target weights from the sizes of sources, flattened so that large ones give way to small ones."""
    flat = {name: max(size, 1) ** FLATTEN for name, size in sizes.items()}
    return {name: max(1, round(WEIGHT_UNITS * f / sum(flat.values()))) for name, f in flat.items()}


def by_deadline(rest: DataFrame, flatten: float, store: Intermediates) -> tuple[DataFrame, Column]:
    """Add ``due`` to documents of many small sources, and say which of ``PARTS`` parts of the order each is in.

    A text is due when its source has had its share of what came before: the
    characters ahead of it in its source over the source's weight.
    """
    named = rest.withColumn("name", F.coalesce("source", F.lit("")))
    ahead = store.write(running_total(named, "name", "doc_id", "size", ["shuffle", "doc_id", "size"], store))
    weights = ahead.groupBy("name").agg(F.pow(F.greatest(F.sum("size"), F.lit(1)), F.lit(flatten)).alias("weight"))
    due = store.write(ahead.join(weights, "name").withColumn("due", F.col("before") / F.col("weight")).drop("name", "before", "weight"))
    last = due.agg(F.max("due")).first()[0] or 0.0
    return due, F.least(F.lit(PARTS - 1), F.floor(F.col("due") / (last or 1.0) * PARTS))


def mixed_order(documents: DataFrame, weights: dict[str, int] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Place every document in the mixture: doc_id, source, block, slot, position.

    ``weights`` maps sources to positive whole numbers; without it they follow
    the flattened sizes.  Sources beyond the ``MAX_SOURCES`` largest, those
    without a weight and NULL ones share slots, with weight 1 if none is given;
    among themselves they are mixed by deadline too, by their flattened sizes
    or, where weights are given, by their sizes.  Sorting by slot, then position (characters ahead in the source),
    then doc_id gives the mixture.  Each document is placed once; a document
    longer than a block leaves its source's next slots empty.  Documents
    within a source are in random but repeatable order.  Rows with a repeated
    doc_id are each placed.
    """
    spark = documents.sparkSession
    store = Intermediates(spark, "source-mixing")
    sized = documents.select("doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size"))
    sized = store.write(sized.withColumn("shuffle", F.xxhash64("doc_id", F.lit("order"))))
    largest = sized.where("source IS NOT NULL").groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "source").limit(MAX_SOURCES)
    named = {row.source for row in largest.collect()} if weights is None else {s for s in weights if s != OTHERS}
    names = spark.createDataFrame([(n,) for n in sorted(named)], "source string").withColumn("own", F.col("source"))
    grouped = sized.join(F.broadcast(names), "source", "left").withColumn("stream", F.coalesce("own", F.lit(OTHERS))).drop("own")
    rest, part = by_deadline(grouped.where(F.col("stream") == OTHERS), FLATTEN if weights is None else 1.0, store)
    numbered = running_total(grouped.where(F.col("stream") != OTHERS), "stream", "doc_id", "size", ["shuffle", "doc_id", "size"], store)
    numbered = numbered.unionByName(running_total(rest, "stream", "doc_id", "size", ["due", "shuffle", "doc_id", "size"], store, part=part).drop("due"))
    placed = store.write(numbered.withColumn("block", F.floor(F.col("before") / block_chars)))
    sizes = {r.stream: (r.last + 1, r.size) for r in placed.groupBy("stream").agg(F.max("block").alias("last"), F.sum("size").alias("size")).collect()}
    weights = weights or default_weights({s: size for s, (_, size) in sizes.items()})
    runs = phases({s: n for s, (n, _) in sizes.items()}, {s: weights.get(s, 1) for s in sizes})
    # Few rows: at most one per source and phase, and a phase ends with a source.
    table = spark.createDataFrame([r for r in runs if r[1] < r[2]], "stream string, first long, end long, start long, period long, slots array<long>")
    inside = F.col("block") - F.col("first")
    own = F.size("slots")
    slot = F.col("start") + F.floor(inside / own) * F.col("period") + F.get("slots", (inside % own).cast("int"))
    within = (F.col("p.stream") == F.col("t.stream")) & F.col("block").between(F.col("first"), F.col("end") - 1)
    return placed.alias("p").join(table.alias("t"), within).select("doc_id", "source", "block", slot.alias("slot"), F.col("before").alias("position"))
