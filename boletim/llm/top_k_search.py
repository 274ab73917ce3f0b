"""Exact nearest vectors by inner product, on a bit-sliced index.

Components are quantised to whole numbers.  The index keeps, for a block of
vectors, one bitmap per dimension and binary digit.  A query's scores for the
whole block are then the sum of the bitmaps its own digits select, added with
carry-save bitmap arithmetic, and the best rows are read off from the most
significant digit of the sums downwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.llm.storage import Intermediates

STEPS = 256
INDEX_BLOCK = 8192
QUERY_BLOCK = 256
#: Quantised components from here on would overflow the arithmetic of an index block.
TOO_LARGE = 2.0**61


def quantised(rows: list) -> np.ndarray:
    """floor(256 x) of every component; shorter vectors are filled up with zeros."""
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for row, values in zip(out, rows):
        cells = np.floor(STEPS * np.asarray(values, np.float64))
        if (np.abs(cells) >= TOO_LARGE).any():
            raise OverflowError(f"a component of {np.abs(values).max()} gives scores beyond 64 bits")
        row[: len(values)] = cells
    return out


class SlicedBlock:
    """Bitmaps of a block of vectors: ``slices[dimension, digit]`` has one bit per vector."""

    def __init__(self, cells: np.ndarray):
        self.rows = len(cells)
        self.low = int(cells.min(initial=0))
        self.digits = max(1, (int(cells.max(initial=0)) - self.low).bit_length())
        padded = np.zeros((-(-self.rows // 64) * 64, cells.shape[1]), np.int64)
        padded[: self.rows] = cells - self.low
        bits = (padded.T[:, None, :] >> np.arange(self.digits)[None, :, None]) & 1
        self.slices = np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Binary digits of all inner products with ``query``, lowest first, and what to add to them."""
        query = np.concatenate((query, np.zeros(max(0, len(self.slices) - len(query)), np.int64)))[: len(self.slices)]
        size, negative = np.abs(query), query < 0
        # A negative factor turns into a positive one of the digits' complement.
        slices = self.slices ^ np.where(negative, ~np.uint64(0), np.uint64(0))[:, None, None]
        constant = sum(query.tolist()) * self.low - sum(size[negative].tolist()) * ((1 << self.digits) - 1)
        columns: dict[int, list[np.ndarray]] = {}
        for bit in range(int(size.max(initial=0)).bit_length()):
            chosen = slices[(size >> bit) & 1 == 1]
            for digit in range(self.digits):
                columns.setdefault(bit + digit, []).append(chosen[:, digit])
        total, place = [], 0
        while any(k >= place for k in columns):
            maps = np.concatenate(columns.pop(place, [np.zeros((1, slices.shape[2]), np.uint64)]))
            while len(maps) > 1:  # three maps of a place make one there and one in the next
                full = len(maps) // 3 * 3
                if full:
                    a, b, c = maps[0:full:3], maps[1:full:3], maps[2:full:3]
                    half = a ^ b
                    columns.setdefault(place + 1, []).append((a & b) | (c & half))
                    maps = np.concatenate((half ^ c, maps[full:]))
                else:
                    columns.setdefault(place + 1, []).append(maps[:1] & maps[1:])
                    maps = maps[:1] ^ maps[1:]
            total.append(maps[0] if len(maps) else np.zeros(slices.shape[2], np.uint64))
            place += 1
        return total, constant

    def best(self, query: np.ndarray, k: int, leave_out: int | None = None) -> list[tuple[int, int]]:
        """(row, score) of the ``k`` best rows; of equal scores the first rows win."""
        digits, constant = self.scores(query)
        open_rows = np.packbits(np.arange(len(self.slices[0, 0]) * 64) < self.rows, bitorder="little").view(np.uint64)
        if leave_out is not None:
            open_rows[leave_out // 64] &= ~(np.uint64(1) << np.uint64(leave_out % 64))
        sure = np.zeros_like(open_rows)
        for digit in reversed(digits):
            ahead = open_rows & digit
            if np.bitwise_count(sure | ahead).sum() > k:
                open_rows = ahead
            else:
                sure |= ahead
                open_rows &= ~digit
        where = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
        chosen = where(sure)
        chosen = np.concatenate((chosen, where(open_rows)[: k - len(chosen)]))
        read = lambda row: sum((int(d[row // 64]) >> (row % 64) & 1) << i for i, d in enumerate(digits))
        return [(int(row), read(int(row)) + constant) for row in chosen]


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                get = lambda name, kind: np.frombuffer(batch.column(name)[i].as_py(), kind)
                ids, query_ids = get("ids", np.int64), get("query_ids", np.int64)
                if not len(ids) or not len(query_ids):
                    continue
                block = SlicedBlock(get("cells", np.int64).reshape(len(ids), -1))
                found = []
                for query_id, query in zip(query_ids.tolist(), get("query_cells", np.int64).reshape(len(query_ids), -1)):
                    own = int(np.searchsorted(ids, query_id))
                    own = own if own < len(ids) and ids[own] == query_id else None
                    found += [(query_id, int(ids[row]), score) for row, score in block.best(query, k, own)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] if found else [pa.array([], pa.int64())] * 3, ["query_id", "vec_id", "score"])

    return search


def _gather(ids: str, cells: str):
    """Turn the vectors of a block into one row of two binaries, by vec_id."""

    def gather(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        values = quantised(table.column("embedding").to_pylist())
        return pa.table({"block": pa.array([key[0].as_py()], pa.int64()), ids: [table.column("vec_id").to_numpy().astype(np.int64).tobytes()], cells: [values.tobytes()]})

    return gather


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query with all vectors but its own: query_id, rank, vec_id, score.

    Both tables hold vec_id and embedding, an array of numbers.  Fewer rows
    come back where there are fewer vectors; ties go to the smaller vec_id.
    Vectors that are NULL, or hold a NULL or non-finite component, take no
    part.  Of a repeated vec_id one row counts.  A score beyond 64 bits is an
    error.
    """
    store = Intermediates(vectors.sparkSession, "top-k-search")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = lambda table: table.where(F.col("embedding").isNotNull() & sound).select("vec_id", "embedding").dropDuplicates(["vec_id"])

    def blocks(table: DataFrame, size: int, ids: str, cells: str) -> tuple[DataFrame, int]:
        rows = clean(table)
        count = -(-max(1, rows.count()) // size)
        dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)))
        return store.write(dealt.groupBy("block").applyInArrow(_gather(ids, cells), f"block long, {ids} binary, {cells} binary")), count

    index, _ = blocks(vectors, INDEX_BLOCK, "ids", "cells")
    asked, query_blocks = blocks(queries, QUERY_BLOCK, "query_ids", "query_cells")
    # Every block of queries visits every block of the index; each visit is a task's work of fixed size.
    visits = index.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))).join(asked.withColumnRenamed("block", "query_block"), "query_block")
    visits = visits.repartition("block", "query_block").select("ids", "cells", "query_ids", "query_cells")
    best = visits.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
