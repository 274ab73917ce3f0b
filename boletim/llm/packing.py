"""Training sequences without padding: documents cut into pieces of binary length.

The length of a document is a sum of powers of two.  Cut into pieces of those
lengths, each piece fills a sequence of its own, so no sequence holds two
documents and none is padded.  Sequences of equal length are numbered one
after the other, ready to be drawn as batches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm.encoding import read_vocabulary, worker_encoder
from boletim.llm.hashing import text_slices
from boletim.llm.numbering import running_total
from boletim.llm.storage import Intermediates

MAX_LENGTH = 4096
END_OF_DOCUMENT = 2
#: Rows of a file that are numbered in one task, where sequences follow the order of a table.
ROWS = 1 << 14


def binary_pieces(length: int, longest: int = MAX_LENGTH) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: full ones first, then falling powers of two."""
    pieces = [(start, longest) for start in range(0, length - longest + 1, longest)]
    start = len(pieces) * longest
    while start < length:
        size = 1 << ((length - start).bit_length() - 1)
        pieces.append((start, size))
        start += size
    return pieces


def packed_pieces(documents: DataFrame, tokenizer: str, with_ids: bool = False, longest: int = MAX_LENGTH, end: int = END_OF_DOCUMENT, in_order: bool = False) -> DataFrame:
    """Pack all documents: one row per piece, with its sequence.

    Columns: doc_id, start, length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers), doc_tokens, sequence_id, offset (0: a piece
    starts its sequence), and ids if ``with_ids``.  ``tokenizer`` is the path
    of a `tokenizers` file, ``longest`` a power of two.  ``end`` closes each
    document; a NULL or empty text is that id alone.  A doc_id that is
    repeated gives the pieces of each of its rows.  Sequences of equal length
    are in random but repeatable order; with ``in_order`` they follow the rows
    of ``documents``, which must then be a table read from its files.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))
    last = np.array([end], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary.value, keeps_space=False)
        for batch in text_slices(batches):
            rows = []
            ids = zip(*(batch.column(name).to_pylist() for name in ["doc_id", *place]))
            for (doc, *at), encoded in zip(ids, encoder.encode([t or "" for t in batch.column("text").to_pylist()])):
                tokens = memoryview(encoded + last)
                total = len(tokens) // 4
                for start, length in binary_pieces(total, longest):
                    piece = tokens[4 * start : 4 * (start + length)]
                    rows.append((doc, start, length, zlib.crc32(piece), total, *at, *([np.frombuffer(piece, "<u4")] if with_ids else [])))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays([pa.array(c, types.get(name, pa.int64())) for name, c in zip(written, columns)], written)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    place = ["file", "row"] if in_order else []
    written = [*names[:5], *place, *names[5:]]
    types = {"ids": pa.list_(pa.int64()), "file": pa.string()}
    schema = ", ".join(f"{name} { {'ids': 'array<long>', 'file': 'string'}.get(name, 'long')}" for name in written)
    at_row = [F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")] if in_order else []
    store = Intermediates(documents.sparkSession, "packing")
    pieces = store.write(documents.select(F.col("doc_id").cast("long"), "text", *at_row).mapInArrow(pack, schema).withColumn("one", F.lit(1)))
    # Sequences are numbered by length, the longest first; numbers of shorter ones follow on.
    lengths = pieces.groupBy("length").agg(F.count("*").alias("n"))
    ahead = F.expr("sum(n) OVER (ORDER BY length DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")  # one row per power of two
    first = lengths.select("length", F.coalesce(ahead, F.lit(0)).alias("first"))
    # Numbers in file names have leading zeros up to a fixed width, so longer names come later.
    part = F.struct(F.length("file"), "file", F.floor(F.col("row") / ROWS)) if in_order else None
    numbered = running_total(pieces, "length", "doc_id", "one", [*["row"] * in_order, "doc_id", "start", "ids_crc32"], store, part=part)
    return numbered.join(F.broadcast(first), "length").select(*names[:5], (F.col("first") + F.col("before")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), *names[5:])
