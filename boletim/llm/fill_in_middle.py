"""Fill-in-middle training texts by rotating blocks in place, and the way back.

A text is cut into prefix, middle and suffix, and a mark goes in front of each
part.  Exchanging two neighbouring blocks then gives either order of the
parts: prefix, suffix, middle (psm) or suffix, prefix, middle (spm).  A block
exchange is three reversals within the text's own buffer, and the same exchange
with the lengths swapped undoes it, so every text can be restored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from boletim.llm.hashing import text_slices

#: Marks in front of prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def exchange(data: bytearray, start: int, middle: int, end: int) -> None:
    """Swap the neighbouring blocks ``start:middle`` and ``middle:end`` by three reversals."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        data[a:b] = data[a:b][::-1]


def byte_places(text: bytes, *places: int) -> list[int]:
    """Offsets in UTF-8 of places counted in code points."""
    if text.isascii():
        return list(places)
    starts = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    return [int(starts[place]) if place < len(starts) else len(text) for place in places]


def to_infilling(text: bytes, prefix: int, middle: int, form: str, marks: tuple[str, str, str] = MARKS) -> bytes:
    """The text with its parts in the order of ``form``; ``prefix`` and ``middle`` are lengths in code points."""
    if form == PLAIN:
        return text
    first, second = byte_places(text, prefix, prefix + middle)
    before_prefix, before_suffix, before_middle = (mark.encode() for mark in marks)
    data = bytearray(text)
    data[second:second] = before_suffix
    data[first:first] = before_middle
    data[0:0] = before_prefix
    first += len(before_prefix)
    second += len(before_prefix) + len(before_middle)
    exchange(data, first if form == PREFIX_FIRST else 0, second, len(data))
    return bytes(data)


def from_infilling(output: bytes, form: str, marks: tuple[str, str, str] = MARKS) -> bytes:
    """The text that ``to_infilling`` was given, from its output and form alone."""
    if form == PLAIN:
        return output
    before_prefix, before_suffix, before_middle = (mark.encode() for mark in marks)
    data = bytearray(output)
    if form == PREFIX_FIRST:
        exchange(data, data.find(before_suffix), data.find(before_middle), len(data))
    else:
        exchange(data, 0, data.find(before_prefix), len(data))
    # The parts are in the order of the text again; marks go from the last to the first.
    for mark in (before_suffix, before_middle, before_prefix):
        place = data.find(mark)
        del data[place : place + len(mark)]
    return bytes(data)


def _draw(doc_id: Column, seed: int, number: int) -> Column:
    """The ``number``-th of the random integers below 2**32 that belong to a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20, marks: tuple[str, str, str] = MARKS
) -> DataFrame:
    """Rearrange every text: doc_id, n_chars, form, prefix_chars, middle_chars, output.

    Both cuts are drawn from all places of the text, ends included, by a hash
    of seed and doc_id, so a rerun gives the same result.  ``plain_percent`` of
    the texts stay as they are, as do empty texts and those that hold a mark;
    their part lengths are NULL.  A NULL text counts as an empty one.  Each row
    gives one row, repeated ones too.
    """
    text = F.coalesce("text", F.lit(""))
    length = F.char_length("text").cast("long")
    cuts = [_draw(F.col("doc_id"), seed, number) % (length + 1) for number in (0, 1)]
    marked = F.lit(False)
    for mark in marks:
        marked = marked | F.contains("text", F.lit(mark))
    plain = (length == 0) | marked | (_draw(F.col("doc_id"), seed, 2) % 100 >= 100 - plain_percent)
    form = F.when(plain, PLAIN).when(_draw(F.col("doc_id"), seed, 3) % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    planned = documents.select("doc_id", text.alias("text")).select(
        "doc_id",
        "text",
        length.alias("n_chars"),
        form.alias("form"),
        F.least(*cuts).alias("prefix_chars"),
        F.abs(cuts[0] - cuts[1]).alias("middle_chars"),
    )

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            columns = [batch.column(name).to_pylist() for name in ("prefix_chars", "middle_chars", "form")]
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            output = pa.array([to_infilling(*row, marks) for row in zip(texts, *columns)], pa.binary())
            rest = [batch.column(name) for name in ("doc_id", "n_chars", "form", "prefix_chars", "middle_chars")]
            yield pa.RecordBatch.from_arrays([*rest, output.cast(pa.string())], ["doc_id", "n_chars", "form", "prefix_chars", "middle_chars", "output"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    moved = planned.mapInArrow(rearrange, f"doc_id {doc_id}, n_chars long, form string, prefix_chars long, middle_chars long, output string")
    part = lambda name: F.when(F.col("form") != PLAIN, F.col(name)).alias(name)
    return moved.select("doc_id", "n_chars", "form", part("prefix_chars"), part("middle_chars"), "output")


def restore_texts(rearranged: DataFrame, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Add ``restored``, the original text rebuilt from ``output`` and ``form``; all columns stay."""

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "output"):
            outputs = batch.column("output").cast(pa.binary()).to_pylist()
            texts = [from_infilling(*row, marks) for row in zip(outputs, batch.column("form").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], [*batch.schema.names, "restored"])

    return rearranged.mapInArrow(restore, StructType([*rearranged.schema.fields, StructField("restored", StringType())]))
