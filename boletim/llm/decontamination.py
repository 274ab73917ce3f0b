"""Finds passages of benchmarks in training texts, and removes them.

The word windows of all benchmark items form a set of hashes that every task
holds.  Tasks slide the same windows over whole texts; a hash found in the set
is verified word by word.  A benchmark too large for that is dealt into blocks,
which go over the texts one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm.hashing import MIX_1, mix, text_slices, word_hashes
from boletim.llm.storage import Intermediates

WINDOW_WORDS = 10
#: Bytes of benchmark text that tasks hold at a time.
BLOCK_BYTES = 16 << 20
#: Words are runs of digits, of letters without regard to A-Z and a-z, and of characters outside ASCII; the rest separates them.
NORMAL = bytes(byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte >= 128 else 32 for byte in range(256))
#: A hit passage: its first word and the word behind it, and its characters in the text.
SPANS = "array<struct<first_word long, end_word long, start long, end long>>"


class Words:
    """The words of several texts, one after the other."""

    def __init__(self, texts: list[str | None]):
        parts = [(text or "").encode().translate(NORMAL) for text in texts]
        self.data = b" ".join([*parts, b""])
        blank = np.frombuffer(self.data, np.uint8) == 32
        edges = np.flatnonzero(np.diff(blank, prepend=True, append=True))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.hashes = word_hashes(self.data.decode())
        self.text_starts = np.concatenate(([0], np.cumsum([len(part) + 1 for part in parts]))).astype(np.int64)
        #: Words before each text, and the text of each word.
        self.before = np.searchsorted(self.starts, self.text_starts)
        self.text = np.repeat(np.arange(len(parts)), np.diff(self.before))

    def windows(self, size: int) -> np.ndarray:
        """A hash for each run of ``size`` words, those that reach into the next text too."""
        rolled = np.zeros(max(len(self.hashes) - size + 1, 0), np.uint64)
        for i in range(size):
            rolled = rolled * MIX_1 + self.hashes[i : i + len(rolled)]
        return mix(rolled + np.uint64(size))

    def window(self, first: int, size: int) -> bytes:
        """The words of a window with single spaces between."""
        return b" ".join(self.data[self.starts[first] : self.ends[first + size - 1]].split())


@dataclass
class Benchmark:
    """Windows of benchmark items, in the order of their hashes."""

    items: list
    words: Words
    keys: np.ndarray  # distinct hashes
    from_: np.ndarray  # where the windows of each hash start
    first: np.ndarray  # first word of each window
    sizes: dict[int, int]  # words in a window: how many windows have as many

    @classmethod
    def of(cls, items: list, texts: list[str | None], window: int) -> Benchmark:
        words = Words(texts)
        size = np.minimum(np.diff(words.before), window)
        hashes, first = [], []
        for n in np.unique(size[size > 0]):
            places = np.arange(max(len(words.hashes) - n + 1, 0))
            inside = places[(words.text[places] == words.text[places + n - 1]) & (size[words.text[places]] == n)]
            hashes.append(words.windows(int(n))[inside])
            first.append(inside)
        every = np.concatenate([np.empty(0, np.uint64), *hashes])
        order = np.argsort(every, kind="stable")
        keys, from_ = np.unique(every[order], return_index=True)
        counts = {int(n): len(h) for n, h in zip(np.unique(size[size > 0]), hashes)}
        return cls(items, words, keys, np.append(from_, len(every)), np.concatenate([np.empty(0, np.int64), *first])[order], counts)

    def found_in(self, texts: Words) -> tuple[np.ndarray, set[tuple[int, int]]]:
        """Which words lie in a window of the benchmark, and the pairs of a text and an item that share one."""
        steps = np.zeros(len(texts.hashes) + 1, np.int64)
        shared: set[tuple[int, int]] = set()
        for size in self.sizes:
            hashes = texts.windows(size)
            place = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
            hits = np.flatnonzero(self.keys[place] == hashes)
            hits = hits[texts.text[hits] == texts.text[hits + size - 1]]
            known: dict[tuple[int, bytes], list[int]] = {}
            for hit, key in zip(hits.tolist(), place[hits].tolist()):
                window = texts.window(hit, size)
                if (key, window) not in known:
                    same = [first for first in self.first[self.from_[key] : self.from_[key + 1]].tolist() if self.words.window(first, size) == window]
                    known[key, window] = sorted(set(self.words.text[same].tolist()))
                if known[key, window]:
                    steps[hit] += 1
                    steps[hit + size] -= 1
                    shared.update((int(texts.text[hit]), item) for item in known[key, window])
        return np.cumsum(steps[:-1]) > 0, shared


def _spans(texts: Words, hit: np.ndarray, number: int) -> list[dict]:
    """Runs of hit words in one text, with their places in it counted in code points."""
    first, end = texts.before[number], texts.before[number + 1]
    edges = np.flatnonzero(np.diff(hit[first:end], prepend=False, append=False)).reshape(-1, 2)
    spans, place, chars, start = [], 0, 0, int(texts.text_starts[number])
    data = texts.data
    for a, b in edges.tolist():
        span = {"first_word": a, "end_word": b}
        for name, to in (("start", int(texts.starts[first + a])), ("end", int(texts.ends[first + b - 1]))):
            chars += len(data[start + place : to].decode())
            place = to - start
            span[name] = chars
        spans.append(span)
    return spans


def _scan(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Add the passages and items of ``benchmark`` to ``spans`` and ``items``, and count the words."""
    known = documents.sparkSession.sparkContext.broadcast(benchmark)
    names = documents.columns
    item_type, span_type = pa.list_(pa.int64()), pa.list_(pa.struct([(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = Words(batch.column("text").to_pylist())
            hit, shared = known.value.found_in(texts) if len(known.value.keys) else (np.zeros(len(texts.hashes), bool), set())
            items = [set(before) for before in batch.column("items").to_pylist()]
            for text, item in shared:
                items[text].add(known.value.items[item])
            for number, before in enumerate(batch.column("spans").to_pylist()):
                for span in before:
                    hit[texts.before[number] + span["first_word"] : texts.before[number] + span["end_word"]] = True
            hit_in = np.add.reduceat(np.append(hit, False), np.minimum(texts.before[:-1], len(hit))) * (np.diff(texts.before) > 0)
            spans = [_spans(texts, hit, number) if n else [] for number, n in enumerate(hit_in.tolist())]
            found = {
                "n_words": pa.array(np.diff(texts.before), pa.int64()),
                "spans": pa.array(spans, span_type),
                "items": pa.array([sorted(i for i in some if i is not None) + [None] * (None in some) for some in items], item_type),
            }
            yield pa.RecordBatch.from_arrays([found.get(name, batch.column(i)) for i, name in enumerate(names)], names)

    return documents.mapInArrow(scan, documents.schema)


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Look for the benchmark's passages in every whole text: document, text, n_words, spans, items.

    ``document`` holds all other columns of the row.  A passage is a run of
    ``window`` words of an item (``item_id``, ``text``), or the whole of a
    shorter item.  ``spans`` are the words that lie in such a passage, joined
    where they touch, with their places in the text; ``items`` the distinct
    item_ids found, a NULL one last.  Texts and items that are NULL or hold no
    word share nothing.  Each row gives one row, repeated ones too.

    Only ``block_bytes`` of benchmark text are held by a task at a time; each
    further block is one more pass over the texts.
    """
    rest = [F.col(f"`{name}`") for name in documents.columns if name != "text"]
    nothing = [F.lit(0).cast("long").alias("n_words"), F.array().cast(SPANS).alias("spans"), F.array().cast("array<long>").alias("items")]
    found = documents.select(F.struct(*rest).alias("document"), "text", *nothing)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    store = Intermediates(documents.sparkSession, "decontamination")
    before = None
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        found = _scan(found, Benchmark.of(table.column("item_id").to_pylist(), table.column("text").to_pylist(), window))
        if block + 1 < blocks:
            found = store.write(found)
            if before is not None:
                store.drop(before)
            before = found
    return found


def remove_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, whole_documents: bool = False) -> DataFrame:
    """Take the benchmark's passages out of the texts, or with ``whole_documents`` the documents that hold one.

    All columns and clean rows stay as they are.
    """
    found = find_passages(documents, benchmark, window)
    if whole_documents:
        found, text = found.where(F.size("spans") == 0), F.col("text")
    else:
        # What lies between the end of one passage and the start of the next.
        starts = F.concat(F.transform("spans", lambda s: s["start"]), F.array(F.char_length("text").cast("long")))
        ends = F.concat(F.array(F.lit(0).cast("long")), F.transform("spans", lambda s: s["end"]))
        between = F.zip_with(ends, starts, lambda a, b: F.substring(F.col("text"), a.cast("int") + 1, (b - a).cast("int")))
        text = F.when(F.size("spans") == 0, F.col("text")).otherwise(F.array_join(between, ""))
    return found.select(*[text.alias("text") if name == "text" else F.col("document")[name].alias(name) for name in documents.columns])
