"""Hashes of words, shingles and batches of text, computed with numpy inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = np.zeros(256, bool)
SEPARATORS[[9, 10, 11, 12, 13, 32]] = True
BASE, MIX_1, MIX_2 = np.uint64(0x100000001B3), np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
#: Texts are hashed in runs of about this many bytes, which bounds the working memory.
CHUNK = 1 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(group)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that their order looks random."""
    x = (x ^ (x >> np.uint64(33))) * MIX_1
    x = (x ^ (x >> np.uint64(29))) * MIX_2
    return x ^ (x >> np.uint64(32))


def _hash_run(data: bytes, beginning: int | None = None) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8)
    blank = SEPARATORS[raw]
    starts = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(np.append(starts, len(raw)))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), BASE))
    values = (raw[starts[0] :].astype(np.uint64) + np.uint64(1)) * powers[place]
    values[blank[starts[0] :]] = 0
    if beginning is None:
        return mix(np.add.reduceat(values, starts - starts[0]))
    longer = np.add.reduceat((values > 0).astype(np.int64), starts - starts[0]) > beginning
    values[place >= beginning] = 0
    return mix(np.add.reduceat(values, starts - starts[0])[longer] + np.uint64(beginning))


def word_hashes(text: str, beginning: int | None = None) -> np.ndarray:
    """One 64-bit hash for each word of ``text``, in order; words are split at ASCII white space.

    With ``beginning`` only that many bytes at the start of each word count,
    and words that are no longer than that are left out.
    """
    data = text.encode("utf-8", "replace")
    runs, start = [], 0
    while len(data) - start > CHUNK:
        end = max(data.rfind(b" ", start, start + CHUNK), data.rfind(b"\n", start, start + CHUNK))
        if end <= start:
            break
        runs.append(_hash_run(data[start:end], beginning))
        start = end
    runs.append(_hash_run(data[start:], beginning))
    return np.concatenate(runs)


def hashes_by_text(texts: list[str]) -> list[np.ndarray]:
    """``word_hashes`` of many short texts in one pass."""
    marked = [text.encode("utf-8", "replace") for text in texts]
    if sum(map(len, marked)) > 2 * CHUNK:
        return [word_hashes(text) for text in texts]
    # A zero byte between blanks is a word of its own and marks where a text ends.
    marked = [text.replace(b"\0", b"\1") for text in marked]
    hashes = _hash_run(b" \0 ".join([*marked, b""]))
    return [part[1:] if i else part for i, part in enumerate(np.split(hashes, np.flatnonzero(hashes == _hash_run(b"\0")[0])))][: len(texts)]


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; a shorter text is one shingle, an empty one has none.

    A shingle that occurs again gets its occurrence number mixed in, so all
    shingles of a text differ and repeats count as often as they occur.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    rolled = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        rolled = rolled * MIX_1 + words[i : i + len(rolled)]
    rolled = mix(rolled)
    order = np.argsort(rolled, kind="stable")
    ranked = rolled[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    if not new.all():
        first = np.maximum.accumulate(np.where(new, np.arange(len(ranked)), 0))
        occurrence = np.empty(len(ranked), np.uint64)
        occurrence[order] = (np.arange(len(ranked)) - first).astype(np.uint64)
        rolled = np.where(occurrence > 0, mix(rolled + occurrence * BASE), rolled)
    return rolled
