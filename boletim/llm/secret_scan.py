"""Find secrets in texts: known forms, and random strings that a tokenizer compresses badly.

A vocabulary learned from written text needs few tokens for words and names
and many for random characters.  A long run of letters and digits with few
characters per token is therefore taken for a key, unless it has the form of a
digest, a UUID or a number.  Parts of a run are judged as well, so that readable
text in front does not hide a key.
"""

from __future__ import annotations

import base64
import hashlib
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from boletim.llm.hashing import text_slices

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

RANDOM_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Characters per token; written words have about four, random ones under two.
MIN_CHARS_PER_TOKEN = 2.2
#: Hexadecimal digits of the usual digests (MD5, SHA-1, SHA-2).
DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}
HEX_ONLY = re.compile(r"[0-9a-fA-F]+")
#: UUIDs and numbers.
IDENTIFIER = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9_/=+-]+")
#: Parts of a run that are judged if the run itself is readable, then parts of those.
PARTS = (re.compile(r"[^/=]{20,}"), re.compile(r"[A-Za-z0-9]{20,}"))
#: The split pattern that belongs to byte-level vocabularies of this kind.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Maps bytes to 1 if they can be part of a run, to find the few texts that need the slower search.
HEX_BYTES = bytes(49 if chr(b) in "0123456789abcdef" else 48 for b in range(256))
RUN_BYTES = bytes(49 if re.match("[A-Za-z0-9+/_=-]", chr(b)) and b < 128 else 48 for b in range(256))

MASK = "[secret]"


def token_counter(ranks: bytes) -> Callable[[str], int]:
    """Number of tokens of a string under a tiktoken rank file."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def _joined(spans: list[tuple[int, int, str]]) -> tuple[list[int], list[int]]:
    """Starts and ends of what the spans cover, overlapping ones joined."""
    starts, ends = [], []
    for start, end, _ in sorted(spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _random_spans(run: str, start: int, known: tuple[list[int], list[int]], count_tokens: Callable[[str], int], parts: tuple[re.Pattern, ...] = PARTS) -> list[tuple[int, int, str]]:
    """Spans of the run at ``start``, or else of its parts, that have few characters per token and overlap nothing known."""
    if IDENTIFIER.fullmatch(run) or (HEX_ONLY.fullmatch(run) and len(run) in DIGEST_LENGTHS):
        return []
    end = start + len(run)
    starts, ends = known
    after = bisect_right(ends, start)
    if (after == len(starts) or starts[after] >= end) and len(run) < MIN_CHARS_PER_TOKEN * count_tokens(run):
        return [(start, end, "random")]
    return [span for m in (parts[0].finditer(run) if parts else ()) for span in _random_spans(m[0], start + m.start(), known, count_tokens, parts[1:])]


def find_secrets(text: str, count_tokens: Callable[[str], int]) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets, by start, then kind in the order of ``KINDS``.

    ``random`` spans never overlap those of another kind.
    """
    lower, data = text.lower(), text.encode("utf-8", "replace")
    found = []
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    if b"1" * 24 in data.translate(HEX_BYTES):
        found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    if b"1" * 20 in data.translate(RUN_BYTES):
        known = _joined(found)
        for m in RANDOM_RUN.finditer(text):
            found += _random_spans(m[0], m.start(), known, count_tokens)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _ranks(documents: DataFrame, path: str):
    with open(path, "rb") as file:
        return documents.sparkSession.sparkContext.broadcast(file.read())


def scan_secrets(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the known forms and all spans.

    Columns: doc_id, n_assign, n_access, n_hex, n_random, base_sha256, spans.
    Spans are ``kind:start:end`` in code points, joined by commas; base_sha256
    is the SHA-256 of those of the known forms.  ``vocabulary`` is the path of
    a tiktoken rank file.  A NULL or empty text has none; repeated rows are
    scanned alike.
    """
    ranks = _ranks(documents, vocabulary)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tokens = token_counter(ranks.value)
        for batch in text_slices(batches):
            found = [find_secrets(text or "", count_tokens) for text in batch.column("text").to_pylist()]
            counts = [pa.array([sum(s[2] == kind for s in spans) for spans in found], pa.int64()) for kind in KINDS]
            digests = [hashlib.sha256(_listed([s for s in spans if s[2] != "random"]).encode()).hexdigest() for spans in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array(digests), pa.array([_listed(s) for s in found])], names)

    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
    key = dict(documents.dtypes)["doc_id"]
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {key}, {counts}, base_sha256 string, spans string")


def mask_secrets(documents: DataFrame, vocabulary: str) -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``[secret]``; other columns stay as they are."""
    ranks = _ranks(documents, vocabulary)

    def masked(text: str | None, count_tokens: Callable[[str], int]) -> str | None:
        parts, at = [], 0
        for start, end, _ in find_secrets(text, count_tokens) if text else []:
            if start >= at:
                parts += [text[at:start], MASK]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tokens = token_counter(ranks.value)
        for batch in text_slices(batches):
            texts = pa.array([masked(t, count_tokens) for t in batch.column("text").to_pylist()], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    return documents.mapInArrow(mask, documents.schema)
