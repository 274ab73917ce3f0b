"""Which tokens of one vocabulary stand where tokens of another do.

Two tokenizers cut the same bytes at different places.  Their token ends, both
in rising order, are merged along the merge path: binary searches on its
diagonals cut it into pieces of equal work, whatever the lengths of texts, and
each piece finds its overlaps of tokens on its own.  Where the ends of both
vocabularies meet, a group of tokens closes; groups that cross the border of a
piece are put together again from the overlaps on both sides.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.llm.encoding import byte_alphabet, read_vocabulary
from boletim.llm.hashing import text_slices
from boletim.llm.storage import Intermediates

#: Token ends that a piece of the merge path holds.
PIECE = 1 << 16
#: How byte-level BPE of this kind splits a text before it merges bytes.
BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A pair of ids as one number: the first one counts this much.
FIRST_ID = 1 << 32
NO_BYTES = np.empty(0, np.int64)


def cut_merge_path(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Cuts of two rising arrays into runs that can be merged apart, each with ``piece`` elements together.

    The merged order puts ``a`` first on ties.  Its first ``d`` elements hold
    some ``i`` of ``a`` and ``d - i`` of ``b``: a binary search on diagonal
    ``d``, here on all diagonals at once.
    """
    diagonals = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        i = (low + high) // 2
        j = diagonals - i - 1
        # a[i] comes before b[j], so at least i + 1 elements of a lie before the diagonal.
        more = open_ & (a[np.minimum(i, len(a) - 1)] <= b[np.clip(j, 0, len(b) - 1)])
        low, high = np.where(more, i + 1, low), np.where(open_ & ~more, i, high)
    return low, diagonals - low


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens in order: place in ``a``, place in ``b``, end of the overlap.

    ``a`` and ``b`` are the rising ends of tokens that cover the same bytes.
    """
    in_a, in_b = cut_merge_path(a, b, piece)
    found, last = [], -1
    for a0, a1, b0, b1 in zip(in_a, in_a[1:], in_b, in_b[1:]):
        ends = np.union1d(a[a0:a1], b[b0:b1])
        # An end that both arrays share may lie on the border; the piece before has reported its overlap.
        ends = ends[int(ends[0] == last) :] if len(ends) else ends
        found.append((a0 + np.searchsorted(a[a0:a1], ends), b0 + np.searchsorted(b[b0:b1], ends), ends))
        last = ends[-1] if len(ends) else last
    return tuple(np.concatenate(parts) for parts in zip(*found)) if found else (NO_BYTES, NO_BYTES, NO_BYTES)


class TwoTokenizers:
    """Encodes texts by a byte-level BPE (A) and by a sentencepiece model (B).

    Text that looks like a special token is encoded as any other.
    """

    def __init__(self, vocabulary: str, model: bytes):
        import sentencepiece
        import tiktoken

        alphabet = byte_alphabet()
        spec = json.loads(vocabulary)
        special = {token["content"] for token in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): rank for token, rank in spec["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        spell = lambda i, piece: bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
        self.b_bytes = [spell(i, self.b.id_to_piece(i)) for i in range(self.b.vocab_size())]
        self.a_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.b_lengths = np.array([len(token) for token in self.b_bytes])

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both for one text; none for an empty text and one that the tokens of B don't spell."""
        if not text:
            return [], []
        ids = self.b.encode(text)
        if b"".join(map(self.b_bytes.__getitem__, ids)) != b" " + text.encode():
            return [], []
        return self.a.encode_ordinary(" " + text), ids


def _spellings(size: int, ends: str) -> np.ndarray:
    """Decimal numbers below ``size`` with each of the ``ends`` behind them, as rows of bytes padded with zeros."""
    width = len(str(size)) + 1
    return np.array([f"{i}{end}".encode() for end in ends for i in range(size)], f"S{width}").view(np.uint8).reshape(-1, width)


def _groups_text(ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, spelled_a: np.ndarray, spelled_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``a1,a2|b1;a3|b2`` for all groups: the bytes, and where each group ends in them.

    ``last_a`` and ``last_b`` are the places of each group's last tokens.
    """
    closes_a, closes_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
    closes_a[last_a] = closes_b[last_b] = True
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    # A token comes after the other side's tokens of all earlier groups; those of B also after A's of their own.
    before_b = np.concatenate(([0], last_b + 1))[group_a]
    before_a = (last_a + 1)[group_b]
    width = max(spelled_a.shape[1], spelled_b.shape[1])
    rows = np.zeros((len(ids_a) + len(ids_b), width), np.uint8)
    rows[np.arange(len(ids_a)) + before_b, : spelled_a.shape[1]] = spelled_a[ids_a + closes_a * (len(spelled_a) // 2)]
    rows[np.arange(len(ids_b)) + before_a, : spelled_b.shape[1]] = spelled_b[ids_b + closes_b * (len(spelled_b) // 2)]
    used = rows != 0
    ends = np.cumsum(used.sum(axis=1))[last_a + last_b + 1]
    return rows[used], ends


def align_tokens(documents: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Align both tokenizers on every whole text: doc_id, n_a, n_b, n_groups, groups, links.

    ``byte_tokenizer`` (A) is the path of a `tokenizers` file for byte-level
    BPE, applied to a space and the text; ``piece_model`` (B) that of a
    sentencepiece model, which puts the space there itself.  ``groups`` spells
    the smallest groups of tokens that cover the same bytes, as
    ``a1,a2|b1;a3|b2,b3``.  ``links`` has, in order, each two tokens that end
    together, as ``a * 2**32 + b``.  A text that is NULL, empty or not spelled
    in full by the tokens of B has no tokens.
    """
    spark = documents.sparkSession
    with open(piece_model, "rb") as file:
        files = spark.sparkContext.broadcast((read_vocabulary(byte_tokenizer), file.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = TwoTokenizers(*files.value)
        spelled_a, spelled_b = _spellings(len(both.a_lengths), ",|"), _spellings(len(both.b_lengths), ",;")
        for batch in text_slices(batches):
            encoded = list(zip(*map(both.encode, batch.column("text").to_pylist())))
            ids_a, ids_b = (np.fromiter(chain.from_iterable(side), np.int64) for side in encoded)
            n_a, n_b = (np.array(list(map(len, side))) for side in encoded)
            ends_a, ends_b = np.cumsum(both.a_lengths[ids_a]), np.cumsum(both.b_lengths[ids_b])
            # Texts follow each other: both sides of each cover the same bytes, so a group never crosses from one to the next.
            in_a, in_b, ends = overlaps(ends_a, ends_b)
            close = (ends_a[in_a] == ends) & (ends_b[in_b] == ends) if len(ends) else np.empty(0, bool)
            last_a, last_b = in_a[close], in_b[close]
            groups_to = np.searchsorted(last_a, np.cumsum(n_a))
            n_groups = np.diff(groups_to, prepend=0)
            text, text_ends = _groups_text(ids_a, ids_b, last_a, last_b, spelled_a, spelled_b) if len(last_a) else (np.empty(0, np.uint8), NO_BYTES)
            cuts = np.concatenate(([0], text_ends))[np.concatenate(([0], groups_to))]
            data = text.tobytes()
            groups = [data[a : b - 1] if b > a else b"" for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
            links = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], groups_to)), pa.int32()), pa.array(ids_a[last_a] * FIRST_ID + ids_b[last_b], pa.int64()))
            columns = [batch.column("doc_id"), *(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)), pa.array(groups, pa.binary()).cast(pa.string()), links]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(align, f"doc_id {doc_id}, n_a long, n_b long, n_groups long, groups string, links array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links of all texts hold each pair of ids: link, count, and whether no pair with its B id has more (best)."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("count"))
    b = (F.col("link") % FIRST_ID).alias("b")
    highest = counts.groupBy(b).agg(F.max("count").alias("highest"))
    return counts.withColumn("b", b).join(highest, "b").select("link", "count", (F.col("count") == F.col("highest")).alias("best"))


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by n_links, n_best (links that are their B id's commonest) and count_sum (the counts of all links).

    Two tokens that end together are the ends of one another, so a token has
    at most as many partners as it or they have bytes: the counted pairs are
    bounded by the bytes in both vocabularies, under a million rows, however
    large the corpus is.  That bound is why they may be sent to every task.
    """
    store = Intermediates(aligned.sparkSession, "token-alignment")
    rows = store.write(aligned.withColumn("_row", F.monotonically_increasing_id()))
    counts = store.write(link_counts(rows))
    found = rows.select("_row", F.explode("links").alias("link")).join(F.broadcast(counts), "link")
    sums = found.groupBy("_row").agg(F.count("*").alias("n_links"), F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum"))
    return rows.drop("links").join(sums, "_row", "left").drop("_row").fillna(0, ["n_links", "n_best", "count_sum"])
