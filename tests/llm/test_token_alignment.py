"""Aligned tokens of two vocabularies against a loop over token ends."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from boletim.llm.encoding import byte_alphabet
from boletim.llm.token_alignment import FIRST_ID, align_tokens, overlaps, score_links

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
TEXTS = [
    None, "", " ", "plain words here", "two  spaces and  three   more", " leading", "trailing ", "line\nbreaks \n and\ttabs\r\n\r\n end",
    "<|endoftext|> is text, <s> too</s> and <unk>", "é漢字😀 mixed, words' and 12345 don't", "a lower ▁ block", "\x00 control \x1f signs", "no\xa0break　space",
    "x" * 5000, "word " * 3000 + "end", "plain words here",
]


@pytest.fixture(scope="module")
def tokenizers():
    import sentencepiece
    from tokenizers import Tokenizer

    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in FILES]
    a = Tokenizer.from_file(paths[0])
    a.encode_special_tokens = True
    return paths, a, sentencepiece.SentencePieceProcessor(model_file=paths[1])


def plainly(text, a, b):
    """Groups and links of one text, found token by token."""
    if not text:
        return [], [], "", []
    alphabet = byte_alphabet()
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text, num_threads=1)
    bytes_a = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return [], [], "", []
    ends_a, ends_b = np.cumsum([len(t) for t in bytes_a]).tolist(), np.cumsum([len(t) for t in bytes_b]).tolist()
    groups, links, i, j = [], [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        to_a, to_b = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
        groups.append(",".join(map(str, ids_a[i:to_a])) + "|" + ",".join(map(str, ids_b[j:to_b])))
        links.append((ids_a[to_a - 1], ids_b[to_b - 1]))
        i, j = to_a, to_b
    return ids_a, ids_b, ";".join(groups), links


def test_alignment_equals_a_plain_loop(spark, data_root, tokenizers):
    paths, a, b = tokenizers
    given = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    rows = list(enumerate(TEXTS + given)) + [(0, "plain words here")]
    documents = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, links int").repartition(3)
    aligned = align_tokens(documents, *paths).persist()
    expected = [(i, *plainly(text, a, b)) for i, text in rows]
    as_rows = [(i, len(x), len(y), len(links), groups, [p * FIRST_ID + q for p, q in links]) for i, x, y, groups, links in expected]
    assert sorted(map(tuple, aligned.collect())) == sorted(as_rows)

    count = Counter(link for *_, links in expected for link in links)
    highest: dict = {}
    for (_, y), n in count.items():
        highest[y] = max(n, highest.get(y, 0))
    scored = score_links(aligned).select("doc_id", "n_links", "n_best", "count_sum")
    want = [(i, len(links), sum(count[p] == highest[p[1]] for p in links), sum(count[p] for p in links)) for i, *_, links in expected]
    assert sorted(map(tuple, scored.collect())) == sorted(want)


def test_pieces_of_any_size_give_the_same_overlaps():
    draw = np.random.default_rng(5)
    for _ in range(50):
        end = int(draw.integers(1, 400))
        a, b = (np.unique(np.append(draw.integers(1, end + 1, int(draw.integers(0, 200))), end)) for _ in range(2))
        places = sorted({*a.tolist(), *b.tolist()})
        want = [(np.searchsorted(a, e), np.searchsorted(b, e), e) for e in places]
        for piece in (1, 2, 3, 7, 1000):
            assert list(zip(*overlaps(a, b, piece))) == want


def test_empty_table(spark, tokenizers):
    aligned = align_tokens(spark.createDataFrame([], "doc_id long, text string"), *tokenizers[0])
    assert score_links(aligned).count() == 0
