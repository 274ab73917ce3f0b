"""Benchmark passages in texts against a search word by word."""

from __future__ import annotations

import random
import re

from boletim.llm.decontamination import find_passages, remove_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def plainly(text, items, window=10):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        parts = words_of(item)
        size = min(window, len(parts))
        runs = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if size else set()
        for i in range(len(words) - size + 1 if runs else 0):
            if tuple(words[i : i + size]) in runs:
                hit.update(range(i, i + size))
                found.add(item_id)
    return len(words), sorted(hit), sorted(found, key=lambda i: (i is None, i or 0))


def made_up_corpus():
    """Texts of few distinct words, so that many windows occur by chance; some items are short, odd or repeated."""
    draw = random.Random(3)
    vocabulary = ["É", "ß2", "the", "The", "cat", "漢字", "x1", "sat"]
    phrase = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "\n", " -- "]) for _ in range(n))
    items = [(i, phrase(draw.randint(11, 14))) for i in range(8)] + [(8, "Cat, sat!"), (9, ""), (10, None), (11, "..."), (None, "the the THE"), (12, "cat sat")]
    items += items[:2] + [(0, phrase(12))]
    texts = [phrase(draw.randint(0, 60)) + draw.choice([item or "" for _, item in items]) + phrase(9) for _ in range(60)]
    return items, [(i, text, [i]) for i, text in enumerate([*texts, None, "", "?!", phrase(20_000)])] + [(1, texts[1], [1]), (None, texts[2], None)]


def test_passages_equal_a_plain_search(spark):
    items, texts = made_up_corpus()
    documents = spark.createDataFrame(texts, "doc_id long, text string, items array<int>")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((str(doc_id), text or "", *plainly(text, items)) for doc_id, text, _ in texts)
    for block_bytes in (1 << 24, 300):  # one block, then several
        found = find_passages(documents, benchmark, block_bytes=block_bytes).collect()
        hits = lambda r: [w for s in r.spans for w in range(s.first_word, s.end_word)]
        assert sorted((str(r.document.doc_id), r.text or "", r.n_words, hits(r), r.items) for r in found) == want
        for row in found:
            for s in row.spans:
                assert words_of(row.text[s.start : s.end]) == words_of(row.text)[s.first_word : s.end_word]


def test_removal_keeps_clean_texts_and_other_columns(spark):
    passage = "One two three four five six seven eight nine ten eleven."
    rows = [(1, f"Before. {passage} After é.", "a"), (2, "Clean text stays.", "b"), (3, None, None), (4, passage, "c")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    benchmark = spark.createDataFrame([(7, passage.upper())], "item_id long, text string")
    cut = sorted(map(tuple, remove_passages(documents, benchmark).collect()))
    assert cut == [(1, "Before. . After é.", "a"), (2, "Clean text stays.", "b"), (3, None, None), (4, ".", "c")]
    assert sorted(r.doc_id for r in remove_passages(documents, benchmark, whole_documents=True).collect()) == [2, 3]


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert find_passages(documents.limit(0), benchmark).count() == 0
    assert [(r.n_words, r.spans, r["items"]) for r in find_passages(documents, benchmark.limit(0)).collect()] == [(2, [], [])]
