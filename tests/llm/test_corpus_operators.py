"""Operators that relate texts, vectors or sources to each other, against brute-force versions. All texts here are made up."""

import random

import numpy as np
import pytest

from boletim.llm.hashing import hashes_by_text, shingle_hashes, word_hashes
from boletim.llm.html_extraction import extract_articles
from boletim.llm.near_duplicates import aligned_similarity, drop_near_duplicates, near_duplicate_classes
from boletim.llm.page_blocks import page_blocks
from boletim.llm.source_mixing import fair_schedule, mixed_order, phases
from boletim.llm.top_k_search import exact_top_k


def made_text(draw, words):
    return ["".join(draw.choices("abcdefghijklm", k=6)) for _ in range(words)]


def test_word_hashes_do_not_depend_on_the_batch():
    texts = ["one two", "", "two\x00 three", " \n", "é two"]
    assert [h.tolist() for h in hashes_by_text(texts)][0] == word_hashes("one two").tolist()
    assert [len(h) for h in hashes_by_text(texts)] == [2, 0, 2, 0, 2]


def test_alignment_counts_only_what_stays_in_order():
    words = word_hashes(" ".join(made_text(random.Random(1), 200)))
    whole = shingle_hashes(words, 5)
    assert aligned_similarity(whole, whole) == 1.0
    turned = shingle_hashes(np.concatenate((words[100:], words[:100])), 5)
    assert aligned_similarity(whole, turned) < 0.8


def test_near_duplicates_share_a_class(spark):
    draw = random.Random(2)
    base = made_text(draw, 300)
    near = [base[:i] + ["changed"] + base[i + 1 :] for i in (50, 150, 250)]
    far = base[:150] + made_text(draw, 150)
    texts = [base, *near, base, far, made_text(draw, 300), ["short"], ["short"]]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(20, None), (21, None), (22, ""), (0, " ".join(base))]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS class_id")
    found = {r.doc_id: r for r in near_duplicate_classes(documents).collect()}
    assert {i: r.class_id for i, r in found.items()} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 5, 6: 6, 7: 7, 8: 7, 20: 20, 21: 21, 22: 22}
    assert found[4].exact_copy and not found[1].exact_copy and found[1].class_size == 5
    assert {r.doc_id for r in drop_near_duplicates(documents).collect()} == {0, 5, 6, 7, 20, 21, 22}
    assert near_duplicate_classes(documents.limit(0)).count() == 0


def test_near_duplicates_meet_in_a_large_group_of_distant_copies(spark):
    draw = random.Random(3)
    base = made_text(draw, 200)

    def edited(times):
        return [draw.choice("xyz") * 6 if i in places else w for places in [draw.sample(range(200), times)] for i, w in enumerate(base)]

    # The close copies lie between distant ones, which come first and last in every bucket.
    texts = [edited(2) if i in (190, 200, 210) else edited(9) for i in range(400)]
    shingles = [shingle_hashes(word_hashes(" ".join(t)), 5) for t in texts]
    linked = [(a, b) for a in range(400) for b in range(a) if aligned_similarity(shingles[a], shingles[b]) >= 0.8]
    assert {(200, 190), (210, 190), (210, 200)} <= set(linked)
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()}
    assert [pair for pair in linked if found[pair[0]] != found[pair[1]]] == []


def test_top_k_equals_brute_force_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.2, (300, 12)).round(1)  # coarse values give many ties
    vectors[7] = vectors[8] = vectors[200]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in exact_top_k(table, table.where("vec_id % 50 = 0"), 5).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    cells = np.floor(256 * vectors).astype(int)
    assert sorted(found) == [0, 50, 100, 150, 200, 250]
    for query, best in found.items():
        scores = cells @ cells[query]
        order = sorted((i for i in range(300) if i != query), key=lambda i: (-scores[i], i))[:5]
        assert best == {rank: (i, scores[i]) for rank, i in enumerate(order, 1)}
    few = table.where("vec_id < 3")
    assert exact_top_k(few, few, 5).count() == 6
    assert exact_top_k(table.limit(0), table.limit(0), 5).count() == 0


def test_top_k_takes_large_components(spark):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-(2**21), 2**21, (60, 5)).astype(float)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").selectExpr("*", "0 AS block", "'x' AS ids")
    cells = (256 * vectors).astype(int)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in exact_top_k(table, table.where("vec_id < 4"), 3).collect()}
    for query in range(4):
        scores = cells @ cells[query]
        order = sorted((i for i in range(60) if i != query), key=lambda i: (-scores[i], i))[:3]
        assert [found[query, rank] for rank in (1, 2, 3)] == [(i, scores[i]) for i in order]


def test_schedule_stays_within_one_block_of_the_target():
    weights = {"a": 7, "b": 5, "c": 3, "d": 1}
    slots = fair_schedule(weights)
    for end in range(1, len(slots) + 1):
        assert all(abs(slots[:end].count(s) - end * w / 16) < 1 for s, w in weights.items())
    runs = phases({"a": 40, "b": 3, "c": 9, "d": 2}, weights)
    taken = sorted(start + (b - first) // len(own) * period + own[(b - first) % len(own)] for _, first, end, start, period, own in runs for b in range(first, end))
    assert taken == list(range(54))


def test_mixture_places_every_document_once(spark):
    rows = [(i, "x" * 100, "big" if i % 3 else f"s{i % 4}") for i in range(3000)] + [(5000, None, None), (5001, "", "big"), (5002, "y" * 5000, "big")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS slot")
    placed = mixed_order(documents, {"big": 2, "s0": 1, "s1": 1}, block_chars=1000).collect()
    assert sorted(r.doc_id for r in placed) == sorted(r[0] for r in rows)
    by_slot = {}
    for r in placed:
        by_slot.setdefault(r.slot, set()).add(r.source if r.source in ("big", "s0", "s1") else "others")
    assert all(len(sources) == 1 for sources in by_slot.values())
    assert mixed_order(documents.limit(0)).count() == 0


def test_sources_that_share_slots_keep_their_weights(spark, monkeypatch):
    monkeypatch.setattr("boletim.llm.source_mixing.MAX_SOURCES", 1)
    sizes = {"big": 2000, "a": 800, "b": 100, None: 50}
    rows = [(1000 * i + j, "x" * 100, source) for i, (source, n) in enumerate(sizes.items()) for j in range(n)]
    placed = mixed_order(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_chars=1000).collect()
    assert len(placed) == len(rows)
    shared = [r.source for r in sorted(placed, key=lambda r: (r.slot, r.position, r.doc_id)) if r.source != "big"]
    share = (800**0.7 / (800**0.7 + 100**0.7 + 50**0.7), 100**0.7 / (800**0.7 + 100**0.7 + 50**0.7))
    for end in (50, 100, 200):
        assert abs(shared[:end].count("a") - end * share[0]) < 10 and abs(shared[:end].count("b") - end * share[1]) < 10


@pytest.mark.parametrize("layout", ["semantic", "named"])
def test_articles_are_told_from_the_rest_of_the_page(spark, layout):
    part = (lambda tag, name, inner: f"<{tag}>{inner}</{tag}>") if layout == "semantic" else (lambda tag, name, inner: f'<div class="{name}">{inner}</div>')
    menu = part("nav", "menu", '<ul><li><a href="/">Home</a><li><a href="/a">About</a></ul>')
    body = "<h1>A made-up title</h1><p>First  paragraph &amp; more,\n with a <b>bold</b> word.<p>Second paragraph, a little longer than the first one was.</p>"
    rest = part("footer", "footer", "&copy; 2020 All rights reserved")
    page = f"<html><head><title>t</title><script>var a='<p>no</p>';</script></head><body>{menu}<!-- <p>no</p> -->{part('article', 'article', body)}{rest}</body>"
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p")], "page_id long, url string, html string")
    found = {r.page_id: r for r in extract_articles(pages).collect()}
    expected = "A made-up title\n\nFirst paragraph & more, with a bold word.\n\nSecond paragraph, a little longer than the first one was."
    assert found[1].text == expected and found[1].n_chars == len(expected)
    assert [found[i].text for i in (2, 3, 4)] == ["", "", ""]


def test_custom_elements_are_not_taken_for_skipped_ones():
    page = "<body><title-card>A made-up card</title-card><p>First paragraph.<select-box>x</select-box></p><title>no</title><p>The rest of the page.</p></body>"
    assert " ".join(block.text for block in page_blocks(page)) == "A made-up card First paragraph. x The rest of the page."
