"""Operators that judge single texts, against brute-force versions over small rows. All texts here are made up."""

import math
import os
import random
import re
import string
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boletim.llm.language_id import from_documents, from_pages, identify_languages, learn_words
from boletim.llm.packing import binary_pieces, packed_pieces
from boletim.llm.quality_rules import apply_quality_rules, binomial_tail
from boletim.llm.secret_scan import find_secrets, mask_secrets, scan_secrets, token_counter
from boletim.llm.source_mixing import mixed_order
from boletim.llm.token_counts import count_tokens
from boletim.llm.toxicity import held_out, score_toxicity
from corpus_pipeline import hide_secrets, mix_sources, pack_sequences, run

ODD_TEXTS = [
    None, "", " \t\n", "word", "a b a b a b a b", "line\nline\n\nline\r\nother", "#$% <|endoftext|> x y  z　end ", "é" * 300,
    "Final sigma ΟΔΟΣ don't  stop\x0b\x0cnow", "x " * 30_000, " leading and trailing  ", "\x00 zero \x1f unit", "tie tie", "tie tie",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_words int"


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with NULLs in every column, repeated rows, and a column that clashes with an output name."""
    rows = [(i, text, "en" if i % 2 else None, "s" if i % 3 else None, -1) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality_counts_equal_a_plain_count(odd, no_labels):
    found = {r.doc_id: r for r in apply_quality_rules(odd, no_labels).collect()}
    for i, text in enumerate(ODD_TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_binomial_tail_is_exact(spark):
    cases = [(10, 0), (100, 1), (500, 3), (2000, 10), (50, 40)]
    rows = spark.createDataFrame(cases, "n long, k long").select("n", "k", binomial_tail(F.col("n"), F.col("k"), 0.01).alias("p")).collect()
    for n, k, p in rows:
        exact = sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)) if k < n * 0.01 else 1.0
        assert p == pytest.approx(exact, rel=1e-9)


def test_quality_cutoffs_reject_junk_and_spare_good_texts(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    rows = [(i, " ".join(word() + ("%%%" if i % 10 == 0 else "") for _ in range(60)), "en") for i in range(6000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = documents.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    kept = apply_quality_rules(documents, labels).groupBy((F.col("doc_id") % 10 == 0).alias("junk")).agg(F.avg(F.col("kept").cast("int"))).collect()
    assert dict(map(tuple, kept)) == {True: 0.0, False: 1.0}


@pytest.mark.parametrize("strata, good, loud", [(4, 150, 0), (1, 1500, 150)])
def test_quality_cutoffs_need_few_labels_and_outlast_a_rule_that_fails(spark, strata, good, loud):
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    # Made-up texts: junk has a symbol at every third word; loud texts are good but full of exclamation marks.
    marked = lambda i: "%" if i >= good else "!" if i < loud else ""
    rows = [(s * 10_000 + i, " ".join(word() + (marked(i) if j % 3 == 0 else "") for j in range(60)), str(s), int(i < good)) for s in range(strata) for i in range(good + 20)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    kept = {r.doc_id for r in apply_quality_rules(documents.drop("quality"), documents.select("doc_id", "quality")).where("kept").collect()}
    assert kept == {r[0] for r in rows if r[3]}


def test_token_counts_equal_the_library_and_fill_the_cache_once(spark, odd, scratch):
    path, cache = tokenizer("byte_bpe_50k.json"), f"{scratch}/token-cache"
    library = Tokenizer.from_file(path)
    for _ in range(2):
        found = {r.doc_id: r for r in count_tokens(odd, path, cache).collect()}
        for i, text in enumerate(ODD_TEXTS):
            tokens = len(library.encode(text or "", add_special_tokens=False).ids)
            assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (tokens, len((text or "").encode()), tokens > 1024)
        assert spark.read.parquet(cache).count() == len({text or "" for text in ODD_TEXTS})


def test_pieces_hold_every_token_once(odd):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packed_pieces(odd.dropDuplicates(["doc_id"]), path, with_ids=True).collect()
    assert sorted(r.sequence_id for r in rows) == list(range(len(rows)))
    for i, text in enumerate(ODD_TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [t for r in pieces for t in r.ids] == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(r.length & (r.length - 1) == 0 and r.length <= 4096 and r.offset == 0 for r in pieces)


def test_sequences_follow_the_mixture_of_sources(spark, scratch):
    rows = [(i, f"{i} " + "some words " * 3000, "large" if i % 4 else "small") for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix_sources(spark, documents, "").write.parquet(f"{scratch}/mixture")
    pieces = pack_sequences(spark, spark.read.parquet(f"{scratch}/mixture"), "").where("start = 0").orderBy("sequence_id").collect()
    assert [r.doc_id for r in pieces] == [r.doc_id for r in mixed_order(documents).orderBy("slot", "position", "doc_id").collect()]


def test_binary_pieces():
    assert binary_pieces(4096 + 5) == [(0, 4096), (4096, 4), (4100, 1)]
    assert binary_pieces(1) == [(0, 1)]


def test_secrets_by_form_and_by_token_efficiency(spark):
    # Made-up credentials, for this test only.
    key = "xK9vQ2mZ7rT4wY8bN3cJ6hF1"
    texts = [
        f"use {key} here", 'Token = "abcdef123"', "secret=token =abcdefgh", "AKIA" + "Z9" * 8, "f00d" * 6, "internationalization_of_everything",
        "123e4567-e89b-12d3-a456-426614174000", "D41D8CD98F00B204E9800998ECF8427E", None, "",
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in scan_secrets(documents, tokenizer("byte_bpe_50k.tiktoken")).collect()}
    assert spans[0] == f"random:4:{4 + len(key)}"
    assert spans[1] == "assign:0:18" and spans[2] == "" and spans[3] == "access:0:20" and spans[4] == "hex:0:24"
    assert all(spans[i] == "" for i in range(5, 10))
    masked = {r.doc_id: r.text for r in mask_secrets(documents, tokenizer("byte_bpe_50k.tiktoken")).collect()}
    assert masked[0] == "use [secret] here" and masked[5] == texts[5] and masked[8] is None


def test_random_keys_are_found_without_digits_and_behind_readable_text():
    # Made-up keys, for this test only.
    with open(tokenizer("byte_bpe_50k.tiktoken"), "rb") as file:
        count = token_counter(file.read())
    draw = random.Random(7)
    for front, alphabet, size in [("", string.ascii_letters, 32), ("com/services/integration/webhooks/production/", string.ascii_letters + string.digits, 24)]:
        for _ in range(200):
            text = front + "".join(draw.choices(alphabet, k=size))
            assert any(start <= len(front) and end == len(text) for start, end, _ in find_secrets(text, count)), text
    for name in ("com/services/integration/webhooks/production", "MAX_CONCURRENT_CONNECTIONS"):
        assert find_secrets(name, count) == []


def test_toxicity_is_learned_from_words_and_holds_on_unseen_texts(spark, odd, no_labels):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefghij", k=4))
    rows = [(i, " ".join([word() for _ in range(40)] + ["nastyword"] * (i % 5 == 0))) for i in range(2000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = documents.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    unseen = score_toxicity(documents, labels).where(held_out()).select("predicted", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    assert unseen.count() > 300 and unseen.where("predicted = toxic").count() >= 0.98 * unseen.count()
    assert score_toxicity(odd, no_labels).where("score < 0.3 AND predicted = 0").count() == odd.count()


def test_rare_languages_are_learned(spark):
    texts = spark.range(20_000).selectExpr("id AS doc_id", "'some words' AS text", "if(id % 3000 = 0, 'fi', 'en') AS lang")
    assert learn_words(texts)[0] == ["en", "fi"]


def test_language_evidence_decides_where_words_do_not(spark, odd):
    english, german = "the cat and the dog are in the house", "der hund und die katze sind in dem haus"
    texts = spark.createDataFrame([(i, english if i % 2 else german, "en" if i % 2 else "de") for i in range(40)], "doc_id long, text string, lang string")
    page = lambda i, lang, text: (i, f"http://www.host{i % 3}-{lang}.example/{i}", f'<html lang="{lang}"><p>{text}</p></html>')
    pages = [page(i, "en", english) for i in range(30)] + [page(i, "de", german) for i in range(30, 60)] + [page(60, "de", "zzz"), page(61, "en", ""), (62, None, None)]
    table = from_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r.id: r for r in identify_languages(table, texts).collect()}
    assert all(found[i].language == ("en" if i < 30 else "de") for i in range(60))
    assert found[60].language == "de" and found[61].language == "en" and 0 < found[62].probability <= 1
    assert identify_languages(from_documents(odd), texts.limit(0)).where("language = 'und'").count() == odd.count()


def test_texts_with_thousands_of_secrets_take_time_in_proportion():
    """The credentials are made up."""
    with open(tokenizer("byte_bpe_50k.tiktoken"), "rb") as file:
        count = token_counter(file.read())
    draw = random.Random(9)
    key = lambda: "".join(draw.choices(string.ascii_letters + string.digits, k=32))
    pairs = [f"password={key()} and {key()}" for _ in range(10_000)]
    started = time.process_time()
    spans = find_secrets(" . ".join(pairs), count)
    assert time.process_time() - started < 10
    kinds = Counter(kind for *_, kind in spans)
    assert kinds["assign"] == 10_000 and kinds["random"] > 9_900
    taken = sorted(spans)
    assert all(a[1] <= b[0] for a, b in zip(taken, taken[1:]))


def test_a_language_with_one_text_can_be_found(spark):
    rows = [(i, f"plain words of text number {i}", "en") for i in range(30)] + [(99, "sanoja toisella kielellä kirjoitettuna", "fi")]
    languages, words = learn_words(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert languages == ["en", "fi"] and words.shape[0] == 2


def test_the_whole_pipeline_on_odd_documents(spark, tmp_path):
    """Ordinary documents come through all stages; junk, copies and secrets don't."""
    draw = random.Random(10)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(3000)]
    text = lambda: " ".join(draw.choices(words, k=120))
    first = text()
    rows = [(i, text(), "en", "s", 7, 7) for i in range(20)] + [(100, first, "en", "s", 7, 7), (101, first, "en", None, 7, 7), (102, None, None, None, None, None), (103, "junk", "en", "s", 7, 7)]
    rows += [(104, text() + " password=abcdef123456", "en", "t", 7, 7), (None, text(), "en", "t", 7, 7)]
    schema = "doc_id long, text string, lang string, source string, slot int, position int"
    for name, table in {"full": rows, "empty": []}.items():
        spark.createDataFrame(table, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    pieces = run(spark, f"{tmp_path}/full")
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == {*range(20), 100, 104, None}
    assert run(spark, f"{tmp_path}/empty").count() == 0
    documents = spark.read.parquet(f"{tmp_path}/full/documents.parquet")
    assert mix_sources(spark, documents, "").columns == documents.columns and mix_sources(spark, documents, "").count() == len(rows)
    hidden = {r.doc_id: r.text for r in hide_secrets(spark, documents, "").collect()}
    assert "abcdef123456" not in hidden[104] and hidden[100] == first and hidden[102] is None
