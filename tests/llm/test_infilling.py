"""Fill-in-middle texts against a plain version, and back again."""

from __future__ import annotations

import hashlib

from boletim.llm.fill_in_middle import fill_in_middle, restore_texts

ODD_TEXTS = [None, "", "a", "<", "<P", "P>é", "has <M> inside", "<S><P>", "aé漢😀" * 50, "tail <", "> head", "\n \t", "x" * 300_000, "é" * 1000 + "<"]


def plainly(doc_id, text):
    """The expected row, built from slices of the text."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    first, second = sorted(draw % (n + 1) for draw in h[:2])
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, n, "spm", first, second - first, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", first, second - first, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(spark):
    rows = [(i, ODD_TEXTS[i % len(ODD_TEXTS)], "extra") for i in range(400)] + [(3, "the same row", None)] * 2 + [(None, "no id", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string")
    result = restore_texts(fill_in_middle(documents)).collect()
    by_row = lambda row: (row[0] is None, row[0] or 0, row[5])
    assert sorted((tuple(r)[:6] for r in result), key=by_row) == sorted((plainly(i, t) for i, t, _ in rows), key=by_row)
    assert {r.form for r in result} == {"plain", "psm", "spm"}
    assert sorted((r.doc_id or -1, r.restored) for r in result) == sorted((i or -1, t or "") for i, t, _ in rows)


def test_other_settings_and_empty_tables(spark):
    documents = spark.createDataFrame([(i, "one two three") for i in range(50)], "doc_id long, text string")
    always = restore_texts(fill_in_middle(documents, seed=7, plain_percent=0, suffix_first_percent=100, marks=("[A]", "[BB]", "[C]")), ("[A]", "[BB]", "[C]"))
    assert {(r.form, r.restored, r.output.startswith("[BB]")) for r in always.collect()} == {("spm", "one two three", True)}
    assert restore_texts(fill_in_middle(documents.limit(0))).count() == 0
