"""Language of texts and web pages, from all the evidence there is.

The words of a text give the likelihood of each language.  What a page
declares in its markup and the suffix of its address are further evidence:
how much each value says about a language is learned from the pages
themselves.  The prior is the mix of languages on the same host, which leans on
that of its parent domain where the host has few pages, and that on the whole
corpus.  All three are grouped sums of what the texts alone say.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.llm.hashing import text_slices, word_hashes
from boletim.llm.storage import Intermediates

TERM_BITS = 16
BEGINNINGS = (2, 4)
#: About this many labelled texts of each language are used to learn its words, or all if there are fewer.
TRAINING_TEXTS = 1000
#: Words of a text depend on each other, so each counts as a part of an independent one, and all together as so many at most.
TERM_WEIGHT, MOST_TERMS = 0.2, 60.0
#: Pages of its parent that a host's own mix is blended with.
HOST_PAGES, DOMAIN_PAGES = 5.0, 20.0

TAGS = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>"


def from_pages(pages: DataFrame) -> DataFrame:
    """Web pages (page_id, url, html) in the form that ``identify_languages`` takes."""
    html, host = F.coalesce("html", F.lit("")), F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://([^/:?#]+)", 1))
    return pages.select(
        F.col("page_id").alias("id"),
        F.regexp_replace(html, TAGS, " ").alias("text"),
        F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1)).alias("declared"),
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"),
    )


def from_documents(documents: DataFrame) -> DataFrame:
    """Plain texts (doc_id, text, source) in the same form: their source stands for the host."""
    nothing = F.lit("")
    return documents.select(F.col("doc_id").alias("id"), "text", nothing.alias("declared"), F.coalesce("source", nothing).alias("host"), nothing.alias("domain"), nothing.alias("suffix"))


def _terms(text: str) -> np.ndarray:
    lower = text.lower()
    hashes = np.concatenate([word_hashes(lower, beginning) for beginning in (None, *BEGINNINGS)])
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int32)


def learn_words(texts: DataFrame, limit: int = TRAINING_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages, and the logarithm of each hashed word's share in them, from texts with a known ``lang``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in text_slices(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                counts.setdefault(lang, np.zeros(1 << TERM_BITS, np.int64))
                counts[lang] += np.bincount(_terms(text or ""), minlength=1 << TERM_BITS)
        for lang, terms in counts.items():
            seen = np.flatnonzero(terms)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(terms[seen])], ["lang", "term", "n"])

    labelled = texts.where("lang IS NOT NULL AND doc_id IS NOT NULL")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))  # one row per language
    sample = labelled.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), "n") < limit).select("lang", "text")
    # The range of hashes bounds what comes back.
    rows = sample.mapInArrow(count, "lang string, term long, n long").groupBy("lang", "term").agg(F.sum("n").alias("n")).toArrow()
    names = np.array(rows.column("lang").to_pylist(), object)
    languages = sorted(set(names))
    if not languages:
        return ["und"], np.zeros((1, 1 << TERM_BITS), np.float32)
    smooth = np.full((len(languages), 1 << TERM_BITS), 0.5)
    for i, lang in enumerate(languages):
        own = names == lang
        smooth[i, rows.column("term").to_numpy()[own]] += rows.column("n").to_numpy()[own]
    return languages, np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)


def _shares(scores: Column) -> Column:
    """Turn log scores into shares that sum to one."""
    exps = F.transform(F.array(F.struct(scores.alias("s"), F.array_max(scores).alias("top"))), lambda x: F.transform(x.s, lambda s: F.exp(s - x.top)))[0]
    return F.transform(F.array(exps), lambda e: F.transform(e, lambda x: x / F.aggregate(e, F.lit(0.0), lambda a, b: a + b)))[0]


def identify_languages(items: DataFrame, texts: DataFrame) -> DataFrame:
    """The likeliest language of every item: id, language, probability, text_language.

    ``items`` come from ``from_pages`` or ``from_documents``; further columns
    are kept.  ``texts`` (doc_id, text, lang) teach the words of each language.
    ``text_language`` is what the words alone say.  An item without text,
    declaration and address gets the most common language with its share as the
    probability; without any labelled text the language is ``und``.  Repeated
    rows are each judged.
    """
    languages, words = learn_words(texts)
    table = items.sparkSession.sparkContext.broadcast(words)
    size = len(languages)

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = []
            for text in batch.column("text").to_pylist():
                terms = _terms(text or "")
                weight = min(TERM_WEIGHT, MOST_TERMS / max(1, len(terms)))
                scores.append(table.value[:, terms].sum(axis=1, dtype=np.float64) * weight)
            yield batch.drop_columns(["text"]).append_column("scores", pa.array(scores, pa.list_(pa.float64())))

    others = [field for field in items.schema.fields if field.name != "text"]
    store = Intermediates(items.sparkSession, "language-id")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "scores array<double>"])
    read = store.write(items.select("*").mapInArrow(likelihoods, schema).withColumn("shares", _shares(F.col("scores"))))

    def summed(name: str, *keys: str) -> DataFrame:
        """What the texts say in sum, for each value of the keys."""
        totals = F.array(*[F.sum(F.get("shares", F.lit(i))) for i in range(size)])
        return store.write(read.groupBy(*keys).agg(totals.alias(name)))

    overall = summed("of_all")
    joined = read.crossJoin(F.broadcast(overall))  # one row: the sums of the whole corpus
    for name, keys in {"of_declared": ["declared"], "of_suffix": ["suffix"], "of_domain": ["domain"], "of_host": ["host", "domain"]}.items():
        joined = joined.join(summed(name, *keys), keys, "left")
    total = lambda sums: F.aggregate(sums, F.lit(0.0), lambda a, b: a + b)
    joined = joined.select("*", total(F.col("of_all")).alias("n_all"), total(F.col("of_domain")).alias("n_domain"), total(F.col("of_host")).alias("n_host"))

    def posterior(i: int) -> Column:
        at = lambda name: F.coalesce(F.get(name, F.lit(i)), F.lit(0.0))
        own = at("shares")
        # The item's own text must not speak twice, so its share is taken out of every sum.
        less = lambda name: F.greatest(F.lit(0.0), at(name) - own)
        corpus = (less("of_all") + 1) / (F.col("n_all") - 1 + size)
        domain = F.when(F.col("domain") == "", corpus).otherwise((less("of_domain") + DOMAIN_PAGES * corpus) / (F.col("n_domain") - 1 + DOMAIN_PAGES))
        prior = F.when(F.col("host") == "", domain).otherwise((less("of_host") + HOST_PAGES * domain) / (F.col("n_host") - 1 + HOST_PAGES))
        evidence = lambda name, key: F.when(F.col(key) == "", 0.0).otherwise(F.log((less(name) + 0.5) / (less("of_all") + 1)))
        return F.get("scores", F.lit(i)) + F.log(prior) + evidence("of_declared", "declared") + evidence("of_suffix", "suffix")

    names = F.array(*map(F.lit, languages))
    best = lambda values: F.get(names, (F.array_position(values, F.array_max(values)) - 1).cast("int"))
    kept = [f.name for f in others if f.name not in ("declared", "host", "domain", "suffix")]
    fused = joined.select(*kept, "shares", _shares(F.array(*[posterior(i) for i in range(size)])).alias("fused"))
    return fused.select(*kept, best(F.col("fused")).alias("language"), F.array_max("fused").alias("probability"), best(F.col("shares")).alias("text_language"))
