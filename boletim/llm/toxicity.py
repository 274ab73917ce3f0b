"""Toxicity scores from a factorization machine over hashed words.

Besides a weight per word the model has a short vector per word, and the inner
product of two words' vectors is the weight of meeting both in one text: an
insult next to the name of a group can count for more than the two apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.llm.hashing import text_slices, word_hashes

TERM_BITS = 18
FACTORS = 8
#: At most this many labelled documents are used to fit the model.
TRAINING_DOCUMENTS = 20_000
#: Terms in fewer training documents than this carry no weight, nor do those whose share of
#: toxic documents differs too little from the average (as a chi-square value).
MIN_DOCUMENTS = 5
MIN_ASSOCIATION = 20.0
THRESHOLD = 0.3
PUNCTUATION = str.maketrans(dict.fromkeys("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", " "))


#: Besides whole words, their first bytes are terms, which inflected forms of a word share.
BEGINNINGS = (4, 6)


def text_terms(text: str) -> np.ndarray:
    """Distinct hashed words and beginnings of words of a whole text, in lower case and without punctuation."""
    plain = text.lower().translate(PUNCTUATION)
    hashes = np.concatenate([word_hashes(plain, beginning) for beginning in (None, *BEGINNINGS)])
    return np.unique((hashes >> np.uint64(64 - TERM_BITS)).astype(np.int32))


class FactorizationMachine:
    """A bias, a weight per term and ``FACTORS`` numbers per term for its pairs."""

    def __init__(self, bias: float, weights: np.ndarray, factors: np.ndarray):
        self.bias, self.weights, self.factors = bias, weights, factors

    def scores(self, terms: list[np.ndarray]) -> np.ndarray:
        ends = np.cumsum([len(t) for t in terms])
        flat = np.concatenate(terms) if terms else np.empty(0, np.int32)
        linear = self.weights[flat]
        vectors = self.factors[flat]
        total = lambda x: np.diff(np.concatenate((np.zeros((1, *x.shape[1:])), np.cumsum(x, axis=0, dtype=np.float64)))[np.concatenate(([0], ends))], axis=0)
        pairs = 0.5 * (total(vectors) ** 2 - total(vectors**2)).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(self.bias + total(linear) + pairs, -30, 30)))


def fit(terms: list[np.ndarray], labels: np.ndarray, epochs: int = 20, batch: int = 256, rate: float = 0.2, decay: float = 3e-5, seed: int = 7) -> FactorizationMachine:
    """Logistic regression with pairwise factors, by AdaGrad over small batches."""
    size = 1 << TERM_BITS
    flat = np.concatenate([*terms, np.empty(0, np.int32)])
    share = np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3)
    counts = np.bincount(flat, minlength=size)
    toxic = np.bincount(flat, np.repeat(labels, [len(t) for t in terms]), minlength=size)
    association = (toxic - counts * share) ** 2 / np.maximum(counts * share * (1 - share), 1e-9)
    used = np.flatnonzero((counts >= MIN_DOCUMENTS) & (association >= MIN_ASSOCIATION))
    place = np.full(size, -1)
    place[used] = np.arange(len(used))
    rows = [p[p >= 0] for p in (place[t] for t in terms)]
    rng = np.random.default_rng(seed)
    bias = float(np.log(share / (1 - share)))
    weights = np.zeros((len(used), 1 + FACTORS))
    weights[:, 1:] = rng.normal(0, 0.01, (len(used), FACTORS))
    speed = np.full_like(weights, 1e-2)
    for _ in range(epochs if len(used) else 0):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), batch):
            chosen = order[start : start + batch]
            flat = np.concatenate([rows[i] for i in chosen])
            if not len(flat):
                continue
            owner = np.repeat(np.arange(len(chosen)), [len(rows[i]) for i in chosen])
            active = weights[flat]
            sums = np.stack([np.bincount(owner, active[:, j], len(chosen)) for j in range(1 + FACTORS)], axis=1)
            squares = np.bincount(owner, (active[:, 1:] ** 2).sum(axis=1), len(chosen))
            raw = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares)
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]
            slope = np.concatenate((np.ones((len(flat), 1)), sums[owner, 1:] - active[:, 1:]), axis=1) * error[owner, None]
            touched, inverse = np.unique(flat, return_inverse=True)
            gradient = np.stack([np.bincount(inverse, slope[:, j], len(touched)) for j in range(1 + FACTORS)], axis=1) / len(chosen) + decay * weights[touched]
            speed[touched] += gradient**2
            weights[touched] -= rate * gradient / np.sqrt(speed[touched])
            bias -= rate * float(error.mean())
    linear, factors = np.zeros(size, np.float32), np.zeros((size, FACTORS), np.float32)
    linear[used], factors[used] = weights[:, 0], weights[:, 1:]
    return FactorizationMachine(bias, linear, factors)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents is never trained on, chosen by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def _with_terms(documents: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            terms = pa.array([text_terms(t or "") for t in batch.column("text").to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), terms], ["toxic", "terms"])

    return documents.select(F.col("toxic").cast("int"), "text").mapInArrow(read, "toxic int, terms array<int>")


def train(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> FactorizationMachine:
    """Fit on at most ``limit`` labelled documents outside the held-out quarter."""
    usable = labels.where(~held_out() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = _with_terms(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")).toArrow()
    terms = [np.asarray(t, np.int32) for t in rows.column("terms").combine_chunks().to_numpy(zero_copy_only=False)] if rows.num_rows else []
    return fit(terms, rows.column("toxic").to_numpy().astype(float))


def score_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text: doc_id, held_out, score (0 to 1), predicted (1 from ``threshold`` on).

    ``labels`` holds doc_id and toxic (0 or 1).  Only the text enters a score;
    a NULL or empty text gets the score of a text without known words.
    Repeated rows are scored alike.  Without labels all scores are near 0.
    """
    trained = train(documents, labels)
    arrays = documents.sparkSession.sparkContext.broadcast((trained.bias, trained.weights, trained.factors))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = FactorizationMachine(*arrays.value)
        for batch in text_slices(batches):
            scores = model.scores([text_terms(t or "") for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    key = dict(documents.dtypes)["doc_id"]
    scored = documents.select("doc_id", "text").mapInArrow(score, f"doc_id {key}, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
