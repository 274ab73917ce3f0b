"""Near-duplicate texts by order-sensitive MinHash, verified by banded alignment.

A text is a sequence of five-word shingles.  Each sample takes the few
shingles with the smallest random hashes and keeps them in text order; two
texts share a sample only if those shingles agree *and* come in the same
order, which makes the chance follow the edit similarity rather than the mere
overlap of sets.

Texts that share a sample form a bucket, and copies of one text form many
buckets with nearly the same members.  Comparing all pairs of a bucket would
take time with the square of its size, so its texts meet two leads first: the
one whose shingles are most like the bucket's average, which is the original or
close to it, and the shortest.  A link counts only after alignment.

What is left are texts that share a bucket but no class.  If a text isn't linked
to its lead, a text that is can share with it only what the lead lacks.  These
texts therefore meet where they share one of their rarest shingles that the lead
lacks; edits of their own keep distant copies apart, while copies of the same
edited version come together.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.llm.components import connected_components
from boletim.llm.hashing import MIX_1, mix, shingle_hashes, text_slices, word_hashes
from boletim.llm.storage import Intermediates

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SAMPLES = 20
#: Shingles in a sample.
DEPTH = 4
#: Hashes computed at a time, which bounds the memory that a long text takes.
MATRIX = 1 << 20
#: Parts of the range of hashes in which the shingles of a text are counted.
OUTLINE_BITS = 5
#: Leads per bucket in the first turn over what is left, and how many times more each turn takes.
MORE_LEADS = 16


def ordered_samples(shingles: np.ndarray, samples: int = SAMPLES, depth: int = DEPTH) -> np.ndarray:
    """One key per sample: the ``depth`` smallest shingles under a random order, hashed in text order."""
    size = min(depth, len(shingles))
    seeds = mix(np.arange(1, samples + 1, dtype=np.uint64))
    rows = np.arange(samples)
    smallest = np.empty((samples, size), np.int64)
    for some in np.array_split(rows, -(-samples * len(shingles) // MATRIX)):
        order = mix(shingles ^ seeds[some][:, None])
        # Nearly always the smallest values lie under this bound, which leaves few to sort.
        bound = np.uint64(min(1.0, 4 * size / len(shingles)) * (2**64 - 2**12))
        row, place = np.nonzero(order <= bound)
        counts = np.bincount(row, minlength=len(some))
        if counts.min() < size:
            smallest[some] = np.argsort(order, axis=1, kind="stable")[:, :size]
            continue
        ranked = place[np.lexsort((order[row, place], row))]
        smallest[some] = ranked[(np.cumsum(counts) - counts)[:, None] + np.arange(size)]
    in_text = shingles[np.sort(smallest, axis=1)]
    powers = np.multiply.accumulate(np.full(size, MIX_1))
    return mix((in_text * powers).sum(axis=1) ^ (seeds + np.uint64(2 * depth)))


def aligned_similarity(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> float:
    """Shingles that an alignment of two texts keeps in order, over all shingles of both.

    Equal shingles are the anchors; the longest chain of anchors that rises in
    both texts is the alignment.  Anchors may leave the diagonal by at most the
    band, the shift that texts of the asked similarity can have.
    """
    if not len(a) or not len(b) or min(len(a), len(b)) < similarity * max(len(a), len(b)):
        return 0.0
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = int((1 - similarity) * (len(a) + len(b))) + 1
    near = np.abs(in_a - in_b) <= band
    in_a, in_b = in_a[near], in_b[near]
    score = lambda n: n / (len(a) + len(b) - n)
    if score(len(in_a)) < similarity:
        return score(len(in_a))
    targets = in_b[np.argsort(in_a)]
    if (np.diff(targets) > 0).all():
        return score(len(targets))
    tails: list[int] = []
    for target in targets.tolist():
        place = bisect_left(tails, target)
        tails[place : place + 1] = [target]
    return score(len(tails))


def text_shingles(text: str | None) -> np.ndarray:
    return shingle_hashes(word_hashes((text or "").lower()), SHINGLE_WORDS)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        shingles = [text_shingles(text) for text in batch.column("text").to_pylist()]
        keys = [ordered_samples(some).view(np.int64) if len(some) else [] for some in shingles]
        outlines = [np.bincount((some >> np.uint64(64 - OUTLINE_BITS)).astype(np.int64), minlength=1 << OUTLINE_BITS) for some in shingles]
        columns = [batch.column("id"), pa.array(list(map(len, shingles)), pa.int64())]
        columns += [pa.array(keys, pa.list_(pa.int64())), pa.array(outlines, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "size", "keys", "outline"])


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingles = lru_cache(maxsize=8)(text_shingles)
    for batch in text_slices(batches, "text_b"):
        pairs = zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist())
        similar = [aligned_similarity(shingles(a), shingles(b)) >= SIMILARITY for a, b in pairs]
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(similar, pa.bool_())], ["a", "b", "similar"])


def _lacking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingles = lru_cache(maxsize=8)(text_shingles)
    for batch in text_slices(batches, "text_a"):
        own, sizes = [], []
        for a, b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
            own.append(np.setdiff1d(shingles(a), shingles(b), assume_unique=True).view(np.int64))
            sizes.append(len(shingles(a)))
        columns = [batch.column("a"), pa.array(sizes, pa.int64()), pa.array(own, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "size", "own"])


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of ids with text_a and text_b."""
    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b")


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Align the texts of each pair (a, b): (a, b, similar)."""
    return with_texts(pairs, texts).mapInArrow(_align, "a long, b long, similar boolean")


def unordered(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def contested(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of the buckets (id, key) whose texts are in several classes, with their class."""
    named = buckets.join(classes, F.col("id") == F.col("node"), "left").select(buckets["*"], F.coalesce("class", "id").alias("class"))
    several = named.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high").select("key")
    return named.join(several, "key", "left_semi")


def bucket_leads(members: DataFrame) -> DataFrame:
    """The most central text of each bucket and the shortest: key, central, shortest.

    ``members`` has id, size, outline and key.  The outline of an original is
    closest to the average of its copies', since their edits differ.
    """
    parts = range(1 << OUTLINE_BITS)
    average = members.groupBy("key").agg(*[F.avg(F.col("outline")[i]).alias(f"part_{i}") for i in parts])
    average = average.select("key", F.array(*[f"part_{i}" for i in parts]).alias("average"))
    away = F.aggregate(F.zip_with("outline", "average", lambda x, y: F.abs(x - y)), F.lit(0.0), lambda x, y: x + y)
    ranked = members.join(average, "key").select("id", "size", "key", away.alias("away"))
    first = lambda by: F.min(F.struct(by, "id"))["id"]
    return ranked.groupBy("key").agg(first("away").alias("central"), first("size").alias("shortest"))


def rare_buckets(led: DataFrame, open_texts: DataFrame, texts: DataFrame, store: Intermediates) -> DataFrame:
    """Buckets (id, key, place) of the open texts that share one of their rarest shingles that their lead lacks.

    ``led`` has (id, lead); of its leads a text takes the one that leads most
    texts.  Linked texts share at least ``SIMILARITY`` of the shingles of each,
    so they share one among the rarest rest of each, whatever the lead holds.
    """
    followers = led.groupBy("lead").agg(F.count("*").alias("followers"))
    main = led.join(open_texts, "id", "left_semi").join(followers, "lead").groupBy("id").agg(F.max(F.struct("followers", "lead"))["lead"].alias("b"))
    own = store.write(with_texts(main.withColumnRenamed("id", "a"), texts).where("a <> b").mapInArrow(_lacking, "id long, size long, own array<long>"))
    shingles = own.select("id", F.explode("own").alias("key"))
    shared = store.write(shingles.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    common = shingles.join(shared, "key").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "key"))).alias("common"))
    # Shingles that no other text has are the rarest of all and use up places.
    places = (F.col("size") - F.ceil(F.col("size") * SIMILARITY - 1e-9)).cast("int") + 1 - (F.size("own") - F.size("common"))
    rarest = own.join(common, "id").where(places > 0).select("id", F.explode(F.slice("common", 1, places)).alias("s")).select("id", "s.key", "s.n")
    buckets = store.write(rarest.select("id", "key", F.pmod(F.xxhash64("key", "id"), "n").alias("place")))
    store.drop(own, shared)
    return buckets


def joined_classes(classes: DataFrame, buckets: DataFrame, texts: DataFrame, store: Intermediates) -> DataFrame:
    """Compare texts that share a bucket but no class, and join the classes that turn out to be linked.

    ``buckets`` has id, key and place, a number below the size of the bucket.
    Texts outside the class of a bucket's first text meet all texts of other
    classes there, few places at first: most join a class early and need no
    more.
    """
    start, end = 0, MORE_LEADS
    while True:
        named = store.write(contested(buckets, classes))
        main = named.groupBy("key").agg(F.min(F.struct("place", "id", "class"))["class"].alias("main"), F.max("place").alias("last"))
        apart = store.write(named.select("id", "key", "class").join(main, "key").where("class <> main").select("id", "key", "class", "last"))
        last = apart.agg(F.max("last")).first()[0]
        if last is None or last < start:
            store.drop(named, apart)
            return classes
        leads = named.where(F.col("place").between(start, end - 1)).select("key", F.col("id").alias("lead"), F.col("class").alias("lead_class"))
        pairs = store.write(apart.join(leads, "key").where("class <> lead_class").select(*unordered("id", "lead")).distinct())
        links = store.write(verified(pairs, texts).where("similar").select("a", "b"))
        if not links.isEmpty():
            classes = store.write(connected_components(links.unionByName(classes.select(F.col("node").alias("a"), F.col("class").alias("b"))), store))
        store.drop(named, apart, pairs)
        start, end = end, end * MORE_LEADS


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """Class of every document: doc_id, class_id (smallest doc_id of its class), class_size, exact_copy.

    Two texts are linked if, in lower case, at least 0.8 of their five-word
    shingles align in order; classes are the connected texts.  Texts with the
    same characters are grouped first and compared once (``exact_copy``: a
    smaller doc_id has the same text).  Texts without a word, NULL ones too,
    are alone in their class.  Documents with a repeated doc_id count as one,
    with the text that sorts first.
    """
    store = Intermediates(documents.sparkSession, "near-duplicates")
    has_word = F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\x0c\r")) != ""
    digests = documents.select("doc_id", F.when(has_word, F.md5(F.encode("text", "UTF-8"))).alias("digest")).groupBy("doc_id").agg(F.min("digest").alias("digest"))
    digests = store.write(digests)
    copies = store.write(digests.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    first = store.write(digests.join(copies, "digest", "left").select("doc_id", "digest", F.coalesce("first", "doc_id").alias("first")))
    store.drop(digests, copies)

    distinct = first.where("doc_id = first AND digest IS NOT NULL").select(F.col("doc_id").alias("id"), "digest")
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    sketched = store.write(texts.join(distinct, "id", "left_semi").mapInArrow(_sketch, "id long, size long, keys array<long>, outline array<int>"))
    samples = sketched.select("id", "size", "outline", F.explode("keys").alias("key")).dropDuplicates(["id", "key"])
    shared = store.write(samples.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    met = store.write(samples.join(shared, "key"))
    led = store.write(met.join(bucket_leads(met), "key").select("id", F.explode(F.array("central", "shortest")).alias("lead")).distinct())
    pairs = store.write(led.where("id <> lead").select(*unordered("id", "lead")).distinct())
    links = store.write(verified(pairs, texts).where("similar").select("a", "b"))
    classes = store.write(connected_components(links, store))
    # With up to two texts in a bucket, every pair holds a lead.
    open_texts = store.write(contested(met.where("n > 2").select("id", "key"), classes).select("id").distinct())
    buckets = rare_buckets(led, open_texts, texts, store)
    classes = joined_classes(classes, buckets, texts, store)
    labelled = store.write(
        first.join(classes.withColumnRenamed("node", "first"), "first", "left").select(
            "doc_id", F.coalesce("class", "first").alias("class_id"), (F.col("doc_id") != F.col("first")).alias("exact_copy")
        )
    )
    sizes = store.write(labelled.groupBy("class_id").agg(F.count("*").alias("class_size")))
    store.drop(sketched, shared, met, led, pairs, links, open_texts, buckets, first, classes)
    return labelled.join(sizes, "class_id").select("doc_id", "class_id", "class_size", "exact_copy")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one document of each near-duplicate class, the one with the smallest doc_id, with all its columns.

    Documents without a doc_id stay, since nothing tells them apart.
    """
    others = near_duplicate_classes(documents).where("doc_id <> class_id").select("doc_id")
    return documents.join(others, "doc_id", "left_anti").select(documents.columns)
