"""Token counts of a corpus, with a cache that is shared by all runs over it.

Counts depend only on the text and the tokenizer, so they are stored under
digests of both.  A run encodes only texts whose digest has no count yet, each
distinct one once, and appends the new counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from boletim.llm.encoding import read_vocabulary, worker_encoder
from boletim.llm.hashing import text_slices
from boletim.llm.storage import Intermediates

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"


def tokenizer_digest(vocabulary: str) -> str:
    """Names a tokenizer and the library version that applies it."""
    import tokenizers

    return hashlib.sha256(f"{tokenizers.__version__}\n{vocabulary}".encode()).hexdigest()


def _stored_counts(documents: DataFrame, cache: str) -> DataFrame:
    spark = documents.sparkSession
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(documents: DataFrame, tokenizer: str, cache: str, limit: int = 1024) -> DataFrame:
    """Tokens of every whole text: doc_id, n_bytes (UTF-8), n_tokens, over_limit.

    ``tokenizer`` is the path of a `tokenizers` file for byte-level BPE,
    ``cache`` a folder that all executors reach; it is made if it does not
    exist.  A NULL text counts as an empty one.  Each row is counted, repeated
    ones too.  Two runs that fill the cache at once may store a count twice,
    which does no harm.
    """
    spark = documents.sparkSession
    text = read_vocabulary(tokenizer)
    version, vocabulary = tokenizer_digest(text), spark.sparkContext.broadcast(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary.value, keeps_space=True)
        for batch in text_slices(batches):
            counts = [len(ids) // 4 for ids in encoder.encode(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    store = Intermediates(spark, "token-counts")
    normal = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    content = F.sha2(F.encode("text", "UTF-8"), 256)
    known = lambda: _stored_counts(documents, cache).where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    keyed = store.write(normal.select("doc_id", content.alias("digest"), F.octet_length("text").cast("long").alias("n_bytes")))
    missing = store.write(keyed.join(known(), "digest", "left_anti").groupBy("digest").agg(F.min("doc_id").alias("doc_id")))
    if not missing.isEmpty():
        misses = normal.join(missing, "doc_id").where(content == F.col("digest")).select("digest", "text")
        counted = misses.mapInArrow(encode, "digest string, n_tokens long").dropDuplicates(["digest"])
        counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)
    counts = store.write(known())  # read as a plain table, the join below can split a text that fills much of the corpus
    store.drop(missing)
    return keyed.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
