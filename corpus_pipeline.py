"""From raw documents to training sequences, in stages that each write a table.

A stage is a function of the session, the documents its predecessor kept and
the folder of the corpus.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.llm.near_duplicates import drop_near_duplicates
from boletim.llm.packing import packed_pieces
from boletim.llm.quality_rules import apply_quality_rules
from boletim.llm.queries import BYTE_RANKS, WORD_TOKENIZER, read_table, tokenizer_file
from boletim.llm.secret_scan import mask_secrets
from boletim.llm.source_mixing import mixed_order
from boletim.session import checkpoint_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject.

    A NULL text has no words and is rejected.  Documents without a doc_id
    can't be looked up and stay; of an empty table nothing is left to drop.
    """
    rejected = apply_quality_rules(docs, read_table(spark, sf_dir, "labels")).where("NOT kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class, the one with the smallest doc_id; those without text or doc_id stay."""
    return drop_near_duplicates(docs).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays, and a NULL text stays NULL."""
    masked = mask_secrets(docs, tokenizer_file(BYTE_RANKS))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in the order of the mixture of sources.

    Every document stays; ties are in the order of doc_id, and documents with
    the same one stand together.
    """
    places = mixed_order(docs).dropDuplicates(["doc_id"])
    placed = docs.alias("d").join(places.alias("p"), F.col("d.doc_id").eqNullSafe(F.col("p.doc_id")), "left")
    return placed.orderBy("p.slot", "p.position", "d.doc_id").select("d.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into training sequences, token ids included; those of equal length keep the order of the mixture.

    A document without text is only its end mark.
    """
    return packed_pieces(docs, tokenizer_file(WORD_TOKENIZER), with_ids=True, in_order=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written before the next stage reads it."""
    folder = f"{checkpoint_root(spark)}/corpus-pipeline-{uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
