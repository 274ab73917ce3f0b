"""The operators applied to whole tables of a corpus, with their production settings.

Each function takes a session and the folder of a corpus, which holds one
Parquet table per name: documents, labels, pages, embeddings, benchmark.
Tokenizer files are looked up in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.llm.decontamination import find_passages
from boletim.llm.fill_in_middle import fill_in_middle, restore_texts
from boletim.llm.html_extraction import extract_articles
from boletim.llm.language_id import from_documents, from_pages, identify_languages
from boletim.llm.near_duplicates import near_duplicate_classes
from boletim.llm.packing import packed_pieces
from boletim.llm.quality_rules import apply_quality_rules
from boletim.llm.secret_scan import scan_secrets
from boletim.llm.source_mixing import mixed_order
from boletim.llm.token_alignment import align_tokens, score_links
from boletim.llm.token_counts import count_tokens
from boletim.llm.top_k_search import exact_top_k
from boletim.llm.toxicity import score_toxicity
from boletim.session import checkpoint_root

BYTE_TOKENIZER, WORD_TOKENIZER, BYTE_RANKS = "byte_bpe_50k.json", "word_bpe_49k.json", "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_and_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page and every document: doc_id, page_id, language, probability, text_language."""
    documents = read_table(spark, folder, "documents")
    pages = from_pages(read_table(spark, folder, "pages")).withColumn("is_page", F.lit(True))
    items = pages.unionByName(from_documents(documents).withColumn("is_page", F.lit(False)))
    found = identify_languages(items, documents)
    return found.select(F.when(~F.col("is_page"), F.col("id")).alias("doc_id"), F.when(F.col("is_page"), F.col("id")).alias("page_id"), "language", "probability", "text_language")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    return apply_quality_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every web page."""
    return extract_articles(read_table(spark, folder, "pages"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = read_table(spark, folder, "embeddings")
    return exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document; each corpus folder has its own cache, which later runs over it reuse."""
    cache = f"{checkpoint_root(spark)}/token-counts/{hashlib.sha256(folder.encode()).hexdigest()}"
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER), cache)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document."""
    return scan_secrets(read_table(spark, folder, "documents"), tokenizer_file(BYTE_RANKS))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_pieces(read_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in the mixture of sources."""
    return mixed_order(read_table(spark, folder, "documents"))


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-middle form of every document, as digests of the new text and of the text restored from it."""
    digest = lambda name: F.sha2(name, 256).alias(f"{name}_sha256")
    rearranged = restore_texts(fill_in_middle(read_table(spark, folder, "documents")))
    return rearranged.select("doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars", digest("output"), digest("restored"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how common their links are in all documents."""
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = align_tokens(read_table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_MODEL))
    scored = score_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", groups, "links"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items found."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(documents, read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end_word"] - span["first_word"])
    names = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(
        F.col("document.doc_id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
