"""Ready-to-run corpus jobs: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.llm import (bpe, decontaminate, embedding_dedup, html_extract, line_dedup, simhash, substring_dedup,
                            token_counts, toxicity, url_filter)
from platewatch.llm.tables import read_corpus_table, sha256_hex

CONTEXT_TOKENS = 4096

# Sites that are always or never wanted, whatever the general rules say.
SITE_RULES = [
    url_filter.site_rule("org/", "allow"),
    url_filter.site_rule("example.org/es/", "block"),
    url_filter.site_rule("example.org/en/1", "block"),
    url_filter.site_rule("com/fr/", "allow"),
    url_filter.site_rule("com/de/", "block"),
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary, and decode it again."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    coded = bpe.encode_documents(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", "n_tokens", sha256_hex(F.col("token_ids")).alias("ids_sha256"),
                        sha256_hex(F.col("decoded")).alias("decoded_sha256"))


def filter_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the address of every page by site rules and general rules."""
    pages = read_corpus_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def remove_repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 20 words or more that stand earlier in the corpus."""
    kept = substring_dedup.remove_repeated_passages(read_corpus_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", sha256_hex(F.col("text")).alias("kept_sha256"))


def extract_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_extract.extract_pages(read_corpus_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def count_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds the context length."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        return token_counts.count_tokens(read_corpus_table(spark, tables_dir, "documents"), file.read(), CONTEXT_TOKENS)


def drop_repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines that repeat an earlier one up to one edit."""
    kept = line_dedup.drop_repeated_lines(read_corpus_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed", sha256_hex(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def score_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model trained on the labelled ones."""
    docs, labels = (read_corpus_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return toxicity.score_documents(docs, labels).select("doc_id", "held_out", "score", "predicted")


def find_contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a benchmark text, and which texts those are."""
    found = decontaminate.contamination(*(read_corpus_table(spark, tables_dir, name) for name in ("documents", "benchmark")))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return found.select("doc_id", "n_words", "n_hit", F.array_size(items).cast("long").alias("n_items"),
                        sha256_hex(F.array_join(items, ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def group_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with equal label and a cosine of at least 0.93."""
    return embedding_dedup.embedding_groups(read_corpus_table(spark, tables_dir, "embeddings"))


def group_similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in three bits or fewer."""
    groups = simhash.simhash_groups(read_corpus_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
