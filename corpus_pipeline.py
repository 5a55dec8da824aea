"""Corpus pipeline: from raw documents to token ids for training.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is
written to the shared folder and read again as the next stage's ``docs``.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.llm import bpe, decontaminate, line_dedup, simhash, toxicity
from platewatch.llm.jobs import tokenizer_file
from platewatch.llm.tables import read_corpus_table
from platewatch.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier doesn't take for toxic."""
    scored = toxicity.score_documents(docs, read_corpus_table(spark, tables_dir, "labels"))
    return scored.where("predicted = 0").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier line; ``n_chars`` follows the text."""
    return (line_dedup.drop_repeated_lines(docs)
            .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark text."""
    return decontaminate.remove_contaminated(docs, read_corpus_table(spark, tables_dir, "benchmark")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    coded = bpe.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", "n_tokens", "token_ids", same.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``tables_dir``."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
