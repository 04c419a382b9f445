"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the one before it kept. All but the last
return documents with their columns as they were.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import byte_bpe, divergence_quality, language_id, mixing, simhash_dedup
from tillroll.llm.batches import read_documents
from tillroll.session import fresh_folder, remove_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language_id.keep_identified(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are unlike text of their language."""
    return divergence_quality.keep_good_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash_dedup.keep_one_of_each_group(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out poor and toxic text to its target share of the tokens."""
    labels = mixing.label_domains(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return mixing.thin_to_targets(docs, labels)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with its id, language and source."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encode(docs, byte_bpe.ByteBPE(byte_bpe.read_ranks(ranks)), keep=["doc_id", "lang", "source"])


STAGES = [
    ("language ID", identify_language),
    ("quality rules", apply_quality_rules),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_to_targets),
    ("byte-level BPE encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Each result is stored before the next stage reads it, and removed once that
    stage's own result is stored.
    """
    docs, stored = read_documents(spark, sf_dir), None
    for _, stage in STAGES:
        before, stored = stored, fresh_folder(spark, "pipeline")
        stage(spark, docs, sf_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
        if before:
            remove_folder(spark, before)
    return docs
