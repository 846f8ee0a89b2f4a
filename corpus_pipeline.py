"""Prepares a document corpus for training: from raw documents to packed token sequences.

Each stage takes (spark, docs, data_dir) and returns what it keeps of `docs`, with
the same columns; the last one returns the packed pieces. Between the stages, rows
are written as Parquet and read again, so that a lost executor costs one stage at
most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from claimlens.llm import cotraining, ngram_join, packing, secret_scan, spaced_seeds
from claimlens.llm.flat import shared_folder
from claimlens.llm.queries import read, tokenizer_file


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return cotraining.accepted_documents(docs, read(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near copies (five-word shingles, similarity of 0.8), the one with the smallest doc_id stays."""
    return ngram_join.one_of_each(docs, n=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage go."""
    return spaced_seeds.without_benchmark(docs, read(spark, data_dir, "benchmark"))


def mask_live_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Live-looking credentials are masked; all documents stay."""
    return secret_scan.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents' pieces in sequences of at most 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_live_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, from the documents of `data_dir`; their results stay in a new folder beside the checkpoints."""
    folder = f"{shared_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
