"""The operators applied to whole tables of a folder, with the settings for production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import archive, cotraining, kdtree, language_id, license_scan, ngram_join, packing, resampling, secret_scan, spaced_seeds, suffix_dedup, toxicity


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces packed into sequences of at most 1024 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = read(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return kdtree.top_k_inner_product(vectors, "id % 50 = 0").withColumnRenamed("id", "vec_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each page became in the web archives: a full response or a reference to an earlier one."""
    found = archive.archive_pages(spark, read(spark, data_dir, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language_id.identify_languages(docs, docs.where(~held_out), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, and which."""
    return spaced_seeds.benchmark_overlaps(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good and not toxic, and whether it is accepted."""
    docs = read(spark, data_dir, "documents")
    return cotraining.score(docs, cotraining.fit(docs, read(spark, data_dir, "labels")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, with a digest of those of the general kinds."""
    found = secret_scan.scan_secrets(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_live")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.scan_licenses(read(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, by four-word shingles and a similarity of 0.85."""
    return ngram_join.jaccard_components(read(spark, data_dir, "documents"), n=4, percent=85)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    return suffix_dedup.remove_repeats(read(spark, data_dir, "documents"), length=100, keep_text=False)


def documents_like_the_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document is like the benchmark texts, and the rank of those drawn: a quarter of all."""
    return resampling.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled ones."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = toxicity.score(docs, toxicity.fit(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
