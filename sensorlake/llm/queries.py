"""Runnable jobs over the ``documents`` table of a folder, with production parameters.

Each job takes ``(spark, folder)``, reads whole tables and returns its full result.  Tokenizer files are found in
the folder that the environment variable TOKENIZER_DIR names; only the driver reads them.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import (
    byte_bpe, chunk_dedup, class_ngrams, exact_dedup, importance_resampling, packing, personal_data, ring_sharding,
    simhash_dedup, source_divergence, token_files, toxicity, winnowing,
)
from sensorlake.llm.texts import written

END_OF_DOCUMENT = 2


def rank_lines(name: str, folder: str | None = None) -> list[str]:
    """Lines of a tokenizer's rank file in ``folder``, by default TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / f"{name}.tiktoken").read_text(encoding="utf-8").splitlines()


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def severity_model(spark: SparkSession, folder: str) -> toxicity.SeverityModel | None:
    """The severity model fitted on the folder's labelled documents."""
    return toxicity.fit_severity(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts; the row with the largest id stays."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document."""
    return toxicity.score_severity(documents(spark, folder), severity_model(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards with row counts at most one apart."""
    shards = ring_sharding.ring_shards(documents(spark, folder), shards=16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    return byte_bpe.encoding_digests(documents(spark, folder), rank_lines("byte_bpe_multi_50k"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by SimHash fingerprints of 4-word shingles at 4 or fewer differing bits."""
    return simhash_dedup.near_duplicates(documents(spark, folder), shingle_words=4, max_bits=4)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that several documents share."""
    return chunk_dedup.shared_passages(documents(spark, folder))


def winnowing_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all texts, and how they hold up when a third of a text is replaced."""
    return winnowing.edit_robustness(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packing.packed_documents(documents(spark, folder), rank_lines("byte_bpe_50k"), END_OF_DOCUMENT)


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all texts; every seventh document or so, by a checksum of its id, is held out."""
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 7 == 2
    return class_ngrams.class_scores(documents(spark, folder), held_out)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all texts."""
    return personal_data.personal_data(documents(spark, folder)).drop("text_hash")


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the word use of each source departs from its language's and from that of other sources."""
    return source_divergence.source_divergence(documents(spark, folder))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """One document in twenty, drawn for its likeness to the benchmark texts."""
    return importance_resampling.importance_sample(documents(spark, folder),
                                                   spark.read.parquet(f"{folder}/benchmark.parquet"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files, and what these files hold of each."""
    blocks = token_files.token_blocks(documents(spark, folder), rank_lines("byte_bpe_50k"), end_id=0)
    return token_files.stored_documents(written(blocks, "token-files"))
