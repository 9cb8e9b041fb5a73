"""Training-corpus pipeline: filter, deduplicate, redact and pack the documents of a folder.

Each stage takes ``(spark, docs, folder)``.  Its result is written as Parquet
and read again as the next stage's ``docs``, so a restart after a failure costs
one stage at most.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import exact_dedup, packing, personal_data, queries, simhash_dedup, toxicity
from sensorlake.llm.texts import temporary_tables, written


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the severity model, fitted on the folder's labels, does not reject."""
    return toxicity.drop_toxic(docs, queries.severity_model(spark, folder))


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by SimHash fingerprints."""
    return simhash_dedup.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows the new text."""
    redacted = personal_data.redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of at most 1024 tokens, one row per piece of a document, with the ids."""
    pieces = packing.token_pieces(docs, queries.rank_lines("byte_bpe_50k"), queries.END_OF_DOCUMENT)
    return packing.pack(pieces).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_dedup", remove_near_copies),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``.

    The stages' results stay in the shared folder; the tables that a stage
    writes on its way are removed when it ends.  An empty table gives no rows.
    """
    docs = queries.documents(spark, folder)
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = written(stage(spark, docs, folder), f"pipeline-{name}", keep=True)
    return docs
