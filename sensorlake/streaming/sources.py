"""Streaming sources: landed files read as micro-batches as they arrive.

Each stream watches a landing folder and takes at most ``max_files`` new files
per micro-batch.  Rows of a batch come in any order and late rows of any age
are processed like any other; every stream below is written so that its final
result does not depend on how the input was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorlake import schemas

DEFAULT_MAX_FILES = 64
# Spark ignores files that are older than the newest one seen by more than this (seven days by default).
# Deliveries may be late by any time, so no file is too old.
MAX_FILE_AGE = "36500d"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed).

    State that holds every key ever seen grows with the data; the default
    in-memory store would hold it all on the JVM heap.
    """
    spark.conf.set(STATE_STORE, ROCKSDB)


def json_feed_stream(spark: SparkSession, path: str, schema: StructType,
                     max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """A landed JSON Lines feed (``ingest_date=`` folders) as a stream."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .option("maxFileAge", MAX_FILE_AGE).option("basePath", path).json(path))


def parquet_stream(spark: SparkSession, path: str, schema: StructType,
                   max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .option("maxFileAge", MAX_FILE_AGE).option("basePath", path).parquet(path))


def landing_lines_stream(spark: SparkSession, path: str, max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """Raw landing lines arriving as Parquet files."""
    return parquet_stream(spark, path, schemas.LANDING_LINES, max_files)
