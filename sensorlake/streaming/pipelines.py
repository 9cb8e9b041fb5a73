"""Incremental versions of the zone jobs on Structured Streaming.

Every stream runs with a checkpoint, so a stopped or failed run resumes where
it left off.  Exactly-once output comes from one of two mechanisms:

* the Parquet file sink, whose commit log only publishes a micro-batch's
  files once the batch completes (files of an interrupted batch are ignored);
* ``foreachBatch`` writes that are idempotent per batch: a batch writes only
  its own ``batch_id=<n>`` folder, or merges into a table with a merge that
  gives the same table when repeated.

State that must outlive a batch (seen step keys, unmatched sides of the
feature join, reading times already counted) lives in the state store, which
:func:`~sensorlake.streaming.sources.use_rocksdb_state` puts in RocksDB.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.instants import epoch_millis, hour_start
from sensorlake.functions.text import trim_serial
from sensorlake.operators.columns import apply_if_present, project_features
from sensorlake.operators.dedupe import latest_per_key
from sensorlake.operators.joins import join_sensor_readings
from sensorlake.plans import zones
from sensorlake.schemas import CUSTOMER_TRUSTED
from sensorlake.sources import raw_lines

STEP_KEY = ["serialNumber", "sensorReadingTime"]


# --------------------------------------------------------------------------
# running queries
# --------------------------------------------------------------------------

def to_file_sink(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append every micro-batch to a Parquet table, exactly once; runs until the input is drained."""
    return (df.writeStream.format("parquet").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def to_batch_writer(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                    mode: str = "append") -> StreamingQuery:
    return (df.writeStream.outputMode(mode).foreachBatch(fn)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def await_done(q: StreamingQuery) -> None:
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise RuntimeError(f"stream {q.id} failed: {err}")


def stop_after_first_batch(q: StreamingQuery, poll: float = 0.2) -> None:
    """Stop a running query once it has completed at least one micro-batch (it may be inside the next)."""
    while q.isActive and not q.recentProgress:
        time.sleep(poll)
    q.stop()


# --------------------------------------------------------------------------
# stream plans
# --------------------------------------------------------------------------

def consent_gate_stream(readings: DataFrame, customers_trusted: DataFrame,
                        hot_users: Sequence[str] = ()) -> DataFrame:
    """Arriving readings gated against the (static) trusted customers: a stream-static join.

    Streams get no adaptive skew handling, so the readings of ``hot_users``
    (see :func:`~sensorlake.operators.joins.hot_keys`) are salted over several
    tasks of each micro-batch.
    """
    return zones.accelerometer_trusted(readings, customers_trusted, hot_users)


def step_dedupe_stream(steps: DataFrame) -> DataFrame:
    """Arriving steps with time in ms, one row per stored (serial, time) ever seen.

    The state store remembers every key, so a repeat arriving in any later
    batch, however late, adds no row.
    """
    return apply_if_present(steps, {"sensorReadingTime": epoch_millis}).dropDuplicates(STEP_KEY)


def feature_stream(readings: DataFrame, steps: DataFrame, customers_trusted: DataFrame,
                   hot_users: Sequence[str] = ()) -> DataFrame:
    """Incremental feature table: a stream-stream join on (device, millisecond).

    A gated reading's owner is by definition a curated customer, so the join
    that gates readings against trusted customers also attaches the owner's
    trimmed serial.  Unmatched readings and steps stay in state until
    their partner arrives, whichever side is later.  Readings of ``hot_users``
    are salted in the owner lookup; the device join is already spread by time.
    """
    customers = apply_if_present(customers_trusted, {"serialNumber": trim_serial})
    owned = zones.accelerometer_trusted(readings, customers, hot_users, attach=["serialNumber"]).select(
        "timestamp", "x", "y", "z", "serialNumber")
    device = step_dedupe_stream(steps).select(
        trim_serial(F.col("serialNumber")).alias("serialNumber"),
        F.col("sensorReadingTime").alias("timestamp"), "distanceFromObject")
    return project_features(join_sensor_readings(owned, device))


def timed_steps(steps: DataFrame) -> DataFrame:
    """(trimmed serialNumber, t in ms) of arriving steps that have both."""
    return steps.select(trim_serial(F.col("serialNumber")).alias("serialNumber"),
                        epoch_millis(F.col("sensorReadingTime")).alias("t")).where(
        F.col("serialNumber").isNotNull() & F.col("t").isNotNull())


def first_seen(timed: DataFrame) -> DataFrame:
    """Each (serial, time) once, in the batch where it first arrives; the state holds one small key for each."""
    return timed.dropDuplicates(["serialNumber", "t"])


# --------------------------------------------------------------------------
# idempotent batch writers
# --------------------------------------------------------------------------

def _read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def customer_batches(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer that keeps the newest consenting row per email of each batch.

    A batch replaces only its own ``batch_id=<n>`` folder and reads nothing
    else, so rerunning it changes nothing, wherever it was stopped.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        zones.customer_trusted(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def merged_customers(spark: SparkSession, path: str) -> DataFrame:
    """The trusted customers that all batches written so far amount to: the newest row per email."""
    return latest_per_key(read_batch_folders(spark, path, CUSTOMER_TRUSTED), ["email"], "lastUpdateDate")


def hourly_additions(path: str, count: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer of the rows per serial and UTC hour that a batch adds to the column ``count``.

    A batch replaces only its own ``batch_id=<n>`` folder, so a repeated batch is counted once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("serialNumber", hour_start(F.col("t")).alias("hour_start")).agg(
            F.count(F.lit(1)).alias(count))
        added.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def lines_loader(typed_path: str, quarantine_path: str, feed: str = "accelerometer") -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: good lines to the typed table, bad lines to quarantine, per batch folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.where(F.col("feed") == F.lit(feed)).persist()
        try:
            typed = raw_lines.accelerometer_lines_typed(spark, lines)
            bad = raw_lines.quarantine(spark, lines)
            typed.write.mode("overwrite").parquet(f"{typed_path}/batch_id={batch_id}")
            bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        finally:
            lines.unpersist()

    return write


def read_batch_folders(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of all committed batch folders, without the batch column."""
    df = _read_if_exists(spark, path, schema)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())
