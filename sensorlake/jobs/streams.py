"""Streaming jobs: the landing feeds arrive as files and are processed incrementally.

The files of a feed are laid out by ingest date once and serve all streams.
Each job runs its stream over them until all arrived files are processed, and
returns the final table read back.  A run uses a fresh folder
for its checkpoints and outputs; restarting a query on the same checkpoint
resumes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas, storage
from sensorlake.jobs import sql_fragments as q
from sensorlake.jobs import zones as zone_sql
from sensorlake.functions.text import normalize_email
from sensorlake.jobs.zones import zone_tables
from sensorlake.operators.joins import hot_keys
from sensorlake.settings import Lake, lake_for
from sensorlake.sources.landing import FEEDS
from sensorlake.sources.sinks import register_table, sink_catalog_table
from sensorlake.sources.tables import Landing, landing_path
from sensorlake.streaming import pipelines as P
from sensorlake.streaming.sources import landing_lines_stream, parquet_stream, use_rocksdb_state

READINGS_TRUSTED = schemas.ACCELEROMETER_LANDING

# Reference SQL for the streams whose final table is fully determined.
ACCELEROMETER_TRUSTED_STREAM_SQL = zone_sql.ACCELEROMETER_TRUSTED_SQL
ACCELEROMETER_STREAM_RESTART_SQL = zone_sql.ACCELEROMETER_TRUSTED_SQL
CUSTOMER_TRUSTED_UPSERT_SQL = zone_sql.CUSTOMER_TRUSTED_SQL
HOURLY_DEVICE_ACTIVITY_STREAM_SQL = f"""
SELECT {q.trim_sp('serialNumber')} AS serialNumber, t - t % 3600000 AS hour_start, count(*) AS n_rows,
       count(DISTINCT t) AS n_times
FROM (SELECT serialNumber, {q.ms('sensorReadingTime')} AS t FROM step_trainer_landing)
WHERE serialNumber IS NOT NULL AND t IS NOT NULL
GROUP BY 1, 2"""
HOURLY = "serialNumber string, hour_start bigint, n_rows bigint, n_times bigint"


def _run_lake(spark: SparkSession, landing_dir: str, job: str) -> Lake:
    use_rocksdb_state(spark)
    return lake_for(spark, landing_dir, job).fresh("run")


def _written_once(spark: SparkSession, landing_dir: str, table: str, name: str,
                  write: Callable[[DataFrame, str], None]) -> str:
    """Folder that ``write`` filled from the table, the same one for all streams until the table's files change.

    The folder is noted only when it is complete, so one left unfinished is never read.
    """
    lake = lake_for(spark, landing_dir, "arrivals")
    note = lake.path("_current", f"{name}-{storage.fingerprint(spark, [landing_path(landing_dir, table)])}")
    path = storage.read_note(spark, note)
    if path is None:
        path = lake.path(name, uuid.uuid4().hex)
        write(Landing(spark, landing_dir).table(table), path)
        storage.write_note(spark, note, path)
    return path


def _by_date(rows: DataFrame, path: str) -> None:
    rows.hint("rebalance", "ingest_date").write.partitionBy("ingest_date").parquet(path)


def _arrivals(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    """The feed as a stream of files, one folder per ingest date."""
    table, schema = FEEDS[feed]
    return parquet_stream(spark, _written_once(spark, landing_dir, table, feed, _by_date), schema)


def _trusted_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trusted customers from all of customer_landing: the written zone table, so each batch joins a table scan."""
    return zone_tables(spark, landing_dir, ["customer_trusted"])["customer_trusted"]


def _hot_users(spark: SparkSession, landing_dir: str) -> list[str]:
    """Senders whose landed readings would fill more than half of an average shuffle partition.

    Their readings are salted in the stream's joins.  Readings per sender are
    counted once for each state of the feed.  A sender that turns hot later is
    picked up when the stream is next started.  The salted joins are
    stream-static joins and keep no state, so a restart with a different list
    resumes safely from the same checkpoint.
    """
    def write(rows: DataFrame, path: str) -> None:
        rows.groupBy(normalize_email(F.col("user")).alias("user")).agg(F.count(F.lit(1)).alias("n")).write.parquet(path)

    senders = spark.read.schema("user string, n bigint").parquet(
        _written_once(spark, landing_dir, FEEDS["accelerometer"][0], "senders", write))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return hot_keys(senders, "user", min_share=0.5 / partitions, rows=F.col("n"))


def _gate(spark: SparkSession, landing_dir: str, job: str, restart: bool) -> DataFrame:
    lake = _run_lake(spark, landing_dir, job)
    customers = _trusted_customers(spark, landing_dir)
    hot = _hot_users(spark, landing_dir)
    out, ck = lake.path("trusted", "accelerometer_trusted"), lake.path("_checkpoints", "accelerometer_trusted")
    gated = P.consent_gate_stream(_arrivals(spark, landing_dir, "accelerometer"), customers, hot)
    q = P.to_file_sink(gated, out, ck)
    if restart:
        P.stop_after_first_batch(q)
        again = P.consent_gate_stream(_arrivals(spark, landing_dir, "accelerometer"), customers, hot)
        q = P.to_file_sink(again, out, ck)
    P.await_done(q)
    register_table(spark, lake, "accelerometer_trusted", out, READINGS_TRUSTED)
    return spark.read.schema(READINGS_TRUSTED).parquet(out)


def accelerometer_trusted_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Continuous consent gating of arriving readings, appended to the trusted readings table."""
    return _gate(spark, landing_dir, "accelerometer_trusted_stream", restart=False)


def accelerometer_stream_restart(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The consent-gating stream stopped after its first batch and resumed from its checkpoint."""
    return _gate(spark, landing_dir, "accelerometer_stream_restart", restart=True)


def step_trainer_trusted_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Continuous deduplication of arriving steps on stored serial and time; late repeats add nothing."""
    lake = _run_lake(spark, landing_dir, "step_trainer_trusted_stream")
    out, ck = lake.path("trusted", "step_trainer_trusted"), lake.path("_checkpoints", "step_trainer_trusted")
    P.await_done(P.to_file_sink(P.step_dedupe_stream(_arrivals(spark, landing_dir, "step_trainer")), out, ck))
    register_table(spark, lake, "step_trainer_trusted", out, schemas.STEP_TRAINER_LANDING)
    return spark.read.schema(schemas.STEP_TRAINER_LANDING).parquet(out)


def customer_trusted_upsert(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each arriving customer batch merged by email into the trusted customer table."""
    lake = _run_lake(spark, landing_dir, "customer_trusted_upsert")
    batches = lake.path("_batches", "customer_trusted")
    stream = _arrivals(spark, landing_dir, "customer")
    P.await_done(P.to_batch_writer(stream, P.customer_batches(batches), lake.path("_checkpoints", "customer_upsert")))
    return sink_catalog_table(spark, P.merged_customers(spark, batches), lake, "trusted", "customer_trusted",
                              ["email_bucket"])


def machine_learning_curated_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Incremental feature table: pairs emitted as either side arrives."""
    lake = _run_lake(spark, landing_dir, "machine_learning_curated_stream")
    customers = _trusted_customers(spark, landing_dir)
    out, ck = lake.path("curated", "machine_learning_curated"), lake.path("_checkpoints", "features")
    feats = P.feature_stream(_arrivals(spark, landing_dir, "accelerometer"),
                             _arrivals(spark, landing_dir, "step_trainer"), customers, _hot_users(spark, landing_dir))
    P.await_done(P.to_file_sink(feats, out, ck))
    register_table(spark, lake, "machine_learning_curated", out, schemas.FEATURES)
    return spark.read.schema(schemas.FEATURES).parquet(out)


def hourly_device_activity_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Running hourly reading counts per device, updated as batches (late rows included) arrive.

    One stream counts readings, another the distinct reading times.  Each batch
    writes what it adds to the counts, so the current table is the sum of these
    additions, which is compacted into the hourly table at the end of the run.
    """
    lake = _run_lake(spark, landing_dir, "hourly_device_activity_stream")
    readings = P.timed_steps(_arrivals(spark, landing_dir, "step_trainer"))
    streams = {"n_rows": readings, "n_times": P.first_seen(readings)}
    logs = {count: lake.path("curated", f"hourly_device_activity_{count}") for count in streams}
    running = [P.to_batch_writer(stream, P.hourly_additions(logs[count], count), lake.path("_checkpoints", count))
               for count, stream in streams.items()]
    for query in running:
        P.await_done(query)
    schema = spark.createDataFrame([], HOURLY).schema
    added = reduce(DataFrame.unionByName, [P.read_batch_folders(spark, log, schema) for log in logs.values()])
    current = added.groupBy("serialNumber", "hour_start").agg(
        *[F.coalesce(F.sum(count), F.lit(0)).alias(count) for count in logs])
    table = lake.path("curated", "hourly_device_activity")
    current.write.mode("overwrite").parquet(table)
    return spark.read.schema(HOURLY).parquet(table)


def landing_lines_stream_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Continuous load of raw accelerometer lines: typed rows, with bad lines to quarantine."""
    lake = _run_lake(spark, landing_dir, "landing_lines_stream_load")
    arrivals = _written_once(spark, landing_dir, "landing_lines", "lines", _by_date)
    typed_path, quarantine_path = lake.path("trusted", "accelerometer_lines"), lake.path("landing", "quarantine")
    q = P.to_batch_writer(landing_lines_stream(spark, arrivals),
                          P.lines_loader(typed_path, quarantine_path), lake.path("_checkpoints", "lines"))
    P.await_done(q)
    typed_schema = spark.createDataFrame(
        [], "line_id bigint, user string, timestamp bigint, x double, y double, z double, ingest_date string").schema
    return P.read_batch_folders(spark, typed_path, typed_schema)
