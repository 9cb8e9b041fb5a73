"""Streams end in the tables their batch jobs define, whatever the batching."""

from __future__ import annotations

import os
import time
from pathlib import Path

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorlake.jobs import raw, streams, zones
from tests import lines_reference as ref
from tests.compare import bag


@pytest.fixture(scope="module")
def folder():
    from tests.conftest import data_root

    return f"{data_root()}/odd"


def test_step_stream_keeps_one_landing_row_per_key(spark, folder):
    got = streams.step_trainer_trusted_stream(spark, folder)
    batch = zones.step_trainer_trusted(spark, folder)
    key = ["serialNumber", "sensorReadingTime"]
    assert bag(r for r in got.select(*key).collect()) == bag(r for r in batch.select(*key).collect())
    # every kept row is one of the key's landing rows
    from sensorlake.functions.instants import epoch_millis
    from sensorlake.sources.tables import Landing

    landing = Landing(spark, folder).steps.withColumn("sensorReadingTime", epoch_millis("sensorReadingTime"))
    assert got.exceptAll(landing).count() == 0


def test_feature_stream_matches_batch_multiplicities(spark, folder):
    got = streams.machine_learning_curated_stream(spark, folder)
    batch = zones.machine_learning_curated(spark, folder)
    cols = ["timestamp", "x", "y", "z", "serialNumber"]
    assert bag(r for r in got.select(*cols).collect()) == bag(r for r in batch.select(*cols).collect())
    assert got.columns == batch.columns


def test_streams_share_one_copy_of_a_feed(spark, folder):
    def fail(rows, path):
        raise AssertionError("the feed was copied again")

    streams._arrivals(spark, folder, "step_trainer")
    streams._written_once(spark, folder, "step_trainer_landing", "step_trainer", fail)
    with pytest.raises(AssertionError):  # nothing is noted for a copy that was not finished
        streams._written_once(spark, folder, "step_trainer_landing", "unfinished", fail)
    with pytest.raises(AssertionError):
        streams._written_once(spark, folder, "step_trainer_landing", "unfinished", fail)


def test_lines_stream_load_matches_typed_load(spark, folder):
    got = streams.landing_lines_stream_load(spark, folder)
    want = ref.accelerometer_rows(pq.read_table(f"{folder}/landing_lines.parquet").to_pylist())
    assert bag(tuple(r) for r in got.collect()) == bag(want)


def test_hourly_counts_over_several_batches(spark, tmp_path):
    """Repeats of a reading in a later batch add a row, but no time; a repeated batch adds nothing."""
    from sensorlake.streaming import pipelines as P

    hour = 1_700_002_800_000
    schema = "serialNumber string, sensorReadingTime long"
    deliveries = [[("A", hour), ("A", hour), (" A ", hour + 5), ("B", None), (None, hour)],
                  [("A", hour), ("A", hour // 1000), ("A", hour + 3_600_000), ("B", hour - 1)]]
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "feed" / f"ingest_date={i}"))
    steps = P.timed_steps(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "feed")))
    got = {}
    for count, stream in {"n_rows": steps, "n_times": P.first_seen(steps)}.items():
        log = str(tmp_path / count)
        write = P.hourly_additions(log, count)

        def twice(batch, batch_id, write=write):
            write(batch, batch_id)
            write(batch, batch_id)

        P.await_done(P.to_batch_writer(stream, twice, str(tmp_path / f"{count}-progress")))
        assert len(list(Path(log).glob("batch_id=*"))) >= 2
        sums = spark.read.parquet(log).groupBy("serialNumber", "hour_start").agg(F.sum(count)).collect()
        got[count] = {(serial, at - hour): n for serial, at, n in sums}
    assert got["n_rows"] == {("A", 0): 5, ("A", 3_600_000): 1, ("B", -3_600_000): 1}
    assert got["n_times"] == {("A", 0): 2, ("A", 3_600_000): 1, ("B", -3_600_000): 1}


def test_lines_load_in_several_batches(spark, folder, tmp_path):
    """Lines that arrive file by file end in the same typed rows and quarantine as one load of all."""
    from sensorlake.sources import raw_lines
    from sensorlake.streaming import pipelines as P
    from sensorlake.streaming.sources import landing_lines_stream

    lines = spark.read.parquet(f"{folder}/landing_lines.parquet")
    feed, typed, bad = (str(tmp_path / name) for name in ("feed", "typed", "bad"))
    lines.repartition(3, "line_id").write.parquet(feed)
    P.await_done(P.to_batch_writer(landing_lines_stream(spark, feed, max_files=1), P.lines_loader(typed, bad),
                                   str(tmp_path / "progress")))
    assert len(list(Path(typed).glob("batch_id=*"))) >= 3
    mine = lines.where("feed = 'accelerometer'")
    for path, want in ((typed, raw_lines.accelerometer_lines_typed(spark, mine)), (bad, raw_lines.quarantine(spark, mine))):
        assert bag(tuple(r) for r in P.read_batch_folders(spark, path, want.schema).collect()) == bag(
            tuple(r) for r in want.collect())


def test_restart_neither_loses_nor_repeats(spark, folder):
    got = streams.accelerometer_stream_restart(spark, folder)
    batch = zones.accelerometer_trusted(spark, folder)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in batch.collect())


def test_upsert_is_idempotent(spark):
    from sensorlake import schemas
    from sensorlake.streaming.pipelines import customer_batches, merged_customers

    # made-up customer versions arriving in two batches, the second one repeated
    T = 1_700_000_000_000
    rows = [("n1", "a@x.com", None, None, "S1", None, T + 1, T, None, None, "2024-01-01"),
            ("n2", "A@x.com ", None, None, "S1", None, T + 5, T, None, None, "2024-01-02"),
            ("n3", "a@x.com", None, None, "S1", None, T + 9, None, None, None, "2024-01-03"),
            ("n4", None, None, None, "S9", None, T + 2, 0, None, None, "2024-01-01")]
    import tempfile

    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/customer_trusted"
    write = customer_batches(table)
    first = spark.createDataFrame(rows[:1] + rows[3:], schemas.CUSTOMER_LANDING)
    second = spark.createDataFrame(rows[1:3], schemas.CUSTOMER_LANDING)
    write(first, 0)
    write(second, 1)
    write(second, 1)
    out = merged_customers(spark, table)
    got = sorted((r["email"] or "", r["customerName"]) for r in out.collect())
    assert got == [("", "n4"), ("a@x.com", "n2")]
    assert out.where(F.col("email").isNull()).count() == 1


def test_raw_stream_and_batch_agree_on_quarantine(spark, folder):
    got = raw.landing_quarantine(spark, folder)
    want = ref.quarantine_rows(pq.read_table(f"{folder}/landing_lines.parquet").to_pylist())
    assert bag(tuple(r) for r in got.collect()) == bag(want)


@pytest.mark.parametrize("kind", ["json", "parquet"])
def test_resumed_stream_takes_old_files(spark, kind, tmp_path):
    """A file delivered a month late, next to a fresh one, after the stream has finished once."""
    from sensorlake import schemas
    from sensorlake.streaming.pipelines import await_done, to_file_sink
    from sensorlake.streaming.sources import json_feed_stream, parquet_stream

    schema, feed, out = schemas.STEP_TRAINER_LANDING, str(tmp_path / "feed"), str(tmp_path / "out")

    def deliver(value: int, days_old: int) -> None:
        folder = f"{feed}/ingest_date=2024-01-{value:02d}"
        spark.createDataFrame([(value, "S", value)], "sensorReadingTime long, serialNumber string, distanceFromObject int") \
            .coalesce(1).write.format(kind).save(folder)
        at = time.time() - days_old * 86_400
        for f in Path(folder).glob("part-*"):
            os.utime(f, (at, at))

    def run() -> list[int]:
        read = json_feed_stream if kind == "json" else parquet_stream
        await_done(to_file_sink(read(spark, feed, schema), out, str(tmp_path / "progress")))
        return sorted(r["distanceFromObject"] for r in spark.read.schema(schema).parquet(out).collect())

    deliver(1, 0)
    assert run() == [1]
    deliver(2, 0)
    deliver(3, 30)
    assert run() == [1, 2, 3]
