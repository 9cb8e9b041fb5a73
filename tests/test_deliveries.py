"""Strict file loads, zone builds from all deliveries, consent purges and device reports."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.jobs import deliveries, devices, zones
from sensorlake.operators.dedupe import last_seen_per_key, recency_column
from sensorlake.plans import devices as device_plans
from sensorlake.plans import reports
from sensorlake.plans.build import ZoneBuild
from sensorlake.settings import lake_for
from sensorlake.sources import raw_lines
from sensorlake.sources.tables import Landing
from tests.compare import assert_same, bag

CASES = [
    ("feature_rows_by_device_day", devices.feature_rows_by_device_day, devices.FEATURE_ROWS_BY_DEVICE_DAY_SQL),
    ("balance_sessions", devices.balance_sessions, devices.BALANCE_SESSIONS_SQL),
    ("nearest_reading_alignment", devices.nearest_reading_alignment, devices.NEAREST_READING_ALIGNMENT_SQL),
    ("last_seen_report", deliveries.last_seen_report, deliveries.LAST_SEEN_REPORT_SQL),
    ("consent_withdrawal_purge", deliveries.consent_withdrawal_purge, deliveries.CONSENT_WITHDRAWAL_PURGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data, name, job, sql):
    from tests.conftest import data_root

    assert_same(job(spark, f"{data_root()}/{data}"), f"{data_root()}/{data}", sql)


def _line(number, feed, file, **fields):
    value = json.dumps(fields) if fields else "{broken"
    return number, feed, "2024-03-01", file, number, value


def _folder(spark, tmp_path, lines, source=None):
    """A landing folder with these raw lines and either no table rows or those of ``source``."""
    folder = str(tmp_path / uuid.uuid4().hex)
    for name in ("customer_landing", "accelerometer_landing", "step_trainer_landing"):
        rows = Landing(spark, source).table(name) if source else spark.createDataFrame([], schemas.LANDING_SCHEMAS[name])
        rows.write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame(lines, schemas.LANDING_LINES).write.parquet(f"{folder}/landing_lines.parquet")
    return folder


def test_raw_lines_reach_the_feature_table(spark, tmp_path):
    # made-up deliveries; 1500 ms is below the limit under which stored values count as seconds
    lines = [
        _line(1, "customer", "c", email=" Ann@x.io", serialNumber="S1 ", shareWithResearchAsOfDate=1, lastUpdateDate=5),
        _line(2, "accelerometer", "a", user="ann@x.io", timeStamp=1.5, x=1, y=2, z=3),
        _line(3, "step_trainer", "s", sensorReadingTime="1.5", serialNumber="S1", distanceFromObject=7),
        _line(4, "step_trainer", "s"),
    ]
    rows = deliveries.zone_build_all_deliveries(spark, _folder(spark, tmp_path, lines)).collect()
    assert [tuple(r) for r in rows] == [(1500, 1.0, 2.0, 3.0, 7, "S1")]


def test_without_raw_lines_the_feature_table_is_that_of_the_tables(spark, tmp_path, odd):
    both = deliveries.zone_build_all_deliveries(spark, _folder(spark, tmp_path, [], odd))
    assert bag(map(tuple, both.collect())) == bag(map(tuple, zones.machine_learning_curated(spark, odd).collect()))


def test_one_bad_line_rejects_its_whole_file(spark):
    good = dict(sensorReadingTime=1700000000000, serialNumber="S", distanceFromObject=1)
    lines = [_line(1, "step_trainer", "clean", **good), _line(2, "step_trainer", "clean", serialNumber=["odd"]),
             _line(3, "step_trainer", "bad", **good), _line(4, "step_trainer", "bad"), _line(5, "accelerometer", "other")]
    frame = spark.createDataFrame(lines, schemas.LANDING_LINES)
    loaded = raw_lines.step_files_strict(spark, frame)
    assert loaded.columns == ["file_name", "line_id", "sensorReadingTime", "serialNumber", "distanceFromObject", "ingest_date"]
    assert sorted(r["line_id"] for r in loaded.collect()) == [1, 2]
    with pytest.raises(ValueError, match="bad"):
        raw_lines.step_files_strict(spark, frame, strict=True)


def test_a_second_purge_removes_nothing(spark, sf001):
    zb = ZoneBuild(spark, Landing(spark, sf001), lake_for(spark, sf001, "second_purge"))
    zb.run()
    first = deliveries.purge_withdrawn(zb)
    assert first["customer_trusted"][0] > first["customer_trusted"][1]
    assert all(before == after for before, after in deliveries.purge_withdrawn(zb).values())


def test_purged_customers_leave_every_file(spark, sf001):
    zb = ZoneBuild(spark, Landing(spark, sf001), lake_for(spark, sf001, "purged_files"))
    zb.run()
    audit = reports.consent_withdrawal_audit(zb.landing.customers, zb.tables["customer_trusted"],
                                             zb.tables["accelerometer_trusted"])
    gone = {r["email"] for r in audit.collect()}

    def held() -> set:
        found = set()
        for stage, key in (("trusted/customer_trusted", "email"), ("trusted/accelerometer_trusted", "user"),
                           ("curated/customer_curated", "email"), ("trusted/withdrawn_customers", "email")):
            table = Path(zb.lake.root) / stage
            for folder in sorted(table.glob("v[0-9]")) or [table] * table.exists():
                found |= {r[0] for r in spark.read.parquet(str(folder)).select(key).distinct().collect()} & gone
        return found

    assert gone and held() == gone
    deliveries.purge_withdrawn(zb)
    assert not held()


def test_the_latest_delivery_wins_whatever_the_file_sizes(spark, tmp_path):
    path = str(tmp_path / "feed")
    for day, rows in (("2024-01-01", 10), ("2024-01-02", 200_000), ("2023-12-31", 400_000)):
        spark.range(rows).select((F.col("id") % 10).alias("k"), F.rand().alias("noise"), F.lit(day).alias("v"),
                                 F.lit(day).alias("ingest_date")).coalesce(1).write.mode("append").parquet(path)
    assert {r["v"] for r in last_seen_per_key(spark.read.parquet(path), ["k"]).collect()} == {"2024-01-02"}
    undated = last_seen_per_key(spark.read.parquet(path).drop("ingest_date"), ["k"]).collect()
    assert {r["v"] for r in undated} == {"2023-12-31"}  # the file that was written last
    inline = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string").coalesce(1)
    assert last_seen_per_key(inline, ["k"]).first()["v"] == "b"


def test_extreme_times_do_not_stop_reports(spark):
    low, high = -(2**63), 2**63 - 1
    steps = spark.createDataFrame([(high, "S", 1, "d"), (-1, "S", 1, "d")], schemas.STEP_TRAINER_LANDING)
    owners = spark.createDataFrame([("a", "S")], "email string, serialNumber string")
    readings = spark.createDataFrame([("a", t, 0.0, 0.0, 0.0, "d") for t in (low, high)], schemas.ACCELEROMETER_LANDING)
    found = device_plans.nearest_readings(steps, owners, readings).collect()
    assert [(r["sensorReadingTime"], r["offset_ms"]) for r in found] == [(high, 0)]
    rows = spark.createDataFrame([(t, 3.0, 4.0, 0.0, 2, "S") for t in (low, -1, high)], schemas.FEATURES)
    assert device_plans.balance_sessions(rows).count() == 3
    gaps = {(r["gap_start"], r["gap_end"]): r["gap_ms"] for r in reports.device_reading_gaps(steps).collect()}
    assert gaps == {(-1000, high): None}


def test_recency_column_is_the_first_that_a_feed_has(spark):
    frame = spark.range(1)
    assert recency_column(frame) is None
    frame = frame.withColumn("sensorReadingTime", F.lit(1)).withColumn("timestamp", F.lit(1))
    assert recency_column(frame) == "timestamp"
    assert recency_column(frame.withColumn("registrationDate", F.lit(1))) == "registrationDate"


def test_sessions_cross_hours_and_end_at_larger_gaps(spark):
    hour = 3_600_000
    times = [hour - 30_000, hour + 30_000, hour + 30_000, hour + 90_001]  # 60,000 ms apart, repeated, 60,001 ms apart
    rows = [(t, 3.0, 4.0, None if t == hour + 90_001 else 0.0, 2, "S") for t in times]
    found = device_plans.balance_sessions(spark.createDataFrame(rows, schemas.FEATURES)).orderBy("start_at").collect()
    assert [tuple(r) for r in found] == [("S", hour - 30_000, hour + 30_000, 3, 2, 5.0, 0.0, 2.0),
                                         ("S", hour + 90_001, hour + 90_001, 1, 1, None, None, 2.0)]


def test_nearest_reading_prefers_the_earlier_and_looks_across_slots(spark):
    steps = spark.createDataFrame([(60_000, "S", 1, "d"), (120_100, "S", 2, "d"), (200_000, "S", 3, "d")],
                                  schemas.STEP_TRAINER_LANDING)
    owners = spark.createDataFrame([("a", " S")], "email string, serialNumber string")
    readings = spark.createDataFrame([("a", t, 0.0, 0.0, 0.0, "d") for t in (59_900, 60_100, 119_700, 120_601, 200_501)],
                                     schemas.ACCELEROMETER_LANDING)
    found = device_plans.nearest_readings(steps, owners, readings).orderBy("sensorReadingTime").collect()
    assert [(r["timestamp"], r["offset_ms"]) for r in found] == [(59_900, -100), (119_700, -400)]
