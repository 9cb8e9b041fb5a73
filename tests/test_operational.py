"""Operational guarantees: strict validation, quarantine coverage, data-leak checks, backfill."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sensorlake.jobs import maintenance, raw, zones
from sensorlake.plans.build import ZoneBuild
from sensorlake.settings import lake_for
from sensorlake.sources.tables import Landing
from sensorlake.sources import raw_lines


@pytest.fixture(scope="module")
def folder():
    from tests.conftest import data_root

    return f"{data_root()}/sf0.01"


def test_strict_validation_fails_the_run(spark, folder):
    lines = Landing(spark, folder).lines
    report = raw_lines.validate(spark, lines)
    assert report.where(~F.col("ok")).count() > 0
    with pytest.raises(ValueError, match="malformed JSON Lines"):
        raw_lines.validate(spark, lines, strict=True)


def test_quarantine_and_good_lines_cover_every_non_blank_line(spark, folder):
    from sensorlake.functions import json_values as J

    lines = Landing(spark, folder).lines
    with J.duplicate_keys_last_wins(spark):
        good = raw_lines.classify(lines).where(F.col("__good")).count()
        non_blank = lines.where(~J.is_blank(F.col("value"))).count()
    bad = raw.landing_quarantine(spark, folder).count()
    assert good + bad == non_blank


def test_pii_check_flags_personal_values(spark):
    from sensorlake import schemas
    from sensorlake.plans.reports import pii_checks

    # made-up feature rows, one carrying an email and one a customer name as serial
    features = spark.createDataFrame([(1, 0.0, 0.0, 0.0, 1, "a@x.com"), (2, 0.0, 0.0, 0.0, 1, "Jo Doe"),
                                      (3, 0.0, 0.0, 0.0, 1, "SN-1")], schemas.FEATURES)
    customers = spark.createDataFrame([("Jo Doe",)], "customerName string")
    checks = {r["check"]: (r["passed"], r["n_violations"]) for r in pii_checks(features, customers).collect()}
    assert checks == {"columns": (True, 0), "email_values": (False, 1), "name_values": (False, 1)}
    extra = pii_checks(features.withColumn("email", F.lit("x")), customers)
    assert extra.where(F.col("check") == "columns").first()["n_violations"] == 1


def test_backfill_replaces_one_partition_and_repeats(spark, folder):
    first = maintenance.backfill_ingest_date(spark, folder, "2024-01-05")
    rows1 = sorted(tuple(r) for r in first.collect())
    again = maintenance.backfill_ingest_date(spark, folder, "2024-01-05")
    assert sorted(tuple(r) for r in again.collect()) == rows1
    assert rows1 and {r[-1] for r in rows1} == {"2024-01-05"}
    # the whole table still equals the gated readings of every date
    whole = zones.accelerometer_trusted(spark, folder)
    path = ZoneBuild(spark, Landing(spark, folder), lake_for(spark, folder, "backfill_ingest_date")).location(
        "accelerometer_trusted")
    stored = spark.read.parquet(path).select(*whole.columns)
    assert stored.exceptAll(whole).count() == 0 and whole.exceptAll(stored).count() == 0


def test_zone_tables_follow_their_inputs(spark, folder):
    """Inputs A, then B, then A again: each build returns its own rows, and no more than two versions stay."""
    lake = lake_for(spark, folder, "versions")
    landing = Landing(spark, folder)

    def build(run_id: str, rows: int):
        class Part(Landing):
            @property
            def steps(self):
                return landing.steps.orderBy("sensorReadingTime", "serialNumber").limit(rows)

        zb = ZoneBuild(spark, Part(spark, folder), lake, run_id)
        rows = zb.ensure(["step_trainer_trusted"])["step_trainer_trusted"]
        return zb, rows, rows.count()

    (first, old, a), (_, _, b) = build("a", 50), build("b", 400)
    version = first.location("step_trainer_trusted")
    assert a < b and old.count() == a  # the version before is still readable
    assert build("a", 50)[2] == a and first.location("step_trainer_trusted") != version
    assert build("b", 400)[2] == b and build("a", 50)[2] == a
    assert sorted(p.name for p in Path(lake.path("trusted", "step_trainer_trusted")).iterdir()) == ["v0", "v1"]
    assert not ZoneBuild(spark, landing, lake, "b").completed("step_trainer_trusted")


def test_backfill_empties_a_date_without_rows(spark, tmp_path):
    from sensorlake.sources.sinks import sink_one_partition, sink_parquet_partitioned

    rows = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02")], "v int, ingest_date string")
    path = str(tmp_path / "t")
    sink_parquet_partitioned(rows, path, "ingest_date")
    sink_one_partition(rows.where("v > 9"), path, "ingest_date", "2024-01-02")
    assert [r["v"] for r in spark.read.parquet(path).collect()] == [1]


def test_raw_values_are_truncated_and_checked(spark):
    from sensorlake.functions.instants import instant_millis
    from sensorlake.functions.text import measure_int

    # made-up raw values
    texts = ["1700000000.1239999999999", "2024-01-01T00:00:00 America/New_York", "2024-01-01T00:00:00+2:00",
             "2024-01-01T00:00:00+02:00", "2024-01-01", "2024-01-01 00:00:01"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", instant_millis("t"))
    assert [r[1] for r in sorted(got.collect())] == [
        1700000000123, None, None, 1704060000000, 1704067200000, 1704067201000]
    numbers = spark.createDataFrame([("12.999999999999998",), ("-12.9999999999999",), ("12.",)], "t string")
    assert [r[0] for r in numbers.select(measure_int("t")).collect()] == [12, -12, 12]
