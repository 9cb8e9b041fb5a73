"""File scans, sinks and catalog registration."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.settings import Lake
from sensorlake.sources.json_files import scan_json_inferred, scan_json_skip_malformed, scan_json_strict
from sensorlake.sources.landing import land_and_register
from sensorlake.sources.sinks import sink_catalog_table, sink_parquet_overwrite, sink_partition_replace


def _write(lines: list[str]) -> str:
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{d}/part-0.json", "w") as f:
        f.write("\n".join(lines) + "\n")
    return d


# made-up readings, with a line that is not JSON, a blank line and two objects on one line
LINES = [
    '{"user": "a@x.com", "timestamp": 1700000000000, "x": 1.0, "y": 0.0, "z": 0.0}',
    "not json at all",
    "",
    '{"user": "b@x.com", "timestamp": 1700000000001, "x": "oops", "y": 0.0, "z": 0.0}',
    '{"user": "c@x.com", "timestamp": 1700000000002, "x": 3.0, "y": 0.0, "z": 0.0} {"user": "d@x.com"}',
]


def test_inferred_keeps_bad_lines_as_text(spark):
    df = scan_json_inferred(spark, _write(LINES)).cache()
    assert df.count() == 4
    # only the non-JSON line is corrupt; of two objects on one line the first is read
    assert df.where(F.col("_corrupt_record").isNotNull()).count() == 1
    assert df.where(F.col("user") == "c@x.com").count() == 1


def test_inferred_keeps_spellings_that_differ_in_case_apart(spark):
    # made-up readings, with a line that is not JSON, a repeated field and an array of objects
    lines = ['{"timeStamp": 1, "meta": {"App": 1, "app": "a"}}', '{"timestamp": 2, "timeStamp": 3}', "not json", " ",
             '{"x": 1, "x": 2}', '[{"x": 3}, {"timestamp": 4}]']
    df = scan_json_inferred(spark, _write(lines))
    assert df.columns == ["_corrupt_record", "meta", "timeStamp_2", "timestamp", "x"]
    rows = [(r[0], r["meta"] and tuple(r["meta"]), *r[2:]) for r in df.collect()]
    assert rows == [(None, (1, "a"), 1, None, None), (None, None, 3, 2, None), ("not json", None, None, None, None),
                    (None, None, None, None, 2), (None, None, None, None, 3), (None, None, None, 4, None)]
    df.write.parquet(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t")


def test_skip_malformed_keeps_rows_with_bad_values(spark):
    schema = schemas.ACCELEROMETER_LANDING
    df = scan_json_skip_malformed(spark, _write(LINES), schema)
    rows = {r["user"]: r for r in df.collect()}
    assert set(rows) == {"a@x.com", "b@x.com", "c@x.com"}
    assert rows["b@x.com"]["x"] is None
    assert df.schema == schema


def test_strict_scan_fails(spark):
    df = scan_json_strict(spark, _write(LINES), schemas.ACCELEROMETER_LANDING)
    with pytest.raises(Exception):
        df.collect()


def test_rerun_replaces_never_appends(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(1,), (2,)], "v int")
    sink_parquet_overwrite(df, d + "/t")
    sink_parquet_overwrite(df, d + "/t")
    assert spark.read.parquet(d + "/t").count() == 2


def test_partition_replace_touches_one_partition(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    sink_partition_replace(spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string"), d, "p")
    sink_partition_replace(spark.createDataFrame([(9, "b")], "v int, p string"), d, "p")
    sink_partition_replace(spark.createDataFrame([(9, "b")], "v int, p string"), d, "p")
    assert sorted(tuple(r) for r in spark.read.parquet(d).collect()) == [(1, "a"), (9, "b")]


def test_catalog_table_reads_back_with_new_column(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lake = Lake(root, "sensorlake_test_catalog")
    sink_catalog_table(spark, spark.createDataFrame([(1,)], "a int"), lake, "curated", "t")
    out = sink_catalog_table(spark, spark.createDataFrame([(1, "x")], "a int, b string"), lake, "curated", "t")
    assert out.columns == ["a", "b"]
    assert spark.table(lake.table("t")).count() == 1


def test_landing_registration_is_repeatable(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lake = Lake(root, "sensorlake_test_landing")
    steps = spark.createDataFrame([(1, "S", 1, "2024-01-01"), (2, "S", 2, "2024-01-02"), (2, "S", 2, "2024-01-02")],
                                  schemas.STEP_TRAINER_LANDING)
    t = land_and_register(spark, lake, {"step_trainer": steps})["step_trainer"]
    t = land_and_register(spark, lake, {"step_trainer": steps})["step_trainer"]
    counts = dict(spark.table(t).groupBy("ingest_date").count().collect())
    assert counts == {"2024-01-01": 1, "2024-01-02": 2}
    assert dict(spark.table(t).dtypes)["ingest_date"] == "string"
    # partition pruning reaches the scan
    plan = spark.table(t).where(F.col("ingest_date") == "2024-01-02")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2024-01-02" in plan


def test_failed_replacement_leaves_the_partition(spark, tmp_path):
    from pyspark.errors import PySparkException

    from sensorlake.sources.sinks import sink_one_partition

    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n long, day string")
    rows.write.partitionBy("day").parquet(path)
    held = lambda: sorted((r["n"], r["day"]) for r in spark.read.schema("n long, day string").parquet(path).collect())
    failing = rows.withColumn("n", F.raise_error(F.lit("stopped midway")).cast("long"))
    with pytest.raises(PySparkException):
        sink_one_partition(failing, path, "day", "a")
    assert held() == [(1, "a"), (2, "b")]
    for _ in range(2):
        sink_one_partition(rows.where("n = 2").withColumn("n", F.col("n") + 5), path, "day", "a")
        assert held() == [(2, "b"), (7, "a")]
    sink_one_partition(rows.where("n > 9"), path, "day", "a")
    assert held() == [(2, "b")]
