"""Raw landing lines: Spark plans against the brute-force Python statement of the rules."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from sensorlake.jobs import raw
from tests import lines_reference as ref
from tests.compare import bag


def _lines(folder: str):
    return pq.read_table(f"{folder}/landing_lines.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


@pytest.mark.parametrize("job,expected", [
    ("accelerometer_lines_typed", ref.accelerometer_rows),
    ("step_lines_typed", ref.step_rows),
    ("customer_lines_typed", ref.customer_rows),
    ("landing_quarantine", ref.quarantine_rows),
    ("landing_field_inventory", ref.field_inventory_rows),
    ("landing_json_validate", ref.validate_rows),
])
def test_matches_brute_force(spark, folder, job, expected):
    got = bag(tuple(r) for r in getattr(raw, job)(spark, folder).collect())
    want = bag(expected(_lines(folder)))
    assert got == want, (list((want - got).items())[:3], list((got - want).items())[:3])


def test_good_line_rules(spark):
    from pyspark.sql import functions as F

    from sensorlake.functions import json_values as J

    # made-up lines covering each way a line can be bad
    cases = [
        ('{"a": 1}', True), ('  {"a": 1}\t', True), ('{"a": 1, "a": 2}', True), ('{"a": "}"}', True),
        ('{"a": 1} {"b": 2}', False), ('{"a": 1}x', False), ('{"a": 1},{"b": 2}', False), ('{"a": 1}]x', False),
        ('[1, 2]', False), ('"text"', False), ('{"a": 1', False), ('', False), ('NaN', False),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "value string")
    with J.duplicate_keys_last_wins(spark):
        got = df.select("value", J.is_single_object(F.col("value")).alias("good")).collect()
    assert [(r["value"], r["good"]) for r in got] == cases


def test_instant_encodings(spark):
    from pyspark.sql import functions as F

    from sensorlake.functions.instants import instant_millis

    cases = [
        ("1700000000123", 1700000000123), ("1700000000", 1700000000000), ("1700000000.5", 1700000000500),
        ("1000000000000", 1000000000000000), ("1000000000001", 1000000000001), ("0", 0), ("-1", -1000),
        ("2024-01-01T00:00:00.789Z", 1704067200000), ("2024-01-01T02:00:00+02:00", 1704067200000),
        ("2024-01-01", 1704067200000), ("2024-01-01 00:00:00", 1704067200000),
        ("junk", None), ("", None), ("NaN", None), ("1e30", None), (None, None),
    ]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame(cases, "t string, want long")
        got = df.select(instant_millis(F.col("t")).alias("got"), "want").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_union_batches_matches_brute_force(spark, folder):
    from tests.lines_reference import parse_object, text

    lines = _lines(folder)
    table = pq.read_table(f"{folder}/accelerometer_landing.parquet").to_pylist()

    def ms(v):
        return None if v is None else (v if v > 10**12 else v * 1000)

    want = [(r["user"], ms(r["timestamp"]), r["x"], r["y"], r["z"], r["ingest_date"], None, "table") for r in table]
    by_id = {r["line_id"]: r for r in lines}
    for row in ref.accelerometer_rows(lines):
        o = parse_object(by_id[row[0]]["value"])
        want.append((*row[1:], text(o.get("deviceModel")), "lines"))
    got = raw.landing_union_batches(spark, folder).collect()
    assert bag(tuple(r) for r in got) == bag(want)
