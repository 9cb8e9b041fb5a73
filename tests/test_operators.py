"""Column functions and building-block operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorlake.functions.instants import epoch_millis, utc_date_text
from sensorlake.functions.text import email_bucket, measure_int, normalize_email, trim_serial
from sensorlake.operators.consent import filter_consent_blank, filter_consent_nonzero, filter_consent_present
from sensorlake.operators.dedupe import dedupe_by_key, latest_per_key


def test_epoch_millis(spark):
    cases = [(1700000000123, 1700000000123), (1700000000, 1700000000000), (10**12, 10**15),
             (10**12 + 1, 10**12 + 1), (0, 0), (-1, -1000), (None, None), (-(2**62), None)]
    df = spark.createDataFrame(cases, "v long, want long")
    assert [r[0] for r in df.select(epoch_millis("v")).collect()] == [c[1] for c in cases]


def test_keys(spark):
    df = spark.createDataFrame([(" A@Ex.COM ", " SN-1\t "), ("", None), (None, "x")], "e string, s string")
    out = df.select(normalize_email("e").alias("n"), trim_serial("s").alias("t"),
                    email_bucket(normalize_email("e")).alias("b")).collect()
    assert [tuple(r) for r in out] == [("a@ex.com", "SN-1\t", "a"), ("", None, None), (None, "x", None)]


def test_measure_int(spark):
    df = spark.createDataFrame([("12.7",), ("-12.7",), ("junk",), ("3e9",), ("NaN",), (None,)], "v string")
    assert [r[0] for r in df.select(measure_int("v")).collect()] == [12, -12, None, None, None, None]


def test_utc_date_text(spark):
    df = spark.createDataFrame([(1704067199999,), (1704067200000,), (None,)], "t long")
    assert [r[0] for r in df.select(utc_date_text("t")).collect()] == ["2023-12-31", "2024-01-01", None]


def test_consent_filters_split_input(spark):
    df = spark.createDataFrame([(None,), (0,), (5,), (0,), (None,)], "shareWithResearchAsOfDate long")
    assert filter_consent_nonzero(df).count() + filter_consent_blank(df).count() == df.count()
    assert filter_consent_present(df).count() == 3


def test_latest_per_key_groups_nulls_and_keeps_whole_rows(spark):
    df = spark.createDataFrame([
        ("a", 1, "old"), ("a", 2, "new"), (None, 1, "n1"), (None, 3, "n3"), ("b", None, "x"), ("b", None, "y"),
        ("c", 5, "t1"), ("c", 5, "t2"),
    ], "k string, u long, p string")
    out = {r["k"]: (r["u"], r["p"]) for r in latest_per_key(df, ["k"], "u").collect()}
    assert out == {"a": (2, "new"), None: (3, "n3"), "b": (None, "y"), "c": (5, "t2")}


def test_dedupe_by_key_treats_null_as_value(spark):
    df = spark.createDataFrame([(None, 1, 7), (None, 1, 3), ("s", None, 1), ("s", None, 1)], "s string, t long, d int")
    out = sorted((r["s"] or "", r["t"] or 0, r["d"]) for r in dedupe_by_key(df, ["s", "t"]).collect())
    assert out == [("", 1, 3), ("s", 0, 1)]


def test_semi_join_never_multiplies(spark):
    from sensorlake.operators.joins import semi_readings_by_owner

    readings = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "user string, timestamp long")
    customers = spark.createDataFrame([("a",), ("a",), ("a",)], "email string")
    assert semi_readings_by_owner(readings, customers).count() == 2


@pytest.mark.parametrize("fn,expected", [("present", 2), ("nonzero", 1), ("blank", 2)])
def test_consent_filter_counts(spark, fn, expected):
    df = spark.createDataFrame([(None,), (0,), (9,)], "shareWithResearchAsOfDate long")
    f = {"present": filter_consent_present, "nonzero": filter_consent_nonzero, "blank": filter_consent_blank}[fn]
    assert f(df).where(F.lit(True)).count() == expected


def test_union_batches_fills_missing_fields(spark):
    from sensorlake.operators.columns import union_batches

    a = spark.createDataFrame([(1, "x")], "v int, s string")
    b = spark.createDataFrame([(2, 3.5), (2, 3.5)], "v int, d double")
    out = union_batches([a, b])
    assert out.columns == ["v", "s", "d"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x", None), (2, None, 3.5), (2, None, 3.5)]


def test_duplicate_audit_and_counts(spark):
    from sensorlake.plans.reports import count_rows, duplicate_audit

    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 1), (None, 1), ("a", None)], "s string, t long")
    assert tuple(duplicate_audit(df, ["s", "t"]).first()) == (5, 3)
    assert dict((r[0], r[1]) for r in count_rows({"x": df, "y": df.limit(2)}).collect()) == {"x": 5, "y": 2}


def test_last_seen_per_key_by_sequence(spark):
    from sensorlake.operators.dedupe import last_seen_per_key

    df = spark.createDataFrame([("a", 1, "p"), ("a", 3, "q"), (None, 2, "r"), (None, 5, "s")], "k string, n long, v string")
    assert {r["k"]: r["v"] for r in last_seen_per_key(df, ["k"], "n").collect()} == {"a": "q", None: "s"}
    assert last_seen_per_key(df, ["k"]).count() == 2


def test_large_run_conf_scales_partitions():
    from sensorlake.settings import large_run_conf

    small = large_run_conf(1 << 30, 8)
    big = large_run_conf(100 * (1 << 40), 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert big["spark.sql.shuffle.partitions"] == "409600"
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_extreme_instants_give_null_not_errors(spark):
    from sensorlake.functions.instants import hour_start

    df = spark.createDataFrame([(9_000_000_000_000_000_000,), (-9_223_372_036_854_775_000,), (3_600_001,)], "t long")
    out = df.select(utc_date_text("t").alias("d"), hour_start("t").alias("h")).collect()
    assert out[0]["d"] is None
    assert out[1]["h"] is None
    assert out[2]["h"] == 3_600_000


def _gate_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_salted_consent_gate_equals_plain_gate(spark):
    from sensorlake.operators.joins import SALT, hot_keys, join_consent_gate

    # made-up readings: one user sends most rows; NULL user and time, an exact repeat, an unknown user
    hot = [("lab@x.io", 1000 + i, float(i), 0.0, 0.0) for i in range(300)]
    odd = [(None, 5000, 1.0, 1.0, 1.0), ("a@x.io", None, 2.0, 2.0, 2.0), ("a@x.io", 7000, 3.0, 3.0, 3.0),
           ("a@x.io", 7000, 3.0, 3.0, 3.0), ("a@x.io", 10, 4.0, 4.0, 4.0), ("ghost@x.io", 9000, 5.0, 5.0, 5.0),
           ("lab@x.io", 999, 6.0, 6.0, 6.0)]
    readings = spark.createDataFrame(hot + odd, "user string, timestamp long, x double, y double, z double")
    # the hot email appears twice to show that a repeated customer row still multiplies once per row
    customers = spark.createDataFrame([("lab@x.io", 1000), ("lab@x.io", 1200), ("a@x.io", 6000), (None, 0)],
                                      "email string, shareWithResearchAsOfDate long")
    users = hot_keys(readings, "user", min_share=0.1)
    assert users == ["lab@x.io"]
    plain = join_consent_gate(readings, customers)
    salted = join_consent_gate(readings, customers, hot_users=users, salts=7)
    assert salted.columns == readings.columns and SALT not in salted.columns
    assert _gate_rows(salted) == _gate_rows(plain)
    # consent 1000 passes all 300 hot readings, consent 1200 the last 100; a@x.io passes its repeat twice
    assert salted.count() == 300 + 100 + 2


def test_hot_keys_bounded_by_share(spark):
    from sensorlake.operators.joins import hot_keys

    rows = [("k%d" % (i % 50),) for i in range(1000)] + [(None,)] * 500
    df = spark.createDataFrame(rows, "k string")
    # fifty keys of 20 rows each in 1500 rows: none reaches 2 %, all reach 1 %
    assert hot_keys(df, "k", min_share=0.02) == []
    assert len(hot_keys(df, "k", min_share=0.01)) == 50
    assert hot_keys(spark.createDataFrame([], "k string"), "k") == []
    with pytest.raises(ValueError):
        hot_keys(df, "k", min_share=0)


_USERS = ["a@x.io", "b@x.io", "lab@x.io", "", None]


@pytest.mark.parametrize("seed", range(6))
def test_salted_gate_equals_plain_gate_on_random_rows(spark, seed):
    import random

    from sensorlake.operators.joins import join_consent_gate

    # made-up rows drawn at random: repeated rows, NULL keys and times, hot keys absent on either side
    rnd = random.Random(seed)
    readings = [(rnd.choice(_USERS), rnd.choice([None, *range(0, 40, 3)]), float(rnd.randrange(4)), 0.0, 0.0)
                for _ in range(rnd.randrange(0, 120))]
    customers = [(rnd.choice(_USERS), rnd.choice([None, 0, 5, 20])) for _ in range(rnd.randrange(0, 6))]
    hot = rnd.sample(["a@x.io", "lab@x.io", "ghost@x.io", ""], rnd.randrange(1, 4))
    salts = rnd.randrange(1, 9)
    r = spark.createDataFrame(readings, "user string, timestamp long, x double, y double, z double")
    c = spark.createDataFrame(customers, "email string, shareWithResearchAsOfDate long")
    plain = join_consent_gate(r, c)
    salted = join_consent_gate(r, c, hot_users=hot, salts=salts)
    assert _gate_rows(salted) == _gate_rows(plain)
