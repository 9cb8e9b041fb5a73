"""Consent over time, access exports, unknown senders, rolling users, feature changes and the distance model."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.jobs import devices, features, people
from sensorlake.plans import devices as device_plans
from sensorlake.plans import distance_model, feature_changes, privacy, senders, zones
from tests.compare import assert_same, bag, sql_rows

DAY = 86_400_000
T = 1_700_000_000_000


@pytest.mark.parametrize("name,job,sql", [
    ("consent_as_of_gate", people.consent_as_of_gate, people.CONSENT_AS_OF_GATE_SQL),
    ("device_clock_offset", devices.device_clock_offset, devices.DEVICE_CLOCK_OFFSET_SQL),
], ids=lambda x: x if isinstance(x, str) and len(x) < 30 else "")
@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data, name, job, sql):
    from tests.conftest import data_root

    assert_same(job(spark, f"{data_root()}/{data}"), f"{data_root()}/{data}", sql)


def customers(spark, rows):
    """Landing customers from (email, serial, lastUpdateDate, consent, ingest_date)."""
    full = [("n", e, None, None, s, None, u, c, None, None, d) for e, s, u, c, d in rows]
    return spark.createDataFrame(full, schemas.CUSTOMER_LANDING)


def readings(spark, rows):
    return spark.createDataFrame([(u, t, 1.0, 2.0, 3.0, d) for u, t, d in rows], schemas.ACCELEROMETER_LANDING)


def test_consent_counts_for_the_period_of_its_version(spark):
    rng = random.Random(5)
    versions = [(e, "s", T + rng.randrange(0, 40 * DAY), rng.choice([None, 0, T, T + 10 * DAY]), "d") for e in "ab" for _ in range(9)]
    versions += [("a", "s", None, T, "d"), (None, "s", T, 0, "d")]
    times = [(rng.choice([" A", "b", "c", None]), T + rng.randrange(-DAY, 50 * DAY), "d") for _ in range(400)]
    times += [("a", v[2], "d") for v in versions[:9]] + [("a", None, "d"), ("b", 2**63 - 1, "d")]
    want = Counter()
    for user, t, _ in times:
        key = (user or "").strip(" ").lower()
        valid = [v for v in versions if v[0] == key and t is not None and (v[2] is None or v[2] <= t)]
        if valid:
            version = max(valid, key=lambda v: v[2] or 0)
            if version[3] is not None and version[3] <= t:
                want[key, t, version[2], version[3]] += 1
    got = privacy.consent_as_of(readings(spark, times), customers(spark, versions))
    assert Counter((r["user"], r["timestamp"], r["version_from"], r["consent_from"]) for r in got.collect()) == want


def test_planted_clock_offsets_are_found(spark):
    rng = random.Random(2)
    owners = spark.createDataFrame([("a", " S"), ("b", "R"), ("c", "Q")], "email string, serialNumber string")
    phone = {u: [T + rng.randrange(0, DAY) for _ in range(300)] for u in "abc"}
    steps = [(t - 3_217, "S", 1, "d") for t in phone["a"][:200]] + [(t + 60_000, "R", 1, "d") for t in phone["b"][:50]]
    steps += [(T - DAY, "Q", 1, "d"), (None, "S", 1, "d"), (-(2**63), "S", 1, "d"), (2**63 - 1, "S", 1, "d")]
    rows = [(u, t, "d") for u, times in phone.items() for t in times] + [("a", 2**63 - 1, "d"), ("a", phone["a"][0], "d")]
    found = device_plans.device_clock_offsets(spark.createDataFrame(steps, schemas.STEP_TRAINER_LANDING), owners,
                                              readings(spark, rows)).collect()
    got = {r["serialNumber"]: tuple(r)[1:] for r in found}
    assert set(got) == {"S", "R"} and got["S"][0] == 3_217 and got["R"][0] == -60_000
    assert got["S"][1] >= 200 and got["S"][3] == 203 and got["S"][2] >= 1


def test_votes_for_a_clock_offset_are_counted_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(device_plans, "ROWS_PER_TASK", 5, raising=False)
    steps = spark.createDataFrame([(T + i, "S", 1, "d") for i in range(30)], schemas.STEP_TRAINER_LANDING)
    found = device_plans.device_clock_offsets(steps, spark.createDataFrame([("a", "S")], "email string, serialNumber string"),
                                              readings(spark, [("a", T + i + 7, "d") for i in range(30)]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 13), REPARTITION_BY_NUM") == 2 and "SortAggregate" not in plan  # 60 readings, 5 for each task
    assert [tuple(r) for r in found.collect()] == [("S", 7, 30, 23, 30)]


def test_everything_about_a_person_is_exported_once(spark):
    feeds = (customers(spark, [(" A@x", "S ", 1, None, "d"), ("b@x", "S", 1, None, "d"), ("b@x", "R", 2, None, "d"), (None, "R", 1, 1, "d")]),
             readings(spark, [("a@X", 1, "d"), ("a@x", 1, "d"), ("nobody", 1, "d"), (None, 1, "d")]),
             spark.createDataFrame([(1, " S", 5, "d"), (2, "R", 5, "d"), (3, "T", 5, "d"), (4, None, 5, "d")], schemas.STEP_TRAINER_LANDING))
    got = privacy.records_by_person(*feeds)
    assert got.columns == privacy.EXPORT_COLUMNS
    rows = Counter((r["person"], r["feed"], r["shared_device"], r["sensorReadingTime"], r["email"]) for r in got.collect())
    assert rows == {("a@x", "customer", False, None, " A@x"): 1, ("b@x", "customer", False, None, "b@x"): 2,
                    ("a@x", "accelerometer", False, None, None): 2, ("a@x", "step_trainer", True, 1, None): 1,
                    ("b@x", "step_trainer", True, 1, None): 1, ("b@x", "step_trainer", False, 2, None): 1}


def test_export_can_be_read_for_one_person(spark, sf001):
    export = people.subject_access_export(spark, sf001)
    assert export.columns == privacy.EXPORT_COLUMNS
    per_person = {r["person"]: r["count"] for r in export.groupBy("person").count().collect()}
    person = max(per_person, key=per_person.get)
    assert people.subject_access_export(spark, sf001, f" {person.upper()} ").count() == per_person[person]
    _, emails = sql_rows(sf001, "SELECT count(*) FROM customer_landing WHERE email IS NOT NULL")
    assert export.where("feed = 'customer' AND line_id IS NULL").count() == emails[0][0]


def within_one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_misspelt_senders_equal_brute_force(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abé@", k=rng.randint(0, 5)))
    emails, users = {word() for _ in range(60)}, [word() for _ in range(150)]
    got = senders.misspelt_senders(readings(spark, [(u, 1, "d") for u in [*users, None]]),
                                   customers(spark, [(e.upper(), "s", 1, 1, "d") for e in [*emails, *emails]] + [(None, "s", 1, 1, "d")]))
    want = {}
    for user in set(users) - emails:
        near = [e for e in emails if within_one_edit(user, e)]
        want |= {(user, e): (users.count(user), len(near)) for e in near}
    assert want and {(r["user"], r["email"]): (r["n_readings"], r["n_candidates"]) for r in got.collect()} == want


def test_customer_emails_do_not_pass_through_the_driver(spark):
    got = senders.misspelt_senders(readings(spark, [("anna@x", 1, "d")]), customers(spark, [("ana@x", "s", 1, 1, "d")]))
    assert [tuple(r) for r in got.collect()] == [("anna@x", "ana@x", 1, 1)]
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()  # the plan as it was run


def test_rolling_users_read_new_deliveries_only(spark, tmp_path):
    rng = random.Random(9)
    folder = str(tmp_path / "landing")
    rows = [(f"U{rng.randrange(900)} ", T + rng.randrange(0, 60) * DAY, rng.choice(["2024-01-01", "2024-01-02"])) for _ in range(4000)]
    rows += [(None, T + 70 * DAY, "2024-01-02"), ("u1", 2**62, "2024-01-02"), ("u1", None, "2024-01-02")]
    found = []
    for day in ("2024-01-01", "2024-01-02"):  # the second folder no longer has the first delivery
        readings(spark, [r for r in rows if r[2] == day]).write.mode("overwrite").parquet(f"{folder}/accelerometer_landing.parquet")
        found.append(people.rolling_active_users(spark, folder).collect())
    days: dict[int, set] = {}
    for user, t, _ in rows:
        if t is not None and t < 2**62:
            days.setdefault((t - T) // DAY, set()).update([user] if user else [])
    got = {r["reading_date"]: (r["users_7d_est"], r["users_28d_est"]) for r in found[1]}
    assert len(got) == len(days)
    for day, (_, estimates) in zip(sorted(days), sorted(got.items())):
        for length, estimate in zip((7, 28), estimates):
            exact = len(set().union(*(days.get(day - i, set()) for i in range(length))))
            assert abs(estimate - exact) <= 0.05 * exact


def test_feature_changes_equal_rebuilds(spark):
    rng = random.Random(8)
    dates = [f"2024-01-0{i}" for i in range(1, 6)]
    version = iter(range(1, 1000))
    people_ = [(rng.choice(["a", " B", "c", None]), rng.choice(["S", "S ", "R", None]), T + rng.choice([-1, 1]) * next(version),
                rng.choice([None, 0, T + 5, T + 30]), rng.choice(dates)) for _ in range(25)]
    phone = [(rng.choice(["A", "b ", "c", "x"]), T + rng.randrange(60), rng.choice(dates)) for _ in range(400)]
    steps = [(T + rng.randrange(60), rng.choice(["S", " S", "R"]), None, rng.choice(dates)) for _ in range(150)]
    tables = [customers(spark, people_), readings(spark, phone), spark.createDataFrame(steps, schemas.STEP_TRAINER_LANDING)]
    changes = feature_changes.feature_changes(*tables).cache()
    assert changes.where("n_change < 0").count() > 0
    for day in dates:
        chain = zones.GatedChain(*(t.where(F.col("ingest_date") <= day) for t in tables))
        want = bag(tuple(r) for r in chain.features.collect())
        got = {tuple(r)[:6]: r["n_rows"] for r in feature_changes.features_after(changes, day).collect()}
        assert got == want


def test_feature_table_delta_adds_up_to_the_feature_table(spark, sf001):
    from sensorlake.jobs import zones as zone_jobs

    changes = features.feature_table_delta(spark, sf001)
    assert changes.columns == ["ingest_date", *schemas.FEATURE_COLUMNS, "n_change"]
    keys = lambda df: df.select("timestamp", "x", "serialNumber").distinct()  # distances may differ among ties
    now, whole = feature_changes.features_after(changes), zone_jobs.machine_learning_curated(spark, sf001)
    assert keys(now).count() > 0 and now.agg(F.sum("n_rows")).first()[0] == whole.count()


def test_distance_model_learns_from_other_devices(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(0, 5, (1200, 3))
    x[::40, 1] = np.nan
    device = rng.integers(0, 12, 1200)
    linear = 100 + 7 * x[:, 0] - 3 * np.nan_to_num(x[:, 1]) + 40 * x[:, 2]
    rows = [(int(i), *(None if np.isnan(v) else float(v) for v in x[i]), int(round(linear[i])), f"D{device[i]}") for i in range(1200)]
    rows += [(0, 1e300, float("inf"), 0.0, None, "D1"), (0, 0.0, 0.0, 0.0, None, "silent")]
    frame = spark.createDataFrame(rows, schemas.FEATURES)
    sums = distance_model.regression_sums(frame)
    got = {r["serialNumber"]: r for r in distance_model.errors_on_new_devices(frame, sums).collect()}
    assert len(got) == 13 and (got["silent"]["model_error"], got["silent"]["n_rows"]) == (None, 1)
    assert all(r["model_error"] < 0.1 * r["baseline_error"] for s, r in got.items() if s != "silent")
    y = np.round(linear)
    baseline = np.abs(y[device == 1] - y[device != 1].mean()).mean()
    assert got["D1"]["baseline_error"] == pytest.approx(baseline) and got["D1"]["n_rows"] == (device == 1).sum() + 1
    weights = distance_model.model_for_new_devices(sums).first()
    assert [round(weights[k]) for k in ("intercept", "x", "y", "z")] == [100, 7, -3, 40]
    none = frame.where("distanceFromObject IS NULL")
    assert distance_model.model_for_new_devices(distance_model.regression_sums(none)).count() == 0


def test_distance_model_job_writes_its_model(spark, sf001):
    got = features.distance_model_new_devices(spark, sf001)
    assert got.columns == ["serialNumber", "n_rows", "model_error", "baseline_error"] and got.count() > 0
