"""Approximate and graph jobs, checked against exact and brute-force answers."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from sensorlake.jobs import analytics


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_daily_active_users_within_five_percent(spark, folder):
    import duckdb

    exact = dict(duckdb.sql(f"""
        SELECT CAST(CAST(epoch_ms(CASE WHEN "timestamp" > 1000000000000 THEN "timestamp" ELSE "timestamp" * 1000 END)
                    AS DATE) AS VARCHAR) d, count(DISTINCT lower(trim("user", ' ')))
        FROM '{folder}/accelerometer_landing.parquet' WHERE "timestamp" IS NOT NULL GROUP BY 1""").fetchall())
    got = {r["reading_date"]: r["n_users_est"] for r in analytics.approx_daily_active_users(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_distance_quantiles_rank_bound(spark, folder):
    values = defaultdict(list)
    for r in pq.read_table(f"{folder}/step_trainer_landing.parquet").to_pylist():
        if r["serialNumber"] is not None and r["distanceFromObject"] is not None:
            values[r["serialNumber"].strip(" ")].append(r["distanceFromObject"])
    got = {r["serialNumber"]: r for r in analytics.approx_distance_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for serial, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[serial]
        assert row["n_values"] == n
        slack = max(1.0, 0.01 * n)
        for p, name in ((0.5, "p50"), (0.9, "p90")):
            v = row[name]
            lo = sum(1 for x in vs if x < v) + 1
            hi = sum(1 for x in vs if x <= v)
            target = p * n
            assert lo - slack <= target <= hi + slack, (serial, name, v, lo, hi, target)


def _households_brute_force(rows):
    parent: dict[str, str] = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_value: dict[tuple, str] = {}
    for r in rows:
        if r["email"] is None:
            continue
        e = r["email"].strip(" ").lower()
        parent.setdefault(e, e)
        keys = []
        if r["serialNumber"] is not None:
            keys.append(("s", r["serialNumber"].strip(" ")))
        if r["phone"] is not None and r["phone"] != "":
            keys.append(("p", r["phone"]))
        for k in keys:
            if k in by_value:
                union(e, by_value[k])
            else:
                by_value[k] = e
    groups = defaultdict(list)
    for e in parent:
        groups[find(e)].append(e)
    return {e: (min(g), len(g)) for g in groups.values() for e in g}


def test_households_match_union_find(spark, folder):
    rows = pq.read_table(f"{folder}/customer_landing.parquet").to_pylist()
    want = _households_brute_force(rows)
    got = {r["email"]: (r["household"], r["n_members"]) for r in analytics.household_components(spark, folder).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    from sensorlake.operators.components import connected_components

    # a made-up path graph 0-1-2-...-199 plus an isolated node
    n = 200
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(n + 1)], "node string")
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n - 1)], "src string, dst string")
    comp = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert all(comp[f"n{i:04d}"] == "n0000" for i in range(n))
    assert comp[f"n{n:04d}"] == f"n{n:04d}"
