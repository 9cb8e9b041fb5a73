"""Plan shapes: built-in expressions only, no Cartesian products, semi joins, pruned scans."""

from __future__ import annotations

import pytest

from sensorlake.jobs import audits, raw, zones
from sensorlake.plans import zones as zone_plans
from sensorlake.sources.tables import Landing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def chain(spark, sf001):
    land = Landing(spark, sf001)
    return zone_plans.GatedChain(land.customers, land.accelerometer, land.steps)


def test_no_python_and_no_cartesian_in_core_plans(chain):
    for df in (chain.customers_trusted, chain.readings_trusted, chain.steps_trusted, chain.customers_curated,
               chain.steps_curated, chain.features):
        plan = _plan(df)
        assert "Python" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_membership_tests_are_semi_joins(chain):
    assert "LeftSemi" in _plan(chain.customers_curated)
    assert "LeftSemi" in _plan(chain.steps_curated)


def test_top1_is_a_partial_aggregate(chain):
    plan = chain.customers_trusted._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert "partial_max" in plan


def test_feature_scan_reads_only_needed_columns(spark, sf001):
    df = zones.machine_learning_curated(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan


def test_filters_reach_landing_scans(spark, sf001):
    df = audits.consent_nonzero_customers(spark, sf001)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(shareWithResearchAsOfDate), Not(EqualTo(shareWithResearchAsOfDate,0))]" in plan


def test_raw_line_parsing_stays_on_the_jvm(spark, sf001):
    for df in (raw.accelerometer_lines_typed(spark, sf001), raw.landing_quarantine(spark, sf001)):
        assert "Python" not in _plan(df)


def test_salted_gate_shuffles_on_key_and_salt(spark):
    from sensorlake.operators.joins import join_consent_gate

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # made-up rows: only the plan shape is checked
        r = spark.createDataFrame([("lab@x.io", 5, 1.0, 1.0, 1.0)], "user string, timestamp long, x double, y double, z double")
        c = spark.createDataFrame([("lab@x.io", 1)], "email string, shareWithResearchAsOfDate long")
        q = join_consent_gate(r, c, hot_users=["lab@x.io"], salts=8)
        plan = _plan(q)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan and "Python" not in plan
    assert "__salt" in plan and "xxhash64" in plan
    # the customer side alone is repeated per salt; the readings are never exploded
    assert plan.count("Generate explode") == 1
    assert "email" in plan.split("Generate explode")[1].split("\n")[0]
