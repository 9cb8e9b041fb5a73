"""A hand-sized lake where every rule of both profiles shows up in the result.

All rows here are made up for the test.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.plans import zones
from sensorlake.plans.reports import blank_consent_count

T = 1_700_000_000_000


@pytest.fixture(scope="module")
def hand(spark):
    def cust(name, email, serial, upd, consent):
        return (name, email, None, None, serial, None, upd, consent, None, None, "2024-01-01")

    customers = spark.createDataFrame([
        cust("c1", " A@Example.com ", "S1", T + 1, T + 100),   # older version, dirty key
        cust("c2", "a@example.com", "S1", T + 2, T + 200),     # latest version
        cust("c3", "b@example.com", "S2", T + 1, 0),           # zero consent
        cust("c4", "c@example.com", "S3", T + 1, None),        # no consent
        cust("c5", "d@example.com", "S4", T + 1, T + 100),     # consent given
        cust("c6", "d@example.com", "S4", T + 2, None),        # consent later removed
        cust("c7", "e@example.com", "S5", T + 1, T + 100),     # no readings
        cust("c8", None, "S6", T + 1, T + 100),                # NULL key
        cust("c9", None, "S7", T + 2, T + 100),                # NULL key, newer
    ], schemas.CUSTOMER_LANDING)
    readings = spark.createDataFrame([
        ("a@example.com", T + 150, 1.0, 0.0, 0.0, "2024-01-01"),
        ("A@EXAMPLE.COM ", T + 200, 2.0, 0.0, 0.0, "2024-01-01"),
        ("b@example.com", T + 200, 3.0, 0.0, 0.0, "2024-01-01"),
        ("c@example.com", T + 200, 4.0, 0.0, 0.0, "2024-01-01"),
        ("d@example.com", T + 300, 5.0, 0.0, 0.0, "2024-01-01"),
        ("d@example.com", T + 300, 5.0, 0.0, 0.0, "2024-01-01"),
        (None, T + 200, 7.0, 0.0, 0.0, "2024-01-01"),
        ("z@example.com", T + 200, 8.0, 0.0, 0.0, "2024-01-01"),
    ], schemas.ACCELEROMETER_LANDING)
    steps = spark.createDataFrame([
        (T + 150, "S1", 10, "2024-01-01"), (T + 200, "S1", 20, "2024-01-01"), (T + 200, "S1", 20, "2024-01-01"),
        (T + 200, " S1 ", 20, "2024-01-01"), (T + 200, "S2", 30, "2024-01-01"), (T + 200, "S3", 40, "2024-01-01"),
        (T + 300, "S4", 50, "2024-01-01"), (T + 301, "S4", 60, "2024-01-01"),
    ], schemas.STEP_TRAINER_LANDING)
    return customers, readings, steps


def names(df):
    return sorted(r["customerName"] for r in df.collect())


def xs(df):
    return sorted(r["x"] for r in df.collect())


def test_blank_consent(hand):
    customers, _, _ = hand
    assert blank_consent_count(customers).first()["n_rows"] == 3


def test_gated_profile(hand):
    g = zones.GatedChain(*hand)
    assert names(g.customers_trusted) == ["c2", "c3", "c5", "c7", "c9"]
    assert xs(g.readings_trusted) == [2.0, 3.0, 5.0, 5.0]
    assert g.steps_trusted.count() == 7
    assert names(g.customers_curated) == ["c2", "c3", "c5"]
    assert sorted(r["distanceFromObject"] for r in g.steps_curated.collect()) == [10, 20, 30, 50, 60]
    feats = Counter((r["x"], r["distanceFromObject"]) for r in g.features.collect())
    assert feats == Counter({(2.0, 20): 2, (3.0, 30): 1, (5.0, 50): 2})
    assert g.features.columns == list(schemas.FEATURE_COLUMNS)


def test_basic_profile(hand):
    b = zones.BasicChain(*hand)
    assert names(b.customers) == ["c1", "c2", "c5", "c7", "c8", "c9"]
    assert xs(b.readings) == [1.0, 2.0, 5.0, 5.0]
    assert xs(b.gated_pairs) == [1.0, 2.0, 2.0, 5.0, 5.0]
    assert b.steps.count() == 7
    assert names(b.curated) == ["c1", "c2", "c5"]
    assert sorted(r["distanceFromObject"] for r in b.curated_steps.collect()) == [10, 20, 50, 60]
    feats = Counter((r["x"], r["distanceFromObject"]) for r in b.features.collect())
    assert feats == Counter({(1.0, 10): 2, (2.0, 20): 2, (5.0, 50): 2})


def test_trusted_invariants(hand):
    g = zones.GatedChain(*hand)
    emails = [r["email"] for r in g.customers_trusted.collect()]
    assert len(emails) == len(set(emails))
    gated = g.readings_trusted.alias("r").join(
        g.customers_trusted.alias("c"), F.col("r.user") == F.col("c.email"))
    assert gated.where(F.col("r.timestamp") < F.col("c.shareWithResearchAsOfDate")).count() == 0


def test_consent_gate_needs_consent_column(hand):
    customers, readings, _ = hand
    trusted = zones.customer_trusted(customers).drop(schemas.CONSENT)
    with pytest.raises(ValueError, match="consent"):
        zones.accelerometer_trusted(readings, trusted)


def test_results_do_not_depend_on_input_partitioning(spark, sf001):
    from sensorlake.sources.tables import Landing
    from tests.compare import bag

    land = Landing(spark, sf001)

    def chains(n):
        c, r, s = (land.customers.repartition(n), land.accelerometer.repartition(n), land.steps.repartition(n))
        return zones.GatedChain(c, r, s), zones.BasicChain(c, r, s)

    (g1, b1), (g2, b2) = chains(1), chains(7)
    for a, b in [(g1.customers_trusted, g2.customers_trusted), (g1.steps_trusted, g2.steps_trusted),
                 (g1.customers_curated, g2.customers_curated), (g1.steps_curated, g2.steps_curated),
                 (g1.features, g2.features), (b1.features, b2.features), (b1.steps, b2.steps)]:
        assert bag(tuple(r) for r in a.collect()) == bag(tuple(r) for r in b.collect())
