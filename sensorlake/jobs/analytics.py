"""Analytic jobs: sketch-based estimates and household linkage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.instants import epoch_millis, utc_date_text
from sensorlake.functions.text import normalize_email, trim_serial
from sensorlake.operators.components import connected_components, star_edges
from sensorlake.operators.sketches import approx_distinct_per_group, approx_quantiles_per_group
from sensorlake.sources.tables import Landing


def approx_daily_active_users(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimated distinct accelerometer users per UTC reading day (HyperLogLog++, ~1% error)."""
    r = Landing(spark, landing_dir).accelerometer
    days = r.select(utc_date_text(epoch_millis(F.col("timestamp"))).alias("reading_date"),
                    normalize_email(F.col("user")).alias("user")).where(F.col("reading_date").isNotNull())
    return approx_distinct_per_group(days, "reading_date", "user", "n_users_est")


def approx_distance_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per trimmed serial: exact count and approximate median and 90th percentile of distance."""
    s = Landing(spark, landing_dir).steps
    d = s.select(trim_serial(F.col("serialNumber")).alias("serialNumber"), "distanceFromObject") \
        .where(F.col("serialNumber").isNotNull())
    return approx_quantiles_per_group(d, "serialNumber", "distanceFromObject", {"p50": 0.5, "p90": 0.9})


def households(customers: DataFrame) -> DataFrame:
    """Emails linked by a shared trimmed serial or identical phone text, transitively.

    One row per distinct normalised email: the household (smallest email of
    its group) and the number of members.
    """
    c = customers.select(normalize_email(F.col("email")).alias("node"),
                         trim_serial(F.col("serialNumber")).alias("serial"), F.col("phone"))
    c = c.where(F.col("node").isNotNull())
    memberships = (c.select("node", F.concat(F.lit("s:"), F.col("serial")).alias("value"))
                   .unionByName(c.where(F.col("phone") != F.lit(""))
                                .select("node", F.concat(F.lit("p:"), F.col("phone")).alias("value"))))
    nodes = c.select("node").distinct()
    comp = connected_components(nodes, star_edges(memberships))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("n_members"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("email"), F.col("component").alias("household"), "n_members")


def household_components(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Households of customer emails linked by shared devices or phones."""
    return households(Landing(spark, landing_dir).customers)
