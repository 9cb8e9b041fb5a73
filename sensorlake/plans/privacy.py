"""Consent over time, and everything the lake holds about a person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.text import normalize_email, trim_serial
from sensorlake.operators.as_of import join_version_at
from sensorlake.operators.columns import normalise_customer_instants, normalise_customer_keys, normalise_reading, union_batches
from sensorlake.schemas import ACCELEROMETER_LANDING, CONSENT, CUSTOMER_LANDING, STEP_TRAINER_LANDING

EXPORT_COLUMNS = ["person", "feed", "shared_device", "line_id", *dict.fromkeys(
    [c for c in CUSTOMER_LANDING.fieldNames() if c != "ingest_date"]
    + [c for c in ACCELEROMETER_LANDING.fieldNames() if c != "ingest_date"]
    + ["sensorReadingTime", "distanceFromObject", "ingest_date"])]


def consent_as_of(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Readings that the customer version valid at their time allows.

    Unlike the zone tables, which apply a customer's newest consenting version
    to all their readings, each version counts for its own period: a
    withdrawal ends consent from then on, and a renewal starts it again.
    ``version_from`` and ``consent_from`` tell which version decided.
    """
    versions = normalise_customer_keys(normalise_customer_instants(customers)).select(
        F.col("email").alias("user"), F.col("lastUpdateDate").alias("version_from"), F.col(CONSENT).alias("consent_from"))
    judged = join_version_at(normalise_reading(readings), versions, "user", "timestamp", "version_from")
    return judged.where(F.col("version.consent_from") <= F.col("timestamp")).select(
        *ACCELEROMETER_LANDING.fieldNames(), "version.version_from", "version.consent_from")


def records_by_person(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """One row per person and record about them, over all feeds, with the record's columns as stored.

    Persons are the customers' normalised emails.  Step readings belong to
    everyone who registered their device; ``shared_device`` marks those of
    several persons, which need a look before they are handed out.  The feeds
    may have a ``line_id``.
    """
    mine = customers.withColumn("person", normalize_email("email")).where("person IS NOT NULL")
    persons = mine.select("person").distinct()
    phones = readings.withColumn("person", normalize_email("user")).join(persons, "person", "left_semi")

    registered = (mine.select("person", trim_serial("serialNumber").alias("__device"))
                  .where("__device IS NOT NULL").distinct())
    shared = registered.groupBy("__device").agg((F.count(F.lit(1)) > 1).alias("shared_device"))
    owners = registered.join(shared, "__device")
    trainers = steps.withColumn("__device", trim_serial("serialNumber")).join(owners, "__device").drop("__device")

    parts = [df.withColumn("feed", F.lit(feed)) for feed, df in
             (("customer", mine), ("accelerometer", phones), ("step_trainer", trainers))]
    out = union_batches(parts).withColumn("shared_device", F.coalesce("shared_device", F.lit(False)))
    return out.select(*[F.col(c) if c in out.columns else F.lit(None).cast("bigint").alias(c) for c in EXPORT_COLUMNS])
