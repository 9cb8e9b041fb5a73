"""How each delivery changes the feature table.

Deliveries only add landing rows.  A phone reading and the first arrived step
reading of a device and time therefore stay for good, and only a customer's
trusted version can be replaced, by a newer one.  So each pair of readings is
in the feature table from the delivery that completes it until the delivery
that replaces its customer version.  Adding up these beginnings and ends gives
the changes of all deliveries in one pass, without building any table twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.instants import epoch_millis
from sensorlake.functions.text import trim_serial
from sensorlake.operators.columns import normalise_customer_instants, normalise_customer_keys, normalise_reading
from sensorlake.operators.consent import filter_consent_present
from sensorlake.schemas import CONSENT, FEATURE_COLUMNS


def trusted_periods(customers: DataFrame) -> DataFrame:
    """(email, serialNumber, consent, begins, ends): which version is trusted from which delivery until which.

    The newest consenting version counts.  Of equally new ones the first
    delivered stays, then the one with the smallest consent and serial.
    """
    df = filter_consent_present(normalise_customer_keys(normalise_customer_instants(customers))).where("email IS NOT NULL")
    age = F.coalesce(F.col("lastUpdateDate"), F.lit(-(2**63)))
    best = df.groupBy("email", "ingest_date", age.alias("age")).agg(
        F.min(F.struct(F.col(CONSENT).alias("consent"), "serialNumber")).alias("version"))
    by_delivery = Window.partitionBy("email").orderBy("ingest_date")
    newest = best.groupBy("email", "ingest_date").agg(F.max_by("version", "age").alias("version"), F.max("age").alias("age"))
    before = F.max("age").over(by_delivery.rowsBetween(Window.unboundedPreceding, -1))
    newest = newest.withColumn("before", before).where(F.col("before").isNull() | (F.col("age") > F.col("before")))
    return newest.select("email", trim_serial("version.serialNumber").alias("serialNumber"), "version.consent",
                         F.col("ingest_date").alias("begins"), F.lead("ingest_date").over(by_delivery).alias("ends"))


def feature_changes(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Per delivery and feature row, how many times more (or fewer) the feature table holds it than before."""
    arrived = (steps.withColumn("timestamp", epoch_millis("sensorReadingTime")).groupBy("serialNumber", "timestamp")
               .agg(F.min(F.struct("ingest_date", "distanceFromObject")).alias("first"))
               .select(trim_serial("serialNumber").alias("serialNumber"), "timestamp", "first.distanceFromObject",
                       F.col("first.ingest_date").alias("step_date")))
    owned = arrived.join(trusted_periods(customers), "serialNumber").withColumnRenamed("email", "user")
    pairs = (normalise_reading(readings).join(owned, ["user", "timestamp"]).where("timestamp >= consent")
             .withColumn("begins", F.greatest("ingest_date", "step_date", "begins"))
             .where("ends IS NULL OR begins < ends"))
    turns = F.array(F.struct(F.col("begins").alias("day"), F.lit(1).alias("n")),
                    F.struct(F.col("ends").alias("day"), F.lit(-1).alias("n")))
    return (pairs.select(*FEATURE_COLUMNS, F.inline(turns)).where("day IS NOT NULL")
            .groupBy(F.col("day").alias("ingest_date"), *FEATURE_COLUMNS).agg(F.sum("n").alias("n_change"))
            .where("n_change <> 0"))


def features_after(changes: DataFrame, ingest_date: str | None = None) -> DataFrame:
    """The feature table after a delivery (by default the last), as distinct rows with ``n_rows``."""
    upto = changes if ingest_date is None else changes.where(F.col("ingest_date") <= ingest_date)
    return upto.groupBy(*FEATURE_COLUMNS).agg(F.sum("n_change").alias("n_rows")).where("n_rows <> 0")
