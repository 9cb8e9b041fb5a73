"""Declared schemas of the landing feeds and the zone tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Landing feeds, in their declared column order.  ``ingest_date`` is the
# landing partition ('YYYY-MM-DD') and stays a string.
CUSTOMER_LANDING = _struct(
    ("customerName", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("birthDay", StringType()),
    ("serialNumber", StringType()),
    ("registrationDate", LongType()),
    ("lastUpdateDate", LongType()),
    ("shareWithResearchAsOfDate", LongType()),
    ("shareWithPublicAsOfDate", LongType()),
    ("shareWithFriendsAsOfDate", LongType()),
    ("ingest_date", StringType()),
)

ACCELEROMETER_LANDING = _struct(
    ("user", StringType()),
    ("timestamp", LongType()),
    ("x", DoubleType()),
    ("y", DoubleType()),
    ("z", DoubleType()),
    ("ingest_date", StringType()),
)

STEP_TRAINER_LANDING = _struct(
    ("sensorReadingTime", LongType()),
    ("serialNumber", StringType()),
    ("distanceFromObject", IntegerType()),
    ("ingest_date", StringType()),
)

LANDING_LINES = _struct(
    ("line_id", LongType()),
    ("feed", StringType()),
    ("ingest_date", StringType()),
    ("file_name", StringType()),
    ("line_no", IntegerType()),
    ("value", StringType()),
)

COUNT_TARGETS = _struct(
    ("zone", StringType()),
    ("metric", StringType()),
    ("n_rows", LongType()),
)

LANDING_SCHEMAS = {
    "customer_landing": CUSTOMER_LANDING,
    "accelerometer_landing": ACCELEROMETER_LANDING,
    "step_trainer_landing": STEP_TRAINER_LANDING,
    "landing_lines": LANDING_LINES,
    "count_targets": COUNT_TARGETS,
}

# The five instant columns of a customer record, all epoch milliseconds once
# normalised.
CUSTOMER_INSTANTS = (
    "registrationDate",
    "lastUpdateDate",
    "shareWithResearchAsOfDate",
    "shareWithPublicAsOfDate",
    "shareWithFriendsAsOfDate",
)

CONSENT = "shareWithResearchAsOfDate"

# Personal columns removed before data leaves the curated customer table.
PII_COLUMNS = ("customerName", "email", "phone")

# The feature table, exactly these six columns in this order.
FEATURE_COLUMNS = ("timestamp", "x", "y", "z", "distanceFromObject", "serialNumber")

CUSTOMER_TRUSTED = StructType(
    CUSTOMER_LANDING.fields + [StructField("email_bucket", StringType(), True)]
)

FEATURES = _struct(
    ("timestamp", LongType()),
    ("x", DoubleType()),
    ("y", DoubleType()),
    ("z", DoubleType()),
    ("distanceFromObject", IntegerType()),
    ("serialNumber", StringType()),
)

ZONE_COUNT = _struct(("zone", StringType()), ("metric", StringType()), ("n_rows", LongType()))

CHECK_RESULT = _struct(("check", StringType()), ("passed", BooleanType()), ("n_violations", LongType()))
