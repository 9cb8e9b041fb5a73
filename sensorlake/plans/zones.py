"""Zone pipelines as lazy DataFrame plans.

Two rule profiles share the operators:

``gated`` (the deployed rules, the default)
    any consent instant counts, zero included; instants are normalised to
    milliseconds; the newest consenting version per email is kept; readings
    before consent are dropped; curated customers are distinct; serials are
    trimmed at the curated stage; the feature table reads trusted steps.

``basic`` (the stricter rules)
    only a real consent (neither NULL nor zero) counts; values are compared as
    stored, without unit conversion; every customer version is kept, so
    versions multiply feature rows; readings are not time-gated (the gated
    pairs are only counted); serials are compared untrimmed; the feature
    table reads curated steps.

The order of steps is part of the semantics: consent is filtered *before* the
newest version is chosen, so an older consenting version beats a newer one
without consent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.instants import epoch_millis
from sensorlake.functions.text import email_bucket, normalize_email, trim_serial
from sensorlake.operators.columns import (
    align_time_column,
    apply_if_present,
    normalise_customer_instants,
    normalise_customer_keys,
    normalise_reading,
)
from sensorlake.operators.consent import filter_consent_nonzero, filter_consent_present
from sensorlake.operators.dedupe import dedupe_by_key, distinct_rows, latest_per_key
from sensorlake.operators.joins import (
    join_consent_gate,
    semi_owners_with_readings,
    semi_readings_by_device,
    semi_readings_by_owner,
)
from sensorlake.schemas import CONSENT, CUSTOMER_LANDING, STEP_TRAINER_LANDING

STEP_KEY = ["serialNumber", "sensorReadingTime"]


# --------------------------------------------------------------------------
# deployed ("gated") rules
# --------------------------------------------------------------------------

def customer_latest_version(landing: DataFrame) -> DataFrame:
    """Newest version per normalised email, regardless of consent."""
    df = normalise_customer_keys(normalise_customer_instants(landing))
    return latest_per_key(df, ["email"], "lastUpdateDate")


def customer_trusted(landing: DataFrame, converted: bool = False) -> DataFrame:
    """Latest consenting version per normalised email, plus ``email_bucket``.

    Instants and email are normalised, rows without consent are dropped (zero
    is kept), *then* the newest version per email is chosen.  NULL emails form
    one group.  ``converted`` says that instants are in milliseconds already.
    """
    df = normalise_customer_keys(landing if converted else normalise_customer_instants(landing))
    df = filter_consent_present(df)
    df = latest_per_key(df, ["email"], "lastUpdateDate")
    return df.withColumn("email_bucket", email_bucket(F.col("email")))


def accelerometer_trusted(landing: DataFrame, customers_trusted: DataFrame,
                          hot_users: Sequence[str] = (), converted: bool = False,
                          attach: Sequence[str] = ()) -> DataFrame:
    """Readings of trusted customers taken at or after that customer's consent.

    ``timeStamp`` is accepted for ``timestamp``; user and time are normalised.
    Zero consent passes every reading; repeated readings are all kept.  The
    trusted emails are unique, so each reading appears at most once.
    Readings of ``hot_users`` (normalised emails) are spread over several
    tasks; streams use this, since they get no adaptive skew handling.
    ``converted`` says that times are in milliseconds already, and ``attach``
    names columns of the customer to add.
    """
    readings = apply_if_present(landing, {"user": normalize_email}) if converted else normalise_reading(landing)
    customers = apply_if_present(customers_trusted, {"email": normalize_email})
    return join_consent_gate(readings, customers, hot_users=hot_users, attach=attach)


def step_trainer_trusted(landing: DataFrame, converted: bool = False) -> DataFrame:
    """Steps with time in ms, one row per stored (serial, time); no consent filter, no trim.

    ``converted`` says that times are in milliseconds already.
    """
    df = landing if converted else apply_if_present(landing, {"sensorReadingTime": epoch_millis})
    return dedupe_by_key(df, STEP_KEY)


def customer_curated(customers_trusted: DataFrame, readings_trusted: DataFrame) -> DataFrame:
    """Distinct trusted customers with at least one gated reading; customer columns only."""
    customers = apply_if_present(customers_trusted, {"email": normalize_email})
    readings = apply_if_present(readings_trusted, {"user": normalize_email})
    return distinct_rows(semi_owners_with_readings(customers, readings))


def step_trainer_curated(steps_trusted: DataFrame, customers_curated: DataFrame) -> DataFrame:
    """Trimmed-serial steps of curated customers' devices, one row per (serial, time).

    Repeats go first: the join by serial then has a shuffle of its own, in
    which a busy device can be split.
    """
    steps = apply_if_present(steps_trusted, {"serialNumber": trim_serial})
    customers = apply_if_present(customers_curated, {"serialNumber": trim_serial})
    return semi_readings_by_device(dedupe_by_key(steps, STEP_KEY), customers)


def machine_learning_curated(steps_trusted: DataFrame, readings_trusted: DataFrame,
                             customers_curated: DataFrame) -> DataFrame:
    """Feature table: each gated reading of a curated customer paired with that
    customer's device reading at the same millisecond.

    Bag semantics throughout: repeated readings, customers sharing a device
    and step rows whose serials differ only in padding all multiply rows.
    Output is exactly ``timestamp, x, y, z, distanceFromObject, serialNumber``,
    with the customer's trimmed serial; no personal column survives.

    Device readings are first tagged with their curated owners (by trimmed
    serial), and the readings are then joined once on (user, millisecond):
    the largest table is shuffled a single time, on a key that spreads even
    the busiest sender over many tasks.
    """
    owners = customers_curated.select(
        normalize_email(F.col("email")).alias("email"),
        trim_serial(F.col("serialNumber")).alias("serialNumber"),
    )
    devices = align_time_column(steps_trusted).select(
        trim_serial(F.col("serialNumber")).alias("serialNumber"), "timestamp", "distanceFromObject")
    owned_steps = devices.join(owners, "serialNumber").alias("s")
    r = apply_if_present(readings_trusted, {"user": normalize_email}).select(
        "user", "timestamp", "x", "y", "z").alias("r")
    cond = (F.col("r.user") == F.col("s.email")) & (F.col("r.timestamp") == F.col("s.timestamp"))
    return r.join(owned_steps, cond, "inner").select(
        "r.timestamp", "r.x", "r.y", "r.z", "s.distanceFromObject", "s.serialNumber")


# --------------------------------------------------------------------------
# stricter ("basic") rules: values as stored, emails normalised
# --------------------------------------------------------------------------

def basic_customers(landing: DataFrame) -> DataFrame:
    """Every customer version with a real consent, email normalised, instants as stored."""
    return normalise_customer_keys(filter_consent_nonzero(landing)).select(*CUSTOMER_LANDING.fieldNames())


def basic_readings(landing: DataFrame, customers: DataFrame) -> DataFrame:
    """Readings (user normalised, time as stored) of basic customers, each reading once."""
    readings = apply_if_present(landing, {"user": normalize_email})
    return semi_readings_by_owner(readings, customers)


def readings_consent_gated_basic(landing: DataFrame, customers: DataFrame) -> DataFrame:
    """Pairs of reading and basic customer version with the reading at or after that
    version's consent, compared as stored; a reading repeats once per matching version."""
    readings = apply_if_present(landing, {"user": normalize_email})
    r = readings.alias("r")
    c = customers.select("email", CONSENT).alias("c")
    cond = (F.col("r.user") == F.col("c.email")) & (F.col("r.timestamp") >= F.col(f"c.{CONSENT}"))
    return r.join(c, cond, "inner").select(
        "r.user", "r.timestamp", "r.x", "r.y", "r.z", "r.ingest_date", F.col(f"c.{CONSENT}")
    )


def basic_steps(landing: DataFrame) -> DataFrame:
    """Steps deduplicated on (serial, time) as stored."""
    return dedupe_by_key(landing.select(*STEP_TRAINER_LANDING.fieldNames()), STEP_KEY)


def customers_with_readings_basic(customers: DataFrame, readings: DataFrame) -> DataFrame:
    """Basic customer rows owning a basic reading; versions and repeats all kept."""
    return semi_owners_with_readings(customers, readings)


def steps_of_curated_devices_basic(steps: DataFrame, curated: DataFrame) -> DataFrame:
    """Deduplicated steps whose untrimmed serial belongs to a basic curated customer."""
    return semi_readings_by_device(steps, curated)


def machine_learning_curated_basic(readings: DataFrame, curated: DataFrame, steps: DataFrame) -> DataFrame:
    """Basic feature table: reading x curated customer row x step of the customer's device, nothing deduplicated.

    As in the deployed table, device readings are tagged with their owners
    first, so the readings are shuffled once, on (user, time).
    """
    c = curated.select("email", "serialNumber")
    owned_steps = steps.select(
        "serialNumber", F.col("sensorReadingTime").alias("timestamp"), "distanceFromObject"
    ).join(c, "serialNumber").alias("s")
    r = readings.select("user", "timestamp", "x", "y", "z").alias("r")
    cond = (F.col("r.user") == F.col("s.email")) & (F.col("r.timestamp") == F.col("s.timestamp"))
    return r.join(owned_steps, cond, "inner").select(
        "r.timestamp", "r.x", "r.y", "r.z", "s.distanceFromObject", "s.serialNumber")


class BasicChain:
    """The basic-rule chain from landing to features, as lazy plans."""

    def __init__(self, customers_landing: DataFrame, readings_landing: DataFrame, steps_landing: DataFrame):
        self.customers = basic_customers(customers_landing)
        self.readings = basic_readings(readings_landing, self.customers)
        self.gated_pairs = readings_consent_gated_basic(readings_landing, self.customers)
        self.steps = basic_steps(steps_landing)
        self.curated = customers_with_readings_basic(self.customers, self.readings)
        self.curated_steps = steps_of_curated_devices_basic(self.steps, self.curated)
        self.features = machine_learning_curated_basic(self.readings, self.curated, self.steps)


class GatedChain:
    """The deployed-rule chain from landing to features, as lazy plans."""

    def __init__(self, customers_landing: DataFrame, readings_landing: DataFrame, steps_landing: DataFrame):
        self.customers_trusted = customer_trusted(customers_landing)
        self.readings_trusted = accelerometer_trusted(readings_landing, self.customers_trusted)
        self.steps_trusted = step_trainer_trusted(steps_landing)
        self.customers_curated = customer_curated(self.customers_trusted, self.readings_trusted)
        self.steps_curated = step_trainer_curated(self.steps_trusted, self.customers_curated)
        self.features = machine_learning_curated(self.steps_trusted, self.readings_trusted, self.customers_curated)
