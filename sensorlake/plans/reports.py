"""Audits and reports over the landing feeds and the zone tables.

Every report is an aggregate computed with partial (map-side) aggregation, and
wherever a report joins readings to customers the readings are aggregated per
key *first*, so the shuffle carries one row per sender instead of every
reading -- a sender holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.instants import epoch_millis, utc_date, utc_date_text
from sensorlake.functions.text import normalize_email, trim_serial
from sensorlake.operators.consent import consent_blank
from sensorlake.operators.joins import DEFAULT_SALTS, SALT, join_readings_owner
from sensorlake.schemas import CONSENT, CUSTOMER_INSTANTS, FEATURE_COLUMNS

FEATURE_KEY = ["timestamp", "x", "y", "z", "serialNumber"]


def _count() -> Column:
    return F.count(F.lit(1))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


# --------------------------------------------------------------------------
# landing-level views
# --------------------------------------------------------------------------

def email_normalisation_map(customers: DataFrame, readings: DataFrame) -> DataFrame:
    """(source, raw spelling) -> normalised form and how many rows hold that spelling."""
    def spellings(df: DataFrame, col: str, source: str) -> DataFrame:
        return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("raw")).agg(_count().alias("n_rows"))
                .select(F.lit(source).alias("source"), "raw", normalize_email(F.col("raw")).alias("normalised"), "n_rows"))

    return spellings(customers, "email", "customer").unionByName(spellings(readings, "user", "accelerometer"))


def serial_padding_audit(steps: DataFrame, customers: DataFrame) -> DataFrame:
    """Trimmed serials stored in two or more raw spellings across both feeds."""
    raw = (
        steps.select(F.col("serialNumber").alias("raw"), F.lit(1).alias("s"), F.lit(0).alias("c"))
        .unionByName(customers.select(F.col("serialNumber").alias("raw"), F.lit(0).alias("s"), F.lit(1).alias("c")))
        .where(F.col("raw").isNotNull())
        .groupBy("raw").agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
    )
    return (
        raw.groupBy(trim_serial(F.col("raw")).alias("serial"))
        .agg(_count().alias("n_spellings"), F.sum("s").cast("bigint").alias("n_step_rows"),
             F.sum("c").cast("bigint").alias("n_customer_rows"))
        .where(F.col("n_spellings") >= 2)
    )


def email_bucket_sizes(customers_trusted: DataFrame) -> DataFrame:
    return customers_trusted.groupBy("email_bucket").agg(_count().alias("n_customers"))


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, n_rows) for each table, computed in one job."""
    parts = [df.agg(_count().alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_audit(df: DataFrame, keys: list[str]) -> DataFrame:
    """Total rows against distinct composite keys; a NULL counts as one value of its column."""
    per_key = df.groupBy(*keys).agg(_count().alias("__n"))
    return per_key.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("n_rows"),
                       _count().alias("n_keys"))


def blank_consent_count(customers: DataFrame) -> DataFrame:
    return customers.agg(_count_if(consent_blank(F.col(CONSENT))).alias("n_rows"))


def distinct_curated_serials(customers_curated: DataFrame) -> DataFrame:
    return (customers_curated.select(trim_serial(F.col("serialNumber")).alias("serialNumber"))
            .where(F.col("serialNumber").isNotNull())
            .groupBy("serialNumber").agg(_count().alias("n_customers")))


def duplicate_row_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: total rows against distinct whole rows (NULL equal to NULL)."""
    parts = []
    for name, df in tables.items():
        grouped = df.groupBy(*df.columns).agg(_count().alias("__n"))
        parts.append(grouped.agg(F.sum("__n").cast("bigint").alias("n_rows"), _count().alias("n_distinct"))
                     .select(F.lit(name).alias("table_name"), F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"),
                             "n_distinct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def step_trainer_duplicate_audit(steps: DataFrame) -> DataFrame:
    """Rows, distinct (serial, time) keys, and keys whose rows disagree on distance (NULL a value)."""
    per_value = steps.groupBy("serialNumber", "sensorReadingTime", "distanceFromObject").agg(_count().alias("__n"))
    per_key = per_value.groupBy("serialNumber", "sensorReadingTime").agg(
        F.sum("__n").alias("__rows"), _count().alias("__values"))
    return per_key.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        _count().alias("n_keys"),
        _count_if(F.col("__values") >= 2).alias("n_conflicting_keys"),
    )


def preview_rows(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order (every column ascending, NULL first)."""
    cols = order_by or df.columns
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in cols]).limit(n)


def time_unit_audit(tables: Mapping[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """How every instant column is encoded: null, zero, negative, seconds or millis."""
    parts = []
    for name, (df, cols) in tables.items():
        pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
        long = df.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, v)")
        v = F.col("v")
        unit = (F.when(v.isNull(), "null").when(v == 0, "zero").when(v < 0, "negative")
                .when(v <= F.lit(10**12), "seconds").otherwise("millis"))
        parts.append(long.groupBy(F.lit(name).alias("table_name"), "column_name", unit.alias("unit"))
                     .agg(_count().alias("n_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrival_report(feeds: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per feed and ingest date: rows, rows without time, rows more than a day late, worst lag."""
    parts = []
    for feed, (df, time_col) in feeds.items():
        ms = epoch_millis(F.col(time_col))
        lag = F.datediff(F.col("ingest_date").try_cast("date"), utc_date(ms))
        parts.append(
            df.select("ingest_date", ms.alias("__t"), lag.alias("__lag"))
            .groupBy(F.lit(feed).alias("feed"), "ingest_date")
            .agg(_count().alias("n_rows"), _count_if(F.col("__t").isNull()).alias("n_no_time"),
                 _count_if(F.col("__lag") > 1).alias("n_late"), F.max("__lag").cast("int").alias("max_lag_days"))
        )
    return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0]


def daily_feed_volume(readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Per feed and UTC reading date: rows and distinct senders."""
    acc = readings.select(utc_date_text(epoch_millis(F.col("timestamp"))).alias("reading_date"),
                          normalize_email(F.col("user")).alias("sender"))
    stp = steps.select(utc_date_text(epoch_millis(F.col("sensorReadingTime"))).alias("reading_date"),
                       trim_serial(F.col("serialNumber")).alias("sender"))

    def per_day(df: DataFrame, feed: str) -> DataFrame:
        # rows per (day, sender) first: the distinct count then runs over senders, not readings
        per_sender = df.groupBy("reading_date", "sender").agg(_count().alias("__n"))
        return per_sender.groupBy("reading_date").agg(
            F.sum("__n").cast("bigint").alias("n_rows"), F.count("sender").alias("n_senders")
        ).select(F.lit(feed).alias("feed"), "reading_date", "n_rows", "n_senders")

    return per_day(acc, "accelerometer").unionByName(per_day(stp, "step_trainer"))


def top_users_by_readings(readings: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with most rows and their share of all rows (NULL users in the divisor).

    The total is a scalar subquery, computed once; the ranking runs over the
    ``n`` rows the top-``n`` selection keeps.
    """
    per_user = readings.groupBy(normalize_email(F.col("user")).alias("user")).agg(_count().alias("n_rows"))
    total = readings.select(_count()).scalar()
    top = per_user.where(F.col("user").isNotNull()).orderBy(F.desc("n_rows"), F.asc("user")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("user"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "user", "n_rows",
                         (F.col("n_rows") / total).cast("double").alias("share"))


def customer_version_history(customers: DataFrame) -> DataFrame:
    """Per normalised email: versions, update span, consenting versions, newest still consenting."""
    upd = epoch_millis(F.col("lastUpdateDate"))
    has_consent = epoch_millis(F.col(CONSENT)).isNotNull()
    df = customers.select(normalize_email(F.col("email")).alias("email"), upd.alias("u"), has_consent.alias("c"))
    agg = df.where(F.col("email").isNotNull()).groupBy("email").agg(
        _count().alias("n_rows"), F.min("u").alias("first_update"), F.max("u").alias("last_update"),
        _count_if(F.col("c")).alias("n_consenting"),
        F.max(F.struct("u", "c")).alias("__newest"),
    )
    return agg.select("email", "n_rows", "first_update", "last_update", "n_consenting",
                      F.when(F.col("last_update").isNotNull(), F.col("__newest.c")).alias("newest_consenting"))


def device_distance_profile(steps: DataFrame) -> DataFrame:
    d = F.col("distanceFromObject")
    return (steps.select(trim_serial(F.col("serialNumber")).alias("serialNumber"), d)
            .where(F.col("serialNumber").isNotNull())
            .groupBy("serialNumber").agg(
                _count().alias("n_rows"), _count_if(d.isNull()).alias("n_null_distance"),
                F.min(d).alias("min_distance"), F.max(d).alias("max_distance"),
                F.avg(d).cast("double").alias("mean_distance")))


def orphan_readings(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Readings whose user matches no customer record at all, grouped by user.

    The users are already shuffled by name, and the customers' emails follow them
    there instead of passing through the driver.
    """
    ms = epoch_millis(F.col("timestamp"))
    per_user = readings.groupBy(normalize_email(F.col("user")).alias("user")).agg(
        _count().alias("n_rows"), F.min(ms).alias("first_ts"), F.max(ms).alias("last_ts"))
    known = customers.select(normalize_email(F.col("email")).alias("__email")).where(F.col("__email").isNotNull())
    return per_user.join(known.hint("merge"), per_user["user"] == known["__email"], "left_anti")


def orphan_step_devices(steps: DataFrame, customers: DataFrame) -> DataFrame:
    """Step devices that no customer record registers, with their reading counts."""
    ms = epoch_millis(F.col("sensorReadingTime"))
    per_dev = steps.groupBy(trim_serial(F.col("serialNumber")).alias("serialNumber")).agg(
        _count().alias("n_rows"), F.min(ms).alias("first_ts"), F.max(ms).alias("last_ts"))
    known = customers.select(trim_serial(F.col("serialNumber")).alias("__s")).where(F.col("__s").isNotNull())
    return per_dev.join(known, per_dev["serialNumber"] == known["__s"], "left_anti")


# --------------------------------------------------------------------------
# zone-level audits (inputs are zone tables as their jobs define them)
# --------------------------------------------------------------------------

def readings_with_device(readings: DataFrame, customers_trusted: DataFrame) -> DataFrame:
    """Each reading with its trusted owner's serial and consent instant (no time gate)."""
    r = readings.select(normalize_email(F.col("user")).alias("user"), epoch_millis(F.col("timestamp")).alias("timestamp"),
                        "x", "y", "z")
    return join_readings_owner(r, customers_trusted, ["serialNumber", CONSENT])


def readings_at_consent_instant(readings: DataFrame, customers_trusted: DataFrame) -> DataFrame:
    """Readings taken exactly at the owner's consent instant: an equi-join on (user, time)."""
    r = readings.select(normalize_email(F.col("user")).alias("user"), epoch_millis(F.col("timestamp")).alias("timestamp"),
                        "x", "y", "z").alias("r")
    c = customers_trusted.select("email", CONSENT).alias("c")
    cond = (F.col("r.user") == F.col("c.email")) & (F.col("r.timestamp") == F.col(f"c.{CONSENT}"))
    return r.join(c, cond, "inner").select("r.user", "r.timestamp", "r.x", "r.y", "r.z")


def _readings_per_user(readings: DataFrame, name: str) -> DataFrame:
    return (readings.groupBy(normalize_email(F.col("user")).alias("__user")).agg(_count().alias(name))
            .where(F.col("__user").isNotNull()))


def zero_consent_audit(customers_trusted: DataFrame, readings_trusted: DataFrame, readings: DataFrame) -> DataFrame:
    zero = customers_trusted.where(F.col(CONSENT) == 0).select("email")
    landed = _readings_per_user(readings, "n_readings")
    gated = _readings_per_user(readings_trusted, "n_gated")
    out = zero.join(landed, zero["email"] == landed["__user"], "left").drop("__user")
    out = out.join(gated, out["email"] == gated["__user"], "left").drop("__user")
    return out.select("email", F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
                      F.coalesce("n_gated", F.lit(0)).cast("bigint").alias("n_gated"))


def consent_withdrawal_audit(customers: DataFrame, customers_trusted: DataFrame, readings_trusted: DataFrame) -> DataFrame:
    """Trusted through an older consenting version while every newest version lacks consent."""
    versions = customers.select(
        normalize_email(F.col("email")).alias("email"),
        epoch_millis(F.col("lastUpdateDate")).alias("u"),
        epoch_millis(F.col(CONSENT)).isNotNull().alias("c"),
    ).where(F.col("email").isNotNull())
    newest = versions.groupBy("email").agg(F.max("u").alias("newest_update"), F.max(F.struct("u", "c")).alias("__n"))
    t = customers_trusted.select("email", F.col("lastUpdateDate").alias("trusted_update"))
    cand = t.join(newest, "email").where(
        (F.col("trusted_update") < F.col("newest_update")) & ~F.col("__n.c"))
    gated = _readings_per_user(readings_trusted, "n_gated_readings")
    out = cand.join(gated, cand["email"] == gated["__user"], "left")
    return out.select("email", "trusted_update", "newest_update",
                      F.coalesce("n_gated_readings", F.lit(0)).cast("bigint").alias("n_gated_readings"))


def shared_serial_audit(customers_trusted: DataFrame) -> DataFrame:
    per_email = (customers_trusted.select(trim_serial(F.col("serialNumber")).alias("serialNumber"), "email")
                 .where(F.col("serialNumber").isNotNull()).distinct())
    return (per_email.groupBy("serialNumber")
            .agg(F.count("email").alias("n_customers"), F.sort_array(F.collect_list("email")).alias("emails"))
            .where(F.col("n_customers") >= 2))


def customer_reading_summary(customers_trusted: DataFrame, readings: DataFrame) -> DataFrame:
    """Per trusted customer: readings before and after consent, and the span of the latter.

    Readings are spread over salts, and each customer is repeated once per
    salt, so a busy sender is joined and counted in many tasks.
    """
    c = customers_trusted.where(F.col("email").isNotNull()).select("email", CONSENT)
    r = readings.select(normalize_email(F.col("user")).alias("__user"), epoch_millis(F.col("timestamp")).alias("__t")) \
        .where(F.col("__user").isNotNull() & F.col("__t").isNotNull()) \
        .withColumn(SALT, F.pmod(F.xxhash64("__t"), F.lit(DEFAULT_SALTS)).cast("int"))
    salted = c.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(DEFAULT_SALTS - 1))))
    joined = r.join(salted, (r["__user"] == salted["email"]) & (r[SALT] == salted[SALT]), "inner")
    before = F.col("__t") < F.col(CONSENT)
    after = F.coalesce(~before, F.lit(True))
    per = joined.groupBy("__user").agg(
        _count().alias("n_readings"), _count_if(before).alias("n_before_consent"),
        _count_if(after).alias("n_gated"),
        F.min(F.when(after, F.col("__t"))).alias("first_gated"), F.max(F.when(after, F.col("__t"))).alias("last_gated"))
    out = c.join(per, c["email"] == per["__user"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select("email", F.coalesce("n_readings", zero).alias("n_readings"),
                      F.coalesce("n_before_consent", zero).alias("n_before_consent"),
                      F.coalesce("n_gated", zero).alias("n_gated"), "first_gated", "last_gated")


def device_match_summary(customers_curated: DataFrame, readings_trusted: DataFrame,
                         steps_trusted: DataFrame, features: DataFrame) -> DataFrame:
    owners = customers_curated.select(normalize_email(F.col("email")).alias("email"),
                                      trim_serial(F.col("serialNumber")).alias("serialNumber")) \
        .where(F.col("serialNumber").isNotNull())
    gated_per_user = _readings_per_user(readings_trusted, "n")
    gated = owners.join(gated_per_user, owners["email"] == gated_per_user["__user"], "inner") \
        .groupBy("serialNumber").agg(F.sum("n").alias("n_gated"))
    steps = steps_trusted.groupBy(trim_serial(F.col("serialNumber")).alias("serialNumber")).agg(_count().alias("n_steps"))
    feats = features.groupBy("serialNumber").agg(_count().alias("n_features"))
    devices = owners.select("serialNumber").distinct()
    zero = F.lit(0).cast("bigint")
    out = devices.join(gated, "serialNumber", "left").join(steps, "serialNumber", "left").join(feats, "serialNumber", "left")
    out = out.select("serialNumber", F.coalesce("n_gated", zero).cast("bigint").alias("n_gated"),
                     F.coalesce("n_steps", zero).alias("n_steps"), F.coalesce("n_features", zero).alias("n_features"))
    return out.withColumn("match_rate", F.when(F.col("n_gated") > 0, F.col("n_features") / F.col("n_gated")))


def feature_row_multiplicity(features: DataFrame) -> DataFrame:
    return features.groupBy(*FEATURE_KEY).agg(_count().alias("n_rows")).where(F.col("n_rows") >= 2)


def profile_feature_diff(gated: DataFrame, basic: DataFrame) -> DataFrame:
    """Feature tuples whose multiplicity differs between the profiles (one shuffle, no join)."""
    both = (gated.select(*FEATURE_KEY, F.lit(1).alias("g"), F.lit(0).alias("b"))
            .unionByName(basic.select(*FEATURE_KEY, F.lit(0).alias("g"), F.lit(1).alias("b"))))
    return (both.groupBy(*FEATURE_KEY).agg(F.sum("g").cast("bigint").alias("n_gated"),
                                           F.sum("b").cast("bigint").alias("n_basic"))
            .where(F.col("n_gated") != F.col("n_basic")))


def pii_checks(features: DataFrame, customers: DataFrame) -> DataFrame:
    """Three checks: exact feature columns, no email-like serials, no customer names as serials."""
    spark = features.sparkSession
    extra = len([c for c in features.columns if c not in FEATURE_COLUMNS])
    missing = len([c for c in FEATURE_COLUMNS if c not in features.columns])
    column_violations = extra + missing if list(features.columns) != list(FEATURE_COLUMNS) else 0
    cols = spark.createDataFrame([("columns", column_violations)], "check string, n_violations bigint")
    emails = features.agg(_count_if(F.col("serialNumber").contains("@")).alias("n_violations")) \
        .select(F.lit("email_values").alias("check"), "n_violations")
    names = customers.select(F.col("customerName").alias("__name")).where(F.col("__name").isNotNull()).distinct()
    name_hits = features.join(names, features["serialNumber"] == names["__name"], "left_semi") \
        .agg(_count().alias("n_violations")).select(F.lit("name_values").alias("check"), "n_violations")
    out = cols.unionByName(emails).unionByName(name_hits)
    return out.select("check", (F.col("n_violations") == 0).alias("passed"), "n_violations")


def zone_counts(counts: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Labelled row counts: ``{(zone, metric): df}`` -> (zone, metric, n_rows)."""
    parts = [df.agg(_count().alias("n_rows")).select(F.lit(z).alias("zone"), F.lit(m).alias("metric"), "n_rows")
             for (z, m), df in counts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_counts(targets: DataFrame, actual: DataFrame) -> DataFrame:
    """Per (zone, metric) of the targets: actual count, match status and whether the zone passes."""
    t = targets.join(actual.select("zone", "metric", F.col("n_rows").alias("actual")), ["zone", "metric"], "left")
    per_metric = t.groupBy("zone", "metric").agg(
        F.first("actual", ignorenulls=True).alias("actual"),
        F.max(F.col("n_rows").isNotNull()).alias("__has_target"),
        F.max(F.coalesce(F.col("n_rows") == F.col("actual"), F.lit(False))).alias("__any_match"),
    )
    status = (F.when(~F.col("__has_target"), F.lit("no_target"))
              .when(F.col("__any_match"), F.lit("match")).otherwise(F.lit("mismatch")))
    per_metric = per_metric.select("zone", "metric", "actual", status.alias("status"))
    zone_pass = per_metric.groupBy("zone").agg(F.min(F.col("status") != F.lit("mismatch")).alias("zone_pass"))
    return per_metric.join(zone_pass, "zone").select("zone", "metric", "actual", "status", "zone_pass")


def customer_instants_normalised(customers: DataFrame) -> DataFrame:
    return customers.withColumns({c: epoch_millis(F.col(c)) for c in CUSTOMER_INSTANTS})


# --------------------------------------------------------------------------
# consent coverage and sensor outages
# --------------------------------------------------------------------------

def consent_coverage_by_day(readings: DataFrame, customers_trusted: DataFrame) -> DataFrame:
    """Per UTC reading date: readings taken under consent, before consent, or without a trusted owner."""
    r = readings.select(normalize_email(F.col("user")).alias("__user"), epoch_millis(F.col("timestamp")).alias("__t")) \
        .where(F.col("__t").isNotNull())
    c = customers_trusted.where(F.col("email").isNotNull()).select("email", CONSENT)
    j = r.join(c, r["__user"] == c["email"], "left")
    owned = F.col("email").isNotNull()
    return j.groupBy(utc_date_text(F.col("__t")).alias("reading_date")).agg(
        _count().alias("n_readings"),
        _count_if(owned & (F.col("__t") >= F.col(CONSENT))).alias("n_gated"),
        _count_if(owned & (F.col("__t") < F.col(CONSENT))).alias("n_before_consent"),
        _count_if(~owned).alias("n_untrusted"),
    )


HOUR_MS = 3_600_000


def device_reading_gaps(steps: DataFrame, min_gap_ms: int = HOUR_MS) -> DataFrame:
    """Silent periods longer than ``min_gap_ms`` (at most one hour) between a device's readings.

    Two readings in the same UTC hour are less than an hour apart, so such a
    gap always runs from the last reading of one non-empty hour to the first
    of the next.  Readings are therefore reduced to (device, hour, first,
    last) before the ordered window: the window sees one row per non-empty
    device-hour, so even the busiest device brings at most 24 rows per day to
    its task.  ``gap_ms`` is NULL where it does not fit into a bigint.
    """
    if not 0 < min_gap_ms <= HOUR_MS:
        raise ValueError("min_gap_ms must be positive and at most one hour")
    t = epoch_millis(F.col("sensorReadingTime"))
    hourly = (steps.select(trim_serial(F.col("serialNumber")).alias("serialNumber"), t.alias("t"))
              .where(F.col("serialNumber").isNotNull() & F.col("t").isNotNull())
              .groupBy("serialNumber", F.floor(F.col("t") / F.lit(HOUR_MS)).alias("hour"))
              .agg(F.min("t").alias("first"), F.max("t").alias("last")))
    w = Window.partitionBy("serialNumber").orderBy("hour")
    nxt = hourly.withColumn("next_first", F.lead("first").over(w))
    gap = F.try_subtract("next_first", "last")
    gaps = nxt.where(F.col("next_first").isNotNull() & F.coalesce(gap > min_gap_ms, F.lit(True)))
    return gaps.select("serialNumber", F.col("last").alias("gap_start"), F.col("next_first").alias("gap_end"),
                       gap.alias("gap_ms"))


def device_pairing_rate(steps_curated: DataFrame, features: DataFrame) -> DataFrame:
    """Per curated device and UTC reading date: step readings, how many found a reading partner, and the share.

    A step reading is paired when the feature table holds its device and
    millisecond.  The feature keys are reduced to distinct (device, time)
    pairs first, partially before their shuffle, so the left join never
    multiplies a step; that shuffle already partitions them on the join keys,
    and the steps shuffle on (device, time) too, which spreads the busiest
    device by time.  Steps without a time count under a NULL date.
    """
    paired = features.select("serialNumber", F.col("timestamp").alias("__t")).distinct() \
        .withColumn("__paired", F.lit(True))
    s = steps_curated.select("serialNumber", "sensorReadingTime")
    j = s.join(paired, (s["serialNumber"] == paired["serialNumber"]) & (s["sensorReadingTime"] == paired["__t"]),
               "left").select(s["serialNumber"], s["sensorReadingTime"], "__paired")
    per_day = j.groupBy("serialNumber", utc_date_text(F.col("sensorReadingTime")).alias("reading_date")).agg(
        _count().alias("n_steps"), _count_if(F.col("__paired").isNotNull()).alias("n_paired"))
    return per_day.withColumn("pairing_rate", (F.col("n_paired") / F.col("n_steps")).cast("double"))


def consent_lag_by_month(customers_trusted: DataFrame) -> DataFrame:
    """Per UTC registration month ('YYYY-MM'): how long research consent took after sign-up.

    Counts trusted customers and those with a dated consent, then gives the
    smallest, mean and largest time from registration to consent, and how many
    consents are dated before their registration (a data-quality signal).  A
    consent of 0 carries no instant, so it gets no lag.  The mean is an exact
    sum divided once by the count.  Grouping by month aggregates partially
    before the shuffle, so even the busiest month reaches its reducer as one
    row per map task.
    """
    reg, cons = F.col("registrationDate"), F.col(CONSENT)
    lag = F.when(reg.isNotNull() & (cons > 0), F.try_subtract(cons, reg))
    df = customers_trusted.select(F.substring(utc_date_text(reg), 1, 7).alias("registration_month"),
                                  lag.alias("__lag"))
    return df.groupBy("registration_month").agg(
        _count().alias("n_customers"),
        F.count("__lag").alias("n_dated_consent"),
        F.min("__lag").alias("min_lag_ms"),
        F.try_divide(F.try_sum("__lag"), F.count("__lag")).cast("double").alias("avg_lag_ms"),
        F.max("__lag").alias("max_lag_ms"),
        _count_if(F.col("__lag") < 0).alias("n_consent_before_registration"),
    )
