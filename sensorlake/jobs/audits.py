"""Audit and report jobs over a landing folder.

Each function takes ``(spark, landing_dir)`` and returns a DataFrame.  Reports
on zone tables use the zone plans directly (one lazy plan from the landing
feeds), except the count reconciliations, which count the tables the zone
build wrote and registered, as an operator would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.jobs import sql_fragments as q
from sensorlake.jobs.zones import zone_tables
from sensorlake.plans.build import ZoneBuild
from sensorlake.operators.columns import drop_pii, normalise_reading
from sensorlake.operators.consent import filter_consent_blank, filter_consent_nonzero
from sensorlake.operators.joins import semi_readings_by_owner
from sensorlake.plans import reports, zones
from sensorlake.plans.build import STAGES
from sensorlake.functions.instants import epoch_millis
from sensorlake.schemas import CONSENT, LANDING_SCHEMAS
from sensorlake.settings import ensure_database
from sensorlake.sources.sinks import register_table
from sensorlake.sources.tables import Landing, landing_path


def _zone(spark: SparkSession, landing_dir: str, *names: str) -> tuple[Landing, list[DataFrame]]:
    """The landing feeds and the written zone tables ``names`` (built if not current)."""
    t = zone_tables(spark, landing_dir, list(names))
    return Landing(spark, landing_dir), [t[n] for n in names]


def _basic(spark: SparkSession, landing_dir: str) -> zones.BasicChain:
    land = Landing(spark, landing_dir)
    return zones.BasicChain(land.customers, land.accelerometer, land.steps)


# --------------------------------------------------------------------------
# landing-level
# --------------------------------------------------------------------------

def customer_instants_normalised(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every customer landing row with its five instants in epoch milliseconds."""
    return reports.customer_instants_normalised(Landing(spark, landing_dir).customers)


CUSTOMER_INSTANTS_NORMALISED_SQL = f"""
SELECT customerName, email, phone, birthDay, serialNumber,
       {q.ms('registrationDate')} AS registrationDate, {q.ms('lastUpdateDate')} AS lastUpdateDate,
       {q.ms('shareWithResearchAsOfDate')} AS shareWithResearchAsOfDate,
       {q.ms('shareWithPublicAsOfDate')} AS shareWithPublicAsOfDate,
       {q.ms('shareWithFriendsAsOfDate')} AS shareWithFriendsAsOfDate, ingest_date
FROM customer_landing"""


def email_normalisation_map(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every raw spelling of an email or user with its normalised form and frequency."""
    land = Landing(spark, landing_dir)
    return reports.email_normalisation_map(land.customers, land.accelerometer)


EMAIL_NORMALISATION_MAP_SQL = f"""
SELECT 'customer' AS source, email AS raw, {q.norm('email')} AS normalised, count(*) AS n_rows
FROM customer_landing WHERE email IS NOT NULL GROUP BY email
UNION ALL
SELECT 'accelerometer', "user", {q.norm('"user"')}, count(*)
FROM accelerometer_landing WHERE "user" IS NOT NULL GROUP BY "user" """


def serial_padding_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Device serials stored in more than one padded spelling."""
    land = Landing(spark, landing_dir)
    return reports.serial_padding_audit(land.steps, land.customers)


SERIAL_PADDING_AUDIT_SQL = f"""
WITH raw AS (
  SELECT serialNumber AS raw, 1 AS s, 0 AS c FROM step_trainer_landing WHERE serialNumber IS NOT NULL
  UNION ALL SELECT serialNumber, 0, 1 FROM customer_landing WHERE serialNumber IS NOT NULL
)
SELECT {q.trim_sp('raw')} AS serial, count(DISTINCT raw) AS n_spellings,
       CAST(sum(s) AS BIGINT) AS n_step_rows, CAST(sum(c) AS BIGINT) AS n_customer_rows
FROM raw GROUP BY 1 HAVING count(DISTINCT raw) >= 2"""


def consent_present_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landing customer rows carrying any research consent, zero included (values unchanged)."""
    c = Landing(spark, landing_dir).customers
    return c.where(epoch_millis(F.col(CONSENT)).isNotNull())


CONSENT_PRESENT_CUSTOMERS_SQL = f"SELECT * FROM customer_landing WHERE {q.ms('shareWithResearchAsOfDate')} IS NOT NULL"


def consent_nonzero_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landing customer rows with a real consent instant (neither NULL nor zero)."""
    return filter_consent_nonzero(Landing(spark, landing_dir).customers)


CONSENT_NONZERO_CUSTOMERS_SQL = (
    "SELECT * FROM customer_landing WHERE shareWithResearchAsOfDate IS NOT NULL AND shareWithResearchAsOfDate <> 0")


def blank_consent_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landing customer rows whose consent is NULL or zero."""
    return filter_consent_blank(Landing(spark, landing_dir).customers)


BLANK_CONSENT_CUSTOMERS_SQL = (
    "SELECT * FROM customer_landing WHERE shareWithResearchAsOfDate IS NULL OR shareWithResearchAsOfDate = 0")


def blank_consent_count(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landing-zone audit figure: rows with blank consent."""
    return reports.blank_consent_count(Landing(spark, landing_dir).customers)


BLANK_CONSENT_COUNT_SQL = ("SELECT count(*) AS n_rows FROM customer_landing "
                           "WHERE shareWithResearchAsOfDate IS NULL OR shareWithResearchAsOfDate = 0")


def duplicate_row_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landing table: rows against distinct whole rows."""
    land = Landing(spark, landing_dir)
    return reports.duplicate_row_audit({
        "customer_landing": land.customers,
        "accelerometer_landing": land.accelerometer,
        "step_trainer_landing": land.steps,
    })


DUPLICATE_ROW_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct"
    for t in ("customer_landing", "accelerometer_landing", "step_trainer_landing"))


def step_trainer_duplicate_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Step rows against distinct (serial, time) keys and keys with conflicting distances."""
    return reports.step_trainer_duplicate_audit(Landing(spark, landing_dir).steps)


STEP_TRAINER_DUPLICATE_AUDIT_SQL = """
WITH k AS (
  SELECT count(*) AS n,
         count(DISTINCT distanceFromObject) + max(CASE WHEN distanceFromObject IS NULL THEN 1 ELSE 0 END) AS v
  FROM step_trainer_landing GROUP BY serialNumber, sensorReadingTime
)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, count(*) AS n_keys,
       count(*) FILTER (WHERE v >= 2) AS n_conflicting_keys FROM k"""


def table_preview(spark: SparkSession, landing_dir: str) -> DataFrame:
    """First ten accelerometer landing rows in a repeatable order."""
    return reports.preview_rows(Landing(spark, landing_dir).accelerometer, 10)


TABLE_PREVIEW_SQL = """
SELECT * FROM accelerometer_landing
ORDER BY "user" ASC NULLS FIRST, "timestamp" ASC NULLS FIRST, x ASC NULLS FIRST, y ASC NULLS FIRST,
         z ASC NULLS FIRST, ingest_date ASC NULLS FIRST
LIMIT 10"""


def time_unit_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How every stored instant column is encoded."""
    land = Landing(spark, landing_dir)
    return reports.time_unit_audit({
        "customer_landing": (land.customers, ["registrationDate", "lastUpdateDate", "shareWithResearchAsOfDate",
                                              "shareWithPublicAsOfDate", "shareWithFriendsAsOfDate"]),
        "accelerometer_landing": (land.accelerometer, ["timestamp"]),
        "step_trainer_landing": (land.steps, ["sensorReadingTime"]),
    })


def _unit_sql(table: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
            f"CASE WHEN \"{col}\" IS NULL THEN 'null' WHEN \"{col}\" = 0 THEN 'zero' WHEN \"{col}\" < 0 THEN 'negative' "
            f"WHEN \"{col}\" <= 1000000000000 THEN 'seconds' ELSE 'millis' END AS unit, count(*) AS n_rows "
            f"FROM {table} GROUP BY 3")


TIME_UNIT_AUDIT_SQL = "\nUNION ALL\n".join(
    [_unit_sql("customer_landing", c) for c in ("registrationDate", "lastUpdateDate", "shareWithResearchAsOfDate",
                                                 "shareWithPublicAsOfDate", "shareWithFriendsAsOfDate")]
    + [_unit_sql("accelerometer_landing", "timestamp"), _unit_sql("step_trainer_landing", "sensorReadingTime")])


def late_arrival_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per feed and ingest date: late rows (more than a day after the reading) and worst lag."""
    land = Landing(spark, landing_dir)
    return reports.late_arrival_report({
        "accelerometer": (land.accelerometer, "timestamp"),
        "step_trainer": (land.steps, "sensorReadingTime"),
    })


def _late_sql(feed: str, table: str, col: str) -> str:
    lag = f"(CAST(ingest_date AS DATE) - CAST(epoch_ms({q.ms(col)}) AS DATE))"
    return (f"SELECT '{feed}' AS feed, ingest_date, count(*) AS n_rows, count(*) FILTER (WHERE {col} IS NULL) AS n_no_time, "
            f"count(*) FILTER (WHERE {lag} > 1) AS n_late, CAST(max({lag}) AS INTEGER) AS max_lag_days "
            f"FROM {table} GROUP BY ingest_date")


LATE_ARRIVAL_REPORT_SQL = (_late_sql("accelerometer", "accelerometer_landing", '"timestamp"')
                           + "\nUNION ALL\n" + _late_sql("step_trainer", "step_trainer_landing", "sensorReadingTime"))


def daily_feed_volume(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per feed and UTC reading date: rows and distinct senders."""
    land = Landing(spark, landing_dir)
    return reports.daily_feed_volume(land.accelerometer, land.steps)


DAILY_FEED_VOLUME_SQL = f"""
SELECT 'accelerometer' AS feed, CAST(CAST(epoch_ms({q.ms('"timestamp"')}) AS DATE) AS VARCHAR) AS reading_date,
       count(*) AS n_rows, count(DISTINCT {q.norm('"user"')}) AS n_senders
FROM accelerometer_landing GROUP BY 2
UNION ALL
SELECT 'step_trainer', CAST(CAST(epoch_ms({q.ms('sensorReadingTime')}) AS DATE) AS VARCHAR),
       count(*), count(DISTINCT {q.trim_sp('serialNumber')})
FROM step_trainer_landing GROUP BY 2"""


def top_users_by_readings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The twenty users with most accelerometer rows and their share of all rows."""
    return reports.top_users_by_readings(Landing(spark, landing_dir).accelerometer, 20)


TOP_USERS_BY_READINGS_SQL = f"""
WITH u AS (SELECT {q.norm('"user"')} AS "user", count(*) AS n_rows FROM accelerometer_landing GROUP BY 1),
tot AS (SELECT count(*) AS total FROM accelerometer_landing)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, "user" ASC) AS INTEGER) AS rank, "user", n_rows,
       CAST(n_rows AS DOUBLE) / total AS share
FROM u, tot WHERE "user" IS NOT NULL
ORDER BY n_rows DESC, "user" ASC LIMIT 20"""


def customer_version_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per email: versions, update span and whether the newest version still consents."""
    return reports.customer_version_history(Landing(spark, landing_dir).customers)


CUSTOMER_VERSION_HISTORY_SQL = f"""
WITH {q.CUSTOMER_NORMALISED},
agg AS (
  SELECT email, count(*) AS n_rows, min(lastUpdateDate) AS first_update, max(lastUpdateDate) AS last_update,
         count(*) FILTER (WHERE shareWithResearchAsOfDate IS NOT NULL) AS n_consenting
  FROM cn WHERE email IS NOT NULL GROUP BY email
)
SELECT a.email, a.n_rows, a.first_update, a.last_update, a.n_consenting,
       CASE WHEN a.last_update IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM cn WHERE cn.email = a.email AND cn.lastUpdateDate = a.last_update
                         AND cn.shareWithResearchAsOfDate IS NOT NULL) END AS newest_consenting
FROM agg a"""


def device_distance_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per trimmed serial: count and spread of distance measurements."""
    return reports.device_distance_profile(Landing(spark, landing_dir).steps)


DEVICE_DISTANCE_PROFILE_SQL = f"""
SELECT {q.trim_sp('serialNumber')} AS serialNumber, count(*) AS n_rows,
       count(*) FILTER (WHERE distanceFromObject IS NULL) AS n_null_distance,
       min(distanceFromObject) AS min_distance, max(distanceFromObject) AS max_distance,
       avg(distanceFromObject) AS mean_distance
FROM step_trainer_landing WHERE serialNumber IS NOT NULL GROUP BY 1"""


def orphan_accelerometer_readings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Readings whose user matches no customer record at all, per user."""
    land = Landing(spark, landing_dir)
    return reports.orphan_readings(land.accelerometer, land.customers)


ORPHAN_ACCELEROMETER_READINGS_SQL = f"""
SELECT {q.norm('"user"')} AS "user", count(*) AS n_rows, min({q.ms('"timestamp"')}) AS first_ts,
       max({q.ms('"timestamp"')}) AS last_ts
FROM accelerometer_landing
WHERE {q.norm('"user"')} IS NULL
   OR {q.norm('"user"')} NOT IN (SELECT {q.norm('email')} FROM customer_landing WHERE email IS NOT NULL)
GROUP BY 1"""


def orphan_step_devices(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Step devices no customer record registers, with their reading counts."""
    land = Landing(spark, landing_dir)
    return reports.orphan_step_devices(land.steps, land.customers)


ORPHAN_STEP_DEVICES_SQL = f"""
SELECT {q.trim_sp('serialNumber')} AS serialNumber, count(*) AS n_rows, min({q.ms('sensorReadingTime')}) AS first_ts,
       max({q.ms('sensorReadingTime')}) AS last_ts
FROM step_trainer_landing
WHERE serialNumber IS NULL
   OR {q.trim_sp('serialNumber')} NOT IN (SELECT {q.trim_sp('serialNumber')} FROM customer_landing WHERE serialNumber IS NOT NULL)
GROUP BY 1"""


# --------------------------------------------------------------------------
# zone-level (deployed rules)
# --------------------------------------------------------------------------

def customer_latest_version(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Newest version of every customer per normalised email, regardless of consent."""
    return zones.customer_latest_version(Landing(spark, landing_dir).customers)


CUSTOMER_LATEST_VERSION_SQL = f"WITH {q.CUSTOMER_NORMALISED} {q.newest_per_email('cn')}"


def email_bucket_sizes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows per email_bucket partition of the trusted customer table."""
    _, (ct,) = _zone(spark, landing_dir, "customer_trusted")
    return reports.email_bucket_sizes(ct)


EMAIL_BUCKET_SIZES_SQL = f"WITH {q.CUSTOMER_TRUSTED} SELECT email_bucket, count(*) AS n_customers FROM ct GROUP BY 1"


def customer_curated_anonymised(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Curated customers without name, email and phone (pseudonymous)."""
    _, (cc,) = _zone(spark, landing_dir, "customer_curated")
    return drop_pii(cc)


CUSTOMER_CURATED_ANONYMISED_SQL = f"""WITH {q.CUSTOMER_TRUSTED},{q.READINGS_GATED},{q.CUSTOMER_CURATED}
SELECT birthDay, serialNumber, registrationDate, lastUpdateDate, shareWithResearchAsOfDate, shareWithPublicAsOfDate,
       shareWithFriendsAsOfDate, ingest_date, email_bucket FROM cc"""


def readings_with_device(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each reading with its trusted owner's device serial and consent instant, before the time gate."""
    land, (ct,) = _zone(spark, landing_dir, "customer_trusted")
    return reports.readings_with_device(land.accelerometer, ct)


READINGS_WITH_DEVICE_SQL = f"""WITH {q.CUSTOMER_TRUSTED},{q.READINGS_GATED}
SELECT r."user", r."timestamp", r.x, r.y, r.z, c.serialNumber, c.shareWithResearchAsOfDate
FROM rn_all r JOIN ct c ON r."user" = c.email"""


def distinct_curated_serials(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct trimmed serials of curated customers."""
    _, (cc,) = _zone(spark, landing_dir, "customer_curated")
    return reports.distinct_curated_serials(cc)


DISTINCT_CURATED_SERIALS_SQL = f"""WITH {q.CUSTOMER_TRUSTED},{q.READINGS_GATED},{q.CUSTOMER_CURATED}
SELECT {q.trim_sp('serialNumber')} AS serialNumber, count(*) AS n_customers FROM cc
WHERE serialNumber IS NOT NULL GROUP BY 1"""


def consent_withdrawal_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers trusted through an older consenting version while the newest has no consent."""
    land, (ct, at) = _zone(spark, landing_dir, "customer_trusted", "accelerometer_trusted")
    return reports.consent_withdrawal_audit(land.customers, ct, at)


CONSENT_WITHDRAWAL_AUDIT_SQL = f"""WITH {q.CUSTOMER_TRUSTED},{q.READINGS_GATED},
nu AS (
  SELECT email, max(lastUpdateDate) AS newest_update FROM cn WHERE email IS NOT NULL GROUP BY email
),
nc AS (
  SELECT n.email, n.newest_update,
         bool_or(cn.shareWithResearchAsOfDate IS NOT NULL) AS newest_has_consent
  FROM nu n JOIN cn ON cn.email = n.email AND cn.lastUpdateDate = n.newest_update
  GROUP BY n.email, n.newest_update
)
SELECT ct.email, ct.lastUpdateDate AS trusted_update, nc.newest_update,
       (SELECT count(*) FROM gr WHERE gr."user" = ct.email) AS n_gated_readings
FROM ct JOIN nc ON ct.email = nc.email
WHERE ct.lastUpdateDate < nc.newest_update AND NOT nc.newest_has_consent"""


def zero_consent_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trusted customers with zero consent, whose every reading passes the gate."""
    land, (ct, at) = _zone(spark, landing_dir, "customer_trusted", "accelerometer_trusted")
    return reports.zero_consent_audit(ct, at, land.accelerometer)


ZERO_CONSENT_AUDIT_SQL = f"""WITH {q.CUSTOMER_TRUSTED},{q.READINGS_GATED}
SELECT ct.email,
       (SELECT count(*) FROM rn_all r WHERE r."user" = ct.email) AS n_readings,
       (SELECT count(*) FROM gr WHERE gr."user" = ct.email) AS n_gated
FROM ct WHERE ct.shareWithResearchAsOfDate = 0"""


def shared_serial_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Device serials shared by several trusted customers."""
    _, (ct,) = _zone(spark, landing_dir, "customer_trusted")
    return reports.shared_serial_audit(ct)


SHARED_SERIAL_AUDIT_SQL = f"""WITH {q.CUSTOMER_TRUSTED}
SELECT {q.trim_sp('serialNumber')} AS serialNumber, count(DISTINCT email) AS n_customers,
       list_sort(list(DISTINCT email) FILTER (WHERE email IS NOT NULL)) AS emails
FROM ct WHERE serialNumber IS NOT NULL GROUP BY 1 HAVING count(DISTINCT email) >= 2"""


def readings_at_consent_instant(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Gated readings taken exactly at the owner's consent instant."""
    land, (ct,) = _zone(spark, landing_dir, "customer_trusted")
    return reports.readings_at_consent_instant(land.accelerometer, ct)


READINGS_AT_CONSENT_INSTANT_SQL = f"""WITH {q.CUSTOMER_TRUSTED},{q.READINGS_GATED}
SELECT r."user", r."timestamp", r.x, r.y, r.z FROM rn_all r
JOIN ct c ON r."user" = c.email AND r."timestamp" = c.shareWithResearchAsOfDate"""


def customer_reading_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per trusted customer: readings before and after consent and the consented span."""
    land, (ct,) = _zone(spark, landing_dir, "customer_trusted")
    return reports.customer_reading_summary(ct, land.accelerometer)


CUSTOMER_READING_SUMMARY_SQL = f"""WITH {q.CUSTOMER_TRUSTED},{q.READINGS_GATED},
j AS (
  SELECT c.email, r."timestamp" AS t, c.shareWithResearchAsOfDate AS cons
  FROM ct c JOIN rn_all r ON r."user" = c.email WHERE r."timestamp" IS NOT NULL
)
SELECT c.email,
       (SELECT count(*) FROM j WHERE j.email = c.email) AS n_readings,
       (SELECT count(*) FROM j WHERE j.email = c.email AND j.t < j.cons) AS n_before_consent,
       (SELECT count(*) FROM j WHERE j.email = c.email AND j.t >= j.cons) AS n_gated,
       (SELECT min(t) FROM j WHERE j.email = c.email AND j.t >= j.cons) AS first_gated,
       (SELECT max(t) FROM j WHERE j.email = c.email AND j.t >= j.cons) AS last_gated
FROM ct c WHERE c.email IS NOT NULL"""


def device_match_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per curated device: gated readings, step readings, feature rows and match rate."""
    _, (cc, at, st, ml) = _zone(spark, landing_dir, "customer_curated", "accelerometer_trusted",
                                "step_trainer_trusted", "machine_learning_curated")
    return reports.device_match_summary(cc, at, st, ml)


DEVICE_MATCH_SUMMARY_SQL = f"""{q.GATED_CHAIN},
dev AS (SELECT DISTINCT {q.trim_sp('serialNumber')} AS serialNumber FROM cc WHERE serialNumber IS NOT NULL),
g AS (
  SELECT {q.trim_sp('c.serialNumber')} AS serialNumber, count(*) AS n
  FROM cc c JOIN gr r ON r."user" = c.email WHERE c.serialNumber IS NOT NULL GROUP BY 1
),
s AS (SELECT {q.trim_sp('serialNumber')} AS serialNumber, count(*) AS n FROM st GROUP BY 1),
f AS (SELECT serialNumber, count(*) AS n FROM ml GROUP BY 1)
SELECT d.serialNumber, coalesce(g.n, 0) AS n_gated, coalesce(s.n, 0) AS n_steps, coalesce(f.n, 0) AS n_features,
       CASE WHEN coalesce(g.n, 0) > 0 THEN CAST(coalesce(f.n, 0) AS DOUBLE) / g.n END AS match_rate
FROM dev d LEFT JOIN g USING (serialNumber) LEFT JOIN s USING (serialNumber) LEFT JOIN f USING (serialNumber)"""


def feature_row_multiplicity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Feature rows appearing more than once, with their count."""
    _, (ml,) = _zone(spark, landing_dir, "machine_learning_curated")
    return reports.feature_row_multiplicity(ml)


FEATURE_ROW_MULTIPLICITY_SQL = f"""{q.GATED_CHAIN}
SELECT "timestamp", x, y, z, serialNumber, count(*) AS n_rows FROM ml
GROUP BY "timestamp", x, y, z, serialNumber HAVING count(*) >= 2"""


def pii_leak_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Checks the written feature table for personal columns and values; fails the run on a violation."""
    _, (features,) = _zone(spark, landing_dir, "machine_learning_curated")
    checks = reports.pii_checks(features, Landing(spark, landing_dir).customers)
    failed = [r["check"] for r in checks.where(~F.col("passed")).select("check").collect()]
    if failed:
        raise AssertionError(f"personal data check(s) failed on the feature table: {failed}")
    return checks


PII_LEAK_CHECK_SQL = f"""{q.GATED_CHAIN},
v AS (
  SELECT 'columns' AS "check", CAST(0 AS BIGINT) AS n
  UNION ALL SELECT 'email_values', count(*) FILTER (WHERE serialNumber LIKE '%@%') FROM ml
  UNION ALL SELECT 'name_values', count(*) FROM ml
            WHERE serialNumber IN (SELECT customerName FROM customer_landing WHERE customerName IS NOT NULL)
)
SELECT "check", n = 0 AS passed, n AS n_violations FROM v"""


# --------------------------------------------------------------------------
# basic rules
# --------------------------------------------------------------------------

def readings_consent_gated_basic(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Basic-rule (reading, consenting version) pairs with the reading at or after consent."""
    return _basic(spark, landing_dir).gated_pairs


READINGS_CONSENT_GATED_BASIC_SQL = f"{q.BASIC_CHAIN} SELECT * FROM bpairs"


def readings_of_trusted_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Readings of customers with real consent, whenever taken; each reading once."""
    return _basic(spark, landing_dir).readings


READINGS_OF_TRUSTED_CUSTOMERS_SQL = f"{q.BASIC_CHAIN} SELECT * FROM br"


def customers_with_readings_basic(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Basic customer versions owning at least one basic reading."""
    return _basic(spark, landing_dir).curated


CUSTOMERS_WITH_READINGS_BASIC_SQL = f"{q.BASIC_CHAIN} SELECT * FROM bcc"


def steps_of_curated_devices_basic(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Deduplicated steps of basic curated devices, serials compared untrimmed."""
    return _basic(spark, landing_dir).curated_steps


STEPS_OF_CURATED_DEVICES_BASIC_SQL = f"{q.BASIC_CHAIN} SELECT * FROM bsc"


def profile_feature_diff(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Feature tuples whose multiplicity differs between the deployed and basic rules."""
    _, (ml,) = _zone(spark, landing_dir, "machine_learning_curated")
    return reports.profile_feature_diff(ml, _basic(spark, landing_dir).features)


PROFILE_FEATURE_DIFF_SQL = f"""WITH {q.GATED_CTES},{q.BASIC_CTES},
u AS (
  SELECT "timestamp", x, y, z, serialNumber, 1 AS g, 0 AS b FROM ml
  UNION ALL SELECT "timestamp", x, y, z, serialNumber, 0, 1 FROM bml
)
SELECT "timestamp", x, y, z, serialNumber, CAST(sum(g) AS BIGINT) AS n_gated, CAST(sum(b) AS BIGINT) AS n_basic
FROM u GROUP BY "timestamp", x, y, z, serialNumber HAVING sum(g) <> sum(b)"""


# --------------------------------------------------------------------------
# zone counts and their reconciliation
# --------------------------------------------------------------------------

def _landing_counts(land: Landing) -> dict[tuple[str, str], DataFrame]:
    return {
        ("landing", "customer"): land.customers,
        ("landing", "accelerometer"): land.accelerometer,
        ("landing", "step_trainer"): land.steps,
        ("landing", "customer_blank_consent"): filter_consent_blank(land.customers),
    }


def zone_counts_frame(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Eleven labelled counts under the deployed rules, over the tables the zone build wrote."""
    land = Landing(spark, landing_dir)
    t = zone_tables(spark, landing_dir, [s.name for s in STAGES])
    owned = semi_readings_by_owner(normalise_reading(land.accelerometer), t["customer_trusted"])
    return reports.zone_counts({
        **_landing_counts(land),
        ("trusted", "customer"): t["customer_trusted"],
        ("trusted", "accelerometer"): owned,
        ("trusted", "accelerometer_consent_filtered"): t["accelerometer_trusted"],
        ("trusted", "step_trainer"): t["step_trainer_trusted"],
        ("curated", "customer"): t["customer_curated"],
        ("curated", "step_trainer"): t["step_trainer_curated"],
        ("curated", "machine_learning"): t["machine_learning_curated"],
    })


def zone_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Eleven labelled zone counts under the deployed rules."""
    return zone_counts_frame(spark, landing_dir)


_LANDING_COUNTS_SQL = """
SELECT 'landing' AS zone, 'customer' AS metric, (SELECT count(*) FROM customer_landing) AS n_rows
UNION ALL SELECT 'landing', 'accelerometer', (SELECT count(*) FROM accelerometer_landing)
UNION ALL SELECT 'landing', 'step_trainer', (SELECT count(*) FROM step_trainer_landing)
UNION ALL SELECT 'landing', 'customer_blank_consent', (SELECT count(*) FROM customer_landing
              WHERE shareWithResearchAsOfDate IS NULL OR shareWithResearchAsOfDate = 0)"""

ZONE_COUNTS_SQL = f"""{q.GATED_CHAIN},
counts AS ({_LANDING_COUNTS_SQL}
UNION ALL SELECT 'trusted', 'customer', (SELECT count(*) FROM ct)
UNION ALL SELECT 'trusted', 'accelerometer', (SELECT count(*) FROM rn_all WHERE "user" IN (SELECT email FROM ct))
UNION ALL SELECT 'trusted', 'accelerometer_consent_filtered', (SELECT count(*) FROM gr)
UNION ALL SELECT 'trusted', 'step_trainer', (SELECT count(*) FROM st)
UNION ALL SELECT 'curated', 'customer', (SELECT count(*) FROM cc)
UNION ALL SELECT 'curated', 'step_trainer', (SELECT count(*) FROM sc)
UNION ALL SELECT 'curated', 'machine_learning', (SELECT count(*) FROM ml))
SELECT * FROM counts"""


def zone_counts_basic(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Eleven labelled zone counts under the basic rules."""
    land = Landing(spark, landing_dir)
    b = zones.BasicChain(land.customers, land.accelerometer, land.steps)
    return reports.zone_counts({
        **_landing_counts(land),
        ("trusted", "customer"): b.customers,
        ("trusted", "accelerometer"): b.readings,
        ("trusted", "accelerometer_consent_filtered"): b.gated_pairs,
        ("trusted", "step_trainer"): b.steps,
        ("curated", "customer"): b.curated,
        ("curated", "step_trainer"): b.curated_steps,
        ("curated", "machine_learning"): b.features,
    })


ZONE_COUNTS_BASIC_SQL = f"""{q.BASIC_CHAIN},
counts AS ({_LANDING_COUNTS_SQL}
UNION ALL SELECT 'trusted', 'customer', (SELECT count(*) FROM bc)
UNION ALL SELECT 'trusted', 'accelerometer', (SELECT count(*) FROM br)
UNION ALL SELECT 'trusted', 'accelerometer_consent_filtered', (SELECT count(*) FROM bpairs)
UNION ALL SELECT 'trusted', 'step_trainer', (SELECT count(*) FROM bs)
UNION ALL SELECT 'curated', 'customer', (SELECT count(*) FROM bcc)
UNION ALL SELECT 'curated', 'step_trainer', (SELECT count(*) FROM bsc)
UNION ALL SELECT 'curated', 'machine_learning', (SELECT count(*) FROM bml))
SELECT * FROM counts"""


def reconcile_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Deployed-rule zone counts against the expected figures, per metric and per zone."""
    actual = zone_counts_frame(spark, landing_dir)
    return reports.reconcile_counts(Landing(spark, landing_dir).count_targets, actual)


RECONCILE_COUNTS_SQL = ZONE_COUNTS_SQL.replace("SELECT * FROM counts", """,
j AS (
  SELECT t.zone, t.metric, t.n_rows AS target, c.n_rows AS actual
  FROM count_targets t LEFT JOIN counts c ON c.zone = t.zone AND c.metric = t.metric
),
m AS (
  SELECT zone, metric, max(actual) AS actual,
         CASE WHEN count(target) = 0 THEN 'no_target'
              WHEN bool_or(coalesce(target = actual, false)) THEN 'match' ELSE 'mismatch' END AS status
  FROM j GROUP BY zone, metric
)
SELECT m.zone, m.metric, m.actual, m.status,
       NOT bool_or(m.status = 'mismatch') OVER (PARTITION BY m.zone) AS zone_pass
FROM m""")


def rubric_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The nine audit counts, queried through the catalog over landing and zone tables."""
    zb = ZoneBuild.current(spark, landing_dir)
    zb.ensure([s.name for s in STAGES])
    lake = zb.lake
    ensure_database(spark, lake)
    for name in ("customer_landing", "accelerometer_landing", "step_trainer_landing"):
        register_table(spark, lake, name, landing_path(landing_dir, name), LANDING_SCHEMAS[name])
    t = lake.table
    sql = f"""
    SELECT 'landing' AS zone, 'customer_landing' AS metric, count(*) AS n_rows FROM {t('customer_landing')}
    UNION ALL SELECT 'landing', 'accelerometer_landing', count(*) FROM {t('accelerometer_landing')}
    UNION ALL SELECT 'landing', 'step_trainer_landing', count(*) FROM {t('step_trainer_landing')}
    UNION ALL SELECT 'landing', 'customer_blank_consent', count(*) FROM {t('customer_landing')}
              WHERE shareWithResearchAsOfDate IS NULL OR shareWithResearchAsOfDate = 0
    UNION ALL SELECT 'trusted', 'customer_trusted', count(*) FROM {t('customer_trusted')}
    UNION ALL SELECT 'trusted', 'accelerometer_trusted', count(*) FROM {t('accelerometer_trusted')}
    UNION ALL SELECT 'trusted', 'step_trainer_trusted', count(*) FROM {t('step_trainer_trusted')}
    UNION ALL SELECT 'curated', 'customer_curated', count(*) FROM {t('customer_curated')}
    UNION ALL SELECT 'curated', 'machine_learning_curated', count(*) FROM {t('machine_learning_curated')}
    """
    return spark.sql(sql)


RUBRIC_COUNTS_SQL = f"""{q.GATED_CHAIN}
SELECT 'landing' AS zone, 'customer_landing' AS metric, (SELECT count(*) FROM customer_landing) AS n_rows
UNION ALL SELECT 'landing', 'accelerometer_landing', (SELECT count(*) FROM accelerometer_landing)
UNION ALL SELECT 'landing', 'step_trainer_landing', (SELECT count(*) FROM step_trainer_landing)
UNION ALL SELECT 'landing', 'customer_blank_consent', (SELECT count(*) FROM customer_landing
              WHERE shareWithResearchAsOfDate IS NULL OR shareWithResearchAsOfDate = 0)
UNION ALL SELECT 'trusted', 'customer_trusted', (SELECT count(*) FROM ct)
UNION ALL SELECT 'trusted', 'accelerometer_trusted', (SELECT count(*) FROM gr)
UNION ALL SELECT 'trusted', 'step_trainer_trusted', (SELECT count(*) FROM st)
UNION ALL SELECT 'curated', 'customer_curated', (SELECT count(*) FROM cc)
UNION ALL SELECT 'curated', 'machine_learning_curated', (SELECT count(*) FROM ml)"""

