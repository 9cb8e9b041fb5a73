"""Shared pieces of the reference SQL that state what each job returns.

The reference SQL runs in DuckDB over the landing tables registered as views
under their own names.  It is written independently of the Spark plans and
spells out the same rules, including the deterministic choice among ties:

* newest version per email: largest ``lastUpdateDate`` (NULL lowest), then the
  greatest remaining values in column order;
* one row per step key: smallest ``distanceFromObject`` then ``ingest_date``,
  NULL first.
"""

from __future__ import annotations


def ms(col: str) -> str:
    """Stored instant to epoch milliseconds (values above 10^12 are already ms)."""
    return f"(CASE WHEN {col} > 1000000000000 THEN {col} ELSE {col} * 1000 END)"


def norm(col: str) -> str:
    """Email or user key: spaces trimmed, lower case."""
    return f"lower(trim({col}, ' '))"


def trim_sp(col: str) -> str:
    """Serial at the curated stage: spaces trimmed, case kept."""
    return f"trim({col}, ' ')"


CUSTOMER_COLS = (
    "customerName, email, phone, birthDay, serialNumber, registrationDate, lastUpdateDate, "
    "shareWithResearchAsOfDate, shareWithPublicAsOfDate, shareWithFriendsAsOfDate, ingest_date"
)

# Landing customers with normalised email and instants.
CUSTOMER_NORMALISED = f"""
cn AS (
  SELECT customerName, {norm('email')} AS email, phone, birthDay, serialNumber,
         {ms('registrationDate')} AS registrationDate,
         {ms('lastUpdateDate')} AS lastUpdateDate,
         {ms('shareWithResearchAsOfDate')} AS shareWithResearchAsOfDate,
         {ms('shareWithPublicAsOfDate')} AS shareWithPublicAsOfDate,
         {ms('shareWithFriendsAsOfDate')} AS shareWithFriendsAsOfDate,
         ingest_date
  FROM customer_landing
)"""

_NEWEST_ORDER = """ORDER BY lastUpdateDate DESC NULLS LAST, customerName DESC NULLS LAST, phone DESC NULLS LAST,
           birthDay DESC NULLS LAST, serialNumber DESC NULLS LAST, registrationDate DESC NULLS LAST,
           shareWithResearchAsOfDate DESC NULLS LAST, shareWithPublicAsOfDate DESC NULLS LAST,
           shareWithFriendsAsOfDate DESC NULLS LAST, ingest_date DESC NULLS LAST"""


def newest_per_email(source: str, where: str = "TRUE") -> str:
    return f"""
  SELECT {CUSTOMER_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY email {_NEWEST_ORDER}) AS rn
    FROM {source} WHERE {where}
  ) WHERE rn = 1"""


# Trusted customers (ct): newest consenting version per email, with the bucket.
CUSTOMER_TRUSTED = f"""{CUSTOMER_NORMALISED},
ct AS (
  SELECT {CUSTOMER_COLS}, CASE WHEN length(email) > 0 THEN substr(email, 1, 1) END AS email_bucket
  FROM ({newest_per_email('cn', 'shareWithResearchAsOfDate IS NOT NULL')})
)"""

# Readings with normalised user and time (rn_all) and the consent-gated ones (gr).
READINGS_GATED = f"""
rn_all AS (
  SELECT {norm('"user"')} AS "user", {ms('"timestamp"')} AS "timestamp", x, y, z, ingest_date
  FROM accelerometer_landing
),
gr AS (
  SELECT r."user", r."timestamp", r.x, r.y, r.z, r.ingest_date
  FROM rn_all r JOIN ct ON r."user" = ct.email AND r."timestamp" >= ct.shareWithResearchAsOfDate
)"""

# Trusted steps (st): time in ms, one row per stored (serial, time).
STEPS_TRUSTED = f"""
st AS (
  SELECT sensorReadingTime, serialNumber, distanceFromObject, ingest_date FROM (
    SELECT *, row_number() OVER (PARTITION BY serialNumber, sensorReadingTime
                                 ORDER BY distanceFromObject ASC NULLS FIRST, ingest_date ASC NULLS FIRST) AS rn
    FROM (SELECT {ms('sensorReadingTime')} AS sensorReadingTime, serialNumber, distanceFromObject, ingest_date
          FROM step_trainer_landing)
  ) WHERE rn = 1
)"""

# Curated customers (cc): distinct trusted customers with a gated reading.
CUSTOMER_CURATED = """
cc AS (
  SELECT DISTINCT * FROM ct WHERE email IN (SELECT "user" FROM gr WHERE "user" IS NOT NULL)
)"""

# Curated steps (sc): trimmed serials of curated devices, one row per (serial, time).
STEPS_CURATED = f"""
sc_in AS (
  SELECT sensorReadingTime, {trim_sp('serialNumber')} AS serialNumber, distanceFromObject, ingest_date FROM st
  WHERE {trim_sp('serialNumber')} IN (SELECT {trim_sp('serialNumber')} FROM cc WHERE serialNumber IS NOT NULL)
),
sc AS (
  SELECT sensorReadingTime, serialNumber, distanceFromObject, ingest_date FROM (
    SELECT *, row_number() OVER (PARTITION BY serialNumber, sensorReadingTime
                                 ORDER BY distanceFromObject ASC NULLS FIRST, ingest_date ASC NULLS FIRST) AS rn
    FROM sc_in
  ) WHERE rn = 1
)"""

# The feature table (ml).
FEATURES = f"""
ml AS (
  SELECT a."timestamp", a.x, a.y, a.z, s.distanceFromObject, {trim_sp('c.serialNumber')} AS serialNumber
  FROM gr a
  JOIN cc c ON a."user" = c.email
  JOIN st s ON {trim_sp('s.serialNumber')} = {trim_sp('c.serialNumber')} AND s.sensorReadingTime = a."timestamp"
)"""

GATED_CTES = f"{CUSTOMER_TRUSTED},{READINGS_GATED},{STEPS_TRUSTED},{CUSTOMER_CURATED},{STEPS_CURATED},{FEATURES}"
GATED_CHAIN = f"WITH {GATED_CTES}"

# Basic rules: values as stored, emails normalised.
BASIC_CTES = f"""
bc AS (
  SELECT customerName, {norm('email')} AS email, phone, birthDay, serialNumber, registrationDate, lastUpdateDate,
         shareWithResearchAsOfDate, shareWithPublicAsOfDate, shareWithFriendsAsOfDate, ingest_date
  FROM customer_landing
  WHERE shareWithResearchAsOfDate IS NOT NULL AND shareWithResearchAsOfDate <> 0
),
br AS (
  SELECT {norm('"user"')} AS "user", "timestamp", x, y, z, ingest_date FROM accelerometer_landing
  WHERE {norm('"user"')} IN (SELECT email FROM bc WHERE email IS NOT NULL)
),
bpairs AS (
  SELECT r."user", r."timestamp", r.x, r.y, r.z, r.ingest_date, c.shareWithResearchAsOfDate
  FROM (SELECT {norm('"user"')} AS "user", "timestamp", x, y, z, ingest_date FROM accelerometer_landing) r
  JOIN bc c ON r."user" = c.email AND r."timestamp" >= c.shareWithResearchAsOfDate
),
bs AS (
  SELECT sensorReadingTime, serialNumber, distanceFromObject, ingest_date FROM (
    SELECT *, row_number() OVER (PARTITION BY serialNumber, sensorReadingTime
                                 ORDER BY distanceFromObject ASC NULLS FIRST, ingest_date ASC NULLS FIRST) AS rn
    FROM step_trainer_landing
  ) WHERE rn = 1
),
bcc AS (
  SELECT * FROM bc WHERE email IN (SELECT "user" FROM br WHERE "user" IS NOT NULL)
),
bsc AS (
  SELECT * FROM bs WHERE serialNumber IN (SELECT serialNumber FROM bcc WHERE serialNumber IS NOT NULL)
),
bml AS (
  SELECT r."timestamp", r.x, r.y, r.z, s.distanceFromObject, c.serialNumber
  FROM br r
  JOIN bcc c ON r."user" = c.email
  JOIN bsc s ON s.serialNumber = c.serialNumber AND s.sensorReadingTime = r."timestamp"
)"""

BASIC_CHAIN = f"WITH {BASIC_CTES}"
