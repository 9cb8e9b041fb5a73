"""Operational insight jobs: consent coverage and lag, sensor outages and device pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.jobs import sql_fragments as q
from sensorlake.jobs.zones import zone_tables
from sensorlake.plans import reports
from sensorlake.sources.tables import Landing

CONSENT_COVERAGE_BY_DAY_SQL = f"""WITH {q.CUSTOMER_TRUSTED},{q.READINGS_GATED},
j AS (
  SELECT r."timestamp" AS t, c.email, c.shareWithResearchAsOfDate AS cons
  FROM rn_all r LEFT JOIN (SELECT * FROM ct WHERE email IS NOT NULL) c ON r."user" = c.email
  WHERE r."timestamp" IS NOT NULL
)
SELECT CAST(CAST(epoch_ms(t) AS DATE) AS VARCHAR) AS reading_date, count(*) AS n_readings,
       count(*) FILTER (WHERE email IS NOT NULL AND t >= cons) AS n_gated,
       count(*) FILTER (WHERE email IS NOT NULL AND t < cons) AS n_before_consent,
       count(*) FILTER (WHERE email IS NULL) AS n_untrusted
FROM j GROUP BY 1"""

DEVICE_READING_GAPS_SQL = f"""
WITH t AS (
  SELECT DISTINCT {q.trim_sp('serialNumber')} AS serialNumber, {q.ms('sensorReadingTime')} AS t
  FROM step_trainer_landing WHERE serialNumber IS NOT NULL AND sensorReadingTime IS NOT NULL
),
n AS (SELECT serialNumber, t, lead(t) OVER (PARTITION BY serialNumber ORDER BY t) AS nxt FROM t)
SELECT serialNumber, t AS gap_start, nxt AS gap_end, nxt - t AS gap_ms FROM n WHERE nxt - t > 3600000"""

DEVICE_PAIRING_RATE_SQL = f"""{q.GATED_CHAIN}
SELECT sc.serialNumber, CAST(CAST(epoch_ms(sc.sensorReadingTime) AS DATE) AS VARCHAR) AS reading_date,
       count(*) AS n_steps, count(p.serialNumber) AS n_paired,
       CAST(count(p.serialNumber) AS DOUBLE) / count(*) AS pairing_rate
FROM sc LEFT JOIN (SELECT DISTINCT serialNumber, "timestamp" FROM ml) p
  ON sc.serialNumber = p.serialNumber AND sc.sensorReadingTime = p."timestamp"
GROUP BY 1, 2"""

CONSENT_LAG_BY_MONTH_SQL = f"""WITH {q.CUSTOMER_TRUSTED},
l AS (
  SELECT substr(CAST(CAST(epoch_ms(registrationDate) AS DATE) AS VARCHAR), 1, 7) AS registration_month,
         CASE WHEN registrationDate IS NOT NULL AND shareWithResearchAsOfDate > 0
              THEN shareWithResearchAsOfDate - registrationDate END AS lag
  FROM ct
)
SELECT registration_month, count(*) AS n_customers, count(lag) AS n_dated_consent, min(lag) AS min_lag_ms,
       CAST(sum(lag) AS DOUBLE) / count(lag) AS avg_lag_ms, max(lag) AS max_lag_ms,
       count(*) FILTER (WHERE lag < 0) AS n_consent_before_registration
FROM l GROUP BY 1"""


def consent_coverage_by_day(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per reading date: readings under consent, before consent, and without a trusted owner."""
    trusted = zone_tables(spark, landing_dir, ["customer_trusted"])["customer_trusted"]
    return reports.consent_coverage_by_day(Landing(spark, landing_dir).accelerometer, trusted)


def device_reading_gaps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per device, silent periods of more than an hour between consecutive step readings."""
    return reports.device_reading_gaps(Landing(spark, landing_dir).steps)


def device_pairing_rate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per curated device and day, the share of step readings paired with an accelerometer reading.

    A device whose rate drops while it keeps sending has a clock that drifted
    from its owner's phone, or is used by someone else.
    """
    t = zone_tables(spark, landing_dir, ["step_trainer_curated", "machine_learning_curated"])
    return reports.device_pairing_rate(t["step_trainer_curated"], t["machine_learning_curated"])


def consent_lag_by_month(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per registration month of trusted customers, the time from sign-up to research consent."""
    trusted = zone_tables(spark, landing_dir, ["customer_trusted"])["customer_trusted"]
    return reports.consent_lag_by_month(trusted)
