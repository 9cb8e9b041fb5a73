"""Jobs over curated devices: training-set sizes, measuring sessions and nearest phone readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.jobs import sql_fragments as q
from sensorlake.jobs.zones import zone_tables
from sensorlake.plans import devices

_DEVICE_READINGS = f"""
dr AS (
  SELECT {q.trim_sp('c.serialNumber')} AS serialNumber, a."timestamp", a.x, a.y, a.z
  FROM gr a JOIN cc c ON a."user" = c.email WHERE c.serialNumber IS NOT NULL
)"""

FEATURE_ROWS_BY_DEVICE_DAY_SQL = f"""{q.GATED_CHAIN},{_DEVICE_READINGS},
f AS (SELECT serialNumber, CAST(epoch_ms("timestamp") AS DATE) AS d, count(*) AS n FROM ml GROUP BY 1, 2),
r AS (
  SELECT serialNumber, CAST(epoch_ms("timestamp") AS DATE) AS d, count(*) AS n, count(k) AS covered
  FROM dr LEFT JOIN (SELECT DISTINCT {q.trim_sp('serialNumber')} AS k, sensorReadingTime AS t FROM st) s
    ON s.k = dr.serialNumber AND s.t = dr."timestamp"
  GROUP BY 1, 2
)
SELECT r.serialNumber, CAST(r.d AS VARCHAR) AS reading_date, coalesce(f.n, 0) AS n_features, r.n AS n_readings,
       r.covered AS n_covered, r.covered / r.n AS covered_share
FROM r LEFT JOIN f ON f.serialNumber = r.serialNumber AND f.d = r.d"""

BALANCE_SESSIONS_SQL = f"""{q.GATED_CHAIN},
g AS (
  SELECT *, sqrt(x * x + y * y + z * z) AS m, "timestamp" - lag("timestamp") OVER w AS step
  FROM ml WINDOW w AS (PARTITION BY serialNumber ORDER BY "timestamp")
),
s AS (
  SELECT *, count(*) FILTER (WHERE step IS NULL OR step > 60000) OVER (PARTITION BY serialNumber ORDER BY "timestamp") AS k
  FROM g
)
SELECT serialNumber, min("timestamp") AS start_at, max("timestamp") AS end_at, count(*) AS n_rows,
       count(DISTINCT "timestamp") AS n_instants, avg(m) AS mean_magnitude, stddev_samp(m) AS sd_magnitude,
       avg(distanceFromObject) AS mean_distance
FROM s GROUP BY serialNumber, k"""

NEAREST_READING_ALIGNMENT_SQL = f"""{q.GATED_CHAIN},{_DEVICE_READINGS}
SELECT serialNumber, sensorReadingTime, distanceFromObject, "timestamp", "timestamp" - sensorReadingTime AS offset_ms,
       x, y, z
FROM (
  SELECT sc.serialNumber, sensorReadingTime, distanceFromObject, "timestamp", x, y, z,
         row_number() OVER (PARTITION BY sc.serialNumber, sensorReadingTime
                            ORDER BY abs("timestamp" - sensorReadingTime), "timestamp",
                                     x NULLS FIRST, y NULLS FIRST, z NULLS FIRST) AS place
  FROM sc JOIN dr ON dr.serialNumber = sc.serialNumber
    AND dr."timestamp" BETWEEN sensorReadingTime - 500 AND sensorReadingTime + 500
) WHERE place = 1"""

DEVICE_CLOCK_OFFSET_SQL = f"""{q.GATED_CHAIN},{_DEVICE_READINGS},
m AS (
  SELECT serialNumber, t - sensorReadingTime AS o, count(*) AS n
  FROM sc JOIN (SELECT DISTINCT serialNumber, "timestamp" AS t FROM dr) USING (serialNumber)
  WHERE t BETWEEN sensorReadingTime - 60000 AND sensorReadingTime + 60000 GROUP BY 1, 2
)
SELECT serialNumber, first(o ORDER BY n DESC, abs(o), o) AS offset_ms, max(n) AS n_matched,
       coalesce(sum(n) FILTER (WHERE o = 0), 0) AS n_exact,
       (SELECT count(*) FROM sc WHERE sc.serialNumber = m.serialNumber) AS n_steps
FROM m GROUP BY serialNumber"""


def feature_rows_by_device_day(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Feature rows per device and day, and the share of the day's phone readings they cover."""
    t = zone_tables(spark, landing_dir, ["step_trainer_trusted", "machine_learning_curated"])
    return devices.feature_rows_by_device_day(t["customer_curated"], t["accelerometer_trusted"],
                                              t["step_trainer_trusted"], t["machine_learning_curated"])


def balance_sessions(spark: SparkSession, landing_dir: str, gap_ms: int = devices.SESSION_GAP_MS) -> DataFrame:
    """The feature table as continuous measuring sessions per device, for balance analysis."""
    features = zone_tables(spark, landing_dir, ["machine_learning_curated"])["machine_learning_curated"]
    return devices.balance_sessions(features, gap_ms)


def nearest_reading_alignment(spark: SparkSession, landing_dir: str, within_ms: int = devices.NEAREST_MS) -> DataFrame:
    """Step readings with the closest phone reading, also where the clocks are some milliseconds apart."""
    t = zone_tables(spark, landing_dir, ["step_trainer_curated", "accelerometer_trusted"])
    return devices.nearest_readings(t["step_trainer_curated"], t["customer_curated"], t["accelerometer_trusted"], within_ms)


def device_clock_offset(spark: SparkSession, landing_dir: str, reach_ms: int = devices.REACH_MS) -> DataFrame:
    """Each device's constant clock difference from its owners' phones, which keeps its readings out of the feature table."""
    t = zone_tables(spark, landing_dir, ["step_trainer_curated", "accelerometer_trusted"])
    return devices.device_clock_offsets(t["step_trainer_curated"], t["customer_curated"], t["accelerometer_trusted"], reach_ms)
