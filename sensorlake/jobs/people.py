"""Jobs about people: consent over time, access to personal data, unknown senders and active users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import storage
from sensorlake.functions.text import normalize_email
from sensorlake.jobs import sql_fragments as q
from sensorlake.operators.columns import union_batches
from sensorlake.plans import privacy, senders
from sensorlake.settings import lake_for
from sensorlake.sources import raw_lines
from sensorlake.sources.sinks import register_table, sink_partition_replace
from sensorlake.sources.tables import Landing

CONSENT_AS_OF_GATE_SQL = f"""WITH {q.CUSTOMER_TRUSTED},{q.READINGS_GATED},
v AS (
  SELECT email, lastUpdateDate AS version_from, max(shareWithResearchAsOfDate) AS consent_from
  FROM cn WHERE email IS NOT NULL GROUP BY 1, 2
),
p AS (SELECT *, lead(version_from) OVER (PARTITION BY email ORDER BY version_from NULLS FIRST) AS until FROM v)
SELECT r.*, version_from, consent_from
FROM rn_all r JOIN p ON r."user" = p.email AND (version_from IS NULL OR r."timestamp" >= version_from)
  AND (until IS NULL OR r."timestamp" < until)
WHERE consent_from <= r."timestamp" """


def consent_as_of_gate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Readings judged by the customer version valid at their time, so withdrawn and renewed consent count for their period."""
    landing = Landing(spark, landing_dir)
    return privacy.consent_as_of(landing.accelerometer, landing.customers)


def subject_access_export(spark: SparkSession, landing_dir: str, email: str | None = None) -> DataFrame:
    """Write every record about each person, from tables and raw lines, and return the export.

    The table is sorted by person, so a filter on ``person`` reads only the
    files and row groups of that person.  With ``email`` the existing export is
    read for one person, without writing it anew.
    """
    lake = lake_for(spark, landing_dir, "subject_access_export")
    path = lake.path("exports", "records_by_person")
    if email is not None:
        return spark.read.parquet(path).where(F.col("person") == normalize_email(F.lit(email)))
    landing = Landing(spark, landing_dir)
    feeds = [union_batches([table, lines(spark, landing.lines)]) for table, lines in (
        (landing.customers, raw_lines.customer_lines_typed), (landing.accelerometer, raw_lines.accelerometer_lines_typed),
        (landing.steps, raw_lines.step_lines_typed))]
    records = privacy.records_by_person(*feeds)
    # times spread a person with very many records over several files
    order = ["person", "feed", "timestamp", "sensorReadingTime"]
    records.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)
    return spark.table(register_table(spark, lake, "records_by_person", path, records.schema))


def orphan_sender_matches(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unknown senders with the customer emails that differ by one typing error."""
    landing = Landing(spark, landing_dir)
    return senders.misspelt_senders(landing.accelerometer, landing.customers)


def rolling_active_users(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimated distinct users over the last 7 and 28 days, for each reading date.

    A sketch of each delivery's users per date is kept in the lake.  A run reads
    only the rows of ingest dates that have none yet.
    """
    path = lake_for(spark, landing_dir, "rolling_active_users").path("insights", "daily_user_sketches")
    stored = spark.read.schema("reading_date date, users binary, ingest_date string")
    readings = Landing(spark, landing_dir).accelerometer
    if storage.exists(spark, path):
        known = [r[0] for r in stored.parquet(path).select("ingest_date").distinct().collect()]  # one per delivery
        readings = readings.where(~F.col("ingest_date").isin(known))
    sink_partition_replace(senders.daily_user_sketches(readings), path, "ingest_date")
    return senders.rolling_users(stored.parquet(path))
