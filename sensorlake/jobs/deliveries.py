"""Jobs over whole deliveries: strict loads, the zone build from all sources, last-seen records and consent withdrawal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.instants import epoch_millis
from sensorlake.functions.text import normalize_email, trim_serial
from sensorlake.jobs import sql_fragments as q
from sensorlake.jobs.audits import CONSENT_WITHDRAWAL_AUDIT_SQL
from sensorlake.operators.dedupe import last_seen_per_key, latest_per_key, recency_column
from sensorlake.plans import reports
from sensorlake.plans.build import STAGES, ZoneBuild
from sensorlake.settings import lake_for
from sensorlake.sources import raw_lines
from sensorlake.sources.deliveries import AllDeliveries
from sensorlake.sources.sinks import sink_catalog_table
from sensorlake.sources.tables import Landing

LAST_SEEN_REPORT_SQL = f"""
WITH c AS (
  SELECT * REPLACE ({q.norm('email')} AS email, {q.ms('lastUpdateDate')} AS lastUpdateDate) FROM customer_landing
),
a AS (
  SELECT {q.norm('"user"')} AS k, {q.ms('"timestamp"')} AS t, x, y, z, ingest_date FROM accelerometer_landing
),
s AS (
  SELECT {q.trim_sp('serialNumber')} AS k, {q.ms('sensorReadingTime')} AS t, distanceFromObject, ingest_date
  FROM step_trainer_landing
)
SELECT 'customer' AS feed, email AS entity, 'lastUpdateDate' AS recency_column, lastUpdateDate AS last_seen, ingest_date
FROM ({q.newest_per_email('c')})
UNION ALL SELECT 'accelerometer', k, 'timestamp', t, ingest_date FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY t DESC NULLS LAST, x DESC NULLS LAST, y DESC NULLS LAST,
                               z DESC NULLS LAST, ingest_date DESC) AS n FROM a) WHERE n = 1
UNION ALL SELECT 'step_trainer', k, 'sensorReadingTime', t, ingest_date FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY t DESC NULLS LAST, distanceFromObject DESC NULLS LAST,
                               ingest_date DESC) AS n FROM s) WHERE n = 1"""

CONSENT_WITHDRAWAL_PURGE_SQL = f"""{q.GATED_CHAIN},
w AS (SELECT email FROM ({CONSENT_WITHDRAWAL_AUDIT_SQL})),
cc2 AS (SELECT email, {q.trim_sp('serialNumber')} AS serial FROM cc WHERE email NOT IN (SELECT email FROM w)),
n AS (
  SELECT 'customer_trusted' AS table_name, (SELECT count(*) FROM ct) AS n_before,
         (SELECT count(*) FROM ct WHERE email IS NULL OR email NOT IN (SELECT email FROM w)) AS n_after
  UNION ALL SELECT 'accelerometer_trusted', (SELECT count(*) FROM gr),
         (SELECT count(*) FROM gr WHERE "user" NOT IN (SELECT email FROM w))
  UNION ALL SELECT 'step_trainer_trusted', (SELECT count(*) FROM st), (SELECT count(*) FROM st)
  UNION ALL SELECT 'customer_curated', (SELECT count(*) FROM cc), (SELECT count(*) FROM cc2)
  UNION ALL SELECT 'step_trainer_curated', (SELECT count(*) FROM sc),
         (SELECT count(*) FROM sc WHERE serialNumber IN (SELECT serial FROM cc2 WHERE serial IS NOT NULL))
  UNION ALL SELECT 'machine_learning_curated', (SELECT count(*) FROM ml),
         (SELECT count(*) FROM gr a JOIN cc2 ON a."user" = cc2.email
          JOIN st ON {q.trim_sp('st.serialNumber')} = cc2.serial AND st.sensorReadingTime = a."timestamp")
)
SELECT table_name, n_before, n_before - n_after AS n_removed, n_after FROM n"""


def zone_build_all_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All six zone tables built from the landing tables and the raw lines together; returns the feature table."""
    lake = lake_for(spark, landing_dir, "zone_build_all_deliveries")
    return ZoneBuild(spark, AllDeliveries(spark, landing_dir), lake).run()["machine_learning_curated"]


def step_files_strict_load(spark: SparkSession, landing_dir: str, strict: bool = False) -> DataFrame:
    """Typed step readings of clean raw files only; with ``strict`` any bad file fails the run."""
    return raw_lines.step_files_strict(spark, Landing(spark, landing_dir).lines, strict)


def newest_rows(feed: DataFrame, key: str) -> DataFrame:
    """Each key's newest whole row, by the feed's recency column (then in ms) or else by delivery order."""
    column = recency_column(feed)
    if column is None:
        return last_seen_per_key(feed, [key])
    return latest_per_key(feed.withColumn(column, epoch_millis(F.col(column))), [key], column)


def last_seen_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """When each customer, phone and device was last heard of; writes the newest row of each as a table per feed."""
    landing = Landing(spark, landing_dir)
    lake = lake_for(spark, landing_dir, "last_seen_report")
    feeds = {"customer": (landing.customers, "email", normalize_email),
             "accelerometer": (landing.accelerometer, "user", normalize_email),
             "step_trainer": (landing.steps, "serialNumber", trim_serial)}
    out = None
    for feed, (rows, key, normalise) in feeds.items():
        newest = sink_catalog_table(spark, newest_rows(rows.withColumn(key, normalise(F.col(key))), key), lake,
                                    "landing", f"{feed}_newest")
        column = recency_column(rows)
        seen = newest.select(F.lit(feed).alias("feed"), F.col(key).alias("entity"),
                             F.lit(column).cast("string").alias("recency_column"),
                             (F.col(column) if column else F.lit(None)).cast("bigint").alias("last_seen"), "ingest_date")
        out = seen if out is None else out.unionByName(seen)
    return out


def purge_withdrawn(zb: ZoneBuild) -> dict[str, tuple[int, int]]:
    """Remove customers who withdrew their consent from the tables of a finished build.

    Their rows leave the storage too: older versions of the tables are
    overwritten, and the list of withdrawn customers is emptied.  Returns each
    table's row counts before and after.  A second call removes nothing more.
    """
    def counts() -> dict[str, int]:
        return {s.name: zb.tables[s.name].count() for s in STAGES}

    before, t = counts(), zb.tables
    audit = reports.consent_withdrawal_audit(zb.landing.customers, t["customer_trusted"], t["accelerometer_trusted"])
    withdrawn = sink_catalog_table(zb.spark, audit.select("email"), zb.lake, "trusted", "withdrawn_customers")

    def remaining(rows: DataFrame, key: str) -> DataFrame:
        return rows.join(withdrawn.select(F.col("email").alias("__gone")), F.col(key) == F.col("__gone"), "left_anti")

    for stage, key in (("customer_trusted", "email"), ("accelerometer_trusted", "user"), ("customer_curated", "email")):
        zb.replace(stage, remaining(t[stage], key))
    # these have no customer column, and a device may be shared with a customer who stays
    zb.run_stage("step_trainer_curated")
    zb.run_stage("machine_learning_curated")
    for stage in STAGES:
        if stage.name != "step_trainer_trusted":  # no customer's data depends on consent there
            zb.overwrite_versions(stage.name)
    sink_catalog_table(zb.spark, zb.spark.createDataFrame([], "email string"), zb.lake, "trusted", "withdrawn_customers")
    after = counts()
    return {name: (n, after[name]) for name, n in before.items()}


def consent_withdrawal_purge(spark: SparkSession, landing_dir: str, shared: bool = False) -> DataFrame:
    """Purge withdrawn customers from the zone tables, and report what each table lost and kept.

    With ``shared`` these are the tables that the zone jobs and reports use; a
    later build from the landing feeds brings the customers back, so purge
    after each.  Otherwise the job builds a set of tables of its own.
    """
    if shared:
        zb = ZoneBuild.current(spark, landing_dir)
        zb.ensure([s.name for s in STAGES])
    else:
        zb = ZoneBuild(spark, Landing(spark, landing_dir), lake_for(spark, landing_dir, "consent_withdrawal_purge"))
        zb.run()
    rows = [(name, n, n - left, left) for name, (n, left) in purge_withdrawn(zb).items()]
    return spark.createDataFrame(rows, "table_name string, n_before bigint, n_removed bigint, n_after bigint")
