"""Operational jobs: landing registration, partition backfill and a resumed zone build."""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.jobs import sql_fragments as q
from sensorlake.jobs.zones import ZONE_BUILD_GATED_SQL
from sensorlake.plans import zones
from sensorlake.plans.build import STAGE_BY_NAME, STAGES, ZoneBuild
from sensorlake.schemas import ACCELEROMETER_LANDING
from sensorlake.settings import lake_for
from sensorlake.sources.landing import land_and_register
from sensorlake.sources.sinks import register_table, sink_one_partition
from sensorlake.sources.tables import Landing


LANDING_REGISTRATION_SQL = """
SELECT 'customer' AS feed, ingest_date, count(*) AS n_rows FROM customer_landing GROUP BY ingest_date
UNION ALL SELECT 'accelerometer', ingest_date, count(*) FROM accelerometer_landing GROUP BY ingest_date
UNION ALL SELECT 'step_trainer', ingest_date, count(*) FROM step_trainer_landing GROUP BY ingest_date"""

BACKFILL_INGEST_DATE_SQL = f"""WITH {q.CUSTOMER_TRUSTED},{q.READINGS_GATED}
SELECT * FROM gr WHERE ingest_date = (SELECT max(ingest_date) FROM accelerometer_landing)"""

ZONE_BUILD_RESUME_SQL = ZONE_BUILD_GATED_SQL


def landing_registration(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Land the three feeds as JSON Lines per ingest date, register external tables, count per partition."""
    landing = Landing(spark, landing_dir)
    lake = lake_for(spark, landing_dir, "landing_registration")
    tables = land_and_register(spark, lake, {
        "customer": landing.customers, "accelerometer": landing.accelerometer, "step_trainer": landing.steps})
    parts = [spark.table(t).groupBy("ingest_date").agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(feed).alias("feed"), "ingest_date", "n_rows") for feed, t in tables.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def latest_ingest_date(readings: DataFrame) -> str:
    """The most recent delivery date of a feed (one aggregated value)."""
    return readings.agg(F.max("ingest_date")).first()[0]


def backfill_ingest_date(spark: SparkSession, landing_dir: str, ingest_date: str | None = None) -> DataFrame:
    """Rebuild the trusted readings of one ingest date, replacing only that partition.

    The trusted readings table is partitioned by ``ingest_date``.  The rebuild
    reads only the landing rows of that date (the filter reaches the scan),
    gates them against the trusted customers and replaces that one partition,
    leaving all others untouched; rerunning it gives the same table.  The
    table is built first if it does not exist yet.  Without ``ingest_date`` the
    latest delivery date is rebuilt.
    """
    landing = Landing(spark, landing_dir)
    lake = lake_for(spark, landing_dir, "backfill_ingest_date")
    zb = ZoneBuild(spark, landing, lake)
    customers = zb.run(["customer_trusted"])["customer_trusted"]
    stage = STAGE_BY_NAME["accelerometer_trusted"]
    if zb.location(stage.name) is None:
        zb.run_stage(stage.name)
    path = zb.location(stage.name)
    day = ingest_date or latest_ingest_date(landing.accelerometer)
    rows = zones.accelerometer_trusted(landing.accelerometer.where(F.col("ingest_date") == F.lit(day)), customers)
    sink_one_partition(rows, path, "ingest_date", day)
    table = register_table(spark, lake, stage.name, path, ACCELEROMETER_LANDING, ["ingest_date"])
    return spark.table(table).where(F.col("ingest_date") == F.lit(day))


def zone_build_resume(spark: SparkSession, landing_dir: str, stop_after: str = "customer_curated") -> DataFrame:
    """The six-table build stopped after ``stop_after`` and during the next stage's write, then resumed.

    The restart keeps the stages the first attempt committed, replaces the
    table whose write was cut short, and builds the rest.
    """
    landing = Landing(spark, landing_dir)
    lake = lake_for(spark, landing_dir, "zone_build_resume")
    run_id = uuid.uuid4().hex
    first = ZoneBuild(spark, landing, lake, run_id)
    first.run(stop_after=stop_after)
    names = [s.name for s in STAGES]
    if stop_after in names[:-1]:
        _interrupted_write(first, names[names.index(stop_after) + 1])
    resumed = ZoneBuild(spark, landing, lake, run_id)
    resumed.run(resume=True)
    return resumed.counts()


def _interrupted_write(zb: ZoneBuild, stage: str) -> None:
    """Start writing ``stage`` and fail the write job part-way, as a lost driver would leave it."""
    s = next(st for st in STAGES if st.name == stage)
    plan = zb.plan(stage)
    # every task fails on its first row
    failing = plan.withColumn("__stop", F.raise_error(F.lit("write interrupted")))
    try:
        failing.write.mode("overwrite").parquet(f"{zb.lake.path(s.zone, s.name)}/{zb.next_version(stage)}")
    except PySparkException:
        pass
