"""Runnable zone jobs: each reads a landing folder and writes its zone table.

Every function takes ``(spark, landing_dir)``, where ``landing_dir`` holds one
Parquet table per feed (``customer_landing.parquet`` and so on).  Outputs are
written under the session's shared folder (see :mod:`sensorlake.settings`),
replaced on every run and registered in the catalog; the returned DataFrame
reads the written table back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.jobs import sql_fragments as q
from sensorlake.plans import zones
from sensorlake.plans.build import STAGES, ZoneBuild
from sensorlake.settings import lake_for
from sensorlake.sources.sinks import sink_catalog_table
from sensorlake.sources.tables import Landing

# Reference SQL (DuckDB over the landing tables) stating what each job returns.
CUSTOMER_TRUSTED_SQL = f"WITH {q.CUSTOMER_TRUSTED} SELECT * FROM ct"
ACCELEROMETER_TRUSTED_SQL = f"WITH {q.CUSTOMER_TRUSTED},{q.READINGS_GATED} SELECT * FROM gr"
STEP_TRAINER_TRUSTED_SQL = f"WITH {q.STEPS_TRUSTED} SELECT * FROM st"
CUSTOMER_CURATED_SQL = f"WITH {q.CUSTOMER_TRUSTED},{q.READINGS_GATED},{q.CUSTOMER_CURATED} SELECT * FROM cc"
STEP_TRAINER_CURATED_SQL = f"{q.GATED_CHAIN} SELECT * FROM sc"
MACHINE_LEARNING_CURATED_SQL = f"{q.GATED_CHAIN} SELECT * FROM ml"
MACHINE_LEARNING_CURATED_BASIC_SQL = f"{q.BASIC_CHAIN} SELECT * FROM bml"
ZONE_BUILD_GATED_SQL = f"""{q.GATED_CHAIN}
SELECT 'trusted' AS zone, 'customer_trusted' AS table_name, count(*) AS n_rows FROM ct
UNION ALL SELECT 'trusted', 'accelerometer_trusted', count(*) FROM gr
UNION ALL SELECT 'trusted', 'step_trainer_trusted', count(*) FROM st
UNION ALL SELECT 'curated', 'customer_curated', count(*) FROM cc
UNION ALL SELECT 'curated', 'step_trainer_curated', count(*) FROM sc
UNION ALL SELECT 'curated', 'machine_learning_curated', count(*) FROM ml"""


def zone_tables(spark: SparkSession, landing_dir: str, targets: list[str]) -> dict[str, DataFrame]:
    """The current zone tables of the lake built from ``landing_dir``, for reports.

    A stage is written anew if its current table comes from other landing files
    or other library code, else it is read as it is.
    """
    return ZoneBuild.current(spark, landing_dir).ensure(targets)


def _single(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Write a new version of one zone table, from current versions of the tables that it needs."""
    return ZoneBuild.current(spark, landing_dir).ensure([name], rebuild=[name])[name]


def customer_trusted(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Latest consenting version per normalised email, partitioned by the email's first letter."""
    return _single(spark, landing_dir, "customer_trusted")


def accelerometer_trusted(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Readings of trusted customers taken at or after their research consent."""
    return _single(spark, landing_dir, "accelerometer_trusted")


def step_trainer_trusted(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Step readings with time in ms and one row per stored (serial, time)."""
    return _single(spark, landing_dir, "step_trainer_trusted")


def customer_curated(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trusted customers with at least one consent-gated reading."""
    return _single(spark, landing_dir, "customer_curated")


def step_trainer_curated(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Deduplicated, trimmed-serial step readings of curated customers' devices."""
    return _single(spark, landing_dir, "step_trainer_curated")


def machine_learning_curated(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The feature table: gated readings paired with the owner's device reading at the same millisecond."""
    return _single(spark, landing_dir, "machine_learning_curated")


def machine_learning_curated_basic(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Feature table under the basic rules, written to the curated zone."""
    land = Landing(spark, landing_dir)
    chain = zones.BasicChain(land.customers, land.accelerometer, land.steps)
    lake = lake_for(spark, landing_dir, "machine_learning_curated_basic")
    return sink_catalog_table(spark, chain.features, lake, "curated", "machine_learning_curated_basic")


def zone_build_gated(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All six zone tables in dependency order; one row per written table with its row count."""
    zb = ZoneBuild.current(spark, landing_dir)
    names = [s.name for s in STAGES]
    zb.ensure(names, rebuild=names)
    return zb.counts()
