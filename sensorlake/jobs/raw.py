"""Jobs over raw landing lines (``landing_lines``): typed loads, validation and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.instants import epoch_millis
from sensorlake.operators.columns import union_batches
from sensorlake.settings import lake_for
from sensorlake.sources import raw_lines
from sensorlake.sources.json_files import scan_json_inferred, write_lines_as_files
from sensorlake.sources.sinks import sink_catalog_table
from sensorlake.sources.tables import Landing


def _lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    return Landing(spark, landing_dir).lines


def landing_json_inferred(spark: SparkSession, landing_dir: str, feed: str = "accelerometer") -> DataFrame:
    """One feed's raw lines landed as JSON Lines files and read back with an inferred schema.

    Unparseable lines become rows carrying only their text in ``_corrupt_record``.
    """
    lake = lake_for(spark, landing_dir, "landing_json_inferred")
    path = lake.path("landing", f"{feed}_raw")
    write_lines_as_files(_lines(spark, landing_dir).where(F.col("feed") == F.lit(feed)), path)
    return scan_json_inferred(spark, path)


def accelerometer_lines_typed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed accelerometer rows from raw lines, bad lines skipped, any time spelling and format."""
    return raw_lines.accelerometer_lines_typed(spark, _lines(spark, landing_dir))


def step_lines_typed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed step-trainer rows from raw lines, bad lines skipped."""
    return raw_lines.step_lines_typed(spark, _lines(spark, landing_dir))


def customer_lines_typed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed customer records from raw lines, bad lines skipped."""
    return raw_lines.customer_lines_typed(spark, _lines(spark, landing_dir))


def landing_json_validate(spark: SparkSession, landing_dir: str, strict: bool = False) -> DataFrame:
    """Per landing file: whether it is clean JSON Lines; with ``strict`` a bad file fails the run."""
    return raw_lines.validate(spark, _lines(spark, landing_dir), strict=strict)


def landing_quarantine(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Writes the quarantine table of bad raw lines with a reason and returns it."""
    q = raw_lines.quarantine(spark, _lines(spark, landing_dir))
    lake = lake_for(spark, landing_dir, "landing_quarantine")
    return sink_catalog_table(spark, q, lake, "landing", "quarantine")


def landing_field_inventory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Schema-drift report: top-level fields per feed and their JSON value kinds."""
    return raw_lines.field_inventory(spark, _lines(spark, landing_dir))


def combine_deliveries(table_rows: DataFrame, line_rows: DataFrame) -> DataFrame:
    """Typed table deliveries and raw-line deliveries combined by column name, repeats kept."""
    t = table_rows.select("user", epoch_millis(F.col("timestamp")).alias("timestamp"), "x", "y", "z", "ingest_date",
                          F.lit("table").alias("source"))
    ln = line_rows.select("user", "timestamp", "x", "y", "z", "ingest_date", "deviceModel",
                          F.lit("lines").alias("source"))
    out = union_batches([t, ln])
    return out.select("user", "timestamp", "x", "y", "z", "ingest_date", "deviceModel", "source")


def landing_union_batches(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed accelerometer table rows plus raw-line rows in one table, missing fields NULL."""
    land = Landing(spark, landing_dir)
    return combine_deliveries(land.accelerometer, raw_lines.accelerometer_lines_with_extras(spark, land.lines))


def last_line_per_key(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Latest raw customer line per normalised email, by delivery order."""
    return raw_lines.last_line_per_key(raw_lines.customer_lines_typed(spark, _lines(spark, landing_dir)))
