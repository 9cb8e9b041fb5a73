"""Jobs over the feature table: changes by delivery, and a model of distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.jobs.zones import zone_tables
from sensorlake.plans import distance_model, feature_changes
from sensorlake.settings import lake_for
from sensorlake.sources.sinks import sink_catalog_table
from sensorlake.sources.tables import Landing


def feature_table_delta(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Which feature rows each delivery added or removed.

    The changes are written by ingest date, and the feature table they add up
    to is stored beside them as ``feature_rows``, each distinct row with its
    number of occurrences.
    """
    landing, lake = Landing(spark, landing_dir), lake_for(spark, landing_dir, "feature_table_delta")
    changes = feature_changes.feature_changes(landing.customers, landing.accelerometer, landing.steps)
    changes = sink_catalog_table(spark, changes, lake, "curated", "feature_changes", ["ingest_date"])
    sink_catalog_table(spark, feature_changes.features_after(changes), lake, "curated", "feature_rows")
    return changes


def distance_model_new_devices(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Errors of a distance model on devices it never saw; also writes the model trained on all devices."""
    features = zone_tables(spark, landing_dir, ["machine_learning_curated"])["machine_learning_curated"]
    lake = lake_for(spark, landing_dir, "distance_model_new_devices")
    sums = sink_catalog_table(spark, distance_model.regression_sums(features), lake, "curated", "distance_model_sums")
    sink_catalog_table(spark, distance_model.model_for_new_devices(sums), lake, "curated", "distance_model")
    return distance_model.errors_on_new_devices(features, sums)
