"""Scans of the landing feeds and zone tables with their declared schemas.

Reading with an explicit schema skips inference, keeps types stable across
files, and still lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorlake import schemas


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table (with its partition columns); a schema keeps partition types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def landing_path(landing_dir: str, name: str) -> str:
    return f"{landing_dir.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """One landing table from a folder holding ``<name>.parquet`` per feed."""
    schema = schemas.LANDING_SCHEMAS[name]
    return scan_parquet(spark, landing_path(landing_dir, name), schema).select(*schema.fieldNames())


@dataclass(frozen=True)
class Landing:
    """The landing feeds of one delivery folder, read lazily."""

    spark: SparkSession
    landing_dir: str
    converted: ClassVar[bool] = False  # instants are as the senders wrote them

    def table(self, name: str) -> DataFrame:
        return read_landing(self.spark, self.landing_dir, name)

    @property
    def customers(self) -> DataFrame:
        return self.table("customer_landing")

    @property
    def accelerometer(self) -> DataFrame:
        return self.table("accelerometer_landing")

    @property
    def steps(self) -> DataFrame:
        return self.table("step_trainer_landing")

    @property
    def lines(self) -> DataFrame:
        return self.table("landing_lines")

    @property
    def count_targets(self) -> DataFrame:
        return self.table("count_targets")
