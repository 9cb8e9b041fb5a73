"""The landing zone on disk: JSON Lines folders per ingest date and external tables over them.

Each feed lands under ``<lake>/landing/<feed>/ingest_date=<value>/``.  An
external table per feed is declared over its folder with the feed's column
types and ``ingest_date`` as a string partition column; declaring it again
changes nothing, and partitions that arrived since are discovered explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorlake import schemas
from sensorlake.settings import Lake, ensure_database

# feed name -> (landing table name, declared schema)
FEEDS: dict[str, tuple[str, StructType]] = {
    "customer": ("customer_landing", schemas.CUSTOMER_LANDING),
    "accelerometer": ("accelerometer_landing", schemas.ACCELEROMETER_LANDING),
    "step_trainer": ("step_trainer_landing", schemas.STEP_TRAINER_LANDING),
}


def feed_path(lake: Lake, feed: str) -> str:
    return lake.path("landing", feed)


def land_feed(df: DataFrame, path: str) -> None:
    """Write a feed as JSON Lines, one ``ingest_date=`` folder per delivery date.

    Rows are rebalanced by date first, so one busy delivery date is written by
    several tasks rather than one.
    """
    df.hint("rebalance", "ingest_date").write.mode("overwrite").partitionBy("ingest_date").json(path)


def register_external_json(spark: SparkSession, lake: Lake, table: str, path: str, schema: StructType) -> str:
    """Declare the external JSON table if absent, then discover its partitions."""
    ensure_database(spark, lake)
    qualified = lake.table(table)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}) USING json "
        f"PARTITIONED BY (`ingest_date`) LOCATION '{path}'"
    )
    spark.catalog.recoverPartitions(qualified)
    return qualified


def land_and_register(spark: SparkSession, lake: Lake, feeds: dict[str, DataFrame]) -> dict[str, str]:
    """Land each feed and register its external table; returns feed -> table name."""
    out = {}
    for feed, df in feeds.items():
        table, schema = FEEDS[feed]
        path = feed_path(lake, feed)
        land_feed(df.select(*schema.fieldNames()), path)
        out[feed] = register_external_json(spark, lake, table, path, schema)
    return out
