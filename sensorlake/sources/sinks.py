"""Sinks: whole-table replacement, partitioned layouts and catalog registration.

Every zone table is replaced as a whole on each run, so a rerun never appends.
Spark's file committer only publishes a table's files when the write job
commits, so a table that was being written when an executor or the driver died
is simply replaced by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.settings import Lake, ensure_database


def sink_parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def sink_parquet_partitioned(df: DataFrame, path: str, by: str | list[str]) -> None:
    """Replace the whole table, one folder per partition value.

    Partition values such as an email's first letter are skewed, so rows are
    rebalanced by the partition column first: each value gets whole files and
    a hot value is split across several writers instead of one.
    """
    cols = [by] if isinstance(by, str) else list(by)
    (
        df.hint("rebalance", *cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*cols)
        .parquet(path)
    )


def sink_partition_replace(df: DataFrame, path: str, by: str | list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay untouched."""
    cols = [by] if isinstance(by, str) else list(by)
    (
        df.hint("rebalance", *cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def sink_one_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Replace the partition ``column=value`` by ``df``, also when ``df`` is empty; the others stay untouched.

    The new files take the place of the old ones once all are written, so a run
    that fails before leaves the partition as it was.
    """
    written = Observation()
    (df.observe(written, F.count(F.lit(1)).alias("n")).withColumn(column, F.lit(value)).hint("rebalance")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))
    if written.get["n"] == 0:  # such a write replaces only partitions that it has rows for
        df.sparkSession.createDataFrame([], df.drop(column).schema).write.mode("overwrite").parquet(
            f"{path}/{column}={value}")


def register_table(spark: SparkSession, lake: Lake, name: str, path: str, schema: StructType,
                   partition_by: list[str] | None = None, source: str = "parquet", comment: str = "") -> str:
    """(Re)point the catalog entry ``<database>.<name>`` at ``path``; returns the table name."""
    ensure_database(spark, lake)
    qualified = lake.table(name)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} ({cols}) USING {source}{parts} LOCATION '{path}' COMMENT '{comment}'")
    if partition_by:
        spark.catalog.recoverPartitions(qualified)
    return qualified


def sink_catalog_table(spark: SparkSession, df: DataFrame, lake: Lake, zone: str, name: str,
                       partition_by: list[str] | None = None, version: str | None = None,
                       comment: str = "") -> DataFrame:
    """Write a zone table, register it in the catalog and return it read back.

    With ``version`` the table goes to a folder of that name, so that the
    version before it stays readable while it is written.

    The returned DataFrame reads the written files, so later stages start from
    the committed table rather than recomputing its lineage.
    """
    path = f"{lake.path(zone, name)}/{version}" if version else lake.path(zone, name)
    if partition_by:
        sink_parquet_partitioned(df, path, partition_by)
    else:
        sink_parquet_overwrite(df, path)
    qualified = register_table(spark, lake, name, path, df.schema, partition_by, comment=comment)
    return spark.table(qualified).select(*df.columns)
