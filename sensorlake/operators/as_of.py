"""As-of join: each row with the version of its key that was valid at the row's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.instants import time_slot

BLOCK_MS = 3_600_000
ALWAYS = -(2**63)


def join_version_at(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str,
                    block_ms: int = BLOCK_MS) -> DataFrame:
    """``rows`` with ``version``: the whole row of ``versions`` valid at ``at``, however long ago it began.

    A version is valid from ``since``, inclusive, until the next one of its
    key.  A NULL ``since`` comes before all others.  Among versions of equal
    ``since`` the greatest row counts (column by column, NULL lowest).  Rows
    without key or time, or before the first version, drop out.

    Rows and versions meet per key *and* block of time, so a key that holds
    much of the data is spread over many tasks.  The version that a block
    starts with is carried over from the blocks before it, by a window over
    one short row per key and block.
    """
    timed = rows.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        F.col(key).alias("key"), time_slot(at, block_ms).alias("block"), F.col(at).alias("at"),
        F.struct("*").alias("row"))
    starts = (versions.where(F.col(key).isNotNull())
              .groupBy(F.col(key).alias("key"), F.coalesce(F.col(since), F.lit(ALWAYS)).alias("at"))
              .agg(F.max(F.struct("*")).alias("version")).withColumn("block", time_slot("at", block_ms)))

    newest = starts.groupBy("key", "block").agg(F.max_by("version", "at").alias("newest"))
    earlier = Window.partitionBy("key").orderBy("block", "newest").rowsBetween(Window.unboundedPreceding, -1)
    carried = (timed.select("key", "block").distinct().unionByName(newest, allowMissingColumns=True)
               .withColumn("version", F.last("newest", ignorenulls=True).over(earlier))
               .where(F.col("newest").isNull() & F.col("version").isNotNull()).select("key", "block", "version"))

    # the carried version has no time and comes first; at equal times versions come before rows
    so_far = (Window.partitionBy("key", "block").orderBy(F.col("at").asc_nulls_first(), F.col("row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = timed.unionByName(starts, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    found = both.withColumn("version", F.last("version", ignorenulls=True).over(so_far))
    return found.where(F.col("row").isNotNull() & F.col("version").isNotNull()).select("row.*", "version")
