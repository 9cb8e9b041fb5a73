"""Approximate aggregates with bounded error, computed from mergeable sketches.

Both sketches are built per partition and merged after the shuffle, so a key
holding a third of all rows still costs one small sketch per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 1%, so a 5% error bound is five
# standard deviations away.
DISTINCT_RSD = 0.01

# Greenwald-Khanna accuracy: rank error at most n / ACCURACY, i.e. 0.01% of
# the group, well inside a 1% rank bound.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` per ``group``, as double."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, DISTINCT_RSD).cast("double").alias(name))


def approx_quantiles_per_group(df: DataFrame, group: str, value: str, probs: dict[str, float]) -> DataFrame:
    """Exact count and approximate quantiles (values present in the group) per group."""
    qs = F.percentile_approx(value, list(probs.values()), QUANTILE_ACCURACY)
    agg = df.where(F.col(value).isNotNull()).groupBy(group).agg(F.count(value).alias("n_values"), qs.alias("__q"))
    return agg.select(group, "n_values", *[F.col("__q")[i].alias(name) for i, name in enumerate(probs)])
