"""Deduplication and top-1-per-key operators.

All keyed choices are written as aggregates over a struct of the row instead
of a ranking window.  An aggregate is computed partially on the map side
before the shuffle, so a key that holds a third of all rows (NULL emails, a
shared lab account) arrives at its reducer as one row per map task instead of
all its rows in a single sorted partition.

Choice among ties is deterministic: the struct compares column by column with
NULL lowest, so the result does not depend on partitioning or file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "__row"


def _pick(df: DataFrame, keys: Sequence[str], first: Sequence[str], agg) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in first]
    packed = F.struct(*[F.col(f"`{c}`") for c in [*first, *rest]])
    picked = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(agg(packed).alias(_ROW))
    return picked.select(*[F.col(f"`{c}`") if c in keys else F.col(f"{_ROW}.`{c}`").alias(c) for c in df.columns])


#: Columns that can say how recent a row is, best first.
RECENCY = ("lastUpdateDate", "registrationDate", "timeStamp", "sensorReadingTime")


def recency_column(df: DataFrame) -> str | None:
    """The first of RECENCY that the feed has, as the feed spells it (``timestamp`` counts as ``timeStamp``)."""
    for name in RECENCY:
        for spelling in (name, "timestamp") if name == "timeStamp" else (name,):
            if spelling in df.columns:
                return spelling
    return None


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Newest whole row per key: largest ``order_by``, NULL lowest.

    NULL keys form one group.  Among rows with equal ``order_by`` the one with
    the greatest remaining values (in column order, NULL lowest) wins.
    """
    return _pick(df, keys, [order_by], F.max)


def delivery_order(df: DataFrame) -> Column:
    """A value that grows with the delivery of ``df``'s rows: by ingest date, file, and place in the file.

    Files of one ingest date follow their times of writing and then their
    names.  Spark may read a large file in several pieces and in any order, so
    a row's place is its piece's start and then the place in the piece.  Rows
    that come from no file keep the order in which Spark numbers them.
    """
    parts = [F.col("ingest_date")] if "ingest_date" in df.columns else []
    try:
        df.select("_metadata.file_path")
    except AnalysisException:
        pass
    else:
        parts += [F.col(f"_metadata.{name}") for name in ("file_modification_time", "file_path", "file_block_start")]
    return F.struct(*parts, F.monotonically_increasing_id())


def last_seen_per_key(df: DataFrame, keys: Sequence[str], seq: str | None = None) -> DataFrame:
    """Row of the latest delivery per key, for feeds without a recency field.

    ``seq`` names a column with the rows' sequence; without it the rows follow
    :func:`delivery_order`.
    """
    if seq is None:
        seq = "__delivery"
        return _pick(df.withColumn(seq, delivery_order(df)), keys, [seq], F.max).drop(seq)
    return _pick(df, keys, [seq], F.max)


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One whole row per key, NULL keys grouping together.

    The kept row is the smallest by the remaining columns (column order, NULL
    first); when all rows of a key agree, that is their common value.
    """
    return _pick(df, keys, [], F.min)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct."""
    return df.distinct()


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key set (never collected)."""
    return df.select(*keys).distinct()
