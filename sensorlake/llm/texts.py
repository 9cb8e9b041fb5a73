"""Column helpers shared by the text operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.settings import shared_root
from sensorlake.storage import remove_folder


def text_or_empty(column: str) -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone.

    ``lower`` is much faster than ``translate`` but also changes accented
    letters, so it only serves texts that are pure ASCII.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


#: Folders that ``written`` made in this process and that are still there.
_MADE: list[str] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that operators write within the block, when it ends.

    Write the result before that, with ``keep``: it may still read them.
    """
    first = len(_MADE)
    try:
        yield
    finally:
        for path in _MADE[first:]:
            remove_folder(spark, path)
        del _MADE[first:]


def written(frame: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """``frame`` written as Parquet to the cluster's shared folder and read back.

    This cuts the lineage: later steps reread the files instead of repeating
    the work, also after an executor is lost.  The files stay after the run
    unless it works within ``temporary_tables``; with ``keep`` they stay anyway.
    """
    spark = frame.sparkSession
    path = f"{shared_root(spark)}/sensorlake/text/{name}-{uuid.uuid4().hex}"
    if not keep:
        _MADE.append(path)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def word_table(characters: str) -> bytes:
    """Translation table for UTF-8 texts whose words hold ``characters`` and everything beyond ASCII.

    It lower-cases A-Z and turns what belongs to no word into a space.
    """
    kept = characters.encode() + bytes(range(128, 256))
    return bytes(b if b in kept else 32 for b in bytes(range(256)).lower())


def word_lists(text: bytes, table: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text by a ``word_table``, in lists for about ``size`` bytes each."""
    text, at = text.translate(table), 0
    while at < len(text):
        end = text.find(b" ", at + size)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def running(values: Column, combine: Callable[[Column, Column], Column], start: Column, levels: int = 3) -> Column:
    """For each item of an array, the items before it combined, from ``start``; time grows with the array's length.

    Items are combined in blocks of 64, and what comes before each block is
    found the same way.
    """
    def of_blocks(items: Column) -> Column:
        def folded(part: Column) -> Column:
            return F.aggregate(part, start, lambda a, b: combine(a, b))

        if not levels:
            return F.transform(items, lambda _, i: folded(F.slice(items, F.lit(1), i)))
        blocks = F.transform(F.sequence(F.lit(0), F.shiftright(F.size(items) - 1, 6)),
                             lambda b: folded(F.slice(items, b * 64 + 1, F.lit(64))))
        before = running(blocks, combine, start, levels - 1)
        return let(before, lambda known: F.transform(items, lambda _, i: F.aggregate(
            F.slice(items, i - i % 64 + 1, i % 64), F.get(known, F.shiftright(i, 6)), lambda a, b: combine(a, b))))

    return let(values, lambda items: F.when(F.size(items) > 0, of_blocks(items)).otherwise(items))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def totals_before(parts: DataFrame, key: str, value: str) -> DataFrame:
    """(``key``, ``before``): the sum of ``value`` over all smaller keys; for tables with a row per partition."""
    order = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(key, F.coalesce(F.sum(value).over(order), F.lit(0)).alias("before"))


def in_order(frame: DataFrame, *order: Column) -> DataFrame:
    """``frame`` with ``position``, each row's place from 0 in the given order over all rows.

    Rows are dealt by ranges and sorted within each, so no task sees them all.
    Only one count for each range is broadcast.
    """
    row = F.monotonically_increasing_id()  # 33 bits count the rows of a partition, the bits above number it
    dealt = written(frame.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", row), "ordered")
    dealt = dealt.withColumn("_part", F.shiftright("_row", 33))
    before = totals_before(dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")), "_part", "_n")
    return (dealt.join(F.broadcast(before), "_part")
            .withColumn("position", F.col("before") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_row", "_part", "before"))
