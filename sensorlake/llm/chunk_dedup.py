"""Passages that several documents share, by content-defined chunks.

A gear hash rolls over the bytes of each text.  A chunk ends where the hash is
the lowest among its neighbours, so cuts depend on nearby bytes only, and text
inserted elsewhere does not move them.  Chunks are compared by digest over all
documents, and neighbouring repeated chunks join into passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GEAR = np.random.default_rng(2016).integers(0, 1 << 32, 256, dtype=np.uint32)  # any fixed random table will do
REACH = 24  # cuts are more than so many bytes apart, and about twice as many on average
MIN_CHARS = 80  # what is left of a shared passage of 50 words, even if both ends lose a long chunk


def gear_hash(data: np.ndarray) -> np.ndarray:
    """Rolling hash after each byte; byte i counts with weight 2^(age), so it fades after 32 bytes."""
    value = GEAR[data]
    for step in (1, 2, 4, 8, 16):
        older = value[:-step] << np.uint32(step)
        value = value.copy()
        value[step:] += older
    return value


def lowest_after(value: np.ndarray, reach: int) -> np.ndarray:
    """Minimum of the ``reach`` values that follow each position (the largest number at the end)."""
    low = np.concatenate((value[1:], np.full(reach, np.iinfo(np.uint32).max, np.uint32)))
    width = 1
    while width < reach:
        step = min(width, reach - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return low[:len(value)]


def cuts(data: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Ends of the chunks of UTF-8 bytes, never inside a character; the last is the length."""
    if len(data) == 0:
        return np.zeros(0, np.int64)
    value = gear_hash(data)
    lowest = (value < lowest_after(value[::-1], reach)[::-1]) & (value <= lowest_after(value, reach))
    ends = np.flatnonzero(lowest) + 1
    ends = ends[(ends >= reach) & (ends < len(data))]
    inside = (data[ends] & 0xC0) == 0x80
    while inside.any():  # on to the start of the next character
        ends[inside] += 1
        ends = ends[ends < len(data)]
        inside = (data[ends] & 0xC0) == 0x80
    return np.append(ends, len(data))


def chunks(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH) -> DataFrame:
    """(id, start, end, digest) of every chunk of every document; positions count code points."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts, ends, digests = [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                raw = (text.as_py() or "").encode("utf-8", "replace")
                data = np.frombuffer(raw, np.uint8)
                at = cuts(data, reach)
                if not len(at):
                    continue
                points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[at].tolist()
                edges = [0, *at.tolist()]
                digests += [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(edges, edges[1:])]
                starts += [0, *points[:-1]]
                ends += points
                ids += [doc] * len(points)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()),
                 pa.array(np.array(digests, np.uint64).view(np.int64))], ["id", "start", "end", "digest"])

    source = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string"))
    return source.mapInArrow(split, "id long, start int, end int, digest long")


def shared_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_chars: int = MIN_CHARS, reach: int = REACH) -> DataFrame:
    """One row per passage that also occurs in another document.

    Columns: the id, ``start`` and ``end`` (code points, end exclusive),
    ``chunks``, ``first_id`` (smallest id that holds one of the chunks) and
    ``duplicate`` (false where this document is that first one).  A passage ends
    where first occurrences and repeats meet, so no text is marked duplicate
    in the document that holds it first.  Passages shorter than ``min_chars``
    are left out.  A cut may lie up to some ``reach`` inside a shared passage,
    so its ends can be missing.  Rows without an id are ignored, and rows that
    repeat an id count as one document.
    """
    found = chunks(documents.where(F.col(id_col).isNotNull()), id_col, text_col, reach)
    repeated = (found.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                .where("first_id <> last_id").select("digest", "first_id"))
    by_place = Window.partitionBy("id").orderBy("start", "end")
    runs = (found.join(repeated, "digest").select("id", "start", "end", "first_id").distinct()
            .withColumn("own", F.col("first_id") == F.col("id"))
            .withColumn("new", ((F.col("start") > F.coalesce(F.lag("end").over(by_place), F.lit(-1)))
                                | (F.col("own") != F.lag("own").over(by_place))).cast("int"))
            .withColumn("run", F.sum("new").over(by_place)))
    return (runs.groupBy("id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                          F.count(F.lit(1)).alias("chunks"), F.min("first_id").alias("first_id"))
            .where(F.col("end") - F.col("start") >= min_chars)
            .select(F.col("id").alias(id_col), "start", "end", "chunks", "first_id",
                    (F.col("first_id") < F.col("id")).alias("duplicate")))
