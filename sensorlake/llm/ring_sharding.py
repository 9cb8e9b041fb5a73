"""Shards by consistent hashing with bounded loads.

Every shard has many virtual nodes on a ring.  A document belongs to the next
virtual node clockwise; if that shard is full, it continues clockwise to the
first one with room.  So no shard exceeds its capacity, and most documents stay
where they are when a shard is added.

The ring is cut into a fixed number of cells.  Only the number of documents per
cell reaches the driver, which walks the ring once and returns, for each cell,
which of its documents go to which shard.  The documents themselves are only
numbered within their cell.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.texts import text_or_empty

CELLS = 1 << 14
VIRTUAL_NODES = 256


def capacities(total: int, shards: int, slack: float) -> list[int]:
    """Rows that each shard takes: equal to within one row without slack, else a share more than the mean."""
    if slack > 0:
        return [int(np.ceil((1 + slack) * total / shards))] * shards
    return [total // shards + (s < total % shards) for s in range(shards)]


def walk_ring(counts: dict[int, int], room: list[int], cells: int = CELLS,
              virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int, int, int, int]]:
    """(cell, first, last, shard, slot): documents ``first`` to ``last`` of the cell fill the shard from ``slot`` on.

    Cells take turns in an order fixed by their hash, so that the documents
    which overflow are spread over the ring.
    """
    nodes = sorted((xxhash.xxh64_intdigest(f"{s}:{v}") % cells, s) for s in range(len(room)) for v in range(virtual_nodes))
    filled, plan = [0] * len(room), []
    nodes = [(at, s) for at, s in nodes if room[s]]
    for cell in sorted(counts, key=lambda c: xxhash.xxh64_intdigest(str(c))):
        placed = 0
        while placed < counts[cell]:
            _, shard = nodes[bisect_left(nodes, (cell, -1)) % len(nodes)]
            taken = min(counts[cell] - placed, room[shard] - filled[shard])
            plan.append((cell, placed + 1, placed + taken, shard, filled[shard]))
            placed += taken
            filled[shard] += taken
            if filled[shard] == room[shard]:
                nodes = [n for n in nodes if n[1] != shard]
    return plan


def ring_shards(documents: DataFrame, shards: int = 16, slack: float = 0.0, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size`` (text bytes plus 1), ``text_crc32``, ``shard`` and ``slot``.

    Without ``slack`` the shards' row counts differ by one at most.  With it, a
    shard takes up to that share more than the mean, and fewer documents
    move when the number of shards changes.  ``slot`` numbers a shard's
    documents from 0 without gaps.  NULL texts have no bytes.  Rows that repeat
    an id (or have none) lie at one place unless their texts differ.
    """
    text = text_or_empty(text_col)
    rows = documents.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    keyed = rows.withColumn("place", F.when(F.col("id").isNotNull(), F.xxhash64("id")).otherwise(
        F.xxhash64("text_crc32", "size"))).withColumn("cell", F.pmod("place", F.lit(CELLS)).cast("int"))
    counts = {r["cell"]: r["count"] for r in keyed.groupBy("cell").count().collect()}  # at most CELLS rows
    plan = walk_ring(counts, capacities(sum(counts.values()), shards, slack))
    # one row per cell, and one more whenever a shard fills up: bounded, whatever the number of documents
    moves = documents.sparkSession.createDataFrame(plan, "cell int, first long, last long, shard int, start long")
    numbered = keyed.withColumn("n", F.row_number().over(
        Window.partitionBy("cell").orderBy("place", "id", "text_crc32", "size")))
    return (numbered.join(F.broadcast(moves), "cell").where(F.col("n").between(F.col("first"), F.col("last")))
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("start") + F.col("n") - F.col("first")).alias("slot")))
