"""SimHash near-duplicates: fingerprints of word shingles, linked when few bits differ.

The trie self-join (see ``hamming_trie``) is spread over the cluster by what
linked fingerprints must share.  The 64 bits are cut into blocks; two
fingerprints that differ in at most ``max_bits`` bits agree in all but
``max_bits`` blocks.  Each fingerprint therefore goes once to the subtree below
each choice of agreeing blocks, and no link is lost.  The number of blocks
follows from the number of fingerprints, so that subtrees stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.hamming_trie import spanning_roots
from sensorlake.llm.texts import written
from sensorlake.operators.components import connected_components

SEED = 42
SUBTREE = 64  # fingerprints expected in one subtree at most
FLUSH_ROWS = 200_000


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half the shingle hashes."""
    joined = b" ".join((text or "").encode("utf-8", "replace").lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts, ends = [0, *(s + 1 for s in spaces)], [*spaces, len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1:] or ends[-1:])],
                      dtype="<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint as a signed 64-bit number) of every document."""
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    source = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string"))
    return source.mapInArrow(fingerprint, "id long, fingerprint long")


def agreeing_masks(count: int, max_bits: int) -> list[int]:
    """Bit masks of the block choices, of which linked fingerprints agree in at least one."""
    blocks = max_bits + 1
    while 64 * (blocks - max_bits) / blocks < log2(max(count, 1) / SUBTREE + 1) and blocks < 16:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(choice) for choice in combinations(parts, blocks - max_bits)]


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Edges (src, dst) that connect all fingerprints within ``max_bits`` bits of each other.

    ``distinct`` has each ``fingerprint`` once.  The edges are a spanning
    forest of each subtree, so they do not grow with the pairs of a dense group.
    """
    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    masks = agreeing_masks(distinct.count(), max_bits)
    subtrees = distinct.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("agreed"))
        for i, m in enumerate(masks)])).alias("k")).select("fingerprint", "k.choice", "k.agreed")

    def joined(table: pa.Table) -> pa.RecordBatch:
        value, choice, agreed = (table.column(i).to_numpy() for i in range(3))
        value = value.view(np.uint64)
        order = np.lexsort((value, agreed, choice))
        value, choice, agreed = value[order], choice[order], agreed[order]
        new = np.concatenate(([True], (choice[1:] != choice[:-1]) | (agreed[1:] != agreed[:-1])))
        root = spanning_roots(value, np.cumsum(new), max_bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        value = value.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(value[linked]), pa.array(value[root[linked]])], ["src", "dst"])

    def self_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            choice, agreed = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            if held and sum(b.num_rows for b in held) >= FLUSH_ROWS:
                last = held[-1].slice(held[-1].num_rows - 1).to_pydict()
                other = np.flatnonzero((choice != last["choice"][0]) | (agreed != last["agreed"][0]))
                if len(other):  # the open subtree ends in this batch
                    yield joined(pa.Table.from_batches([*held, batch.slice(0, other[0])]))
                    held, batch = [], batch.slice(other[0])
            held.append(batch)
        if held:
            yield joined(pa.Table.from_batches(held))

    return (subtrees.repartition("choice", "agreed").sortWithinPartitions("choice", "agreed")
            .mapInArrow(self_join, "src long, dst long"))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints that differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id reachable over links, NULL if no row of
    the group has an id.  Texts without words (NULL too) have fingerprint zero,
    which links like any other.  An id that repeats has one row each time.
    """
    prints = written(fingerprints(documents, id_col, text_col, shingle_words), "simhash")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "simhash")
    links = written(near_links(distinct, max_bits), "simhash")
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    linked = connected_components(nodes, links).withColumnRenamed("node", "fingerprint")
    smallest = distinct.join(linked, "fingerprint").groupBy("component").agg(F.min("id").alias("smallest"))
    # written first, so that Spark can split the last join where many texts share a fingerprint
    classes = written(distinct.join(linked.join(smallest, "component"), "fingerprint", "left")
                      .select("fingerprint", F.coalesce("smallest", "id").alias("component_id")), "simhash")
    return prints.join(classes, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents with one of each near-duplicate group: that with the smallest id.

    Rows without an id stay, and rows that share an id stay or go together.
    """
    found = near_duplicates(documents, id_col, text_col, shingle_words, max_bits).where(F.col(id_col).isNotNull())
    dropped = (found.groupBy(id_col).agg(F.max(F.col(id_col) == F.col("component_id")).alias("kept"))
               .where("NOT kept").select(id_col))
    return documents.join(dropped, id_col, "left_anti")
