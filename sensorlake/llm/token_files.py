"""Token files: the ids of many documents in one array, with their boundaries in Elias-Fano code.

A file holds *blocks*.  A block has the token ids of some documents one after
the other, and where each of them ends.  These ends only grow, so they are
stored in about two bits and the logarithm of a document's mean length, instead
of 64 bits each, and any of them can still be looked up without decoding the
others.

Blocks are the rows of a Parquet table.  So Spark writes and commits them, on
any storage, and readers can pick the blocks that they need.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.packing import text_encoder
from sensorlake.llm.texts import text_or_empty, totals_before

BLOCK_TOKENS = 1 << 20
SAMPLE = 64  # every 64th end has its place in the upper bits noted
BLOCKS = ("part int, block int, before long, n_tokens long, id_bytes int, ids array<long>, "
          "tokens binary, n_low int, low binary, high binary, places binary")


@dataclass(frozen=True)
class EliasFano:
    """A sequence of numbers that never falls.

    The lower ``n_low`` bits of each number are packed as they are.  The upper
    bits are a row of bits in which the i-th one stands at place ``upper + i``.
    ``places`` has the places of every SAMPLE-th one.
    """

    n_low: int
    low: bytes
    high: bytes
    places: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        n_low = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(n_low)) & 1
        places = (values >> n_low) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        return cls(n_low, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), places[::SAMPLE].astype("<u4").tobytes())

    def decode(self, n: int) -> np.ndarray:
        """All ``n`` numbers."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:n]
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little", count=n * self.n_low)
        low = bits.reshape(n, self.n_low).astype(np.int64) @ (1 << np.arange(self.n_low))
        return ((ones - np.arange(n)) << self.n_low) + low

    def select(self, i: int) -> int:
        """The i-th number, from the noted place before it."""
        place = int(np.frombuffer(self.places, "<u4")[i // SAMPLE])
        left, byte = i % SAMPLE, place // 8
        window = self.high[byte] >> place % 8 << place % 8  # without the ones before the noted place
        while left >= window.bit_count():
            left -= window.bit_count()
            byte += 1
            window = self.high[byte]
        for _ in range(left):
            window &= window - 1
        upper = 8 * byte + (window & -window).bit_length() - 1 - i
        start = i * self.n_low
        around = int.from_bytes(self.low[start // 8:(start + self.n_low + 7) // 8], "little")
        return (upper << self.n_low) + (around >> start % 8 & (1 << self.n_low) - 1)


def token_blocks(documents: DataFrame, rank_lines: list[str], end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The documents as blocks of token ids, in ascending order of their ids; write them with ``.write.parquet``.

    Each document is followed by ``end_id``.  NULL texts are empty.  Documents
    without an id come first, and those that share one follow each other, in an
    order that depends on their texts only.  An empty table gives no blocks, and other
    columns are left out.  A block is full once it has ``block_tokens``; a
    document is never cut, so a longer one fills a block alone.  ``rank_lines``
    are the lines of the tokenizer's rank file.
    """
    shared = documents.sparkSession.sparkContext.broadcast(rank_lines)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoded = text_encoder(shared.value)
        largest = max(end_id, *(int(line.split()[1]) for line in shared.value if line.strip()))
        width = 2 if largest < 1 << 16 else 4
        end = np.array([end_id], "<u4")
        part, block, before = TaskContext.get().partitionId(), 0, 0
        ids, tokens, size = [], [], 0

        def full() -> pa.RecordBatch:
            ends = EliasFano.encode(np.cumsum([len(t) for t in tokens]))
            row = dict(part=part, block=block, before=before, n_tokens=size, id_bytes=width, ids=ids,
                       tokens=np.concatenate(tokens).tobytes(), n_low=ends.n_low, low=ends.low, high=ends.high,
                       places=ends.places)
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            texts = (t.as_py() for t in batch.column(1))
            for id_, raw in zip(batch.column(0).to_pylist(), encoded(texts), strict=True):
                ids.append(id_)
                tokens.append(np.concatenate((np.frombuffer(raw, "<u4"), end)).astype(f"<u{width}"))
                size += len(tokens[-1])
                if size >= block_tokens:
                    yield full()
                    block, before = block + 1, before + size
                    ids, tokens, size = [], [], 0
        if tokens:
            yield full()

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()),
                        ("id_bytes", pa.int32()), ("ids", pa.list_(pa.int64())), ("tokens", pa.binary()),
                        ("n_low", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("places", pa.binary())])
    # the texts' hash also spreads an id that many documents share
    order = [F.col("id"), F.xxhash64("text")]
    return (documents.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
            .repartitionByRange(*order).sortWithinPartitions(*order, "text").mapInArrow(encode, BLOCKS))


def stored_documents(blocks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every document of a written table of blocks: id, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the tokens of all documents before it.  The checksum is
    that of the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(row["n_low"], row["low"], row["high"], row["places"]).decode(len(row["ids"]))
                starts = np.concatenate(([0], ends[:-1]))
                tokens = np.frombuffer(row["tokens"], f"<u{row['id_bytes']}")
                crc = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["ids"], pa.int64()),
                     pa.array(starts + row["before"]), pa.array(ends - starts), pa.array(crc, pa.int64())],
                    ["part", "id", "at", "n_tokens", "ids_crc32"])

    before = totals_before(blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")), "part", "n")
    found = blocks.mapInArrow(read, "part int, id long, at long, n_tokens long, ids_crc32 long")
    # one row for each partition that was written
    return found.join(F.broadcast(before), "part").select(
        F.col("id").alias(id_col), (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
