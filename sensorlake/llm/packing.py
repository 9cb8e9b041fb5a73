"""Pack tokenised documents into sequences of fixed length by the sum-of-squares rule.

Each piece goes where the sum of the squared numbers of open sequences per
remaining gap becomes smallest.  That keeps a variety of gaps open, so later
pieces find one they fill exactly.  Long pieces go first, and a new sequence is
opened only when no open one has room.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.byte_bpe import SPLIT
from sensorlake.llm.texts import written
from sensorlake.llm.word_cache import WordCache

GROUP_PIECES = 200_000


def text_encoder(rank_lines: list[str], split: str = SPLIT) -> Callable[[list[str]], Iterator[bytes]]:
    """A function from texts to their ids as little-endian unsigned 32-bit integers, without special tokens."""
    ranks = {base64.b64decode(t): int(i) for t, i in (line.split() for line in rank_lines if line.strip())}
    encoding = tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={})
    size = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, i in ranks.items():
        size[i] = len(token)

    def encode(text: str) -> bytes:
        return np.array(encoding.encode_ordinary(text), "<u4").tobytes()

    def encode_words(words: list[str]) -> list[bytes]:
        """All words in one call; the tokens' lengths say where each word ends."""
        ids = np.array(encoding.encode_ordinary("".join(words)), "<u4")
        word_ends = np.cumsum([len(w.encode("utf-8", "replace")) for w in words], dtype=np.int64)
        ends = (4 * (np.searchsorted(np.cumsum(size[ids]), word_ends) + 1)).tolist()
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]

    return WordCache(encode, encode_words).encode


def token_pieces(documents: DataFrame, rank_lines: list[str], end_id: int, capacity: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents as pieces of at most ``capacity`` tokens.

    A document is its token ids and then ``end_id``; NULL texts are empty.
    Only longer documents are cut; their first piece takes what does not fill a
    whole sequence.  Columns: ``id``, ``piece``, ``start``, ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers).  ``rank_lines`` are the
    lines of the tokenizer's rank file.
    """
    source = documents.sparkSession.sparkContext.broadcast(rank_lines)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(source.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            texts = [t.as_py() or "" for t in batch.column(1)]
            for doc, ids in zip(batch.column(0).to_pylist(), encode(texts), strict=True):
                ids += end
                total = len(ids) // 4
                first = total % capacity or capacity
                starts = [0, *range(first, total, capacity)]
                rows += [(doc, i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(starts, [*starts[1:], total]))]
            columns = list(zip(*rows)) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["id", "piece", "start", "length", "ids"])

    return documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string")).mapInArrow(
        cut, "id long, piece int, start long, length long, ids binary")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item; longest items are placed first."""
    bins, offsets = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = lengths == capacity
    used = int(full.sum())
    bins[full] = np.arange(used)
    count = np.zeros(capacity + 1)  # open bins by gap
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    missing = np.full(capacity + 1, np.inf)  # added for gaps without an open bin
    missing[capacity] = 1e12  # a new bin is there too, for when no open one has room
    for i in np.flatnonzero(~full)[np.argsort(-lengths[~full], kind="stable")]:
        size = int(lengths[i])
        # leaving gap g takes 2 n(g) - 1 off the sum, joining gap g - size adds 2 n(g - size) + 1
        change = count[:capacity + 1 - size] - count[size:] + missing[size:]
        change[0] -= 0.5  # a bin that is filled joins no gap
        gap = size + int(change.argmin())
        if gap == capacity:
            bin_, used = used, used + 1
        else:
            bin_ = open_bins[gap].pop()
            count[gap] -= 1
            if not count[gap]:
                missing[gap] = np.inf
        bins[i], offsets[i] = bin_, capacity - gap
        if gap > size:
            open_bins[gap - size].append(bin_)
            count[gap - size] += 1
            missing[gap - size] = 0.0
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Only lengths are packed; the other columns, ids included, are joined to
    the result.  The lengths are dealt at random into groups of about
    GROUP_PIECES, and each group is packed on its own.  Each group leaves some
    sequences part-filled, so the loss shrinks with the group's size and not
    with the input.
    """
    pieces = written(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        bins, offsets = sum_of_squares(table.column("length").to_numpy(), capacity)
        bins += TaskContext.get().partitionId() << 40
        yield from pa.table({"_row": table.column("_row"), "sequence_id": bins, "offset": offsets}).to_batches()

    lengths = pieces.select("_row", "length").repartition(groups, F.xxhash64("_row"))
    places = written(lengths.mapInArrow(place, "_row long, sequence_id long, offset long"), "places")
    return pieces.join(places, "_row").drop("_row")


def packed_documents(documents: DataFrame, rank_lines: list[str], end_id: int, capacity: int = 1024,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    An empty table gives no rows.  Only lengths are shuffled; ``token_pieces``
    gives the ids themselves.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crc = pa.array([zlib.crc32(x.as_py()) for x in batch.column(4)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], crc], ["id", "piece", "start", "length", "ids_crc32"])

    pieces = token_pieces(documents, rank_lines, end_id, capacity, id_col, text_col).mapInArrow(
        digest, "id long, piece int, start long, length long, ids_crc32 long")
    return pack(pieces, capacity).withColumnRenamed("id", id_col)
