"""Byte-level BPE encoding and decoding from a rank file.

Inside a pre-token, the next merge is the pair of lowest rank, leftmost first.
The pairs wait in a queue with a bucket per rank; a bitmap of two levels, each
of 256-bit words, says which buckets hold entries, and find-first-set on each
level gives the lowest rank in constant time.  Merges leave stale entries
behind, which are skipped when they come up.  So a pre-token of any length takes
time in proportion to it, up to the sorting of positions within a bucket.

Pre-tokens don't influence each other, so many of them share one queue.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.word_cache import MAX_LENGTH, MAX_WORDS, WordCache

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SHARING = 200  # pre-tokens in one queue: more share the search for ranks, fewer stay in the processor's cache


class ByteBpe:
    """Encoder and decoder over ``ranks`` (token bytes to id); every single byte must have a rank."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        self.findall = regex.compile(split).findall
        self.buckets: list[list[int]] = [[] for _ in range(max(ranks.values()) + 1)]  # waiting positions by rank
        self.filled = [0] * (len(self.buckets) // 256 + 1)  # a bit for each bucket that holds positions
        self.known: dict[str, bytes] = {}  # ids of short pre-tokens met so far

    @classmethod
    def from_lines(cls, lines: list[str], split: str = SPLIT) -> ByteBpe:
        """From the lines of a rank file: base64 of the token, a space, the id."""
        return cls({base64.b64decode(t): int(i) for t, i in (line.split() for line in lines if line.strip())}, split)

    def merged(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each pre-token, after all merges."""
        get, buckets, filled = self.ranks.get, self.buckets, self.filled
        data = b"\0".join([*pieces, b""])  # a byte after each piece keeps them apart
        after, before = [*range(1, len(data) + 1)], [*range(-1, len(data))]  # the tokens as a linked list of their starts
        ids = [self.bytes[b] for b in data]
        waiting = [get(data[i:i + 2]) for i in range(len(data))]  # rank of the pair that starts here, None without one
        starts, at = [], 0
        for piece in pieces:
            starts.append(at)
            before[at] = -1
            at += len(piece)
            waiting[at - 1] = waiting[at] = None
            after[at] = 0
            at += 1
        top = 0  # a bit for each word of ``filled`` that isn't zero
        for i, rank in enumerate(waiting):
            if rank is not None:
                if not buckets[rank]:
                    filled[rank >> 8] |= 1 << (rank & 255)
                    top |= 1 << (rank >> 8)
                buckets[rank].append(i)
        while top:
            high = (top & -top).bit_length() - 1
            rank = (high << 8) + (filled[high] & -filled[high]).bit_length() - 1
            bucket, lowest = buckets[rank], rank
            while bucket and lowest == rank:
                i = heappop(bucket)  # the leftmost
                if waiting[i] != rank:
                    continue  # stale: one of its tokens was merged meanwhile
                gone = after[i]
                end = after[i] = after[gone]
                left, before[end], ids[i], waiting[gone] = before[i], i, rank, None
                new = waiting[i] = get(data[i:after[end]]) if after[end] else None
                if new is not None:
                    if not buckets[new]:
                        filled[new >> 8] |= 1 << (new & 255)
                        top |= 1 << (new >> 8)
                    heappush(buckets[new], i)
                    if new < lowest:
                        lowest = new
                if left >= 0:
                    new = waiting[left] = get(data[left:end])
                    if new is not None:
                        if not buckets[new]:
                            filled[new >> 8] |= 1 << (new & 255)
                            top |= 1 << (new >> 8)
                        heappush(buckets[new], left)
                        if new < lowest:
                            lowest = new
            if not bucket:
                filled[high] &= ~(1 << (rank & 255))
                if not filled[high]:
                    top &= ~(1 << high)
        out = []
        for i in starts:
            found = []
            while after[i]:
                found.append(ids[i])
                i = after[i]
            out.append(array("I", found).tobytes())
        return out

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as unsigned 32-bit integers."""
        known, split = self.known, [self.findall(t) for t in texts]
        if len(known) > 2 * MAX_WORDS:
            known.clear()
        new, open_ = list(set().union(*split).difference(known)), []
        for piece in new:
            whole = self.ranks.get(raw := piece.encode("utf-8", "replace"))
            if whole is None:
                open_.append((piece, raw))
            else:
                known[piece] = array("I", (whole,)).tobytes()
        for start in range(0, len(open_), SHARING):
            names, raws = zip(*open_[start:start + SHARING])
            known.update(zip(names, self.merged(raws)))
        out = [b"".join(map(known.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > MAX_LENGTH:
                del known[piece]
        return out

    def encode(self, text: str) -> list[int]:
        return array("I", self.encode_all([text])[0]).tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encoded_documents(documents: DataFrame, rank_lines: list[str], id_col: str = "doc_id", text_col: str = "text",
                      split: str = SPLIT) -> DataFrame:
    """(id, ``ids`` as little-endian unsigned 32-bit integers, ``decoded`` bytes) of every document.

    ``rank_lines`` are the lines of the rank file.  They travel with the job,
    so executors need no copy of the file.  NULL texts are empty.
    """
    return _mapped(documents, rank_lines, id_col, text_col, split, "ids binary, decoded binary",
                   lambda ids, decoded: (ids, decoded))


def encoding_digests(documents: DataFrame, rank_lines: list[str], id_col: str = "doc_id", text_col: str = "text",
                     split: str = SPLIT) -> DataFrame:
    """(id, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``) of every document, without shipping the ids."""
    return _mapped(documents, rank_lines, id_col, text_col, split,
                   "n_tokens long, ids_sha256 string, decoded_sha256 string",
                   lambda ids, decoded: (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                                         hashlib.sha256(decoded).hexdigest()))


def _mapped(documents: DataFrame, rank_lines: list[str], id_col: str, text_col: str, split: str, columns: str,
            result: Callable[[bytes, bytes], tuple]) -> DataFrame:
    lines = documents.sparkSession.sparkContext.broadcast(rank_lines)
    names = ["id", *(c.split()[0] for c in columns.split(", "))]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.from_lines(lines.value, split)
        cache = WordCache(lambda text: bpe.encode_all([text])[0], bpe.encode_all)
        for batch in batches:
            rows = []
            for ids in cache.encode([t.as_py() or "" for t in batch.column(1)]):
                rows.append(result(ids, bpe.decode(array("I", ids))))
            columns_ = list(zip(*rows)) if rows else [()] * (len(names) - 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in columns_)], names)

    source = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string"))
    return source.mapInArrow(encode, f"id long, {columns}").withColumnRenamed("id", id_col)
