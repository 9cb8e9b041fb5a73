"""Draw documents that resemble a target corpus, by importance weights over hashed word runs.

Runs of one to three words are hashed into buckets by CRC-32.  A bucket's gain
says how much more common it is in the target texts, and a document's weight is
the sum of its runs' gains.  Gumbel noise turns the highest scores into a
sample without replacement.

The checksums of many runs are computed together: distinct runs of equal length
form a matrix of bytes, whose columns update all their checksums at once.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.texts import in_order, text_or_empty, word_table, written

WORDS = word_table(string.digits + string.ascii_lowercase)
BUCKETS = 10_000
LONGEST_RUN = 3
MATRIX_BYTES = 64  # longer runs are rare; zlib takes them one by one
GROUP_BYTES = 4 << 20
GROUP_WORDS = 1 << 19


def crc_table() -> np.ndarray:
    """CRC-32 of each byte value, by its polynomial."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = np.where(crc & 1, (crc >> 1) ^ np.uint32(0xEDB88320), crc >> 1)
    return crc


def run_checksums(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each ``text[start:start + length]``."""
    table, out = crc_table(), np.zeros(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for group in np.split(order, cuts):
        length = int(lengths[group[0]]) if len(group) else 0
        if length > MATRIX_BYTES:
            out[group] = [zlib.crc32(text[a:a + length]) for a in starts[group].tolist()]
        elif length:
            rows = np.lib.stride_tricks.sliding_window_view(text, length)[starts[group]]
            crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
            for column in np.ascontiguousarray(rows.T):
                crc = table[(crc ^ column) & 0xFF] ^ (crc >> 8)
            out[group] = ~crc
    return out


def hashed_runs(texts: list[bytes], buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(number of the text, bucket) of all word runs, and whether these are the single words."""
    joined = np.frombuffer(b" ".join([*texts, b""]).translate(WORDS), np.uint8)
    in_word = joined != 32
    after_word = np.concatenate(([False], in_word[:-1]))
    starts = np.flatnonzero(in_word & ~after_word)
    if not len(starts):
        return
    ends = np.flatnonzero(~in_word & after_word)
    first = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    of = np.searchsorted(first, starts, "right") - 1
    text = joined[in_word | after_word]  # now one space follows each word
    at = np.concatenate(([0], np.cumsum(ends - starts + 1)))

    for begin in range(0, len(starts), GROUP_WORDS):
        low = max(0, begin - LONGEST_RUN + 1)
        high = min(begin + GROUP_WORDS, len(starts))
        here = at[low:high + 1]
        words = pa.Array.from_buffers(pa.binary(), high - low, [
            None, pa.py_buffer((here - here[0]).astype(np.int32)), pa.py_buffer(text[here[0]:here[-1]])])
        word = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        run = word
        for size in range(LONGEST_RUN):  # runs that end at each word and take ``size`` words before it
            if size:
                run = np.concatenate(([0], run[:-1])) * (int(word.max()) + 1) + word
                run = pa.array(run).dictionary_encode().indices.to_numpy().astype(np.int64)
            last = np.arange(max(begin - low, size), high - low)
            last = last[of[low + last] == of[low + last - size]]
            example = np.full(int(run.max()) + 1, -1)
            example[run[last]] = last
            known = np.flatnonzero(example >= 0)
            a, b = here[example[known] - size], here[example[known] + 1] - 1
            bucket = np.zeros(len(example), np.int64)
            bucket[known] = run_checksums(text, a, b - a) % buckets
            yield of[low + last], bucket[run[last]], not size


def _groups(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in groups of about GROUP_BYTES."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py())
        size += len(group[-1])
        if size > GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of the column ``text`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for group in _groups(batch.column(0)):
                for _, bucket, _ in hashed_runs(group, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    rows = (texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(buckets, np.int64)
    out[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much larger a bucket's share is in the target, one added to each count; rounded down."""
    buckets = len(source)
    return np.floor(1000 * np.log((target + 1.0) * (source.sum() + buckets) / (
        (source + 1.0) * (target.sum() + buckets)))).astype(np.int64)


def document_weights(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """(id, ``n_words``, ``n_features``, ``weight``) of the columns ``id`` and ``text``."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            parts = []
            for group in _groups(batch.column(1)):
                sums = np.zeros((3, len(group)), np.int64)
                for of, bucket, single in hashed_runs(group, len(gain)):
                    n = np.bincount(of, minlength=len(group))
                    sums += n * single, n, np.bincount(of, gain[bucket], len(group)).astype(np.int64)
                parts.append(sums)
            columns = np.concatenate(parts, axis=1) if parts else np.zeros((3, 0), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             ["id", "n_words", "n_features", "weight"])

    return documents.select("id", F.col("text").cast("binary")).mapInArrow(
        weigh, "id long, n_words long, n_features long, weight long")


def gumbel_noise(id_: Column, seed: int) -> Column:
    """1000 times a Gumbel variate that depends on the id and the seed only, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def importance_sample(documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ``n_features``, ``weight``, ``score`` and ``rank``; the last is NULL unless it is drawn.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    are drawn, by the highest scores; smaller ids go first on ties.  ``target``
    has its texts in the same column.  NULL texts have no words, a NULL id takes
    part like any other, repeated rows are drawn on their own, and other columns
    are ignored.  With an empty target all texts weigh by their own buckets
    only; an empty table gives no rows.
    """
    source = documents.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(source), bucket_counts(target.select(text_or_empty(text_col).alias("text"))))
    scored = written(document_weights(source, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)),
                     "weights")
    enough = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = in_order(scored.where(enough), F.desc("score"), F.asc("id")).withColumn(
        "rank", F.when(F.col("position") < drawn, F.col("position") + 1))
    rest = scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).unionByName(rest.select(*columns))
