"""Small file-system operations on any Hadoop-compatible store (local, HDFS, object stores).

Notes on which version of a table is current are tiny files; writing or
reading one should not cost a Spark job.  These helpers use the Hadoop FileSystem of the session's
configuration, the same one Spark's readers and writers use.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small file that holds one short text."""
    p, fs = _fs(spark, path)
    out = fs.create(p, True)
    out.writeUTF(text)
    out.close()


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text of a file made by :func:`write_note`, None if there is no such file."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return stream.readUTF()
    finally:
        stream.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder and what is in it; only for folders that the same run made."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the data files under ``paths`` (name, size and modification time of each).

    Two equal fingerprints mean the inputs were not rewritten in between; a
    build keyed by it can reuse tables it already committed.  Spark lists the
    files, of which there may be many, and opens none of them.
    """
    there = [p for p in sorted(paths) if exists(spark, p)]
    if not there:
        return "none"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(there)
    n, size, digest = files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(
        F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{n}-{size or 0}-{(digest or 0) % 2**64:016x}"
