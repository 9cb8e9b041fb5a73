"""Exact duplicates by distributed radix partitioning, most significant bytes first.

Each text is read as the bytes ``<length>:<text>``.  A round splits every open
group by its next bytes.  A group with a single member is finished, and so is
a group whose text has ended: the length comes first, so all members of a group
end together, and then they are equal byte by byte.  No digest decides
equality.

The rounds take 64 bytes, then eight times more each time.  Nearly all
documents leave after the first round, in which only those 64 bytes are
shuffled to find crowded prefixes.  A filter of fixed size then tells which texts
may have such a prefix, and only these are shuffled.  A group is counted by partial aggregation
and its members join their group's count, so a text that makes up a third of
the corpus is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.texts import ascii_lower, text_or_empty, written

FIRST_BYTES = 64
GROWTH = 8
FILTER_BITS = 1 << 27  # 16 MB; with far more crowded prefixes more texts are shuffled, with the same result


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its group of equal texts.

    Texts are equal when identical after lower-casing A-Z; NULL counts as
    empty.  Columns: the id, ``keep_id`` (largest id of the group),
    ``group_size``, ``kept`` (true for exactly one row of a group, also when ids
    repeat or are NULL) and ``text_sha256`` of the lower-cased text.  An empty
    table gives an empty result; other columns are ignored.
    """
    text = text_or_empty(text_col)
    prefix = F.encode(F.concat(F.octet_length(text).cast("string"), F.lit(":")), "UTF-8")
    head = F.substring(F.concat(prefix, F.encode(ascii_lower(F.substring(text, 1, FIRST_BYTES)), "UTF-8")),
                       1, FIRST_BYTES)
    lowered = ascii_lower(text)
    coded = F.concat(prefix, F.encode(lowered, "UTF-8"))
    source = documents.select(F.col(id_col).alias("id"), head.alias("prefix"), coded.alias("rest"),
                              F.sha2(lowered, 256).alias("sha"))

    # written first, so that the join gets shuffles of its own, which Spark can split where one prefix is hot
    crowded = written(documents.select(head.alias("prefix")).groupBy("prefix").count()
                      .where("count > 1").select("prefix", F.lit(True).alias("crowded")), "radix-counts")
    marked = _marked(source, crowded)
    first = (marked.where("possible").join(crowded, "prefix", "left")
             .select(F.monotonically_increasing_id().alias("row"), "id", "sha",
                     F.when(F.col("crowded"), F.col("prefix")).alias("prefix"),
                     F.when(F.col("crowded"), _after(F.col("rest"), FIRST_BYTES)).alias("rest")))
    first = written(first, "radix")
    finished = [frame.select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                             F.lit(True).alias("kept"), "sha")
                for frame in (marked.where("NOT possible"), first.where("prefix IS NULL"))]

    open_groups, width = first.where("prefix IS NOT NULL"), FIRST_BYTES
    while not open_groups.isEmpty():
        width *= GROWTH
        split = written(_split(open_groups, width), "radix")
        finished.append(split.where("rest IS NULL").select(
            "id", F.col("top.id").alias("keep_id"), F.col("size").alias("group_size"),
            (F.col("row") == F.col("top.row")).alias("kept"), "sha"))
        # the largest member names the group in the next round
        open_groups = split.where("rest IS NOT NULL").select(
            "row", "id", "sha", F.encode(F.col("top.row").cast("string"), "UTF-8").alias("prefix"), "rest")

    result = finished[0]
    for frame in finished[1:]:
        result = result.unionByName(frame)
    return result.select(F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256"))


def _marked(source: DataFrame, crowded: DataFrame) -> DataFrame:
    """``source`` with ``possible``, false only for rows whose prefix is surely not among the ``crowded`` ones."""
    bit = F.pmod(F.xxhash64("prefix"), F.lit(FILTER_BITS))
    bits = crowded.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (source.withColumn("bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(bits), "bucket", "left")
            .withColumn("possible", F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False)))
            .drop("bucket", "bits"))


def _after(value, width: int):
    return F.substring(value, width + 1, 2**31 - 1 - width)


def _split(groups: DataFrame, width: int) -> DataFrame:
    """Members with their subgroup's size and largest member; ``rest`` stays only while undecided."""
    parts = groups.select("row", "id", "sha", "prefix", F.substring("rest", 1, width).alias("digit"),
                          _after(F.col("rest"), width).alias("rest"))
    sizes = written(parts.groupBy("prefix", "digit").agg(
        F.count(F.lit(1)).alias("size"), F.max(F.struct("id", "row")).alias("top")), "radix-counts")
    undecided = (F.col("size") > 1) & (F.length("rest") > 0)
    return parts.join(sizes, ["prefix", "digit"]).select(
        "row", "id", "sha", "size", "top", F.when(undecided, F.col("rest")).alias("rest"))


def drop_exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those whose text an equal document with a larger id keeps.

    Rows are matched by id: rows that share an id stay or go together, and rows
    without an id always stay.
    """
    groups = exact_duplicates(documents, id_col, text_col).where(F.col(id_col).isNotNull())
    dropped = written(groups.groupBy(id_col).agg(F.max("kept").alias("kept")).where("NOT kept").select(id_col), "dropped")
    return documents.join(dropped, id_col, "left_anti")
