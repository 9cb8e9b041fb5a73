"""Document fingerprints by winnowing, in Spark's own functions.

A hash rolls over each run of GRAM words, and every window of WINDOW such
hashes keeps its smallest, the rightmost one on ties, with its position.  Two
texts that share GRAM + WINDOW - 1 words in a row therefore share a hash.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.texts import let, text_or_empty

GRAM = 3
WINDOW = 8
BASE = 0x2545F491  # of the polynomial whose value is a run's hash
MAX_BLOCKS = 100_000  # 1 GB each for 100 TB of texts
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese, which have no spaces between words; each character is a word.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
POSITION_BITS = 31


def selected(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The hashes kept for a text, each as hash * 2^31 + (2^31 - 1 - word position), in order.

    Texts with fewer than ``gram`` words have one hash of all their words.
    Longer words than 16 characters count as several, and so does each
    character of a script without spaces.  Every word is hashed once; a run's
    hash is a polynomial of its words' hashes.
    """
    words = F.regexp_extract_all(text, F.lit(rf"[{UNSPACED}]|[^\s{UNSPACED}]{{1,16}}"), F.lit(0))

    def hashed(words_: Column) -> Column:
        last = (1 << POSITION_BITS) - 1
        low_bits = lambda code: code.bitwiseAND(F.lit((1 << 32) - 1))

        def packed(code: Column, at: Column) -> Column:
            high = F.shiftleft(low_bits(code), POSITION_BITS)
            return high + (F.lit(last).cast("long") - at)

        def rolled(codes: Column) -> Column:
            def run(i: Column) -> Column:
                parts = [low_bits(F.get(codes, i + k) * pow(BASE, gram - 1 - k, 1 << 31)) for k in range(gram)]
                return sum(parts[1:], parts[0])

            return F.transform(F.slice(codes, 1, F.size(codes) - (gram - 1)), lambda _, i: packed(run(i), i))

        rolled = let(F.transform(words_, lambda word: low_bits(F.xxhash64(word))), rolled)
        return F.when(F.size(words_) >= gram, rolled).otherwise(
            F.array(packed(F.xxhash64(F.array_join(words_, " ")), F.lit(0))))

    def lowest(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(hashes) - (window - 1)))
        return F.array_distinct(F.transform(starts, lambda i: F.array_min(F.slice(hashes, i, F.lit(window)))))

    return let(let(words, hashed), lowest)


def hashes_of(kept: Column) -> Column:
    return F.array_distinct(F.transform(kept, lambda v: F.shiftright(v, POSITION_BITS)))


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes over all hashes of two fingerprints, 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def written_out(kept: Column) -> Column:
    """``hash@position`` of each kept hash, comma-joined."""
    last = (1 << POSITION_BITS) - 1
    return F.array_join(F.transform(kept, lambda v: F.concat(
        F.lower(F.hex(F.shiftright(v, POSITION_BITS))), F.lit("@"),
        (F.lit(last) - v.bitwiseAND(F.lit(last))).cast("string"))), ",")


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", gram: int = GRAM,
                 window: int = WINDOW) -> DataFrame:
    """(id, ``fingerprint``) of every document; NULL texts are empty, and equal texts have equal fingerprints."""
    return documents.select(F.col(id_col), written_out(selected(text_or_empty(text_col), gram, window)).alias("fingerprint"))


def _bounds(documents: DataFrame, id_col: str) -> list[int]:
    """Ids that cut the documents into blocks of about 2,000, or more if that takes over MAX_BLOCKS."""
    blocks = min(MAX_BLOCKS, documents.count() // 2000)
    if blocks < 2:
        return []
    shares = [i / blocks for i in range(1, blocks)]
    return sorted(set(documents.agg(F.percentile_approx(id_col, shares, max(10_000, 10 * blocks))).first()[0] or []))


def _block_of(id_: Column, bounds: list[int]) -> Column:
    """How many bounds an id reaches, -1 for NULL; looked up in two steps, so that many bounds cost little."""
    width = max(1, math.isqrt(len(bounds)))
    rows = [bounds[i:i + width] for i in range(0, len(bounds), width)]
    if not rows:
        return F.when(id_.isNull(), -1).otherwise(0).cast("long")
    table, firsts = F.array(*map(F.lit, rows)), F.lit([r[0] for r in rows])
    reached = lambda row: F.size(F.filter(row, lambda bound: bound <= id_))
    before = F.greatest(reached(firsts) - 1, F.lit(0))
    return F.when(id_.isNull(), -1).otherwise(
        before * width + reached(F.get(table, before))).cast("long")


def with_next(documents: DataFrame, columns: dict[str, Column], id_col: str = "doc_id") -> DataFrame:
    """Adds columns of the next document by descending id; the first follows the last.

    Ids are cut into blocks with similar numbers of documents, at most MAX_BLOCKS.  The
    largest document of each block is also sent to the block above, where it
    follows the smallest.  So the order needs one shuffle and no single task.
    Rows without an id come last.
    """
    block = _block_of(F.col(id_col), _bounds(documents, id_col))

    tops = documents.groupBy(block.alias("_block")).agg(F.max(id_col).alias("_top"))
    # at most MAX_BLOCKS rows; the top block's largest document follows the lowest block
    above = tops.withColumn("_above", F.coalesce(
        F.lead("_block").over(Window.orderBy("_block")), F.min("_block").over(Window.partitionBy(F.lit(0)))))
    dealt = (documents.withColumn("_block", block).join(F.broadcast(above), "_block")
             .withColumn("_copy", F.explode(F.when(F.col(id_col).eqNullSafe(F.col("_top")), F.array(F.lit(False), F.lit(True)))
                                            .otherwise(F.array(F.lit(False)))))
             .withColumn("_block", F.when(F.col("_copy"), F.col("_above")).otherwise(F.col("_block"))))
    order = Window.partitionBy("_block").orderBy(F.col("_copy"), F.col(id_col).desc_nulls_last())
    return (dealt.withColumns({name: F.lead(value).over(order) for name, value in columns.items()})
            .where("NOT _copy").drop("_block", "_top", "_above", "_copy"))


def edit_robustness(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", gram: int = GRAM,
                    window: int = WINDOW) -> DataFrame:
    """How fingerprints hold up when the last third of each text is replaced.

    The edited text ends in as many characters from the start of the next
    document (by descending id, the first follows the last), or all of them if it is shorter.  Columns: the
    id, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``, the fingerprint's likeness to the edited
    text's and to the next document's.
    """
    source = documents.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    source = source.withColumn("kept", selected(F.col("text"), gram, window))
    pairs = with_next(source, {"next_text": F.col("text"), "next_kept": F.col("kept")}, "id")
    changed = F.floor(F.char_length("text") / 3).cast("int")
    edited = (pairs.withColumn("n_chars", F.char_length("text").cast("long"))
              .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.char_length("text") - changed),
                                             F.substring("next_text", F.lit(1), changed)))
              .withColumn("edited_kept", selected(F.col("edited"), gram, window)))
    own = hashes_of(F.col("kept"))
    return edited.select(
        F.col("id").alias(id_col), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        written_out(F.col("kept")).alias("fingerprint"), written_out(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(own, hashes_of(F.col("edited_kept"))).alias("near_edited"),
        likeness(own, hashes_of(F.col("next_kept"))).alias("near_next"))
