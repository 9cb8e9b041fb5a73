"""How the word use of each source departs from its language's and from that of other sources.

A source's terms are compared by their shares, with one added to each count.
Shares depend only on counts, so terms are grouped into *cells* of equal counts
and each cell is evaluated once.  To list a source's most typical terms, cells
are ranked by value, with the number of their terms added up on the way, and
only the cells that reach the list are expanded into terms.

All arithmetic is in whole numbers.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.texts import text_or_empty, word_lists, word_table, written

TERMS = word_table(string.ascii_lowercase)
SCALE = 1_000_000_000
MIN_DOCUMENTS = 3
LISTED = 200
FLUSH = 400_000  # counts that a task holds before it passes them on


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, ``n`` occurrences, ``docs`` with the term) over the columns lang, source and text.

    Each task adds up its own documents first, so a term may have several rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs) in held.items():
                terms = list(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                     pa.array(terms, pa.binary()),
                     pa.array(n.values(), pa.int64()), pa.array(map(docs.__getitem__, terms), pa.int64())],
                    ["lang", "source", "term", "n", "docs"])

        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        size = 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                n, docs = held.setdefault((lang, source), (Counter(), Counter()))
                size -= len(n)
                seen: set[bytes] = set()
                for words in word_lists(text.as_py(), TERMS):
                    n.update(words)
                    seen.update(words)
                docs.update(seen)
                size += len(n)
                if size > FLUSH:
                    yield from out()
                    held, size = {}, 0
        yield from out()

    return documents.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        count, "lang string, source string, term binary, n long, docs long")


def share(n: Column, size: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + 1) / (size + terms)), also for counts whose product with SCALE needs more than 64 bits."""
    whole = F.greatest(size + terms, F.lit(1))
    exact = F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"),
                            whole.cast("decimal(20,0)"))
    return 1 + F.when(n < 9 * SCALE, F.call_function("div", (n + 1) * SCALE, whole)).otherwise(exact)


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(documents: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      min_documents: int = MIN_DOCUMENTS, listed: int = LISTED) -> DataFrame:
    """What sets each source of a language apart: (lang, source, part, item, value, rank).

    Terms are runs of letters and characters beyond ASCII, with A-Z
    lower-cased.  A language keeps those in at least ``min_documents`` of its
    documents.  ``part`` is ``pair`` for another source of the language as
    ``item``, with the divergence from it summed over all kept terms, and
    ``term`` for a term that the source uses more than its language does.  Only
    the first ``listed`` terms are given.  Ranks start at 1 for the greatest
    value; among equal values they follow the items' UTF-8 order.

    NULL counts as empty in all three columns.  A source without terms still
    has its pairs, a language's only source has none, and an empty table gives
    no rows.  Repeated rows count each time; other columns are ignored.
    """
    source = documents.select(text_or_empty(lang_col).alias("lang"), text_or_empty(source_col).alias("source"),
                              text_or_empty(text_col).alias("text"))
    # dealt by term, which serves both sums
    summed = (term_counts(source).repartition("lang", "term").groupBy("lang", "term", "source")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = written(summed.groupBy("lang", "term")
                   .agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"),
                        F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
                   .where(F.col("docs") >= min_documents)
                   .select("lang", F.col("term").cast("string").alias("term"), "total", "counts"), "terms")
    present = kept.select("lang", "term", "total", F.inline("counts"))

    per_lang = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_size"))
    groups = written(source.select("lang", "source").distinct()
                     .join(present.groupBy("lang", "source").agg(F.sum("n").alias("size")), ["lang", "source"], "left")
                     .join(per_lang, "lang", "left").na.fill(0), "sources")
    result = _pairs(kept, present, groups).unionByName(_typical_terms(present, groups, listed))
    return result.select("lang", "source", "part", "item", "value", "rank")


def _typical_terms(present: DataFrame, groups: DataFrame, listed: int) -> DataFrame:
    group = ["lang", "source"]
    cells = present.groupBy(*group, "n", "total").agg(F.count(F.lit(1)).alias("cell_terms")).join(groups, group)
    p = share(F.col("n"), F.col("size"), F.col("terms"))
    q = share(F.col("total"), F.col("lang_size"), F.col("terms"))
    cells = written(cells.withColumns({"p": p, "q": q}).where("p > q").select(
        *group, "n", "total", "cell_terms", divergence(F.col("p"), F.col("q")).alias("value")), "cells")

    # every value has at least one term, so no value beyond the first ``listed`` can matter
    by_value = Window.partitionBy(*group).orderBy(F.desc("value"))
    values = (cells.groupBy(*group, "value").agg(F.sum("cell_terms").alias("value_terms"))
              .withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= listed)
              .withColumn("before", F.sum("value_terms").over(by_value) - F.col("value_terms"))
              .where(F.col("before") < listed))
    chosen = cells.join(values, [*group, "value"]).select(*group, "n", "total", "value", "before")
    in_value = Window.partitionBy(*group, "value").orderBy("term")
    return (present.join(chosen, [*group, "n", "total"])
            .withColumn("place", F.row_number().over(in_value)).where(F.col("place") <= listed)
            .withColumn("rank", (F.col("before") + F.col("place")).cast("int")).where(F.col("rank") <= listed)
            .select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))


def _pairs(kept: DataFrame, present: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of each source from each other one of its language.

    Most terms are missing in one source of a pair or in both.  So the sum
    starts as if all were missing in both, terms of either source correct it,
    and only terms that both have need to be looked up together.
    """
    sized = groups.withColumn("none", share(F.lit(0).cast("long"), F.col("size"), F.col("terms")))
    mine = sized.select("lang", "source", "size", "terms", F.col("none").alias("p0"))
    other = sized.select("lang", F.col("source").alias("item"), F.col("size").alias("other_size"), F.col("none").alias("q0"))
    pairs = mine.join(other, "lang").where("source <> item")
    p0, q0 = F.col("p0"), F.col("q0")
    absent = divergence(p0, q0)

    single = (present.groupBy("lang", "source", "n").agg(F.count(F.lit(1)).alias("cell_terms"))
              .join(groups.select("lang", "source", "size", "terms"), ["lang", "source"])
              .select("lang", "source", "cell_terms", share(F.col("n"), F.col("size"), F.col("terms")).alias("p")))
    n = F.col("cell_terms")
    parts = [
        pairs.select("lang", "source", "item", (F.col("terms") * absent).alias("value")),
        pairs.join(single, ["lang", "source"]).select(
            "lang", "source", "item", (n * (divergence(F.col("p"), q0) - absent)).alias("value")),
        pairs.join(single.withColumnRenamed("source", "item"), ["lang", "item"]).select(
            "lang", "source", "item", (n * (divergence(p0, F.col("p")) - absent)).alias("value")),
    ]

    both = (kept.select("lang", "counts", F.posexplode("counts").alias("at", "own"))
            .select("lang", "own", F.explode(F.slice("counts", F.col("at") + 2, F.size("counts"))).alias("next"))
            .groupBy("lang", F.col("own.source").alias("source"), F.col("next.source").alias("item"),
                     F.col("own.n").alias("n"), F.col("next.n").alias("m")).agg(F.count(F.lit(1)).alias("cell_terms"))
            .join(pairs, ["lang", "source", "item"])
            .withColumns({"p": share(F.col("n"), F.col("size"), F.col("terms")),
                          "q": share(F.col("m"), F.col("other_size"), F.col("terms"))}))

    def together(p: Column, q: Column, p_none: Column, q_none: Column) -> Column:
        return F.sum(n * (divergence(p, q) - divergence(p, q_none) - divergence(p_none, q) + divergence(p_none, q_none)))

    both = both.groupBy("lang", "source", "item").agg(together(F.col("p"), F.col("q"), p0, q0).alias("there"),
                                                      together(F.col("q"), F.col("p"), q0, p0).alias("back"))
    parts.append(both.select("lang", F.inline(F.array(
        F.struct("source", "item", F.col("there").alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"), F.col("back").alias("value"))))))

    summed = parts[0]
    for part in parts[1:]:
        summed = summed.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (summed.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
            .withColumn("part", F.lit("pair")).withColumn("rank", rank))
