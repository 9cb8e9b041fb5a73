"""Personal data: base patterns, plus identifiers found by bootstrapped contexts.

Base patterns find emails, IP addresses, card numbers and phone numbers.  They
are also the seeds of a bootstrap.  Every identifier-like token is an
*instance*, the two words before it are its *context*, and a context that
mostly introduces known instances of one kind becomes a trusted pattern for
that kind.  Instances in trusted contexts then support further contexts.  The
score of a context is a cautious estimate of its share of known instances, so a
few chance hits are not enough.  Tokens that follow a trusted context are
reported with its kind.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.texts import let, running, text_or_empty, written

# The possessive quantifiers and the checks of the character before keep long runs linear; they match what the
# plain patterns match.  Shorter digit runs can't be card numbers, so they are not collected.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
BREAKS = r"\s,;:\"'<>()\[\]{}|!?*"
#: A phone number, a long digit run, or a word that holds a digit or an at sign.
TOKEN = rf"{PATTERNS['phone']}|{PATTERNS['card']}|(?<![^{BREAKS}])[^{BREAKS}0-9@]*+[0-9@](?:[^{BREAKS}]*[^{BREAKS}.])?"
SPANS = "array<struct<start:int,end:int,value:string,before:string>>"

TRUSTED = 0.8
DOUBT = 2.0  # a context with n known instances of n scores n / (n + DOUBT)


def _located(text: Column, hits: Column, pattern: str) -> Column:
    """The matches of ``pattern`` with their positions and the text between them.

    Spark returns matches without positions; the pieces between them give the
    lengths from which the positions follow.
    """
    def spans(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda p: F.char_length(p["gap"]) + F.char_length(p["hit"]))

        def span(pair: Column, at: Column) -> Column:
            begin = at + F.char_length(pair["gap"])
            return F.struct(begin.alias("start"), (begin + F.char_length(pair["hit"])).alias("end"),
                            pair["hit"].alias("value"), F.substring_index(F.rtrim(pair["gap"]), " ", -2).alias("before"))

        return F.zip_with(pairs, running(lengths, lambda a, b: a + b, F.lit(0)), span)

    pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(hits)).alias("gap"), hits.alias("hit"))
    return F.when(F.size(hits) > 0, let(pairs, spans)).otherwise(F.array().cast(SPANS))


def _is_card(value: Column) -> Column:
    digits = F.reverse(F.translate(value, " -", ""))
    places = F.sequence(F.lit(1), F.char_length(digits))

    def weighed(place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(places, F.lit(0), lambda sum_, place: sum_ + weighed(place))
    return F.when(F.char_length(digits).between(12, 19), total % 10 == 0).otherwise(False)


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return _is_card(value)
    if kind == "phone":
        return F.char_length(F.regexp_replace(value, "[^0-9]", "")).between(9, 15)
    return F.lit(True)


def _kind_of(value: Column) -> Column:
    """Position in KINDS of the kind that the whole token matches, else NULL."""
    found = F.lit(None).cast("int")
    for i in reversed(range(len(KINDS))):
        full = value.rlike(rf"^(?:{PATTERNS[KINDS[i]]})$")
        found = F.when(full & _valid(KINDS[i], value), i).otherwise(found)
    return found


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def base_spans(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``_base`` (array of start, kind, end) and ``_tokens`` (identifier-like tokens with context)."""
    text = F.col("_text")
    hits = documents.withColumn("_text", text_or_empty(text_col)).withColumns(
        {f"_{k}": F.regexp_extract_all(text, F.lit(p), F.lit(0)) for k, p in PATTERNS.items()}
        | {"_token": F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))})
    located = hits.withColumns({f"_{k}": _located(text, F.col(f"_{k}"), p) for k, p in PATTERNS.items()}
                               | {"_tokens": _located(text, F.col("_token"), TOKEN)})

    def checked(i: int, kind: str) -> Column:
        valid = F.filter(f"_{kind}", lambda s: _valid(kind, s["value"]))
        return F.transform(valid, lambda s: F.struct(s["start"].alias("start"), F.lit(i).alias("kind"),
                                                     s["end"].alias("end")))

    context = lambda before: F.lower(F.regexp_replace(
        F.regexp_extract(before, r"(?:\S+\s+)?\S+\s*$", 0), r"\s+", " "))
    return (located.withColumn("_base", F.concat(*[checked(i, k) for i, k in enumerate(KINDS)]))
            .withColumn("_tokens", F.transform("_tokens", lambda s: F.struct(
                s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
                context(s["before"]).alias("context"))))
            .drop("_text", "_token", *[f"_{k}" for k in KINDS]))


def trusted_contexts(tokens: DataFrame, trusted: float = TRUSTED) -> DataFrame:
    """(context, kind) of the contexts that introduce known identifiers, from tokens (context, value).

    Each round scores the contexts by their instances and then the instances
    by their trusted contexts, until no further context is trusted.  Only
    distinct (context, value) pairs count.
    """
    graph = written(tokens.where("context <> ''").groupBy("context", "value").agg(
        F.first(_kind_of(F.col("value"))).alias("kind")), "contexts")
    sizes = graph.groupBy("context").agg(F.count(F.lit(1)).alias("n"))
    seeds = graph.where("kind IS NOT NULL").select("value", "kind", F.lit(1.0).alias("belief")).distinct()
    known, n_trusted, more = seeds, 0, True
    while more:
        support = (graph.select("context", "value").join(known, "value").groupBy("context", "kind")
                   .agg(F.sum("belief").alias("known")))
        scored = support.join(sizes, "context").withColumn("score", F.col("known") / (F.col("n") + DOUBT))
        best = written(scored.where(F.col("score") >= trusted).select("context", "kind", "score"), "contexts")
        before, n_trusted = n_trusted, best.count()
        more = n_trusted > before  # scores never fall, so contexts only join
        found = (graph.where("kind IS NULL").select("context", "value").join(best, "context")
                 .groupBy("value", "kind").agg(F.max("score").alias("belief")))
        known = seeds.unionByName(found)
    # with a threshold above one half, a context has one kind at most unless instances have several
    return best.groupBy("context").agg(F.max_by("kind", "score").alias("kind"))


def personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its personal data; NULL texts are empty.

    Columns: the id; ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` (base spans
    of each kind); ``base_sha256`` of the base spans written as
    ``kind:start:end``; ``spans``, all spans written so, those found by context
    included; and ``found``, the number of these.  Positions count code points,
    the end is exclusive.  Ids may repeat or be NULL.
    """
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scanned = written(base_spans(source).select(
        F.monotonically_increasing_id().alias("row"), "id", F.xxhash64("text").alias("text_hash"), "_base", "_tokens"),
        "personal-data")
    tokens = scanned.select("row", F.explode("_tokens").alias("t")).select("row", "t.*")
    extra = (tokens.join(trusted_contexts(tokens), "context").groupBy("row")
             .agg(F.collect_list(F.struct("start", "kind", "end")).alias("extra")))

    apart = F.filter("extra", lambda e: ~F.exists("_base", lambda b: (b["start"] < e["end"]) & (e["start"] < b["end"])))
    count = lambda i: F.size(F.filter("_base", lambda s: s["kind"] == i)).cast("long")
    return (scanned.drop("_tokens").join(extra, "row", "left")
            .withColumn("extra", F.coalesce(apart, F.expr("slice(_base, 1, 0)")))
            .select(F.col("id").alias(id_col), *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
                    F.sha2(_joined(F.col("_base")), 256).alias("base_sha256"),
                    _joined(F.concat("_base", "extra")).alias("spans"), F.size("extra").cast("long").alias("found"),
                    "text_hash"))


def redact_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with each span of personal data replaced by its kind, such as ``<EMAIL>``.

    Overlapping spans are replaced once, by the kind of the first.  Other
    columns, whatever their names, and texts without personal data stay as they
    are.
    """
    spans = (personal_data(documents, id_col, text_col).where("spans <> ''")
             .select(F.col(id_col).alias("id"), "text_hash", "spans").dropDuplicates(["id", "text_hash"]))
    text = F.col(f"d.`{text_col}`")
    part = lambda s, i: F.get(F.split(s, ":"), F.lit(i))
    parsed = F.transform(F.split("p.spans", ","), lambda s: F.struct(
        F.upper(part(s, 0)).alias("kind"), part(s, 1).cast("int").alias("start"), part(s, 2).cast("int").alias("end")))

    def redacted(found: Column) -> Column:
        ends = running(F.transform(found, lambda s: s["end"]), F.greatest, F.lit(0))  # how far the spans before reach

        def rebuilt(characters: Column) -> Column:
            kept = F.zip_with(found, ends, lambda s, at: F.when(s["start"] >= at, F.concat(
                F.array_join(F.slice(characters, at + 1, s["start"] - at), ""), F.lit("<"), s["kind"], F.lit(">"))).otherwise(""))
            last = F.array_max(F.transform(found, lambda s: s["end"]))
            return F.concat(F.array_join(kept, ""), F.array_join(F.slice(characters, last + 1, F.size(characters)), ""))

        return let(F.split(text.cast("string"), ""), rebuilt)

    matched = documents.alias("d").join(spans.alias("p"), F.col(f"d.`{id_col}`").eqNullSafe(F.col("p.id")) & (
        F.xxhash64(text) == F.col("p.text_hash")), "left")
    new_text = F.when(F.col("p.spans").isNull(), text).otherwise(let(parsed, redacted))
    return matched.select(*[new_text.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in documents.columns])
