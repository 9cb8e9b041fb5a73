"""Raw landing lines: judge, type, validate and quarantine JSON Lines deliveries.

Input rows are the lines of landing files (``line_id, feed, ingest_date,
file_name, line_no, value``).  A line is *good* when its text, trimmed of
white space, is exactly one JSON object; blank lines are tolerated and skipped;
anything else is *bad*.  Parsing uses Spark's VARIANT type, so every line is
parsed once on the JVM, inside the scan's task, without Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions import json_values as J
from sensorlake.functions.text import normalize_email

_V = "__v"


def classify(lines: DataFrame) -> DataFrame:
    """Add ``__blank``, ``__good`` and, for good lines, the parsed object ``__v``.

    Build inside :func:`~sensorlake.functions.json_values.duplicate_keys_last_wins`.
    """
    text = F.col("value")
    return lines.withColumns({
        "__blank": J.is_blank(text),
        "__good": J.is_single_object(text),
    }).withColumn(_V, J.single_object(text))


def good_lines(spark: SparkSession, lines: DataFrame, feed: str) -> DataFrame:
    with J.duplicate_keys_last_wins(spark):
        return classify(lines.where(F.col("feed") == F.lit(feed))).where(F.col("__good"))


def accelerometer_lines_with_extras(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Typed accelerometer rows plus the optional ``deviceModel`` text."""
    with J.duplicate_keys_last_wins(spark):
        g = good_lines(spark, lines, "accelerometer")
        v = F.col(_V)
        ts = F.when(J.has_field(v, "timestamp"), J.instant_field(v, "timestamp")).otherwise(
            J.instant_field(v, "timeStamp"))
        return g.select(
            "line_id", J.text_field(v, "user").alias("user"), ts.alias("timestamp"),
            J.measure_field(v, "x").alias("x"), J.measure_field(v, "y").alias("y"), J.measure_field(v, "z").alias("z"),
            "ingest_date", J.text_field(v, "deviceModel").alias("deviceModel"),
        )


def accelerometer_lines_typed(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Typed accelerometer rows from good lines; ``timeStamp`` used when ``timestamp`` is absent."""
    return accelerometer_lines_with_extras(spark, lines).drop("deviceModel")


def step_lines_typed(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Typed step-trainer rows from good lines; distance truncated toward zero to int."""
    return _step_lines_with_file(spark, lines).drop("file_name")


def step_files_strict(spark: SparkSession, lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed step-trainer rows of the files without any bad line, with their ``file_name``.

    With ``strict`` a bad file fails the run before anything is loaded.
    """
    lines = lines.where(F.col("feed") == F.lit("step_trainer"))
    if strict:
        validate(spark, lines, strict=True)
    with J.duplicate_keys_last_wins(spark):
        rejected = classify(lines).where(~F.col("__blank") & ~F.col("__good")).select("file_name").distinct()
    return _step_lines_with_file(spark, lines).join(rejected, "file_name", "left_anti")


def _step_lines_with_file(spark: SparkSession, lines: DataFrame) -> DataFrame:
    with J.duplicate_keys_last_wins(spark):
        g = good_lines(spark, lines, "step_trainer")
        v = F.col(_V)
        return g.select(
            "file_name", "line_id", J.instant_field(v, "sensorReadingTime").alias("sensorReadingTime"),
            J.text_field(v, "serialNumber").alias("serialNumber"),
            J.int_measure_field(v, "distanceFromObject").alias("distanceFromObject"), "ingest_date",
        )


_CUSTOMER_TEXT = ("customerName", "email", "phone", "birthDay", "serialNumber")
_CUSTOMER_INSTANTS = ("registrationDate", "lastUpdateDate", "shareWithResearchAsOfDate",
                      "shareWithPublicAsOfDate", "shareWithFriendsAsOfDate")


def customer_lines_typed(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Typed customer records from good lines, text as is, instants in epoch milliseconds."""
    with J.duplicate_keys_last_wins(spark):
        g = good_lines(spark, lines, "customer")
        v = F.col(_V)
        return g.select(
            "line_id",
            *[J.text_field(v, c).alias(c) for c in _CUSTOMER_TEXT],
            *[J.instant_field(v, c).alias(c) for c in _CUSTOMER_INSTANTS],
            "ingest_date",
        )


def validate(spark: SparkSession, lines: DataFrame, strict: bool = False) -> DataFrame:
    """Per file: lines, blank lines, bad lines, the first bad line and whether the file is clean.

    With ``strict`` the run fails when any file has a bad line, as a strict
    load requires; the report still covers every file.
    """
    with J.duplicate_keys_last_wins(spark):
        c = classify(lines)
    bad = ~F.col("__blank") & ~F.col("__good")
    report = c.groupBy("file_name").agg(
        F.first("feed").alias("feed"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("__blank"), 1)).alias("n_blank"),
        F.count(F.when(bad, 1)).alias("n_bad"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
    ).withColumn("ok", F.col("n_bad") == 0)
    if strict:
        broken = report.where(~F.col("ok")).select("file_name", "first_bad_line").limit(5).collect()
        if broken:
            raise ValueError(f"malformed JSON Lines in {len(broken)}+ file(s), e.g. "
                             + ", ".join(f"{r['file_name']} line {r['first_bad_line']}" for r in broken))
    return report


def quarantine(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Bad lines with a reason: 'trailing_text' after a complete object, else 'malformed'."""
    with J.duplicate_keys_last_wins(spark):
        c = classify(lines)
        bad = c.where(~F.col("__blank") & ~F.col("__good"))
        reason = F.when(J.starts_with_object(F.col("value")), F.lit("trailing_text")).otherwise(F.lit("malformed"))
        return bad.select("line_id", "feed", "ingest_date", "file_name", "line_no", "value", reason.alias("reason"))


def field_inventory(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Top-level fields of good lines per feed, with counts of each JSON value kind.

    For a line with a repeated key the last occurrence counts.
    """
    with J.duplicate_keys_last_wins(spark):
        g = classify(lines).where(F.col("__good")).select("feed", _V)
        fields = g.lateralJoin(spark.tvf.variant_explode(F.col(_V).outer())).select(
            "feed", F.col("key").alias("field"), F.col("value").alias("fv"))
    kind = J.value_kind(F.col("fv"))
    return fields.groupBy("feed", "field").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(kind == "null", 1)).alias("n_null"),
        F.count(F.when(kind == "text", 1)).alias("n_text"),
        F.count(F.when(kind == "number", 1)).alias("n_number"),
        F.count(F.when(kind == "other", 1)).alias("n_other"),
    )


def last_line_per_key(customers_typed: DataFrame) -> DataFrame:
    """Latest line (largest ``line_id``) per normalised email; NULL emails form one group."""
    df = customers_typed.select(normalize_email(F.col("email")).alias("email"), "line_id", "customerName",
                                "serialNumber", "ingest_date")
    picked = df.groupBy("email").agg(F.max(F.struct("line_id", "customerName", "serialNumber", "ingest_date")).alias("r"))
    return picked.select("email", "r.line_id", "r.customerName", "r.serialNumber", "r.ingest_date")
