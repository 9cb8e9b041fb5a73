"""Who sends readings: unknown senders traced to customers, and active users over rolling periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.instants import epoch_millis, utc_date
from sensorlake.functions.text import normalize_email
from sensorlake.plans.reports import orphan_readings

SKETCH_LOG2 = 14  # HyperLogLog registers; the standard error is below 1 %


def one_edit_keys(text: Column) -> Column:
    """Hashes of a text and of the text without each one of its characters.

    Two texts that differ by one inserted, removed or replaced character have
    at least one of them in common.
    """
    length = F.char_length(text)
    shorter = F.transform(F.sequence(F.lit(1), length), lambda i: F.xxhash64(
        F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, length))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.when(length > 0, shorter).otherwise(
        F.array().cast("array<bigint>"))))


def misspelt_senders(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Unknown senders with every customer email that is one typing error away.

    Candidates meet on a hash of what the error leaves intact, so each sender
    is compared with a few emails only; the edit distance then decides.  An
    email has a hash for each of its characters, many times its own size, so
    these rows are shuffled: sent to every task, they would first have to fit
    into the driver.
    """
    unknown = orphan_readings(readings, customers).where("user IS NOT NULL").select(
        "user", F.col("n_rows").alias("n_readings"))
    emails = customers.select(normalize_email("email").alias("email")).where("email IS NOT NULL").distinct()
    met = (unknown.withColumn("key", F.explode(one_edit_keys(F.col("user"))))
           .join(emails.withColumn("key", F.explode(one_edit_keys(F.col("email")))).hint("merge"), "key")
           .where(F.levenshtein("user", "email", 1) == 1).select("user", "email", "n_readings").distinct())
    return met.withColumn("n_candidates", F.count(F.lit(1)).over(Window.partitionBy("user")))


def daily_user_sketches(readings: DataFrame) -> DataFrame:
    """(reading_date, users, ingest_date): a sketch of the distinct users of each UTC date in each delivery.

    NULL times and dates beyond the years 1 to 9999 are left out.
    """
    day = utc_date(epoch_millis("timestamp"))
    return (readings.select(day.alias("reading_date"), normalize_email("user").alias("user"), "ingest_date")
            .where(F.col("reading_date").between(F.lit("0001-01-01").cast("date"), F.lit("9999-12-31").cast("date")))
            .groupBy("reading_date", "ingest_date").agg(F.hll_sketch_agg("user", SKETCH_LOG2).alias("users"))
            .select("reading_date", "users", "ingest_date"))


def rolling_users(sketches: DataFrame, periods: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Per reading date, the estimated distinct users of the ``periods`` of days that end there."""
    days = sketches.groupBy("reading_date").agg(F.hll_union_agg("users").alias("users"))
    # the last day of the calendar has no later ones
    spread = (days.withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))))
              .where(F.datediff(F.lit("9999-12-31").cast("date"), "reading_date") >= F.col("ago"))
              .select(F.date_add("reading_date", F.col("ago")).alias("reading_date"), "ago", "users"))
    within = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("users")))).cast("double")
              .alias(f"users_{n}d_est") for n in periods]
    return (spread.join(days.select("reading_date"), "reading_date", "left_semi").groupBy("reading_date").agg(*within)
            .withColumn("reading_date", F.col("reading_date").cast("string")))
