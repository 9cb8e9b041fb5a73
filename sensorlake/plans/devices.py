"""Reports over curated devices: measuring sessions, nearest readings and training-set sizes.

The busiest device can hold a large share of all readings, so no step here
sorts or groups by device alone: rows are grouped by device *and* time first,
and only short summaries meet per device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.instants import hour_start, time_slot, utc_date_text
from sensorlake.functions.text import trim_serial

SESSION_GAP_MS = 60_000
NEAREST_MS = 500
REACH_MS = 60_000
ROWS_PER_TASK = 250_000  # readings that one task compares with their neighbours


def _device_instants(readings_trusted: DataFrame, customers_curated: DataFrame, *measures: Column) -> DataFrame:
    """(serialNumber, timestamp, *measures) of the gated readings, each instant of an owner once.

    Grouping by owner and instant comes before the join, so a busy owner is
    spread over many tasks.
    """
    owners = customers_curated.select("email", trim_serial(F.col("serialNumber")).alias("serialNumber")).where(
        F.col("serialNumber").isNotNull())
    instants = readings_trusted.groupBy("user", "timestamp").agg(*measures)
    return instants.join(owners, instants["user"] == owners["email"]).drop("user", "email")


def feature_rows_by_device_day(customers_curated: DataFrame, readings_trusted: DataFrame, steps_trusted: DataFrame,
                               features: DataFrame) -> DataFrame:
    """Per device and UTC day: feature rows, gated readings of the owners, and how many of these have a step reading."""
    day = utc_date_text(F.col("timestamp")).alias("reading_date")
    readings = _device_instants(readings_trusted, customers_curated, F.count(F.lit(1)).alias("n"))
    steps = steps_trusted.select(trim_serial(F.col("serialNumber")).alias("serialNumber"),
                                 F.col("sensorReadingTime").alias("timestamp"), F.lit(True).alias("covered")).distinct()
    per_day = readings.join(steps, ["serialNumber", "timestamp"], "left").groupBy("serialNumber", day).agg(
        F.sum("n").alias("n_readings"), F.sum(F.when(F.col("covered"), F.col("n")).otherwise(0)).alias("n_covered"))
    rows = features.groupBy("serialNumber", day).agg(F.count(F.lit(1)).alias("n_features"))
    return per_day.join(rows, ["serialNumber", "reading_date"], "left").select(
        "serialNumber", "reading_date", F.coalesce("n_features", F.lit(0)).cast("bigint").alias("n_features"),
        "n_readings", "n_covered", (F.col("n_covered") / F.col("n_readings")).alias("covered_share"))


def balance_sessions(features: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Continuous measuring sessions per device, with motion and distance statistics.

    A gap of more than ``gap_ms`` between readings starts a new session.
    Sessions are first found within each device and hour; these parts are then
    joined where the gap between them is small enough, so sessions may have any
    length.  A gap too long for a bigint separates sessions like any other.
    """
    hourly = Window.partitionBy("serialNumber", "hour").orderBy("timestamp")
    magnitude = F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y") + F.col("z") * F.col("z"))
    step = F.try_subtract("timestamp", F.lag("timestamp").over(hourly))
    parts = (features.select("serialNumber", "timestamp", "distanceFromObject", magnitude.alias("m"),
                             hour_start(F.col("timestamp")).alias("hour"))
             .withColumn("step", step)
             .withColumn("part", F.count(F.when(F.col("step").isNull() | (F.col("step") > gap_ms), 1)).over(hourly))
             .groupBy("serialNumber", "hour", "part").agg(
                 F.min("timestamp").alias("start_at"), F.max("timestamp").alias("end_at"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("step").isNull() | (F.col("step") > 0), 1)).alias("n_instants"),
                 F.count("m").alias("n"), F.avg("m").alias("mean"), F.var_pop("m").alias("variance"),
                 F.sum("distanceFromObject").alias("distance"), F.count("distanceFromObject").alias("n_distance")))

    by_device = Window.partitionBy("serialNumber").orderBy("start_at")
    since = F.try_subtract("start_at", F.lag("end_at").over(by_device))
    session = Window.partitionBy("serialNumber", "session")
    parts = (parts.withColumn("since", since)
             .withColumn("session", F.count(F.when(F.col("since").isNull() | (F.col("since") > gap_ms), 1)).over(by_device))
             .withColumn("all_mean", F.try_divide(F.sum(F.col("n") * F.col("mean")).over(session), F.sum("n").over(session)))
             # one part's mean is exact, without the rounding of a product and a quotient
             .withColumn("all_mean", F.when(F.min("mean").over(session) == F.max("mean").over(session), F.col("mean"))
                         .otherwise(F.col("all_mean"))))
    off = F.col("mean") - F.col("all_mean")
    spread = F.sum(F.col("n") * (F.col("variance") + off * off))
    return parts.groupBy("serialNumber", "session").agg(
        F.min("start_at").alias("start_at"), F.max("end_at").alias("end_at"), F.sum("n_rows").alias("n_rows"),
        F.sum("n_instants").alias("n_instants"), F.max("all_mean").alias("mean_magnitude"),
        F.when(F.sum("n") > 1, F.sqrt(F.try_divide(spread, F.sum("n") - 1))).alias("sd_magnitude"),
        F.try_divide(F.sum("distance"), F.sum("n_distance")).cast("double").alias("mean_distance")).drop("session")


def nearest_readings(steps_curated: DataFrame, customers_curated: DataFrame, readings_trusted: DataFrame,
                     within_ms: int = NEAREST_MS) -> DataFrame:
    """Each step reading with its owners' nearest gated phone reading, at most ``within_ms`` away.

    The earlier reading wins when two are equally near.  Both feeds are laid
    out in time slots per device; a reading near the edge of a slot goes to the
    next one too.  Within a slot, the readings before and after each step are
    found by sorting, so no pairs are formed.
    """
    slot_ms = max(60_000, 2 * within_ms)
    slot = lambda at: time_slot(at, slot_ms)
    at, reach = F.col("timestamp"), F.lit(within_ms).cast("bigint")
    first, last = F.coalesce(F.try_subtract(at, reach), at), F.coalesce(F.try_add(at, reach), at)
    readings = (_device_instants(readings_trusted, customers_curated, F.min(F.struct("x", "y", "z")).alias("xyz"))
                .groupBy("serialNumber", "timestamp").agg(F.min("xyz").alias("xyz"))
                .withColumn("slot", F.explode(F.array_distinct(F.array(slot(first), slot(last)))))
                .select("serialNumber", "slot", at.alias("at"), F.struct("timestamp", "xyz").alias("reading")))
    steps = steps_curated.where(F.col("serialNumber").isNotNull() & F.col("sensorReadingTime").isNotNull()).select(
        "serialNumber", slot(F.col("sensorReadingTime")).alias("slot"), F.col("sensorReadingTime").alias("at"),
        F.struct("distanceFromObject").alias("step"))
    both = readings.unionByName(steps, allowMissingColumns=True)

    place = Window.partitionBy("serialNumber", "slot")
    is_step = F.col("step").isNotNull()  # readings come first at equal times, in both directions
    seen = lambda order: F.last("reading", ignorenulls=True).over(
        place.orderBy(order, is_step).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("before", seen(F.col("at").asc())).withColumn("after", seen(F.col("at").desc())).where(is_step)
    earlier = F.col("after").isNull() | (F.col("at") - F.col("before.timestamp") <= F.col("after.timestamp") - F.col("at"))
    nearest = found.withColumn("r", F.when(F.col("before").isNotNull() & earlier, F.col("before")).otherwise(F.col("after")))
    offset = F.col("r.timestamp") - F.col("at")
    return nearest.where(F.abs(offset) <= within_ms).select(
        "serialNumber", F.col("at").alias("sensorReadingTime"), "step.distanceFromObject", "r.timestamp",
        offset.alias("offset_ms"), "r.xyz.x", "r.xyz.y", "r.xyz.z")


def device_clock_offsets(steps_curated: DataFrame, customers_curated: DataFrame, readings_trusted: DataFrame,
                         reach_ms: int = REACH_MS) -> DataFrame:
    """Per device, the constant clock difference from its owners' phones at which most step readings match.

    Every step reading votes for its differences from the phone readings at
    most ``reach_ms`` away.  Both feeds meet per device and time slot, so a
    reading is compared with its neighbours only, and votes are added up before
    they are shuffled.  There are many times more votes than readings, so the
    readings are dealt to tasks by their number, which bounds a task's memory.
    Ties go to the difference nearest zero, then to the negative one.
    """
    n_tasks = 1 + (steps_curated.count() + readings_trusted.count()) // ROWS_PER_TASK
    phones = (_device_instants(readings_trusted, customers_curated, F.count(F.lit(1)).alias("n"))
              .select("serialNumber", "timestamp").distinct()
              .withColumn("slot", time_slot("timestamp", reach_ms)).repartition(n_tasks, "serialNumber", "slot"))
    slot = time_slot("sensorReadingTime", reach_ms)
    near = (steps_curated.select("serialNumber", "sensorReadingTime")
            .withColumn("slot", F.explode(F.array(slot - 1, slot, slot + 1))).repartition(n_tasks, "serialNumber", "slot")
            .join(phones, ["serialNumber", "slot"])
            .withColumn("offset_ms", F.col("timestamp") - F.col("sensorReadingTime"))
            .where(F.abs("offset_ms") <= reach_ms))
    votes = near.groupBy("serialNumber", "offset_ms").agg(F.count(F.lit(1)).alias("n"))
    # votes and distance from zero in one number, whose maximum is found without sorting the votes
    places = F.lit(2 * reach_ms + 2).cast("bigint")
    place = 2 * F.abs("offset_ms") + F.when(F.col("offset_ms") > 0, 1).otherwise(0)
    found = votes.groupBy("serialNumber").agg(
        F.max(F.col("n") * places + (places - 1 - place)).alias("best"),
        F.sum(F.when(F.col("offset_ms") == 0, F.col("n")).otherwise(0)).alias("n_exact"))
    sizes = steps_curated.groupBy("serialNumber").agg(F.count(F.lit(1)).alias("n_steps"))
    place = places - 1 - F.col("best") % places
    distance = F.call_function("div", place, F.lit(2).cast("bigint"))
    return found.join(sizes, "serialNumber").select(
        "serialNumber", F.when(place % 2 == 1, distance).otherwise(-distance).alias("offset_ms"),
        F.call_function("div", F.col("best"), places).alias("n_matched"), "n_exact", "n_steps")
