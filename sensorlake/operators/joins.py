"""Joins between readings, customers and devices.

No join forces a strategy.  Customers grow with the data, so nothing is
broadcast by hint: adaptive execution broadcasts a side only after measuring
it below ``spark.sql.autoBroadcastJoinThreshold`` and otherwise keeps the
sort-merge join, splitting a skewed key (the shared lab account, the busiest
device) across tasks.  Membership tests are written as ``left_semi`` joins,
which never multiply rows; their key side is reduced to distinct keys first
(partially, before the shuffle), so a semi join against the readings shuffles
one row per user and map task instead of every reading.

Streaming joins get no adaptive execution, so a sender holding a large share
of the readings would land whole in one task of every micro-batch.  For them
:func:`hot_keys` measures the heavy keys on the batch history, and the gate and
owner joins spread those keys over ``salts`` tasks: each reading of a hot user
takes one salt from a hash of the row, and that user's customer row is
repeated once per salt.  Only hot keys are repeated, and there are at most
``1 / min_share`` of them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.columns import project_one_side
from sensorlake.schemas import CONSENT

SALT = "__salt"
# Tasks a hot key is spread over in a salted join.
DEFAULT_SALTS = 32


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01, rows: Column | None = None) -> list:
    """Non-NULL values of ``key`` that hold at least ``min_share`` of ``df``'s rows.

    Counted exactly, with partial aggregation before the shuffle.  At most
    ``1 / min_share`` keys can qualify, so the list brought to the driver is
    bounded whatever the data size.  ``rows`` says how many rows a row of a
    table that is already counted stands for.
    """
    rows = F.lit(1) if rows is None else rows
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    total = df.agg(F.sum(rows)).first()[0]
    if not total:
        return []
    floor = max(1, math.ceil(min_share * total))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(rows).alias("__n"))
    return [r[0] for r in counts.where(F.col("__n") >= floor).select(key).collect()]


def spread_salt(key: Column, hot: Sequence, salts: int, row: Sequence[Column]) -> Column:
    """A row's salt: 0 for a cold key, a hash of the row modulo ``salts`` for a hot one."""
    if not hot:
        return F.lit(0)
    return F.when(key.isin(list(hot)), F.pmod(F.xxhash64(*row), F.lit(salts))).otherwise(F.lit(0)).cast("int")


def replicate_salts(key: Column, hot: Sequence, salts: int) -> Column:
    """Every salt for a hot key, salt 0 alone for a cold one; explode it on the lookup side."""
    if not hot:
        return F.array(F.lit(0))
    return F.when(key.isin(list(hot)), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))


def _require(df: DataFrame, columns: list[str], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s) {missing}; has {df.columns}")


def join_readings_owner(readings: DataFrame, customers: DataFrame, customer_cols: list[str]) -> DataFrame:
    """Inner join of readings to their owner on ``user = email``.

    Attaches ``customer_cols`` of the owner.  A repeated email multiplies rows.
    """
    _require(readings, ["user"], "readings")
    _require(customers, ["email", *customer_cols], "customers")
    r = readings.alias("r")
    c = customers.select("email", *customer_cols).alias("c")
    return r.join(c, F.col("r.user") == F.col("c.email"), "inner").select(
        "r.*", *[F.col(f"c.`{k}`").alias(k) for k in customer_cols]
    )


def join_consent_gate(readings: DataFrame, customers: DataFrame, consent: str = CONSENT,
                      hot_users: Sequence[str] = (), salts: int = DEFAULT_SALTS,
                      attach: Sequence[str] = ()) -> DataFrame:
    """Readings taken at or after their owner's consent, once per qualifying customer row.

    Raises when the consent column is missing instead of silently skipping the
    gate.  Output keeps only the reading's columns, in their order, and the
    customer's columns named in ``attach``.  Readings
    of ``hot_users`` are spread over ``salts`` tasks (see :func:`hot_keys`);
    the result is the same with or without them.
    """
    _require(readings, ["user", "timestamp"], "readings")
    if consent not in customers.columns:
        raise ValueError(f"consent gate needs column {consent!r} on the customer table; has {customers.columns}")
    r, c = salt_hot_keys(readings, "user", customers.select("email", consent, *attach), "email", hot_users, salts)
    r, c = r.alias("r"), c.alias("c")
    cond = (F.col("r.user") == F.col("c.email")) & (F.col("r.timestamp") >= F.col(f"c.{consent}"))
    if hot_users:
        cond = cond & (F.col(f"r.{SALT}") == F.col(f"c.{SALT}"))
    gated = r.join(c, cond, "inner")
    if attach:
        return gated.select(*[F.col(f"r.`{k}`") for k in readings.columns], *[F.col(f"c.`{k}`") for k in attach])
    return project_one_side(gated, "r", readings.columns)


def salt_hot_keys(left: DataFrame, left_key: str, right: DataFrame, right_key: str,
                  hot: Sequence, salts: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with a salt column when there are hot keys; unchanged otherwise.

    Join on the keys *and* the salt: each left row of a hot key takes one salt
    (a hash of the whole row), and the right rows of that key are repeated once
    per salt, so every left row still meets every right row of its key once.
    """
    if not hot:
        return left, right
    row = [F.col(f"`{c}`") for c in left.columns]
    return (left.withColumn(SALT, spread_salt(F.col(left_key), hot, salts, row)),
            right.withColumn(SALT, F.explode(replicate_salts(F.col(right_key), hot, salts))))


def semi_readings_by_owner(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Readings whose user is some customer's email, whenever taken; never multiplies rows."""
    _require(readings, ["user"], "readings")
    emails = customers.select(F.col("email").alias("__email")).distinct()
    return readings.join(emails, readings["user"] == emails["__email"], "left_semi")


def semi_owners_with_readings(customers: DataFrame, readings: DataFrame) -> DataFrame:
    """Customer rows whose email is the user of at least one reading."""
    users = readings.select(F.col("user").alias("__user")).distinct()
    return customers.join(users, customers["email"] == users["__user"], "left_semi")


def semi_readings_by_device(steps: DataFrame, customers: DataFrame) -> DataFrame:
    """Step readings whose serial belongs to one of ``customers``; NULL never matches."""
    serials = customers.select(F.col("serialNumber").alias("__serial")).distinct()
    return steps.join(serials, steps["serialNumber"] == serials["__serial"], "left_semi")


def join_sensor_readings(owned: DataFrame, steps: DataFrame) -> DataFrame:
    """Pair owned readings with device readings on device and exact millisecond.

    ``owned`` carries ``serialNumber`` and ``timestamp``; ``steps`` carries
    ``serialNumber``, ``timestamp`` and ``distanceFromObject``.  Unmatched rows
    drop out; duplicates on either side multiply.  Joining on device *and*
    time spreads a busy device over many reducers.
    """
    o = owned.alias("o")
    s = steps.select("serialNumber", "timestamp", "distanceFromObject").alias("s")
    cond = (F.col("o.serialNumber") == F.col("s.serialNumber")) & (F.col("o.timestamp") == F.col("s.timestamp"))
    return o.join(s, cond, "inner").select("o.*", F.col("s.distanceFromObject").alias("distanceFromObject"))
