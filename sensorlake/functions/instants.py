"""Instant normalisation: every stored instant becomes epoch milliseconds.

Senders write instants as milliseconds, seconds, fractional seconds, digit
text or ISO-8601 text.  All functions here are column expressions built from
Spark built-ins, so they stay inside whole-stage code generation and never
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.text import NUMBER_TEXT, cut_fraction

# Values strictly above this are taken as milliseconds; anything else is a
# count of seconds.  Microseconds are not detected.
MILLIS_THRESHOLD = 10**12

_MS_PER_DAY = 86_400_000
_MS_PER_HOUR = 3_600_000

# ISO-8601 date-time with an explicit zone: group 1 is the local part, group 2
# the zone designator ('Z' or a +hh[:mm] offset).
_ZONED = r"^(\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)\s*([Zz]|[+-]\d{2}(?::?\d{2})?)$"


_LOCAL = r"^\d{4}-\d{1,2}-\d{1,2}(?:[T ]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(c: Column | str) -> Column:
    """Stored bigint instant to epoch milliseconds.

    Above 10^12 the value is already milliseconds; otherwise it is seconds and
    is multiplied by 1000.  NULL stays NULL, 0 stays 0, and an overflowing
    product gives NULL.  Not idempotent for values at or below 10^12, so apply
    it exactly once.
    """
    v = _col(c).cast("bigint")
    return F.when(v > F.lit(MILLIS_THRESHOLD), v).otherwise(F.try_multiply(v, F.lit(1000).cast("bigint")))


def _decimal_millis(text: Column) -> Column:
    """Numeric text to epoch ms, exact decimal arithmetic, NULL on overflow."""
    d = cut_fraction(text, 9).try_cast("decimal(38,9)")
    scaled = F.when(d > F.lit(MILLIS_THRESHOLD), d).otherwise(F.try_multiply(d, F.lit(1000)))
    return scaled.try_cast("bigint")


def _iso_millis(text: Column) -> Column:
    """ISO-8601 date or date-time text to whole epoch seconds times 1000.

    Text without a zone is read as UTC; an offset is honoured; fractions of a
    second are dropped.  Text of any other form gives NULL.  Both branches are independent of the session zone.
    """
    local = F.regexp_extract(text, _ZONED, 1)
    zone = F.regexp_extract(text, _ZONED, 2)
    has_zone = zone != F.lit("")
    wall = F.when(has_zone, local).when(text.rlike(_LOCAL), text).try_cast("timestamp_ntz")
    secs = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), wall)
    sign = F.when(F.substring(zone, 1, 1) == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(zone, r"[^0-9]", "")
    hours = F.when(F.length(digits) >= 2, F.substring(digits, 1, 2).cast("int")).otherwise(F.lit(0))
    minutes = F.when(F.length(digits) >= 4, F.substring(digits, 3, 2).cast("int")).otherwise(F.lit(0))
    offset = F.when(has_zone, sign * (hours * 3600 + minutes * 60)).otherwise(F.lit(0))
    return F.try_multiply(secs - offset, F.lit(1000).cast("bigint"))


def instant_millis(text: Column | str) -> Column:
    """Any instant encoding, given as text, to epoch milliseconds.

    * number or decimal text: kept above 10^12, else times 1000, truncated;
      NULL for NaN or overflow,
    * ISO-8601 date or date-time, optional fraction and offset, UTC by
      default: whole epoch seconds times 1000,
    * anything else, and NULL: NULL.
    """
    t = F.trim(_col(text).cast("string"))
    return (
        F.when(t.rlike(NUMBER_TEXT), _decimal_millis(t))
        .otherwise(_iso_millis(t))
    )


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond instant, as a DATE (NULL beyond the date range)."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(_MS_PER_DAY)).try_cast("int"))


def utc_date_text(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond instant as 'YYYY-MM-DD'."""
    return utc_date(ms).cast("string")


def time_slot(ms: Column | str, slot_ms: int) -> Column:
    """Number of the time slot of ``slot_ms`` that holds an instant; exact for every bigint."""
    m, size = _col(ms), F.lit(slot_ms).cast("bigint")
    return F.call_function("div", m, size) - F.when(m % size < 0, 1).otherwise(0)


def hour_start(ms: Column | str) -> Column:
    """Epoch-millisecond instant rounded down to its UTC hour (NULL if that leaves the bigint range)."""
    m = _col(ms)
    return F.try_subtract(m, F.pmod(m, F.lit(_MS_PER_HOUR).cast("bigint")))
