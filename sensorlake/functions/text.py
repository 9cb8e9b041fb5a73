"""Key normalisation for emails, users and device serials.

Only the space character U+0020 is trimmed: a tab or a no-break space is part
of the value.  Spark's ``trim`` does exactly that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number text: optional sign, digits with an optional fraction,
# optional exponent.  NaN and Infinity are not numbers here.
NUMBER_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces, keeping case."""
    return F.trim(_col(c))


def normalize_email(c: Column | str) -> Column:
    """Person key: lower-cased, surrounding spaces removed.

    Raw spellings with equal normalised form denote one person.
    """
    return F.lower(F.trim(_col(c)))


def trim_serial(c: Column | str) -> Column:
    """Device key at the curated stage: spaces trimmed, case significant."""
    return trim_spaces(c)


def email_bucket(c: Column | str) -> Column:
    """First character of a normalised email, the trusted table's partition.

    NULL for a NULL or empty email.
    """
    e = _col(c)
    return F.when(F.length(e) > 0, F.substring(e, 1, 1))


def number_text(c: Column | str) -> Column:
    """True when text reads as a plain decimal number (spaces allowed)."""
    return F.trim(_col(c)).rlike(NUMBER_TEXT)


def cut_fraction(text: Column, digits: int) -> Column:
    """Plain decimal text with at most ``digits`` digits after the point; casts round, this truncates."""
    return F.regexp_replace(text, rf"^([+-]?\d*\.\d{{{digits}}})\d+$", "$1")


def measure_double(c: Column | str) -> Column:
    """A measure given as text or number to double; junk gives NULL."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def measure_int(c: Column | str) -> Column:
    """A measure to int, truncated toward zero.

    12.7 gives 12 and -12.7 gives -12.  Junk, NaN and values outside the int
    range give NULL.
    """
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(NUMBER_TEXT), cut_fraction(t, 9).try_cast("decimal(38,9)").try_cast("int"))
