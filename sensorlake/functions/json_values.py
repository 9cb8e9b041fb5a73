"""Column functions over raw JSON Lines text, built on Spark's VARIANT type.

A raw line is *good* when its text, trimmed of white space, is exactly one JSON
object.  Spark's JSON parser stops after the first value and ignores what
follows, so a good line is recognised by parsing it twice inside a wrapper:

* ``[<text>]`` must parse to an array of exactly one object -- any second
  value separated by a comma makes the array longer, anything else makes it
  invalid;
* ``{"k":<text>}`` must parse as well -- this catches text that closes the
  array early, such as ``{...}]...``.

Repeated keys resolve to their last occurrence.  That is a property of the
parse, fixed when the plan is analysed, so callers build expressions from this
module inside :func:`duplicate_keys_last_wins`.
"""

from __future__ import annotations

import contextlib
import threading
from collections.abc import Iterator

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.instants import instant_millis
from sensorlake.functions.text import measure_double, measure_int

_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"

# Java regex white space, the characters trimmed before a line is judged.
_WS = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


_SETTING_LOCK = threading.RLock()


@contextlib.contextmanager
def duplicate_keys_last_wins(spark: SparkSession) -> Iterator[None]:
    """Build JSON parses in this block so that a repeated key keeps its last value.

    The setting is session-wide, so blocks are serialised across threads.
    """
    with _SETTING_LOCK:
        previous = spark.conf.get(_DUPLICATE_KEYS, None)
        spark.conf.set(_DUPLICATE_KEYS, "true")
        try:
            yield
        finally:
            if previous is None:
                spark.conf.unset(_DUPLICATE_KEYS)
            else:
                spark.conf.set(_DUPLICATE_KEYS, previous)


def stripped(text: Column) -> Column:
    """Line text without surrounding white space."""
    return F.regexp_replace(text, _WS, "")


def is_blank(text: Column) -> Column:
    """Empty or white-space-only line."""
    return stripped(text) == F.lit("")


def parse_first(text: Column) -> Column:
    """VARIANT of the first JSON value in the text, NULL when it does not parse."""
    return F.try_parse_json(stripped(text))


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), stripped(text), F.lit("]")))


def is_single_object(text: Column) -> Column:
    """True when the trimmed text is exactly one JSON object."""
    as_array = _wrapped(text)
    elements = F.try_variant_get(as_array, "$", "array<variant>")
    first_is_object = F.startswith(F.schema_of_variant(F.try_variant_get(as_array, "$[0]", "variant")), F.lit("OBJECT"))
    as_member = F.try_parse_json(F.concat(F.lit('{"k":'), stripped(text), F.lit("}")))
    return F.coalesce(
        (F.size(elements) == 1) & first_is_object & as_member.isNotNull(),
        F.lit(False),
    )


def single_object(text: Column) -> Column:
    """The parsed object of a good line (the same parse :func:`is_single_object` makes), else NULL."""
    return F.when(is_single_object(text), F.try_variant_get(_wrapped(text), "$[0]", "variant"))


def starts_with_object(text: Column) -> Column:
    """True when the text begins with a complete JSON object (more may follow)."""
    return F.coalesce(F.startswith(F.schema_of_variant(parse_first(text)), F.lit("OBJECT")), F.lit(False))


def field(v: Column, name: str) -> Column:
    """VARIANT of a top-level field; SQL NULL when absent, variant null when JSON null."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def has_field(v: Column, name: str) -> Column:
    """True when the object carries the field, even as JSON null."""
    return field(v, name).isNotNull()


def value_kind(value: Column) -> Column:
    """JSON kind of a VARIANT value: 'null', 'text', 'number' or 'other'."""
    t = F.schema_of_variant(value)
    return (
        F.when(t == F.lit("VOID"), F.lit("null"))
        .when(t == F.lit("STRING"), F.lit("text"))
        .when(
            t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
            F.lit("number"),
        )
        .otherwise(F.lit("other"))
    )


def text_field(v: Column, name: str) -> Column:
    """A field's text as is; NULL when absent, JSON null or not a string."""
    f = field(v, name)
    return F.when(F.schema_of_variant(f) == F.lit("STRING"), F.try_variant_get(f, "$", "string"))


def _scalar_text(v: Column, name: str) -> Column:
    """Text or number of a field rendered as text; NULL for other kinds."""
    f = field(v, name)
    return F.when(value_kind(f).isin("text", "number"), F.try_variant_get(f, "$", "string"))


def instant_field(v: Column, name: str) -> Column:
    """A field holding an instant in any encoding, as epoch milliseconds."""
    return instant_millis(_scalar_text(v, name))


def measure_field(v: Column, name: str) -> Column:
    """A numeric measure given as a JSON number or numeric text, as double."""
    return measure_double(_scalar_text(v, name))


def int_measure_field(v: Column, name: str) -> Column:
    """A numeric measure truncated toward zero to int; junk or overflow gives NULL."""
    return measure_int(_scalar_text(v, name))
