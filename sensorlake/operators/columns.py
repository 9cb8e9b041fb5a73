"""Column-level operators: normalising in place, renaming variants, projections."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.instants import epoch_millis
from sensorlake.functions.text import normalize_email, trim_serial
from sensorlake.schemas import CUSTOMER_INSTANTS, FEATURE_COLUMNS, PII_COLUMNS


def apply_if_present(df: DataFrame, transforms: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Replace each listed column that exists by its transform, in one projection.

    Columns that are absent are skipped and all other columns pass through, so
    a feed that drops an optional field still loads.
    """
    present = {name: fn(F.col(f"`{name}`")) for name, fn in transforms.items() if name in df.columns}
    return df.withColumns(present) if present else df


def rename_column_variant(df: DataFrame, variant: str, name: str) -> DataFrame:
    """Rename ``variant`` to ``name`` only when the first exists and the second does not.

    The comparison is case-sensitive, so ``timeStamp`` and ``timestamp`` are
    different columns.
    """
    if variant in df.columns and name not in df.columns:
        return df.withColumnRenamed(variant, name)
    return df


def align_time_column(df: DataFrame, source: str = "sensorReadingTime", name: str = "timestamp") -> DataFrame:
    """Expose a reading-time column under the join name as bigint (no unit change)."""
    return df.withColumnRenamed(source, name).withColumn(name, F.col(name).try_cast("bigint"))


def project_one_side(joined: DataFrame, alias: str, columns: Iterable[str]) -> DataFrame:
    """Keep one join input's columns, in their original order."""
    return joined.select(*[F.col(f"{alias}.`{c}`").alias(c) for c in columns])


def drop_pii(df: DataFrame, columns: Iterable[str] = PII_COLUMNS) -> DataFrame:
    """Drop whichever personal columns exist.  The result is pseudonymous, not anonymous."""
    return df.drop(*[c for c in columns if c in df.columns])


def project_features(df: DataFrame) -> DataFrame:
    """Exactly the six feature columns, in order."""
    return df.select(*FEATURE_COLUMNS)


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Concatenate deliveries by column name, keeping duplicates; missing columns become NULL."""
    it = iter(batches)
    out = next(it)
    for b in it:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def normalise_customer_instants(df: DataFrame) -> DataFrame:
    """The five customer instants to epoch milliseconds (apply once)."""
    return apply_if_present(df, {c: epoch_millis for c in CUSTOMER_INSTANTS})


def normalise_customer_keys(df: DataFrame) -> DataFrame:
    return apply_if_present(df, {"email": normalize_email})


def normalise_reading(df: DataFrame) -> DataFrame:
    """Accelerometer reading: ``timeStamp`` accepted, user normalised, time in ms."""
    df = rename_column_variant(df, "timeStamp", "timestamp")
    return apply_if_present(df, {"user": normalize_email, "timestamp": epoch_millis})


def trim_serials(df: DataFrame) -> DataFrame:
    return apply_if_present(df, {"serialNumber": trim_serial})
