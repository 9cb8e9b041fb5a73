"""Research-consent predicates.

Consent is the instant in ``shareWithResearchAsOfDate``.  NULL means none was
given; 0 is a *blank* consent.  The deployed rules keep a zero consent (and
then every reading passes the time gate); the stricter basic rules drop it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.schemas import CONSENT


def consent_present(consent: Column) -> Column:
    return consent.isNotNull()


def consent_nonzero(consent: Column) -> Column:
    return consent.isNotNull() & (consent != F.lit(0))


def consent_blank(consent: Column) -> Column:
    """NULL or zero: the exact complement of :func:`consent_nonzero`."""
    return consent.isNull() | (consent == F.lit(0))


def filter_consent_present(df: DataFrame, consent: str = CONSENT) -> DataFrame:
    """Rows with any consent instant, zero included."""
    return df.filter(consent_present(F.col(consent)))


def filter_consent_nonzero(df: DataFrame, consent: str = CONSENT) -> DataFrame:
    """Rows with a real consent instant, neither NULL nor zero."""
    return df.filter(consent_nonzero(F.col(consent)))


def filter_consent_blank(df: DataFrame, consent: str = CONSENT) -> DataFrame:
    """Rows whose consent is NULL or zero."""
    return df.filter(consent_blank(F.col(consent)))
