"""Age and date expressions, computed in UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    floor,
    lit,
    unix_date,
    unix_seconds,
    year,
)

DAYS_PER_YEAR = 365.25
_SECONDS_PER_DAY = 86_400


def days_old(birth_date_column: str, as_of: datetime | None) -> Column:
    """Return the age in fractional days at ``as_of``, or at query time if it is None.

    A naive datetime is treated as UTC.
    """
    if as_of is None:
        epoch_seconds = unix_seconds(current_timestamp())
    else:
        epoch_seconds = lit(
            as_of.replace(tzinfo=as_of.tzinfo or timezone.utc).timestamp()
        )
    return epoch_seconds / _SECONDS_PER_DAY - unix_date(birth_date_column)


def age_in_years(birth_date_column: str, as_of: datetime | None) -> Column:
    """Return the age in 365.25-day years, truncated toward zero.

    This can differ from the calendar age near a birthday.
    """
    return (days_old(birth_date_column, as_of) / DAYS_PER_YEAR).cast("bigint")


def to_utc_date(column: str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(column) / _SECONDS_PER_DAY).cast("int")
    )


def calendar_year(column: str) -> Column:
    return year(column).cast("bigint")
