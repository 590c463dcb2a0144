"""Calendar parts of instants, computed in UTC whatever the session time zone is.

``unix_micros`` is zone-free, so flooring it to whole days gives the UTC calendar date
without depending on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c) -> Column:
    """UTC calendar date of a ``timestamp`` (instant) column."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(c) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(c), "month")


def utc_year(c) -> Column:
    """UTC calendar year of an instant."""
    return F.year(utc_date(c))
