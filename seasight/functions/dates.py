"""Date keys: facts are keyed by an INT ``yyyyMMdd``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d) -> Column:
    """DATE to INT ``yyyyMMdd`` by arithmetic (no string formatting)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(k) -> Column:
    """INT ``yyyyMMdd`` to DATE; NULL for impossible keys such as 20250230."""
    k = _col(k)
    d = F.try_to_date(F.lpad(k.cast("string"), 8, "0"), "yyyyMMdd")
    # A round trip rejects anything the parser might have accepted leniently.
    return F.when(date_key(d) == k, d)


def utc_date(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))
