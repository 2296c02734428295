"""UTC calendar arithmetic on timestamp columns.

Spark's ``hour``, ``to_date`` and ``date_trunc`` read timestamps in the
session time zone. These helpers work on epoch seconds instead, so results
are UTC whatever the session says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    return F.unix_seconds(_col(ts))


def truncate_seconds(ts, width_seconds: int) -> Column:
    """Start of the ``width_seconds`` bucket (aligned to the epoch) holding ``ts``."""
    s = epoch_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(width_seconds)))


def hour_start(ts) -> Column:
    """The UTC clock hour holding ``ts``."""
    return truncate_seconds(ts, SECONDS_PER_HOUR)


def utc_date(ts) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """Hour of the UTC day, 0-23."""
    return F.floor(F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def iso_weekday(ts) -> Column:
    """Weekday of the UTC date, 1 = Monday to 7 = Sunday (1970-01-01 was a Thursday)."""
    days = F.floor(epoch_seconds(ts) / SECONDS_PER_DAY)
    return (F.pmod(days + 3, F.lit(7)) + 1).cast("int")


def utc_month(ts) -> Column:
    return F.month(utc_date(ts))


def utc_text(ts) -> Column:
    """``ts`` as ``YYYY-MM-DD HH:MM:SS`` in UTC."""
    s = epoch_seconds(ts)
    day = F.date_from_unix_date(F.floor(s / SECONDS_PER_DAY).cast("int")).cast("string")
    sod = F.pmod(s, F.lit(SECONDS_PER_DAY))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    clock = F.concat_ws(":", two(F.floor(sod / 3600)), two(F.floor(F.pmod(sod, F.lit(3600)) / 60)), two(F.pmod(sod, F.lit(60))))
    return F.when(s.isNotNull(), F.concat(day, F.lit(" "), clock))


def utc_iso(ts) -> Column:
    """``ts`` as ISO-8601 text with microseconds and a ``+00:00`` offset."""
    micros = F.lpad(F.pmod(F.unix_micros(_col(ts)), F.lit(1_000_000)).cast("string"), 6, "0")
    return F.concat(F.regexp_replace(utc_text(ts), " ", "T"), F.lit("."), micros, F.lit("+00:00"))


def parse_iso(text) -> Column:
    """Parse text written by :func:`utc_iso` back into a timestamp."""
    return F.to_timestamp(_col(text), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
