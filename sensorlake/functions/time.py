"""Event-time column functions.

Readings spell their event instant as ISO-8601 text.  These helpers turn that
text into a TIMESTAMP and derive calendar dates and month labels from it in an
explicit time zone, so results never depend on the session time zone.  All of
them are built from JVM-side expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings: a date, optionally followed by 'T' or a space and a time
# (HH:MM, optional :SS and fraction), optionally followed by 'Z' or +-HH:MM.
ISO_INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$"
)


# First microsecond of the year 10000 in UTC; dates from there on have no ISO spelling.
END_OF_YEAR_9999 = 253_402_300_800_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_utc(zone: str) -> bool:
    return zone.upper() in ("UTC", "Z", "GMT", "+00:00", "ETC/UTC")


def _epoch_ntz() -> Column:
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def parse_instant(text: Column | str, zone: str = "UTC") -> Column:
    """ISO-8601 text -> TIMESTAMP instant, NULL when the text is not one.

    Outer spaces are ignored.  Text with 'Z' or an offset is read with that
    offset; text without one is wall-clock time in ``zone``.  Impossible dates
    and anything outside the accepted spellings, or past the year 9999 in UTC, give NULL, never an error.

    Valid text is rewritten as '<date> HH:mm:ss[.f]<zone>' - seconds added
    to a time given to the minute, midnight to a bare date, ``zone`` to text
    without one - and cast once, so the result never depends on the session
    time zone.  One regular expression validates; the rest is plain string work.
    Only texts of the year 9999 can pass its end, so no others are checked for it.
    """
    s = F.trim(_col(text))
    n = F.length(s)
    minute_only = (n >= 16) & (F.substring(s, 17, 1) != F.lit(":"))
    with_time = (
        F.when(n == 10, F.concat(s, F.lit(" 00:00:00")))
        .when(minute_only, F.concat(F.substring(s, 1, 16), F.lit(":00"), F.substring(s, 17, 16)))
        .otherwise(s)
    )
    has_zone = (n > 10) & (s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-"))
    suffix = F.lit("Z") if _is_utc(zone) else F.lit(" " + zone)
    # From 20 characters on, valid text that ends in 'Z' has seconds: it is canonical as it stands.
    canonical = F.when((n >= 20) & s.endswith("Z"), s).when(has_zone, with_time).otherwise(F.concat(with_time, suffix))
    instant = F.when(s.rlike(ISO_INSTANT_PATTERN), canonical).try_cast("timestamp")
    return F.when(~(s.startswith("9999") & (F.unix_micros(instant) >= END_OF_YEAR_9999)), instant)


def computed_once(value: Column) -> Column:
    """The same value, for a ``select``, computed once a row however often later steps use it.

    Without this, filters and columns that refer to a parsed time each parse it again.
    """
    return F.explode(F.array(value))


def local_timestamp(instant: Column | str, zone: str = "UTC") -> Column:
    """Wall-clock TIMESTAMP_NTZ of an instant in ``zone``, session independent."""
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), _epoch_ntz())
    if _is_utc(zone):
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def local_date(instant: Column | str, zone: str = "UTC") -> Column:
    """Calendar date of an instant in ``zone``."""
    if _is_utc(zone):
        # Days since the epoch, floored: cheaper than building a timestamp.
        days = F.floor(F.unix_micros(_col(instant)) / F.lit(86_400_000_000)).cast("int")
        return F.date_from_unix_date(days)
    return local_timestamp(instant, zone).cast("date")


def month_label(instant: Column | str, zone: str = "UTC") -> Column:
    """'yyyy-MM' of an instant's calendar date in ``zone``; NULL for NULL."""
    return F.date_format(local_date(instant, zone), "yyyy-MM")


def as_date(value: Column | str) -> Column:
    """A DATE column from a DATE or from 'yyyy-MM-dd' text (NULL if unreadable)."""
    return _col(value).try_cast("date")


def lag_days(received: Column | str, instant: Column | str, zone: str = "UTC") -> Column:
    """Signed calendar days from the event's date to the arrival date."""
    return F.datediff(as_date(received), local_date(instant, zone))
