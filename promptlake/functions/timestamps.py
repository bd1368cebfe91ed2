"""Parsing of the corpus's publication strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 UTC date-time: date, T, time with seconds, optional fraction of up
# to six digits, then Z or +00:00.
ISO_UTC_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(\.([0-9]{1,6}))?(Z|\+00:00)\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_utc_form(c: Column | str) -> Column:
    """True when the string has the accepted ISO 8601 UTC form (date validity aside)."""
    return F.coalesce(_col(c).rlike(ISO_UTC_PATTERN), F.lit(False))


def parse_iso_utc(c: Column | str) -> Column:
    """The instant of an ISO 8601 UTC string at microsecond precision, else null.

    Other forms (a space for T, day-first dates, other offsets) and impossible
    dates give null.  The fields are read by pattern and assembled with an
    explicit UTC zone, so the session time zone does not matter.
    """
    s = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(s, ISO_UTC_PATTERN, i)

    fraction = F.when(part(8) == "", F.lit("0")).otherwise(part(8))
    seconds = F.concat(part(6), F.lit("."), fraction).cast("decimal(8,6)")
    ts = F.try_make_timestamp(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), seconds, F.lit("UTC"),
    )
    # make_timestamp turns second 60 into the next minute; ISO does not allow it.
    return F.when(is_iso_utc_form(s) & (part(6).cast("int") < 60), ts)


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))
