"""Event-time parsing.

Signals carry their event time as text.  Two spellings are accepted, both
read as UTC: ``YYYY-MM-DD HH:MM:SS`` and ``YYYY-MM-DDTHH:MM:SSZ``.  Anything
else (day-first dates, ``n/a``, fractions, impossible dates) has no event
time.  The offset is spelled into the parsed text so the result does not
depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHAPE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}Z)\z"


def event_time(col: Column | str) -> Column:
    """Parse a signal's ``timestamp`` text into a UTC timestamp, else null."""
    c = F.col(col) if isinstance(col, str) else col
    body = F.regexp_replace(F.substring(c, 1, 19), "T", " ")
    parsed = F.try_to_timestamp(F.concat(body, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(c.rlike(_SHAPE), parsed)


def iso_time(col: Column | str) -> Column:
    """Parse ISO ``YYYY-MM-DDTHH:MM:SS[.ffffff][Z]`` as UTC, else null."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    shape = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?\z"
    body = F.regexp_replace(F.regexp_replace(c, "Z$", ""), "T", " ")
    frac = F.regexp_extract(body, r"\.(\d+)$", 1)
    padded = F.when(frac == "", F.concat(body, F.lit(".000000"))).otherwise(
        F.concat(F.regexp_replace(body, r"\.\d+$", ""), F.lit("."), F.rpad(frac, 6, "0")))
    parsed = F.try_to_timestamp(F.concat(padded, F.lit(" +0000")),
                                F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS Z"))
    return F.when(c.rlike(shape), parsed)


def epoch_seconds(col: Column | str) -> Column:
    """Whole seconds since the epoch (floor), as bigint."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.unix_micros(c) / F.lit(1_000_000)).cast("long")


def seconds_floor(col: Column | str) -> Column:
    """A timestamp cut to whole seconds."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("second", c)
