"""Validation of event-time text.

Source systems write hit times as ``YYYY-MM-DD HH:MM:SS`` with an optional
fraction of one to six digits, in local time without a zone.  Anything else
(other layouts, ``N/A``, empty text, impossible dates or hours) is not a
timestamp and must not silently become one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout of event-time text: date, one space, time, optional fraction.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def parse_event_time(text: Column | str) -> Column:
    """``timestamp_ntz`` for well-formed real times, else NULL.

    The layout check comes first so that lenient cast rules never accept a
    different layout; the cast then rejects dates and hours that do not exist.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def event_day(text: Column | str) -> Column:
    """Calendar day of a valid event time, else NULL."""
    return F.to_date(parse_event_time(text))


def local_micros(time: Column | str) -> Column:
    """Microseconds since 1970 on the clock of a ``timestamp_ntz``, whatever the session's time zone."""
    time = F.col(time) if isinstance(time, str) else time
    minutes = F.unix_date(F.to_date(time)).cast("long") * 1440 + F.hour(time) * 60 + F.minute(time)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")


def micros_day(micros: Column) -> Column:
    """The day of :func:`local_micros`."""
    return F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int"))
