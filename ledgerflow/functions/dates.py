"""Date and time parsing.

Timestamps are instants rendered in the session time zone; the pipeline runs
with the session zone set to UTC (see ``ledgerflow.session``), as all landed
times are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# H:mm, HH:mm, H:mm:ss or HH:mm:ss in ASCII digits and nothing else.
CLOCK_SHAPE = r"^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?\z"
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """Date of a ``yyyy-MM-dd`` text; null when null, mis-shaped or not a real date."""
    return F.when(text.rlike(ISO_DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def midnight(text: Column) -> Column:
    """Timestamp at midnight of a ``yyyy-MM-dd`` text, null when invalid."""
    return parse_iso_date(text).cast("timestamp")


def display_date(ts: Column) -> Column:
    """Day-first display text ``dd/MM/yyyy``; null stays null."""
    return F.date_format(ts, "dd/MM/yyyy")


def parse_display_date(text: Column) -> Column:
    """Date read from ``dd/MM/yyyy`` text, never swapping day and month; null when
    null or not a real date (31/02/2025 gives null)."""
    return F.try_to_date(text, "dd/MM/yyyy")


def extract_hour(text: Column) -> Column:
    """Hour of a clock text in H:mm, HH:mm, H:mm:ss or HH:mm:ss with hour 0-23 and
    minutes and seconds 0-59; null for anything else."""
    ok = text.rlike(CLOCK_SHAPE)
    hour = F.regexp_extract(text, CLOCK_SHAPE, 1).try_cast("int")
    minute = F.regexp_extract(text, CLOCK_SHAPE, 2).try_cast("int")
    seconds = F.regexp_extract(text, CLOCK_SHAPE, 4)
    second = F.when(seconds == "", F.lit(0)).otherwise(seconds.try_cast("int"))
    valid = ok & hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59)
    return F.when(valid, hour).cast("int")


def event_time(datahora: Column) -> Column:
    """Event instant: the first 19 characters of an ISO text read as
    ``yyyy-MM-ddTHH:mm:ss`` in UTC; null when unreadable."""
    head = F.substring(datahora, 1, 19)
    return F.when(
        head.rlike(EVENT_TIME_SHAPE),
        F.try_to_timestamp(F.concat(head, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )


def event_date(datahora: Column) -> Column:
    """Date in the first 10 characters of an ISO text, null when unreadable."""
    return parse_iso_date(F.substring(datahora, 1, 10))
