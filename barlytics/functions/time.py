"""Time parsing, calendar strings and fixed-width buckets.

All bar and print times are *wall-clock* values (``timestamp_ntz``): the jobs
take a date as it is written and never shift it through the session time
zone. A bar written ``2021-12-31T23:00:00Z`` belongs to 2021 in any session.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date and time of day at the start of a written bar time: yyyy-MM-dd, then
# 'T' or a space, then HH:mm:ss. A fraction and an offset may follow and are
# ignored.
WRITTEN_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})"

MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_written_time(col: Column | str) -> Column:
    """Parse a vendor date string into the clock time it spells.

    ``2021-12-30T14:00:00.000Z``, ``2021-12-30T14:00:00+00:00`` and
    ``2021-12-30 14:00:00`` all give ``2021-12-30 14:00:00`` as
    ``timestamp_ntz``. Anything else (``N/A``, empty, a date without a time,
    an impossible date such as February 30) gives NULL instead of failing
    the job.
    """
    c = _c(col)
    day = F.regexp_extract(c, WRITTEN_TIME_PATTERN, 1)
    clock = F.regexp_extract(c, WRITTEN_TIME_PATTERN, 2)
    text = F.when(day != "", F.concat(day, F.lit(" "), clock))
    return text.try_cast("timestamp_ntz")


def calendar_strings(ts: Column | str) -> dict[str, Column]:
    """The calendar columns the published bar dataset carries.

    ``Datetime`` is ``yyyy-MM-dd`` (a date despite its name), ``year``,
    ``month`` and ``day`` are zero-padded strings. They are cut from the ISO
    text of the date, which involves no time zone at all; all four are NULL
    when ``ts`` is NULL.
    """
    iso = _c(ts).cast("date").cast("string")
    return {
        "Datetime": iso,
        "year": F.substring(iso, 1, 4),
        "month": F.substring(iso, 6, 2),
        "day": F.substring(iso, 9, 2),
    }


def date_midnight(ts: Column | str) -> Column:
    """Midnight of the calendar date of ``ts``, as ``timestamp_ntz``."""
    return _c(ts).cast("date").cast("timestamp_ntz")


def micros_of_day(ts: Column | str) -> Column:
    """Microseconds elapsed since midnight of the same date (a long)."""
    c = _c(ts)
    return F.timestamp_diff("MICROSECOND", date_midnight(c), c)


def time_bucket(ts: Column | str, minutes: int) -> Column:
    """Start of the half-open ``minutes``-wide bucket holding ``ts``.

    Buckets are aligned to the epoch, which for any width that divides a
    day (such as 120 minutes) means aligned to midnight. The result keeps
    the ``timestamp_ntz`` type of the input.
    """
    return F.window(_c(ts), f"{int(minutes)} minutes").start
