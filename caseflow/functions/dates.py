"""Day and minute arithmetic on UTC instants.

Every day and minute here is a UTC one, computed from epoch microseconds, so
results do not depend on the session time zone. Day labels are text
``MM-dd-yyyy``; that text does not sort across years, so comparisons use
dates, never labels.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_FORMAT = "MM-dd-yyyy"
_PY_LABEL_FORMAT = "%m-%d-%Y"
_MICROS_PER_MINUTE = 60 * 1_000_000
_MICROS_PER_DAY = 86_400 * 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_micros(ts: Column | str, unit: int) -> Column:
    micros = F.unix_micros(_col(ts))
    return micros - F.pmod(micros, F.lit(unit))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, as a DATE."""
    return F.date_from_unix_date((_floor_micros(ts, _MICROS_PER_DAY) / _MICROS_PER_DAY).cast("int"))


def minute_start(ts: Column | str) -> Column:
    """The start of the UTC minute holding an instant, as a TIMESTAMP."""
    return F.timestamp_micros(_floor_micros(ts, _MICROS_PER_MINUTE))


def day_start(day: Column | str) -> Column:
    """00:00 UTC of a DATE, as a TIMESTAMP."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("bigint") * 86_400)


def next_day_start(day: Column | str) -> Column:
    """00:00 UTC of the day after a DATE, as a TIMESTAMP."""
    return F.timestamp_seconds((F.unix_date(_col(day)).cast("bigint") + 1) * 86_400)


def day_label(day: Column | str) -> Column:
    """``MM-dd-yyyy`` text of a DATE."""
    return F.date_format(_col(day), LABEL_FORMAT)


def parse_day_label(label: Column | str) -> Column:
    """DATE of ``MM-dd-yyyy`` text; NULL for anything else, including impossible dates."""
    text = _col(label)
    shaped = text.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$")
    parsed = F.try_to_timestamp(text, F.lit(LABEL_FORMAT)).cast("date")
    return F.when(shaped, parsed)


def parse_run_date(text: str | None = None) -> _dt.date:
    """A run date parameter: ``MM-dd-yyyy`` text, or today in UTC when omitted.

    Text that is not a real calendar date (``02-30-2021``) raises ``ValueError``.
    """
    if text is None:
        return _dt.datetime.now(_dt.timezone.utc).date()
    return _dt.datetime.strptime(text, _PY_LABEL_FORMAT).date()


def label_of(day: _dt.date) -> str:
    """``MM-dd-yyyy`` text of a Python date."""
    return day.strftime(_PY_LABEL_FORMAT)


def utc_midnight(day: _dt.date) -> _dt.datetime:
    """00:00 UTC of a Python date, as an aware datetime."""
    return _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc)
