"""Epoch-second and UTC calendar arithmetic.

Days are computed from epoch seconds by integer arithmetic, so the answer is
UTC whatever the session time zone is, and there is no format-and-parse round
trip that could lose an hour when clocks change.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(seconds) -> Column:
    """Epoch seconds to a TIMESTAMP; NULL stays NULL."""
    return F.timestamp_seconds(_col(seconds))


def utc_midnight_of_epoch(seconds) -> Column:
    """Midnight UTC of the day holding the epoch second, as a TIMESTAMP."""
    return F.timestamp_seconds(F.floor(_col(seconds) / _DAY) * _DAY)


def utc_midnight(ts) -> Column:
    """A TIMESTAMP truncated to midnight UTC, still a TIMESTAMP."""
    return utc_midnight_of_epoch(F.unix_seconds(_col(ts)))


def utc_day(seconds) -> Column:
    """The UTC calendar day of an epoch second, as a DATE."""
    return F.date_from_unix_date(F.floor(_col(seconds) / _DAY).cast("int"))


def month_start(day) -> Column:
    """First day of the month of a DATE."""
    return F.trunc(_col(day), "month")
