"""Date and time column expressions.

Everything here is independent of the session time zone: instants are
bucketed through their epoch microseconds, so a job gives the same answer
whatever ``spark.sql.session.timeZone`` the cluster runs with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rill.functions._util import as_col

# Three letters, one or two day digits, four year digits, single spaces.
_MONTH_DAY_YEAR = r"^[A-Za-z]{3} [0-9]{1,2} [0-9]{4}\z"
# Four year digits, one or two month and day digits, joined by '-'.
_ISO_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def month_day_year(col: Column | str) -> Column:
    """Parse ``Mmm d yyyy`` text (``Jan 5 2004``) to a date, else null.

    The month is a three-letter English abbreviation in any letter case; the
    day has one or two digits and the year four. The result must be a real
    calendar date: ``Feb 30 2001`` and ``January 1 2000`` give null.
    """
    c = as_col(col)
    norm = F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2)), F.substring(c, 4, 1 << 20))
    d = F.try_to_date(norm, "MMM d yyyy")
    return F.when(c.rlike(_MONTH_DAY_YEAR) & (F.year(d) >= 1), d)


def iso_date(col: Column | str) -> Column:
    """Parse ``yyyy-m-d`` text to a date when it is a real date, else null."""
    c = as_col(col)
    d = F.try_to_date(c, "yyyy-M-d")
    # The Gregorian calendar has no year 0, so "0000-..." is not a date.
    return F.when(c.rlike(_ISO_DATE) & (F.year(d) >= 1), d)


def completed_years(birth: Column | str, as_of: Column | str | dt.date) -> Column:
    """Signed whole years from ``birth`` to ``as_of`` (``java.time.Period``).

    A year is completed on the same month and day, so someone born on
    29 February turns one on 1 March of a common year. When ``as_of`` is
    before ``birth`` the result counts whole years backwards and is
    negative.
    """
    b = as_col(birth)
    a = F.lit(as_of) if isinstance(as_of, dt.date) else as_col(as_of)
    b_md = F.month(b) * 100 + F.dayofmonth(b)
    a_md = F.month(a) * 100 + F.dayofmonth(a)
    years = F.year(a) - F.year(b)
    forward = years - F.when(a_md < b_md, 1).otherwise(0)
    backward = years + F.when(a_md > b_md, 1).otherwise(0)
    return F.when(a >= b, forward).otherwise(backward).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(as_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def epoch_second(ts: Column | str) -> Column:
    """Whole seconds since the epoch (floor) of an instant."""
    return F.floor(F.unix_micros(as_col(ts)) / F.lit(_MICROS_PER_SECOND)).cast("long")


def second_start(ts: Column | str) -> Column:
    """The instant truncated to its whole second."""
    return F.timestamp_seconds(epoch_second(ts))


def utc_instant(ts: Column | str) -> Column:
    """The instant that a timestamp without a time zone names in UTC; one with a time zone stays as it is."""
    c = as_col(ts)
    wall = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), c)
    return F.when(F.typeof(c) == "timestamp_ntz", F.timestamp_micros(wall)).otherwise(c.cast("timestamp"))
