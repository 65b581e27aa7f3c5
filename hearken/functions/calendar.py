"""Calendar arithmetic on call and sign-up dates.

Three clocks are used across the warehouse:

* the calendar month index, ``12 * (year - 2017) + month`` (January 2017 is
  1, January 2020 is 37);
* whole months since sign-up, and
* whole months since the start of a program.

Elapsed months are the difference of month indexes, less one when the end's
day of the month is below the start's.  The time of day is ignored and there
is no month-end rule, so 31 January to 29 February is 0 months and 10 March
to 5 March is -1.  Spark's ``months_between`` and ``timestampdiff`` both
differ from this on many date pairs, so the arithmetic is written out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_YEAR = 2017


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_index(t: Column | str, epoch_year: int = EPOCH_YEAR) -> Column:
    """Calendar month index of a date or timestamp: 12 * (year - epoch) + month.

    NULL in, NULL out.  December of the year before the epoch is 0.
    """
    t = _col(t)
    return (F.lit(12) * (F.year(t) - F.lit(epoch_year)) + F.month(t)).cast("int")


def elapsed_months(start: Column | str, end: Column | str) -> Column:
    """Whole months from ``start`` to ``end``; negative when ``end`` is earlier.

    NULL when either input is NULL.
    """
    start, end = _col(start), _col(end)
    short = F.when(F.dayofmonth(end) < F.dayofmonth(start), F.lit(1)).otherwise(F.lit(0))
    return (month_index(end) - month_index(start) - short).cast("int")


def elapsed_months_from_day(start: Column | str, end_month: Column | str,
                            end_day: Column | str) -> Column:
    """Elapsed months when the end is given as a month index and a day of month.

    Used after pre-aggregation: the largest elapsed month over a calendar
    month of calls is reached on the month's latest call day.
    """
    start, end_month, end_day = _col(start), _col(end_month), _col(end_day)
    short = F.when(end_day < F.dayofmonth(start), F.lit(1)).otherwise(F.lit(0))
    return (end_month - month_index(start) - short).cast("int")
