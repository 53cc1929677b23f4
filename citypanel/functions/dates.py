"""Date and time expressions.

Times are local wall-clock values without a zone, so everything is built as
``TIMESTAMP_NTZ`` from its parts: the session time zone can never move a
reading to another day, and impossible dates become NULL instead of failing
under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of a registration time: ISO date and time
# (yyyy-MM-dd HH:mm:ss), ISO date (yyyy-MM-dd), ISO date with 'T' and minutes
# (yyyy-MM-ddTHH:mm) and day-first date (dd-MM-yyyy).
ISO_DATETIME, ISO_DATE, ISO_T_MINUTES, DAY_FIRST = (
    "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "yyyy-MM-ddTHH:mm", "dd-MM-yyyy")


def _char(s: Column, pos: int, ch: str) -> Column:
    return F.substring(s, pos, 1) == F.lit(ch)


def parse_local_timestamp(c: Column | str) -> Column:
    """Parse a registration time in any accepted layout to ``TIMESTAMP_NTZ``.

    Layouts: ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd``, ``yyyy-MM-ddTHH:mm`` and
    day-first ``dd-MM-yyyy`` (midnight). Empty, NULL, impossible (31 February)
    or other text gives NULL. The layout is recognized without a regular
    expression: the length, the separators left after deleting digits and
    their positions must all fit. The text (day-first dates reordered to ISO)
    is then cast to ``TIMESTAMP_NTZ``, which checks the calendar and involves
    no time zone.
    """
    s = F.col(c) if isinstance(c, str) else c
    n = F.length(s)
    skeleton = F.translate(s, "0123456789", "")
    iso_date = _char(s, 5, "-") & _char(s, 8, "-")
    iso = (
        ((n == 19) & (skeleton == "-- ::") & iso_date & _char(s, 11, " ") & _char(s, 14, ":") & _char(s, 17, ":"))
        | ((n == 16) & (skeleton == "--T:") & iso_date & _char(s, 11, "T") & _char(s, 14, ":"))
        | ((n == 10) & (skeleton == "--") & iso_date)
    )
    day_first = (n == 10) & (skeleton == "--") & _char(s, 3, "-") & _char(s, 6, "-")
    reordered = F.concat(F.substring(s, 7, 4), F.lit("-"), F.substring(s, 4, 2), F.lit("-"), F.substring(s, 1, 2))
    return (F.when(F.coalesce(iso, F.lit(False)), s.try_cast("timestamp_ntz"))
            .when(F.coalesce(day_first, F.lit(False)), reordered.try_cast("timestamp_ntz"))
            .otherwise(F.lit(None).cast("timestamp_ntz")))


def month_label(c: Column | str) -> Column:
    """``yyyy-MM`` label of a date or timestamp."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")


def weekday_name(c: Column | str) -> Column:
    """Full English weekday name (``Sunday``)."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "EEEE")


def weekend_flag(c: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0 (Spark numbers Sunday 1 and Saturday 7)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.dayofweek(col).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def week_start(c: Column | str) -> Column:
    """The Monday on or before a date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_trunc("week", col).cast("date")
