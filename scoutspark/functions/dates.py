"""Birth-date parsing and ages."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of the date part: year first or day first, with "-" or "/"
# used consistently (the back-reference), a four-digit year and one- or
# two-digit month and day.
YEAR_FIRST = r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})$"
DAY_FIRST = r"^([0-9]{1,2})([-/])([0-9]{1,2})\2([0-9]{4})$"


def parse_birth_date(c: Column | str) -> Column:
    """The date a birth-date text holds, or null.

    Only the text before the first space counts (a time part is ignored);
    the layouts are ``YEAR_FIRST`` and ``DAY_FIRST``.  Impossible dates such
    as 30 February, or year 0, give null.  The expression is kept compact
    (two patterns rewritten to ``Y-M-D``), since it is generated into every
    stage that filters on age.
    """
    raw = F.col(c) if isinstance(c, str) else c
    head = F.substring_index(raw, " ", 1)
    ymd = (
        F.when(head.rlike(YEAR_FIRST), F.regexp_replace(head, YEAR_FIRST, "$1-$3-$4"))
        .when(head.rlike(DAY_FIRST), F.regexp_replace(head, DAY_FIRST, "$4-$3-$1"))
    )
    date = F.try_to_date(ymd, "yyyy-M-d")
    # Year 0 does not exist in the calendar the dates are written in.
    return F.when(F.year(date) >= 1, date)


def age_on(birth: Column, as_of: _dt.date) -> Column:
    """Completed years between ``birth`` and ``as_of``."""
    before_birthday = (F.month(birth) * 100 + F.dayofmonth(birth)) > F.lit(
        as_of.month * 100 + as_of.day
    )
    return (F.lit(as_of.year) - F.year(birth) - before_birthday.cast("int")).cast("int")
