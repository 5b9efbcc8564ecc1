"""Dates: week labels and trailing windows.

Week labels are ``YYYY-Www`` with weeks starting on Monday and the days
before a year's first Monday in week ``W00`` (so New Year splits a week in
two).  This differs from ISO weeks, ``weekofyear`` and ``date_trunc``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The clock of record of the bundled store: the day its last batch landed.
STORE_AS_OF = _dt.date(2026, 6, 30)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_number(d) -> Column:
    """Monday-based week of the year, 0 for days before the first Monday."""
    d = _col(d)
    return F.call_function("div", F.dayofyear(d) + F.lit(6) - F.weekday(d), F.lit(7))


def week_label(d) -> Column:
    """``YYYY-Www`` label of a date column; NULL for a NULL date."""
    d = _col(d)
    return F.when(d.isNotNull(), F.format_string("%04d-W%02d", F.year(d), week_number(d)))


def as_date(as_of) -> _dt.date:
    if as_of is None:
        return _dt.datetime.now(_dt.timezone.utc).date()
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of))


def since(as_of, days: int) -> _dt.date:
    """The first date of a trailing window of ``days`` days before ``as_of``."""
    return as_date(as_of) - _dt.timedelta(days=days)


def on_or_after(d, start: _dt.date) -> Column:
    """``d >= start`` with no upper bound; a literal bound so Parquet can skip row groups."""
    return _col(d) >= F.lit(start)
