"""Calendar and clock helpers that return Columns.

Timestamps in this project are wall-clock values without a zone (TIMESTAMP_NTZ). All helpers
here stay in that type, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shift_timezone(ts: ColumnOrName, source: str = "UTC", target: str = "America/New_York") -> Column:
    """Read a wall-clock time as if it were in ``source`` and give the wall-clock time in ``target``."""
    return F.convert_timezone(F.lit(source), F.lit(target), _col(ts))


def time_of_day(ts: ColumnOrName) -> Column:
    """``HH:mm:ss`` text of a timestamp, cut from its text so that no time zone plays a part."""
    return F.regexp_extract(_col(ts).cast("string"), r" (\d\d:\d\d:\d\d)", 1)


def duration_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """End minus start in whole epoch seconds; negative when the end comes first."""
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def day_of_week(ts: ColumnOrName) -> Column:
    """Weekday number with 1 = Sunday .. 7 = Saturday."""
    return F.dayofweek(_col(ts))


def calendar_parts(ts: ColumnOrName) -> dict[str, Column]:
    """Year, month, day, hour, weekday (1 = Sunday) and the date rebuilt from its parts."""
    c = _col(ts)
    return {
        "year": F.year(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "hour": F.hour(c),
        "day_of_week": F.dayofweek(c),
        "date": F.make_date(F.year(c), F.month(c), F.dayofmonth(c)),
    }


def parse_date(text: ColumnOrName, fmt: str = "MM/dd/yyyy") -> Column:
    """Parse ``MM/dd/yyyy`` text with two-digit month and day; anything else gives NULL."""
    c = _col(text)
    return F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(c, fmt))


def slice_date_text(text: ColumnOrName) -> tuple[Column, Column, Column]:
    """Year, month and day text cut from ``MM/dd/yyyy`` at fixed positions, whatever the format."""
    c = _col(text)
    return F.substring(c, 7, 4), F.substring(c, 1, 2), F.substring(c, 4, 2)


def hour_from_text(text: ColumnOrName) -> Column:
    """The first two characters of a ``HH:mm:ss`` text as an int, NULL if they are not one."""
    return F.substring(_col(text), 1, 2).try_cast("int")


def landing_month(source_file: ColumnOrName) -> tuple[Column, Column]:
    """Year and month (ints) of the ``YYYY-MM`` stamp in a landing file name."""
    c = _col(source_file)
    pattern = r"([0-9]{4})-([0-9]{2})"
    year = F.regexp_extract(c, pattern, 1)
    month = F.regexp_extract(c, pattern, 2)
    return (
        F.when(year != "", year.try_cast("int")),
        F.when(month != "", month.try_cast("int")),
    )


def year_range_filter(ts: ColumnOrName, years: tuple[int, int]) -> Column:
    """Half-open timestamp range covering whole years; plain comparisons reach the Parquet scan."""
    lo, hi = years
    c = _col(ts)
    return (c >= F.lit(f"{lo}-01-01 00:00:00").cast("timestamp_ntz")) & (
        c < F.lit(f"{hi + 1}-01-01 00:00:00").cast("timestamp_ntz")
    )


def time_range_filter(ts: ColumnOrName, start: str, end: str) -> Column:
    """Timestamps between two inclusive wall-clock bounds (``YYYY-MM-DD HH:mm:ss``)."""
    c = _col(ts)
    return c.between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
