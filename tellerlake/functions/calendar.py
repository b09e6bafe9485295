"""Calendar expressions for the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indonesian month names, January first.
MONTH_NAMES = ["Januari", "Februari", "Maret", "April", "Mei", "Juni",
               "Juli", "Agustus", "September", "Oktober", "November", "Desember"]
# Indonesian weekday names, Monday first (ISO day 1 to 7).
DAY_NAMES = ["Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu", "Minggu"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column) -> Column:
    """The integer yyyymmdd of a date."""
    d = _col(c)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def iso_day_of_week(c: str | Column) -> Column:
    """ISO weekday: Monday 1 to Sunday 7."""
    return F.weekday(_col(c)) + 1


def month_name(c: str | Column, names: list[str] = MONTH_NAMES) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.month(_col(c)))


def day_name(c: str | Column, names: list[str] = DAY_NAMES) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), iso_day_of_week(c))


def event_timestamp(date_col: str | Column, hour: str | Column, minute: str | Column,
                    second: str | Column) -> Column:
    """Assemble a TIMESTAMP_NTZ from a date and clock parts."""
    d = _col(date_col)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), _col(hour), _col(minute), _col(second))


def timestamp_text(c: str | Column) -> Column:
    """Render a timestamp to the second, yyyy-MM-dd HH:mm:ss."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def seconds_of(c: str | Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ, whatever the session's time zone."""
    t = _col(c)
    day = F.unix_date(t.cast("date")).cast("bigint")
    return day * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60 + F.second(t)
