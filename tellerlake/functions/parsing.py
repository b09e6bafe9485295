"""Strict and lenient parsing of landed text.

The warehouse path is strict: text that does not parse stops the load, the
way a typed insert would.  The feed path is lenient: text that does not parse
becomes NULL and the row is kept.  Both are plain Catalyst expressions, so they
stay inside whole-stage code generation and do not depend on the session's
ANSI setting or time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"

# yyyy-MM-dd HH:mm:ss with a valid clock time; the calendar date is checked separately.
_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Plain decimal: optional sign, digits, optional point followed by digits.
_PLAIN_DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?$"
# Whole number, optionally written with a zero fraction such as 25.0.
_WHOLE_NUMBER_PATTERN = r"^[+-]?\d+(\.0+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(value, F.lit("NULL"))))


def blank_to_null(c: str | Column) -> Column:
    """The empty string becomes NULL; nothing is trimmed."""
    return F.nullif(_col(c), F.lit(""))


def text_to_bool(c: str | Column) -> Column:
    """True only for the text 'true' in any letter case; anything else, NULL included, is false."""
    return F.lower(_col(c)).eqNullSafe(F.lit("true"))


def int_to_bool(c: str | Column) -> Column:
    """Non-zero is true, zero is false, NULL stays NULL."""
    return _col(c) != F.lit(0)


def timestamp_from_text(c: str | Column) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss into TIMESTAMP_NTZ; anything else (or an impossible date) is NULL.

    One regular expression checks the shape and clock time, a date parse
    checks the calendar date, and only text that passes both reaches the
    formatted parse, which therefore cannot fail.  No step depends on the
    session time zone.
    """
    text = _col(c)
    valid = text.rlike(_TIMESTAMP_PATTERN) & F.try_to_date(F.substring(text, 1, 10), DATE_FORMAT).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(text, F.lit(TIMESTAMP_FORMAT)))


def _strict(text: Column, parsed: Column, name: str) -> Column:
    # coalesce evaluates the parse once and only raises for text that did not parse.
    return F.coalesce(parsed, F.when(text.isNotNull(), _fail(f"unreadable {name}: ", text)))


def strict_date(c: str | Column, name: str = "date") -> Column:
    """Empty text is NULL, other text must be yyyy-MM-dd or the query fails."""
    text = blank_to_null(c)
    return _strict(text, F.try_to_date(text, DATE_FORMAT), name)


def strict_timestamp(c: str | Column, name: str = "timestamp") -> Column:
    """Empty text is NULL, other text must be yyyy-MM-dd HH:mm:ss or the query fails."""
    text = blank_to_null(c)
    return _strict(text, timestamp_from_text(text), name)


def strict_decimal(c: str | Column, precision: int = 18, scale: int = 2, name: str = "decimal") -> Column:
    """Empty text is NULL, other text must be a number that fits; rounded half up to ``scale``."""
    text = blank_to_null(c)
    parsed = F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), text.try_cast(f"decimal({precision},{scale})"))
    return _strict(text, parsed, name)


def lenient_timestamp(c: str | Column, extra_formats: tuple[str, ...] = ()) -> Column:
    """yyyy-MM-dd HH:mm:ss; any other text, 'NaN' and date-only values included, is NULL.

    ``extra_formats`` (datetime patterns such as 'dd/MM/yyyy HH:mm') are tried
    in order for text the default form does not read; they are read in the
    session time zone (exact when it is UTC).
    """
    text = _col(c)
    tries = [timestamp_from_text(text)]
    tries += [F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz") for fmt in extra_formats]
    return tries[0] if len(tries) == 1 else F.coalesce(*tries)


def lenient_decimal(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Plain decimal text rounded half up; '1,234.56', 'bad', '' and overflow give NULL."""
    text = _col(c)
    return F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def lenient_whole_number(c: str | Column, type_name: str = "smallint") -> Column:
    """Whole numbers, also with a zero fraction ('25.0'); fractions, junk and out-of-range values give NULL."""
    text = _col(c)
    as_decimal = text.try_cast("decimal(38,0)")
    return F.when(text.rlike(_WHOLE_NUMBER_PATTERN), as_decimal.try_cast(type_name))
