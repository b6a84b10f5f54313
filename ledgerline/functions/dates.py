"""Decoders for the bank's packed dates and birth numbers.

A packed date is a number or text ``YYMMDD`` meaning year ``1900 + YY``; a
year below 10 loses its leading zero (``10203`` is 1901-02-03).  Text values
may carry a time part after a space (``'931107 00:00:00'``).  A birth number
is a packed date with 50 added to the month for women.

Everything here is a native Spark column expression, so decoding stays inside
whole-stage code generation.  Each decoder also has a DuckDB SQL twin, used
in the SQL statements the test-suite compares each job with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS_UP_TO_SIX = "^[0-9]{1,6}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def packed_text(c: Column | str) -> Column:
    """The text of a packed value before its first space."""
    return F.substring_index(_col(c).cast("string"), " ", 1)


def packed_date(c: Column | str) -> Column:
    """Decode a packed ``YYMMDD`` number to a date, year ``1900 + YY``.

    Numbers outside 0..999999 (more than six digits, or negative) and values
    naming no real day (30 February, month 13) give null; null stays null.
    The decode is plain integer arithmetic, so it stays inside generated code.
    """
    n = _col(c).cast("long")
    year = (F.lit(1900) + F.floor(n / 10000)).cast("int")
    month = F.pmod(F.floor(n / 100), F.lit(100)).cast("int")
    day = F.pmod(n, F.lit(100)).cast("int")
    plausible = (n >= 0) & (n <= 999999) & (month >= 1) & (month <= 12) & (day >= 1)
    month_end = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(plausible, F.when(day <= month_end, F.make_date(year, month, day)))


def packed_text_date(c: Column | str) -> Column:
    """Decode packed text (``'931107 00:00:00'`` or ``'931107'``) to a date.

    The text before the first space must be one to six digits; otherwise,
    or when it names no real day, the result is null.
    """
    text = packed_text(c)
    return F.when(text.rlike(_DIGITS_UP_TO_SIX), packed_date(text.try_cast("long")))


def birth_month_field(c: Column | str) -> Column:
    """The month field of a birth number, ``(B div 100) mod 100``."""
    return F.pmod(F.floor(_col(c) / 100), F.lit(100))


def gender(c: Column | str) -> Column:
    """``'Female'`` when the birth number's month field exceeds 50, else ``'Male'``; null stays null."""
    b = _col(c)
    return F.when(b.isNull(), F.lit(None).cast("string")).when(
        birth_month_field(b) > 50, F.lit("Female")
    ).otherwise(F.lit("Male"))


def birth_date(c: Column | str) -> Column:
    """Decode a birth number to the birth date, taking 50 off a month above 50."""
    b = _col(c)
    return packed_date(F.when(birth_month_field(b) > 50, b - 5000).otherwise(b))


def age_in_year(birth: Column | str, year: int = 2025) -> Column:
    """``year`` minus the birth year, ignoring birthdays (the reporting convention)."""
    return (F.lit(year) - F.year(_col(birth))).cast("int")


def completed_years(start: Column | str, end: Column | str) -> Column:
    """Whole years from ``start`` to ``end``; a year completes on the same month and day."""
    s, e = _col(start), _col(end)
    before_anniversary = (F.month(e) < F.month(s)) | (
        (F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s))
    )
    return (F.year(e) - F.year(s) - F.when(before_anniversary, 1).otherwise(0)).cast("int")


def completed_months(start: Column | str, end: Column | str) -> Column:
    """Whole months from ``start`` to ``end``; a month completes on the same day number."""
    s, e = _col(start), _col(end)
    months = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    return (months - F.when(F.dayofmonth(e) < F.dayofmonth(s), 1).otherwise(0)).cast("long")


def sql_packed_text(expr: str) -> str:
    """DuckDB twin of :func:`packed_text`."""
    return f"split_part(CAST({expr} AS VARCHAR), ' ', 1)"


def sql_packed_date(expr: str) -> str:
    """DuckDB twin of :func:`packed_date`."""
    t = sql_packed_text(expr)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,6}}') "
        f"THEN CAST(try_strptime('19' || lpad({t}, 6, '0'), '%Y%m%d') AS DATE) END)"
    )


def sql_birth_month_field(expr: str) -> str:
    """DuckDB twin of :func:`birth_month_field`."""
    return f"((CAST(floor(({expr}) / 100) AS BIGINT) % 100 + 100) % 100)"


def sql_gender(expr: str) -> str:
    """DuckDB twin of :func:`gender`."""
    return (
        f"(CASE WHEN ({expr}) IS NULL THEN NULL "
        f"WHEN {sql_birth_month_field(expr)} > 50 THEN 'Female' ELSE 'Male' END)"
    )


def sql_birth_date(expr: str) -> str:
    """DuckDB twin of :func:`birth_date`."""
    adjusted = f"(CASE WHEN {sql_birth_month_field(expr)} > 50 THEN ({expr}) - 5000 ELSE ({expr}) END)"
    return sql_packed_date(adjusted)


def sql_completed_years(start: str, end: str) -> str:
    """DuckDB twin of :func:`completed_years`."""
    return (
        f"(year({end}) - year({start}) - CASE WHEN month({end}) < month({start}) "
        f"OR (month({end}) = month({start}) AND day({end}) < day({start})) THEN 1 ELSE 0 END)"
    )
