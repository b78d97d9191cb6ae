"""Column expressions that type the raw export text.

Every function returns a ``Column`` built from Spark's own expressions, so the
work stays in generated JVM code and the optimizer sees through it. Text that
does not parse becomes NULL (lenient typing); :func:`strict_check` turns such
values into an error instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text patterns, applied after surrounding blanks are removed.
COMPACT_DATE = r"^[0-9]{8}$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_trimmed(c: str | Column) -> Column:
    """The text without surrounding blanks."""
    return F.trim(_col(c))


def compact_date(c: str | Column) -> Column:
    """``yyyyMMdd`` text to a date; anything but eight digits of a real day is NULL.

    With hyphens it is a plain cast, which costs far less than reading by a pattern.
    """
    t = blank_trimmed(c)
    parts = F.concat(F.substring(t, 1, 4), F.lit("-"), F.substring(t, 5, 2), F.lit("-"), F.substring(t, 7, 2))
    return F.when((F.length(t) == 8) & t.rlike(COMPACT_DATE), parts.try_cast("date"))


def integer(c: str | Column) -> Column:
    """Integer text (digits with an optional sign) to int; '1.0' and 'x' are NULL."""
    t = blank_trimmed(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def decimal(c: str | Column) -> Column:
    """Decimal or scientific text, or NaN, to double."""
    t = blank_trimmed(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def hour_of(hhmm: str | Column) -> Column:
    """Hour of an HHMM integer: floor(hhmm / 100), so 740 gives 7 and 2400 gives 24."""
    return F.floor(_col(hhmm) / F.lit(100)).cast("bigint")


def weekday_of(d: str | Column) -> Column:
    """0 = Sunday to 6 = Saturday (``dayofweek`` counts from 1 = Sunday)."""
    return (F.dayofweek(_col(d)) - F.lit(1)).cast("int")


# Day-part bands of the hour of day, inclusive at both ends.
DAY_PART_BANDS = (
    ("morning_rush", ((7, 9),)),
    ("evening_rush", ((18, 20),)),
    ("night", ((0, 5), (23, 24))),
)
OTHER_DAY_PART = "other"


def day_part(hour: str | Column, bands=DAY_PART_BANDS, other: str = OTHER_DAY_PART) -> Column:
    """Name of the band holding ``hour``; ``other`` for any other hour, NULL included."""
    h = _col(hour)
    expr = None
    for name, ranges in bands:
        cond = None
        for lo, hi in ranges:
            part = h.between(lo, hi)
            cond = part if cond is None else (cond | part)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(other))


def distance_km(meters: str | Column) -> Column:
    """Metres to kilometres, rounded half up to two decimals."""
    return F.round(_col(meters) / F.lit(1000.0), 2)


def speed_kmh(meters: str | Column, minutes: str | Column) -> Column:
    """Kilometres per hour, rounded half up to two decimals; NULL unless minutes > 0."""
    m, t = _col(meters), _col(minutes)
    return F.when(t > 0, F.round(m / F.lit(1000.0) / (t / F.lit(60.0)), 2))


def net(inflow: str | Column, outflow: str | Column) -> Column:
    """Arrivals minus departures, with missing arrivals counted as 0."""
    return F.coalesce(_col(inflow), F.lit(0)) - _col(outflow)


def station_key(number: str | Column, prefix: str = "ST-") -> Column:
    """Join key of a station number: 102 becomes ST-102."""
    return F.concat(F.lit(prefix), _col(number))


def sheet_station_number(c: str | Column) -> Column:
    """Station number of a workbook cell: blanks and one trailing '.0' removed;
    NULL unless what remains is ASCII digits."""
    t = F.regexp_replace(blank_trimmed(c), r"\.0$", "")
    return F.when(t.rlike(r"^[0-9]+$"), t)


def strict_check(raw: str | Column, typed: str | Column, name: str) -> Column:
    """``typed``, but raise when a non-empty ``raw`` text did not parse."""
    r, t = _col(raw), _col(typed)
    bad = t.isNull() & r.isNotNull() & (F.trim(r) != F.lit(""))
    return F.when(bad, F.raise_error(F.concat(F.lit(f"unparseable {name}: '"), r, F.lit("'")))).otherwise(t)
