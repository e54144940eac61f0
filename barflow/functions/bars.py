"""Expressions for typing CSV cells and for wall-clock hour arithmetic.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

import functools
import operator
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.schemas import NA_TOKENS

MICROS_PER_HOUR = 3_600_000_000

# YYYY-MM-DD, optionally followed by ' ' or 'T', HH:MM:SS, a fraction of up to
# six digits and a zone ('Z' or +HH:MM / -HH:MM) that is dropped.
DATETIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|[+-]\d{2}:\d{2})?)?\z"
)
# A decimal or scientific number, or inf / Infinity, with an optional sign.
NUMBER_PATTERN = r"^[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|inf|Infinity)\z"
# Leading and trailing white space of a ticker.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_datetime_text(c: Column | str) -> Column:
    """Wall-clock timestamp of a datetime cell, or NULL when the text is invalid.

    A zone suffix is ignored (the wall-clock time is kept) and a bare date
    means midnight. Calendar-impossible values (month 13, hour 24) are NULL.
    """
    c = _col(c)
    day = F.regexp_extract(c, DATETIME_PATTERN, 1)
    clock = F.regexp_extract(c, DATETIME_PATTERN, 2)
    text = F.concat(day, F.lit(" "), F.when(clock == "", F.lit("00:00:00")).otherwise(clock))
    return F.when(c.rlike(DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_measure_text(c: Column | str) -> Column:
    """Double of a measure cell: NaN when absent or an NA token, NULL when invalid."""
    c = _col(c)
    number = F.regexp_replace(c, "inf$", "Infinity").try_cast("double")
    return (
        F.when(c.isNull() | (c == "") | c.isin(*NA_TOKENS), F.lit(float("nan")))
        .when(c.rlike(NUMBER_PATTERN), number)
    )


def normalize_symbol(c: Column | str) -> Column:
    """Ticker trimmed of surrounding white space and upper-cased."""
    return F.upper(F.regexp_replace(_col(c), _EDGE_SPACE, ""))


def any_of(conditions) -> Column:
    """OR of boolean columns (a plain expression tree, fully code-generated)."""
    return functools.reduce(operator.or_, list(conditions))


def all_of(conditions) -> Column:
    """AND of boolean columns."""
    return functools.reduce(operator.and_, list(conditions))


def finite(c: Column | str) -> Column:
    """True when the value is a number: not NULL, not NaN, not +/-infinity."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def positive_finite(c: Column | str) -> Column:
    """True for a finite value above zero."""
    c = _col(c)
    return finite(c) & (c > 0)


def epoch_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 of a wall-clock timestamp, in any session zone.

    Built from the calendar date and the clock fields, which Spark reads from
    a zone-less timestamp without consulting the session time zone. (Timestamp
    differences would pass through the session zone and shift times that
    fall in a daylight-saving gap.)
    """
    c = _col(c)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), c)
    return (days * F.lit(86_400_000_000) + F.hour(c).cast("long") * F.lit(MICROS_PER_HOUR)
            + F.minute(c).cast("long") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("long"))


def epoch_hours(c: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00 of a wall-clock timestamp on the hour."""
    return F.floor(epoch_micros(c) / F.lit(MICROS_PER_HOUR)).cast("long")


def is_whole_hour(c: Column | str) -> Column:
    """True when a wall-clock timestamp lies exactly on a whole hour."""
    return F.pmod(epoch_micros(c), F.lit(MICROS_PER_HOUR)) == 0


def hours_after(c: Column | str, hours: Column | int) -> Column:
    """Wall-clock timestamp a number of hours later (no daylight-saving shifts)."""
    h = F.lit(hours) if isinstance(hours, int) else hours
    return F.timestamp_add("HOUR", h, _col(c))


_TWO_53 = float(2 ** 53)
_TWO_63 = float(2 ** 63)


def _shortest_integral(a: Column) -> Column:
    """Shortest decimal that reads back as the double ``a``, for 2^53 <= a < 1e20.

    Such doubles are integers. Their exact value is rounded half up to 1, 2,
    ... 17 significant digits with exact decimal arithmetic, and the first
    rounding that converts back to the same double is the shortest text
    (17 digits always do).
    """
    dec = "decimal(38,0)"
    exact = F.when(a < F.lit(_TWO_63), a.cast("long").cast(dec)).otherwise(
        (a / F.lit(1024.0)).cast("long").cast(dec) * F.lit(Decimal(1024)).cast(dec))
    digits = F.length(exact.cast("string"))

    def rounded(d: Column) -> Column:
        k = digits - d
        q = F.pow(F.lit(10.0), F.greatest(k, F.lit(0))).cast(dec)
        t = (exact + q / F.lit(2)).cast(dec)
        return F.when(k <= 0, exact).otherwise((t - F.pmod(t, q)).cast(dec))

    # A rounding that reads back also does at more digits, so the common
    # cases (16 or 17 digits) are settled by plain expressions; only when 15
    # digits read back are shorter lengths searched.
    c15, c16, c17 = (rounded(F.lit(d)) for d in (15, 16, 17))
    shorter = F.filter(F.transform(F.sequence(F.lit(1), F.lit(15)), rounded),
                       lambda r: r.cast("double") == a)
    return (F.when(c15.cast("double") == a, F.coalesce(F.try_element_at(shorter, F.lit(1)), c15))
            .when(c16.cast("double") == a, c16)
            .otherwise(c17))


def to_price_decimal(c: Column | str, precision: int = 38, scale: int = 18) -> Column:
    """A double price as an exact decimal.

    The value is the shortest decimal text that reads back as the same
    double, rounded half away from zero to ``scale`` places (so 1e-19 gives
    0). NaN, infinities and NULL give NULL; a magnitude that does not fit
    fails the job rather than being silently nulled. Spark's own cast is
    used below 2^53; above it (where doubles are integers) the shortest
    digits are found by :func:`_shortest_integral`, because the cast there
    keeps more digits than needed.
    """
    c = _col(c)
    target = f"decimal({precision},{scale})"
    limit = 10.0 ** (precision - scale)
    a = F.abs(c)
    big = _shortest_integral(a)
    big = F.when(c < 0, -big).otherwise(big)
    return (F.when(~finite(c), F.lit(None).cast(target))
            .when(a >= limit,
                  F.raise_error(F.concat(F.lit("price out of decimal range: "), c.cast("string")))
                  .cast(target))
            .when(a >= F.lit(_TWO_53), big.cast(target))
            .otherwise(c.cast(target)))
