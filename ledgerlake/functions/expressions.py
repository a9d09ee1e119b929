"""Built-in column expressions (JVM-side, code-generated) used across the library.

Every function takes and returns `Column`s, so callers compose them inside `select`,
`where` and `agg` and Catalyst keeps them in whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.schemas import MONEY

# Shapes of staged text that the warehouse accepts.
DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}\z"
MONEY_SHAPE = r"^[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?\z"
TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?Z?\z"
MONEY_LIMIT = 10 ** 13


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: Column | str) -> Column:
    """Staged text to a date: trimmed, exactly YYYY-MM-DD and a real day, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DATE_SHAPE), t.try_cast("date"))


def parse_money(text: Column | str) -> Column:
    """Staged text to two-decimal money, rounded half away from zero.

    Accepts an optional sign, digits with an optional fraction (or a fraction alone) and an
    optional exponent, after trimming spaces. Anything else, including 'NaN', thousands
    separators and values whose rounded magnitude reaches 10^13, gives NULL.
    """
    t = F.trim(_col(text))
    number, exponent = F.regexp_extract(t, MONEY_SHAPE, 1), F.substring(F.regexp_extract(t, MONEY_SHAPE, 3), 2, 100)
    digits = F.replace(number, F.lit("."), F.lit(""))
    significant = F.ltrim(digits, F.lit("0"))
    shift = F.when(exponent == "", 0).otherwise(F.coalesce(
        exponent.try_cast("int"), F.when(exponent.startswith("-"), -10**9).otherwise(10**9))).cast("long")
    # How many of the significant digits stand before the point, once the exponent has moved it.
    whole = F.length(F.substring_index(number, ".", 1)) - F.length(digits) + F.length(significant) + shift
    # The third decimal alone decides the rounding, so digits after it are cut and nothing is rounded twice.
    size = F.greatest(whole + 3, F.lit(0)).cast("int")
    thousandths = F.when((significant == "") | (size == 0), F.lit("0")).when(
        whole <= 13, F.rpad(F.substring(significant, F.lit(1), size), size, F.lit("0")))
    rounded = F.round(thousandths.cast("decimal(16,0)") * F.lit(Decimal("0.001")), 2)
    signed = F.when(t.startswith("-"), -rounded).otherwise(rounded)
    return F.when(t.rlike(MONEY_SHAPE) & (rounded < F.lit(MONEY_LIMIT)), signed.cast(MONEY))


def parse_timestamp(text: Column | str) -> Column:
    """Staged text to a zone-less timestamp.

    Accepts YYYY-MM-DD, optionally followed by 'T' or a space and HH:MM:SS with up to six
    fraction digits, optionally ending in 'Z' (ignored). The wall-clock value is kept as
    written in any session time zone; impossible dates and times give NULL.
    """
    t = F.trim(_col(text))
    bare = F.regexp_replace(t, r"Z\z", "")
    return F.when(t.rlike(TIMESTAMP_SHAPE), bare.try_cast("timestamp_ntz"))


def fraud_flag(text: Column | str) -> Column:
    """True only for the text 'true' in any letter case, untrimmed; never NULL."""
    return F.coalesce(F.lower(_col(text)) == F.lit("true"), F.lit(False))


def is_exactly(c: Column | str, value: str) -> Column:
    """Exact, case- and space-sensitive text equality that is false (never NULL) for NULL."""
    return F.coalesce(_col(c) == F.lit(value), F.lit(False))


def month_start(ts: Column | str) -> Column:
    """Midnight on the first day of the timestamp's month, as a zone-less timestamp."""
    return F.trunc(F.to_date(_col(ts)), "month").cast("timestamp_ntz")


def month_start_date(d: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(d)), "month")


def date_of(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """part * 100 / whole as a double; NULL when whole is 0 or NULL."""
    w = _col(whole)
    return F.when(w != 0, (_col(part) * F.lit(100)).cast("double") / w.cast("double"))


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """Growth in percent from previous to current.

    The difference is taken exactly (decimal), then divided as double. 0 when previous is
    NULL, zero or negative; NULL when current is NULL and previous is positive.
    """
    cur, prev = _col(current), _col(previous)
    return (F.when(prev > 0, ((cur - prev).cast("double") / prev.cast("double")) * F.lit(100.0))
            .otherwise(F.lit(0.0)))


def currency_text(amount: Column | str) -> Column:
    """'$' then the amount with comma thousands separators and two decimals; NULL stays NULL."""
    a = _col(amount)
    return F.when(a.isNotNull(), F.concat(F.lit("$"), F.format_number(a, 2)))


def count_text(n: Column | str) -> Column:
    """A count with comma thousands separators, e.g. '12,750'."""
    return F.format_number(_col(n), 0)


def iso_timestamp_text(ts: Column | str) -> Column:
    """ISO text 'YYYY-MM-DDTHH:MM:SS', plus '.ffffff' when the microseconds are not zero.

    Built from the zone-free string form of the value, so no session time zone or
    daylight-saving gap can move the wall-clock time.
    """
    t = _col(ts)
    base = F.regexp_replace(F.substring(t.cast("string"), 1, 19), " ", "T")
    micros = (F.date_part(F.lit("SECOND"), t) * F.lit(1000000)).cast("long") % F.lit(1000000)
    return F.when(micros == 0, base).otherwise(
        F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def python_bool_text(flag: Column | str) -> Column:
    """'True' or 'False', as a landing file writes a boolean."""
    f = _col(flag)
    return F.when(f, F.lit("True")).when(~f, F.lit("False"))


def one_line(text: Column | str) -> Column:
    """Puts multi-line text (such as an address) on one line, joining lines with ', '."""
    return F.regexp_replace(_col(text), r"\r?\n", ", ")


def wall_clock_instant(ts: Column | str) -> Column:
    """A zone-less timestamp as the instant with the same wall-clock reading in UTC.

    Built from the day number and the time of day, so it never depends on the session
    time zone; event-time watermarks and windows need this zoned type, and day windows
    then start at the wall-clock midnight.
    """
    t = _col(ts)
    micros = (F.unix_date(F.to_date(t)).cast("long") * F.lit(86400 * 1000000)
              + F.hour(t).cast("long") * F.lit(3600 * 1000000)
              + F.minute(t).cast("long") * F.lit(60 * 1000000)
              + (F.date_part(F.lit("SECOND"), t) * F.lit(1000000)).cast("long"))
    return F.timestamp_micros(micros)


def instant_date(instant: Column | str) -> Column:
    """The UTC calendar date of an instant (the inverse of `wall_clock_instant` for days)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(instant)) / F.lit(86400 * 1000000)).cast("int"))
