"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report numbers issued by the technical report sequence: prefix 'ITM', the
# counter zero-padded to eight digits, a dash and the four-digit year.
REPORT_NUMBER_FORMAT = "ITM%08d-%d"
# Written by an update when no sequence exists; it is never renumbered.
PENDING_NUMBER = "N*PENDIENTE"
# Written by an insert when no sequence exists; it counts as unnumbered.
NO_NUMBER = "/"


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unnumbered(number: Column | str) -> Column:
    """True when a report number counts as missing: null, '' or exactly '/'."""
    n = col_or(number)
    return n.isNull() | n.isin("", NO_NUMBER)


def format_report_number(counter: Column, year: Column) -> Column:
    """'ITM' + counter padded to at least eight digits + '-' + year."""
    return F.format_string(REPORT_NUMBER_FORMAT, counter, year)


# Unicode white space plus the four separator controls U+001C..U+001F, the set
# that Python's str.strip removes.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space; null becomes ''."""
    return F.regexp_replace(F.coalesce(col_or(c), F.lit("")), _EDGE_SPACE, "")


def strip_or_null(c: Column | str) -> Column:
    """Remove leading and trailing white space, keeping null as null."""
    return F.regexp_replace(col_or(c), _EDGE_SPACE, "")


def present_text(c: Column | str) -> Column:
    """The text when it is set and not empty, else null."""
    return F.nullif(col_or(c), F.lit(""))


def text_or_empty(c: Column | str) -> Column:
    return F.coalesce(col_or(c), F.lit(""))


def escape_html(c: Column | str) -> Column:
    """Escape text for HTML: & first, then < > " '."""
    out = col_or(c)
    for raw, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&#34;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def float_text(c: Column | str) -> Column:
    """A double as the shortest decimal that reads back to it, with at least one
    fractional digit ('118.0', '1250.5'); null stays null.

    The fewest fractional digits k whose rounding gives back the same double is
    the shortest form for plain-notation magnitudes (below 1e16).
    """
    x = col_or(c).cast("double")
    candidates = [F.when(F.round(x, k) == x, F.format_string(f"%.{k}f", x)) for k in range(1, 18)]
    return F.when(x.isNotNull(), F.coalesce(*candidates, F.format_string("%.17f", x)))


def money_text(c: Column | str) -> Column:
    """A decimal amount as plain text with its two places, e.g. '118.00'."""
    return col_or(c).cast("decimal(18,2)").cast("string")


def flag(c: Column | str) -> Column:
    """A boolean where null reads as false."""
    return F.coalesce(col_or(c), F.lit(False))


def instant(value) -> Column:
    """A naive UTC datetime as a TIMESTAMP_NTZ literal, whatever the session
    time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


_EPOCH = "1970-01-01 00:00:00"


def utc_instant(ntz: Column) -> Column:
    """A TIMESTAMP_NTZ holding UTC as a TIMESTAMP instant, independent of the
    session time zone (event-time operators need TIMESTAMP)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ntz))


def utc_wall_clock(ts: Column) -> Column:
    """A TIMESTAMP instant back as TIMESTAMP_NTZ holding UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit(_EPOCH).cast("timestamp_ntz"))


def local_date(instant_utc: Column, tz: str) -> Column:
    """The calendar date of a UTC instant in time zone ``tz``."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), instant_utc))


def local_year(instant_utc: Column, tz: str) -> Column:
    return F.year(F.convert_timezone(F.lit("UTC"), F.lit(tz), instant_utc))


def places(decimal_places: Column) -> Column:
    """Rounding places of a currency: its decimal places capped at 2, or 2 if unknown."""
    return F.least(F.coalesce(decimal_places, F.lit(2)), F.lit(2))


def remove_included_tax(gross: Column, rate_sum: Column, decimal_places: Column) -> Column:
    """gross × 100 / (100 + rate_sum), rounded half away from zero to the
    currency's places, in exact integer arithmetic.

    With c the gross in cents, d = 10^6 + 10^4 × rate_sum and u = 10^(2 − p):
    net_cents = sign(c) × ((2|c|·10^6 + d·u) div (2·d·u)) × u.
    A null rate_sum or a zero gross returns the gross unrounded.
    """
    cents = (gross * 100).cast("decimal(38,0)")
    d = (F.lit(1000000) + rate_sum * 10000).cast("decimal(38,0)")
    u = F.pow(F.lit(10), F.lit(2) - places(decimal_places)).cast("decimal(38,0)")
    numerator = (F.abs(cents) * 2 * 1000000 + d * u).cast("decimal(38,0)")
    denominator = (d * u * 2).cast("decimal(38,0)")
    quotient = F.call_function("div", numerator, denominator)
    net_cents = F.signum(cents).cast("decimal(38,0)") * quotient.cast("decimal(38,0)") * u
    net = (net_cents / 100).cast("decimal(18,2)")
    return F.when(rate_sum.isNull() | (gross == 0), gross).otherwise(net)

