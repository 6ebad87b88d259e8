"""Reusable column expressions.

Each helper returns a Column built from built-in Spark functions, so every
expression stays inside whole-stage code generation and no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark import schema as S

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def counted(status: ColumnOrName = "status") -> Column:
    """A sale that counts towards revenue: status set and not void.

    A NULL status is not counted, just as a plain inequality drops it.
    """
    s = _col(status)
    return s.isNotNull() & (s != F.lit(S.STATUS_VOID))


def is_open(is_credit: ColumnOrName = "is_credit", status: ColumnOrName = "status") -> Column:
    """An open invoice: a credit sale still pending.

    A NULL flag or status makes the predicate NULL, which filters and
    ``when`` treat as false; the plain comparisons reach the Parquet scan.
    """
    return (_col(is_credit) == F.lit(True)) & (_col(status) == F.lit(S.STATUS_PENDING))


def stock_status(stock: ColumnOrName = "stock", min_stock: ColumnOrName = "min_stock") -> Column:
    """Stock class; the first rule that applies wins.

    Zero is out of stock, at most half the minimum (rounded down) is critical,
    at most the minimum is low, anything else normal. Negative stock is critical.
    """
    st, mn = _col(stock), _col(min_stock)
    return (
        F.when(st == 0, F.lit(S.STOCK_OUT))
        .when(st <= F.floor(mn / F.lit(2)), F.lit(S.STOCK_CRITICAL))
        .when(st <= mn, F.lit(S.STOCK_LOW))
        .otherwise(F.lit(S.STOCK_NORMAL))
    )


def age_days(sold_at: ColumnOrName, as_of: Column) -> Column:
    """Whole 24-hour periods from sold_at to as_of, truncated toward zero."""
    return F.extract(F.lit("DAY"), as_of - _col(sold_at)).cast("int")


def aging_band(age: ColumnOrName) -> Column:
    """Traffic light of an invoice age; a NULL age counts as 0 days."""
    a = F.coalesce(_col(age), F.lit(0))
    return (
        F.when(a <= 7, F.lit(S.BAND_GREEN))
        .when(a <= 30, F.lit(S.BAND_YELLOW))
        .otherwise(F.lit(S.BAND_RED))
    )


# Characters stripped from both ends of typed names: every Unicode White_Space
# character plus the information separators U+001C to U+001F.
STRIP_CHARS = (
    "\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
_STRIP_PATTERN = f"\\A[{STRIP_CHARS}]+|[{STRIP_CHARS}]+\\z"


def strip_spaces(c: ColumnOrName) -> Column:
    """Remove white space at both ends, as a form field is cleaned on entry."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def simple_lower(c: ColumnOrName) -> Column:
    """Lower case by Unicode's simple one-to-one mapping.

    Spark's lower() applies the full mapping, which turns a dotted capital I
    into two characters and lowers a word-final sigma to its final form. Those
    two letters are mapped to their simple lower-case forms first.
    """
    return F.lower(F.translate(_col(c), "İΣ", "iσ"))


def literal_contains(c: ColumnOrName, text: str | None) -> Column:
    """Case-insensitive literal substring match; NULL or empty text keeps all."""
    if text is None or text == "":
        return F.lit(True)
    return F.coalesce(simple_lower(_col(c)).contains(simple_lower(F.lit(text))), F.lit(False))


def money_text(c: ColumnOrName) -> Column:
    """'$ 1,234.50' style text of a money amount; NULL prints a dash."""
    amount = F.round(_col(c).cast(S.MONEY_SUM), 2)
    return F.coalesce(F.concat(F.lit("$ "), F.format_number(amount, 2)), F.lit(S.DASH))


def timestamp_text(c: ColumnOrName, pattern: str = "dd/MM/yyyy HH:mm") -> Column:
    """Day/month/year hour:minute text; seconds are dropped, not rounded.

    Formatting reads a zoneless time in the session's time zone, where some clock
    times do not exist. The date and the time of day are therefore taken apart:
    the day is formatted at noon, and the time is text already.
    """
    text = _col(c).cast("timestamp_ntz").cast("string")
    noon = F.concat(F.substring(text, 1, 10), F.lit(" 12:00:00")).cast("timestamp_ntz")
    if not any(p in pattern for p in ("HH", "mm", "ss")):
        return F.date_format(noon, pattern)
    # Letters of the time fields are quoted, so that the day's formatting leaves them to be filled in.
    out = F.date_format(noon, pattern.replace("HH", "'\x01'").replace("mm", "'\x02'").replace("ss", "'\x03'"))
    for mark, start in (("\x01", 12), ("\x02", 15), ("\x03", 18)):
        out = F.replace(out, F.lit(mark), F.substring(text, start, 2))
    return out


def capitalized(c: ColumnOrName) -> Column:
    """First letter upper case and the rest lower case."""
    s = _col(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))
