"""Value kinds: how one raw text cell of an export becomes a typed value.

Every kind is a pure Column expression, so typing a whole table is a single
``select`` that stays inside whole-stage code generation. A bad value never
raises; it becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC = "decimal(12,4)"

# White space as Python's str.strip() sees it: ASCII white space, the file,
# group, record and unit separators, next-line, and the Unicode space and
# line/paragraph separators.
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Bounds of representable timestamps: 0001-01-01 and 9999-12-31 23:59:59 UTC.
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799


def col_or_null(name: str, present: set[str] | None) -> Column:
    """The named column, or NULL when an older export lacked it."""
    if present is not None and name not in present:
        return F.lit(None).cast("string")
    return F.col(name)


def trim_ws(c: Column) -> Column:
    """Trim white space (tabs and Unicode spaces included) at both ends."""
    return F.btrim(c, F.lit(WHITESPACE))


def blank_null(c: Column) -> Column:
    """Trimmed text, NULL when empty."""
    t = trim_ws(c)
    return F.when(t != "", t)


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def _cut_fraction(c: Column, digits: int) -> Column:
    """A plain number's text with at most ``digits`` decimals, so that a cast does not round up the rest."""
    return F.regexp_replace(c, rf"^([^.eE]*\.[0-9]{{{digits}}})[0-9]+$", "$1")


def int_kind(c: Column, type_name: str = "bigint") -> Column:
    """Any decimal or exponent number truncated toward zero: 12.9 -> 12, 1e3 -> 1000."""
    # Nearly all cells are plain whole numbers, which need no further reading.
    whole = _try_cast(c, type_name)
    return F.when(whole.cast("string") == c, whole).otherwise(
        _try_cast(_try_cast(_cut_fraction(blank_null(c), 10), "decimal(38,10)"), type_name))


def dec_kind(c: Column) -> Column:
    """decimal(12,4) rounded half up; NULL unless a number below 10^8 in size."""
    # Short cells, which are nearly all, have no decimals that must be cut off first.
    return F.coalesce(
        F.when(F.length(c) <= 12, _try_cast(c, DEC)),
        _try_cast(_try_cast(_cut_fraction(blank_null(c), 18), "decimal(38,18)"), DEC))


def nonzero_kind(c: Column) -> Column:
    """As dec_kind, with 0 meaning not recorded."""
    v = dec_kind(c)
    return F.when(v != 0, v)


def epoch_seconds(c: Column) -> Column:
    """Epoch seconds as a bigint, NULL when 0 or outside years 1 to 9999."""
    s = int_kind(c, "bigint")
    return F.when((s != 0) & s.between(_MIN_EPOCH, _MAX_EPOCH), s)


def epoch_kind(c: Column) -> Column:
    """Epoch seconds to a UTC timestamp; 0, blank and out-of-range give NULL."""
    return F.timestamp_seconds(epoch_seconds(c))


def _unquote(c: Column) -> Column:
    return F.regexp_replace(trim_ws(c), '"', "")


def _year_guard(d: Column) -> Column:
    return F.when(F.year(d).between(1, 9999), d)


def date_kind(c: Column) -> Column:
    """First 10 characters of the unquoted cell as year-month-day, a real date or NULL."""
    s = F.substring(_unquote(c), 1, 10)
    return _year_guard(F.try_to_date(s, "yyyy-M-d"))


def datetime_kind(c: Column) -> Column:
    """year-month-day hour:minute:second, else year-month-day at midnight, as UTC."""
    s = _unquote(c)
    ts = F.coalesce(
        F.try_to_timestamp(s, F.lit("yyyy-M-d H:m:s")),
        F.try_to_timestamp(s, F.lit("yyyy-M-d")),
    )
    return F.when(F.year(ts).between(1, 9999), ts)


def flag_kind(c: Column) -> Column:
    """True only when the cell reads as the integer 1; never NULL."""
    return F.coalesce(int_kind(c, "bigint") == 1, F.lit(False))


def text_kind(c: Column) -> Column:
    """Trimmed text; NULL stays NULL."""
    return trim_ws(c)


def text_or_empty(c: Column) -> Column:
    """Trimmed text with NULL read as the empty string."""
    return F.coalesce(trim_ws(c), F.lit(""))


KINDS = {
    "int": lambda c: int_kind(c, "int"),
    "bigint": lambda c: int_kind(c, "bigint"),
    "dec": dec_kind,
    "nonzero": nonzero_kind,
    "epoch": epoch_kind,
    "date": date_kind,
    "datetime": datetime_kind,
    "flag": flag_kind,
    "text": blank_null,
    "text_keep": text_or_empty,
    "raw": lambda c: c,
}
