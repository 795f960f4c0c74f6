"""Column expressions used by many jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.  Arithmetic that must round exactly (half-up to two places,
as a database ``NUMERIC`` does) is done in decimals: a sum divided by a count,
rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain numbers as page cells show them.  Exotic forms ("1_000", "1d", "0x1F",
# "nan") are bad values, not numbers.
INT_TEXT = r"^[+-]?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


KEY_SEPARATOR = "\x1f"


def key_text(*cols: Column | str) -> Column:
    """Canonical text of a natural key: each part ``=value`` or ``~`` for NULL."""
    parts = [F.coalesce(F.concat(F.lit("="), _col(c).cast("string")), F.lit("~")) for c in cols]
    return F.concat_ws(KEY_SEPARATOR, *parts)


def surrogate_key(*cols: Column | str) -> Column:
    """Deterministic non-negative 60-bit key of a natural key.

    The same natural key always gets the same id, on any run and any worker,
    so dimensions keep their ids without a global sequence and facts compute
    their foreign keys in place.  The key is the first 15 hex digits of the
    MD5 of the key text, which any SQL engine can reproduce; collisions are
    counted by the warehouse constraint check.
    """
    return F.conv(F.substring(F.md5(key_text(*cols)), 1, 15), 16, 10).cast("bigint")


def unicode_trim(c: Column | str) -> Column:
    """Strip Unicode white space at both ends (Spark's ``trim`` only strips spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def parse_int(c: Column | str) -> Column:
    """Text to int when it is a plain integer, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def parse_decimal(c: Column | str, precision: int = 5, scale: int = 2) -> Column:
    """Text to ``decimal(precision, scale)``, rounded half-up from the text.

    The text is read as a wide decimal first, so ``1.005`` rounds to 1.01
    (a binary double would give 1.00).  Non-numbers and overflow give NULL.
    """
    c = _col(c)
    wide = c.try_cast("decimal(38,10)")
    exp = F.when(c.rlike(r"[eE]"), c.try_cast("double").try_cast("decimal(38,10)"))
    value = F.coalesce(wide, exp)
    return F.when(c.rlike(NUMBER_TEXT), F.round(value, scale).try_cast(f"decimal({precision},{scale})"))


def _as_dec(c: Column) -> Column:
    return c.cast("decimal(20,0)")


def exact_pct(num: Column | str, den: Column | str, precision: int = 5, scale: int = 2) -> Column:
    """``100 * num / den`` rounded half-up once; NULL when ``den`` is 0 or NULL."""
    num, den = _col(num), _col(den)
    value = F.when(den != 0, _as_dec(num) * 100 / _as_dec(den))
    return F.round(value, scale).cast(f"decimal({precision},{scale})")


def exact_mean(total: Column | str, count: Column | str, precision: int = 5, scale: int = 2) -> Column:
    """Decimal mean from a sum and a count, rounded half-up once.

    ``avg`` on decimals rounds to scale+4 first, which can round twice; the
    quotient here keeps at least 20 fractional digits.
    """
    total, count = _col(total), _col(count)
    value = F.when(count > 0, total / _as_dec(count))
    return F.round(value, scale).cast(f"decimal({precision},{scale})")


def pct(num: Column | str, den: Column | str) -> Column:
    """Unrounded ``100 * num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, num.cast("double") * 100.0 / den.cast("double"))
