"""Text cleaning, number parsing and number formatting as Spark column expressions.

Everything here compiles to JVM expressions, so it stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by stripping: ASCII tab, LF, VT, FF, CR, the file/group/record/unit
# separators 0x1C-0x1F, space, NEL, no-break space, ogham space mark, the spaces
# U+2000-U+200A, line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Optional sign, digits, optional fraction (also "4." and ".5"); nothing else.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

ASCII_DIGITS_PATTERN = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode white space, not just spaces)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def has_text(c: Column | str) -> Column:
    """True when the value is not null and not white space only."""
    return _col(c).isNotNull() & (strip_ws(c) != "")


def decimal_or_null(c: Column | str) -> Column:
    """Parse text as a finite decimal number after stripping white space; null when it fails.

    Accepts an optional sign, digits and an optional fraction, so ``'10'`` and ``'-1.0'``
    parse while ``'4,5'``, ``'3.5.1'``, ``'N/A'``, empty text and null do not.
    """
    text = strip_ws(c)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def ascii_digits(c: Column | str) -> Column:
    """True for non-empty text made only of the ASCII digits 0-9."""
    return F.coalesce(_col(c).rlike(ASCII_DIGITS_PATTERN), F.lit(False))


def comma_fields(c: Column | str) -> Column:
    """Split on every comma, ignoring quotes; empty fields (also trailing ones) are kept."""
    return F.split(_col(c), ",", -1)


def two_decimals(c: Column | str) -> Column:
    """Render a double with exactly two decimals, rounding the exact binary value half-even.

    This is what ``'%.2f' % x`` gives in Python: 3.125 becomes ``3.12`` and 2.675 (stored
    as 2.67499...) becomes ``2.67``. The pattern has no grouping, so no thousands separator.
    """
    return F.call_function("format_number", _col(c), F.lit("0.00"))
