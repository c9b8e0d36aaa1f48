"""Parsing of the text fields found in rental exports.

All helpers are total: malformed input gives NULL rather than an error, so
they behave the same whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_chars(c: ColumnOrName, chars: str = ",") -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def parse_flag(c: ColumnOrName, true_value: str = "t") -> Column:
    """Exactly ``true_value`` is true; anything else, NULL included, is false."""
    return _col(c).eqNullSafe(F.lit(true_value))


def _digits(c: ColumnOrName) -> Column:
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def parse_price(c: ColumnOrName) -> Column:
    """Price text to a 32-bit integer by deleting every non-digit.

    ``'$1,250.00'`` becomes 125000: the cents stay, as the staged tables have
    always stored them.  Empty or out-of-range text gives NULL.
    """
    return _digits(c).try_cast("int")


def parse_price_long(c: ColumnOrName) -> Column:
    """As :func:`parse_price` but as a 64-bit integer."""
    return _digits(c).try_cast("bigint")


def parse_money(c: ColumnOrName, precision: int = 12, scale: int = 2) -> Column:
    """Money text with an optional ``$``, thousands commas and cents to decimal.

    ``'$1,250.00'`` is 1250.00.  Anything other than digits with at most
    ``scale`` fraction digits, or a value that does not fit, gives NULL.
    """
    body = F.regexp_replace(_col(c), r"^\s*\$?\s*|\s+$", "")
    body = F.regexp_replace(F.regexp_replace(body, ",", ""), r"^\s+|\s+$", "")
    pattern = r"^[0-9]+(\.[0-9]{1,%d})?$" % scale
    return F.when(body.rlike(pattern), body.try_cast(f"decimal({precision},{scale})"))


def parse_percent(c: ColumnOrName) -> Column:
    """Percent text to an integer: ``'95%'`` is 95, ``' 99.5% '`` is 99.

    The number is read as a decimal and truncated toward zero; text that is
    not a number (``'N/A'``) gives NULL.
    """
    body = F.regexp_replace(F.regexp_replace(_col(c), "%", ""), r"^\s+|\s+$", "")
    return body.try_cast("decimal(38,9)").try_cast("int")


def mask_unless(c: ColumnOrName, keep: Column) -> Column:
    """The value where ``keep`` is true, NULL elsewhere."""
    return F.when(keep, _col(c))
