"""Column-level helpers: every function takes and returns ``Column`` objects
built from ``pyspark.sql.functions``, so they stay inside whole-stage codegen."""

from staylens.functions.parsing import (
    mask_unless,
    parse_flag,
    parse_money,
    parse_percent,
    parse_price,
    parse_price_long,
    strip_chars,
)

__all__ = [
    "mask_unless",
    "parse_flag",
    "parse_money",
    "parse_percent",
    "parse_price",
    "parse_price_long",
    "strip_chars",
]
