"""Numeric expressions: text readers, rounding and the price band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or exponent number with optional surrounding white space.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Whole number with optional surrounding white space.
WHOLE_TEXT = r"^\s*[+-]?\d+\s*$"

# Lower bounds of the price bands and their labels; a NULL price is '20M+'.
PRICE_BANDS = [(2_000_000, "<2M"), (5_000_000, "2M-5M"), (10_000_000, "5M-10M"), (20_000_000, "10M-20M")]
TOP_BAND = "20M+"


def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_TEXT)


def is_whole_text(c: Column) -> Column:
    return c.rlike(WHOLE_TEXT)


def read_decimal(c: Column, precision: int, scale: int) -> Column:
    """Decimal or exponent text to DECIMAL(p, s), rounded half up; NULL if unreadable.

    The text goes through DECIMAL(38, 18) so that an exponent form and the
    rounding stay exact.
    """
    t = F.trim(c)
    wide = F.when(is_decimal_text(c), t.try_cast("decimal(38,18)"))
    exp = F.when(is_decimal_text(c) & wide.isNull(), t.try_cast("double"))
    return F.coalesce(F.round(wide, scale).try_cast(f"decimal({precision},{scale})"),
                      F.round(exp.try_cast(f"decimal(38,{scale})"), scale).try_cast(f"decimal({precision},{scale})"))


def read_whole(c: Column) -> Column:
    """Whole-number text to INT; NULL if unreadable."""
    return F.when(is_whole_text(c), F.trim(c).try_cast("int"))


def price_band(price: Column) -> Column:
    """Band label of a price, lower bound inclusive; NULL falls in the top band."""
    expr = None
    for bound, label in PRICE_BANDS:
        cond = price < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(TOP_BAND)


def mean_half_up(c: Column, scale: int = 2, out: str = "decimal(18,2)") -> Column:
    """Exact mean of a decimal column rounded half up to ``scale``.

    sum / count is evaluated in Spark's wide decimal division, which keeps
    at least twelve fractional digits, so one final half-up rounding is exact
    for groups below 10^10 rows.
    """
    return F.round(F.sum(c) / F.count(c), scale).cast(out)


def int_div(a: Column, b: Column) -> Column:
    """Exact integer division (SQL ``div``), also for decimals."""
    return F.call_function("div", a, b)


def half_up_ratio(numerator: Column, denominator: Column) -> Column:
    """round_half_up(numerator / denominator) for a positive denominator, exactly."""
    return int_div(numerator * 2 + denominator, denominator * 2)
