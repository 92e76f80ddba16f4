"""Exact decimal arithmetic used by the allocation and rounding rules.

All calculations stay in Spark decimals: doubles would turn 7% of 100 into
7.000000000000001 and round it up to 8.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from packshift.schemas import MEASURE


def narrow(col: Column, precision: int, scale: int, mode: str = "truncate") -> Column:
    """Narrow a decimal to ``DECIMAL(precision, scale)``.

    ``truncate`` cuts toward zero (a plain cast would round half up and
    ``floor`` would move negatives away from zero); ``half_up`` rounds to the
    nearest value with halves away from zero. Overflow raises under ANSI mode.
    """
    if mode == "truncate":
        cut = F.when(col < 0, F.ceil(col, F.lit(scale))).otherwise(F.floor(col, F.lit(scale)))
    elif mode == "half_up":
        cut = F.round(col, scale)
    else:
        raise ValueError(f"unknown narrowing mode {mode!r}")
    return cut.cast(DecimalType(precision, scale))


def narrow_to_int(col: Column, mode: str = "truncate") -> Column:
    """Narrow a decimal to an integer, cutting toward zero or rounding half up."""
    if mode == "truncate":
        return col.cast("int")
    if mode == "half_up":
        return F.round(col, 0).cast("int")
    raise ValueError(f"unknown narrowing mode {mode!r}")


def percent_of(quantity: Column, percent: Column) -> Column:
    """Exact ``quantity * percent / 100``.

    The percentage is scaled by 0.01 first (DECIMAL(15,6) x DECIMAL(2,2) gives
    an exact DECIMAL(18,8)); multiplying by a DECIMAL(19,6) quantity then gives
    an exact DECIMAL(38,14), so no digit is lost before narrowing. Of a billion
    percent or more only quantities below ten million give a result that its
    column can hold, so there the spare digits go to the percentage.
    """
    hundredth = F.lit(Decimal("0.01"))
    usual = quantity.cast(MEASURE) * (percent.cast(DecimalType(15, 6)) * hundredth)
    huge = quantity.cast(DecimalType(13, 6)) * (percent.cast(MEASURE) * hundredth)
    return F.when(F.abs(percent) >= 1_000_000_000, huge).otherwise(usual)


def round_up_to(col: Column, multiple: Column) -> Column:
    """Smallest multiple of a positive integer ``multiple`` that is >= ``col``.

    ``col`` has six decimals and ``multiple`` is below 2^31, so the quotient is
    never within rounding distance of an integer it does not equal, and
    ``ceil`` of the decimal quotient is exact.
    """
    return F.ceil(col / multiple) * multiple
