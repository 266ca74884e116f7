"""Money arithmetic.

Amounts are ``decimal(19,4)``; sums of amounts are ``decimal(29,4)``. Dividing money keeps four decimals and
truncates toward zero, the way fixed-point money types divide. The division below is exact: it works on
ten-thousandths with decimal remainder arithmetic, so no intermediate rounding can carry into the fourth decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(19, 4)
TOTAL = DecimalType(29, 4)


def to_money(col: Column) -> Column:
    return col.cast(MONEY)


def to_total(col: Column) -> Column:
    return col.cast(TOTAL)


def money_div(numerator: Column, denominator: Column, result: DecimalType = MONEY) -> Column:
    """``numerator / denominator`` truncated toward zero to 4 decimals; NULL when the divisor is 0 or NULL.

    With A = numerator in ten-thousandths, ``A - A % d`` is the largest multiple of ``d`` not beyond ``A`` on the
    zero side (``%`` keeps the dividend's sign), so dividing it by ``d`` is exact.
    """
    scaled = numerator * F.lit(10000)
    divisor = denominator
    whole = F.when(divisor != 0, (scaled - scaled % divisor) / divisor)
    return (whole.cast(DecimalType(38, 0)) / F.lit(10000)).cast(result)
