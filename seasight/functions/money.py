"""Money and ratio expressions.

Money is whole currency stored as DOUBLE at landing; every measure is carried
as ``DECIMAL(15,2)`` so sums and roundings are exact.  Spark's ``round`` rounds
half away from zero (unlike ``bround``), which is the rounding the marts use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(15,2)"
MONEY_SUM = "decimal(25,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """A landed DOUBLE as DECIMAL(15,2); NaN and out-of-range values become NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c).try_cast(MONEY)


def sum_money(c) -> Column:
    """Exact sum of DECIMAL(15,2) values as DECIMAL(25,2)."""
    return F.sum(money(c)).cast(MONEY_SUM)


def round_half_up(c, scale: int) -> Column:
    """Round half away from zero (Spark's ``round``, unlike ``bround``)."""
    return F.round(_col(c), scale)


def ratio(num, den, scale: int, factor: int = 1) -> Column:
    """``num / den * factor`` rounded half away from zero, 0 when ``den`` is not above 0.

    Numerator and denominator are exact decimals or integers; the result is a DOUBLE.
    """
    num, den = _col(num), _col(den)
    if factor != 1:
        num = num * F.lit(factor)
    # DECIMAL(20,2) operands make Spark carry 18 decimals in the quotient, so the
    # final rounding is not disturbed by an earlier one.  Larger totals get wider
    # operands and 8 decimals; what fits neither is null, never 0.
    exact, wide = (F.try_divide(num.try_cast(t), den.try_cast(t)) for t in ("decimal(20,2)", "decimal(30,2)"))
    value = F.coalesce(F.round(exact, scale).cast("double"), F.round(wide, scale).cast("double"))
    return F.when(num.isNull(), F.lit(0.0)).when(den > 0, value).otherwise(F.lit(0.0))


def share(total, parts) -> Column:
    """One of ``parts`` equal shares of DECIMAL(15,2) money: whole cents, and the fraction of a cent that is left.

    Add shares up with ``sum_shares``; rounding each share would move sums that end on half a cent.
    """
    cents, parts = (_col(total) * 100).cast("bigint"), _col(parts)
    left = F.pmod(cents, parts)
    fraction = left.cast("decimal(26,21)") / parts.try_cast("decimal(5,0)")
    return F.when(cents.isNotNull(), F.named_struct(F.lit("cents"), F.call_function("div", cents - left, parts), F.lit("fraction"), fraction))


def sum_shares(c: str, less: str | None = None) -> Column:
    """The sum of ``share`` values, less those of column ``less``, rounded half away from zero to 2 places; null without any.

    Fractions carry 27 decimals and their sum is compared at 20, which is exact
    for a million shares of any lengths up to 46 in one group.
    """

    def total(field: str) -> Column:
        sums = [F.sum(F.col(name)[field]) for name in (c, less) if name]
        return sums[0] if len(sums) == 1 else F.when(
            sums[0].isNotNull() | sums[1].isNotNull(), F.coalesce(sums[0], F.lit(0)) - F.coalesce(sums[1], F.lit(0))
        )

    fraction = F.round(total("fraction"), 20)
    below = total("cents").cast("decimal(25,0)") + F.floor(fraction)
    over = fraction - F.floor(fraction)
    half = F.lit("0.5").cast("decimal(2,1)")
    up = (over > half) | ((over == half) & (below >= 0))
    return ((below + F.when(up, 1).otherwise(0)).cast("decimal(27,0)") * F.lit("0.01").cast("decimal(3,2)")).cast(MONEY_SUM)
