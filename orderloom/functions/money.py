"""Exact decimal arithmetic for reported metrics. Monetary values are never converted to double."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.model.tables import REPORTED_MONEY

CENT = Decimal("0.01")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_money(value: Column | str) -> Column:
    return _to_column(value).cast(REPORTED_MONEY)


def to_cents(amount: Column | str) -> Column:
    return (_to_column(amount) * 100).cast("long")


def from_cents(cents: Column | str) -> Column:
    return to_money(_to_column(cents) * CENT)


def sum_cents_as_money(cents: Column | str = "cents") -> Column:
    """Sum integer cents and convert the total to a decimal amount.

    Spark sums integers much faster than high-precision decimals, and every reportable amount fits in a long.
    """
    return from_cents(F.sum(cents))


def sum_money(amount: Column | str) -> Column:
    return sum_cents_as_money(to_cents(amount))


def money_or_zero(amount: Column | str) -> Column:
    return to_money(F.zeroifnull(amount))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide and round once to two decimal places, half away from zero. Return null if the denominator is 0.

    Decimal ``avg`` and ``/`` apply their own rounding first, and double rounding can be off by a cent, so
    this uses integer division in hundredths.
    """
    dividend = _to_column(numerator).cast("decimal(28,2)")
    divisor = F.nullifzero(_to_column(denominator).cast("decimal(28,2)"))
    hundredths = F.call_function(
        "div", F.abs(dividend) * 200 + F.abs(divisor), F.abs(divisor) * 2
    )
    return from_cents(
        F.when((dividend < 0) == (divisor < 0), hundredths).otherwise(-hundredths)
    )


def percent_of(part: Column | str, total: Column | str) -> Column:
    return ratio(_to_column(part) * 100, total).cast("decimal(7,2)")


def percent_change(current: Column | str, previous: Column | str) -> Column:
    return ratio((_to_column(current) - _to_column(previous)) * 100, previous)
