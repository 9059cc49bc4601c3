"""Currency text, cent rounding and rate arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F

from payweek.functions.text import trim_all

# A plain decimal number once '$' and ',' are gone: digits with an optional
# fraction and sign, no exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

CENTS = "decimal(18,2)"
OVERTIME_FACTOR = 1.5


def currency_digits(text: Column) -> Column:
    """Text of a currency cell with every '$' and ',' removed, trimmed."""
    return trim_all(F.regexp_replace(text, r"[$,]", ""))


def currency_parsed(text: Column) -> Column:
    """True when the currency text reads as a plain number."""
    return F.coalesce(currency_digits(text).rlike(PLAIN_NUMBER), F.lit(False))


def parse_currency(text: Column) -> Column:
    """Dollars of text such as '$1,234.50' or ' $17.75 '; null for null,
    empty or non-numeric text ('TBD', '$', 'N/A')."""
    digits = currency_digits(text)
    return F.when(currency_parsed(text), digits.try_cast("double"))


def round_cents(amount: Column) -> Column:
    """Round a double half away from zero to cents, as Python's
    ``Decimal(str(x)).quantize(Decimal('0.01'), ROUND_HALF_UP)`` does.

    Spark rounds a double through its shortest decimal text, so
    15.00 * 1.5 * 1.21 = 27.224999999999998 gives 27.22, not the 27.23 that
    exact decimal arithmetic would give.  The text only matters close to half
    a cent; other amounts are rounded as numbers, which is much faster."""
    cents = F.abs(amount) * 100.0
    whole = F.floor(cents + 0.5)
    clear = (cents < 1e12) & (F.abs(cents - F.floor(cents) - 0.5) > 0.001)
    signed = F.when(amount < 0, -whole).otherwise(whole).cast("decimal(13,0)")
    return F.when(clear, (signed * F.lit(Decimal("0.01"))).cast(CENTS)).otherwise(F.round(amount, 2).cast(CENTS))


def overtime_rate(rate: Column) -> Column:
    """Overtime pay rate: 1.5 times the rate, unrounded."""
    return rate * F.lit(OVERTIME_FACTOR)


def marked_up(rate: Column, markup: Column) -> Column:
    """Rate with markup applied, ``rate * (markup + 1)`` in double."""
    return rate * (markup + F.lit(1.0))
