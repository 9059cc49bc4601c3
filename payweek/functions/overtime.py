"""Overtime rules as Column arithmetic.

Thresholds are parameters: 40 regular hours a week, 8 a day, and every hour
of the seventh and later straight worked day is overtime.  No rule pays
double time.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

WEEKLY_CAP = 40.0
DAILY_CAP = 8.0
SEVENTH_DAY = 7


def weekly_regular(total: Column, cap: float = WEEKLY_CAP) -> Column:
    """Regular hours of a weekly total: the total up to ``cap``.

    A blank total fails the ``<= cap`` test and so gives ``cap`` regular
    hours (and, through :func:`weekly_overtime`, blank overtime), as the
    billing sheets always did."""
    return F.when(total <= F.lit(cap), total).otherwise(F.lit(cap))


def weekly_overtime(total: Column, regular: Column) -> Column:
    """Overtime of a weekly total: whatever is above the regular part."""
    return total - regular


def daily_regular(hours: Column, streak: Column, cap: float = DAILY_CAP,
                  seventh: int = SEVENTH_DAY) -> Column:
    """Regular hours of a day: up to ``cap`` on days 1-6 of a streak, none on
    the seventh and later straight day or on a day not worked."""
    return (F.when(streak <= 0, F.lit(0.0))
            .when(streak >= seventh, F.lit(0.0))
            .otherwise(F.least(hours, F.lit(cap))))


def daily_overtime(hours: Column, streak: Column, cap: float = DAILY_CAP,
                   seventh: int = SEVENTH_DAY) -> Column:
    """Overtime of a day: above ``cap`` on days 1-6, all hours from day 7."""
    return (F.when(streak <= 0, F.lit(0.0))
            .when(streak >= seventh, hours)
            .otherwise(F.greatest(hours - F.lit(cap), F.lit(0.0))))


def capped_regular(regular_sum: Column, cap: float = WEEKLY_CAP) -> Column:
    """Weekly regular hours after moving regular hours above ``cap`` to OT."""
    return F.least(regular_sum, F.lit(cap))


def capped_overtime(regular_sum: Column, overtime_sum: Column,
                    cap: float = WEEKLY_CAP) -> Column:
    """Weekly overtime: daily overtime plus regular hours above ``cap``, so
    daily overtime is never counted twice."""
    return overtime_sum + F.greatest(regular_sum - F.lit(cap), F.lit(0.0))
