"""Rate joins and pricing.

All joins are left outer equi-joins from attendance to the rate card.  A
worker with k rate entries (namesakes, the same badge in two departments)
appears k times and is billed k times; nothing is deduplicated, so billed
hours reconcile with the sheets' own results.  The badge join leaves the choice of
broadcast or sort-merge to Spark.

Joins by name may return far more rows than they read, as names are shared.
They sort both sides by name: lines of one name then follow each other and
repeat the same entries, which takes little room once written.  Lines of one
name, and those without any, which match entries without one, are spread over
several tasks, each with its own copy of the name's entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from payweek.functions import money
from payweek.functions.overtime import weekly_overtime, weekly_regular
from payweek.functions.text import name_key, name_key_from_parts


def timesheet_lines(timesheets: DataFrame) -> DataFrame:
    """Timesheet lines with full_key, parts_key and the weekly 40-hour split."""
    t = F.col("weekly_total")
    return (timesheets
            .withColumn("full_key", name_key(F.col("full_name")))
            .withColumn("parts_key", name_key_from_parts(F.col("first_name"), F.col("last_name")))
            .withColumn("reg_hours", weekly_regular(t))
            .withColumn("ot_hours", weekly_overtime(t, weekly_regular(t))))


def rate_entries(rate_card: DataFrame) -> DataFrame:
    """Rate entries with their name key."""
    return rate_card.withColumn("full_key", name_key(F.col("full_name")))


def _prefixed(rates: DataFrame, cols: list[str]) -> DataFrame:
    return rates.select(*[F.col(c).alias(f"r_{c}") for c in cols])


#: Tasks that share the lines without a name, and those of one name.
NAMELESS_SHARES = 64
NAMED_SHARES = 8


def _line_share(key: str) -> Column:
    """Which task's share of its name a line belongs to."""
    shares = F.when(F.col(key).isNull(), NAMELESS_SHARES).otherwise(NAMED_SHARES)
    return F.pmod(F.xxhash64("line_id"), shares).cast("int")


def _in_every_share(rates: DataFrame) -> DataFrame:
    """Rate entries once for every share of their name's lines, to be joined in order of names."""
    shares = F.when(F.col("r_full_key").isNull(), NAMELESS_SHARES).otherwise(NAMED_SHARES)
    return rates.withColumn("r_share", F.explode(F.sequence(F.lit(0), shares - 1))).hint("merge")


def join_rates_by_name(lines: DataFrame, rates: DataFrame, rate_cols: list[str]) -> DataFrame:
    """Left join each line to the rate entries of the same building (exact,
    both non-null) with an equal full_key (null matches null).  Rate columns
    arrive prefixed ``r_``."""
    r = _prefixed(rates, sorted(set(rate_cols) | {"building", "full_key", "rate_id"}))
    cond = ((F.col("building") == F.col("r_building"))
            & F.col("full_key").eqNullSafe(F.col("r_full_key")) & (_line_share("full_key") == F.col("r_share")))
    return lines.join(_in_every_share(r), cond, "left").drop("r_share")


def join_rates_by_name_parts(lines: DataFrame, rates: DataFrame, rate_cols: list[str]) -> DataFrame:
    """Left join each line's parts_key to rate full_key in any building
    (null matches null)."""
    r = _prefixed(rates, sorted(set(rate_cols) | {"full_key", "rate_id"}))
    cond = F.col("parts_key").eqNullSafe(F.col("r_full_key")) & (_line_share("parts_key") == F.col("r_share"))
    return lines.join(_in_every_share(r), cond, "left").drop("r_share")


def join_rates_by_employee(weeks: DataFrame, rates: DataFrame, rate_cols: list[str]) -> DataFrame:
    """Left join worker-weeks to rate entries on badge number, any building.
    Entries with a null badge match nothing."""
    r = _prefixed(rates, sorted(set(rate_cols) | {"employee_no", "rate_id"}))
    return weeks.join(r, F.col("employee_no") == F.col("r_employee_no"), "left")


def price_hours(joined: DataFrame) -> DataFrame:
    """Salary, bonus and payable of joined rows with reg_hours, ot_hours and
    ``r_`` rates, in unrounded double arithmetic.

    salary = reg * pay + ot * (pay * 1.5), from the original pay rate;
    bonus = reg * bonus_reg + ot * bonus_ot; payable = reg * bill_reg +
    ot * bill_ot + bonus.  Any null operand gives null, so a blank bonus rate
    blanks the payable while salary survives."""
    reg, ovt = F.col("reg_hours"), F.col("ot_hours")
    pay = F.col("r_pay_rate")
    bonus = reg * F.col("r_bonus_reg") + ovt * F.col("r_bonus_ot")
    return (joined
            .withColumn("salary", reg * pay + ovt * money.overtime_rate(pay))
            .withColumn("bonus", bonus)
            .withColumn("payable", reg * F.col("r_bill_reg") + ovt * F.col("r_bill_ot") + bonus))


PRICE_RATE_COLS = ["department", "position", "pay_rate", "updated_rate", "ot_rate",
                   "markup", "bill_reg", "bill_ot", "bonus_reg", "bonus_ot"]


def marked_up_rates(rate_card: DataFrame) -> DataFrame:
    """Billed rates in cents derived from the pay text and markup.

    pay = parsed pay_rate_text; ot_pay = pay * 1.5; bill_reg_cents and
    bill_ot_cents round ``pay * (markup + 1)`` and ``(pay * 1.5) *
    (markup + 1)`` half up to cents after double multiplication, in that
    order (so the OT rate is not 1.5 times the rounded regular rate)."""
    pay = money.parse_currency(F.col("pay_rate_text"))
    return (rate_card
            .withColumn("pay", pay)
            .withColumn("ot_pay", money.overtime_rate(F.col("pay")))
            .withColumn("bill_reg_cents", money.round_cents(money.marked_up(F.col("pay"), F.col("markup"))))
            .withColumn("bill_ot_cents", money.round_cents(money.marked_up(F.col("ot_pay"), F.col("markup")))))


def price_rounded(joined: DataFrame) -> DataFrame:
    """Salary and the bill in cents of lines joined to ``r_`` derived rates.

    salary = reg * pay + ot * ot_pay; bill = reg * bill_reg_cents +
    ot * bill_ot_cents in double, rounded once half up to the cent."""
    reg, ovt = F.col("reg_hours"), F.col("ot_hours")
    bill = (reg * F.col("r_bill_reg_cents").cast("double")
            + ovt * F.col("r_bill_ot_cents").cast("double"))
    return (joined
            .withColumn("salary", reg * F.col("r_pay") + ovt * F.col("r_ot_pay"))
            .withColumn("bill", money.round_cents(bill)))
