"""Declared schemas of the input tables and the invoice display headers."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw time-clock export rows: one row is a worker's hours credited to one
# check-in.  check_time is text in one of two layouts; exported_at has no zone.
PUNCHES = _struct(
    ("punch_id", L), ("src_file", S), ("src_row", L), ("warehouse_no", S),
    ("group_name", S), ("employee_no", L), ("agency", S), ("last_name", S),
    ("first_name", S), ("check_time", S), ("all_time", D),
    ("exported_at", T.TimestampNTZType()),
)

# Weekly timesheet lines: a worker's total hours in one week at one building.
TIMESHEETS = _struct(
    ("line_id", L), ("src_file", S), ("src_row", L), ("period", T.DateType()),
    ("building", S), ("agency", S), ("last_name", S), ("first_name", S),
    ("full_name", S), ("weekly_total", D), ("shift", S), ("remarks", S),
)

# The agencies' pay-rate card; all money in dollars per hour.
RATE_CARD = _struct(
    ("rate_id", L), ("employee_no", L), ("full_name", S), ("building", S),
    ("department", S), ("position", S), ("pay_rate", D), ("pay_rate_text", S),
    ("updated_rate", D), ("ot_rate", D), ("markup", D), ("bill_reg", D),
    ("bill_ot", D), ("bonus_reg", D), ("bonus_ot", D),
)

# Taps of a badge at a site's gate, on the way in or out.
CLOCK_TAPS = _struct(
    ("tap_id", L), ("warehouse_no", S), ("employee_no", L), ("direction", S),
    ("tapped_at", T.TimestampNTZType()),
)

# Warehouse time-clock code to building and region.
SITE_MAP = _struct(
    ("warehouse_no", S), ("building", S), ("region", S), ("site_name", S),
)

TABLES = {
    "punches": PUNCHES,
    "timesheets": TIMESHEETS,
    "rate_card": RATE_CARD,
    "site_map": SITE_MAP,
    "clock_taps": CLOCK_TAPS,
}

# Display headers of the exported invoices, as the billing workbooks show them
# (snake_case column -> header).  Columns without a header keep their name.
EAST_HEADERS = {
    "building": "Building", "department": "Department", "agency": "Agency",
    "last_name": "Workers' Last Name", "first_name": "Workers' First Name",
    "position": "Position", "weekly_total": "Weekly Total",
    "reg_hours": "Reg Hrs", "ot_hours": "OT Hrs",
    "updated_rate": "Updated Base Pay Rate", "ot_rate": "OT Rate",
    "markup": "Markup Rate", "salary": "Salary", "bonus": "Bonus",
    "payable": "Payable Salary after markup",
}

WEST_HEADERS = dict(EAST_HEADERS, employee_no="USID #", group_name="GROUP Name")

ROUNDED_HEADERS = {
    "building": "Building", "agency": "Agency",
    "last_name": "Worker's Last Name", "first_name": "Worker's First Name",
    "weekly_total": "Weekly Total", "reg_hours": "Reg", "ot_hours": "OT",
    "department": "Department", "position": "Position", "pay": "Pay Rate",
    "ot_pay": "Overtime Rate", "markup": "Markup Rate",
    "bill_reg_cents": "Reg after markup", "bill_ot_cents": "OT after markup",
    "salary": "Salary", "bill": "Bill after Markup",
}

# Column order of the invoices as the agencies receive them.
EAST_SHEET = list(EAST_HEADERS)
WEST_SHEET = [*EAST_SHEET[:6], "employee_no", "group_name", *EAST_SHEET[6:]]
ROUNDED_SHEET = list(ROUNDED_HEADERS)
