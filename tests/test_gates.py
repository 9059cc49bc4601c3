"""Gate taps paired into shifts, on rows made up for these tests."""

from __future__ import annotations

from datetime import datetime

from payweek import schemas
from payweek.plans.gates import gate_shift_hours, overlapping_shifts


def shifts_of(spark, taps):
    rows = [(i, gate, badge, way, datetime.fromisoformat(at)) for i, gate, badge, way, at in taps]
    sites = spark.createDataFrame([("A", "BLD-A", "west", "a"), ("B", "BLD-B", "west", "b")], schemas.SITE_MAP)
    return gate_shift_hours(spark.createDataFrame(rows, schemas.CLOCK_TAPS), sites)


def found(rows):
    return sorted((x.status, x.in_tap_id or 0, x.out_tap_id or 0, x.hours) for x in rows.collect())


def test_repeated_taps_and_copies_count_once(spark):
    taps = [(1, "A", 7, "in", "2024-01-01 22:00:00"), (1, "A", 7, "in", "2024-01-01 22:00:00"),
            (2, "A", 7, "IN", "2024-01-01 22:01:59"), (3, "A", 7, "out", "2024-01-02 06:00:00")]
    assert found(shifts_of(spark, taps)) == [("shift", 1, 3, 8.0)]


def test_taps_without_partner_are_listed(spark):
    taps = [(1, "A", 7, "out", "2024-01-01 05:00:00"), (2, "A", 7, "in", "2024-01-01 06:00:00"),
            (3, "A", 7, "out", "2024-01-01 22:00:01"), (4, "A", None, "in", "2024-01-01 06:00:00"),
            (5, "A", 7, None, "2024-01-01 07:00:00")]
    assert found(shifts_of(spark, taps)) == [("no_in", 0, 1, None), ("no_in", 0, 3, None), ("no_out", 2, 0, None)]


def test_no_taps(spark):
    assert found(shifts_of(spark, [])) == []


def test_overlap_past_midnight_is_found_once(spark):
    taps = [(1, "A", 7, "in", "2024-01-01 20:00:00"), (2, "A", 7, "out", "2024-01-02 04:00:00"),
            (3, "B", 7, "in", "2024-01-02 03:00:00"), (4, "B", 7, "out", "2024-01-02 09:00:00"),
            (5, "A", 7, "in", "2024-01-02 09:00:00"), (6, "A", 7, "out", "2024-01-02 10:00:00")]
    pairs = overlapping_shifts(shifts_of(spark, taps)).collect()
    assert [(x.first_in_tap_id, x.second_in_tap_id, x.overlap_hours) for x in pairs] == [(1, 3, 1.0)]
