"""Punch exports: current version per record, check-in parsing, site lookup
and the tests that decide whether a punch can reach a worker-week."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from payweek.functions.clock import parse_check_time, week_start

PUNCH_COLUMNS = ["punch_id", "src_file", "src_row", "warehouse_no", "group_name",
                 "employee_no", "agency", "last_name", "first_name", "check_time",
                 "all_time", "exported_at"]

# What a punch's hours depend on.
BILLED_COLUMNS = ["warehouse_no", "group_name", "employee_no", "agency", "last_name", "first_name", "check_time", "all_time"]

# Reasons a punch cannot be billed, in the order they are tested.
UNBILLABLE_REASONS = ["bad_time", "no_building", "no_employee", "no_agency",
                      "no_group", "no_name"]


def nan_to_null(col: str) -> F.Column:
    return F.when(~F.isnan(F.col(col)), F.col(col))


def current_punches(punches: DataFrame, latest: bool = True,
                    columns: list[str] = PUNCH_COLUMNS, apart: str | None = None) -> DataFrame:
    """One row per punch_id: the export with the greatest ``exported_at``
    (or the smallest with ``latest=False``).

    Rows equal in punch_id and exported_at are identical copies, so repeats
    collapse.  The rows are dealt by punch_id first: a record id has only a
    handful of versions, so merging them before the shuffle would save little
    and sort whole input splits in memory.  NaN hours become null; nothing
    else is filtered.  Only ``columns`` are read and shuffled, beside the key;
    they may be derived from the exports' own.

    Exports with a value in the column ``apart`` are not compared with the
    others: each value has a row of its own, hours as exported."""
    others, key = [c for c in columns if c not in ("punch_id", "exported_at")], ["punch_id", *([apart] if apart else [])]
    pick = F.max_by if latest else F.min_by
    packed = F.struct(*[F.col(c) for c in others])
    agg = (punches.select(*key, "exported_at", *others).repartition("punch_id").groupBy(*key)
           .agg(pick(packed, F.col("exported_at")).alias("_row"),
                (F.max if latest else F.min)("exported_at").alias("exported_at")))
    row = {c: F.col(f"_row.{c}") for c in others}
    if "all_time" in row:
        number = ~F.isnan(row["all_time"])
        row["all_time"] = F.when(number | F.col(apart).isNotNull() if apart else number, row["all_time"])
    return agg.select(*key, *[value.alias(c) for c, value in row.items()], "exported_at")


def first_and_current_punches(punches: DataFrame) -> DataFrame:
    """Two rows per punch_id, told apart by ``state``: its 'first' and its
    'current' export, from one aggregate."""
    row = F.struct(*BILLED_COLUMNS)
    states = F.array(*[F.struct(F.lit(state).alias("state"), F.col(state).alias("row")) for state in ("first", "current")])
    return (punches.groupBy("punch_id").agg(F.min_by(row, F.col("exported_at")).alias("first"), F.max_by(row, F.col("exported_at")).alias("current"))
            .select("punch_id", F.inline(states)).select("punch_id", "state", "row.*"))


def with_check_time(punches: DataFrame) -> DataFrame:
    """Add check_ts, work_date (the check-in date: a night shift passing
    midnight stays on it), period (Monday on or before) and valid."""
    ts = parse_check_time(F.col("check_time"))
    return (punches.withColumn("check_ts", ts)
            .withColumn("work_date", F.to_date("check_ts"))
            .withColumn("period", week_start(F.col("work_date")))
            .withColumn("valid", F.col("check_ts").isNotNull()))


def with_site(punches: DataFrame, site_map: DataFrame,
              cols: tuple[str, ...] = ("building", "region")) -> DataFrame:
    """Add the building and region of the exactly equal warehouse code.

    Matching is exact (case and spaces matter); unknown or null codes get
    nulls.  The site map has one row per code, so no punch repeats; Spark
    broadcasts it while it is below its size threshold."""
    sites = site_map.select("warehouse_no", *cols)
    return punches.join(sites, "warehouse_no", "left")


def unbillable_reason() -> F.Column:
    """The first failing billing test of a parsed, site-mapped punch."""
    return (F.when(~F.col("valid"), "bad_time")
            .when(F.col("building").isNull(), "no_building")
            .when(F.col("employee_no").isNull(), "no_employee")
            .when(F.col("agency").isNull(), "no_agency")
            .when(F.col("group_name").isNull(), "no_group")
            .when(F.col("last_name").isNull() | F.col("first_name").isNull(), "no_name"))


def classified_punches(punches: DataFrame, site_map: DataFrame,
                       latest: bool = True) -> DataFrame:
    """Current punches with parsed time, site and ``reason`` (null when the
    punch can be billed)."""
    current = current_punches(punches, latest=latest)
    return (with_site(with_check_time(current), site_map)
            .withColumn("reason", unbillable_reason()))


def usable_versions(versions: DataFrame, site_map: DataFrame) -> DataFrame:
    """Those of the given exports that can reach a worker-week, names
    lower-cased and ``hours`` = all_time (NaN as null)."""
    return usable_dated(with_check_time(versions), site_map)


def usable_dated(versions: DataFrame, site_map: DataFrame) -> DataFrame:
    """``usable_versions`` of exports whose check time has been read."""
    return _billed(with_site(versions, site_map, ("building",)).where(unbillable_reason().isNull()))


def _billed(versions: DataFrame) -> DataFrame:
    return (versions.withColumn("last_name", F.lower("last_name"))
            .withColumn("first_name", F.lower("first_name"))
            .withColumn("hours", nan_to_null("all_time")))


# What worker-weeks need of a usable punch, and a report of an unusable one.
USABLE_COLUMNS = ["work_date", "building", "group_name", "employee_no", "agency", "last_name", "first_name", "hours"]
UNUSABLE_COLUMNS = ["src_file", "src_row", "all_time"]


def current_by_use(punches: DataFrame, site_map: DataFrame, latest: bool = True, unusable: list[str] = UNUSABLE_COLUMNS,
                   usable: list[str] = USABLE_COLUMNS) -> DataFrame:
    """Current punches with their ``reason`` (null when they can be billed).

    Every export is tested before the latest is picked, so that only what is
    used later is shuffled: ``usable`` of those that can be billed,
    ``unusable`` of the others; the rest is null."""
    tested = _billed(with_site(with_check_time(punches), site_map, ("building",)).withColumn("reason", unbillable_reason()))
    can = F.col("reason").isNull()
    kept = tested.select("punch_id", "exported_at", "reason", *[F.when(can, F.col(c)).alias(c) for c in usable],
                         *[F.when(~can, F.col(c)).alias(c) for c in unusable])
    return current_punches(kept, latest, ["reason", *usable, *unusable])


def usable_part(current: DataFrame) -> DataFrame:
    """Punches of ``current_by_use`` that can be billed, with their week."""
    return (current.where(F.col("reason").isNull()).select("punch_id", "exported_at", *USABLE_COLUMNS)
            .withColumn("period", week_start(F.col("work_date"))))


def usable_punches(punches: DataFrame, site_map: DataFrame, latest: bool = True) -> DataFrame:
    """Current punches that can reach a worker-week, with ``USABLE_COLUMNS``
    and their week; see ``usable_versions``."""
    return usable_part(current_by_use(punches, site_map, latest, []))
