"""Worker-week hours kept between runs, changed only where punches change.

An index, ``places``, says for every punch which export is current and where it
is placed.  Two tables are cut into units: one week and one hash bucket of badge
numbers.

* ``log``   - the newest version of every punch in a unit.  A punch that has
              moved away leaves a tombstone, so an older version cannot return.
* ``weeks`` - the hours of the unit's worker-weeks.

A batch of punches reads and rewrites only the units it touches.  They are
named in the filter of the scan, so Spark does not open the files of others,
and a batch takes no longer as weeks and batches add up.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from payweek.operators import hours as H
from payweek.operators import punches as P
from payweek.operators.partitions import only_partitions, replace_units, write_partitioned, write_whole
from payweek.scratch import RunTables
from payweek.session import path_exists

# The default suits small inputs; a large deployment passes more buckets (the
# same number for the life of the tables).
UNIT_BUCKETS = 8
UNIT = ["period", "bucket"]
UNITS = "array<struct<period: date, bucket: int>>"
#: What the log keeps of a punch, beside its unit: what hours depend on, the check time as a date.
LOG_COLUMNS = ["punch_id", *[c for c in P.BILLED_COLUMNS if c != "check_time"], "work_date", "exported_at"]
#: Hash buckets of punch_id that tables of single punches are cut into; keep it for the life of the tables.
PUNCH_BUCKETS = 32


def badge_bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("employee_no"), F.lit(buckets)).cast("int")


@dataclass
class Update:
    """New contents of the touched units, and their hours before."""
    run: RunTables
    units: DataFrame
    punches: DataFrame
    before: DataFrame
    weeks: DataFrame


class KeptWeeks:
    """The kept tables under ``root``."""

    def __init__(self, root: str, site_map: DataFrame, buckets: int = UNIT_BUCKETS):
        self.site_map, self.buckets = site_map, buckets
        self.log, self.weeks = os.path.join(root, "log"), os.path.join(root, "weekly_hours")

    def held(self, spark: SparkSession, path: str, schema, units: DataFrame) -> DataFrame:
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        return only_partitions(spark.read.schema(schema).parquet(path), units)

    def prepare(self, latest: DataFrame, run: RunTables, anew: bool = False) -> Update:
        """Work out what a batch changes; nothing is stored yet.

        ``latest`` has the newest version of each punch of the batch with its
        period and bucket, and ``units``: those that earlier versions were in.
        With ``anew`` the kept tables count as empty."""
        spark = latest.sparkSession
        anew = anew or not path_exists(spark, self.log)
        current = latest.where("period is not null").drop("units").withColumn("tombstone", F.lit(False))
        if anew:
            # Nothing is held, so the batch has the newest version of every punch.
            punches, units = current, current.select(*UNIT).distinct()
        else:
            moved = (latest.select("punch_id", "exported_at", F.struct(*UNIT).alias("now"), F.explode("units").alias("old")).where("old != now or now.period is null")
                     .select("punch_id", "exported_at", "old.*", F.lit(True).alias("tombstone")))
            entries = run.fixed(current.unionByName(moved, allowMissingColumns=True), "entries")
            units = run.fixed(entries.select(*UNIT).distinct(), "units")
            content = [c for c in entries.columns if c not in ("punch_id", *UNIT)]
            # Dealt by unit, the rows need no further shuffle to be merged and written.
            newest = (entries.unionByName(self.held(spark, self.log, entries.schema, units)).repartition(*UNIT)
                      .groupBy("punch_id", *UNIT).agg(F.max_by(F.struct(*content), F.col("exported_at")).alias("row"))
                      .select("punch_id", "row.*", *UNIT))
            punches = run.fixed(newest, "punches")
        usable = P.usable_dated(punches.where(~F.col("tombstone")).withColumn("valid", F.lit(True)), self.site_map)
        weeks = run.fixed(H.west_weekly_hours(usable).withColumn("bucket", badge_bucket(self.buckets)), "weeks")
        before = weeks.limit(0) if anew else self.held(spark, self.weeks, weeks.schema, units).where("employee_no is not null")
        return Update(run, units, punches, run.fixed(before, "before"), weeks)

    def store(self, update: Update, anew: bool = False) -> None:
        """Write the touched units.  Storing an update twice changes nothing."""
        if anew:
            write_whole(update.punches, self.log, UNIT, dealt=True)
            write_whole(update.weeks, self.weeks, UNIT)
        else:
            write_partitioned(update.punches, self.log, UNIT, dealt=True)
            replace_units(update.weeks, update.units, self.weeks)
        update.run.drop("entries", "units", "punches", "before", "weeks")


def dated_batch(punches: DataFrame, run: RunTables, buckets: int, apart: F.Column | None = None) -> DataFrame:
    """Newest version of each punch of a batch with its work date and unit,
    written once.  ``apart`` is the column of ``current_punches``; it may use
    the work date."""
    dated, columns = P.with_check_time(punches), [*LOG_COLUMNS, "period"]
    if apart is None:
        current = P.current_punches(dated, columns=columns)
    else:
        current = P.current_punches(dated.withColumn("apart", apart), columns=columns, apart="apart")
    id_bucket = F.pmod(F.xxhash64("punch_id"), F.lit(PUNCH_BUCKETS)).cast("int")
    parsed = current.withColumn("bucket", badge_bucket(buckets)).withColumn("id_bucket", id_bucket)
    # A first batch is stored as it is: dealt by unit, and its index from the same large splits.
    return run.fixed(parsed.repartition(*UNIT), "batch")


def placed_punches(punches: DataFrame, places_path: str, run: RunTables, buckets: int, anew: bool = False) -> tuple[DataFrame, DataFrame]:
    """``placed_batch`` of punches as they were exported."""
    return placed_batch(dated_batch(punches, run, buckets), places_path, run, anew)


def placed_batch(batch: DataFrame, places_path: str, run: RunTables, anew: bool = False) -> tuple[DataFrame, DataFrame]:
    """Newest version of each punch of a batch with the unit it was in before,
    and the batch's new rows of the kept index under ``places_path``.

    The index is cut into hash buckets of punch_id, so finding the earlier
    places of a few punches reads a few of them."""
    spark = batch.sparkSession
    place = batch.select("punch_id", "exported_at", *UNIT, "id_bucket")
    if anew or not path_exists(spark, places_path):
        return batch.drop("id_bucket").withColumn("units", F.array().cast(UNITS)), place
    held = only_partitions(spark.read.schema(place.schema).parquet(places_path), batch.select("id_bucket"))
    earlier = held.select("punch_id", F.col("exported_at").alias("before"), F.struct(*UNIT).alias("old"))
    newer = batch.join(earlier, "punch_id", "left").where("before is null or exported_at > before")
    units = F.filter(F.array("old"), lambda x: x["period"].isNotNull()).cast(UNITS).alias("units")
    latest = newer.select(*LOG_COLUMNS, *UNIT, units)
    # Dealt by bucket, the index needs no further shuffle to be merged and written.
    places = held.unionByName(place).repartition("id_bucket").groupBy("punch_id", "id_bucket").agg(
        F.max_by(F.struct("exported_at", *UNIT), F.col("exported_at")).alias("row")).select("punch_id", "row.*", "id_bucket")
    return latest, run.fixed(places, "new-places")
