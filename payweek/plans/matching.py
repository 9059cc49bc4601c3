"""Rate entries that unpriced timesheet lines most likely belong to.

A line whose name finds no rate entry is billed without a price.  Most of
these names are only typed differently, so the nearest entries of the same
building are suggested for a person to confirm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from payweek.functions.text import plain_name
from payweek.operators.pricing import join_rates_by_name, rate_entries, timesheet_lines
from payweek.operators.similar import similar_pairs
from payweek.sources.tables import PayrollTables

MOST_EDITS = 2


def with_plain_name(rows: DataFrame, key: str) -> DataFrame:
    """Rows that can be compared: with a building and at least one letter or digit in their name."""
    return (rows.where("building is not null").select(key, "building", plain_name(F.col("full_name")).alias("plain"))
            .where("plain != ''"))


def rate_match_suggestions(timesheets: DataFrame, rate_card: DataFrame, most: int = MOST_EDITS) -> DataFrame:
    """For each line without a rate entry, the entries of its building whose
    plain names are nearest, at most ``most`` edits away: line_id, rate_id,
    building, distance.  Ties are all listed; lines with none that near are
    absent.  Names are compared once each, not once a line."""
    entries = rate_entries(rate_card)
    unpriced = (join_rates_by_name(timesheet_lines(timesheets), entries, []).where("r_rate_id is null")
                .select("line_id", "building", "full_name"))
    lines, rates = with_plain_name(unpriced, "line_id"), with_plain_name(entries, "rate_id")
    pairs = similar_pairs(lines, rates, "building", "plain", most)
    nearest = pairs.groupBy("building", "left").agg(F.min("distance").alias("distance"))
    best = pairs.join(nearest, ["building", "left", "distance"])
    return (lines.join(best.withColumnRenamed("left", "plain"), ["building", "plain"]).drop("plain")
            .join(rates.withColumnRenamed("plain", "right"), ["building", "right"])
            .select("line_id", "rate_id", "building", "distance"))


def run_rate_match_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suggested rate entries for the unpriced east timesheet lines."""
    t = PayrollTables(spark, base_dir)
    return rate_match_suggestions(t.timesheets, t.rate_card)
