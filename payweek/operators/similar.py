"""Join of nearly equal texts.

Two texts within ``most`` edits of each other share one of ``most + 1``
segments of the shorter or longer one, moved by ``most`` places at most (Li et
al., "PASS-JOIN: A Partition-based Method for Similarity Joins", VLDB 2011).
Both sides are therefore joined on equal segments, which Spark spreads like
any other keys, and only these candidates are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def segment_start(length: Column, number: Column, segments: int) -> Column:
    """Where a segment of a text of this length starts (from 0)."""
    return F.floor(number * length / segments).cast("int")


def similar_pairs(left: DataFrame, right: DataFrame, group: str, text: str, most: int = 2) -> DataFrame:
    """Pairs of texts of the same ``group`` at most ``most`` single-character
    insertions, deletions and replacements apart.

    Columns: ``group``, ``left``, ``right`` (the texts) and ``distance``.  Each
    pair of different texts is listed once, however often its texts occur.
    Null groups and null texts match nothing; other columns are ignored."""
    segments = most + 1
    length = F.length("text")
    known = right.select(F.col(group).alias("group"), F.col(text).alias("text")).dropna().distinct()
    numbers = F.explode(F.sequence(F.lit(0), F.lit(most))).alias("segment")
    known = known.select("group", F.col("text").alias("right"), length.alias("length"), numbers, "text")
    start = segment_start(F.col("length"), F.col("segment"), segments)
    width = segment_start(F.col("length"), F.col("segment") + 1, segments) - start
    known = known.select("group", "right", "length", "segment", F.substring("text", start + 1, width).alias("piece"))

    # A text looks for every length it could match, at every place the segment could have moved to.
    asked = left.select(F.col(group).alias("group"), F.col(text).alias("text")).dropna().distinct()
    asked = (asked.select("group", "text", F.explode(F.sequence(F.greatest(length - most, F.lit(0)), length + most)).alias("length"))
             .select("*", numbers).withColumn("width", width).withColumn("start", start)
             .withColumn("at", F.explode(F.sequence(F.greatest(F.col("start") - most, F.lit(0)), F.col("start") + most)))
             .where(F.col("at") + F.col("width") <= F.length("text"))
             .select("group", F.col("text").alias("left"), "length", "segment",
                     F.substring("text", F.col("at") + 1, F.col("width")).alias("piece")))
    # Candidates stream through the comparison; only near pairs are held to drop repeats.
    distance = F.levenshtein("left", "right", most).alias("distance")
    pairs = asked.join(known, ["group", "length", "segment", "piece"]).select("group", "left", "right", distance)
    return pairs.where(F.col("distance") >= 0).distinct().select(F.col("group").alias(group), "left", "right", "distance")
