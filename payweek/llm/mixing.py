"""Mixing sources to target weights by Sainte-Lague apportionment.

A source's target is counted in blocks of equal words.  Blocks go to the
sources one at a time, each to the highest quotient target / (2 * blocks held
+ 1), which gives every source a whole number of blocks.  ``shard_quotas`` can
deal them evenly to shards; the mix itself has none.  A source's documents
stand in a seeded order; its blocks are consecutive words of that order, and it starts again
from the front when its quota is larger than the source.

All steps are DataFrame operations.  Texts are only measured where they are
read; sizes are summed per source and hash bucket before anything is ordered,
so a source that holds most documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all words by weight.  No target exceeds ``most`` times its
    source; what is cut off is shared among the others the same way."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    limit = F.lit(most) * F.col("source_size")
    # Sources reach their limits in the order of limit per weight.  While the
    # first k stand at theirs, the rest share the remainder at one level.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = (sizes.withColumn("weight", weight).withColumn("level", (F.lit(share) * total - full) / open_weight)
              .withColumn("holds", F.col("level") * F.col("weight") <= limit))
    level = F.min(F.when(F.col("holds"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(Window.partitionBy())
    return (levels.withColumn("level", level["level"])
            .withColumn("target", F.coalesce(F.least(F.col("level") * F.col("weight"), limit), limit))
            .select("source", "source_size", "target"))


def block_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add ``blocks``, each source's whole number of blocks by Sainte-Lague.

    Only the last few blocks of a source can be contested: with n sources its
    count differs from target / block_words by at most its share of 1.5 n,
    plus 1.  So about 3 n quotients are ranked, however many blocks there are."""
    every = Window.partitionBy()
    total, sources = F.sum("target").over(every), F.count("*").over(every)
    even = F.col("target") / block_words
    around = F.when(total > 0, F.ceil(1.5 * sources * F.col("target") / total)).otherwise(0) + 2
    sure = F.greatest(F.lit(0), F.floor(even) - around).cast("long")
    ranged = (targets.withColumn("seats", F.round(total / block_words).cast("long")).withColumn("sure", sure)
              .withColumn("last", (F.ceil(even) + around).cast("long")))
    ranged = ranged.withColumn("contested", F.col("seats") - F.sum("sure").over(every))
    quotients = ranged.select("*", F.explode(F.sequence("sure", "last")).alias("held")).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc(F.col("target") / (2 * F.col("held") + 1)),
                                                   F.col("source").asc_nulls_last(), "held")))
    won = F.sum((F.col("rank") <= F.col("contested")).cast("long"))
    return (quotients.groupBy("source", "source_size", "target", "sure").agg(won.alias("won"))
            .select("source", "source_size", "target", (F.col("sure") + F.col("won")).alias("blocks")))


def shard_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """Deal each source's blocks evenly to ``shards``: (source, shard, first_block, blocks)."""
    first = lambda shard: F.floor(shard * F.col("blocks") / shards).cast("long")
    return (quotas.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
            .select("source", "shard", first(F.col("shard")).alias("first_block"),
                    (first(F.col("shard") + 1) - first(F.col("shard"))).alias("blocks")))


def mix_sources(docs: DataFrame, block_words: int = 64, seed: int = 17, **targets) -> DataFrame:
    """What the mix takes of every document (doc_id, text, source; other
    columns are ignored): doc_id, size, source, source_size, target, taken
    and ``copies``, how often the document's first word is taken.

    ``taken`` counts words, repeats included.  A null text has size 0 and
    gives nothing.  Repeated rows count as documents of their own.  The same
    rows and seed give the same mix, in whatever order they are read."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        F.xxhash64("doc_id", F.lit(seed)).alias("order"))
    sized = sized.withColumn("bucket", F.shiftrightunsigned("order", 52))
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    quotas = block_quotas(source_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")),
                                         **targets), block_words)
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    placed = buckets.select("source", "bucket", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("from"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    placed = placed.join(quotas, same(placed, quotas)).drop(quotas["source"])
    inside = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    lined = sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    lined = lined.join(placed, same(lined, placed) & (lined["bucket"] == placed["bucket"])).drop(placed["source"], placed["bucket"])
    start, words = F.col("from") + F.col("inside"), F.least(F.col("blocks") * block_words, 2 * F.col("source_size"))
    rounds = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    rest = words - rounds * F.col("source_size")
    return (lined.withColumn("taken", (F.col("size") * rounds + F.greatest(F.lit(0), F.least(F.col("size"), rest - start))).cast("long"))
            .withColumn("copies", F.when(F.col("size") > 0, rounds + (start < rest).cast("int")).otherwise(0).cast("int"))
            .select("doc_id", "size", "source", "source_size", "target", "taken", "copies"))
