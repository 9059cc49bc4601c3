"""Connected components of an undirected graph held as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014): each round is a min
aggregate per node and a join back to the edges, so a node with millions of
neighbours is an aggregate with partial aggregation and a skewed join that
AQE splits, never a list gathered in one task.  The number of rounds grows
with the logarithm of the node count.  Every round's edges are written to a
table in the shared state folder, which fixes them and cuts the lineage, so
a lost executor costs one round's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from payweek.scratch import RunTables


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest node of u's
    closed neighbourhood."""
    sym = _symmetric(edges)
    least = sym.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (sym.where(F.col("v") > F.col("u")).join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")))


def small_star(edges: DataFrame) -> DataFrame:
    """Link u and every neighbour not larger than u to the smallest of them."""
    hi, lo = F.greatest("u", "v"), F.least("u", "v")
    oriented = edges.select(hi.alias("u"), lo.alias("v")).distinct()
    least = oriented.groupBy("u").agg(F.min("v").alias("m"))
    joined = oriented.join(least, "u")
    return (joined.select(F.col("v").alias("u"), "m")
            .unionByName(joined.select("u", "m"))
            .where(F.col("u") != F.col("m"))
            .select("u", F.col("m").alias("v")))


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the edges; equal edge sets have equal ones."""
    digest = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(digest)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has long columns u and v (one row per link, either
    direction).  Returns one row per node on any edge with ``label``, the
    smallest node of its component.  A node linked only to itself is its own
    component."""
    run = RunTables(edges.sparkSession, "components")
    links = run.fixed(edges.select("u", "v").distinct(), "links")
    current, state, step = links.where("u != v"), None, 0
    while state != (state := _fingerprint(current)) and state[0]:
        step += 1
        current = run.fixed(small_star(large_star(current).distinct()).distinct(), f"round-{step}")
        run.drop(f"round-{step - 1}")
    # Converged edges form stars: each node links to its component's minimum.
    alone = links.where("u = v").select(F.col("u").alias("node"), F.col("v").alias("label"))
    stars = current.select(F.col("u").alias("node"), F.col("v").alias("label"))
    centres = current.select(F.col("v").alias("node"), F.col("v").alias("label"))
    labels = stars.unionByName(centres).unionByName(alone).groupBy("node").agg(F.min("label").alias("label"))
    result = run.fixed(labels, "labels")
    run.drop("links", f"round-{step}")
    return result
