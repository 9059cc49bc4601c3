"""Worker identity clusters: badge numbers and name keys that refer to the
same worker, linked through punches and rate entries, transitively.

The nodes are badges and name keys; a punch links its badge to its name key
(first name followed by last name), a rate entry links its badge to its
full-name key.  Components come from the distributed large-star/small-star
rounds; each node's cluster is the smallest badge number of its component
(null for names never seen with a badge).  Namesakes merge badges, which is
what makes the report useful for spotting shared or re-used identities.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from payweek.functions.text import name_key, name_key_from_parts
from payweek.operators.graph import connected_components
from payweek.session import state_dir
from payweek.sources.tables import PayrollTables


def identity_links(punches: DataFrame, rate_card: DataFrame) -> DataFrame:
    """(badge, name) pairs, either side possibly null, from punches and the
    rate card."""
    from_punches = punches.select(
        F.col("employee_no").alias("badge"),
        name_key_from_parts(F.col("first_name"), F.col("last_name")).alias("name"))
    from_rates = rate_card.select(F.col("employee_no").alias("badge"),
                                  name_key(F.col("full_name")).alias("name"))
    return from_punches.unionByName(from_rates).distinct()


def identity_clusters(links: DataFrame) -> DataFrame:
    """One row per badge or name node with the smallest badge number of its
    connected component."""
    spark = links.sparkSession
    run = os.path.join(state_dir(spark), "identity", uuid.uuid4().hex)
    nodes = (links.where(F.col("badge").isNotNull())
             .select(F.lit("badge").alias("kind"), F.col("badge").cast("string").alias("node"),
                     F.col("badge"))
             .unionByName(links.where(F.col("name").isNotNull())
                          .select(F.lit("name").alias("kind"), F.col("name").alias("node"),
                                  F.lit(None).cast("long").alias("badge")))
             .distinct()
             .withColumn("id", F.monotonically_increasing_id()))
    # Ids are fixed by writing the node table once.
    nodes.write.parquet(os.path.join(run, "nodes"))
    nodes = spark.read.parquet(os.path.join(run, "nodes"))
    badge_ids = nodes.where(F.col("kind") == "badge").select(F.col("node").alias("b"),
                                                             F.col("id").alias("u"))
    name_ids = nodes.where(F.col("kind") == "name").select(F.col("node").alias("n"),
                                                           F.col("id").alias("v"))
    edges = (links.where(F.col("badge").isNotNull() & F.col("name").isNotNull())
             .select(F.col("badge").cast("string").alias("b"), F.col("name").alias("n"))
             .join(badge_ids, "b").join(name_ids, "n").select("u", "v"))
    labels = connected_components(edges)
    labelled = (nodes.join(labels, nodes["id"] == labels["node"], "left")
                .select("kind", nodes["node"], "badge",
                        F.coalesce("label", "id").alias("label")))
    smallest = labelled.groupBy("label").agg(F.min("badge").alias("cluster"))
    return labelled.join(smallest, "label").select("kind", "node", "cluster")


def run_worker_identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    t = PayrollTables(spark, base_dir)
    return identity_clusters(identity_links(t.punches, t.rate_card))
