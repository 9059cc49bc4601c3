"""Merkle manifest of a dataset: one digest for all rows, and proofs of single rows.

Every row is a leaf.  The leaves of one source form a tree in which 16
consecutive nodes have one parent, and the roots of these trees form a further
tree in the same way.  What is stored is content-addressed: a digest and the
digests of its children.

A proof descends from the root.  The hexadecimal digits of a leaf's rank name
the child to follow at each level; the other children are collected.  Leaves
that share the first digits travel as one row until their digits part, so the
root is read once, not once a leaf.  Reversed, the collected digests lead from
the leaf up to the root again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from payweek.scratch import RunTables

#: Children of a node: one hexadecimal digit of the rank.
DIGIT_BITS = 4
POSITION_BITS = 33  # of monotonically_increasing_id; the others number the partition
PATH = "array<struct<before: string, after: string>>"


def field(value: Column) -> Column:
    """Unmistakable text of a value: ``-`` for null, else its length in bytes, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    return F.sha2(F.concat(*[field(x) for x in values]), 256)


def ranked(rows: DataFrame, by: str, order: list[str], run: RunTables, name: str) -> DataFrame:
    """Add each row's ``rank`` (from 0) in its ``by`` group, in ``order`` (nulls
    first), and the group's ``size``.  Rows are sorted over all tasks, so a
    large group fills many; only its count in each of them is shared."""
    keys = [F.col(x).asc_nulls_first() for x in (by, *order)]
    tagged = run.fixed(rows.orderBy(*keys).withColumn("place", F.monotonically_increasing_id()), name)
    tagged = tagged.withColumn("part", F.shiftright("place", POSITION_BITS))
    group = Window.partitionBy(by)
    before = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = tagged.groupBy(by, "part").agg(F.count("*").alias("n"), F.min("place").alias("first")).select(
        F.col(by).alias("group"), F.col("part").alias("block"), (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(group).alias("size"))
    numbered = (tagged.join(blocks, F.col(by).eqNullSafe(F.col("group")) & (F.col("part") == F.col("block")))
                .withColumn("rank", F.col("place") + F.col("shift")).drop("place", "part", "group", "block", "shift"))
    numbered = run.fixed(numbered, f"{name}-ranked")
    run.drop(name)
    return numbered


def height(size: Column) -> Column:
    """Levels above the leaves: the hexadecimal digits of the last rank."""
    return F.when(size > 1, F.length(F.hex(size - 1))).otherwise(0)


def hashed_up(leaves: DataFrame, run: RunTables, name: str) -> tuple[list[DataFrame], DataFrame]:
    """Node records (digest, children) by height, and each tree's root: tree, digest, height.

    ``leaves`` has tree, rank, size and digest."""
    level = leaves.select("tree", "rank", "size", "digest")
    most = level.agg(F.max("size")).first()[0] or 0
    roots, levels = level.where("size = 1").select("tree", "digest", F.lit(0).alias("height")), []
    while most > 1:
        runs = level.where("size > 1").groupBy("tree", F.shiftright("rank", DIGIT_BITS).alias("rank")).agg(
            F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children"),
            (F.shiftright(F.max("size") - 1, DIGIT_BITS) + 1).alias("size"))
        level = run.fixed(runs.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), f"{name}-{len(levels) + 1}")
        levels.append(level.select("digest", "children"))
        roots = roots.unionByName(level.where("size = 1").select("tree", "digest", F.lit(len(levels)).alias("height")))
        most = ((most - 1) >> DIGIT_BITS) + 1
    return levels, roots


def descended(roots: DataFrame, levels: list[DataFrame], wanted: DataFrame, run: RunTables, name: str) -> DataFrame:
    """Walk from each tree's root to the wanted leaves.

    ``roots`` has tree, digest, height and ``path``, what was collected above
    them; ``wanted`` has tree, rank, size and ``leaf``, a struct to return.
    Gives leaf, digest, ``top`` (the tree's root) and path."""
    digit = lambda rank: F.col(rank).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int").alias("digit")
    parent = F.shiftright("rank", DIGIT_BITS).alias("rank")
    grouped = wanted.where("size > 1").groupBy("tree", parent).agg(F.collect_list(F.struct(digit("rank"), "leaf")).alias("requests"))
    requests = [run.fixed(grouped, name)]
    for _ in levels[1:]:
        requests.append(requests[-1].groupBy("tree", parent).agg(F.collect_list(F.struct(digit("rank"))).alias("requests")))
    starts = roots.withColumn("top", F.col("digest")).withColumn("rank", F.lit(0).cast("long"))
    found = (starts.where("height = 0").drop("rank").join(wanted.where("size = 1").select("tree", "leaf"), "tree")
             .select("leaf", "digest", "top", "path"))
    here = None
    for level in range(len(levels), 0, -1):
        entering = starts.where(F.col("height") == level).drop("height")
        here = entering if here is None else here.unionByName(entering)
        children, i = F.col("children"), F.col("request.digit")
        siblings = F.struct(F.array_join(F.slice("children", F.lit(1), i), "").alias("before"),
                            F.array_join(F.slice("children", i + 2, F.size("children")), "").alias("after"))
        here = (here.join(levels[level - 1].dropDuplicates(["digest"]), "digest").join(requests[level - 1], ["tree", "rank"])
                .withColumn("request", F.explode("requests"))
                .select("tree", (F.shiftleft("rank", DIGIT_BITS) + i).alias("rank"), children[i].alias("digest"), "top",
                        F.array_append("path", siblings).alias("path"), *(["request.leaf"] if level == 1 else [])))
    return found if here is None else found.unionByName(here.select("leaf", "digest", "top", "path"))


@dataclass
class Manifest:
    """``root`` (null without rows) stands for the whole dataset.  ``sources``
    and ``rows`` hold the leaves of the upper and the lower trees."""
    root: str | None
    sources: DataFrame
    source_levels: list[DataFrame]
    rows: DataFrame
    row_levels: list[DataFrame]


def build_manifest(leaves: DataFrame, run: RunTables) -> Manifest:
    """Manifest of ``leaves``: source, doc_id, digest and any columns to keep.

    Sources are ordered by their bytes, the null source first; leaves by
    doc_id, null first, then by digest.  Repeated rows are leaves of their own."""
    leaves = run.fixed(leaves, "leaves")
    rows = ranked(leaves, "source", ["doc_id", "digest"], run, "ordered").withColumn("tree", field(F.col("source")))
    run.drop("leaves")
    row_levels, subroots = hashed_up(rows, run, "rows")
    named = rows.where("rank = 0").select("source", "tree").join(subroots, "tree").withColumn("all", F.lit(""))
    sources = ranked(named, "all", ["source"], run, "sources").withColumnsRenamed({"tree": "branch", "all": "tree"})
    source_levels, top = hashed_up(sources, run, "sources")
    root = top.first()
    return Manifest(root and root["digest"], sources, source_levels, rows, row_levels)


def proofs(manifest: Manifest, run: RunTables, requested: DataFrame | None = None) -> DataFrame:
    """Path of every requested leaf (``manifest.rows`` or some of them; by
    default all) from the leaf up to the root: leaf (its row), subroot, and
    ``path``: at each level, the digests before and after its own, joined.  ``run``
    holds the tables written on the way; take a new one for each call."""
    requested = manifest.rows if requested is None else requested
    top = manifest.sources.select("tree", "rank", "size", F.struct("branch", "height").alias("leaf"))
    start = manifest.sources.limit(1).select(
        "tree", F.lit(manifest.root).alias("digest"), height(F.col("size")).alias("height"), F.array().cast(PATH).alias("path"))
    branches = run.fixed(descended(start, manifest.source_levels, top, run, "source-requests").select(
        F.col("leaf.branch").alias("tree"), "digest", F.col("leaf.height").alias("height"), "path"), "branches")
    content = [x for x in requested.columns if x not in ("tree", "rank", "size")]
    wanted = requested.select("tree", "rank", "size", F.struct(*content).alias("leaf"))
    found = descended(branches, manifest.row_levels, wanted, run, "row-requests")
    return found.select("leaf", F.col("top").alias("subroot"), F.reverse("path").alias("path"))


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf digest leads to along its path."""
    return F.aggregate(path, digest, lambda own, x: F.sha2(F.concat(x["before"], own, x["after"]), 256))


def siblings_digest(path: Column) -> Column:
    """One digest for all siblings on a path, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x["before"], x["after"])), ""), 256)
