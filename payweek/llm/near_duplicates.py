"""N-gram Jaccard join: groups of texts whose word shingles largely agree.

Two documents link when their sets of distinct shingles have a Jaccard
similarity of at least ``min_percent``.  The links are found exactly, by
T-occurrence search on inverted lists (Li, Lu and Lu, "Efficient Merging and
Filtering Algorithms for Approximate String Searches", ICDE 2008):

1. Texts with equal sets form one class; only classes are searched.
2. A shuffle by shingle keeps those held by two classes or more.  A class can
   link only if enough of its shingles are shared, which drops most texts.
3. Two linked classes share one of their rarest shingles (those that remain
   when the number of occurrences they need is taken off).  Each such list of
   classes goes to the group of its smallest class.
4. In a group, classes are compared with that smallest one first; the others
   merge their short inverted lists on a heap and probe the long ones by
   binary search (DivideSkip), leaving out classes already connected.

Very common shingles never form a list in one task: a bounded table of the
most frequent ones, counted over all texts, marks them as shared at once and
puts them last in the rarity order.  Any such table gives the same links.
Groups above ``group_shingles`` are split; the classes of a part that did not
link to the group's smallest one are then searched in the other parts too.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from payweek.llm.wordhash import mix, parts_for, shingle_sets
from payweek.operators.graph import connected_components
from payweek.scratch import RunTables

#: Length of the table of frequent shingles: at most this many 8-byte hashes are broadcast.
FREQUENT = 1 << 16
#: Share of a block's texts from which it reports a shingle as frequent.
FREQUENT_SHARE = 0.01
#: Shingles that a worker holds before it passes a block of texts on.
BLOCK = 1_000_000
#: Rank of the frequent shingles: after all others.
LAST = 2**31 - 1
#: Shingles of one part of a group, 8 bytes each.
GROUP_SHINGLES = 4_000_000


def needed(size, min_percent: int):
    """Fewest shingles that sets of this size share with any set they link to."""
    return -(-size * min_percent // 100)


def set_class(shingles: np.ndarray) -> int:
    """One hash for a whole set; equal sets have equal hashes."""
    total = mix(shingles.view(np.uint64)).sum(dtype=np.uint64, keepdims=True)
    return int(mix(total + np.uint64(len(shingles))).view(np.int64)[0])


def counted(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array and how often each occurs."""
    if not len(sorted_values):
        return sorted_values, np.zeros(0, np.int64)
    at = np.flatnonzero(np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]]))
    return sorted_values[at], np.diff(np.append(at, len(sorted_values)))


def blocks(column: pa.Array, words: int) -> Iterator[tuple[list[int], list[int | None], dict[int, np.ndarray]]]:
    """Set sizes, classes and distinct sets of consecutive texts."""
    sizes, classes, sets, waiting = [], [], {}, 0
    for _, own in shingle_sets(column, words):
        sizes.append(len(own))
        classes.append(set_class(own) if len(own) else None)
        if len(own) and classes[-1] not in sets:
            sets[classes[-1]] = own
            waiting += len(own)
        if waiting > BLOCK:
            yield sizes, classes, sets
            sizes, classes, sets, waiting = [], [], {}, 0
    yield sizes, classes, sets


def summaries(words: int):
    """Rows (doc_id, n_shingles, class, false) of the documents, and rows
    (null, texts, shingle, true) of the shingles frequent in a block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sizes, classes, sets in blocks(batch.column(1), words):
                held, texts = counted(np.sort(np.concatenate([np.zeros(0, np.int64), *sets.values()])))
                often = texts >= max(20, FREQUENT_SHARE * len(sets))
                ids = batch.column(0).slice(at, len(sizes))
                at += len(sizes)
                yield pa.record_batch({
                    "doc_id": pa.concat_arrays([ids, pa.nulls(int(often.sum()), ids.type)]),
                    "n_shingles": pa.array(np.concatenate([np.array(sizes, np.int64), texts[often]])),
                    "class": pa.array([*classes, *held[often].tolist()], pa.int64()),
                    "frequent": np.arange(len(sizes) + int(often.sum())) >= len(sizes)})
    return run


def packed(part: np.ndarray, parts: int, classes: np.ndarray, sizes: np.ndarray, hashes: np.ndarray,
           ranks: np.ndarray) -> pa.RecordBatch:
    """One row per part with its shingles as packed arrays, so that thousands
    travel as one row.  A class's shingles must stand together."""
    order = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")
    part, classes, sizes, hashes, ranks = (x[order] for x in (part, classes, sizes, hashes, ranks))
    bounds = np.searchsorted(part, np.arange(parts + 1))
    rows = []
    for i in np.flatnonzero(np.diff(bounds)):
        own = slice(bounds[i], bounds[i + 1])
        names, counts = counted(classes[own])
        first = np.cumsum(counts) - counts
        rows.append((int(i), names.tobytes(), counts.astype(np.int32).tobytes(),
                     sizes[own][first].astype(np.int32).tobytes(), hashes[own].tobytes(),
                     ranks[own].astype(np.int32).tobytes() if ranks[own].any() else b""))
    columns = list(zip(*rows)) or [[]] * 6
    return pa.record_batch([pa.array(columns[0], pa.int32()), *(pa.array(x, pa.binary()) for x in columns[1:])],
                           names=["part", "classes", "counts", "sizes", "hashes", "ranks"])


PACKED = "part int, classes binary, counts binary, sizes binary, hashes binary, ranks binary"


def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class, set size, hash and rank of every shingle in packed rows."""
    found = [[np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]]
    for row in table.to_batches():
        for classes, counts, sizes, hashes, ranks in zip(*(row.column(c) for c in (1, 2, 3, 4, 5))):
            counts = np.frombuffer(counts.as_buffer(), np.int32)
            hashes = np.frombuffer(hashes.as_buffer(), np.int64)
            found[0].append(np.repeat(np.frombuffer(classes.as_buffer(), np.int64), counts))
            found[1].append(np.repeat(np.frombuffer(sizes.as_buffer(), np.int32), counts))
            found[2].append(hashes)
            found[3].append(np.frombuffer(ranks.as_buffer(), np.int32) if len(ranks.as_buffer())
                            else np.zeros(len(hashes), np.int32))
    return tuple(np.concatenate(x) for x in found)


def by_shingle(words: int, parts: int, frequent: np.ndarray):
    """Pack the texts' shingles by hash part.  Frequent ones are spread by
    class instead: nothing needs to be counted for them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, sets in blocks(batch.column(0), words):
                if sets:
                    yield block(sets)

    def block(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(x) for x in sets.values()])
        classes, hashes = np.repeat(np.array(list(sets), np.int64), sizes), np.concatenate(list(sets.values()))
        often = np.isin(hashes, frequent)
        return packed(np.where(often, classes, hashes) % parts, parts, classes, np.repeat(sizes, sizes), hashes,
                      np.where(often, LAST, 0))
    return run


def shared_shingles(parts: int):
    """Keep the shingles of a part that two classes or more hold, ranked by
    how many do, and pack them by class."""
    def run(table: pa.Table) -> pa.Table:
        classes, sizes, hashes, ranks = unpacked(table)
        common = ranks > 0
        order = np.argsort(hashes)
        order = order[~common[order]]
        _, times = counted(hashes[order])
        order = order[np.repeat(times > 1, times)]
        order = order[np.lexsort([classes[order], hashes[order]])]
        c, h = classes[order], hashes[order]
        order = order[np.concatenate([[True], (c[1:] != c[:-1]) | (h[1:] != h[:-1])])[:len(order)]]
        _, times = counted(hashes[order])
        times = np.repeat(times, times)
        keep = np.concatenate([order[times > 1], np.flatnonzero(common)])
        ranks = np.concatenate([times[times > 1], ranks[common]])
        order = np.argsort(classes[keep], kind="stable")
        keep, ranks = keep[order], ranks[order]
        return pa.Table.from_batches([packed((classes[keep] >> 20) % parts, parts, classes[keep], sizes[keep],
                                             hashes[keep], ranks)])
    return run


def linkable_classes(min_percent: int):
    """Classes with enough shared shingles to link, rarest shingle first, and
    how many of the rarest a linked class must meet at least one of."""
    def run(table: pa.Table) -> pa.Table:
        classes, sizes, hashes, ranks = unpacked(table)
        order = np.lexsort([hashes, ranks, classes])
        classes, sizes, hashes = classes[order], sizes[order], hashes[order]
        new = np.concatenate([[True], (classes[1:] != classes[:-1]) | (hashes[1:] != hashes[:-1])])[:len(classes)]
        classes, sizes, hashes = classes[new], sizes[new], hashes[new]
        names, counts = counted(classes)
        first = np.cumsum(counts) - counts
        size = sizes[first].astype(np.int64)
        rarest = counts - needed(size, min_percent) + 1
        kept = np.flatnonzero(rarest > 0)
        return pa.table({"class": names[kept], "size": size[kept], "rarest": rarest[kept].astype(np.int32),
                         "shingles": pa.array([hashes[first[i]:first[i] + counts[i]] for i in kept],
                                              pa.list_(pa.int64()))})
    return run


def linked(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int, min_percent: int) -> bool:
    """Whether two sorted sets reach the similarity; the sizes count shingles held by one class only, too."""
    if 100 * min(size_a, size_b) < min_percent * max(size_a, size_b):
        return False
    at = np.searchsorted(b, a)
    both = int((b[np.minimum(at, len(b) - 1)] == a).sum()) if len(b) else 0
    return 100 * both >= min_percent * (size_a + size_b - both)


class Group:
    """Shingle sets of one group, joined step by step into components."""

    def __init__(self, names: list[int], sizes: list[int], sets: list[np.ndarray], min_percent: int):
        self.names, self.sizes, self.min_percent = names, sizes, min_percent
        self.sets = [np.sort(x) for x in sets]
        self.component = np.arange(len(names))
        self.members = [[i] for i in range(len(names))]
        self.links: list[tuple[int, int]] = []

    @cached_property
    def inverted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Shingles, where each one's list starts, and the lists: positions of the sets that hold it."""
        hashes = np.concatenate(self.sets)
        order = np.argsort(hashes, kind="stable")
        owners = np.repeat(np.arange(len(self.sets)), [len(x) for x in self.sets])[order]
        keys, counts = counted(hashes[order])
        return keys, np.append(0, np.cumsum(counts)), owners

    def compare(self, i: int, j: int) -> None:
        if self.component[i] != self.component[j] and linked(self.sets[i], self.sets[j], self.sizes[i], self.sizes[j],
                                                             self.min_percent):
            self.links.append((self.names[i], self.names[j]))
            # The smaller component takes the larger one's label.
            small, large = sorted((self.component[i], self.component[j]), key=lambda x: len(self.members[x]))
            self.component[self.members[small]] = large
            self.members[large] += self.members[small]
            self.members[small] = []

    def search(self, i: int) -> None:
        """DivideSkip: a linked set is on at least ``least`` of this set's
        inverted lists, so on one of the short ones when the ``least - 1``
        longest are set apart.  The short lists meet on a heap; the long ones
        are probed by binary search, all at once, for each set found."""
        keys, starts, owners = self.inverted
        at = np.searchsorted(keys, self.sets[i])
        lengths = starts[at + 1] - starts[at]
        short = at[np.argsort(lengths, kind="stable")][:len(at) - needed(self.sizes[i], self.min_percent) + 1]
        lists = (owners[starts[k]:starts[k + 1]] for k in short if starts[k + 1] - starts[k] > 1)
        foreign = (x[self.component[x] != self.component[i]].tolist() for x in lists)
        for j, _ in groupby(heapq.merge(*foreign)):
            self.compare(i, j)


def group_links(min_percent: int):
    """Links inside one part of a group.  ``asks`` marks classes to search for;
    where the part holds only some of the group, the result also names (with a
    null partner) the classes that did not join its leader."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("size", "ascending"), ("class", "ascending")])
        names, leader = rows["class"].to_pylist(), rows["leader"][0].as_py()
        sets = [x.values.to_numpy() for x in rows["shingles"]]
        group = Group(names, rows["size"].to_pylist(), sets, min_percent)
        centre = names.index(leader)
        for i in range(len(names)):
            group.compare(i, centre)
        asks = rows["asks"].to_pylist()
        outside = [i for i in range(len(names)) if group.component[i] != group.component[centre]]
        for i in outside:
            if asks[i]:
                group.search(i)
        left = [(names[i], None) for i in outside] if rows["parts"][0].as_py() > 1 else []
        pairs = list(zip(*group.links, *left)) or [[], []]
        return pa.table({"leader": pa.array([leader] * len(pairs[0]), pa.int64()),
                         "u": pa.array(pairs[0], pa.int64()), "v": pa.array(pairs[1], pa.int64())})
    return run


def near_duplicate_groups(docs: DataFrame, words: int = 5, min_percent: int = 75,
                          group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """For each row of ``docs`` (doc_id, text; other columns are ignored) its
    ``n_shingles`` and ``component_id``, the smallest doc_id that links reach.

    A text shorter than ``words`` words is one shingle; one that is null or
    has no word has none and links with nothing, so it is its own component.
    Repeated rows come back repeated.  An empty table gives an empty result."""
    spark = docs.sparkSession
    run = RunTables(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = parts_for(texts)
    summary = run.fixed(texts.mapInArrow(summaries(words), "doc_id long, n_shingles long, class long, frequent boolean"), "summary")
    documents = summary.where("not frequent")
    frequent = (summary.where("frequent").groupBy("class").agg(F.sum("n_shingles").alias("texts"))
                .orderBy(F.desc("texts"), "class").limit(FREQUENT))
    frequent = np.array([x["class"] for x in frequent.collect()], np.int64)

    by_part = texts.select("text").mapInArrow(by_shingle(words, parts, frequent), PACKED)
    shared = by_part.repartitionById(parts, F.col("part")).groupBy("part").applyInArrow(shared_shingles(parts), PACKED)
    sets = run.fixed(shared.repartitionById(parts, F.col("part")).groupBy("part").applyInArrow(
        linkable_classes(min_percent), "class long, size long, rarest int, shingles array<long>"), "sets")

    lists = sets.select("class", "size", F.explode(F.slice("shingles", 1, F.col("rarest"))).alias("shingle"))
    leaders = (lists.groupBy("shingle").agg(F.min("class").alias("leader"), F.count("*").alias("held"))
               .where("held > 1").drop("held"))
    members = run.fixed(lists.join(leaders, "shingle").select("leader", "class", "size").distinct(), "members")
    sized = members.groupBy("leader").agg(F.ceil(F.sum("size") / group_shingles).cast("int").alias("parts"))
    members = members.join(sized, "leader").withColumn("place", F.pmod(F.xxhash64("class"), "parts"))

    def linked_in(placed: DataFrame) -> DataFrame:
        """Search part ``place`` for the classes that ask from part ``home``; the group's leader is in each."""
        own = placed.where("class != leader").select("leader", "parts", "place", "home", "class", "asks")
        lead = own.select("leader", "parts", "place", "home").distinct().select(
            "*", F.col("leader").alias("class"), F.lit(False).alias("asks"))
        return (own.unionByName(lead).join(sets.drop("rarest"), "class").groupBy("leader", "place", "home")
                .applyInArrow(group_links(min_percent), "leader long, u long, v long"))

    found = run.fixed(linked_in(members.withColumn("home", F.col("place")).withColumn("asks", F.lit(True))), "links")
    # Only groups of several parts name classes that did not join their leader.
    rest = found.where("v is null").select("leader", F.col("u").alias("class"))
    split = members.where("parts > 1").select("leader", "class", "parts", "place")
    asking = (rest.join(split.withColumnRenamed("place", "home"), ["leader", "class"])
              .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("place != home")
              .withColumn("asks", F.lit(True)))
    asked = split.join(asking.select("leader", "place", "home").distinct(), ["leader", "place"])
    across = linked_in(asking.unionByName(asked.withColumn("asks", F.lit(False))))
    links = found.unionByName(across).where("v is not null").select("u", "v")

    components = connected_components(links).select(F.col("node").alias("class"), "label")
    classes = documents.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("least"))
    named = classes.join(components, "class", "left").withColumn("label", F.coalesce("label", "class"))
    least = named.groupBy("label").agg(F.min("least").alias("component_id"))
    result = documents.join(named.join(least, "label").select("class", "component_id"), "class", "left")
    result = run.fixed(result.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")),
                       "groups")
    run.drop("summary", "sets", "members", "links")
    return result
