"""Source mixes against a plain apportionment, and packings against their rules."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from payweek.llm.mixing import block_quotas, mix_sources, shard_quotas, source_targets
from payweek.llm.packing import pack_documents


def shared_targets(sizes: dict[str, int]) -> dict[str, float]:
    """Weights by name, the excess above twice a source's size shared again and again."""
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    target, open_names, left = {}, set(names), Fraction(3, 2) * sum(sizes.values())
    while open_names:
        level = left / sum(weight[x] for x in open_names)
        full = {x for x in open_names if level * weight[x] > 2 * sizes[x]}
        if not full:
            return target | {x: float(level * weight[x]) for x in open_names}
        target |= {x: 2.0 * sizes[x] for x in full}
        left -= sum(2 * sizes[x] for x in full)
        open_names -= full
    return target


SIZES = {"a": 1000, "b": 9000, "Z": 40, "é": 500, None: 700, "empty": 0, "c": 30_000}


def sized(spark):
    return spark.createDataFrame(list(SIZES.items()), "source string, source_size long")


def test_targets_and_quotas_equal_plain_apportionment(spark):
    targets = {x.source: x.target for x in source_targets(sized(spark)).collect()}
    assert targets == pytest.approx(shared_targets(SIZES))
    for block in (1, 7, 64, 5000):
        found = {x.source: x.blocks for x in block_quotas(source_targets(sized(spark)), block).collect()}
        order = sorted(targets, key=lambda x: (x is None, x or ""))
        heap = [(-targets[x], i, 0) for i, x in enumerate(order)]
        heapq.heapify(heap)
        won = Counter()
        for _ in range(int(sum(targets.values()) / block + 0.5)):
            _, i, held = heapq.heappop(heap)
            won[order[i]] += 1
            heapq.heappush(heap, (-targets[order[i]] / (2 * held + 3), i, held + 1))
        assert sum(found.values()) == sum(won.values())
        assert all(abs(found[x] - won[x]) <= 1 for x in found), (block, found, won)


def test_shards_share_all_blocks(spark):
    quotas = block_quotas(source_targets(sized(spark)), 64)
    dealt = shard_quotas(quotas, 5).groupBy("source").agg(F.sum("blocks").alias("n"), F.max("blocks") - F.min("blocks")).collect()
    assert {x.source: x.n for x in dealt} == {x.source: x.blocks for x in quotas.collect()}
    assert all(x[2] <= 1 for x in dealt)


def documents(spark, n=300):
    rows = [(i, None if i % 50 == 0 else "word " * (i * 7 % 90), "hot" if i % 3 else None if i % 2 else f"s{i % 4}") for i in range(n)]
    return spark.createDataFrame(rows + rows[:5], "doc_id long, text string, source string").withColumn("size", F.lit(-1))


def test_mix_takes_near_the_targets_and_repeats_itself(spark):
    found = mix_sources(documents(spark), block_words=8).collect()
    taken, target = defaultdict(int), {}
    for x in found:
        assert 0 <= x.taken <= 2 * x.size and x.copies in (0, 1, 2)
        taken[x.source] += x.taken
        target[x.source] = x.target
    assert all(abs(taken[x] - target[x]) <= 16 for x in target) and len(found) == 305
    again = mix_sources(documents(spark).repartition(7), block_words=8).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mix_sources(documents(spark).limit(0)).count() == 0


@pytest.mark.parametrize("capacity", [20, 200])
def test_packing_places_every_word_once_without_conflicts(spark, capacity):
    docs = documents(spark)
    sizes, sources = Counter(), {}
    for x in docs.collect():
        sizes[x.doc_id] += len((x.text or "").split())
        sources[x.doc_id] = x.source
    texts = {x.doc_id: x.text for x in docs.collect()}
    bins, placed = defaultdict(list), Counter()
    for x in pack_documents(docs, capacity, per_source=2).collect():
        bins[x.bin].append(x)
        placed[x.doc_id] += x.n_words
    assert placed == +sizes
    for pieces in bins.values():
        pieces.sort(key=lambda x: x.bin_offset)
        assert [x.bin_offset for x in pieces] == [sum(y.n_words for y in pieces[:i]) for i in range(len(pieces))]
        assert sum(x.n_words for x in pieces) <= capacity
        assert len({texts[x.doc_id] for x in pieces}) == len(pieces)
        assert max(Counter(sources[x.doc_id] for x in pieces).values()) <= 2
    assert pack_documents(docs.limit(0)).count() == 0
