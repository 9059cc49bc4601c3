"""Benchmark passages against a search of every window.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from payweek.llm.decontamination import benchmark_spans
from payweek.scratch import RunTables


def words_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items, window):
    out = []
    for doc_id, text in docs:
        own, hit, found = words_of(text), set(), set()
        for item_id, test in items:
            theirs = words_of(test)
            size = min(window, len(theirs))
            windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} - {()}
            starts = [i for i in range(len(own) - size + 1) if tuple(own[i:i + size]) in windows]
            hit |= {j for i in starts for j in range(i, i + size)}
            found |= {str(item_id)} if starts and item_id is not None else set()
        out.append((doc_id, len(own), sorted(hit), sorted(found)))
    return sorted(out, key=str)


def found_in(spark, docs, items, **options):
    rows = benchmark_spans(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS row", "'x' AS item_id").repartition(3),
                           spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "2 AS code"),
                           RunTables(spark, "decontamination"), **options).collect()
    for x in rows:
        assert all(a.end < b.start for a, b in zip(x.spans, x.spans[1:]))
    return sorted([(x.doc_id, x.n_words, [i for s in x.spans for i in range(s.start, s.end)], x.item_ids) for x in rows], key=str)


@pytest.mark.parametrize("window, gram", [(10, 5), (6, 6), (7, 1)])
def test_equals_search_of_all_windows(spark, window, gram):
    rng = random.Random(window)
    names = [f"w{i}é" for i in range(40)] + ["A", "b7", "ß"]
    some = lambda n: [rng.choice(names) for _ in range(n)]
    items = [(i, "-".join(some(rng.choice([3, 9, 10, 11, 40])))) for i in range(30)]
    items += [(90, "rare"), (91, "w1é"), (92, ""), (93, None), (94, "!?"), (None, " ".join(some(25))), (5, " ".join(some(12))),
              (95, "a " * 30), (96, items[0][1])]
    docs = [(0, None), (1, ""), (2, "  ..."), (3, "Rare"), (4, "a " * 200), (5, "x" * 50_000), (None, items[4][1]), (None, items[4][1])]
    for i in range(10, 120):
        text = some(rng.choice([0, 5, 60]))
        for _ in range(rng.choice([0, 1, 1, 2])):
            cut = words_of(rng.choice(items)[1])
            a = rng.randint(0, len(cut))
            text[len(text) // 2:len(text) // 2] = cut[a:a + rng.choice([8, 9, 10, 11, 30])]
        docs.append((i, ". ".join(text).upper() if rng.random() < .2 else "\n".join(text)))
    assert found_in(spark, docs, items, window=window, gram=gram) == brute_force(docs, items, window)


def test_empty_tables(spark):
    assert found_in(spark, [], [(1, "a b")]) == []
    assert found_in(spark, [(1, "a b")], []) == [(1, 2, [], [])]
