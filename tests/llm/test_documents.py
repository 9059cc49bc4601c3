"""Operators on documents against brute force, on small rows built here.
All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import identify_language
from payweek.llm.fingerprints import fingerprint, likeness
from payweek.llm import wordhash
from payweek.llm.language import language_of, learn_languages
from payweek.llm.near_duplicates import near_duplicate_groups
from payweek.llm.passages import repeated_passages

WORDS = [f"w{i}é" for i in range(300)]
ODD = [(0, None), (1, ""), (2, " \n\t"), (3, "One two"), (4, "one  TWO"), (5, "a b c d e"), (6, "A b\nc d e"), (7, "x" * 60_000)]


def some(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) for _ in range(n)]


def frame(spark, rows, extra: bool = False):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    # Columns named like those the operators use inside.
    return df.selectExpr("*", "'x' AS class", "1 AS n_shingles", "2 AS part", "3 AS score") if extra else df


def jaccard_groups(rows, n=5):
    sets = {}
    for i, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[j:j + n]) for j in range(len(own) - n + 1)} if len(own) >= n else {tuple(own)} - {()}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if v == b else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("group_shingles", [4_000_000, 300])
def test_near_duplicate_groups_equal_brute_force(spark, group_shingles):
    rng = random.Random(5)
    base, common, rows = [some(rng, rng.randint(5, 120)) for _ in range(25)], some(rng, 30), list(ODD)
    for i in range(8, 300):
        text = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 6])):
            text[rng.randrange(len(text))] = rng.choice(WORDS)
        rows.append((i, " ".join(common + text[:rng.randint(1, 12)] if rng.random() < .3 else text)))
    found = near_duplicate_groups(frame(spark, rows, True), group_shingles=group_shingles).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == jaccard_groups(rows)
    assert len(found) == len(rows)


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicate_groups(frame(spark, ODD).limit(0)).count() == 0
    twice = near_duplicate_groups(frame(spark, [(1, "a b"), (1, "a b"), (2, None)])).collect()
    assert sorted(map(tuple, twice)) == [(1, 1, 1), (1, 1, 1), (2, 0, 2)]


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(3)
    passages, rows = [some(rng, n) for n in (49, 50, 51, 60, 200)], list(ODD)
    for i in range(8, 110):
        text = some(rng, rng.randint(0, 90))
        for _ in range(rng.randint(0, 2)):
            text += rng.choice(passages) + some(rng, rng.randint(0, 5))
        rows.append((i, " ".join(text)))
    holders = {}
    for i, text in rows:
        own = (text or "").split()
        for j in range(len(own) - 49):
            holders.setdefault(tuple(own[j:j + 50]), []).append((i, j))
    want, kept = {}, {}
    for places in holders.values():
        if len({i for i, _ in places}) > 1:
            for i, j in places:
                want.setdefault(i, set()).update(range(j, j + 50))
                if i == min(places)[0]:
                    kept.setdefault(i, set()).update(range(j, j + 50))
    found, first = {}, {}
    for x in repeated_passages(frame(spark, rows, True)).collect():
        for into in [found] + [first] * x.first:
            into.setdefault(x.doc_id, set()).update(range(x.start_word, x.start_word + x.n_words))
    assert found == want and first == kept
    assert repeated_passages(frame(spark, rows).limit(0)).count() == 0


def test_results_do_not_depend_on_the_number_of_parts(spark, monkeypatch):
    rng = random.Random(5)
    shared = some(rng, 70)
    docs = frame(spark, [(i, " ".join(shared[i % 3:] + some(rng, 9))) for i in range(40)] + ODD[:5])
    results = lambda: [sorted(map(tuple, find(docs).collect())) for find in (repeated_passages, near_duplicate_groups)]
    few = results()
    monkeypatch.setattr(wordhash, "PART_BYTES", 1000)
    assert wordhash.parts_for(docs) > 8 and results() == few


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"aa": ["the", "ing", "wh", "tion"], "bb": ["sch", "ung", "ß", "ei"], "cc": ["ción", "ñ", "ado", "el"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(3, 300))), lang)
            for i, lang in enumerate(rng.choices(list(parts), k=400))]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !?", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    model = learn_languages(docs.where("doc_id % 5 != 0"))
    found = docs.where("doc_id % 5 = 0 or doc_id >= 900").select("doc_id", "lang", language_of(F.col("text"), model).alias("x")).collect()
    held = [x for x in found if x.doc_id < 900]
    assert sum(x.lang == x.x.lang_pred for x in held) >= 0.95 * len(held)
    assert all(0 <= x.x.score <= 1 for x in found)
    assert {(x.x.lang_pred, x.x.score) for x in found if x.doc_id >= 900} == {("und", 0.0)}


def test_without_labels_every_language_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert learn_languages(docs) is None
    assert docs.select(language_of(F.col("text"), None)["lang_pred"]).first()[0] == "und"


def test_unlabelled_corpus_keeps_texts_with_letters(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "字", None), (3, "12 !?", None), (4, "", None), (5, None, None)],
                                 "doc_id long, text string, lang string")
    assert sorted(x.doc_id for x in identify_language(spark, docs, "").collect()) == [1, 2]


def test_fingerprints_follow_edits(spark):
    rng = random.Random(2)
    text = " ".join(some(rng, 400))
    edited, other = text.replace("w1", "v1", 3), " ".join("abcdefgh"[rng.randrange(8)] * 3 for _ in range(400))
    rows = spark.createDataFrame([(text, text), (text, edited), (text, other), (None, ""), ("ab", "")], "a string, b string")
    found = rows.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()
    same, near, far, empty, short = (x[0] for x in found)
    assert same == empty == 1 and 1 > near > 0.9 > far >= 0 and short < 1
    assert rows.limit(0).select(fingerprint(F.col("a"))).count() == 0
