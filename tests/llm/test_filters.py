"""The filter audit against its SQL, and the document-term matrix against a
plain count.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from payweek.llm.filters import FILTER_AUDIT_SQL, failed_filters, filter_interactions, term_matrix
from payweek.scratch import RunTables
from tests.helpers import differences


def odd_texts(rng: random.Random) -> list[str | None]:
    words = [f"w{i}" for i in range(400)] + ["Éa", "AB", "a#b", "\x1c", "x y"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 150, 199, 200, 201, 900]))) for _ in range(60)]
    return texts + [None, "", " \t\n", "A", " ", "same same " * 150, "\x0b".join(words), rng.choice(texts), *texts[:20] * 2, None, ""]


@pytest.mark.parametrize("shard_bytes", [300, 1 << 22])
def test_audit_equals_its_sql(spark, shard_bytes):
    rng = random.Random(3)
    docs = [(i, text, rng.choice([None, "", "a", "b'"]), "clash") for i, text in enumerate(odd_texts(rng))]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i, *_ in docs if rng.random() < .7]
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string, part string").repartition(3)
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    run = RunTables(spark, "filters")
    found = filter_interactions(failed_filters(docs, labels, run, shard_bytes)).toPandas()
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    con.register("labels", labels.toPandas())
    expected = con.sql(FILTER_AUDIT_SQL).df()[list(found.columns)]
    assert len(found) == 3 * 600 and not differences(found, expected)


def test_repeated_ids_and_missing_ids_leave_one_original(spark):
    docs = spark.createDataFrame([(1, "t", "a"), (1, "t", "a"), (1, "t", "b"), (None, "t", "a"), (None, "u", "a"), (None, "u", "a")],
                                 "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = failed_filters(docs, labels, RunTables(spark, "filters")).collect()
    found = {(x.part, x.fails): (x.n, x.good, x.toxic) for x in rows}
    assert found == {("a", "A"): (2, 1, 0), ("a", "AE"): (3, 1, 0), ("b", "AE"): (1, 1, 0)}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(failed_filters(docs, labels, RunTables(spark, "filters"))).count() == 0


def test_matrix_holds_every_word_under_one_number(spark):
    texts = odd_texts(random.Random(4))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    matrix, dictionary = term_matrix(docs, ["doc_id"], RunTables(spark, "matrix"), shard_bytes=2000, part_bytes=500)
    words = {x.term: x.word for x in dictionary.collect()}
    found = {}
    for shard in matrix.collect():
        bounds = np.frombuffer(shard.offsets, np.int64)
        terms, counts = np.frombuffer(shard.terms, np.int64), np.frombuffer(shard.counts, np.int32)
        for row, a, b in zip(shard.about, bounds, bounds[1:]):
            found[row.doc_id] = {words[t]: n for t, n in zip(terms[a:b].tolist(), counts[a:b].tolist())}
    assert len(set(words.values())) == len(words)
    assert found == {i: Counter(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in enumerate(texts)}
