"""Suggested rate entries against a comparison of all names.  All names are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import unicodedata

import duckdb
import pytest

from payweek import schemas
from payweek.functions.text import plain_name
from payweek.operators.similar import similar_pairs
from payweek.plans.matching import rate_match_suggestions, run_rate_match_suggestions
from tests.conftest import data_dir


def plain(name: str) -> str:
    bare = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.category(c).startswith("M"))
    return " ".join(sorted(re.findall(r"[^\W_]+", bare)))


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_plain_names(spark):
    names = ["Ruiz, Ana", "ANA  RUÍZ", "ana\truiz", "O'Brien-Łuk 3", "", " -,", None, "Ünal", "Strauß", "김 민수"]
    found = spark.createDataFrame([(x,) for x in names], "n string").select(plain_name("n").alias("p")).collect()
    assert [x.p for x in found] == [x if x is None else plain(x) for x in names]
    assert found[0].p == found[1].p == found[2].p == "ana ruiz"


@pytest.mark.parametrize("most", [1, 2, 3])
def test_similar_pairs_equal_all_comparisons(spark, most):
    rng = random.Random(most)
    text = lambda: "".join(rng.choices("abé ", k=rng.choice([0, 1, 2, 3, 5, 8, 12])))
    left, right = ({(rng.choice("xy"), text()) for _ in range(150)} for _ in range(2))
    frame = lambda rows: spark.createDataFrame([*rows, *rows, (None, "ab"), ("x", None)], "g string, t string")
    found = [tuple(x) for x in similar_pairs(frame(left), frame(right), "g", "t", most).collect()]
    assert sorted(found) == sorted((g, a, b, edits(a, b)) for g, a in left for h, b in right if g == h and edits(a, b) <= most)


def suggested(lines, rates):
    """Nearest entries by comparing every unpriced line with every entry of its building."""
    key = lambda name: name if name is None else name.lower().replace(" ", "")
    out = []
    for line_id, building, name in lines:
        near = [(rate_id, entry) for rate_id, place, entry in rates if building is not None and place == building]
        if any(key(entry) == key(name) for _, entry in near) or name is None or not plain(name):
            continue
        found = [(edits(plain(name), plain(entry)), rate_id) for rate_id, entry in near if entry is not None and plain(entry)]
        best = min(found, default=(9,))[0]
        out += [(line_id, rate_id, building, d) for d, rate_id in found if d == best <= 2]
    return sorted(out)


def test_suggestions_equal_all_comparisons(spark):
    rng = random.Random(8)
    base = ["Ana Ruiz", "Ruíz, Ana", "Li Wu", "Wu", "Jean-Luc Été", "Maria del Carmen Ortiz", "O'Neil Sam", "..", "", "x" * 3000, None]
    def typed():
        name = rng.choice(base)
        for _ in range(rng.choice([0, 1, 2, 3]) if name else 0):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "e", " ", "É"]) + name[at + rng.choice([0, 1]):]
        return name
    lines = [(i, rng.choice(["B1", "B2", "b1", None]), typed()) for i in range(150)]
    rates = [(i, rng.choice(["B1", "B2", None]), typed()) for i in range(40)]
    sheets = spark.createDataFrame([{"line_id": i, "building": b, "full_name": n} for i, b, n in lines], schemas.TIMESHEETS)
    card = spark.createDataFrame([{"rate_id": i, "building": b, "full_name": n} for i, b, n in rates], schemas.RATE_CARD)
    assert sorted(map(tuple, rate_match_suggestions(sheets, card).collect())) == suggested(lines, rates)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_suggestions_of_the_tables(spark, scale):
    read = lambda columns, name: duckdb.sql(f"SELECT {columns} FROM '{os.path.join(data_dir(scale), name)}.parquet'").fetchall()
    found = run_rate_match_suggestions(spark, data_dir(scale)).collect()
    assert sorted(map(tuple, found)) == suggested(read("line_id, building, full_name", "timesheets"), read("rate_id, building, full_name", "rate_card"))


def test_names_are_not_compared_all_pairs(spark):
    df = run_rate_match_suggestions(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_only_near_pairs_are_held_to_drop_repeats(spark):
    """Candidates far outnumber the near pairs, so they are compared before repeats are dropped."""
    names = spark.createDataFrame([("x", "ana ruiz"), ("x", "ana ruis")], "g string, t string")
    plan = similar_pairs(names, names, "g", "t")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("levenshtein")
    assert plan.count("Aggregate") == 3
