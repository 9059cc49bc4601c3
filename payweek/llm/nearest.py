"""Exact top-k inner products by norm-sorted pruning.

Components become integers, so scores are exact.  Candidates are rotated onto
the singular vectors of all data, which puts most of their length into the
first coordinates, and processed by descending length.  A block starts with
the partial sums over those coordinates; the Cauchy-Schwarz inequality bounds
what the others can add, and only pairs whose bound reaches the query's k-th
best score so far are summed in full.  Once the product of the lengths is too
small, the rest of the list is skipped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

#: Vectors of a task's candidates and of its queries.
CANDIDATES, QUERIES = 8192, 4096
STEP = 512


def rotation_of(vectors: DataFrame) -> np.ndarray:
    """Right singular vectors of all vectors, from their summed products; only
    one small matrix a batch leaves the executors."""
    def products(batches):
        for batch in batches:
            rows = np.stack(batch["vector"]).astype(float)
            yield pd.DataFrame({"size": [rows.shape[1]], "gram": [(rows.T @ rows).ravel()]})

    summed = (vectors.mapInPandas(products, "size int, gram array<double>")
              .select("size", F.posexplode("gram").alias("at", "value")).groupBy("size", "at").agg(F.sum("value").alias("value")))
    entries = summed.orderBy("at").toPandas()
    size = int(entries["size"].max()) if len(entries) else 0
    return np.linalg.eigh(entries["value"].to_numpy().reshape(size, size))[1][:, ::-1]


def best_of(k: int, rotation: np.ndarray):
    head = max(1, len(rotation) // 4)

    def parts(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        turned = vectors @ rotation
        return turned[:, :head], np.linalg.norm(turned[:, head:], axis=1), np.linalg.norm(turned, axis=1)

    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")
        asked, held = (np.stack(x["vector"]).astype(float) for x in (queries, candidates))
        asked_rows, rows_held, ids = queries["row"].to_numpy(), candidates["row"].to_numpy(), candidates["vec_id"].to_numpy()
        order = np.lexsort([ids, -(held ** 2).sum(axis=1)])
        held, ids, rows_held = held[order], ids[order], rows_held[order]
        (q, q_rest, q_length), (c, c_rest, c_length) = parts(asked), parts(held)
        scores = np.full((len(asked), k), -np.inf)
        found = np.full((len(asked), k), np.iinfo(np.int64).max)
        for at in range(0, len(held), STEP):
            block = slice(at, at + STEP)
            # Half a unit covers rounding: true scores are whole numbers.
            alive = np.flatnonzero(q_length * c_length[at] + 0.5 >= scores[:, -1])
            if not len(alive):
                break
            bound = q[alive] @ c[block].T + np.outer(q_rest[alive], c_rest[block]) + 0.5
            possible = (bound >= scores[alive, -1:]) & (asked_rows[alive, None] != rows_held[None, block])
            rows, columns = possible.any(axis=1), possible.any(axis=0)
            if not rows.any():
                continue
            alive, near = alive[rows], np.flatnonzero(columns) + at
            exact = np.where(possible[np.ix_(rows, columns)], asked[alive] @ held[near].T, -np.inf)
            both = np.concatenate([scores[alive], exact], axis=1)
            names = np.concatenate([found[alive], np.broadcast_to(ids[near], exact.shape)], axis=1)
            best = np.lexsort([names, -both], axis=1)[:, :k]
            scores[alive], found[alive] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
        row, column = np.nonzero(np.isfinite(scores))
        return pd.DataFrame({"query": asked_rows[row], "query_id": queries["vec_id"].to_numpy()[row],
                             "vec_id": found[row, column], "score": scores[row, column].astype("int64")})
    return run


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 20, scale: int = 64) -> DataFrame:
    """For every row of ``vectors`` (vec_id, embedding) that ``is_query``
    selects, its ``k`` highest inner products with all other rows (fewer if
    there are fewer), ties to the smaller vec_id: query_id, rank, vec_id, score.

    Each component x counts as floor(scale * x).  Vectors that are null or hold
    a null or non-finite component take no part; a shorter vector, an empty one
    too, counts as ending in zeros.  Rows that repeat a vec_id with the same
    components count once; with others they are rows of their own, each with its
    own ranks.  Queries and candidates meet in blocks of bounded size."""
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    usable = vectors.where(finite).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
    total, asking, size = usable.agg(F.count("*"), F.count_if(F.expr(is_query)), F.greatest(F.max(F.size("vector")), F.lit(1))).first()
    usable = usable.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector"))))
    single = usable.distinct().withColumn("row", F.xxhash64("vec_id", "vector"))
    parts, blocks = max(1, -(-total // CANDIDATES)), max(1, -(-asking // QUERIES))
    place = lambda n: F.pmod(F.col("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    renamed = [F.col(x).alias(x) for x in single.columns]  # cogroup needs columns of its own on each side
    asked = single.where(is_query).select(*renamed).withColumn("block", place(blocks)).withColumn("part", every(parts))
    held = single.withColumn("part", place(parts)).withColumn("block", every(blocks))
    local = (asked.groupBy("block", "part").cogroup(held.groupBy("block", "part"))
             .applyInPandas(best_of(k, rotation_of(usable)), "query long, query_id long, vec_id long, score long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
