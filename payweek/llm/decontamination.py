"""Benchmark items in training documents, found by winnowing.

Of all hashes of ``gram`` consecutive words, each text keeps the smallest one
of every ``window - gram + 1`` neighbours (Schleimer, Wilkerson and Aiken,
"Winnowing: Local Algorithms for Document Fingerprinting", SIGMOD 2003).  The
choice depends on the words alone, so a document and an item that share
``window`` words in a row keep at least one common fingerprint inside them.

A fingerprint travels with the words around it, as far as a window that holds
it can reach.  Documents and items are joined by fingerprint, and the match is
extended left and right over these words; what then spans a window or more is
a hit.  An item shorter than a window is one fingerprint of all its words, and
documents show all their runs of that length.

Documents only send fingerprints that a bit table of the items' fingerprints
lets through.  Its size is fixed; a fuller table lets more through, which
costs time, but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from payweek.llm.passages import sliding_minimum
from payweek.llm.wordhash import mix, ngrams, text_chunks, words
from payweek.scratch import RunTables

#: Bits of the table of item fingerprints that every task holds (4 MB).
TABLE_BITS = 1 << 25
#: Tasks that share the documents of one frequent fingerprint.
SPREAD = 16
#: Bytes that end a word: all of ASCII but letters and digits.
NOT_A_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
PRINTS = "array<struct<code: bigint, place: bigint, around: array<bigint>>>"


def fingerprints(hashes: np.ndarray, at: np.ndarray, window: int, gram: int, lengths: list[int],
                 whole: bool, blank: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(place, code, words around it) of the texts whose first words are ``at``.

    Winnowed fingerprints first, then runs of each of ``lengths`` words; with
    ``whole``, only those runs that are a whole text.  ``blank`` stands for
    words beyond the text's ends."""
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    grams, width = ngrams(hashes, gram), window - gram + 1
    if len(grams) >= width:
        starts = np.arange(len(grams) - width + 1)
        kept = np.unique(sliding_minimum(grams, width)[starts + window <= at[text[starts] + 1]])
        near = kept[:, None] + np.arange(1 - width, gram + width - 1)
        inside = (near >= at[text[kept]][:, None]) & (near < at[text[kept] + 1][:, None])
        yield kept, mix(grams[kept]), (lambda own: np.where(inside[own], hashes[near[own] * inside[own]].view(np.int64), blank))
    for length in lengths:
        runs = ngrams(hashes, length)
        starts = np.arange(len(runs))
        fits = starts + length <= at[text[starts] + 1]
        if whole:
            fits &= (starts == at[text[starts]]) & (starts + length == at[text[starts] + 1])
        kept = np.flatnonzero(fits)
        yield kept, mix(runs[kept] + np.uint64(length)), (
            lambda own, kept=kept, length=length: hashes[kept[own][:, None] + np.arange(length)].view(np.int64))


def printed(window: int, gram: int, lengths: list[int], table: np.ndarray | None = None):
    """Rows (about, text) -> about, n_words and the text's fingerprints:
    those of an item, or with a bit ``table``, those of a document that it lets through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_chunks(batch.column(1)):
                hashes, _, _, at = words(data, bounds, NOT_A_WORD)
                places, codes, sizes, around = [], [], [], []
                for place, code, nearby in fingerprints(hashes, at, window, gram, lengths, table is None, -1 if table is None else 0):
                    slot = code % np.uint64(TABLE_BITS)
                    own = (np.arange(len(code)) if table is None else
                           np.flatnonzero(table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1))
                    words_near = nearby(own)
                    places.append(place[own])
                    codes.append(code[own])
                    sizes.append(np.full(len(own), words_near.shape[1]))
                    around.append(words_near.ravel())
                place, code, size, near = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (places, codes, sizes, around))
                ends = np.cumsum(size)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(near, pa.int64()))
                text = np.searchsorted(at, place, "right") - 1
                order = np.argsort(text, kind="stable")
                prints = pa.StructArray.from_arrays(
                    [pa.array(code.view(np.int64)), pa.array(place - at[text]), lists], ["code", "place", "around"]).take(pa.array(order))
                cuts = np.searchsorted(text[order], np.arange(len(at)))
                yield pa.record_batch({"about": batch.column(0).slice(first, len(at) - 1), "n_words": pa.array(np.diff(at)),
                                       "prints": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), prints)})
    return run


def bit_table(codes: DataFrame) -> np.ndarray:
    """Bits set at the fingerprints' slots.  Bits are merged on the executors;
    the driver gets the table alone, at most TABLE_BITS / 64 rows."""
    slot = F.expr(f"code & {TABLE_BITS - 1}")
    rows = codes.groupBy(F.shiftright(slot, 6).alias("cell")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(code & 63 AS int))")).alias("bits")).toPandas()
    table = np.zeros(TABLE_BITS // 64, np.int64)
    table[rows["cell"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


def same_run(places: list[int]) -> Column:
    """How many of the words at these places agree, up to the first that does not."""
    agree = F.lit(len(places))
    for n, i in reversed(list(enumerate(places))):
        agree = F.when(F.col("around")[i] != F.col("item_around")[i], n).otherwise(agree)
    return agree


def benchmark_spans(docs: DataFrame, items: DataFrame, run: RunTables, window: int = 10, gram: int = 5) -> DataFrame:
    """Where documents hold ``window`` consecutive words of a benchmark item.

    Words are runs of letters, digits and all characters beyond ASCII; A-Z
    count as a-z.  An item with fewer words counts as one window; one without
    words matches nothing.  One row per row of ``docs``, repeated ones and
    those without doc_id included: doc_id, n_words, ``spans`` (start and end
    word, from 0, of every stretch that items cover; joined where they touch)
    and ``item_ids`` (text, sorted, each once).  An item without item_id
    covers words, but is not listed.  Other columns are ignored."""
    about = lambda df, name: df.select(F.struct(F.col(name).alias("id")).alias("about"), F.col("text").cast("string").alias("text"))
    result = lambda df: f"about {df.schema['about'].dataType.simpleString()}, n_words bigint, prints {PRINTS}"
    tests = about(items, "item_id")
    prints = run.fixed(tests.mapInArrow(printed(window, gram, list(range(1, window))), result(tests))
                       .select(F.col("about.id").cast("string").alias("item_id"), "n_words", F.inline("prints")), "item-prints")
    lengths = sorted(x[0] for x in prints.where(F.col("n_words") < window).select("n_words").distinct().collect())
    texts = about(docs, "doc_id")
    seen = run.fixed(texts.mapInArrow(printed(window, gram, lengths, bit_table(prints)), result(texts))
                     .withColumn("row", F.monotonically_increasing_id()), "document-prints")

    shares = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("share")
    known = prints.select("item_id", "code", F.col("around").alias("item_around"), shares).distinct()
    pairs = seen.select("row", F.expr(f"cast(row % {SPREAD} AS int)").alias("share"), F.inline("prints")).join(known, ["share", "code"])
    reach = window - gram
    left, right = same_run(list(range(reach - 1, -1, -1))), same_run(list(range(reach + gram, 2 * reach + gram)))
    winnowed = F.size("around") == 2 * reach + gram
    hits = (pairs.where(F.size("around") == F.size("item_around"))
            .withColumn("left", F.when(winnowed, left).otherwise(0))
            .withColumn("length", F.when(winnowed, F.col("left") + gram + right).otherwise(F.size("around")))
            .where(F.when(winnowed, F.col("length") >= window).otherwise(F.col("around") == F.col("item_around")))
            .select("row", "item_id", (F.col("place") - F.col("left")).alias("start"), "length"))
    hits = run.fixed(hits.distinct(), "hits")

    before = Window.partitionBy("row").orderBy("start")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    stretches = hits.groupBy("row", "start").agg(F.max(F.col("start") + F.col("length")).alias("end"))
    joined = (stretches.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
              .withColumn("span", F.sum("opens").over(before)).groupBy("row", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))
    listed = hits.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    found = joined.join(listed, "row")
    none = lambda name: F.coalesce(F.col(name), F.array().cast(found.schema[name].dataType)).alias(name)
    return (seen.select("row", F.col("about.id").alias("doc_id"), "n_words").join(found, "row", "left")
            .select("doc_id", "n_words", none("spans"), none("item_ids")))
