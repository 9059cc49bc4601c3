"""Repeated passages by hashes of word windows.

Every stretch of ``min_words`` words is hashed.  Stretches are dealt to tasks
by their minimiser, the word n-gram with the smallest hash inside them.  The
choice depends on the words alone, so equal stretches meet wherever they
stand, and neighbouring ones mostly travel together.  Each task compares its
hashes.  Every stretch that another document repeats is found, and stretches
that touch are joined, which gives each repeated passage at its full length.

A stretch that one batch already finds in several documents leaves it for two
of them only, so a passage in a third of all texts sends two copies a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from payweek.llm.wordhash import ngrams, parts_for, text_chunks, words

SEED_WORDS = 8
BLOCK = 4_000_000
PACKED = "part int, hashes binary, docs binary, starts binary, counts binary, known boolean"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest (leftmost) value in each window."""
    best, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        span += step
    return best


def in_several(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries whose hash occurs in two documents or more, and how many
    smaller doc_ids share the hash with each."""
    order = np.argsort(hashes)
    h = hashes[order]
    same = h[1:] == h[:-1]
    order = order[np.append(same, False)[:len(h)] | np.append(False, same)[:len(h)]]
    order = order[np.lexsort([docs[order], hashes[order]])]
    h, d = hashes[order], docs[order]
    new = np.append(True, h[1:] != h[:-1])[:len(h)]
    nth = np.cumsum(new | np.append(True, d[1:] != d[:-1])[:len(h)])
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(h)))
    nth -= np.repeat(nth[starts], lengths)
    several = np.repeat(nth[starts + lengths - 1] > 0, lengths)
    return order[several], nth[several]


def packed(part: np.ndarray, hashes: np.ndarray, docs: np.ndarray, places: np.ndarray, known: bool) -> list[dict]:
    """Rows of one part each.  Neighbouring stretches of a document are one
    run: the document, the first word and the number of stretches."""
    order = np.lexsort([places, docs, part])
    part, hashes, docs, places = part[order], hashes[order], docs[order], places[order]
    new = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (docs[1:] != docs[:-1])
                                   | (places[1:] != places[:-1] + 1))[:len(part)])
    counts = np.diff(np.append(new, len(part)))
    cuts = np.append(np.flatnonzero(np.append(True, part[new][1:] != part[new][:-1])[:len(new)]), len(new))
    ends = np.append(new, len(part))
    return [{"part": int(part[new[i]]), "hashes": b"" if known else hashes[ends[i]:ends[j]].tobytes(),
             "docs": docs[new[i:j]].tobytes(), "starts": places[new[i:j]].tobytes(), "counts": counts[i:j].tobytes(),
             "known": known} for i, j in zip(cuts[:-1], cuts[1:])]


def kept_suffixes(size: int, parts: int):
    """Deal every stretch of ``size`` words by its minimiser."""
    schema = pa.schema([("part", pa.int32()), *((x, pa.binary()) for x in ("hashes", "docs", "starts", "counts")),
                        ("known", pa.bool_())])

    def block(found: list[tuple]) -> pa.RecordBatch:
        seeds, hashes, docs, places = (np.concatenate(x) for x in zip(*found))
        # Two documents of a batch tell the others that a stretch is repeated.
        several, smaller = in_several(hashes, docs)
        again = several[smaller > 1]
        send = np.ones(len(hashes), bool)
        send[again] = False
        part = (seeds % np.uint64(parts)).astype(np.int64)
        rows = packed(part[send], hashes[send], docs[send], places[send], False)
        rows += packed(docs[again] % parts, hashes[again], docs[again], places[again], True)
        return pa.RecordBatch.from_pylist(rows, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, waiting = batch.column(0).to_numpy(), [], 0
            for first, data, bounds in text_chunks(batch.column(1)):
                hashes, _, _, at = words(data, bounds)
                seeds, whole = ngrams(hashes, SEED_WORDS), ngrams(hashes, size)
                if len(whole):
                    best = seeds[sliding_minimum(seeds, size - SEED_WORDS + 1)]
                    inside = np.repeat(np.arange(len(at) - 1), np.diff(at))[:len(whole)]
                    places = np.arange(len(whole)) - at[inside]
                    own = places + size <= np.diff(at)[inside]
                    found.append((best[own], whole[own], ids[first + inside[own]], places[own]))
                    waiting += len(whole)
                if waiting > BLOCK:
                    yield block(found)
                    found, waiting = [], 0
            if found:
                yield block(found)
    return run


def compared(table: pa.Table) -> pa.Table:
    """Runs of stretches that other documents repeat: doc_id, first word,
    stretches, and whether this is the first document that holds them."""
    new, known = [], []
    for row in table.to_pylist():
        docs, starts, counts = (np.frombuffer(row[x], np.int64) for x in ("docs", "starts", "counts"))
        if row["known"]:
            known.append((docs, starts, counts))
        else:
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            new.append((np.frombuffer(row["hashes"], np.uint64), np.repeat(docs, counts), np.repeat(starts, counts) + within))
    out = [(*x, np.zeros(len(x[0]), bool)) for x in known]
    if new:
        hashes, docs, places = (np.concatenate(x) for x in zip(*new))
        several, smaller = in_several(hashes, docs)
        for flag in (True, False):
            own = several[(smaller == 0) == flag]
            for row in packed(np.zeros(len(own), np.int64), hashes[own], docs[own], places[own], True):
                runs = [np.frombuffer(row[x], np.int64) for x in ("docs", "starts", "counts")]
                out.append((*runs, np.full(len(runs[0]), flag)))
    columns = [np.concatenate(x) for x in zip(*out)] or [np.zeros(0, np.int64)] * 3 + [np.zeros(0, bool)]
    return pa.table(dict(zip(("doc_id", "start_word", "stretches", "first"), columns)))


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of at least ``min_words`` words that two documents or more
    hold, compared without regard to A-Z against a-z and white space.

    One row per passage and document: doc_id, start_word (from 0), n_words,
    and ``first``: whether this is the copy to keep, the one in the document
    with the smallest doc_id.  Rows without doc_id, and texts that are null or
    shorter, take no part; other columns are ignored."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    parts = parts_for(texts)
    runs = (texts.mapInArrow(kept_suffixes(min_words, parts), PACKED).repartitionById(parts, F.col("part")).groupBy("part")
            .applyInArrow(compared, "doc_id long, start_word long, stretches long, first boolean"))
    ends = runs.withColumn("end", F.expr(f"start_word + stretches + {min_words - 1}"))
    before = Window.partitionBy("doc_id", "first").orderBy("start_word", "end")
    reach = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opened = ends.withColumn("opens", (F.col("start_word") > F.coalesce(reach, F.lit(-1))).cast("int"))
    return (opened.withColumn("passage", F.sum("opens").over(before)).groupBy("doc_id", "first", "passage")
            .agg(F.min("start_word").alias("start_word"), F.max("end").alias("end"))
            .select("doc_id", "start_word", (F.col("end") - F.col("start_word")).alias("n_words"), "first"))
