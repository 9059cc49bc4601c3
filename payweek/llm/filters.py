"""What text filters remove, and how much of it other filters remove too.

Words are counted with a sparse document-term matrix, built in three steps:

1. Consecutive documents form a shard of some megabytes.  Its words get
   numbers within the shard, and its rows are kept in compressed sparse row
   form: row offsets, word numbers and counts.
2. The vocabularies of all shards are merged into one dictionary, which gives
   every word of the corpus one number.  They are cut into parts by word hash,
   as many as their measured size asks for.  A word in every document is one
   entry a shard here, so frequent words are no burden.
3. Each shard's word numbers are replaced by those of the dictionary.

A row's sum is then the number of words of its document, and its number of
entries that of different words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from payweek.llm.wordhash import words as hashed_words
from payweek.scratch import RunTables

#: Text of one shard; a longer document is a shard of its own.
SHARD_BYTES = 4 << 20
#: Vocabulary text that one task merges at a time.
PART_BYTES = 8 << 20
#: Bits of a word's number within its part of the dictionary.
PART_BITS = 40
FILTERS = "ABCDE"


def squeezed(values: np.ndarray) -> pa.Array:
    """One binary value: the numbers' bytes, compressed."""
    return pa.array([pa.compress(values.tobytes(), "zstd", asbytes=True)], pa.binary())


def restored(packed: pa.Scalar, kind: type, count: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed.as_buffer(), count * np.dtype(kind).itemsize, "zstd"), kind)


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Hashes of single words; they only decide where a word is handled."""
    offsets = np.frombuffer(vocabulary.buffers()[1], np.int64)[vocabulary.offset:vocabulary.offset + len(vocabulary) + 1]
    data = np.frombuffer(vocabulary.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return hashed_words(data, offsets - offsets[0])[0]


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Text number of every word, and the words."""
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    text, words = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy())), split.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    return text[real.to_numpy(zero_copy_only=False)], words.filter(real)


def joined(words: pa.Array, cuts: np.ndarray) -> pa.Array:
    """Texts made of the words between each two cuts."""
    lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), words)
    return pc.binary_join(lists, pa.scalar(" ", words.type)).cast(pa.string())


def shard_writer(shard_bytes: int):
    """Rows (about, text) -> shards with word numbers of their own.  A shard's
    vocabulary is ordered by word hash; its entries are row * n_terms + number,
    each as its distance from the one before."""

    def shard(about: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        row, words = split_words(texts)
        words = words.dictionary_encode()
        order = np.argsort(word_hashes(words.dictionary), kind="stable")
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        entries, counts = np.unique(row * len(order) + number[words.indices.to_numpy()], return_counts=True)
        return pa.record_batch({
            "about": pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), about),
            "n_terms": pa.array([len(order)]), "n_entries": pa.array([len(entries)]),
            "entries": squeezed(np.diff(entries, prepend=0)), "counts": squeezed(counts.astype(np.int32)),
            "words": joined(words.dictionary.take(pa.array(order)), np.array([0, len(order)]))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first = pc.fill_null(batch.column(1), ""), 0
            ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
            while first < len(texts):
                before = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, before + shard_bytes, "right")))
                yield shard(batch.column(0).slice(first, last - first), texts.slice(first, last - first))
                pa.default_memory_pool().release_unused()
                first = last
    return run


def vocabulary_parts(parts: int):
    """Rows (shard, words) -> (part, shard, first, words): the words of each
    part of the dictionary, which are consecutive, and the first one's number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, text in zip(batch.column(0), batch.column(1)):
                words = split_words(pa.array([text.as_py()]))[1]
                part = (word_hashes(words) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
                held, first = np.unique(part, return_index=True)
                yield pa.record_batch({"part": pa.array(held.astype(np.int64)), "shard": pa.array([shard.as_py()] * len(held), pa.int64()),
                                       "first": pa.array(first), "words": joined(words, np.append(first, len(words)))})
    return run


def numbered(part: int, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """A part's different words in order, and the dictionary's number of each given word."""
    coded = words.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order)) + (part << PART_BITS)
    return coded.dictionary.take(pa.array(order)), number[coded.indices.to_numpy()]


def merged_terms(table: pa.Table) -> pa.Table:
    """The dictionary's numbers of each shard's words of one part."""
    row, words = split_words(table["words"].combine_chunks())
    terms = numbered(table["part"][0].as_py(), words)[1]
    cuts = np.searchsorted(row, np.arange(len(table) + 1))
    return pa.table({"shard": table["shard"], "first": table["first"],
                     "terms": pa.array([terms[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})


def dictionary_part(table: pa.Table) -> pa.Table:
    part = table["part"][0].as_py()
    words, _ = numbered(part, split_words(table["words"].combine_chunks())[1])
    return pa.table({"word": words.cast(pa.string()), "term": pa.array(np.arange(len(words)) + (part << PART_BITS))})


def renumbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards as compressed sparse rows with the dictionary's word numbers."""
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch.column(name)[i] for name in ("n_terms", "n_entries", "entries", "counts", "found")}
            n_terms, n_entries = row["n_terms"].as_py(), row["n_entries"].as_py()
            terms = np.frombuffer(b"".join(x["terms"] for x in row["found"].as_py() or []), np.int64)
            entries = np.cumsum(restored(row["entries"], np.int64, n_entries))
            about = batch.column("about").slice(i, 1)
            offsets = np.searchsorted(entries, np.arange(len(about[0]) + 1) * n_terms)
            binary = lambda values: pa.array([values.tobytes()], pa.binary())
            yield pa.record_batch({"about": about, "offsets": binary(offsets.astype(np.int64)),
                                   "terms": binary(terms[entries % max(1, n_terms)]),
                                   "counts": binary(restored(row["counts"], np.int32, n_entries))})


def term_matrix(docs: DataFrame, about: list[str], run: RunTables, text: str = "text", shard_bytes: int = SHARD_BYTES,
                part_bytes: int = PART_BYTES) -> tuple[DataFrame, DataFrame]:
    """Sparse document-term matrix of all texts, and its dictionary.

    Words are runs of characters other than ASCII white space.  A row of the
    matrix is one shard: ``about`` (an array with the named columns of each of
    its documents), ``offsets`` (int64: where each document's entries start and
    end), ``terms`` (int64 word numbers) and ``counts`` (int32).  The
    dictionary has (word, term); numbers are unique, with gaps.  A null text
    is an empty row.  ``run`` holds the tables written on the way."""
    kept = docs.select(F.struct(*about).alias("about"), F.col(text).cast("string").alias("text"))
    inner = kept.schema["about"].dataType.simpleString()
    shards = run.fixed(kept.mapInArrow(shard_writer(shard_bytes), f"about array<{inner}>, n_terms long, n_entries long, entries binary, "
                                                                  "counts binary, words string")
                       .withColumn("shard", F.monotonically_increasing_id()), "shards")
    size = shards.agg(F.sum(F.octet_length("words").cast("long"))).first()[0] or 0
    words = (shards.select("shard", "words").mapInArrow(vocabulary_parts(size // part_bytes + 1), "part long, shard long, first long, words string")
             .groupBy("part"))
    terms = words.applyInArrow(merged_terms, "shard long, first long, terms binary")
    found = terms.groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("first", "terms"))).alias("found"))
    matrix = (shards.drop("words").join(found, "shard", "left").drop("shard")
              .mapInArrow(renumbered, f"about array<{inner}>, offsets binary, terms binary, counts binary"))
    return matrix, words.applyInArrow(dictionary_part, "word string, term long")


def row_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum and number of entries of every matrix row."""
    for batch in batches:
        for about, offsets, counts, terms in zip(*(batch.column(x) for x in ("about", "offsets", "counts", "terms"))):
            bounds = np.frombuffer(offsets.as_py(), np.int64)
            sums = np.append(0, np.cumsum(np.frombuffer(counts.as_py(), np.int32), dtype=np.int64))
            entries = np.append(0, np.cumsum(np.ones(len(terms.as_py()) // 8, np.int64)))
            yield pa.record_batch({"about": about.values, "n_words": pa.array(np.diff(sums[bounds])),
                                   "n_distinct": pa.array(np.diff(entries[bounds]))})


def word_counts(matrix: DataFrame) -> DataFrame:
    """One row per document of the matrix: its ``about`` columns, n_words and n_distinct."""
    inner = matrix.schema["about"].dataType.elementType.simpleString()
    return matrix.mapInArrow(row_sizes, f"about {inner}, n_words long, n_distinct long").select("about.*", "n_words", "n_distinct")


def failed(letter: str, condition: Column) -> Column:
    return F.when(condition, letter).otherwise("")


def failed_filters(docs: DataFrame, labels: DataFrame, run: RunTables, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Number of documents by part, letters of the filters they fail, and label.

    A: fewer than 200 words; B: fewer different words than half of all; C: more
    than 2% of the characters are A-Z; D: holds one of ``#$%&*|``; E: repeats
    the text of another document.  Of equal texts, one passes E: that with the
    smallest doc_id (one without doc_id only if no other has one), and only one
    row of it, if it is repeated.  Copies are counted per text, source and
    label before they meet, so no group grows with the number of copies.

    Columns: part (the source, '' if null), fails, n, good, toxic.  A document
    is good (toxic) if any of its labels has quality (toxic) 1."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    seen = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"),
                       F.unhex(F.sha2(text, 256)).alias("digest"),
                       F.concat(failed("C", 100 * capitals > 2 * F.length(text)), failed("D", text.rlike("[#$%&*|]"))).alias("signs"))
    matrix, _ = term_matrix(seen, ["doc_id", "part", "digest", "signs"], run, shard_bytes=shard_bytes)
    short = failed("A", F.col("n_words") < 200)
    dull = failed("B", 100 * F.col("n_distinct") < 50 * F.col("n_words"))
    rows = run.fixed(word_counts(matrix).select("doc_id", "part", "digest", F.concat(short, dull, "signs").alias("fails")), "rows")
    is_one = lambda name: F.coalesce(F.max(F.col(name) == 1), F.lit(False)).alias(name)
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(is_one("quality"), is_one("toxic"))
    # Rows without doc_id have no label; they stay out of the join, where they would all meet in one task.
    marked = rows.where("doc_id is not null").join(marks, "doc_id", "left").unionByName(
        rows.where("doc_id is null"), allowMissingColumns=True).fillna(False, ["quality", "toxic"])
    kinds = marked.groupBy("digest", "part", "fails", "quality", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("least"))
    first = F.row_number().over(Window.partitionBy("digest").orderBy(F.asc_nulls_last("least"), "part", "quality", "toxic")) == 1
    counted = kinds.withColumn("own", F.when(first, 1).otherwise(0)).withColumn("split", F.explode(F.array(
        F.struct(F.lit("").alias("copy"), F.col("own").cast("long").alias("n")),
        F.struct(F.lit("E").alias("copy"), (F.col("n") - F.col("own")).alias("n")))))
    n = F.col("split.n")
    return counted.groupBy("part", F.concat("fails", "split.copy").alias("fails")).agg(
        F.sum(n).alias("n"), F.sum(F.when(F.col("quality"), n).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), n).otherwise(0)).alias("toxic")).where("n > 0")


#: The same audit in SQL, over views ``documents`` and ``labels``.
FILTER_AUDIT_SQL = r"""
WITH texts AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents),
split AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words, min(doc_id) OVER (PARTITION BY text) AS first FROM texts),
judged AS (
  SELECT part, quality = 1 AS good, toxic = 1 AS toxic,
    {'A': len(words) < 200, 'B': 100 * len(list_distinct(words)) < 50 * len(words),
     'C': 100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * len(text),
     'D': regexp_matches(text, '[#$%&*|]'), 'E': doc_id > first} AS f
  FROM split LEFT JOIN labels USING (doc_id)),
failing AS (
  SELECT part, good, toxic, concat(if(f.A, 'A', ''), if(f.B, 'B', ''), if(f.C, 'C', ''), if(f.D, 'D', ''), if(f.E, 'E', '')) AS fails
  FROM judged),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (SELECT filter_order, unnest(range(1, 6))::INT AS step FROM orders),
at_step AS (
  SELECT part, filter_order, step, good, toxic, fails, filter_order[step] AS letter, n,
    translate(fails, filter_order[1:step - 1], '') = fails AS reached, contains(fails, filter_order[step]) AS hit
  FROM (SELECT part, good, toxic, fails, count(*) AS n FROM failing GROUP BY ALL), steps),
found AS (
  SELECT part, filter_order, step, letter,
    coalesce(sum(n) FILTER (reached AND NOT hit), 0)::BIGINT AS kept, coalesce(sum(n) FILTER (reached AND hit), 0)::BIGINT AS removed,
    coalesce(sum(n) FILTER (hit AND NOT reached), 0)::BIGINT AS redundant,
    coalesce(sum(n) FILTER (fails = letter), 0)::BIGINT AS unique_fails,
    coalesce(sum(n) FILTER (reached AND hit AND good), 0)::BIGINT AS good_lost,
    coalesce(sum(n) FILTER (reached AND hit AND toxic), 0)::BIGINT AS toxic_lost
  FROM at_step GROUP BY ALL)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM found
"""


def filter_interactions(fails: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Effect of every filter at every place of every order of the filters.

    ``fails`` counts documents by part and by the letters of all filters that
    they fail.  A document leaves at the first filter of the order that it
    fails.  One row per part, filter_order and step, with zeros: kept, removed,
    redundant (fails this filter, but left earlier), unique_fails (fails no
    other), good_lost, toxic_lost, and shapley: what the filter removes, summed
    over all orders.  No documents, no rows."""
    orders = ["".join(x) for x in permutations(filters)]
    of_part = fails.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("groups"))
    steps = (of_part.select("part", "groups", F.explode(F.lit(orders)).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
             .select("part", "filter_order", "step", F.inline("groups")))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    passes = lambda letters: F.expr(f"translate(fails, {letters}, '') = fails")
    earlier, through = passes("substring(filter_order, 1, step - 1)"), passes("substring(filter_order, 1, step)")
    fails_this = F.contains("fails", letter)
    total = lambda name, condition, value=F.col("n"): F.sum(F.when(condition, value).otherwise(0)).cast("long").alias(name)
    return steps.groupBy("part", "filter_order", "step").agg(
        total("kept", through), total("removed", fails_this & earlier), total("redundant", fails_this & ~earlier),
        total("unique_fails", F.col("fails") == letter), total("good_lost", fails_this & earlier, F.col("good")),
        total("toxic_lost", fails_this & earlier, F.col("toxic")),
        # Of the k filters that a document fails, each comes first in a k-th of the orders.
        total("shapley", fails_this, F.expr(f"n * {len(orders)} div length(fails)")))
