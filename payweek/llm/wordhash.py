"""Words and word n-grams of whole texts as 64-bit hashes, a batch at a time.

A word is a run of bytes other than ASCII white space; A-Z count as a-z.
numpy works on the UTF-8 buffer of an Arrow column directly: a prefix sum of
weighted bytes gives every word's hash at once, so no word becomes a Python
string.  Equal words always hash alike; different ones collide with a chance
of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

CHUNK_BYTES = 1 << 20
#: Text whose hashes one task compares in memory.
PART_BYTES = 64 << 20


def parts_for(texts: DataFrame) -> int:
    """Into how many parts to deal the hashes of ``texts``: one for every
    PART_BYTES of text, so that a task's share does not grow with the corpus,
    and at least the session's shuffle partitions."""
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // PART_BYTES))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_codes = np.arange(256, dtype=np.uint64)
_codes[65:91] += np.uint64(32)
BYTE_HASH = mix(_codes + np.uint64(1))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive documents of about CHUNK_BYTES together: the row of the
    first one, their bytes and the offsets that bound each one.  A longer
    document is a chunk of its own; a null counts as an empty text."""
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    lengths = np.diff(offsets)
    if column.null_count:
        lengths = np.where(np.asarray(column.is_valid()), lengths, 0)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, n)
        bounds = offsets[first:last + 1] - offsets[first]
        chunk = data[offsets[first]:offsets[last]]
        if column.null_count and (lengths[first:last] != np.diff(bounds)).any():
            keep = np.repeat(lengths[first:last] > 0, np.diff(bounds))
            chunk = chunk[keep]
            bounds = np.concatenate([[0], np.cumsum(lengths[first:last])])
        yield first, chunk, bounds
        first = last


def words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word, and for each document of
    the chunk the index of its first word (with one closing entry)."""
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    if len(data):
        edge[0], edge[-1] = inside[0], inside[-1]
    # A document's end also ends its last word.
    cuts = bounds[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    joined = cuts[inside[cuts] & inside[cuts - 1]]
    edges = np.flatnonzero(edge)
    if len(joined):
        edges = np.sort(np.concatenate([edges, joined, joined]))
    starts, ends = edges[0::2], edges[1::2]
    weighted = BYTE_HASH[data] * powers(BASE, len(data) + 1)[:len(data)]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(weighted, out=total[1:])
    back = powers(pow(BASE, -1, 1 << 64), len(data) + 1)
    hashes = mix((total[ends] - total[starts]) * back[starts])
    return hashes, starts, ends, np.searchsorted(starts, bounds)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive words (fewer than n words: none)."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i, factor in enumerate(powers(0xD6E8FEB86659FD93, n + 1)[1:]):
        total += hashes[i:i + count] * factor
    return mix(total)


def shingle_sets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct n-word shingles (int64) of every text.
    A text of fewer words is one shingle of all of them; a text without words
    has none."""
    for first, data, bounds in text_chunks(column):
        hashes, _, _, at = words(data, bounds)
        grams = ngrams(hashes, n)
        for i in range(len(bounds) - 1):
            a, b = int(at[i]), int(at[i + 1])
            if b - a >= n:
                own = grams[a:b - n + 1].copy()
                own.sort()
                own = own[np.concatenate([[True], own[1:] != own[:-1]])]
            else:
                own = ngrams(hashes[a:b] + np.uint64(b - a), b - a) if b > a else grams[:0]
            yield first + i, np.sort(own.view(np.int64))
