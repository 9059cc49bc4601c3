"""Document fingerprints: a quartile bucket digest of byte triplets.

Every three neighbouring bytes hash to one of 128 buckets.  A digest holds, in
hexadecimal, the logarithm of the length and for each bucket the quartile its
count falls in (two bits).  Small edits move few counts across a quartile, so
the digests of similar texts differ little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from payweek.llm.wordhash import text_chunks

BUCKETS = 128
#: Digest bytes: one for the length, two bits a bucket.
SIZE = 1 + BUCKETS // 4
LENGTH_STEP = 1.1
#: Largest difference: 3 steps in every bucket and a capped one for the length.
LENGTH_CAP = 24
MOST = 3 * BUCKETS + LENGTH_CAP


def triplet_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row, bucket counts and byte length of every text."""
    for first, data, bounds in text_chunks(column):
        wide = data.astype(np.uint32)
        buckets = np.zeros(len(data), np.uint8)
        if len(data) > 2:
            mixed = (wide[:-2] * np.uint32(0x9E3779B1) ^ wide[1:-1] * np.uint32(0x85EBCA77)) + wide[2:] * np.uint32(0xC2B2AE3D)
            buckets[:-2] = (mixed * np.uint32(0x27D4EB2F) >> np.uint32(25)).astype(np.uint8)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            yield first + i, np.bincount(buckets[a:max(a, b - 2)], minlength=BUCKETS), int(b - a)


def digest(counts: np.ndarray, length: int) -> str:
    """Two bits a bucket: how many of the three quartiles its count exceeds."""
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, None] > quartiles).sum(axis=1).reshape(-1, 4)
    size = min(255, round(np.log(length + 1) / np.log(LENGTH_STEP)))
    return bytes([size, *(codes @ [64, 16, 4, 1]).tolist()]).hex()


def fingerprints_of(texts: pa.Array) -> pa.Array:
    return pa.array([digest(counts, length) for _, counts, length in triplet_counts(texts)], pa.string())


def fingerprint(text: Column) -> Column:
    """Digest of a whole text; a null text counts as empty, and equal texts have equal digests."""
    return F.arrow_udf(fingerprints_of, "string")(text)


def likeness_of(left: pa.Array, right: pa.Array) -> pa.Array:
    def codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        raw = np.frombuffer(bytes.fromhex("".join(x or "00" * SIZE for x in column.to_pylist())), np.uint8).reshape(-1, SIZE)
        return raw[:, 0].astype(int), (raw[:, 1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).astype(int)
    (size_a, a), (size_b, b) = codes(left), codes(right)
    apart = np.abs(a - b).sum(axis=(1, 2)) + np.minimum(np.abs(size_a - size_b), LENGTH_CAP)
    missing = np.asarray(left.is_null()) | np.asarray(right.is_null())
    return pa.array(1 - apart / MOST, mask=missing)


def likeness(left: Column, right: Column) -> Column:
    """1 for equal digests, down to 0; null if either is null."""
    return F.arrow_udf(likeness_of, "double")(left, right)
