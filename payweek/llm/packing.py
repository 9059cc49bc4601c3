"""Best-fit packing of documents into training sequences, with conflicts.

Bins are kept by residual room.  A piece of text goes to the tightest bin that
fits and has no conflict: the search starts at the piece's own length and
moves to the next larger residual until a compatible bin is found, else a new
bin opens.  Every bin carries two bitmaps: the duplicate clusters it holds,
which may not come twice, and the sources that have reached their limit.

Only ids, sizes and keys are shuffled.  Documents are packed longest first in
groups of bounded size that a hash fills evenly, whatever the source and
however long the texts are.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from payweek.llm.mixing import word_count
from payweek.scratch import RunTables

GROUP_ROWS = 20_000


class Bins:
    """Open bins of one group by residual room."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.open: dict[int, list[int]] = defaultdict(list)
        self.residuals = 0  # bit r: some bin has r words of room
        self.clusters: list[int] = []
        self.full_sources: list[int] = []
        self.held: list[dict[int, int]] = []

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Bin and offset of a piece; ``source`` and ``cluster`` are small numbers."""
        above = self.residuals >> size << size
        while above:
            room = (above & -above).bit_length() - 1
            for at, number in enumerate(self.open[room]):
                if not (self.clusters[number] >> cluster & 1 or self.full_sources[number] >> source & 1):
                    del self.open[room][at]
                    if not self.open[room]:
                        self.residuals ^= 1 << room
                    return self.fill(number, room, size, source, cluster)
            above &= above - 1
        self.clusters.append(0)
        self.full_sources.append(0)
        self.held.append({})
        return self.fill(len(self.held) - 1, self.capacity, size, source, cluster)

    def fill(self, number: int, room: int, size: int, source: int, cluster: int) -> tuple[int, int]:
        self.clusters[number] |= 1 << cluster
        self.held[number][source] = self.held[number].get(source, 0) + 1
        if self.held[number][source] == self.per_source:
            self.full_sources[number] |= 1 << source
        if room > size:
            self.open[room - size].append(number)
            self.residuals |= 1 << room - size
        return number, self.capacity - room


def pack_group(capacity: int, per_source: int):
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["n_words", "doc_id", "start_word", "source", "cluster"],
                                    ascending=[False, True, True, True, True], na_position="last", ignore_index=True)
        sources = pd.factorize(pieces["source"], use_na_sentinel=False)[0].tolist()
        # Clusters of one piece conflict with nothing; they share bit 0, which no search tests for them.
        repeated = pieces["cluster"].duplicated(keep=False) & pieces["cluster"].notna()
        clusters = np.zeros(len(pieces), np.int64)
        clusters[repeated] = pd.factorize(pieces["cluster"][repeated])[0] + 1
        bins = Bins(capacity, per_source)
        placed = []
        for size, source, cluster in zip(pieces["n_words"].tolist(), sources, clusters.tolist()):
            placed.append(bins.place(size, source, cluster))
            if not cluster:
                bins.clusters[placed[-1][0]] &= ~1
        number, offset = zip(*placed)
        group = pieces["group"].astype(str)
        return pd.DataFrame({"bin": group + "-" + pd.Series(number).astype(str), "bin_offset": offset, "doc_id": pieces["doc_id"],
                             "start_word": pieces["start_word"], "n_words": pieces["n_words"]})
    return run


def pack_documents(docs: DataFrame, capacity: int = 2048, per_source: int = 3, cluster: Column | None = None) -> DataFrame:
    """Place every word of ``docs`` (doc_id, text, source) in a bin of
    ``capacity`` words: bin, bin_offset, doc_id, start_word, n_words.

    A text longer than a bin is cut into full pieces and a rest.  A bin holds
    at most ``per_source`` pieces of a source (a null source counts as one)
    and no two pieces with the same ``cluster``, by default the text itself, so
    copies never meet.  Null texts and texts without words have nothing to
    place and do not appear.  Repeated rows are placed each on its own."""
    key = F.xxhash64("text") if cluster is None else cluster
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                        key.cast("long").alias("cluster"), word_count(F.col("text")).alias("size")).where("size > 0")
    sized = RunTables(docs.sparkSession, "packing").fixed(sized, "sizes")
    cuts = F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / capacity)))
    pieces = sized.withColumn("nth", cuts).withColumn("start_word", (F.col("nth") * capacity).cast("long")).withColumn(
        "n_words", F.least(F.lit(capacity), F.col("size") - F.col("start_word")))
    groups = max(1, -(-pieces.count() // GROUP_ROWS))
    return (pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "cluster", "start_word"), F.lit(groups))).drop("size", "nth")
            .groupBy("group").applyInPandas(pack_group(capacity, per_source),
                                            "bin string, bin_offset long, doc_id long, start_word long, n_words long"))
