"""Language ID by a byte convolutional network.

Bytes get learned vectors; filters of several widths slide over windows of
WINDOW bytes; each filter keeps its largest response; a softmax layer turns
these into language probabilities.  The network is trained in numpy on
labelled excerpts and applied to every window of a text, whose probabilities
are averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from payweek.llm.wordhash import text_chunks

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
DEPTH = 8
UNDETERMINED = "und"
#: A-Z as a-z, all other bytes as they are.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


@dataclass
class LanguageModel:
    languages: list[str]
    vectors: np.ndarray  # byte -> DEPTH
    filters: np.ndarray  # bytes of a patch x DEPTH -> response of each filter
    bias: np.ndarray
    weights: np.ndarray  # responses -> languages
    offset: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """Byte vectors of every patch of the widest filter's length."""
        flat = self.vectors[FOLD[windows]].reshape(len(windows), -1)
        wide = np.lib.stride_tricks.sliding_window_view(flat, max(WIDTHS) * DEPTH, axis=1)
        return np.ascontiguousarray(wide[:, ::DEPTH])

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for i in range(0, len(windows), 64):
            responses = (self.patches(windows[i:i + 64]) @ self.filters).max(axis=1)
            out[i:i + 64] = softmax(np.maximum(responses + self.bias, 0) @ self.weights + self.offset)
        return out


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def windows_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that cover every text whole, and the text each belongs to.
    The last one ends with its text; a short text is padded with zeros."""
    lengths = np.diff(bounds)
    counts = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = bounds[owner] + np.minimum(nth * WINDOW, np.maximum(lengths[owner] - WINDOW, 0))
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    found = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[start]
    short = np.flatnonzero(lengths[owner] < WINDOW)
    found[short] *= np.arange(WINDOW) < lengths[owner[short], None]
    return found, owner


def train(texts: list[str], labels: list[str], epochs: int = 12, seed: int = 7) -> LanguageModel:
    """Fit the network to labelled excerpts.  Part of each excerpt is learned
    once more cut short, so that short texts are known too."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    data = [text.encode() for text in texts]
    data += [x[:random.integers(8, 120)] for x in data]
    bounds = np.cumsum([0, *map(len, data)])
    windows, owner = windows_of(np.frombuffer(b"".join(data), np.uint8), bounds)
    truth = np.array([languages.index(x) for x in labels] * 2)[owner]
    share = np.bincount(truth, minlength=len(languages)) * len(languages) / len(truth)

    mask = np.concatenate([np.repeat(np.arange(max(WIDTHS)) < w, DEPTH)[:, None].repeat(FILTERS, 1) for w in WIDTHS], 1)
    normal = lambda *shape: random.normal(0, 1, shape).astype(np.float32)
    model = LanguageModel(languages, normal(256, DEPTH) / 2, normal(*mask.shape) * mask / 4,
                          np.zeros(mask.shape[1], np.float32), normal(mask.shape[1], len(languages)) / 7,
                          np.zeros(len(languages), np.float32))
    names = ("vectors", "filters", "bias", "weights", "offset")
    first, second = ({k: np.zeros_like(getattr(model, k)) for k in names} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(windows))
        for batch in np.array_split(order, -(-len(order) // 128)):
            step += 1
            slopes = gradients(model, windows[batch], truth[batch], 1 / share[truth[batch]])
            slopes["filters"] *= mask
            for k in names:  # Adam
                first[k] += 0.1 * (slopes[k] - first[k])
                second[k] += 0.001 * (slopes[k] ** 2 - second[k])
                rate = 0.01 * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                setattr(model, k, (getattr(model, k) - rate * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32))
    return model


def gradients(model: LanguageModel, windows: np.ndarray, truth: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the weighted cross entropy; only each filter's largest response passes them on."""
    patches = model.patches(windows)
    responses = patches @ model.filters
    at = responses.argmax(axis=1)
    rows = np.arange(len(windows))[:, None]
    pooled = np.maximum(np.take_along_axis(responses, at[:, None], 1)[:, 0] + model.bias, 0)
    error = softmax(pooled @ model.weights + model.offset)
    error[rows[:, 0], truth] -= 1
    error *= (weight / len(windows))[:, None].astype(np.float32)
    back = (error @ model.weights.T) * (pooled > 0)
    best = patches[rows, at]
    vectors = np.zeros_like(model.vectors)
    into = FOLD[windows[rows[:, :, None], at[:, :, None] + np.arange(max(WIDTHS))]]
    np.add.at(vectors, into, (back[:, :, None] * model.filters.T).reshape(*into.shape, DEPTH))
    return {"vectors": vectors, "filters": np.einsum("bf,bfk->kf", back, best), "bias": back.sum(0),
            "weights": pooled.T @ error, "offset": error.sum(0)}


def learn_languages(labelled: DataFrame, per_language: int = 500, languages: int = 200) -> LanguageModel | None:
    """Train on ``labelled`` (doc_id, text, lang).

    The sample is bounded: about ``per_language`` texts, picked by a hash of
    doc_id, of each of the most frequent ``languages`` labels, and 1,000
    characters from the middle of each text.  None if nothing is labelled."""
    known = labelled.where("lang is not null and text rlike '\\\\p{L}'").select("doc_id", "lang", "text")
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).collect()
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], min(1.0, per_language / row["count"]))])
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < 1_000_003 * share[F.col("lang")])
    middle = F.greatest(F.lit(1), F.floor(F.length("text") / 2).cast("int") - 500)
    sample = picked.select("doc_id", "lang", F.substring("text", middle, F.lit(1000)).alias("text")).toPandas()
    sample = sample.sort_values(["doc_id", "lang", "text"])
    return train(sample["text"].tolist(), sample["lang"].tolist()) if len(sample) else None


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """Struct (lang_pred, score) for each text, read whole.  ``und`` with score
    0 if the text is null or has no letter, or if there is no model."""
    none = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return none

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        total = np.zeros((len(texts), len(model.languages)))
        for first, data, bounds in text_chunks(texts):
            windows, owner = windows_of(data, bounds)
            np.add.at(total[first:first + len(bounds) - 1], owner, model.probabilities(windows))
        total /= np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
        return pa.StructArray.from_arrays([pa.array(np.array(model.languages, object)[total.argmax(axis=1)], pa.string()),
                                           pa.array(np.minimum(total.max(axis=1), 1.0))], ["lang_pred", "score"])

    return F.when(F.coalesce(text.rlike("\\p{L}"), F.lit(False)), predict(text)).otherwise(none)
