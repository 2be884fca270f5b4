"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the bytes of a window; the strongest response
of each filter feeds a softmax over the languages.  A filter of width w is w tables
of one weight per byte value, so a response is a sum of look-ups.  The network is
trained with numpy on windows of labelled text, and a text is judged by the mean
over all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.batches import slices

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
# The network is fitted on at most so many labelled documents of each language, and
# on so many windows of each.
SAMPLE_DOCUMENTS = 400
SAMPLE_WINDOWS = 4
EPOCHS = 12
BATCH_WINDOWS = 64
LEARNING_RATE = 0.01
UNDETERMINED = "und"


def windows(text: str | None, size: int = WINDOW_BYTES) -> np.ndarray:
    """The UTF-8 bytes of a text in rows of ``size``, the last one filled with zeros."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    rows = np.zeros((max(1, -(-len(data) // size)), size), np.uint8)
    rows.reshape(-1)[: len(data)] = data
    return rows


@dataclass
class ByteNetwork:
    """``tables[w]`` holds a filter bank of width w: (w, 256, filters)."""

    languages: list[str]
    tables: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], seed: int = 0) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        tables = {w: rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        weights = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        return cls(languages, tables, weights, np.zeros(len(languages), np.float32))

    def responses(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, every filter's response at every place: (windows, places, filters)."""
        for width, table in self.tables.items():
            places = rows.shape[1] - width + 1
            total = table[0].take(rows[:, :places], axis=0)
            for j in range(1, width):
                total += table[j].take(rows[:, j : j + places], axis=0)
            yield total

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = np.maximum(features, 0) @ self.weights + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        return self.probabilities(np.concatenate([r.max(axis=1) for r in self.responses(rows)], axis=1))


def train(rows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 0) -> ByteNetwork:
    """Fit a network to windows and the indexes of their languages (Adam, cross entropy)."""
    net, rng = ByteNetwork.untrained(languages, seed), np.random.default_rng(seed)
    params = [*net.tables.values(), net.weights, net.bias]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), BATCH_WINDOWS):
            batch = rows[order[start : start + BATCH_WINDOWS]]
            banks = list(net.responses(batch))
            peaks = [bank.argmax(axis=1) for bank in banks]
            features = np.concatenate([bank.max(axis=1) for bank in banks], axis=1)
            error = net.probabilities(features)
            error[np.arange(len(batch)), labels[order[start : start + BATCH_WINDOWS]]] -= 1
            error /= len(batch)
            back = error @ net.weights.T * (features > 0)
            gradients = []
            for i, (width, table) in enumerate(net.tables.items()):
                gradient, own = np.zeros_like(table), back[:, i * FILTERS : (i + 1) * FILTERS]
                for j in range(width):  # only the strongest place of a filter learns
                    seen = np.take_along_axis(batch, peaks[i] + j, axis=1)
                    np.add.at(gradient[j], (seen, np.arange(FILTERS)), own)
                gradients.append(gradient)
            gradients += [np.maximum(features, 0).T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, v in zip(params, gradients, means, squares, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= LEARNING_RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def learn_languages(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> ByteNetwork | None:
    """Train on ``text`` and ``lang`` of a random sample of ``labelled``.

    The sample is bounded: ``documents`` of each language and a few windows of each
    document.  Rows without a language or a text are left out; None if no row remains.
    """
    by_chance = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = labelled.where("lang is not null and text is not null and text != ''")
    chosen = (usable.select("lang", "doc_id").withColumn("place", F.row_number().over(by_chance))
              .where(F.col("place") <= documents).select("lang", "doc_id").distinct())

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            langs, found = [], []
            for doc_id, lang, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "lang", "text")), strict=True):
                rows = windows(text)
                picked = np.random.default_rng(abs(doc_id or 0)).permutation(len(rows))[:SAMPLE_WINDOWS]
                langs += [lang] * len(picked)
                found += [rows[i].tobytes() for i in picked]
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(found, pa.binary())], ["lang", "bytes"])

    sample = (usable.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["lang", "doc_id"])
              .select("doc_id", "lang", "text").mapInArrow(cut, "lang string, bytes binary").toPandas()
              .sort_values(["lang", "bytes"]))
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    rows = np.stack([np.frombuffer(b, np.uint8) for b in sample["bytes"]])
    return train(rows, np.searchsorted(languages, sample["lang"]), languages)


def identify_languages(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the mean probability of that language over the text.

    A text that is null or has no letter gets ``und`` and 0, as does every text without
    a trained network.  All columns and rows of ``docs`` are kept; columns that already
    have one of the two names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            names, scores = [], []
            for text in batch["text"].to_pylist():
                if net is None or not any(map(str.isalpha, text or "")):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                rows = windows(text)
                total = sum(net.predict(rows[i : i + 64]).sum(axis=0, dtype=np.float64) for i in range(0, len(rows), 64))
                names.append(net.languages[int(total.argmax())])
                scores.append(float(min(1.0, total.max() / len(rows))))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*kept, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(kept).schema)
    return docs.select(kept).mapInArrow(predict, f"{schema}, lang_pred string, score double")
