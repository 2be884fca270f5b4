"""Stretches in which a text repeats itself with a fixed period, found exactly.

A run is a longest stretch of words that keeps a period and holds it at least
three times.  Periods up to eight words are found by comparing each word with
the one that many places on.  Longer ones are searched at several scales.  At a
scale, every block of ``size`` words is hashed and the smallest hash of each window
is kept.  Inside a run, blocks at least as long as the period are equal only at
multiples of it, and its window minima recur at that distance, so two neighbouring
equal minima give the period.  Each such pair is extended word by word as far as the
period holds, so a hash never decides the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.batches import slices
from ridelake.llm.hashing import mixed

MIN_PERIODS = 3
MIN_WORDS = 24
# Periods up to this one are found without hashes; a shortest run of 24 words holds each three times.
DIRECT_PERIODS = 8


def _extreme(values: np.ndarray, size: int, of: np.ufunc) -> np.ndarray:
    """``of`` (minimum or maximum) over each window of ``size`` values."""
    width = 1
    while 2 * width <= size:
        values = of(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return of(values[:-rest], values[rest:]) if rest else values


def _minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places whose hash is the smallest of some window around them."""
    least = _extreme(hashes, window, np.minimum)
    edge = np.zeros(window - 1, hashes.dtype)
    return np.flatnonzero(hashes == _extreme(np.concatenate([edge, least, edge]), window, np.maximum))


def _extent(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """First word and end of the longest stretch around ``at`` that keeps ``period``."""
    def agreeing(left: np.ndarray, right: np.ndarray) -> int:
        done, step = 0, 64
        while done < len(left):
            differ = np.flatnonzero(left[done : done + step] != right[done : done + step])
            if len(differ):
                return done + int(differ[0])
            done, step = done + step, step * 4
        return len(left)

    after = agreeing(words[at : len(words) - period], words[at + period :])
    before = agreeing(words[:at][::-1], words[period : at + period][::-1])
    return at - before, at + after + period


def find_runs(words: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """First word, end and smallest period of every run in ``words``.

    ``words`` holds texts one after the other, from the longest to the shortest, each
    closed by a value that occurs nowhere else; ``lengths`` are theirs without it.
    """
    found: dict[tuple[int, int], int] = {}  # a multiple of the period gives the same stretch

    def note(start: int, end: int, period: int) -> None:
        if end - start >= max(MIN_WORDS, MIN_PERIODS * period):
            found[start, end] = min(period, found.get((start, end), period))

    def long_enough(period: int) -> int:
        """Words of the texts that can hold a run of ``period``."""
        texts = np.searchsorted(-lengths, -max(MIN_WORDS, MIN_PERIODS * period), "right")
        return int(lengths[:texts].sum() + texts)

    for period in range(1, DIRECT_PERIODS + 1):
        part = words[: long_enough(period)]
        breaks = np.concatenate([[-1], np.flatnonzero(part[period:] != part[:-period]), [max(-1, len(part) - period)]])
        for k in np.flatnonzero(np.diff(breaks) > max(MIN_WORDS, MIN_PERIODS * period) - period).tolist():
            note(int(breaks[k]) + 1, int(breaks[k + 1]) + period, period)

    shortest, width = DIRECT_PERIODS + 1, 1
    hashes = mixed(words.astype(np.uint64), 0)
    while total := long_enough(shortest):
        size = shortest * 3 // 2  # also the longest period of this scale
        hashes = hashes[:total]
        while 2 * width <= size:
            hashes = mixed(hashes[:-width], hashes[width:])
            width *= 2
        rest = size - width
        blocks = mixed(hashes[:-rest], hashes[rest:]) if rest else hashes
        blocks = blocks[: total - size + 1]
        places = _minimizers(blocks, 2 * shortest - size + 1)
        places = places[np.argsort(blocks[places], kind="stable")]
        lags = np.diff(places)
        same = (blocks[places[1:]] == blocks[places[:-1]]) & (lags >= shortest) & (lags <= size)
        reached: dict[int, int] = {}
        for at, period in sorted(zip(places[:-1][same].tolist(), lags[same].tolist())):
            if at >= reached.get(period, 0):
                start, end = _extent(words, at, period)
                reached[period] = end - period
                note(start, end, period)
        shortest = size + 1
    return [(start, end, period) for (start, end), period in found.items()]


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Start, length and period of every run of each text, by start and period."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    number = defaultdict(count().__next__)
    parts = []
    for i in order:
        parts += [np.fromiter(map(number.__getitem__, texts[i]), np.int64, len(texts[i])), [-1 - i]]
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    firsts = np.cumsum(lengths + 1) - lengths - 1
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, end, period in find_runs(np.concatenate(parts).astype(np.int64), lengths) if texts else []:
        k = int(np.searchsorted(firsts, start, "right")) - 1
        runs[order[k]].append((start - int(firsts[k]), end - start, period))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The text without the repetitions of its runs."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = list(compress(words, kept.tolist()))
    return b" ".join(words).decode()


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every text and the text without their repetitions, one row for each row of ``docs``.

    Returns ``doc_id``, ``runs`` (``start`` as a word number from 0, ``length`` and ``period`` in
    words, ordered by start and period), ``strongest`` (the run with the most periods, then the
    first, then the one of the shortest period; null without runs) and ``collapsed`` (the words
    that are not in a run or are in the first period of every run that holds them, joined by
    spaces).  Words are separated by ASCII white space.  A run has at least 24 words and three
    periods.  Null and empty texts have no runs and collapse to the empty text; repeated rows
    are all kept and other columns are ignored.
    """
    names = ["start", "length", "period"]
    run_type = pa.struct([(n, pa.int64()) for n in names])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [(text or "").encode().split() for text in batch["text"].to_pylist()]
            runs = runs_of_texts(texts)
            best = [max(r, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=None) for r in runs]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"],
                pa.array([[dict(zip(names, run)) for run in r] for r in runs], pa.list_(run_type)),
                pa.array([run and dict(zip(names, run)) for run in best], run_type),
                pa.array(map(_collapsed, texts, runs), pa.string()),
            ], ["doc_id", "runs", "strongest", "collapsed"])

    run = "struct<start: long, length: long, period: long>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        search, f"doc_id long, runs array<{run}>, strongest {run}, collapsed string")
