"""Passages of test items inside training documents, by a generalised suffix automaton.

The automaton of the items recognises every run of words that occurs in any of
them.  A document's words stream through it once, and after each word it knows the
longest stretch ending there that some item also holds.  Matches of a whole window
of words, or of a whole item that is shorter, are marked and can be cut out.

Items are taken in blocks of bounded size, so neither the driver nor a task ever
holds more than one block's automaton.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.config import work_dir
from ridelake.llm.batches import slices

WINDOW_WORDS = 10
# Text of the items whose automaton is built at once; about 20 MB of memory for 1 MB.
BLOCK_CHARS = 2_000_000

# Words are runs of digits, ASCII letters and anything beyond ASCII.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_LOWER_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` with A-Z in lower case; null has none."""
    return (text or "").encode().translate(_LOWER_WORDS).split()


class ItemAutomaton:
    """All stretches of words that occur in a set of items.

    A state stands for stretches that end at the same places of the items; its
    link leads to the longest suffix that also ends elsewhere.
    """

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int = WINDOW_WORDS):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)])
                 for name, text in items]
        texts = [(name, ids) for name, ids in texts if ids]
        for _, ids in texts:
            last = 0
            for word in ids:
                last = self._append(last, word)
        self._note_items(texts)
        self.shortest = min((min(len(ids), window) for _, ids in texts), default=0)
        neighbours = [self._pair(np.array(ids[:-1]), np.array(ids[1:])) for _, ids in texts if len(ids) > 1]
        self.pairs = np.zeros(1 << 22, bool)
        if neighbours:
            self.pairs[np.concatenate(neighbours)] = True

    def _append(self, last: int, word: int) -> int:
        """The state of the stretch at ``last`` followed by ``word``."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            exact = self.length[target] == self.length[last] + 1
            self.link[new] = target if exact else self._split(last, word, target)
        return new

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, word: int, target: int) -> int:
        """Give the shorter stretches of ``target`` a state of their own."""
        part = self._state(self.length[last] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = part
        while last >= 0 and self.next[last].get(word) == target:
            self.next[last][word] = part
            last = self.link[last]
        return part

    def _note_items(self, texts: list[tuple[str, list[int]]]) -> None:
        """Per state: the one that holds its last window of words, and the short items that end there."""
        n = len(self.next)
        self.window_state, self.shorter = [-1] * n, [0] * n
        self.items: dict[int, set[str]] = {}
        self.whole: dict[int, dict[int, set[str]]] = {}
        for name, ids in texts:
            if len(ids) < self.window:
                state = 0
                for word in ids:
                    state = self.next[state][word]
                self.whole.setdefault(state, {}).setdefault(len(ids), set()).add(name)
        for state in sorted(range(1, n), key=self.length.__getitem__):
            above = self.link[state]
            if self.length[state] >= self.window:
                self.window_state[state] = self.window_state[above] if self.length[above] >= self.window else state
            self.shorter[state] = above if above in self.whole else self.shorter[above]
        for name, ids in texts:
            state = 0
            for word in ids:
                state = self.next[state][word]
                if self.window_state[state] >= 0:
                    self.items.setdefault(self.window_state[state], set()).add(name)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * 0x9E3779B1 + right * 0x85EBCA6B) >> 7 & (1 << 22) - 1

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Stretches of ``words`` (first, end) covered by windows, merged, and the items they come from."""
        if not self.shortest or len(words) < self.shortest:
            return [], set()
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        # Where two neighbours never meet in an item, no match spans them and the walk starts anew.
        together = self.pairs[self._pair(ids[:-1], ids[1:])] & (ids[:-1] > 0) & (ids[1:] > 0)
        ends = np.append(np.flatnonzero(~together) + 1, len(ids))
        starts = np.concatenate([[0], ends[:-1]])
        spans: list[tuple[int, int]] = []
        names: set[str] = set()
        for k in np.flatnonzero(ends - starts >= self.shortest).tolist():
            self._walk(ids[starts[k] : ends[k]].tolist(), int(starts[k]), spans, names)
        return merge_spans(spans), names

    def _walk(self, ids: list[int], first: int, spans: list[tuple[int, int]], names: set[str]) -> None:
        state = matched = 0
        for end, word in enumerate(ids, first + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            following = self.next[state].get(word)
            state, matched = (following, matched + 1) if following else (0, 0)
            if matched >= self.window:
                spans.append((end - matched, end))
                names |= self.items[self.window_state[state]]
            ending = state if state in self.whole else self.shorter[state]
            while ending:
                for size, items in self.whole[ending].items():
                    if size <= matched:
                        spans.append((end - size, end))
                        names |= items
                ending = self.shorter[ending]


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as ordered spans that neither overlap nor touch."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _search(docs: DataFrame, items: list[tuple[str, str | None]], window: int, with_text: bool) -> DataFrame:
    """Add what one block of items matches to the columns ``spans`` and ``item_ids``."""
    automaton = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(items, window))
    schema = (docs if with_text else docs.drop("text")).schema
    names = schema.names

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton.value
        for batch in slices(batches):
            counts, spans, matched = [], [], []
            for text, old_spans, old_ids in zip(*(batch[c].to_pylist() for c in ("text", "spans", "item_ids")), strict=True):
                words = words_of(text)
                new_spans, new_ids = found.matches(words)
                counts.append(len(words))
                both = merge_spans([*new_spans, *((s["start"], s["end"]) for s in old_spans)])
                spans.append([{"start": a, "end": b} for a, b in both])
                matched.append(sorted(new_ids.union(old_ids)))
            new = {"n_words": counts, "spans": spans, "item_ids": matched}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[c], batch.schema.field(c).type) if c in new else batch[c] for c in names], names)

    return docs.mapInArrow(search, schema)


def find_test_items(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                    with_text: bool = False, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Where the texts of ``items`` occur in the documents, one row for each row of ``docs``.

    Returns ``doc_id``, ``text`` if asked for, ``n_words``, ``spans`` (first word and end of each covered
    stretch, counted from 0) and ``item_ids`` (distinct ids as strings, in order).  A match is
    ``window`` words of an item in a row, or a whole item that is shorter.  Null and empty
    texts have no words and match nothing, on either side; an item without an id counts as
    one named by the empty string.  Other columns are ignored.
    """
    spark = docs.sparkSession
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), "text")
    chars = named.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars) or 1
    found = docs.select("doc_id", F.col("text").cast("string"), F.lit(0).cast("long").alias("n_words"),
                        F.expr("CAST(array() AS array<struct<start: int, end: int>>)").alias("spans"),
                        F.expr("CAST(array() AS array<string>)").alias("item_ids"))
    for block in range(blocks):
        if block:  # one automaton at a time in a task
            folder = work_dir(spark, "test-items")
            found.write.parquet(folder)
            found = spark.read.parquet(folder)
        part = named.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block)
        found = _search(found, [(r.name, r.text) for r in part.toLocalIterator()], window,
                        with_text or block + 1 < blocks)
    return found


def remove_test_items(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                      min_span_words: int = WINDOW_WORDS, max_coverage: float = 0.5) -> DataFrame:
    """The documents without the passages of ``items``: ``doc_id`` and ``text``.

    Covered stretches of at least ``min_span_words`` words are cut out of the text, with the
    white space and punctuation between their words.  A document of which more than
    ``max_coverage`` is covered goes as a whole.
    """
    @F.pandas_udf("string")
    def cut(texts, spans):
        def without(text, cuts):
            places = [m.span() for m in WORD.finditer(text)]
            kept, at = [], 0
            for span in cuts:
                kept.append(text[at : places[span["start"]][0]])
                at = places[span["end"] - 1][1]
            return "".join([*kept, text[at:]])

        return texts.combine(spans, lambda t, s: without(t, s) if t is not None and len(s) else t)

    found = find_test_items(docs, items, window, with_text=True)
    kept = found.where(F.col("n_words") * max_coverage >= covered_words("spans"))
    return kept.select("doc_id", cut("text", F.filter("spans", lambda s: s["end"] - s["start"] >= min_span_words)).alias("text"))


def covered_words(spans: str) -> F.Column:
    """Words inside the spans of a row."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
