"""Byte-level BPE from a rank file, encoded and decoded as a tree reduction.

A sequence of tokens is the encoding of its bytes exactly if every two neighbours
are the encoding of theirs.  Encodings therefore join like the parts of a monoid:
encode two halves apart, then re-encode a window around the seam and widen it until
its outer tokens fit the tokens beside them.  No token outside the window can change,
and a piece of any length takes logarithmic depth instead of one long merge.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.batches import slices
from ridelake.llm.encoding import WordCache

# How text is split before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BYTES = 24
LEAVES_TOGETHER = 1_024
# Tokens whose bytes are put together at once, on each level of decoding.
DECODED_TOGETHER = 64
_NO_RANK = np.int64(1 << 40)


class TreeBPE:
    """An encoder and decoder for one rank file: lines of a base64 token and its rank."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._fits = lru_cache(200_000)(lambda a, b: self._merged(a + b) == [a, b])
        self._index_pairs()

    def _index_pairs(self) -> None:
        """Sorted keys of all pairs of tokens that merge, and the rank of each pair's merger."""
        self._padding = max(self.tokens) + 1
        rank = self.ranks.get
        pairs = sorted(
            (left * (self._padding + 1) + right, merged) for token, merged in self.ranks.items()
            for i in range(1, len(token))
            if (left := rank(token[:i])) is not None and (right := rank(token[i:])) is not None)
        self._pair_keys, self._pair_ranks = np.array([*pairs, (np.iinfo(np.int64).max, _NO_RANK)], np.int64).T.copy()
        self._byte_ids = np.array([self.ranks[bytes([i])] for i in range(256)], np.int64)
        self._byte_pairs = self._rank_pairs(np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)).reshape(256, 256)

    def _rank_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * (self._padding + 1) + right
        at = np.searchsorted(self._pair_keys, keys)
        return np.where(self._pair_keys[at] == keys, self._pair_ranks[at], _NO_RANK)

    def _encode_leaves(self, leaves: list[bytes]) -> list[bytes]:
        """The ids of each leaf, as bytes.  In every step each leaf merges its neighbours of lowest rank."""
        lengths = np.array([len(leaf) for leaf in leaves])
        width = int(lengths.max()) + 1
        octets = np.frombuffer(b"".join(leaf.ljust(width) for leaf in leaves), np.uint8).reshape(-1, width)
        columns = np.arange(width)
        ids = np.where(columns < lengths[:, None], self._byte_ids[octets], self._padding)
        ranks = np.where(columns[1:] < lengths[:, None], self._byte_pairs[octets[:, :-1], octets[:, 1:]], _NO_RANK)
        rows, encoded = np.arange(len(leaves)), [b""] * len(leaves)
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            going = best < _NO_RANK
            done = ids[~going]
            ends = np.cumsum((done != self._padding).sum(axis=1)) * 4
            raw = done[done != self._padding].astype("<u4").tobytes()
            for row, start, end in zip(rows[~going].tolist(), [0, *ends[:-1].tolist()], ends.tolist(), strict=False):
                encoded[row] = raw[start:end]
            rows, ids, ranks, at, best = (x[going] for x in (rows, ids, ranks, at, best))
            # The merged token takes the left one's place, and what follows moves up.
            every, columns = np.arange(len(rows)), columns[:-1]
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
            ids[every, at] = best
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= at[:, None]), axis=1)
            ranks[every, at] = self._rank_pairs(best, ids[every, at + 1])
            inner = at > 0
            every, at = every[inner], at[inner]
            ranks[every, at - 1] = self._rank_pairs(ids[every, at - 1], best[inner])
        return encoded

    def _merged(self, data: bytes) -> list[bytes]:
        """Merge the neighbours of lowest rank, the first of them on a tie, until none merge."""
        parts = [data[i : i + 1] for i in range(len(data))]
        rank = self.ranks.get
        pairs = [rank(a + b, 1 << 30) for a, b in zip(parts, parts[1:], strict=False)]
        while pairs and (best := min(pairs)) < 1 << 30:
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], 1 << 30)
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], 1 << 30)
        return parts

    def _joined(self, data: bytes) -> list[bytes]:
        if data in self.ranks:
            return [data]
        if len(data) <= LEAF_BYTES:
            return self._merged(data)
        half = len(data) // 2
        return self.join(self._joined(data[:half]), self._joined(data[half:]))

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of two encoded byte strings put together."""
        if not left or not right or self._fits(left[-1], right[0]):
            return left + right
        a = b = 1
        while True:
            a, b = min(a, len(left)), min(b, len(right))
            window = self._merged(b"".join(left[-a:] + right[:b]))
            fits_left = a == len(left) or self._fits(left[-a - 1], window[0])
            fits_right = b == len(right) or self._fits(window[-1], right[b])
            if fits_left and fits_right:
                return left[:-a] + window + right[b:]
            a, b = a + (0 if fits_left else a), b + (0 if fits_right else b)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as bytes; each match of the split pattern is encoded by itself."""
        pieces = [[piece.encode() for piece in self._split(word)] for word in words]
        distinct = dict.fromkeys(piece for word in pieces for piece in word)
        leaves = [p for p in distinct if p not in self.ranks and len(p) <= LEAF_BYTES]
        leaves.sort(key=len)  # leaves that are encoded together take the width of the longest
        known: dict[bytes, bytes] = {}
        for i in range(0, len(leaves), LEAVES_TOGETHER):
            together = leaves[i : i + LEAVES_TOGETHER]
            known.update(zip(together, self._encode_leaves(together), strict=True))
        for piece in distinct:
            if piece not in known:
                known[piece] = b"".join(self.ranks[t].to_bytes(4, "little") for t in self._joined(piece))
        return [b"".join([known[piece] for piece in word]) for word in pieces]

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_words([text])[0], "<u4").tolist()

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of ``ids``, concatenated up the tree."""
        level = list(map(self.tokens.__getitem__, ids))
        while len(level) > 1:
            level = [b"".join(level[i : i + DECODED_TOGETHER]) for i in range(0, len(level), DECODED_TOGETHER)]
        return level[0] if level else b""


@lru_cache(maxsize=2)
def _worker(path: str) -> tuple[TreeBPE, Callable[[str], list[bytes]]]:
    bpe = TreeBPE(path)
    return bpe, WordCache(bpe.encode_words)


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every text; null counts as empty and other columns are ignored."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = _worker(ranks_path)[1]
        for batch in slices(batches):
            texts = [text or "" for text in batch["text"].to_pylist()]
            words_of.learn(texts)
            raw = [b"".join(words_of(text)) for text in texts]
            offsets = np.cumsum([0, *map(len, raw)]) // 4
            values = pa.array(np.frombuffer(b"".join(raw), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(rows: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` (little-endian 32-bit ids) and ``decoded_sha256``."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _worker(ranks_path)[0]
        for batch in slices(batches):
            lists = [np.array(ids or [], "<u4") for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array([len(ids) for ids in lists], pa.int64()),
                "ids_sha256": [hashlib.sha256(ids.tobytes()).hexdigest() for ids in lists],
                "decoded_sha256": [hashlib.sha256(bpe.decode(ids.tolist())).hexdigest() for ids in lists],
            })

    return rows.mapInArrow(decode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
