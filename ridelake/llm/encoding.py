"""Whole-text token ids from a byte-level BPE file, with a memory of words.

A byte-level BPE splits text into pre-tokens before it merges anything, and a
pre-token always starts at a space that a visible character follows.  A text can
therefore be cut at those spaces and each word encoded once: natural text repeats
its words, so most of it is a dictionary lookup.  The ids equal those of encoding
the whole text in one call.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np

# Words remembered by one Python worker; about 200 bytes each.
REMEMBERED_WORDS = 600_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _opens_word(piece: str) -> bool:
    return piece != "" and not piece[0].isspace()


def words_at_spaces(text: str) -> list[str]:
    """Cut ``text`` before each space that a visible character follows.

    The words join to the text again.  A run of white space stays with the word
    before it, since the split pattern treats the run as a whole.
    """
    first, *rest = text.split(" ")
    words, held = [], [first]
    for piece in rest:
        if _opens_word(piece):
            words.append("".join(held))
            held = []
        held.append(" " + piece)
    return [*words, "".join(held)]


class WordCache:
    """The encoded words of one Python worker, forgotten together when too many.

    ``encode_words`` gives one bytes value for each word of a list.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], size: int = REMEMBERED_WORDS):
        self._encode_words = encode_words
        self._size = size
        self._after_space: dict[str, bytes] = {}
        self._at_start: dict[str, bytes] = {}

    def learn(self, texts: list[str]) -> None:
        """Encode the new words of many texts in one call, which is faster than text by text."""
        if len(self._after_space) > self._size:
            self._after_space.clear()
        known, seen = self._after_space, set()
        for text in texts:
            seen.update(text.split(" ")[1:])
        new = list(filter(_opens_word, seen.difference(known)))
        known.update(zip(new, self._encode_words([" " + w for w in new]) if new else [], strict=True))

    def joined(self, text: str) -> bytes:
        """The encoded words of ``text`` in one value."""
        first, *rest = text.split(" ")
        try:
            return self._at_start[first] + b"".join(map(self._after_space.__getitem__, rest))
        except KeyError:
            return b"".join(self(text))

    def __call__(self, text: str) -> list[bytes]:
        """The encoded words of ``text``, in order."""
        first, *rest = text.split(" ")
        found = list(map(self._after_space.get, rest))
        if None in found:
            if len(self._after_space) > self._size:
                self._after_space.clear()
            new = [w for w in dict.fromkeys(rest) if w not in self._after_space]
            if not all(map(_opens_word, new)):
                return self._encode_words(words_at_spaces(text))
            self._after_space.update(zip(new, self._encode_words([" " + w for w in new]), strict=True))
            found = list(map(self._after_space.__getitem__, rest))
        if first not in self._at_start:
            if len(self._at_start) > self._size // 10:
                self._at_start.clear()
            self._at_start[first] = self._encode_words([first])[0]
        return [self._at_start[first], *found]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a whole text to its ids, by the tokenizers library.

    ``path`` names a byte-level BPE file of that library.  Strings that look like
    special tokens are ordinary text.  Null counts as the empty text.
    """
    words_of = _words_encoder(path)
    return lambda text: np.frombuffer(words_of.joined(text or ""), "<u4")


def encode_all(path: str, texts: list[str | None], end_id: int) -> list[bytes]:
    """Like :func:`text_encoder` for many texts at once, which takes less time.

    Each text's ids, then ``end_id``, are little-endian 32-bit integers.
    """
    words_of, end = _words_encoder(path), end_id.to_bytes(4, "little")
    texts = [text or "" for text in texts]
    words_of.learn(texts)
    return [words_of.joined(text) + end for text in texts]


@lru_cache(maxsize=2)
def _words_encoder(path: str) -> WordCache:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    opens_with_space = np.zeros(tokenizer.get_vocab_size(), bool)
    for token, i in tokenizer.get_vocab().items():
        opens_with_space[i] = token.startswith("Ġ")  # the byte alphabet's sign for a space

    def encode(text: str) -> np.ndarray:
        # Unlike encode(), the fast call does not track where tokens lie in the text.
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode_words(words: list[str]) -> list[bytes]:
        if len(words) == 1 or any(" " in w[1:] for w in words):
            return [encode("".join(words)).tobytes()]
        # One call for all words: each starts with the only space it holds.
        ids = encode("".join(words))
        starts = np.flatnonzero(opens_with_space[ids]) * 4
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip(starts, [*starts[1:], len(raw)], strict=True)]

    return WordCache(encode_words)


@lru_cache(maxsize=2)
def token_starts(path: str) -> Callable[[str], np.ndarray]:
    """A function from a whole text to the place, in code points, where each token begins.

    A token that continues a character begun by the one before it starts at that character.
    """
    from tokenizers import Tokenizer

    # The byte alphabet: visible Latin-1 characters stand for themselves, the other bytes follow from 256.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    octets = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokenizer = Tokenizer.from_file(path)
    begun = np.zeros(tokenizer.get_vocab_size(), np.int64)  # characters that begin in each token
    inside = np.zeros(len(begun), np.int64)  # 1 if a token continues a character
    for token, i in tokenizer.get_vocab().items():
        continues = [octets[c] & 0xC0 == 0x80 for c in token]
        begun[i], inside[i] = continues.count(False), continues[0]
    encode = text_encoder(path)

    def starts(text: str) -> np.ndarray:
        ids = encode(text)
        return np.cumsum(begun[ids]) - begun[ids] - inside[ids]

    return starts
