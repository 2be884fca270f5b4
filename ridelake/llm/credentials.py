"""Secrets in text: fixed patterns, and formats learned from the secrets they find.

Patterns find credentials that are assigned by name, access keys and long hexadecimal
strings.  From these labelled examples a probabilistic automaton is inferred for each
kind: the examples form a prefix tree whose states are merged as long as their
statistics agree.  Every other string that could be a credential is then scored by how
likely the automata are to write it, and is reported if it fits as well as the
examples do.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.batches import slices

ASSIGNED = re.compile(
    r"""(?:(?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED_CHARS = 6
KINDS = ("assign", "access", "hex", "learned")
# What else could be a credential has letters and digits.
MIXED = re.compile(r"(?=[^0-9]*[0-9])[^A-Za-z]*[A-Za-z]")
# Between a name and its value; an equals sign at the end only fills up the value.
NAMED = re.compile(r".*=(?=[^=])")
PART = re.compile(r"[^.]+")

# The automata are inferred from at most so many examples of each kind.
EXAMPLES = 400
# Longer credentials are not learned from; signed web tokens take several hundred characters.
LONGEST_EXAMPLE = 2_048
MERGE_CONFIDENCE = 0.05
# A candidate must be as likely, per character, as all but this share of the examples.
UNLIKELY_EXAMPLES = 0.02

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and credential of every match of the fixed patterns."""
    found = [(m.start(), m.end(), "assign", m[1]) for m in ASSIGNED.finditer(text) if len(m[1]) >= MIN_ASSIGNED_CHARS]
    found += [(m.start(), m.end(), "access", m[0]) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), m.end(), "hex", m[0]) for m in HEXADECIMAL.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


class Automaton:
    """A probabilistic automaton inferred from example strings.

    ``follow[state]`` maps a character to the next state, ``seen[state]`` counts each
    character there and ``ends[state]`` the examples that end there.
    """

    def __init__(self, examples: Iterable[str]):
        self.follow: list[dict[str, int]] = [{}]
        self.seen: list[dict[str, int]] = [{}]
        self.ends = [0]
        for example in examples:
            state = 0
            for c in example:
                self.seen[state][c] = self.seen[state].get(c, 0) + 1
                if c not in self.follow[state]:
                    self.follow[state][c] = len(self.ends)
                    self.follow.append({})
                    self.seen.append({})
                    self.ends.append(0)
                state = self.follow[state][c]
            self.ends[state] += 1
        self._merge_states()

    def _visits(self, state: int) -> int:
        return self.ends[state] + sum(self.seen[state].values())

    def _agree(self, a: int, b: int) -> bool:
        """Whether two states and all that follows could come from one distribution (Hoeffding)."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._visits(a), self._visits(b)
            if not n or not m:
                continue
            bound = math.sqrt(0.5 * math.log(2 / MERGE_CONFIDENCE)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            shares = [(self.ends[a] / n, self.ends[b] / m)]
            shares += [(self.seen[a].get(c, 0) / n, self.seen[b].get(c, 0) / m) for c in self.seen[a] | self.seen[b]]
            if any(abs(p - q) > bound for p, q in shares):
                return False
            pairs += [(self.follow[a][c], self.follow[b][c]) for c in self.follow[a].keys() & self.follow[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the tree below ``state`` to what follows ``into``."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.ends[into] += self.ends[state]
            for c, n in self.seen[state].items():
                self.seen[into][c] = self.seen[into].get(c, 0) + n
            for c, target in self.follow[state].items():
                if c in self.follow[into]:
                    pairs.append((self.follow[into][c], target))
                else:
                    self.follow[into][c] = target

    def _merge_states(self) -> None:
        """Settle states from the root outwards; each joins the first settled one that agrees."""
        settled, edge = [0], [(0, c) for c in sorted(self.follow[0])]
        while edge:
            parent, c = edge.pop(0)
            state = self.follow[parent][c]
            if state in settled:
                continue
            match = next((s for s in settled if self._agree(s, state)), None)
            if match is None:
                settled.append(state)
            else:
                self.follow[parent][c] = match
                self._fold(match, state)
            edge = [(s, c) for s in settled for c in sorted(self.follow[s]) if self.follow[s][c] not in settled]

    def likelihood(self, text: str) -> float:
        """Mean log-probability of a character of ``text``, its end included."""
        state, total = 0, 0.0
        for c in text:
            n = self.seen[state].get(c, 0)
            if not n:
                return -math.inf
            total += math.log(n / self._visits(state))
            state = self.follow[state][c]
        return total / max(1, len(text))


class Formats:
    """The automaton of each kind with the length and likelihood that a candidate must reach.

    Candidates are runs of letters, digits and the other characters that examples hold.
    """

    def __init__(self, examples: dict[str, list[str]]):
        self.learned = []
        for _, strings in sorted(examples.items()):
            automaton = Automaton(strings)
            scores = sorted(map(automaton.likelihood, strings))
            self.learned.append((automaton, min(map(len, strings)), scores[int(len(scores) * UNLIKELY_EXAMPLES)]))
        others = re.escape("".join(sorted({c for strings in examples.values() for s in strings for c in s if not c.isalnum()})))
        shortest = min((chars for _, chars, _ in self.learned), default=1)
        self.run = re.compile(f"(?<![A-Za-z0-9{others}])(?=[A-Za-z{others}]*[0-9])[A-Za-z0-9{others}]{{{shortest},}}")

    def fits(self, candidate: str) -> bool:
        return MIXED.match(candidate) is not None and any(
            len(candidate) >= chars and automaton.likelihood(candidate) >= least for automaton, chars, least in self.learned)

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Start and end of what fits: a whole run, else the value after a name, else parts between dots."""
        for m in self.run.finditer(text) if self.learned else ():
            run = m[0].rstrip(".")  # the end of a sentence
            named = NAMED.match(run)
            starts = [0, named.end()] if named else [0]
            fitting = [(a, len(run)) for a in starts if self.fits(run[a:])][:1]
            for a, b in fitting or [p.span() for p in PART.finditer(run, starts[-1]) if self.fits(p[0])]:
                yield m.start() + a, m.start() + b


def secret_spans(text: str, formats: Formats) -> list[Span]:
    """Spans of the patterns, and of learned formats where no pattern matched."""
    found = [(a, b, kind) for a, b, kind, _ in pattern_spans(text)]
    extra = [(a, b, "learned") for a, b in formats.spans(text)]
    extra = [s for s in extra if not any(a < s[1] and s[0] < b for a, b, _ in found)]
    return sorted(found + extra, key=lambda s: (s[0], KINDS.index(s[2])))


def redact(text: str, spans: list[Span], mask: str = "[SECRET]") -> str:
    """``text`` with each stretch covered by spans replaced by ``mask``."""
    out, end = [], 0
    for a, b, _ in spans:
        if a >= end:
            out += [text[end:a], mask]
        end = max(end, b)
    return "".join([*out, text[end:]])


def learn_formats(docs: DataFrame, examples: int = EXAMPLES, longest: int = LONGEST_EXAMPLE) -> Formats:
    """Infer formats from a random sample of at most ``examples`` distinct credentials of each kind.

    Credentials of more than ``longest`` characters are found by their pattern but not learned from.
    """

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = {(kind, value) for text in batch["text"].to_pylist() for _, _, kind, value in pattern_spans(text or "")
                     if len(value) <= longest}
            columns = list(zip(*found, strict=True)) or [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["kind", "value"])

    by_chance = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    sample = (docs.select("text").mapInArrow(label, "kind string, value string").distinct()
              .withColumn("place", F.row_number().over(by_chance)).where(F.col("place") <= examples).collect())
    kinds: dict[str, list[str]] = {}
    for row in sorted(sample, key=lambda r: (r["kind"], r["place"])):
        kinds.setdefault(row["kind"], []).append(row["value"])
    return Formats(kinds)


def _in_texts(docs: DataFrame, formats: Formats, values, columns: str) -> DataFrame:
    """Replace or add columns by ``values(text, spans)`` of each row, keeping the others."""
    names = [c.split()[0] for c in columns.split(", ")]
    kept = [c for c in docs.columns if c not in names]
    types = [pa.int64() if c.endswith(" long") else pa.string() for c in columns.split(", ")]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [values(t, secret_spans(t or "", formats)) for t in batch["text"].to_pylist()]
            added = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *added], [*kept, *names])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(kept).schema]
    return docs.mapInArrow(scan, ", ".join([*schema, columns])) if docs.columns else docs


def find_secrets(docs: DataFrame, formats: Formats) -> DataFrame:
    """``doc_id``, the number of matches of each pattern, ``base_sha256`` and ``spans``.

    ``spans`` lists ``kind:start:end`` of every secret in code points, the end exclusive;
    ``base_sha256`` digests the same list without learned formats.  A null text is empty.
    """

    def digest(_: str | None, spans: list[Span]) -> tuple:
        listed = [f"{kind}:{a}:{b}" for a, b, kind in spans]
        base = ",".join(s for s in listed if not s.startswith("learned"))
        counts = [sum(s[2] == kind for s in spans) for kind in KINDS[:3]]
        return *counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(listed)

    return _in_texts(docs.select("doc_id", "text"), formats, digest,
                     "n_assign long, n_access long, n_hex long, base_sha256 string, spans string").drop("text")


def redact_secrets(docs: DataFrame, formats: Formats) -> DataFrame:
    """``docs`` with every secret in ``text`` masked; rows without one stay as they are."""
    masked = _in_texts(docs, formats, lambda t, spans: (redact(t, spans) if spans else t,), "text string")
    return masked.select(docs.columns)
