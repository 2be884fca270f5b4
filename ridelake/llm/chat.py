"""Chat conversations with typed content parts as marked-up training text.

A turn is ``<|turn|>ROLE<|text|>CONTENT<|end|>``.  Text can never be taken for a mark:
control strings inside it are broken by a backslash, which reading back removes.
Images, audio and documents become placeholders in their place among the text, each
with the number of tokens that its encoder will put there.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.batches import slices

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this template and of others in wide use, and the escape itself.
_CONTROL = re.compile(r"\\|<\||</?s>|\[/?INST\]|<</?SYS>>")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 256

PART_TYPE = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
FORMATTED = ("conv_id long, turn long, role string, formatted string, loss_start int, loss_end int, "
             "attachments array<struct<kind: string, ref: string, at: int, tokens: int>>, placeholder_tokens long")


def escape(text: str) -> str:
    """Break every control string after its first character; double every backslash."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@dataclass
class PartVisitor:
    """Flattens the content parts of one turn in order, noting what they attach."""

    out: list[str] = field(default_factory=list)
    length: int = 0
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        handler = getattr(self, f"visit_{part['kind']}", None)
        if handler is None:
            raise ValueError(f"unknown kind of content part: {part['kind']!r}")
        handler(part)

    def _put(self, text: str) -> None:
        self.out.append(text)
        self.length += len(text)

    def _attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "ref": part.get("ref"), "at": self.length, "tokens": tokens})
        self._put(f"<|{part['kind']}|>")

    def visit_text(self, part: dict) -> None:
        self._put(escape(part.get("text") or ""))

    def visit_image(self, part: dict) -> None:
        across, down = (-(-(part.get(side) or 1) // PATCH_PIXELS) for side in ("width", "height"))
        self._attach(part, across * down)

    def visit_audio(self, part: dict) -> None:
        self._attach(part, max(1, round((part.get("seconds") or 0) * AUDIO_TOKENS_PER_SECOND)))

    def visit_document(self, part: dict) -> None:
        self._attach(part, max(1, part.get("pages") or 1) * TOKENS_PER_PAGE)


def format_turns(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render every turn: ``conv_id``, ``turn``, ``role`` and ``parts`` in, columns FORMATTED out.

    A conversation's training text is its turns' ``formatted`` in order of ``turn``.
    The loss covers ``loss_start`` to ``loss_end`` (code points), the content of turns
    by ``trained_role``, and nothing elsewhere.  ``at`` is an attachment's place in the
    content.  Null roles, texts and part lists count as empty; rows are never dropped
    and other columns are ignored.
    """

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in slices(batches):
            rows = []
            for row in batch.to_pylist():
                visitor = PartVisitor()
                for part in row["parts"] or []:
                    visitor.visit(part)
                head = f"{TURN}{escape(row['role'] or '')}{TEXT}"
                trained = visitor.length if row["role"] == trained_role else 0
                rows.append({
                    "conv_id": row["conv_id"], "turn": row["turn"], "role": row["role"],
                    "formatted": head + "".join(visitor.out) + END,
                    "loss_start": len(head), "loss_end": len(head) + trained, "attachments": visitor.attachments,
                    "placeholder_tokens": sum(a["tokens"] for a in visitor.attachments)})
            schema = schema or pa.schema([
                ("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("formatted", pa.string()),
                ("loss_start", pa.int32()), ("loss_end", pa.int32()),
                ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("at", pa.int32()),
                                                    ("tokens", pa.int32())]))),
                ("placeholder_tokens", pa.int64())])
            yield pa.RecordBatch.from_pylist(rows, schema)

    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "parts").mapInArrow(
        render, FORMATTED)


def text_parts(column: str = "text") -> F.Column:
    """A list with one text part, for tables whose turns are plain text."""
    absent = [F.lit(None).alias(name) for name in ("ref", "width", "height", "seconds", "pages")]
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(column, F.lit("")).alias("text"), *absent)).cast(
        f"array<{PART_TYPE}>")


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted turns and digest each conversation.

    Per ``conv_id``: ``n_turns``, ``turns_sha256`` (role, line break, text, line break of
    each turn), ``loss_chars`` and ``loss_sha256`` (all text under the loss, unescaped)
    and ``formatted_chars``.  Turns stream by in order, so a conversation of any length
    takes little memory.  Rows without a turn number come first, equal ones in text order.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        current, state, done = object(), None, []

        def close() -> None:
            if state:
                n, turns, loss_chars, loss, chars = state
                done.append((current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

        def flush() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True)) or [[]] * len(names)
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            for conv_id, text, a, b in zip(*(batch[c].to_pylist() for c in (
                    "conv_id", "formatted", "loss_start", "loss_end")), strict=True):
                if conv_id != current or state is None:
                    close()
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, content = text.removeprefix(TURN).removesuffix(END).split(TEXT, 1)
                state[1].update(f"{unescape(role)}\n{unescape(content)}\n".encode())
                trained = unescape(text[a:b])
                state[3].update(trained.encode())
                state[0], state[2], state[4] = state[0] + 1, state[2] + len(trained), state[4] + len(text)
            yield flush()
        close()
        yield flush()

    ordered = (formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "formatted"))
    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
