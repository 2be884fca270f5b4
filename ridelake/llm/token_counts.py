"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections apart gives other tokens at their edges and miscounts them.  Here a
document is encoded once, its tokens keep their places in the text, and each token is
joined to the section whose interval holds it.  A token that crosses a boundary counts
for the section in which it begins, so the counts of a document add up to its tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.batches import slices
from ridelake.llm.encoding import token_starts

SECTION_BREAK = "\n"


def section_starts(text: str, separator: str = SECTION_BREAK) -> np.ndarray:
    """Where each section begins, in code points; its separator ends a section."""
    lengths = np.array([len(part) + len(separator) for part in text.split(separator)], np.int64)
    return np.cumsum(lengths) - lengths


def count_section_tokens(docs: DataFrame, tokenizer_path: str, separator: str = SECTION_BREAK) -> DataFrame:
    """One row per section: ``doc_id``, ``section``, ``start``, ``end`` and ``n_tokens``.

    Sections are what ``separator`` parts, numbered from 0; ``start`` and ``end`` are code
    points.  ``crossing`` counts those of the tokens that reach into the next section.  A
    null or empty text is one empty section.  Repeated rows are all counted and other
    columns are ignored.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts_of = token_starts(tokenizer_path)
        for batch in slices(batches):
            found: list[tuple] = []
            sizes = []
            for text in batch["text"].to_pylist():
                text = text or ""
                starts, tokens = section_starts(text, separator), starts_of(text)
                ends = np.append(starts[1:], len(text))
                owner = np.searchsorted(starts, tokens, side="right") - 1
                beyond = np.append(tokens[1:], len(text)) > ends[owner] if len(tokens) else tokens
                found.append((np.arange(len(starts)), starts, ends, np.bincount(owner, minlength=len(starts)),
                              np.bincount(owner[beyond.astype(bool)], minlength=len(starts))))
                sizes.append(len(starts))
            columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found, strict=True)]
            doc_ids = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
            yield pa.RecordBatch.from_arrays([doc_ids, *columns],
                                             ["doc_id", "section", "start", "end", "n_tokens", "crossing"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, section long, start long, end long, n_tokens long, crossing long")
