"""Pack documents into training sequences of fixed length with little padding.

A document longer than a sequence fills whole sequences by itself; what is left
of it is packed first-fit decreasing.  The bins of a group stand in a tournament
tree of free space, so the first bin that fits is found in logarithmic time.
Groups are random and hold a bounded number of pieces, however long the documents
are: they are packed independently, in parallel, and no source, length or text that
is often repeated dominates one of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.batches import slices
from ridelake.llm.encoding import encode_all

SEQUENCE_TOKENS = 1024
GROUP_PIECES = 8_192


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; items are placed from the longest to the shortest.

    Node k of the tree holds the most free space of any bin below it, with its
    children at 2k and 2k + 1, so a descent that prefers the left child ends at the
    first bin with room.
    """
    n = len(lengths)
    leaves = 1 << max(0, n - 1).bit_length()
    free = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if free[node] < length:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - free[node]
        free[node] -= length
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = SEQUENCE_TOKENS,
                  with_ids: bool = True) -> DataFrame:
    """Encode every text, append ``end_id`` and cut the ids into pieces of ``length``.

    Returns ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers), ``doc_tokens`` and,
    if asked for, ``ids``.  Only a document's last piece can be shorter.  A null text
    counts as empty; repeated rows are all kept; other columns are ignored.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            texts = encode_all(tokenizer_path, batch["text"].to_pylist(), end_id)
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), texts, strict=True):
                for start in range(0, len(ids), 4 * length):
                    piece = ids[start : start + 4 * length]
                    row = (doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                    rows.append((*row, np.frombuffer(piece, "<i4")) if with_ids else row)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    types = [pa.int64()] * 5 + [pa.list_(pa.int32())]
    schema = ", ".join(f"{c} {'array<int>' if c == 'ids' else 'long'}" for c in names)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def most_pieces(docs: DataFrame, length: int = SEQUENCE_TOKENS) -> int:
    """At most so many pieces come from the documents: no token is shorter than a byte."""
    return docs.agg(F.sum(F.floor(F.coalesce(F.octet_length("text"), F.lit(0)) / length) + 1)).first()[0] or 0


def pack_pieces(pieces: DataFrame, expected: int, capacity: int = SEQUENCE_TOKENS,
                group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; the pieces of a sequence leave no gap.

    ``expected`` is the number of pieces, or a bound such as :func:`most_pieces`, and sets how
    many random groups there are.  ``length`` is between 1 and ``capacity``; all other columns
    pass through.
    """
    groups = max(1, -(-expected // group_pieces))

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), capacity)
        sequences = bins * groups + rows["packing_group"][0].as_py()
        return (rows.drop_columns("packing_group").append_column("sequence_id", pa.array(sequences))
                .append_column("offset", pa.array(offsets)))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    grouped = pieces.withColumn("packing_group", F.floor(F.rand(seed=0) * groups))
    return grouped.groupBy("packing_group").applyInArrow(pack, f"{columns}, sequence_id long, offset long")
