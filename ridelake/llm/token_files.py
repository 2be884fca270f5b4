"""Token ids of a corpus as ORC files that can be read by stripe and by document.

Integer columns are run-length encoded, every stripe carries a row index with
minima and maxima, and a Bloom filter on the document id lets a lookup skip the
stripes that cannot hold it.  Documents lie in ascending order of their id over
all files, so each document also has a fixed place in the corpus-wide stream.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.batches import slices
from ridelake.llm.encoding import encode_all

STRIPE_BYTES = 64 << 20
INDEX_STRIDE_ROWS = 1_000
BLOOM_FALSE_POSITIVES = 0.01


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``text`` of every row and write it to ``folder``, ordered by ``doc_id``.

    A file row holds ``doc_id``, ``ids`` (the text's ids, then ``end_id``),
    ``n_tokens``, ``part`` (the file's number in id order) and ``part_start`` (ids
    before the document in its file).  Beside the files lie their totals.  A null text counts as empty and gives only
    ``end_id``; rows without a ``doc_id`` come first, repeated rows are all kept.
    Other columns are ignored.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids = encode_all(tokenizer_path, batch["text"].to_pylist(), end_id)
            lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            ends = np.cumsum(lengths)
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "ids": pa.ListArray.from_arrays(pa.array(offsets), values),
                "n_tokens": pa.array(lengths),
                "part": pa.array(np.full(len(ids), part, np.int32)),
                "part_start": pa.array(start + ends - lengths),
            })
            start += int(ends[-1])

    # The text, which is smaller than its ids, is what travels.
    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(encode, "doc_id long, ids array<int>, n_tokens long, part int, part_start long")
     .write.option("orc.stripe.size", STRIPE_BYTES)
     .option("orc.create.index", "true")
     .option("orc.row.index.stride", INDEX_STRIDE_ROWS)
     .option("orc.bloom.filter.columns", "doc_id")
     .option("orc.bloom.filter.fpp", BLOOM_FALSE_POSITIVES)
     .option("compression", "snappy")  # ids are run-length encoded already
     .orc(f"{folder}/tokens"))
    # One row for each file, so a look-up need not read the files before its own.
    (docs.sparkSession.read.orc(f"{folder}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
     .coalesce(1).write.parquet(f"{folder}/totals"))


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The rows of ``folder`` with ``start``, the ids before each document in the corpus.

    With ``doc_ids`` only those documents are read: the filter reaches the files,
    where row indexes and Bloom filters rule out stripes.
    """
    files, totals = spark.read.orc(f"{folder}/tokens"), spark.read.parquet(f"{folder}/totals")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, so neither the window nor the broadcast grows with the rows.
    starts = totals.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("before_part"))
    if doc_ids is not None:
        files = files.where(F.col("doc_id").isin(doc_ids))
    return files.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before_part") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def with_ids_crc32(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, over the ids as little-endian 32-bit integers."""
    kept = [c for c in rows.columns if c != "ids"]

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            raw = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes())
            ends = ids.offsets.to_numpy() * 4
            crc = [zlib.crc32(raw[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(crc, pa.int64())],
                                             [*kept, "ids_crc32"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(kept).schema)
    return rows.mapInArrow(digest, f"{schema}, ids_crc32 long")
