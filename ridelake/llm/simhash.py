"""Near-duplicate documents by SimHash fingerprints and search in subspaces.

Two random 64-bit fingerprints lie about 32 bits apart, give or take four, so in
the whole space a bound of four bits lets a vantage-point tree discard almost
nothing.  The search therefore starts in subspaces.  Cut the 64 bits into six
blocks: fingerprints that differ in at most four bits agree wholly in at least two
blocks.  By the bits of two blocks the fingerprints split into shards that never
overlap.  Each fingerprint is looked up in the fifteen shards its partners can lie in,
and is compared there over all 64 bits with those that no link has reached yet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.config import work_dir
from ridelake.llm.batches import slices
from ridelake.llm.linking import runs, spanning_links
from ridelake.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Beyond this many fingerprints a shard is searched as pairs of slices, in several tasks.
SHARD_FINGERPRINTS = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the shingles of ``text``, with A-Z in lower case.

    A bit is set if it is set in over half of the shingles' 64-bit hashes, repeats
    included.  A shorter text is one shingle; a text without words, or null, gives 0.
    """
    words = (text or "").encode().lower().split()  # bytes: only ASCII letters and white space count
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(0, len(words) - shingle_words)
    spans = zip(starts[: last + 1].tolist(), ends[-(last + 1) :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        octets = hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every row; other columns are ignored."""

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of, "doc_id long, fingerprint long")


def _subspaces(max_distance: int) -> list[int]:
    """Bit masks such that any two values within ``max_distance`` agree under at least one."""
    edges = np.linspace(0, 64, max_distance + 3).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]  # as signed longs


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE,
                      shard_fingerprints: int = SHARD_FINGERPRINTS) -> DataFrame:
    """Edges ``a``, ``b`` that connect the distinct values of ``fingerprint`` as all pairs
    within ``max_distance`` bits do, but for repeats linear in their number."""
    shard = ["subspace", "shard"]
    placed = prints.select("fingerprint", F.posexplode(F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in _subspaces(max_distance)))).alias(*shard))
    shared = placed.groupBy(*shard).count().where("count > 1")
    # A large shard is cut into random slices, and every two slices meet in one cell.
    count = F.ceil(F.col("count") / shard_fingerprints)
    own = F.pmod(F.xxhash64("fingerprint"), count)
    cells = placed.join(shared, shard).select(*shard, "fingerprint", F.explode(F.transform(
        F.sequence(F.lit(0), count - 1), lambda other: F.least(own, other) * count + F.greatest(own, other)
    )).alias("cell"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs(batches, [*shard, "cell"]):
            values = cell["fingerprint"].to_numpy()
            a, b = spanning_links(
                len(values), lambda i, rest: np.bitwise_count((values[rest] ^ values[i]).view(np.uint64)) <= max_distance)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(values[a]), pa.array(values[b])], ["a", "b"])

    return (cells.repartition(*shard, "cell").sortWithinPartitions(*shard, "cell")
            .mapInArrow(search, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents link if their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to.  Copies share a
    fingerprint and are compared once.  Null and empty texts have fingerprint 0.
    """
    prints = fingerprints(docs, shingle_words).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    edges = link_fingerprints(firsts, max_distance).checkpoint()
    linked = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels = connected_components(linked, edges).withColumnRenamed("node", "fingerprint")
    labelled = firsts.join(labels, "fingerprint", "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    components = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The row of ``docs`` with the smallest ``doc_id`` of each group, all columns kept.

    Every row counts as a document of its own: rows without a ``doc_id`` and different
    texts under one ``doc_id`` stay unless their text has a near-duplicate.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "documents")
    # Row numbers can change when a table is read again, so they are written down first.
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = near_duplicate_groups(rows.select(F.col("__row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("__row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"]
    kept = rows.select("__row", "doc_id").join(groups, "__row").groupBy("component_id").agg(first.alias("__row"))
    return rows.join(kept, "__row", "left_semi").drop("__row")
