"""Near-duplicate embeddings by repeated random projections.

Each pass hashes a vector to the signs of random projections.  Vectors that share a
hash form a bucket and are compared with each other.  Where a bucket holds more than a window of them, as in a crowd of vectors that
point much the same way, its mean is subtracted and the bucket is projected again.

Two similar vectors part at each bit with a chance that follows from their distance to
the subtracted mean.  Passes are repeated, for the vectors that need more of them, until
a pair just similar enough has been parted by every pass with a chance of ``MISSED`` at
most.  The links of all passes are joined into components, and the vectors of a component
are then compared with each other in full, so that a group larger than any window still
has all its links counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.linking import runs, spanning_links
from ridelake.operators.graph import connected_components

MIN_COSINE = 0.95
# Passes of the first round; each later one has as many as all before it.
PASSES = 6
WINDOW_ROWS = 4_096
MISSED = 0.001
# Vectors this close to their bucket's mean have one direction, which no projection splits.
SAME_DIRECTION = 1e-6
# Vectors of one component that one task compares with as many others.
SLICE_ROWS = 2_048


def _units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long vectors as rows of length 1, in double precision."""
    rows = np.array(column.to_pylist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _mixed(*parts: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of whole numbers, element by element."""
    mixed = np.zeros(1, np.uint64)
    for part in parts:
        mixed = (mixed ^ np.asarray(part, np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(32)
    return mixed.view(np.int64)


def _bucket(units: np.ndarray, nodes: np.ndarray, number: int, split: dict[int, tuple[np.ndarray, int]],
            min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's bucket in one pass, and the chance that a similar vector is there too.

    ``split`` has the mean of every bucket that is projected again and the bits to cut it by.
    """
    buckets, together = np.full(len(units), units.shape[1], np.int64), np.ones(len(units))
    distance = np.sqrt(max(0.0, 2 - 2 * min_cosine))
    todo = np.arange(len(units))
    while len(todo):
        moved = [todo[:0]]
        for bucket in np.unique(buckets[todo]).tolist():
            if bucket not in split:
                continue
            rows = todo[buckets[todo] == bucket]
            mean, bits = split[bucket]
            offsets = units[rows] - mean
            radius = np.linalg.norm(offsets, axis=1)
            planes = np.random.default_rng([number, bucket % (1 << 64)]).standard_normal((units.shape[1], bits))
            signs = (offsets @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64))
            # Where all link, parts dealt at random are connected by the other passes.
            same = radius < SAME_DIRECTION
            signs = np.where(same, _mixed(nodes[rows], number, bucket) & ((1 << bits) - 1), signs)
            # In a bucket narrower than the distance links abound, and no single one is needed.
            angle = 2 * np.arcsin(np.minimum(0.5, distance / (2 * np.maximum(radius, SAME_DIRECTION))))
            together[rows] *= np.where(same, 1, (1 - angle / np.pi) ** bits)
            buckets[rows] = _mixed(bucket, number, signs)
            moved.append(rows)
        todo = np.concatenate(moved)
    return buckets, together


def _placed(rows: DataFrame, numbers: range, split: dict[int, tuple[np.ndarray, int]], min_cosine: float) -> DataFrame:
    """``rows`` with their ``buckets`` in the passes ``numbers`` and ``missed`` brought up to date."""

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["dims"].to_numpy()
            for dims in np.unique(sizes):
                part = batch.filter(pa.array(sizes == dims))
                units, nodes = _units(part["embedding"]), part["node"].to_numpy()
                buckets, together = zip(*(_bucket(units, nodes, k, split, min_cosine) for k in numbers), strict=True)
                missed = part["missed"].to_numpy() * np.prod(1 - np.array(together), axis=0)
                yield pa.RecordBatch.from_arrays(
                    [part["dims"], part["node"], pa.array(list(units), pa.list_(pa.float64())), pa.array(missed),
                     pa.array(list(np.stack(buckets, axis=1)), pa.list_(pa.int64()))],
                    ["dims", "node", "embedding", "missed", "buckets"])

    return rows.select("dims", "node", "embedding", "missed").mapInArrow(
        place, "dims int, node long, embedding array<double>, missed double, buckets array<long>")


def _place_in_windows(rows: DataFrame, numbers: range, min_cosine: float, window: int) -> DataFrame:
    """``rows`` in buckets of at most ``window`` vectors.

    The driver holds the means of larger buckets, at most one for every ``window`` vectors
    of each pass and level.
    """
    split: dict[int, tuple[np.ndarray, int]] = {}
    while True:
        placed = _placed(rows, numbers, split, min_cosine)
        full = (placed.select(array_to_vector("embedding").alias("unit"), F.explode(F.array_distinct("buckets")).alias("bucket"))
                .groupBy("bucket").agg(F.count("*").alias("n"), Summarizer.mean(F.col("unit")).alias("mean"))
                .where(F.col("n") > window).collect())
        if not full:
            return placed
        split |= {r["bucket"]: (r["mean"].toArray(), max(1, round(np.log2(2 * r["n"] / window)))) for r in full}


def _bucket_links(placed: DataFrame, min_cosine: float) -> DataFrame:
    """Edges that connect the vectors of each bucket whose cosine is high enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, ["dims", "bucket"]):
            nodes, units = run["node"].to_numpy(), _units(run["embedding"])
            close = np.concatenate([units[i : i + 512] @ units.T >= min_cosine for i in range(0, len(units), 512)])
            np.fill_diagonal(close, False)
            some = np.flatnonzero(close.any(axis=1))
            a, b = spanning_links(len(some), lambda i, rest: close[some[i], some[rest]])
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(nodes[some[a]]), pa.array(nodes[some[b]])], ["a", "b"])

    order = ["dims", "bucket"]
    return (placed.select("dims", "node", "embedding", F.explode(F.array_distinct("buckets")).alias("bucket"))
            .repartition(*order).sortWithinPartitions(*order, "node").mapInArrow(compare, "a long, b long").distinct())


def _similar(distinct: DataFrame, min_cosine: float, passes: int, window: int) -> DataFrame:
    """Edges of as many passes as every vector needs."""
    rows, first, edges = distinct.withColumn("missed", F.lit(1.0)), 0, None
    while True:
        placed = _place_in_windows(rows, range(first, first + passes), min_cosine, window)
        found = _bucket_links(placed, min_cosine).checkpoint()
        edges = found if edges is None else edges.union(found)
        rows = placed.where(F.col("missed") > MISSED).drop("buckets").checkpoint()
        if rows.isEmpty():
            return edges.distinct()
        first += passes
        passes = first


def _count_links(members: DataFrame, min_cosine: float, slice_rows: int) -> DataFrame:
    """``node`` and ``near``: vectors of its component, itself and copies included, that it links to."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs(batches, ["component", "cell"]):
            left = cell["left"].to_numpy(zero_copy_only=False)
            units, copies = _units(cell["embedding"]), cell["copies"].to_numpy()
            near = (units[left] @ units[~left].T >= min_cosine) @ copies[~left]
            yield pa.RecordBatch.from_arrays([pa.array(cell["node"].to_numpy()[left]), pa.array(near)], ["node", "near"])

    sizes = members.groupBy("component").count()
    slices = F.ceil(F.col("count") / slice_rows)
    own = F.pmod(F.xxhash64("node"), slices)
    # Cell i * slices + j compares slice i, on the left, with slice j.
    sides = F.flatten(F.transform(F.sequence(F.lit(0), slices - 1), lambda other: F.array(
        F.struct((own * slices + other).alias("cell"), F.lit(True).alias("left")),
        F.struct((other * slices + own).alias("cell"), F.lit(False).alias("left")))))
    placed = members.join(sizes, "component").select(
        "component", "node", "embedding", "copies", F.explode(sides).alias("side")).select("*", "side.*").drop("side")
    return (placed.repartition("component", "cell").sortWithinPartitions("component", "cell")
            .mapInArrow(count, "node long, near long").groupBy("node").agg(F.sum("near").alias("near")))


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, passes: int = PASSES,
                           window: int = WINDOW_ROWS, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``min_cosine`` in the
    same component, ``component_id`` is the smallest ``vec_id`` that links lead to, and
    ``kept`` marks the row to keep of each component.  A vector that is null, empty, zero
    or holds a null or non-finite component links with nothing; vectors of different
    lengths never link.  Every row is a vector of its own, also without a ``vec_id`` or with
    one that others have; a component without any id has none.  Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = (F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    # Copies of a vector are compared once, whatever their number.
    distinct = rows.where("usable").groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).select(
        "*", F.monotonically_increasing_id().alias("node"), F.size("embedding").alias("dims")).checkpoint()
    edges = _similar(distinct, min_cosine, passes, window).checkpoint()
    linked = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    components = connected_components(linked, edges).checkpoint()
    near = _count_links(distinct.join(components, "node"), min_cosine, slice_rows)
    smallest = distinct.join(components, "node").groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    labels = components.join(smallest, "component").select("node", "smallest_id")
    found = (distinct.join(labels, "node", "left").join(near, "node", "left")
             .select("embedding", F.coalesce("smallest_id", "first_id").alias("found_component"),
                     F.coalesce("near", "copies").alias("near")))
    # Rows that cannot link have no partner to look for; a null key keeps them out of the join.
    keyed = rows.select("vec_id", F.when(F.col("usable"), F.col("embedding")).alias("embedding"))
    component = F.coalesce("found_component", "vec_id")
    return keyed.join(found, "embedding", "left").select(
        "vec_id", F.coalesce(F.col("near") - 1, F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
