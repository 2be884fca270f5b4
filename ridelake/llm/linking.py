"""Links that hold a group of similar items together, without listing all pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect items 0 to n - 1 exactly as all linked pairs would.

    ``linked(i, rest)`` says which of the items ``rest`` link to item i.  Every item
    that is reached leaves the rest, so a group of m items gives m - 1 pairs and a
    large group of copies takes a few passes instead of a comparison of all pairs.
    """
    rest, left, right = np.arange(n), [], []
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            near = linked(i, rest)
            if near.any():
                found, rest = rest[near], rest[~near]
                left += [i] * len(found)
                right += found.tolist()
                reached += found.tolist()
    return np.array(left, np.int64), np.array(right, np.int64)


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Split sorted batches into one table for each run of rows that agree in ``keys``."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        values = [table[k].to_numpy() for k in keys]
        cuts = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
        if held and any(held[-1][k][-1].as_py() != table[k][0].as_py() for k in keys):
            yield pa.concat_tables(held)
            held = []
        for start, end in zip([0, *cuts], [*cuts, table.num_rows], strict=True):
            if start:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(start, end - start))
    if held:
        yield pa.concat_tables(held)
