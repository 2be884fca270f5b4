"""Exact statistics of numeric columns, quartiles included, in memory that does not grow with the data.

An exact quantile needs the values at certain ranks.  Counting values in equal ranges tells in
which one a rank lies; that range is then counted the same way, until it holds a single value.
Each pass narrows a range 4,096 times, so two or three passes serve most columns.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 4_096
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def _values(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row (``c``, ``v``) for each value; null and NaN are left out."""
    pairs = [F.struct(F.lit(i).alias("c"), F.nanvl(F.col(f"`{name}`").cast("double"), F.lit(None).cast("double")).alias("v"))
             for i, name in enumerate(columns)]
    return df.select(F.inline(F.array(*pairs))).where("v IS NOT NULL")


def _at_ranks(values: DataFrame, wanted: dict[tuple[int, float, float], dict[int, int]]) -> dict[tuple[int, int], float]:
    """The value of each column at each wanted rank.

    ``wanted`` maps a column and the least and greatest value of a range to ranks: their place in
    the whole column, and in the range.
    """
    found = {}
    while wanted:
        for (c, low, high), ranks in list(wanted.items()):
            if low == high:
                found.update({(c, rank): low for rank in ranks})
                del wanted[c, low, high]
        if not wanted:
            break
        ranges = values.sparkSession.createDataFrame([(*key,) for key in wanted], "c int, low double, high double")
        place = F.least(F.lit(RANGES - 1), F.floor((F.col("v") - F.col("low")) / (F.col("high") - F.col("low")) * RANGES))
        inside = values.join(F.broadcast(ranges), "c").where("v BETWEEN low AND high")  # a few ranges a column
        counted = inside.groupBy("c", "low", "high", place.alias("place")).agg(
            F.count("*").alias("n"), F.min("v").alias("first"), F.max("v").alias("last")).orderBy("place").collect()
        narrower: dict[tuple[int, float, float], dict[int, int]] = {}
        before = dict.fromkeys(wanted, 0)
        for row in counted:
            key = row.c, row.low, row.high
            for rank, offset in wanted[key].items():
                if before[key] <= offset < before[key] + row.n:
                    narrower.setdefault((row.c, row.first, row.last), {})[rank] = offset - before[key]
            before[key] += row.n
        wanted = narrower
    return found


def column_statistics(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name``, ``n``, ``mean``, ``std``, ``min``, ``q25``, ``q50``, ``q75`` and ``max`` of numeric columns.

    Quartiles are exact and interpolated between neighbouring values.  Null and NaN do not
    count; a column without values has ``n`` 0 and nulls, one with a single value no ``std``.
    Values are finite.
    """
    values = _values(df, columns)
    totals = {r.c: r for r in values.groupBy("c").agg(
        F.count("*").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max")).collect()}
    places = {c: {name: q * (t.n - 1) for name, q in QUARTILES.items()} for c, t in totals.items()}
    wanted = {(c, t.min, t.max): {r: r for p in places[c].values() for r in (math.floor(p), math.ceil(p))}
              for c, t in totals.items()}
    at = _at_ranks(values, wanted)
    rows = []
    for c, name in enumerate(columns):
        if (t := totals.get(c)) is None:
            rows.append((name, 0, *[None] * 7))
            continue
        quartiles = []
        for p in places[c].values():
            below, above = at[c, math.floor(p)], at[c, math.ceil(p)]
            quartiles.append(below + (above - below) * (p - math.floor(p)))
        rows.append((name, t.n, t.mean, t.std, t.min, *quartiles, t.max))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, n bigint, mean double, std double, min double, q25 double, q50 double, q75 double, max double")
