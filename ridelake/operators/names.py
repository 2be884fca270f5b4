"""Attach folded place names to a table.

The Unicode fold needs Python, so it is computed once per *distinct* name and
joined back through a size-checked broadcast map: the fact table never leaves
the JVM and is never shuffled for it.  The two JVM folds are plain expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.text import JVM_FOLDS, fold_unicode_udf, strip_accents_udf
from ridelake.operators.sizing import bounded_broadcast


def name_map(names: DataFrame, fold: str = "unicode") -> DataFrame:
    """(raw, folded) for each distinct non-null string in the single column of ``names``."""
    raw = names.toDF("raw").where(F.col("raw").isNotNull()).distinct()
    if fold == "unicode":
        udf = fold_unicode_udf()
    elif fold == "stripped":
        udf = strip_accents_udf()
    else:
        return raw.select("raw", JVM_FOLDS[fold](F.col("raw")).alias("folded"))
    return raw.select("raw", udf(F.col("raw")).alias("folded"))


def with_folds(df: DataFrame, columns: dict[str, str], fold: str = "unicode",
               names: DataFrame | None = None) -> DataFrame:
    """Add ``out = fold(in)`` for each ``out: in`` in ``columns``; null stays null.

    ``names`` optionally supplies the distinct raw strings (one column) so the
    fact table is not scanned again to find them.
    """
    if fold in JVM_FOLDS:
        return df.withColumns({out: JVM_FOLDS[fold](F.col(src)) for out, src in columns.items()})
    if names is None:
        names = reduce(DataFrame.unionAll, [df.select(F.col(src)) for src in set(columns.values())])
    mapping = bounded_broadcast(name_map(names, fold))
    for out, src in columns.items():
        m = mapping.select(F.col("raw").alias(f"__raw_{out}"), F.col("folded").alias(out))
        df = df.join(m, df[src] == m[f"__raw_{out}"], "left").drop(f"__raw_{out}")
    return df
