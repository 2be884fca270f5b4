"""Flatten the paged municipality gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.names import with_folds

ENTRY_FIELDS = ["id", "nombre", "provincia_id", "provincia_nombre", "centroide_lat", "centroide_lon"]


def gazetteer_entries(pages: DataFrame) -> DataFrame:
    """All municipios entries of all pages, one per distinct id.

    A page stored twice, or an entry repeated across pages, yields one entry;
    the smallest copy wins so the result is deterministic.
    """
    entries = pages.select(F.explode("municipios").alias("e")).select("e.*")
    best = F.min(F.struct(*[F.col(c) for c in ENTRY_FIELDS[1:]])).alias("b")
    return entries.groupBy("id").agg(best).select("id", *[F.col(f"b.{c}").alias(c) for c in ENTRY_FIELDS[1:]])


def read_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the paging rule to landed pages: offset order, a repeated page once,
    stop at the first empty page or once the entries read reach ``total``.

    Returns (kept pages, one-row report of total against entries read).  Only
    the page headers (a few dozen rows) go through the ordered window; the
    entries themselves stay distributed.
    """
    headers = pages.groupBy("inicio").agg(
        F.max("total").alias("total"),
        F.max(F.coalesce(F.size("municipios"), F.lit(0))).alias("n"),
    )
    w = Window.orderBy("inicio").rowsBetween(Window.unboundedPreceding, -1)
    headers = headers.select(
        "*",
        F.coalesce(F.sum("n").over(w), F.lit(0)).alias("read_before"),
        F.coalesce(F.min("n").over(w), F.lit(1)).alias("min_before"),
        F.first("total").over(Window.orderBy("inicio")).alias("service_total"),
    )
    kept = headers.where(
        (F.col("min_before") > 0) & (F.col("n") > 0) & (F.col("read_before") < F.col("service_total"))
    ).select("inicio")
    report = headers.agg(
        F.first("service_total").alias("total"),
        F.sum(F.when((F.col("min_before") > 0) & (F.col("read_before") < F.col("service_total")), F.col("n")).otherwise(0)).alias("entries_read"),
    )
    return pages.join(F.broadcast(kept), "inicio", "left_semi"), report


def harvest(pages: DataFrame) -> DataFrame:
    """Folded flat gazetteer as the annual job stores it: id, provincia,
    municipio (both Unicode-folded), lat, lon; null centroids kept."""
    kept, _ = read_pages(pages)
    entries = gazetteer_entries(kept)
    folded = with_folds(entries, {"provincia": "provincia_nombre", "municipio": "nombre"})
    return folded.select(
        "id", "provincia", "municipio",
        F.col("centroide_lat").alias("lat"), F.col("centroide_lon").alias("lon"),
    )


def duplicate_names(pages: DataFrame) -> DataFrame:
    """Folded (province, name) groups holding two or more distinct ids."""
    entries = with_folds(gazetteer_entries(pages), {"provincia": "provincia_nombre", "municipio": "nombre"})
    groups = entries.where(F.col("id").isNotNull()).groupBy("provincia", "municipio").agg(
        F.countDistinct("id").alias("entries"),
        F.array_sort(F.collect_set("id")).alias("ids"),
    )
    return groups.where(F.col("entries") >= 2)
