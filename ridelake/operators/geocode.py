"""Geocoding: give usage places gazetteer coordinates."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.gazetteer import gazetteer_entries
from ridelake.operators.names import name_map
from ridelake.operators.sizing import bounded_broadcast


def distinct_places(usage: DataFrame) -> DataFrame:
    """Distinct raw (provincia, municipio) pairs, compared exactly, nulls included."""
    return usage.select("provincia", "municipio").distinct()


def fold_both(places: DataFrame, gaz: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unicode-fold place and gazetteer names through one broadcast map.

    The places feed both the name map and the join, so they are kept after the
    first evaluation: usage is scanned once for its distinct places.
    """
    places = places.persist(StorageLevel.MEMORY_AND_DISK)
    names = reduce(DataFrame.unionAll, [
        places.select("provincia"), places.select("municipio"),
        gaz.select("provincia_nombre"), gaz.select("nombre"),
    ])
    m = bounded_broadcast(name_map(names))

    def fold(df, src, out):
        mm = m.select(F.col("raw").alias(f"__r_{out}"), F.col("folded").alias(out))
        return df.join(mm, df[src] == mm[f"__r_{out}"], "left").drop(f"__r_{out}")

    p = fold(fold(places, "provincia", "__pk"), "municipio", "__mk")
    g = fold(fold(gaz, "provincia_nombre", "__pk"), "nombre", "__mk")
    return p, g


def place_matches(places: DataFrame, pages: DataFrame, require_centroid: bool = True) -> DataFrame:
    """Every (place, gazetteer entry) pair whose folded province and name agree.

    Output: provincia, municipio (usage spelling), __pk, __mk (folded keys), id,
    nombre, provincia_nombre, lat, lon.  The gazetteer (a few thousand rows,
    not growing with usage) is broadcast after a size check.
    """
    gaz = gazetteer_entries(pages)
    if require_centroid:
        gaz = gaz.where(F.col("centroide_lat").isNotNull() & F.col("centroide_lon").isNotNull())
    p, g = fold_both(places, gaz)
    g = bounded_broadcast(g.select(
        "__pk", "__mk", "id", "nombre", "provincia_nombre",
        F.col("centroide_lat").alias("lat"), F.col("centroide_lon").alias("lon"),
    ).where(F.col("__pk").isNotNull() & F.col("__mk").isNotNull()))
    return p.join(g, ["__pk", "__mk"], "inner")


def geocode_places(usage: DataFrame, pages: DataFrame, folded_names: bool = False) -> DataFrame:
    """Distinct usage places with their gazetteer centroids; misses dropped.

    Keeps the usage spelling (annual job) or, with ``folded_names``, outputs
    the folded names (single-day job).  Two spellings of a place give two rows
    and a name repeated in the gazetteer one row per entry.
    """
    m = place_matches(distinct_places(usage), pages)
    if folded_names:
        out = m.select(F.col("__pk").alias("provincia"), F.col("__mk").alias("municipio"), "lat", "lon")
    else:
        out = m.select("provincia", "municipio", "lat", "lon")
    return out.na.drop()


def unmatched_places(usage: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct raw places (nulls included) that no gazetteer entry with a
    centroid matches after folding."""
    places = distinct_places(usage)
    matched = place_matches(places.na.drop(), pages).select("provincia", "municipio").distinct()
    return places.join(
        matched,
        (places["provincia"].eqNullSafe(matched["provincia"])) & (places["municipio"].eqNullSafe(matched["municipio"])),
        "left_anti",
    )
