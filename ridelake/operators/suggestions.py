"""Official names for places whose spelling no gazetteer entry matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.config import ensure_checkpoint_dir
from ridelake.operators.gazetteer import gazetteer_entries
from ridelake.operators.geocode import distinct_places, fold_both
from ridelake.operators.sizing import bounded_broadcast

# Distances tried in turn; places without a name that near go on to the next one.
DISTANCES = (2, 6)


def _letters(name: str) -> Column:
    """A bit for each letter that occurs in a name; letters may share a bit."""
    return F.aggregate(F.split(name, ""), F.lit(0).cast("long"), lambda bits, letter: bits.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 64)))


def unmatched_place_suggestions(usage: DataFrame, pages: DataFrame) -> DataFrame:
    """For each usage place that does not geocode, the most similar municipality of its province.

    Returns the place as spelled, ``suggested_id``, ``suggested_name`` and ``distance``: the letters to
    insert, delete or replace between the folded names; of equally near names the one of smallest
    id.  A place of an unknown province has nulls.  Places with a null name are left out.

    An edit changes a name's length by at most one and the set of its letters by at most two, so
    most names are ruled out before they are compared letter by letter.
    """
    ensure_checkpoint_dir(usage.sparkSession)
    entries = gazetteer_entries(pages).where("id IS NOT NULL AND centroide_lat IS NOT NULL AND centroide_lon IS NOT NULL")
    places, entries = fold_both(distinct_places(usage).na.drop(), entries)
    names = bounded_broadcast(entries.where("__pk IS NOT NULL AND __mk IS NOT NULL").select(
        "__pk", F.col("__mk").alias("name"), _letters("__mk").alias("name_letters"), "id", "nombre"))
    known = names.select("__pk", F.col("name").alias("__mk"))
    unmatched = places.join(known, ["__pk", "__mk"], "left_anti").withColumn("letters", _letters("__mk")).checkpoint()

    remaining, found = unmatched, []
    for most in (*DISTANCES, None):
        typed = F.col("__mk")
        if most is None:
            possible, distance = F.lit(True), F.levenshtein(typed, "name")
        else:
            possible = (F.abs(F.length(typed) - F.length("name")) <= most) & (
                F.bit_count(F.col("letters").bitwiseXOR(F.col("name_letters"))) <= 2 * most)
            distance = F.levenshtein(typed, "name", most)  # -1 beyond that distance
        near = remaining.join(names, "__pk").where(possible).withColumn("distance", distance).where("distance >= 0")
        best = near.groupBy("provincia", "municipio").agg(F.min(F.struct("distance", "id", "nombre")).alias("best")).checkpoint()
        found.append(best)
        remaining = remaining.join(best, ["provincia", "municipio"], "left_anti")
        if most is not None:
            remaining = remaining.checkpoint()
    best = found[0].union(found[1]).union(found[2])
    return unmatched.join(best, ["provincia", "municipio"], "left").select(
        "provincia", "municipio", F.col("best.id").alias("suggested_id"), F.col("best.nombre").alias("suggested_name"),
        F.col("best.distance").alias("distance"))
