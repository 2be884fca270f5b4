"""Complete weather series, and what weather is normal at a place."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.config import ensure_checkpoint_dir
from ridelake.operators.nearest import nearest_points
from ridelake.operators.sizing import bounded_broadcast
from ridelake.schemas import MEASURES

POINT_DAY = ["lat", "lon", "fecha"]


def fill_gaps(days: DataFrame, points: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every day from ``start`` to ``end`` of every point, with each missing measure taken from the
    nearest point that has it on that day.

    ``days`` holds one row of measures for a point (``lat``, ``lon``) and day.  ``own`` counts the
    measures that are the point's own.  Filled values never fill others, and a measure that no
    point has on a day stays null.  Only missing values are searched for, so the work follows the
    gaps and not the table.  Points without coordinates are left out.
    """
    ensure_checkpoint_dir(days.sparkSession)
    calendar = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("fecha")
    grid = points.select("lat", "lon").na.drop().distinct().select("lat", "lon", calendar)
    series = grid.join(days.select(*POINT_DAY, *MEASURES), POINT_DAY, "left").checkpoint()
    values = series.unpivot(POINT_DAY, MEASURES, "measure", "value")
    known = values.where("value IS NOT NULL")
    gaps = values.where("value IS NULL").select(F.struct(*POINT_DAY, "measure").alias("id"), *POINT_DAY, "measure")
    donors = nearest_points(gaps, known, within=["fecha", "measure"]).select(
        "id", F.col("near_lat").alias("lat"), F.col("near_lon").alias("lon"), "id.fecha", "id.measure")
    filled = donors.join(known, [*POINT_DAY, "measure"]).groupBy(*[F.col(f"id.{c}").alias(c) for c in POINT_DAY]).agg(
        *[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(f"near_{m}") for m in MEASURES])
    own = sum((F.col(m).isNotNull().cast("int") for m in MEASURES), F.lit(0))
    return series.join(filled, POINT_DAY, "left").select(
        *POINT_DAY, *[F.coalesce(m, f"near_{m}").alias(m) for m in MEASURES], own.alias("own"))


def monthly_normals(days: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """The mean of each measure at each point and calendar month over whole years, nulls skipped."""
    return (days.where(F.year("fecha").between(first_year, last_year)).groupBy("lat", "lon", F.month("fecha").alias("month"))
            .agg(*[F.avg(m).alias(f"{m}_normal") for m in MEASURES]))


def with_normals(panel: DataFrame, places: DataFrame, days: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Add to each row of ``panel`` (``provincia``, ``municipio``, ``fecha``) the day's weather at the
    place's coordinates and the normals of its month; what is not known is null.

    ``places`` has one pair of coordinates for each place.
    """
    normals = monthly_normals(days, first_year, last_year)
    located = panel.join(bounded_broadcast(places.select("provincia", "municipio", "lat", "lon")), ["provincia", "municipio"], "left")
    located = located.join(bounded_broadcast(days), POINT_DAY, "left").withColumn("month", F.month("fecha"))
    return located.join(bounded_broadcast(normals), ["lat", "lon", "month"], "left").select(
        *panel.columns, *MEASURES, *[f"{m}_normal" for m in MEASURES])
