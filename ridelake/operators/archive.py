"""Weather from the landed multi-year archive, by coordinates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.dates import parse_day
from ridelake.operators.sizing import bounded_broadcast
from ridelake.operators.weather import decoded_days, successful
from ridelake.schemas import MEASURES
from ridelake.sources.versions import VersionedTable

ARCHIVE_MEASURES = ["temperature_2m_max", "temperature_2m_min", "precipitation_sum", "windspeed_10m_max"]


def archive_days(archive: DataFrame, start: dt.date, end: dt.date, timezone: str, places: DataFrame | None = None) -> DataFrame:
    """The latest record of each point and day from ``start`` to ``end``, both included.

    With ``places`` (``lat``, ``lon``) only their points are read further than that.
    """
    # The range on the day's text is what reaches the files.
    rows = archive.where((F.col("timezone") == timezone) & F.col("fecha").between(start.isoformat(), end.isoformat()))
    if places is not None:
        rows = rows.join(bounded_broadcast(places.select("lat", "lon").distinct()), ["lat", "lon"], "left_semi")
    latest = F.max(F.struct("loaded_at", "record_id", *ARCHIVE_MEASURES)).alias("latest")
    return rows.groupBy("lat", "lon", parse_day("fecha").alias("fecha")).agg(latest).where("fecha IS NOT NULL").select(
        "lat", "lon", "fecha", *[F.col(f"latest.{c}").alias(m) for c, m in zip(ARCHIVE_MEASURES, MEASURES, strict=True)])


def archive_join(places: DataFrame, days: DataFrame) -> DataFrame:
    """Every archived day of each geocoded place; coordinates must be exactly equal."""
    return days.join(bounded_broadcast(places), ["lat", "lon"]).select(
        "provincia", "municipio", "lat", "lon", "fecha", *MEASURES)


def places_without_days(places: DataFrame, days: DataFrame) -> DataFrame:
    """Geocoded places for whose coordinates the archive holds no day."""
    return places.join(days.select("lat", "lon").distinct(), ["lat", "lon"], "left_anti")


# What the maintained archive keeps of each point and day: the measures and the observation they come from.
OBSERVATIONS = (
    "lat double, lon double, timezone string, fecha date, tmax double, tmin double, precip double, viento double, "
    "observed_at timestamp_ntz, from_response boolean, source_id bigint, position int")
SERIES_DAY = ["lat", "lon", "timezone", "fecha"]


def _observed(rows: DataFrame) -> DataFrame:
    """Rows with a real day and at least one measure."""
    return rows.where(F.col("fecha").isNotNull() & F.coalesce(*MEASURES).isNotNull())


def archive_observations(archive: DataFrame) -> DataFrame:
    """Landed archive rows as observations made when they were loaded."""
    return _observed(archive.select(
        "lat", "lon", "timezone", parse_day("fecha").alias("fecha"),
        *[F.col(c).alias(m) for c, m in zip(ARCHIVE_MEASURES, MEASURES, strict=True)],
        F.col("loaded_at").alias("observed_at"), F.lit(False).alias("from_response"), F.col("record_id").alias("source_id"),
        F.lit(0).alias("position")))


def response_observations(responses: DataFrame) -> DataFrame:
    """Every day of the successful responses, at the requested coordinates, as observed when fetched."""
    daily = F.col("body.daily")
    arrays = F.arrays_zip(daily["time"].alias("time"), *[
        daily[c].alias(m) for c, m in zip(ARCHIVE_MEASURES, MEASURES, strict=True)])
    days = successful(responses).where(decoded_days() > 0).select(
        "lat", "lon", "timezone", "fetched_at", "request_id", F.posexplode(F.slice(arrays, 1, decoded_days())).alias("position", "day"))
    return _observed(days.select(
        "lat", "lon", "timezone", parse_day("day.time").alias("fecha"), *[F.col(f"day.{m}").alias(m) for m in MEASURES],
        F.col("fetched_at").alias("observed_at"), F.lit(True).alias("from_response"), F.col("request_id").alias("source_id"), "position"))


def latest_observations(observations: DataFrame) -> DataFrame:
    """Each point, time zone and day with its latest observation, taken as a whole."""
    rank = ["observed_at", "from_response", "source_id", "position"]
    latest = observations.groupBy(*SERIES_DAY).agg(F.max(F.struct(*rank, *MEASURES)).alias("latest"))
    return latest.select(*SERIES_DAY, "latest.*")


class WeatherArchive:
    """A daily weather archive in monthly parts that new observations are merged into.

    Each point, time zone and day keeps its latest observation as a whole.  Of several made at one
    time a response wins over an archive row, then the greatest id, then the last in its response.
    The rank of what was kept is stored with it, so merging anything again changes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(spark, folder, OBSERVATIONS, F.date_format("fecha", "yyyy-MM"))

    def merge(self, observations: DataFrame) -> None:
        """Merge observations and publish; only the months they fall in are read and written."""
        months = [r[0] for r in observations.select(self.table.part).distinct().collect()]
        if not months:
            return
        self.table.publish(latest_observations(observations.unionByName(self.table.read(months))))

    def days(self) -> DataFrame:
        """The current archive, one row for each point, time zone and day."""
        return self.table.read().select(*SERIES_DAY, *MEASURES, "observed_at")
