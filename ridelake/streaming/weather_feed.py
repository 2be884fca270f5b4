"""Weather kept current by asking the service for each new day once.

The stream's source is the calendar: its offset is the last day asked for, kept in the
checkpoint like any other stream's progress.  Each batch of days becomes one request for each
pair of coordinates, sent in parallel, and its responses are landed under the batch's number.
A batch that is repeated after a stop replaces its own responses.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from ridelake.operators.weather import decode_weather
from ridelake.schemas import MEASURES, WEATHER_RESPONSES
from ridelake.sources.files import _fs
from ridelake.sources.weather_fetch import fetch_weather


class CalendarReader(SimpleDataSourceStreamReader):
    """Days from ``start`` to ``end``, both included, at most ``days_per_batch`` at a time."""

    def __init__(self, options: dict[str, str]):
        self.start, self.end = (dt.date.fromisoformat(options[k]) for k in ("start", "end"))
        self.days_per_batch = int(options["days_per_batch"])

    def initialOffset(self) -> dict:
        return {"day": (self.start - dt.timedelta(days=1)).isoformat()}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        last = dt.date.fromisoformat(start["day"]) + dt.timedelta(days=self.days_per_batch)
        end = {"day": max(start["day"], min(last, self.end).isoformat())}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        first, last = (dt.date.fromisoformat(o["day"]) for o in (start, end))
        return iter([(first + dt.timedelta(days=i),) for i in range(1, (last - first).days + 1)])


class Calendar(DataSource):
    """A streaming source of days (column ``fecha``)."""

    @classmethod
    def name(cls) -> str:
        return "calendar"

    def schema(self) -> str:
        return "fecha date"

    def simpleStreamReader(self, schema) -> CalendarReader:
        return CalendarReader(self.options)


def follow_weather(spark: SparkSession, points: DataFrame, folder: str, start: dt.date, end: dt.date, timezone: str,
                   transport: Callable | None = None, days_per_batch: int = 31, partitions: int = 8, pause: float = 0.05) -> None:
    """Ask for the days up to ``end`` that were not asked for yet and land the responses below ``folder``.

    ``points`` has ``provincia``, ``municipio``, ``lat`` and ``lon``, one row for each pair of
    coordinates.  Run it again with a later ``end`` to go on.  A failed request is landed with its
    error and does not stop the stream.
    """
    spark.dataSource.register(Calendar)

    def ask(days: DataFrame, batch: int) -> None:
        first, last = days.agg(F.min("fecha"), F.max("fecha")).first()
        if first is not None:
            (fetch_weather(points, first.isoformat(), last.isoformat(), timezone, transport, partitions, pause)
             .write.mode("overwrite").parquet(f"{folder}/responses/batch={batch}"))

    query = (spark.readStream.format("calendar").option("start", start.isoformat()).option("end", end.isoformat())
             .option("days_per_batch", days_per_batch).load()
             .writeStream.foreachBatch(ask).option("checkpointLocation", f"{folder}/progress").start())
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def landed_days(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each pair of coordinates and day that the service answered for."""
    fs, path = _fs(spark, f"{folder}/responses")
    if not fs.exists(path):
        return spark.createDataFrame([], "lat double, lon double, fecha date, tmax double, tmin double, precip double, viento double")
    responses = spark.read.schema(WEATHER_RESPONSES).parquet(f"{folder}/responses")
    # A request's id follows from its range, so it is the same if a batch is repeated.
    return decode_weather(responses).select("lat", "lon", "fecha", *MEASURES)


def failed_days(spark: SparkSession, folder: str) -> DataFrame:
    """The requests without an answer, with their range, status and error."""
    responses = spark.read.schema(WEATHER_RESPONSES).parquet(f"{folder}/responses")
    return responses.where("NOT (status <=> 200)").select("lat", "lon", "start_date", "end_date", "status", "error")
