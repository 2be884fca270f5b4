"""Fetch daily weather per place from a remote archive, in parallel.

Requests are spread over ``partitions`` tasks with ``mapInPandas``; each task
pauses between its requests, so the overall request rate is bounded by the
partition count.  A failed request becomes a row with its status and error
instead of failing the job.  Response bodies are parsed on the JVM with the
declared schema, giving the same columns as the landed responses table.

A lazy plan re-runs its requests on every action and task retry, so results
should be written (see :func:`fetch_and_land`) before they are used twice.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.schemas import WEATHER_BODY

ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"
DAILY_MEASURES = "temperature_2m_max,temperature_2m_min,precipitation_sum,windspeed_10m_max"

FETCHED_SCHEMA = (
    "request_id bigint, provincia string, municipio string, lat double, lon double, start_date string, "
    "end_date string, timezone string, fetched_at timestamp_ntz, status int, error string, body_json string"
)


def http_transport(url: str = ARCHIVE_URL):
    """A transport that GETs the archive: (params, timeout) -> (status, text, error)."""

    def get(params: dict, timeout: float):
        import json
        import urllib.error
        import urllib.parse
        import urllib.request

        query = urllib.parse.urlencode(params)
        try:
            with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
                text = resp.read().decode("utf-8")
                json.loads(text)
                return resp.status, text, None
        except urllib.error.HTTPError as e:
            return e.code, None, f"HTTP {e.code}: {e.reason}"
        except Exception as e:
            return None, None, f"{type(e).__name__}: {e}"

    return get


def requests_for(places: DataFrame, start: str, end: str, timezone: str, attempt: str = "") -> DataFrame:
    """One request per place; the id is a hash of place, coordinates, range and
    ``attempt``.  A retried task asks again under the same id, a later attempt
    under another."""
    rid = F.xxhash64("provincia", "municipio", "lat", "lon", F.lit(start), F.lit(end), F.lit(timezone), F.lit(attempt))
    return places.select(
        rid.alias("request_id"), "provincia", "municipio", "lat", "lon",
        F.lit(start).alias("start_date"), F.lit(end).alias("end_date"), F.lit(timezone).alias("timezone"),
    )


def fetch_weather(places: DataFrame, start: str, end: str, timezone: str, transport=None,
                  partitions: int | None = None, pause: float = 0.05, timeout: float = 30.0,
                  attempt: str = "") -> DataFrame:
    """Fetch ``start``..``end`` daily measures for each (provincia, municipio,
    lat, lon) of ``places``; returns rows shaped like the landed responses."""
    transport = transport or http_transport()
    req = requests_for(places, start, end, timezone, attempt)
    if partitions:
        req = req.repartition(partitions)

    def fetch(batches):
        import datetime as dt
        import time

        for pdf in batches:
            status, error, body, when = [], [], [], []
            for r in pdf.itertuples(index=False):
                params = {"latitude": r.lat, "longitude": r.lon, "start_date": r.start_date,
                          "end_date": r.end_date, "daily": DAILY_MEASURES, "timezone": r.timezone}
                try:
                    s, text, err = transport(params, timeout)
                except Exception as e:
                    s, text, err = None, None, f"{type(e).__name__}: {e}"
                status.append(s)
                body.append(text if s == 200 else None)
                error.append(err)
                when.append(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
                time.sleep(pause)
            yield pdf.assign(fetched_at=pd.Series(when, dtype="datetime64[us]"),
                             status=pd.array(status, dtype="Int32"), error=error, body_json=body)

    raw = req.mapInPandas(fetch, FETCHED_SCHEMA)
    return raw.select(*[c for c in raw.columns if c != "body_json"],
                      F.from_json("body_json", WEATHER_BODY).alias("body"))


def fetch_and_land(spark: SparkSession, places: DataFrame, landing: str, **kwargs) -> DataFrame:
    """Fetch and write the responses as one new attempt folder under ``landing``."""
    attempt = uuid.uuid4().hex[:16]
    path = f"{landing}/attempt-{attempt}"
    fetch_weather(places, attempt=attempt, **kwargs).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def landed_responses(spark: SparkSession, landing: str, schema: str | None = None) -> DataFrame | None:
    from ridelake.sources.files import _fs

    fs, p = _fs(spark, landing)
    if not fs.exists(p):
        return None
    from ridelake.schemas import WEATHER_RESPONSES

    return spark.read.schema(schema or WEATHER_RESPONSES).parquet(f"{landing}/attempt-*")


def resume_fetch(spark: SparkSession, places: DataFrame, landing: str, **kwargs) -> DataFrame:
    """Fetch only the places without a successful landed response, append them
    as a new attempt, and return one landed response per place."""
    landed = landed_responses(spark, landing)
    todo = places.select("provincia", "municipio", "lat", "lon").distinct()
    if landed is not None:
        ok = landed.where((F.col("status") == 200) & F.col("body.daily").isNotNull()).select(
            "provincia", "municipio", "lat", "lon").distinct()
        same = (todo["provincia"].eqNullSafe(ok["provincia"]) & todo["municipio"].eqNullSafe(ok["municipio"])
                & todo["lat"].eqNullSafe(ok["lat"]) & todo["lon"].eqNullSafe(ok["lon"]))
        todo = todo.join(ok, same, "left_anti")
    if not todo.isEmpty():
        fetch_and_land(spark, todo, landing, **kwargs)
    return one_response_per_place(landed_responses(spark, landing))


def one_response_per_place(responses: DataFrame) -> DataFrame:
    """Per place (spelling and coordinates), one landed response: the
    successful one with the smallest request id, else the latest failure."""
    ok = F.coalesce((F.col("status") == 200) & F.col("body.daily").isNotNull(), F.lit(False))
    rank = F.struct(ok.alias("ok"), F.when(~ok, F.col("fetched_at")).alias("t"),
                    (-F.col("request_id")).alias("neg_id"))
    key = ["provincia", "municipio", "lat", "lon"]
    best = responses.groupBy(*key).agg(F.max(rank).alias("__r")).select(
        *[F.col(c).alias(f"__{c}") for c in key], (-F.col("__r.neg_id")).alias("__id"), F.col("__r.ok").alias("__ok"))
    cond = (responses["request_id"] == best["__id"]) & (ok == best["__ok"])
    for c in key:
        cond = cond & responses[c].eqNullSafe(best[f"__{c}"])
    return responses.join(best, cond, "left_semi").dropDuplicates(["request_id"])
