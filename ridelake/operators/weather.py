"""Decode landed daily-weather responses into one row per place and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.dates import parse_day
from ridelake.schemas import MEASURES

# Response array -> clean measure name, in output order.
MEASURE_ARRAYS = {
    "tmax": "temperature_2m_max",
    "tmin": "temperature_2m_min",
    "precip": "precipitation_sum",
    "viento": "windspeed_10m_max",
}
PLACE_COLUMNS = ["provincia", "municipio", "lat", "lon"]


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per request_id; a response landed twice is an exact copy."""
    return responses.dropDuplicates(["request_id"])


def _arrays() -> dict[str, F.Column]:
    d = F.col("body.daily")
    return {"time": d["time"], **{m: d[a] for m, a in MEASURE_ARRAYS.items()}}


def decoded_days() -> F.Column:
    """Rows a response decodes to: the shortest of its five arrays, null counting 0."""
    return F.least(*[F.coalesce(F.size(a), F.lit(0)) for a in _arrays().values()])


def successful(responses: DataFrame) -> DataFrame:
    return responses.where((F.col("status") == 200) & F.col("body.daily").isNotNull())


def decode_weather(responses: DataFrame) -> DataFrame:
    """Weather rows: for each distinct successful request, one row per index below
    the shortest of its five daily arrays, measure nulls kept.

    The requested coordinates are kept; the body's own (slightly moved) ones
    are ignored.  ``arrays_zip`` would pad ragged arrays with nulls, hence the
    ``slice`` to the shortest length.
    """
    ok = successful(distinct_responses(responses))
    arrays = _arrays()
    staged = ok.select(
        "request_id", *PLACE_COLUMNS,
        decoded_days().alias("__n"),
        *[a.alias(name) for name, a in arrays.items()],
    ).where(F.col("__n") > 0)
    zipped = F.slice(F.arrays_zip(*[F.col(n) for n in arrays]), 1, F.col("__n"))
    rows = staged.select("request_id", *PLACE_COLUMNS, F.inline(zipped))
    return rows.select(
        "request_id", *PLACE_COLUMNS,
        parse_day("time").alias("fecha"),
        *[F.col(m).cast("double").alias(m) for m in MEASURES],
    )


def failed_requests(responses: DataFrame) -> DataFrame:
    """Requests that decode to nothing because the fetch failed, with their error."""
    r = distinct_responses(responses)
    failed = ~((F.col("status") == 200) & F.col("body").isNotNull() & F.col("body.daily").isNotNull())
    return r.where(failed.isNull() | failed).select(
        "request_id", *PLACE_COLUMNS, "start_date", "end_date", "timezone",
        "fetched_at", "status", "error",
    )


def first_day(responses: DataFrame) -> DataFrame:
    """Element 0 of each daily array, one row per successful request whose five
    arrays are all non-null and non-empty (the single-day fetch)."""
    r = successful(distinct_responses(responses))
    arrays = _arrays()
    nonempty = [F.coalesce(F.size(a), F.lit(0)) > 0 for a in arrays.values()]
    r = r.where(nonempty[0] & nonempty[1] & nonempty[2] & nonempty[3] & nonempty[4])
    return r.select(
        "request_id", *PLACE_COLUMNS,
        parse_day(F.get(arrays["time"], 0)).alias("fecha"),
        *[F.get(arrays[m], 0).alias(m) for m in MEASURES],
    )


def day_of_response(responses: DataFrame, day_col: F.Column) -> DataFrame:
    """For each successful request, the measures at the index where daily.time
    equals ``day_col`` (a date expression over the responses' columns), if all
    five arrays reach that index."""
    r = successful(distinct_responses(responses))
    arrays = _arrays()
    idx = F.array_position(arrays["time"], F.date_format(day_col, "yyyy-MM-dd"))  # 1-based, 0 if absent
    staged = r.select("*", idx.alias("__i"), decoded_days().alias("__n")).where(
        (F.col("__i") > 0) & (F.col("__i") <= F.col("__n"))
    )
    return staged.select(
        "request_id", *PLACE_COLUMNS,
        parse_day(F.element_at(arrays["time"], F.col("__i").cast("int"))).alias("fecha"),
        *[F.element_at(arrays[m], F.col("__i").cast("int")).alias(m) for m in MEASURES],
    )
