"""Cleaning raw ridership and the holiday calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.dates import parse_day
from ridelake.schemas import USAGE_KEY

# Raw release column -> clean name.  amba, jurisdiccion and dato_preliminar are
# read but dropped, as are the landing columns source_file and published_at.
USAGE_RENAMES = {
    "nombre_empresa": "empresa",
    "linea": "linea",
    "tipo_transporte": "tipo_transporte",
    "provincia": "provincia",
    "municipio": "municipio",
    "cantidad": "cantidad",
}
USAGE_COLUMNS = ["fecha", "empresa", "linea", "tipo_transporte", "provincia", "municipio", "cantidad"]


def require_columns(df: DataFrame, required: list[str]) -> None:
    """Fail early, naming them, if columns are missing (``drop`` would ignore them)."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def usage_extract(raw: DataFrame) -> DataFrame:
    """Clean usage: parse the day, rename, drop unused columns, keep every row.

    Strings are not trimmed or re-cased; rows with a bad day keep a null fecha.
    """
    require_columns(raw, ["dia_transporte", *USAGE_RENAMES])
    return raw.select(
        parse_day("dia_transporte").alias("fecha"),
        *[F.col(src).alias(dst) for src, dst in USAGE_RENAMES.items()],
    )


def usage_of_day(raw: DataFrame, day: dt.date) -> DataFrame:
    """Clean usage of one day; the files are filtered by the day's text before anything is parsed."""
    return usage_extract(raw.where(F.col("dia_transporte") == day.isoformat()))


def holidays_extract(holidays: DataFrame, date_col: str = "fecha") -> DataFrame:
    """Holiday calendar as (date, tipo, nombre); invalid dates become null."""
    require_columns(holidays, ["fecha", "tipo", "nombre"])
    return holidays.select(parse_day("fecha").alias(date_col), "tipo", "nombre")


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    """Distinct dated holidays: the dimension the holiday join probes."""
    return holidays_extract(holidays).where(F.col("fecha").isNotNull()).distinct()


def _revision_order(payload: list[str]) -> F.Column:
    # Latest publication wins; on a tie a final value (NO) beats a provisional
    # one, then the larger count.  The payload follows so that the maximum is
    # fully determined even when those three agree.
    return F.struct(
        F.col("published_at").alias("__published_at"),
        F.coalesce(F.col("dato_preliminar") == "NO", F.lit(False)).alias("__is_final"),
        F.col("cantidad").alias("__cantidad"),
        *[F.col(c).alias(c) for c in payload],
    )


def latest_per_key(raw: DataFrame, payload: list[str], key: list[str] = USAGE_KEY) -> DataFrame:
    """One row per usage key, the latest revision's ``payload`` columns.

    A grouped ``max`` over the revision order aggregates partially on the map
    side, so repeated rows and revisions of a hot key collapse before the
    shuffle instead of landing in one task.
    """
    best = F.max(_revision_order(payload)).alias("best")
    return raw.groupBy(*key).agg(best).select(*key, *[F.col(f"best.{c}").alias(c) for c in payload])


# In the packed order below 0 stands for a null count and the numbers after it for every 64-bit one.
COUNTS, COUNT_OFFSET = 2**64 + 1, 2**63 + 1


def _number(n: int) -> F.Column:
    return F.lit(str(n)).cast("decimal(20,0)")


def _packed_revision() -> F.Column:
    """Publication time (years 1 to 9999), final mark and count in one number that orders as :func:`_revision_order` does.

    Spark aggregates numbers in a hash map, but has to sort the rows for a maximum of structs.
    """
    age = (F.col("published_at") - F.lit("0001-01-01").cast("timestamp_ntz")).cast("interval second").cast("decimal(18,6)")
    micros = F.coalesce((age * 1_000_000).cast("decimal(18,0)") + 1, F.lit(0))
    final = F.coalesce(F.col("dato_preliminar") == "NO", F.lit(False)).cast("int")
    count = F.coalesce(F.col("cantidad").cast("decimal(20,0)") + _number(COUNT_OFFSET), F.lit(0))
    return ((micros * 2 + final).cast("decimal(18,0)") * _number(COUNTS) + count).cast("decimal(38,0)")


def latest_number(revision: str) -> F.Column:
    """The count in a packed revision."""
    count = F.col(revision) % _number(COUNTS)
    return F.when(count > 0, (count - _number(COUNT_OFFSET)).cast("bigint"))


def dated_revisions(raw: DataFrame, columns: list[str]) -> tuple[DataFrame, list[str]]:
    """Dated usage rows with ``columns`` of the key, ``fecha``, ``published_at`` and the packed ``revision``,
    and the names of the columns that tell usage keys apart.

    128 bits of hashes stand for the other key columns, so rows stay small in the shuffle and in memory.
    """
    rest = [c for c in USAGE_KEY if c not in columns]
    parts = [part for c in rest for part in (F.col(c), F.col(c).isNull())]  # hashes pass over nulls
    hashes = {"__h1": F.xxhash64(*parts), "__h2": F.xxhash64(F.lit("second"), *reversed(parts))} if rest else {}
    rows = raw.select(*columns, parse_day("dia_transporte").alias("fecha"), "published_at", _packed_revision().alias("revision"),
                      *[h.alias(name) for name, h in hashes.items()]).where("fecha IS NOT NULL")
    return rows, [*columns, "fecha", *hashes]


def current_usage(raw: DataFrame, columns: list[str], together: list[str] | None = None) -> DataFrame:
    """Current usage: the latest revision of each usage key, dated rows only.

    Of the key just ``columns`` come back, with ``fecha`` and ``cantidad``; there is still one row a key.
    ``columns`` may also name columns that follow from the key.  Rows that are equal in ``together``, some
    of the returned columns, are shuffled to one task, so later joins and groupings by these need no shuffle.
    """
    rows, key = dated_revisions(raw, columns)
    if together:
        rows = rows.repartition(*together)
    best = rows.groupBy(*key).agg(F.max("revision").alias("revision"))
    return best.select(*columns, "fecha", latest_number("revision").alias("cantidad"))


def value_history(raw: DataFrame) -> DataFrame:
    """Every published count of a usage key with the period in which it was the current one.

    Of several rows published at once a final value wins, then a provisional one, then
    the larger count.  A release that repeats the value before it opens no new period.
    ``valid_to`` is null while a value is current.
    """
    status, value = F.col("dato_preliminar"), ["cantidad", "dato_preliminar"]
    order = F.struct(F.coalesce(status == "NO", F.lit(False)), status.isNotNull(), *value)
    together = raw.select(*USAGE_KEY, *value, "published_at").repartition(*USAGE_KEY)  # serves the grouping and the window
    versions = together.groupBy(*USAGE_KEY, "published_at").agg(F.max(order).alias("best")).select(
        *USAGE_KEY, F.col("published_at").alias("valid_from"), *[F.col(f"best.{c}").alias(c) for c in value])
    releases = Window.partitionBy(*USAGE_KEY).orderBy("valid_from")
    now = F.struct(*value)
    changed = versions.withColumn("changed", ~F.lag(now).over(releases).eqNullSafe(now)).where("changed")
    return changed.select(*USAGE_KEY, *value, "valid_from", F.lead("valid_from").over(releases).alias("valid_to"))
