"""Incremental maintenance: merge usage releases into a current table and
keep the enriched table in step, touching only the days each release changes.

Both tables are Parquet partitioned by ``fecha``.  A merge runs in three steps:

1. the merged rows of every touched day are written to a new staging folder;
2. the touched day partitions of the current table are replaced from it, then
   the enriched table's same partitions are recomputed, and the folder is
   marked as applied;
3. the releases are appended to the ledger.

New rows are shuffled once, into ranges of the usage key.  Stored rows that no new row
revises are copied from file to file, so a late revision does not move its whole day.

A stop during step 2 can leave a partition half replaced, so every merge first
applies a staging folder that is complete but not marked.  Merging keeps, per
key, the latest revision of the new rows and the current table: applying a
release again, in any order, changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import sql_reference as sql
from ridelake.config import BROADCAST_MAX_ROWS, work_dir
from ridelake.functions.dates import parse_day
from ridelake.operators.clean import latest_per_key
from ridelake.operators.joins import ENRICHED_COLUMNS, enrich, weather_by_key
from ridelake.operators.sizing import bounded_broadcast, released
from ridelake.operators.weather import decode_weather
from ridelake.schemas import USAGE_KEY
from ridelake.sources.files import _complete, _create_marker, _fs
from ridelake.sources.tables import Inputs

CURRENT_COLUMNS = ["dia_transporte", "fecha", "nombre_empresa", "linea", "tipo_transporte", "provincia",
                   "municipio", "cantidad", "dato_preliminar", "published_at"]
APPLIED = "_APPLIED"
# Consecutive releases merged together, whatever the backlog.
RELEASES_PER_BATCH = 150
PAYLOAD = ["cantidad", "dato_preliminar", "published_at"]
# Key hashes of revisions, 8 bytes each, that every task may get.
REVISIONS_MAX = 10_000_000
# Day partitions that a task writes side by side; beyond them it has to sort its rows.
OPEN_DAYS = 64
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_days(df: DataFrame, path: str, replace: bool = True) -> None:
    """Write day partitions without shuffling or sorting, replacing those of the same days or as a new table.

    The rows of a day should lie together in few tasks, since each of them writes a file.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, OPEN_DAYS)
    try:
        writer = df.write.option("compression", "zstd").partitionBy("fecha")
        (writer.mode("overwrite").option("partitionOverwriteMode", "dynamic") if replace else writer).parquet(path)
    finally:
        conf.set(name, before)


def _on_days(days: list) -> Column:
    dates = [d for d in days if d is not None]
    cond = F.col("fecha").isin(dates) if dates else F.lit(False)
    return cond | F.col("fecha").isNull() if len(dates) < len(days) else cond


class ReleaseMerger:
    """Merge usage releases (``source_file`` groups) into ``root``/current."""

    def __init__(self, spark: SparkSession, root: str, weather: DataFrame | None = None,
                 holidays: DataFrame | None = None):
        self.spark = spark
        self.current = f"{root}/current"
        self.enriched = f"{root}/enriched"
        self.ledger = f"{root}/ledger"
        self.staging = f"{root}/staging"
        self.holidays = holidays
        self.weather = weather_by_key(weather).persist() if weather is not None else None

    def merged_releases(self) -> set[str]:
        if not _exists(self.spark, self.ledger):
            return set()
        return {r.source_file for r in self.spark.read.parquet(self.ledger).select("source_file").collect()}

    def pending(self, raw: DataFrame) -> list[str]:
        """Unmerged releases in publication order (one row per release file)."""
        releases = raw.groupBy("source_file").agg(F.min("published_at").alias("first_published"))
        done = self.merged_releases()
        ordered = releases.orderBy("first_published", "source_file").collect()
        return [r.source_file for r in ordered if r.source_file not in done]

    def _read_days(self, path: str, days: list) -> DataFrame | None:
        if not _exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).where(_on_days(days))

    def _stored(self, days: list) -> list:
        """Those of ``days`` that the current table has a partition of."""
        fs, folder = _fs(self.spark, self.current)
        names = {s.getPath().getName() for s in fs.listStatus(folder)} if fs.exists(folder) else set()
        return [d for d in days if f"fecha={NO_DAY if d is None else d.isoformat()}" in names]

    def merge_batch(self, raw: DataFrame, files: list[str]) -> list:
        """Merge the releases ``files`` of ``raw``; returns the touched days.

        Releases that the ledger lists are merged already and are skipped.
        """
        done = self.merged_releases()
        new = [f for f in files if f not in done]
        if not new:
            return []
        touched = self.merge_rows(raw.where(F.col("source_file").isin(new)))
        self._record(new)
        return touched

    def merge_rows(self, rows: DataFrame) -> list:
        """Merge raw usage ``rows`` into the current table and refresh the
        enriched table's touched days; returns those days."""
        self._finish_interrupted()
        sizes = {r.fecha: r["count"] for r in rows.groupBy(parse_day("dia_transporte").alias("fecha")).count().collect()}
        if not sizes:
            return []
        stage = f"{self.staging}/merge-{uuid.uuid4().hex[:16]}"
        write_days(self._merged(rows, sizes), stage, replace=False)
        self._apply(stage)
        return list(sizes)

    def _merged(self, rows: DataFrame, sizes: dict) -> DataFrame:
        """All rows of the days in ``sizes`` (new rows by day) after merging the raw ``rows``."""
        new = rows.select(*USAGE_KEY, *PAYLOAD)
        stored, kept = self._stored(list(sizes)), None
        if stored:
            old = self._read_days(self.current, stored).select(*USAGE_KEY, *PAYLOAD)
            if sum(sizes[d] for d in stored) <= REVISIONS_MAX:
                # Equal hashes of different keys only let more rows through to the merge.
                key = F.xxhash64(*USAGE_KEY)
                revised = F.broadcast(new.withColumn("fecha", parse_day("dia_transporte")).where(_on_days(stored))
                                      .select(key.alias("__revised")))
                kept = old.join(revised, key == F.col("__revised"), "left_anti")
                old = old.join(revised, key == F.col("__revised"), "left_semi")
            new = new.unionByName(old)
        merged = latest_per_key(new.repartitionByRange(*USAGE_KEY), PAYLOAD)
        merged = merged if kept is None else merged.unionByName(kept)
        return merged.withColumn("fecha", parse_day("dia_transporte")).select(*CURRENT_COLUMNS)

    def _finish_interrupted(self) -> None:
        """Apply what an earlier run staged in full but did not finish applying."""
        fs, folder = _fs(self.spark, self.staging)
        for status in fs.listStatus(folder) if fs.exists(folder) else []:
            stage = f"{self.staging}/{status.getPath().getName()}"
            if _complete(self.spark, stage) and not _exists(self.spark, f"{stage}/{APPLIED}"):
                self._apply(stage)

    def _apply(self, stage: str) -> None:
        """Replace the staged days in the current and the enriched table."""
        staged = self.spark.read.parquet(stage)
        write_days(staged.select(*CURRENT_COLUMNS), self.current)
        if self.weather is not None:
            usage = staged.select("fecha", F.col("nombre_empresa").alias("empresa"), "linea", "tipo_transporte",
                                  "provincia", "municipio", "cantidad")
            for days in self._day_groups([r.fecha for r in staged.select("fecha").distinct().collect()]):
                with released():
                    weather = bounded_broadcast(self.weather.where(F.col("__wfecha").isin([d for d in days if d])))
                    write_days(enrich(usage.where(_on_days(days)), None, self.holidays, prepared=weather), self.enriched)
        _create_marker(self.spark, f"{stage}/{APPLIED}", "")

    def _day_groups(self, days: list) -> list[list]:
        """``days`` in groups whose weather is small enough for every task, so usage is not shuffled to meet it."""
        rows = {r["__wfecha"]: r["count"] for r in self.weather.groupBy("__wfecha").count().collect()}
        groups: dict[int, list] = {}
        days = sorted(days, key=str)
        for day, total in zip(days, accumulate(rows.get(d, 0) for d in days), strict=True):
            groups.setdefault(total // (BROADCAST_MAX_ROWS // 2), []).append(day)
        return list(groups.values())

    def _record(self, files: list[str]) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        ledger = self.spark.createDataFrame([(f, now) for f in files], "source_file string, merged_at timestamp_ntz")
        ledger.coalesce(1).write.mode("append").parquet(self.ledger)

    def run(self, raw: DataFrame, releases_per_batch: int = RELEASES_PER_BATCH, max_batches: int | None = None) -> int:
        """Merge pending releases in publication order; returns how many batches ran.

        The result equals merging them one by one; consecutive releases share a
        batch because each batch pays a fixed cost per touched day partition.
        """
        todo = self.pending(raw)
        starts = range(0, len(todo), releases_per_batch)[:max_batches]
        for i in starts:
            self.merge_batch(raw, todo[i:i + releases_per_batch])
        return len(starts)

    def current_table(self) -> DataFrame:
        return self.spark.read.parquet(self.current).select(*CURRENT_COLUMNS)

    def enriched_table(self) -> DataFrame:
        return self.spark.read.parquet(self.enriched).select(*ENRICHED_COLUMNS)


def usage_incremental_upsert(spark: SparkSession, root: str) -> DataFrame:
    raw = Inputs(spark, root).usage_raw
    merger = ReleaseMerger(spark, work_dir(spark, "upsert"))
    merger.run(raw)
    return merger.current_table()


def enriched_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    src = Inputs(spark, root)
    merger = ReleaseMerger(spark, work_dir(spark, "refresh"), decode_weather(src.weather_responses), src.holidays)
    merger.run(src.usage_raw)
    return merger.enriched_table()


_LATEST = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY dia_transporte, nombre_empresa, linea, tipo_transporte, provincia, municipio
      ORDER BY published_at DESC NULLS LAST, coalesce(dato_preliminar = 'NO', false) DESC, cantidad DESC NULLS LAST,
               dato_preliminar DESC NULLS LAST) AS rn
    FROM usage_raw) WHERE rn = 1
)"""

USAGE_INCREMENTAL_UPSERT_SQL = sql.with_ctes(_LATEST) + f"""
SELECT dia_transporte, {sql.parse_day('dia_transporte')} AS fecha, nombre_empresa, linea, tipo_transporte,
       provincia, municipio, cantidad, dato_preliminar, published_at
FROM latest"""

ENRICHED_INCREMENTAL_REFRESH_SQL = sql.with_ctes(_LATEST, sql.WEATHER_ROWS, sql.BEST_WEATHER, sql.HOLIDAY_DAYS) + f""",
u AS (SELECT {sql.parse_day('dia_transporte')} AS fecha, nombre_empresa AS empresa, linea, tipo_transporte,
             provincia, municipio, cantidad FROM latest)
SELECT u.fecha, u.empresa, u.linea, u.tipo_transporte, u.provincia, u.municipio, u.cantidad,
       w.tmax, w.tmin, w.precip, w.viento,
       CAST(CASE WHEN h.fecha IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_feriado,
       h.tipo AS tipo_feriado, h.nombre AS nombre_feriado
FROM u LEFT JOIN best_weather w
  ON u.fecha = w.fecha AND {sql.sqlfold('u.provincia')} = w.pk AND {sql.sqlfold('u.municipio')} = w.mk
LEFT JOIN holiday_days h ON u.fecha = h.fecha"""
