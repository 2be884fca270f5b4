"""Profiles of usage releases that are stored once and add up without the releases.

A profile holds sketches: of the distinct lines (theta) and of the trip counts (KLL).  Sketches of
several releases merge into what one sketch of all their rows would be, within its error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.sources.versions import VersionedTable

PROFILE = "source_file string, first_published timestamp_ntz, rows bigint, lines binary, trips binary"
# 2^14 kept hashes: a standard error of 0.8 % of the distinct lines.
LINES_LOG_SIZE = 14
# Ranks of trip counts are off by about 0.4 % of the rows.
TRIPS_SIZE = 800


class ReleaseProfiles:
    """One stored profile for each release (``source_file``) seen so far."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _table(self) -> VersionedTable:
        # Every addition is a part of its own, published in one step.
        return VersionedTable(self.spark, self.folder, PROFILE, F.lit(uuid.uuid4().hex))

    def add(self, usage: DataFrame) -> None:
        """Profile the releases of ``usage`` that have no profile yet."""
        table = self._table()
        known = table.read().select("source_file")
        new = usage.join(F.broadcast(known), "source_file", "left_anti")  # one short row for each release
        profiles = new.groupBy("source_file").agg(
            F.min("published_at").alias("first_published"), F.count("*").alias("rows"),
            F.theta_sketch_agg("linea", LINES_LOG_SIZE).alias("lines"), F.kll_sketch_agg_bigint("cantidad", TRIPS_SIZE).alias("trips"))
        table.publish(profiles)

    def running(self) -> DataFrame:
        """For each release, in order of publication, the profile of it and all earlier ones.

        ``rows`` is exact, ``lines_est`` the estimated number of distinct lines, ``p50`` and ``p95``
        estimated quantiles of the trip counts, null as long as there are none.
        """
        so_far = Window.orderBy("first_published", "source_file").rowsBetween(Window.unboundedPreceding, 0)
        merged = self._table().read().select(
            "source_file", F.sum("rows").over(so_far).alias("rows"),
            F.theta_union_agg("lines", LINES_LOG_SIZE).over(so_far).alias("lines"),
            F.kll_merge_agg_bigint("trips", TRIPS_SIZE).over(so_far).alias("trips"))
        filled = F.kll_sketch_get_n_bigint("trips") > 0
        quantile = {name: F.when(filled, F.kll_sketch_get_quantile_bigint("trips", F.lit(q))).alias(name)
                    for name, q in (("p50", 0.5), ("p95", 0.95))}
        return merged.select("source_file", "rows", F.theta_sketch_estimate("lines").cast("double").alias("lines_est"), *quantile.values())
