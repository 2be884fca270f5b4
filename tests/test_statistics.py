"""Exact column statistics and release profiles that add up."""

import math
import tempfile

from pyspark.sql import functions as F

from ridelake.operators.profiles import ReleaseProfiles
from ridelake.operators.statistics import column_statistics
from ridelake.plans import quality
from ridelake.sources.tables import Inputs
from tests.oracle import assert_matches_sql


def test_column_statistics_match_reference_sql(spark, sf001):
    assert_matches_sql(quality.column_statistics(spark, sf001), quality.COLUMN_STATISTICS_SQL, sf001)


def test_quartiles_of_distinct_and_skewed_values_are_exact(spark):
    spread = spark.range(100_001).select(
        F.exp(F.col("id") / 200).alias("skewed"), (F.col("id") * 7919 % 100_001).cast("double").alias("distinct"),
        F.when(F.col("id") == 5, 3).alias("one"), F.when(F.col("id") < 4, F.pow(F.lit(2.0), "id")).otherwise(math.nan).alias("four"),
        F.lit(None).cast("int").alias("none"))
    found = {r.column_name: r for r in column_statistics(spread, spread.columns).collect()}
    for name in ("skewed", "distinct"):
        exact = spread.select(F.percentile(name, [0.25, 0.5, 0.75])).first()[0]
        assert [found[name].q25, found[name].q50, found[name].q75] == exact
    assert (found["four"].n, found["four"].q25, found["four"].q50, found["four"].q75) == (4, 1.75, 3.0, 5.0)
    assert (found["one"].n, found["one"].std, found["one"].q50) == (1, None, 3.0)
    assert tuple(found["none"])[1:] == (0, *[None] * 7)


def test_profiles_added_release_by_release_stay_near_the_exact_values(spark, sf0001):
    usage = Inputs(spark, sf0001).usage_raw
    profiles = ReleaseProfiles(spark, tempfile.mkdtemp(prefix="profiles-"))
    profiles.add(usage.where("source_file < 'usos-diarios-2024-06'"))
    early = profiles.running().agg(F.max("rows")).first()[0]
    profiles.add(usage)
    profiles.add(usage)
    rows = profiles.running().collect()
    assert len(rows) == usage.select("source_file").distinct().count() and early < usage.count()
    last = max(rows, key=lambda r: r.rows)
    counts = sorted(r.cantidad for r in usage.where("cantidad IS NOT NULL").select("cantidad").collect())
    assert last.rows == usage.count()
    assert abs(last.lines_est / usage.select("linea").na.drop().distinct().count() - 1) < 0.05
    for value, q in ((last.p50, 0.5), (last.p95, 0.95)):
        ranks = [i for i, c in enumerate(counts, 1) if c == value]
        assert ranks and min(abs(r - q * len(counts)) for r in ranks) <= 0.02 * len(counts) + 1
