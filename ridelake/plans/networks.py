"""Place graphs: alias sets of spellings, and operator networks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.analytics import company
from ridelake.operators.clean import current_usage
from ridelake.operators.graph import connected_components, star_edges
from ridelake.operators.names import with_folds
from ridelake.sources.tables import Inputs


def place_alias_components(usage_raw: DataFrame, responses: DataFrame) -> DataFrame:
    """Every raw spelling joined to the spellings it equals under some fold;
    the alias set's canonical spelling is its smallest member."""
    pairs = usage_raw.select("provincia", "municipio").unionByName(responses.select("provincia", "municipio"))
    pairs = pairs.where(F.col("provincia").isNotNull() & F.col("municipio").isNotNull()).distinct()
    nodes = pairs.select("*", F.struct("provincia", "municipio").alias("node")).persist()
    edges = []
    for fold in ("unicode", "spanish", "sql"):
        keyed = with_folds(nodes, {"__fp": "provincia", "__fm": "municipio"}, fold=fold)
        edges.append(star_edges(keyed, ["__fp", "__fm"]))
    comp = connected_components(nodes.select("node"), reduce(DataFrame.unionByName, edges))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    out = comp.join(sizes, "component")
    return out.select(
        F.col("node.provincia").alias("provincia"), F.col("node.municipio").alias("municipio"),
        F.col("component.provincia").alias("canon_provincia"),
        F.col("component.municipio").alias("canon_municipio"),
        F.col("size").cast("bigint"),
    )


def operator_place_networks(usage_raw: DataFrame) -> DataFrame:
    """Places (folded province and municipality) linked when one operator
    company runs in both; each network's smallest place names it."""
    cur = current_usage(usage_raw, ["nombre_empresa", "provincia", "municipio"])
    names = usage_raw.select("provincia").unionAll(usage_raw.select("municipio"))
    cur = with_folds(cur, {"province": "provincia", "muni": "municipio"}, names=names)
    cur = cur.where(F.col("province").isNotNull() & F.col("muni").isNotNull())
    cur = cur.select(F.struct(F.col("province").alias("province"), F.col("muni").alias("municipio")).alias("node"),
                     company().alias("empresa"), "cantidad")
    per_place = cur.groupBy("node").agg(F.sum("cantidad").alias("trips")).persist()
    members = cur.where(F.col("empresa").isNotNull()).select("empresa", "node").distinct()
    comp = connected_components(per_place.select("node"), star_edges(members, ["empresa"]))
    comp = comp.join(per_place, "node")
    stats = comp.groupBy("component").agg(F.count(F.lit(1)).alias("places"), F.sum("trips").alias("net_trips"))
    out = comp.join(stats, "component")
    return out.select(
        F.col("node.province").alias("province"), F.col("node.municipio").alias("municipio"),
        F.col("component.province").alias("network_province"),
        F.col("component.municipio").alias("network_municipio"),
        F.col("places").cast("bigint"), F.col("net_trips").cast("bigint").alias("trips"),
    )


def place_alias_components_query(spark: SparkSession, root: str) -> DataFrame:
    src = Inputs(spark, root)
    return place_alias_components(src.usage_raw, src.weather_responses)


def operator_place_networks_query(spark: SparkSession, root: str) -> DataFrame:
    return operator_place_networks(Inputs(spark, root).usage_raw)
