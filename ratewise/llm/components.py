"""Connected components of a table of links, found by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.tables import staged


def _with_least(links: DataFrame) -> DataFrame:
    """Links (u, v) with ``m``, the smallest id among u and its neighbours."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(least.select("u", F.least("u", "m").alias("m")), "u")


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked id to the smallest id that links lead to.

    ``links`` has two id columns. Returns (id, component) for ids with a link to
    another id. Alternates the large-star and small-star steps, which hang every
    node under the smallest id near it, until nothing changes; a node with very many
    links is only ever aggregated map-side or joined, never gathered.
    """
    a, b = links.columns
    stars = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    stars = staged(stars, "links")
    before, now = None, _mark(stars)
    while now != before:
        large = _with_least(_both_ways(stars)).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = _with_least(large.where("u != v").distinct())
        stars = staged(small.select("u", F.col("m").alias("v")).union(small.select("v", "m")).where("u != v").distinct(), "links")
        before, now = now, _mark(stars)
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        stars.select("v", "v").distinct().toDF("id", "component")
    )
