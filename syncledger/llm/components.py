"""Connected components of a graph that is only ever held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncledger.session import materialize


def _ordered(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller node, without loops and repeats."""
    return (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b").distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("centre")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, F.col("a") == F.col("centre")).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("least"))
    met = links.join(least, F.col("a") == F.col("centre"))
    return met.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        least.select(F.col("centre").alias("a"), F.col("least").alias("b"))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node, the component named by its smallest node.

    ``links`` has two columns ``a, b`` of integers. Large-star and small-star steps
    alternate until every component is a star around its smallest node, so the number of
    links never grows; each round is checkpointed. A link with a NULL end joins nothing.
    """
    stars, before = materialize(_ordered(links)), None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        stars = materialize(_ordered(_small_star(_ordered(_large_star(stars)))))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct()
    )
