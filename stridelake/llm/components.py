"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stridelake.session import materialize


def _least(pairs: DataFrame) -> DataFrame:
    """Each pair (u, v) with the least neighbour of u, or u itself."""
    return pairs.join(pairs.groupBy("u").agg(F.min("v").alias("m")), "u").withColumn("m", F.least("u", "m"))


def components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node that has a link to a smaller one; root is the least node it can reach.

    ``links`` has two long columns, ``u`` and ``v``. Alternates two steps until
    nothing changes: each node hands its larger neighbours, then its smaller
    ones, to the least neighbour. Rows never outnumber the links, the number of
    rounds grows with the logarithm of the longest chain, and each round is
    written to the shared checkpoint folder.
    """
    pairs = materialize(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    mark = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
        mark = now
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _least(large)
        pairs = materialize(
            small.select("u", F.col("m").alias("v"))
            .unionByName(small.select(F.col("v").alias("u"), F.col("m").alias("v")))
            .where("u != v").distinct(), "links")
