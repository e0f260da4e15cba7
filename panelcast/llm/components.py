"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``doc`` and ``component`` (the least document reachable) for all documents with a link.

    ``links`` has the columns ``a`` and ``b``. Links are rewired in turns to the
    least neighbour from above and from below until every document points at the
    least of its component; that takes few turns, whatever the shape. Only joins
    and aggregates run, so a document with very many links is no burden.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links, before = cut_lineage(links), None
    while True:
        both = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        above = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        least = above.groupBy("high").agg(F.min("low").alias("least"))
        below = above.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = cut_lineage(below.unionAll(least.toDF("high", "low")).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("high").alias("doc"), F.col("low").alias("component")).unionAll(
                links.select("low", "low").distinct()
            )
        before = now
