"""Connected components of a graph of any size, with links as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govtables.session import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (its least id) for every id found in ``links``.

    ``links`` has two columns of ids.  Each round points all neighbours of an
    id at the least of them, first those above it and then those below, until
    every component is a star around its least id.  The rounds grow with the
    logarithm of the longest chain, and no component is gathered anywhere.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b))
    edges = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).distinct().checkpoint()
    state = None
    while state != (state := edges.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()):
        both = edges.unionByName(edges.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.least("id", F.min("to")).alias("least"))
        above = both.where("to > id").join(least, "id").select(F.col("to").alias("id"), F.col("least").alias("to"))
        edges = above.distinct()
        least = edges.groupBy("id").agg(F.min("to").alias("least"))
        below = edges.join(least, "id").where("to != least").select(F.col("to").alias("id"), F.col("least").alias("to"))
        edges = below.unionByName(least.withColumnRenamed("least", "to")).distinct().checkpoint()
    roots = edges.select(F.col("to").alias("id"), F.col("to").alias("component_id"))
    return edges.withColumnRenamed("to", "component_id").unionByName(roots).distinct()
