"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.llm.tables import stored


def _are_stars(at: DataFrame) -> bool:
    """Whether every ``hi`` has a single ``lo`` that is itself nobody's ``hi``."""
    ends = at.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(at.select(F.col("lo").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    crossed = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0")
    return crossed.agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row ``id, component`` for each linked id; ``component`` is the smallest id that links reach.

    Each round first ties every greater neighbour of a node to the node's
    smallest neighbour, then every smaller neighbour (both are grouped minima
    and joins, so a node with very many links is no burden on one task).  The
    links shrink to stars around the smallest ids in about log(n) rounds, each
    written to the shared work folder.  Links that are stars need no round.
    """
    at = stored(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi <> lo").distinct(), "links")
    while not _are_stars(at):
        both = at.unionByName(at.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("m")).select(F.col("hi").alias("node"), F.least("hi", "m").alias("m"))
        # Greater neighbours: hi is tied to the least neighbour of lo.
        large = at.join(least, at["lo"] == least["node"]).select("hi", F.col("m").alias("lo")).where("hi <> lo").distinct()
        smallest = large.groupBy("hi").agg(F.min("lo").alias("m")).select(F.col("hi").alias("node"), "m")
        # Smaller neighbours: lo is tied to the least neighbour of hi, and so is hi.
        small = large.join(smallest, large["hi"] == smallest["node"]).select(F.explode(F.array(F.struct("lo", "m"), F.struct(F.col("hi").alias("lo"), "m"))).alias("x"))
        at = stored(small.select(F.col("x.lo").alias("hi"), F.col("x.m").alias("lo")).where("hi <> lo").distinct(), "links")
    centres = at.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    return at.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionByName(centres)
