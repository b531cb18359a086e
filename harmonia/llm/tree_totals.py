"""Totals of all subtrees of a forest by parallel tree contraction.

A round of joins rakes all leaves (their totals are known and go to their
parents) and compresses chains: a node with one child left is taken out, and
the child hangs from the grandparent.  A coin toss for each node sees to it that
no two neighbours of a chain go at once.  Raking alone would need a round per
level; together the rounds grow with the logarithm of the tree, however deep it
is.  At the end the nodes taken out return, last ones first, with their child's
total plus their own share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.llm.tables import stored


def _plus(a: str, b: str, values: list[str]) -> Column:
    return F.struct(*((F.col(f"{a}.{v}") + F.col(f"{b}.{v}")).alias(v) for v in values))


def contract(live: DataFrame, values: list[str], toss: int) -> DataFrame:
    """One round: every node with its ``fate``, ``raked``, ``spliced`` or ``live``.

    A node has ``own``, the totals known so far in it and below, ``edge``, what
    the nodes taken out between it and its parent add on the way up, and
    ``kids``, how many children are left.
    """
    heads = F.pmod(F.xxhash64("id", F.lit(toss)), F.lit(2)) == 0
    leaf = F.col("kids") == 0
    carried = _plus("own", "edge", values)
    # What a parent learns from below: the sums of its leaves, and its other child if there is just one.
    below = live.where("parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(
        F.struct(*(F.coalesce(F.sum(F.when(leaf, carried[v])), F.lit(0)).alias(v) for v in values)).alias("leaves"),
        F.count_if(leaf).alias("raked"),
        F.min(F.when(~leaf, F.struct("id", "edge", (~heads).alias("stays")))).alias("child"),
    )
    left = F.col("kids") - F.coalesce("raked", F.lit(0))
    out = F.coalesce(F.col("parent").isNotNull() & (left == 1) & heads & F.col("child.stays"), F.lit(False))
    return live.join(below, "id", "left").select(
        "id",
        "parent",
        left.alias("kids"),
        F.when(leaf, F.col("own")).otherwise(_plus("own", "leaves", values)).alias("own"),
        "edge",
        F.when(leaf, "raked").when(out, "spliced").otherwise("live").alias("fate"),
        F.when(out, F.col("child")).alias("child"),
    )


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """For each node its ``id``, ``n_children``, ``n_leaves`` (childless nodes in its subtree) and each value summed over its subtree.

    ``nodes`` has a unique ``id``, ``parent`` (NULL for roots) and the values,
    which are whole numbers (NULL is 0).  Every parent must be a node, and
    nothing may be its own ancestor.  A node belongs to its own subtree.
    """
    sums = ["n_leaves", *values]
    kids = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("kids"))
    own = F.struct((F.col("kids") == 0).cast("long").alias("n_leaves"), *(F.coalesce(F.col(v).cast("long"), F.lit(0)).alias(v) for v in values))
    nothing = F.struct(*(F.lit(0).cast("long").alias(v) for v in sums))
    live = stored(nodes.join(kids, "id", "left").fillna(0, ["kids"]).select("id", "parent", "kids", own.alias("own"), nothing.alias("edge")), "tree")
    children = live.select("id", F.col("kids").alias("n_children"))
    rounds: list[DataFrame] = []
    more = not live.isEmpty()
    while more:
        now = stored(contract(live, sums, len(rounds)), "contracted")
        rounds.append(now)
        more = not now.where("fate = 'live'").isEmpty()
        # The child of a node taken out moves up and takes along what that node adds.
        moved = now.where("fate = 'spliced'").select(F.col("child.id").alias("id"), F.col("parent").alias("up"), _plus("own", "edge", sums).alias("more"))
        live = now.where("fate = 'live'").join(moved, "id", "left").select(
            "id", F.coalesce("up", "parent").alias("parent"), "kids", "own", F.when(F.col("up").isNull(), F.col("edge")).otherwise(_plus("edge", "more", sums)).alias("edge")
        )
    known = live.select("id", "own").where("false")
    for now in reversed(rounds):
        back = now.where("fate = 'spliced'").select("id", F.col("child.id").alias("kid"), _plus("own", "child.edge", sums).alias("more"))
        if not back.isEmpty():
            back = stored(back.join(known.select(F.col("id").alias("kid"), "own"), "kid").select("id", _plus("own", "more", sums).alias("own")), "expanded")
            known = known.unionByName(back)
        known = known.unionByName(now.where("fate = 'raked'").select("id", "own"))
    return known.join(children, "id").select("id", "n_children", "own.*")
