"""The prefix tree of conversations: what they share from their first turn on.

A node stands for a distinct sequence of turns that some conversation begins
with.  Its totals over everything below it, such as the text that a cache of
shared beginnings saves, come from parallel tree contraction.

A conversation may be of any length, and any number of them may be equal: turns
are numbered in sorted pieces of bounded size, nodes are counted by partial
aggregates, and the ids that end in one node pass through a running hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmonia.llm.tables import stored
from harmonia.llm.tree_totals import subtree_totals


def _earlier(pieces: DataFrame, **totals: Column) -> DataFrame:
    """Totals over the pieces of a conversation before each piece: one row for each conversation and piece."""
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sums = pieces.groupBy("conv_id", "piece").agg(*(total.alias(name) for name, total in totals.items()))
    whole = {name: F.sum(name).over(before) if name == "rows" else F.expr(f"bit_xor({name})").over(before) for name in totals}
    return sums.select("conv_id", "piece", *(F.coalesce(w, F.lit(0)).alias(name) for name, w in whole.items()))


def prefixes(turns: DataFrame) -> DataFrame:
    """Each turn as the beginning it ends: ``depth``, ``id`` (a 128-bit fingerprint), the ``parent`` beginning and the turn's ``bytes``.

    Of the turns with one number, or none, the order is that of their
    fingerprints.  A beginning's fingerprint is the exclusive or of hashes of
    its turns with their places, so pieces of a conversation combine.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("f"), F.xxhash64(text, F.lit(1), role).alias("g"), F.octet_length(text).alias("bytes"))
    order = [F.col("turn").asc_nulls_first(), F.col("f"), F.col("g")]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = stored(slim.repartitionByRange(parts, "conv_id", *order).withColumn("piece", F.spark_partition_id()), "turns")
    inside = Window.partitionBy("conv_id", "piece").orderBy(*order)
    placed = cut.withColumn("place", F.row_number().over(inside)).join(_earlier(cut, rows=F.count("*")), ["conv_id", "piece"])
    placed = placed.withColumn("depth", F.col("place") + F.col("rows")).drop("place", "rows")
    marked = placed.withColumns({"x": F.xxhash64("depth", "f", "g"), "y": F.xxhash64("g", "depth", "f")})
    local = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = _earlier(marked, a=F.bit_xor("x"), b=F.bit_xor("y"))
    rows = marked.withColumns({"p": F.bit_xor("x").over(local), "q": F.bit_xor("y").over(local)}).join(earlier, ["conv_id", "piece"])
    a, b = F.col("a").bitwiseXOR(F.col("p")), F.col("b").bitwiseXOR(F.col("q"))
    above = F.struct(a.bitwiseXOR(F.col("x")).alias("a"), b.bitwiseXOR(F.col("y")).alias("b"))
    return rows.select("conv_id", "depth", F.struct(a.alias("a"), b.alias("b")).alias("id"), above.alias("parent"), "bytes")


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``a``, ``b``, ``conv_id`` sorted by all three, as one checksum for each pair; a pair may span any number of batches."""
    node, running = None, None

    def batch(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
        a, b, digest = zip(*done, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())], names=["a", "b", "ends_sha256"])

    for rows in batches:
        done = []
        for a, b, conv in zip(*(rows.column(c).to_pylist() for c in ("a", "b", "conv_id")), strict=True):
            if (a, b) != node:
                if node is not None:
                    done.append((*node, running.hexdigest()))
                node, running = (a, b), sha256(str(conv).encode())
            else:
                running.update(f",{conv}".encode())
        if done:
            yield batch(done)
    if node is not None:
        yield batch([(*node, running.hexdigest())])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one (the root) included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns count in
    the order of ``turn``, NULL first, and a NULL role or text is empty.
    ``conversations`` (``conv_id``) may name more conversations, which have no
    turns.  Without any conversation there are no rows.

    A node is named by its smallest member (``conv_id``) and ``depth``.
    ``n_convs`` counts the conversations that begin with it, ``n_children`` and
    ``n_leaves`` its children and the childless nodes in its subtree.
    ``saved_bytes`` is the text that need not be kept or computed again: for
    each node of the subtree, its last turn once for every member but one.
    ``ends_sha256`` is a checksum of the conversations that end here.
    """
    begun = stored(prefixes(turns), "prefixes")
    members = turns.select("conv_id").unionByName(conversations.select("conv_id")) if conversations else turns.select("conv_id")
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    roots = members.distinct().select("conv_id", F.lit(0).alias("depth"), root.alias("id"), F.lit(None).cast(begun.schema["parent"].dataType).alias("parent"), F.lit(0).alias("bytes"))
    every = begun.unionByName(roots)
    nodes = every.groupBy("id").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.min(c).alias(c) for c in ("depth", "parent", "bytes")))
    nodes = stored(nodes.withColumn("saved_bytes", (F.col("n_convs") - 1) * F.col("bytes")), "nodes")
    totals = subtree_totals(nodes, ["saved_bytes"])
    last = every.groupBy("conv_id").agg(F.max_by("id", "depth").alias("id")).select("id.a", "id.b", "conv_id")
    ends = last.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_ends, "a long, b long, ends_sha256 string")
    above = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.drop("saved_bytes").join(totals, "id").join(ends.select(F.struct("a", "b").alias("id"), "ends_sha256"), "id", "left").join(above, "parent", "left")
    return found.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")
    )
