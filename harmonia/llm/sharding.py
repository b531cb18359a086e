"""Even shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard has many places on a ring, and a row belongs to the first place
clockwise from the hash of its id.  A shard takes rows up to its bound; what
overflows continues clockwise to the next shard with room.  So the shards are
balanced whatever the hashes do, and most rows keep their shard when one is
added.

Only row counts of the ring's cells, a fixed number, reach the caller's
process, where the overflow is settled cell by cell.  The rows are then
numbered inside their cell, which tells each one its shard and its slot there.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harmonia.llm.tables import corpus_table

CELLS = 1 << 16


def ring_nodes(shards: int, virtual_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all virtual nodes in clockwise order, and the shard of each; the nodes of a shard never depend on other shards."""
    nodes = sorted((int.from_bytes(blake2b(f"{s}/{i}".encode(), digest_size=8).digest()) % CELLS, s) for s in range(shards) for i in range(virtual_nodes))
    cell, shard = np.array(nodes, np.int64).T
    return cell, shard


def settle(counts: np.ndarray, shards: int, virtual_nodes: int, slack: float) -> pa.Table:
    """Which rows of each cell go where: the rows numbered from ``first`` on, ``n`` of them, take the slots of ``shard`` from ``slot`` on.

    A cell's own shard serves it first, then the overflow moves on clockwise.
    Without slack the bounds differ by at most one row and add up to all rows.
    """
    total = int(counts.sum())
    room = [total // shards + (s < total % shards) + int(slack * total / shards) for s in range(shards)]
    node_cell, node_shard = ring_nodes(shards, virtual_nodes)
    own = np.searchsorted(node_cell, np.arange(len(counts))) % len(node_cell)
    filled, pieces, overflow = [0] * shards, [], []

    def take(cell: int, first: int, left: int, shard: int) -> int:
        n = min(left, room[shard] - filled[shard])
        if n:
            pieces.append((cell, first, n, shard, filled[shard]))
            filled[shard] += n
        return n

    for cell in np.flatnonzero(counts).tolist():
        count = int(counts[cell])
        taken = take(cell, 0, count, int(node_shard[own[cell]]))
        if taken < count:
            overflow.append((cell, taken, count))
    for cell, first, count in overflow:
        node = own[cell]
        while first < count:
            node = (node + 1) % len(node_cell)
            first += take(cell, first, count - first, int(node_shard[node]))
    columns = list(zip(*pieces, strict=True)) or [()] * 5
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["cell", "first", "n", "shard", "slot"])


def _cell(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(CELLS)).cast("int")


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id", virtual_nodes: int = 128, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's gapless place in its shard (from 0).

    No shard gets more than its even share plus the fraction ``slack``; without
    slack the row counts differ by at most one.  More slack moves fewer rows
    when the number of shards changes.  Every row gets a place: rows that
    repeat a key take neighbouring slots, and so do rows with a NULL key.
    Existing columns of the two names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")]
    counts = np.zeros(CELLS, np.int64)
    for cell, n in rows.groupBy(_cell(F.col(f"`{key}`"))).count().collect():  # at most CELLS rows
        counts[cell] = n
    pieces = rows.sparkSession.createDataFrame(settle(counts, shards, virtual_nodes, slack))
    placed = rows.select(F.struct(*kept).alias("row"), _cell(F.col(f"`{key}`")).alias("cell"))
    placed = placed.withColumn("number", F.row_number().over(Window.partitionBy("cell").orderBy(F.col(f"row.`{key}`"))) - 1)
    # One piece per cell and one more for every shard that fills up: a size that no input exceeds.
    here = placed.join(F.broadcast(pieces), "cell").where("number >= first AND number < first + n")
    return here.select("row.*", "shard", (F.col("slot") + F.col("number") - F.col("first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write one folder ``shard=N`` per shard; a file holds at most ``rows_per_file`` consecutive slots, in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """The shard of every document and its slot there; shards differ by at most one document (law ``rows``)."""
    text = F.coalesce("text", F.lit(""))
    docs = corpus_table(spark, root, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, shards).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
