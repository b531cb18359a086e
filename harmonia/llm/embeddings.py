"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors whose cosine is at least ``c`` lie at most ``sqrt(2 - 2c)``
apart.  Vectors are sorted by their cells in a grid of that width on the
leading principal dimensions, and the sorted sequence is cut into intervals.
Pairs of intervals are dropped if the boxes around their vectors are farther
apart than the grid width; within the others, so are pairs of blocks, and then
pairs of vectors.  All this works on short codes, one byte for each of the
leading principal dimensions.  Whole vectors are sent, and compared in double
precision, only where their codes are near enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.llm.components import connected_components
from harmonia.llm.tables import corpus_table, stored

BLOCK_ROWS = 512
INTERVAL_BYTES = 32 << 20  # of whole vectors, 4 bytes a number
GRID_DIMENSIONS = 4
BOX_DIMENSIONS = 8
CODE_DIMENSIONS = 32
CODE_STEPS = 127  # steps of a code for a length of 1


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def principal_dimensions(vectors: DataFrame, count: int) -> np.ndarray:
    """The leading principal directions of all vectors, scaled to length 1, as columns.

    Each task sums up its own vectors; the sums are added by Spark, and one
    number for each pair of dimensions arrives here.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = _unit(_matrix(batch.column(0)))
                x = np.hstack([x, np.ones((len(x), 1))])
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())], names=["i", "j", "x"])

    rows = vectors.select("vector").mapInArrow(moments, "i int, j int, x double").groupBy("i", "j").agg(F.sum("x").alias("x")).collect()
    size = max((r.i for r in rows), default=0)
    total = np.zeros((size + 1, size + 1))
    for r in rows:
        total[r.i, r.j] = r.x
    if not size or not total[-1, -1]:
        return np.zeros((size, 0))
    mean = total[-1, :-1] / total[-1, -1]
    _, directions = np.linalg.eigh(total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean))
    return directions[:, ::-1][:, :count]


def coded_vectors(vectors: DataFrame, width: float) -> DataFrame:
    """``group, key, id, cell, code`` of each vector: its place in the grid and its rounded principal dimensions."""
    directions = principal_dimensions(vectors, CODE_DIMENSIONS)
    cell_steps = max(width * CODE_STEPS, 1)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                code = np.zeros((batch.num_rows, CODE_DIMENSIONS), np.int8)
                code[:, : directions.shape[1]] = np.rint(_unit(_matrix(batch.column("vector"))) @ directions * CODE_STEPS)
                cell = ((code[:, :GRID_DIMENSIONS].astype(np.int64) + CODE_STEPS) // cell_steps).astype(np.uint8)
                values = [pa.array([row.tobytes() for row in x], pa.binary()) for x in (cell, code)]
                yield pa.RecordBatch.from_arrays([batch.column("group"), batch.column("key"), batch.column("id"), *values], names=["group", "key", "id", "cell", "code"])

    return vectors.select("group", "key", "id", "vector").mapInArrow(encode, "group long, key long, id long, cell binary, code binary")


def grid_blocks(classes: DataFrame, interval_rows: int) -> DataFrame:
    """Codes in epsilon grid order, cut into blocks of one group.

    One row per block: its group, the number of its interval in the order, box
    on the leading principal dimensions, and its keys and codes.
    """
    order = ["group", "cell", "key"]
    ordered = classes.select("group", "cell", "key", "code").repartitionByRange(*order).sortWithinPartitions(*order)
    sides = pa.list_(pa.int32())
    schema = pa.schema([("group", pa.int64()), ("part", pa.int32()), ("place", pa.int64()), ("low", sides), ("high", sides), ("keys", pa.list_(pa.int64())), ("codes", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            group = batch.column("group").to_numpy()
            edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])).tolist() if len(group) else []
            for start, end in zip(edges, [*edges[1:], len(group)], strict=True):
                for a in range(start, end, BLOCK_ROWS):
                    own = batch.slice(a, min(BLOCK_ROWS, end - a))
                    codes = b"".join(own.column("code").to_pylist())
                    box = np.frombuffer(codes, np.int8).reshape(-1, CODE_DIMENSIONS)[:, :BOX_DIMENSIONS]
                    row = [int(group[a]), part, before + a, box.min(axis=0).tolist(), box.max(axis=0).tolist(), own.column("key").to_numpy(), codes]
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True))], schema=schema)
            before += batch.num_rows

    rows = stored(ordered.mapInArrow(cut, "group long, part int, place long, low array<int>, high array<int>, keys array<long>, codes binary"), "grid-blocks")
    # One number for each part of the sequence gives all rows their places in the whole.
    sizes = {r.part: r.n for r in rows.groupBy("part").agg(F.max(F.col("place") + F.size("keys")).alias("n")).collect()}
    starts, total = [], 0
    for part in sorted(sizes):
        starts.append((part, total))
        total += sizes[part]
    offsets = rows.sparkSession.createDataFrame(starts, "part int, start long")
    interval = F.floor((F.col("start") + F.col("place")) / interval_rows)
    return rows.join(F.broadcast(offsets), "part").select("group", interval.alias("interval"), "low", "high", "keys", "codes")


def near_intervals(blocks: DataFrame, reach: float) -> DataFrame:
    """``group, interval, a, b``: the pairs ``a <= b`` with boxes at most ``reach`` apart in which each interval takes part."""
    bounds = [f(F.get(side, F.lit(i))).alias(f"{side}{i}") for side, f in (("low", F.min), ("high", F.max)) for i in range(BOX_DIMENSIONS)]
    boxes = stored(blocks.groupBy("group", "interval").agg(*bounds), "intervals")
    x, y = boxes.alias("x"), boxes.alias("y")
    gaps = [F.greatest(F.col(f"x.low{i}") - F.col(f"y.high{i}"), F.col(f"y.low{i}") - F.col(f"x.high{i}"), F.lit(0)) for i in range(BOX_DIMENSIONS)]
    near = (F.col("x.group") == F.col("y.group")) & (F.col("x.interval") <= F.col("y.interval")) & (sum((g * g for g in gaps), F.lit(0)) <= reach * reach)
    pairs = x.join(y, near).select("x.group", F.col("x.interval").alias("a"), F.col("y.interval").alias("b"))
    both = F.array_distinct(F.array("a", "b"))
    return stored(pairs.select("group", F.explode(both).alias("interval"), "a", "b"), "near-intervals")


def near_codes(blocks: DataFrame, pairs: DataFrame, reach: float) -> DataFrame:
    """``group, a, b, interval, key``: the vectors with a code at most ``reach`` from another one in a pair of intervals."""

    def meet(table: pa.Table) -> pa.Table:
        a, b = table.column("a")[0].as_py(), table.column("b")[0].as_py()
        sides = []
        for interval in (a, b)[: 1 + (a != b)]:
            own = table.filter(pa.array(table.column("interval").to_numpy() == interval))
            code = np.frombuffer(b"".join(own.column("codes").to_pylist()), np.int8).reshape(-1, CODE_DIMENSIONS).astype(np.float32)
            keys = own.column("keys").combine_chunks()
            start = np.concatenate([[0], np.cumsum(keys.value_lengths().to_numpy())])
            box = [f.reduceat(code, start[:-1]) for f in (np.minimum, np.maximum)]
            sides.append((interval, keys.flatten(), code, (code * code).sum(axis=1, keepdims=True), start, box, np.zeros(len(code), bool)))
        (_, _, x, size_x, start_x, (low_x, high_x), met_x), (_, _, y, size_y, start_y, (low_y, high_y), met_y) = sides[0], sides[-1]
        # Squares and products of codes are small whole numbers, so these distances are exact.
        left, right = np.hstack([x, size_x, np.ones_like(size_x)]), np.hstack([-2 * y, np.ones_like(size_y), size_y])
        for i in range(len(low_x)):
            gap = np.maximum(np.maximum(low_x[i] - high_y, low_y - high_x[i]), 0)
            close = (gap * gap).sum(axis=1) <= reach * reach
            if a == b:
                close[:i] = False
            at = np.flatnonzero(np.repeat(close, np.diff(start_y)))
            rows = slice(start_x[i], start_x[i + 1])
            for k in range(0, len(at), 8 * BLOCK_ROWS):
                some = at[k : k + 8 * BLOCK_ROWS]
                near = left[rows] @ right[some].T <= reach * reach
                if a == b and k == 0:  # the block itself comes first
                    np.fill_diagonal(near, False)
                hit = near.any(axis=1)
                if hit.any():
                    met_x[rows] |= hit
                    met_y[some] |= near[hit].any(axis=0)
        group = table.column("group")[0].as_py()
        found = [(interval, keys.filter(pa.array(met))) for interval, keys, *_, met in sides]
        columns = [[pa.array(np.full(len(keys), value)) for value in (group, a, b, interval)] + [keys] for interval, keys in found]
        return pa.table([pa.chunked_array(c) for c in zip(*columns, strict=True)], names=["group", "a", "b", "interval", "key"])

    rows = blocks.select("group", "interval", "keys", "codes").join(pairs, ["group", "interval"])
    return rows.groupBy("group", "a", "b").applyInArrow(meet, "group long, a long, b long, interval long, key long")


def _new_links(component: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """``component`` after the links between places ``a`` and ``b``, and the places of links enough for that."""
    kept, at = [], np.arange(len(a))
    while True:
        at = at[component[a[at]] != component[b[at]]]
        if not len(at):
            return component, kept
        x, y = component[a[at]], component[b[at]]
        high, first = np.unique(np.maximum(x, y), return_index=True)
        kept.append(at[first])
        to = np.arange(len(component))
        to[high] = np.minimum(x, y)[first]
        while (to[to] != to).any():
            to = to[to]
        component = to[component]


def compare_vectors(vectors: DataFrame, least: float) -> DataFrame:
    """``id, n, other``: vectors linked to ``id`` within one pair of intervals (copies counted), or one link with ``other``."""

    def compare(table: pa.Table) -> pa.Table:
        # Rows given twice have equal keys.
        ids, keys = table.column("id").to_numpy(), table.column("key").to_numpy()
        table = table.take(pa.array(np.unique(np.stack([keys, ids]), axis=1, return_index=True)[1]))
        ids, copies, vector = table.column("id").to_numpy(), table.column("copies").to_numpy(), _matrix(table.column("vector"))
        same = table.column("a")[0].as_py() == table.column("b")[0].as_py()
        first = table.column("interval").to_numpy() == table.column("a").to_numpy()
        x = np.flatnonzero(first)
        y = x if same else np.flatnonzero(~first)
        count, component, links = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
        for i in range(0, len(x), BLOCK_ROWS):
            left = _unit(vector[x[i : i + BLOCK_ROWS]])
            for j in range(i if same else 0, len(y), BLOCK_ROWS):
                a, b = np.nonzero(left @ _unit(vector[y[j : j + BLOCK_ROWS]]).T >= least)
                a, b = x[i + a], y[j + b]
                if same:
                    a, b = a[a < b], b[a < b]
                if len(a):
                    count += np.bincount(a, copies[b], len(ids)).astype(np.int64) + np.bincount(b, copies[a], len(ids)).astype(np.int64)
                    component, new = _new_links(component, a, b)
                    links += [(a[k], b[k]) for k in new]
        a, b = (np.concatenate([np.zeros(0, np.int64), *(link[side] for link in links)]) for side in (0, 1))
        linked = count > 0
        other = pa.concat_arrays([pa.nulls(int(linked.sum()), pa.int64()), pa.array(ids[b])])
        return pa.table([pa.array(np.concatenate([ids[linked], ids[a]])), pa.array(np.concatenate([count[linked], np.zeros(len(a), np.int64)])), other], names=["id", "n", "other"])

    return vectors.groupBy("group", "a", "b").applyInArrow(compare, "id long, n long, other long")


def _usable(vector: str, label: str) -> Column:
    size = F.aggregate(vector, F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    return F.col(label).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (size > 0)


def link_embeddings(rows: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.98) -> DataFrame:
    """Link vectors of equal label with a cosine of at least ``least``: one row per input row.

    Adds ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id that links reach, its own included) and ``kept`` (whether that
    is its own).  Vectors that are NULL, zero or hold a NULL or non-finite
    number, and rows without a label, link with nothing.  Equal vectors are
    compared once and counted as often as they occur; within a label, a 64-bit
    hash tells vectors apart.  Existing columns of the three names are replaced.
    """
    width = math.sqrt(max(2 - 2 * least, 0))
    # Rounding moves each dimension of a code by half a step at most.
    reach = width * CODE_STEPS * (1 + 1e-9) + math.sqrt(CODE_DIMENSIONS) * (1 + 1e-6)
    kept = [c for c in rows.columns if c.lower() not in ("n_links", "component_id", "kept")]
    # Vectors of other lengths belong to other groups; zeros at the end leave a cosine as it is.
    group, key = F.xxhash64(F.col(label), F.size(vector)), F.xxhash64(vector)
    usable = rows.where(_usable(vector, label))
    longest = usable.agg(F.max(F.size(vector))).first()[0] or 1
    padded = F.when(F.size(vector) == longest, F.col(vector)).otherwise(F.concat(vector, F.array_repeat(F.lit(0).cast(rows.schema[vector].dataType.elementType), F.lit(longest) - F.size(vector))))
    vectors = usable.select(group.alias("group"), key.alias("key"), F.col(id).cast("long").alias("id"), padded.alias("vector"))
    coded = coded_vectors(vectors, width).groupBy("group", "key")
    classes = stored(coded.agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("cell").alias("cell"), F.first("code").alias("code")), "coded-vectors")

    blocks = grid_blocks(classes, max(INTERVAL_BYTES // (4 * longest), 1))
    met = stored(near_codes(blocks, near_intervals(blocks, reach), reach), "near-codes")
    named = met.join(classes.select("group", "key", "id", "copies"), ["group", "key"])
    found = stored(compare_vectors(named.join(vectors, ["group", "key", "id"]), least), "vector-links")

    counts = found.where("other IS NULL").groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(found.where("other IS NOT NULL").select(F.col("id").alias("a"), F.col("other").alias("b")))
    known = classes.select("group", "key", "id", "copies").join(counts, "id", "left").join(components, "id", "left")
    known = known.select(F.col("group").alias("__group"), F.col("key").alias("__key"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    keyed = rows.select(*kept, F.when(_usable(vector, label), group).alias("__of_group"), key.alias("__of_key"))
    joined = keyed.join(known, (F.col("__of_group") == F.col("__group")) & (F.col("__of_key") == F.col("__key")), "left")
    component = F.coalesce("component_id", F.col(id).cast("long"))
    return joined.select(*kept, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col(id), F.lit(True)).alias("kept"))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Links, component and survivor of every embedding."""
    return link_embeddings(corpus_table(spark, root, "embeddings")).select("vec_id", "n_links", "component_id", "kept")
