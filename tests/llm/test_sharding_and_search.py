"""Shards, prefix trees, subtree totals and ranked search, against plain versions."""

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from harmonia.llm.prefix_tree import prefix_tree
from harmonia.llm.search import Postings, benchmark_documents, search, search_segment
from harmonia.llm.sharding import CELLS, assign_shards, document_shards, settle, write_shards
from harmonia.llm.tree_totals import subtree_totals


def test_shards_are_even_and_slots_gapless(spark):
    docs = spark.range(1000).selectExpr("id AS doc_id", "'x' AS cell", "id AS number", "7 AS shard").repartition(5)
    rows = assign_shards(docs, 7).collect()
    slots = defaultdict(list)
    for r in rows:
        assert (r.cell, r.number) == ("x", r.doc_id)
        slots[r.shard].append(r.slot)
    assert len(rows) == 1000 and sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = assign_shards(docs.repartition(3), 7).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_repeated_and_missing_ids_fill_all_shards(spark):
    docs = spark.createDataFrame([(5,)] * 40 + [(None,)] * 25 + [(i,) for i in range(15)], "doc_id long")
    sizes = Counter(r.shard for r in assign_shards(docs, 8).collect())
    assert sizes == Counter({s: 10 for s in range(8)})
    assert assign_shards(docs.where("false"), 8).count() == 0
    assert Counter(r.shard for r in assign_shards(docs.limit(3), 8).collect()).most_common(1)[0][1] == 1


def test_another_shard_moves_few_rows():
    counts = np.random.default_rng(1).multinomial(200_000, np.full(CELLS, 1 / CELLS))

    def shard(shards, slack):
        pieces = settle(counts, shards, 128, slack).to_pandas().sort_values(["cell", "first"])
        return np.repeat(pieces["shard"].to_numpy(), pieces["n"].to_numpy())

    exact, loose = ((shard(24, slack) != shard(25, slack)).mean() for slack in (0.0, 0.3))
    assert exact < 0.08 and loose < 0.05  # 0.04 of the rows have to move


def test_written_shards_keep_their_order(spark, tmp_path):
    sharded = assign_shards(spark.range(100).withColumnRenamed("id", "doc_id"), 4)
    write_shards(sharded, str(tmp_path / "out"), rows_per_file=10)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == 100 and back.exceptAll(sharded.select(*back.columns)).isEmpty()
    assert len(list((tmp_path / "out" / "shard=0").glob("*.parquet"))) >= 3


def test_document_shards_columns(spark, root):
    rows = document_shards(spark, root)
    assert rows.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    assert rows.agg({"shard": "max"}).first()[0] == 23


def totals_of(parent, value):
    below = {n: [n] for n in parent}
    for n in parent:
        at = parent[n]
        while at is not None:
            below[at].append(n)
            at = parent[at]
    kids = Counter(p for p in parent.values() if p is not None)
    return {n: (kids[n], sum(not kids[m] for m in b), sum(value[m] for m in b)) for n, b in below.items()}


@pytest.mark.parametrize("shape", ["chain", "star", "mixed"])
def test_subtree_totals(spark, shape):
    rng = np.random.default_rng(5)
    choice = {"chain": lambda i: i - 1, "star": lambda i: 0, "mixed": lambda i: int(max(i - rng.integers(1, 4), 0))}[shape]
    parent = {0: None, 100: None} | {i: choice(i) for i in range(1, 40)}
    value = {i: int(rng.integers(-5, 100)) for i in parent}
    rows = spark.createDataFrame([(i, p, value[i]) for i, p in parent.items()], "id long, parent long, v long")
    found = {r.id: (r.n_children, r.n_leaves, r.v) for r in subtree_totals(rows, ["v"]).collect()}
    assert found == totals_of(parent, value)


def plain_prefix_tree(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        rows.add((min(members[node]), len(node), above, len(members[node]), len(children[node]), leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return rows


def test_prefix_tree(spark):
    rng = np.random.default_rng(2)
    # Made-up turns: few different ones, so that conversations share beginnings.
    conversations = {c: [("user" if i % 2 == 0 else "bot", "né"[: int(rng.integers(0, 3))]) for i in range(int(rng.integers(1, 7)))] for c in range(60)}
    conversations |= {c: conversations[0] for c in range(100, 130)} | {7: [], -3: [], 200: [("user", "x")] * 60}
    rows = [(c, None if i == 0 else i * 2, r or None, t or None, "extra") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert {tuple(r) for r in prefix_tree(turns, ids).collect()} == plain_prefix_tree(conversations)


def test_prefix_tree_of_nothing_and_of_turnless_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree(turns).count() == 0
    only = prefix_tree(turns, spark.createDataFrame([(4,), (3,), (4,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(3, 0, None, 2, 0, 1, 0)]


def plain_search(docs, items, top=10):
    def words(text):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)

    counts = [(d, Counter(words(t))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    total, df = sum(sum(c.values()) for _, c in counts), Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items:
        scored = []
        for d, c in counts:
            m = 25 + 75 * sum(c.values()) * len(counts) // total
            weight = {t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1))) for t in c}
            scored.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in words(text) if t in c), d))
        out |= {(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(x for x in scored if x[0] < 0 and x[1] is not None)[:top], 1)}
    return out


def test_search_equals_scoring_every_document(spark):
    rng = np.random.default_rng(4)
    vocabulary = [f"W{i}é" for i in range(60)] + ["the"] * 40
    docs = [(i, " ".join(rng.choice(vocabulary, int(rng.integers(1, 60))))) for i in range(400)]
    docs += [(i, "the same text W3é") for i in range(1000, 1030)] + [(2000, None), (2001, ""), (2002, "-- !"), (2003, "W5é, " * 9000), (None, "w1é W2É the")]
    items = [(i, " ".join(rng.choice(vocabulary, 8))) for i in range(12)] + [(50, "the same text the"), (51, None), (52, "unheard of"), (53, "w5é"), (53, "w5é")]
    rows = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS term").repartition(3)
    tests = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_search(docs, sorted(set(items), key=str))
    assert {tuple(r) for r in search(rows, tests).collect()} == expected
    assert {tuple(r) for r in search(rows, tests, block_bytes=100).collect()} == expected
    assert search(rows.where("false"), tests).count() == 0 and search(rows, tests.where("false")).count() == 0


def test_search_skips_documents_that_cannot_be_among_the_best():
    common = Postings(np.arange(40_000), np.full(40_000, 5), 5)
    rare = [Postings(np.array([d, d + 1]), np.array([100, 90]), 100) for d in (10, 20_000)]
    seen = []

    def keep(docs, scores):
        seen.extend(zip(docs.tolist(), scores.tolist(), strict=True))
        return 50

    search_segment([common, *rare], 40_000, 50, keep)
    assert seen == [(10, 105), (11, 95), (20_000, 105), (20_001, 95)]


def test_benchmark_documents_columns(spark, root):
    rows = benchmark_documents(spark, root)
    assert rows.columns == ["item_id", "rank", "doc_id", "score"]
    assert rows.where("rank = 1").count() == rows.select("item_id").distinct().count()
