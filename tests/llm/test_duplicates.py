"""Near-duplicate documents and embeddings, and repeated passages, against plain comparisons of all pairs."""

import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from harmonia.llm import components, embeddings, minhash, repeated_text
from harmonia.llm.components import connected_components
from harmonia.llm.texts import flat, ngram_counts


def groups(n, links):
    """The smallest member that each of ``n`` nodes reaches."""
    least = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= (least[a], least[b]) != (low, low)
            least[a] = least[b] = low
    return least


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(40, i) for i in range(41, 60)] + [(70, 70)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 40 for i in range(40, 60)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_that_are_stars_are_written_once(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda df, name, write=components.stored: written.append(name) or write(df, name))
    links = [(i, 3) for i in range(4, 40)] + [(50, i) for i in range(51, 60)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 3 for i in range(3, 40)} | {i: 50 for i in range(50, 60)}
    assert len(written) == 1


def similarity(a, b):
    sets = [Counter(tuple(t.lower().split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))) for t in (a, b)]
    return sum((sets[0] & sets[1]).values()) / sum((sets[0] | sets[1]).values())


def test_near_duplicate_documents(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(2000)]
    texts = []
    for _ in range(12):
        base = list(rng.choice(words, int(rng.integers(3, 400))))
        for edits in (0, 0, 1, 2, 5, 15):
            copy = list(base)
            for at in rng.integers(0, len(base), edits):
                copy[at] = "new"
            texts.append(" ".join(copy))
    links = [(i, j) for i in range(len(texts)) for j in range(i) if similarity(texts[i], texts[j]) >= 0.8]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(900, None, 1), (901, "", 1), (902, "!", 1), (None, texts[0], 1), (3, texts[3], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id int")
    found = {r.id: r.class_id for r in minhash.near_duplicates(docs).collect()}
    assert found == dict(enumerate(groups(len(texts), links))) | {900: 900, 901: 901, 902: 902}
    kept = minhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(i for i, c in found.items() if i == c)
    assert kept.where("doc_id IS NULL").count() == 1
    assert minhash.keep_one_of_each(docs.where("false")).count() == 0


def test_linked_embeddings(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(0)
    base = rng.normal(size=(5, 6))
    rows = [(i, [float(x) for x in (base[i % 5] + rng.normal(size=6) * (0.0 if i % 7 == 0 else 0.12)) * (1 + i % 3)], i % 2) for i in range(300)]
    usable = len(rows)
    rows += [(usable + i, v, label) for i, (v, label) in enumerate([(None, 1), ([], 1), ([0.0] * 6, 1), ([1.0, None] + [0.0] * 4, 1), ([float("nan")] + [1.0] * 5, 0), (rows[0][1], None), ([1.0, 2.0], 0)])]
    unit = np.array([v for _, v, _ in rows[:usable]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(usable)[:, None] % 2 == np.arange(usable) % 2) & ~np.eye(usable, dtype=bool)
    links = list(zip(*(x.tolist() for x in np.nonzero(near)), strict=True))
    component = groups(len(rows), links)
    wanted = [(i, int(near[i].sum()) if i < usable else 0, component[i], component[i] == i) for i in range(len(rows))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS kept")
    found = embeddings.link_embeddings(table)
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in found.collect()) == wanted
    assert embeddings.link_embeddings(table.where("false")).count() == 0


def test_linked_embeddings_of_many_intervals(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 16)
    monkeypatch.setattr(embeddings, "INTERVAL_BYTES", 100 * 4 * 40)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(700, 40))
    x = np.concatenate([base, base[:150] + rng.normal(size=(150, 40)) * 0.1, base[:30], base[:1] + rng.normal(size=(60, 40)) * 0.1]).astype(np.float32)
    unit = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & ~np.eye(len(x), dtype=bool)
    component = groups(len(x), list(zip(*(i.tolist() for i in np.nonzero(near)), strict=True)))
    table = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(x)], "vec_id long, embedding array<float>, label string")
    found = embeddings.link_embeddings(table).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(i, int(near[i].sum()), component[i]) for i in range(len(x))]


def test_only_vectors_with_a_near_one_are_sent_whole(spark, monkeypatch):
    sent = []
    compare = embeddings.compare_vectors
    monkeypatch.setattr(embeddings, "compare_vectors", lambda vectors, least: sent.append(vectors.count()) or compare(vectors, least))
    x = np.random.default_rng(4).normal(size=(1500, 40))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([x, x[:20] * 2 + 0.01]))]
    found = embeddings.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert found.where("n_links = 1").count() == 40
    assert sent == [40]


def test_repeated_bytes(spark):
    rng = np.random.default_rng(5)
    letters = list("abcdefgh é\n")
    passage = "".join(rng.choice(letters, 300))
    texts = ["".join(rng.choice(letters, 150)) + passage[a:b] + "".join(rng.choice(letters, 50)) for a, b in ((0, 300), (20, 250), (0, 99), (0, 101), (100, 220), (0, 300))]
    texts += [texts[0], None, "", "ab" * 400, "x" * 99, "x" * 100, "x" * 101, passage + passage]
    seen, wanted = set(), []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            gone[start : start + 100] |= data[start : start + 100] in seen
            seen.add(data[start : start + 100])
        wanted.append((i, len(data), np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum())))
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, removed int")
    found = repeated_text.remove_repeats(table).collect()
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept), sum(x.end - x.start for x in r.removed)) for r in found) == wanted
    assert repeated_text.remove_repeats(table.where("false")).count() == 0


def test_finding_repeats_leaves_no_shuffle_files(spark):
    def shuffles():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {x for x in files.split("\n") if "/shuffle_" in x}

    passage = " ".join(map(str, range(1000, 1030)))
    table = spark.createDataFrame([(i, f"{i} {passage} {i}") for i in range(20)], "doc_id long, text string")
    rows, before = repeated_text.numbered(table.select(F.col("doc_id").alias("doc"), "text")), shuffles()
    spans = repeated_text.repeated_spans(rows, 100)
    ends = time.time() + 10  # files are removed in the background
    while shuffles() - before and time.time() < ends:
        time.sleep(0.1)
    assert not shuffles() - before
    assert {r.doc for r in spans.collect()} == set(range(1, 20))


def test_repeats_do_not_depend_on_how_files_are_split(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(6)
    passage = "".join(rng.choice(list("abcdefgh "), 200))
    # Another letter stands before the passage in each text, so that nothing else repeats.
    texts = ["".join(rng.choice(list("abcdefgh "), 100 + 40 * i)) + chr(ord("A") + i) + passage for i in range(24)]
    ids = [*range(20), 7, 7, None, None]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string").repartition(12).write.parquet(path)
    write, sizes = repeated_text.stored, [1 << 10, 1 << 27]

    def stored(df, name):
        out = write(df, name)
        sizes.reverse()
        spark.conf.set("spark.sql.files.maxPartitionBytes", sizes[0])
        return out

    monkeypatch.setattr(repeated_text, "stored", stored)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        found = repeated_text.remove_repeats(spark.read.parquet(path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    kept = sorted(bytes(r.kept).decode() for r in found)
    # The passage stays in one of the two rows without an id, which come first.
    assert kept in [sorted(t if i == first else t[:-200] for i, t in enumerate(texts)) for first in (22, 23)]


def test_short_texts_are_equal_wherever_they_stand():
    for short in ("one", "one two", "one two three four"):
        text, mark = minhash.shingles(pa.array([short, "some other text of seven words here", short]))
        assert text[0] == 0 and text[-1] == 2 and mark[0] == mark[-1]


def test_texts_with_equal_signatures_keep_their_own_links(spark):
    words = [f"w{i}" for i in range(1004)]
    base, part = " ".join(words), " ".join(words[:805])

    def signature(text):
        return minhash.dart_signatures(*minhash.shingles(pa.array([text])), 1).tobytes()

    changed = (" ".join([*words[:i], "new", *words[i + 1 :]]) for i in range(10, 790))
    twin = next(t for t in changed if signature(t) == signature(base))
    assert similarity(base, part) >= 0.8 > similarity(twin, part)
    docs = spark.createDataFrame([(1, twin), (2, base), (3, part)], "doc_id long, text string")
    assert {r.id: r.class_id for r in minhash.near_duplicates(docs).collect()} == {1: 1, 2: 1, 3: 1}


def test_texts_that_share_only_a_passage_do_not_meet(spark):
    rng = np.random.default_rng(8)
    passage = " ".join(f"p{i}" for i in range(200))
    texts = [f"{passage} {' '.join(f'u{n}' for n in rng.integers(0, 10**6, 60))}" for _ in range(60)]
    texts += [t + " one more" for t in texts[:10]]
    sets = minhash.shingle_sets(spark.createDataFrame(list(enumerate(texts)), "id long, text string"))
    rare = minhash.rare_elements(sets, 0.8).withColumn("component", F.col("id"))
    assert {tuple(r) for r in minhash.meeting_pairs(rare, 0.8).collect()} == {(i, 60 + i) for i in range(10)}


def test_similar_sets_always_meet(spark):
    rng = np.random.default_rng(9)
    sets = [sorted({int(x) for x in rng.integers(0, 40, 30)}) for _ in range(40)]
    sets += [[*s[: len(s) - int(cut)], *range(100, 100 + int(new))] for s in sets for cut, new in [rng.integers(0, 4, 2)]]
    rows = spark.createDataFrame([(i, len(s), s) for i, s in enumerate(sets)], "id long, size long, elements array<long>")
    met = {tuple(r) for r in minhash.meeting_pairs(minhash.rare_elements(rows, 0.8).withColumn("component", F.col("id")), 0.8).collect()}
    similar = {(i, j) for j in range(len(sets)) for i in range(j) if len({*sets[i]} & {*sets[j]}) / len({*sets[i]} | {*sets[j]}) >= 0.8}
    assert len(similar) > 20 and similar <= met


def test_working_memory_stays_near_the_size_of_the_texts():
    texts = pa.array([" ".join(["consideration"] * 200 + [f"number{i}"]) for i in range(1000)])
    size = texts.nbytes

    def peak(run):
        tracemalloc.start()
        run()
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(lambda: minhash.shingles(texts)) < 15 * size
    data, offsets = flat(texts[:256])
    counts = 256 * 4 * 2**14
    assert peak(lambda: ngram_counts(data, offsets, 3, 14)) < 2 * counts + 20 * len(data)
