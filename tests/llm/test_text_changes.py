"""Personal data and tokens of texts.  All personal data here is made up for the tests."""

import os
import random
import re

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from harmonia.llm import bpe, personal_data, tables

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(map(int, reversed(digits)))) % 10 == 0


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": all(int(x) < 256 for x in match.split(".")) if kind == "ip" else False, "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def test_base_spans_equal_plain_patterns(spark):
    rng = random.Random(2)
    parts = ["a@b.co", "x.y@mail.example.com_z@q.de", "@", ".", " ", "-", "1.2.3.4", "256.1.1.1.9", "4111 1111 1111 1111", "4111111111111112", "+1 (212) 555-0100", "+", "12", "é", "word", "\n", "😀"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(300)] + [None, "", "9" * 20000, "a" * 50000 + "@", "1-" * 20000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.s for r in personal_data.find_personal_data(rows).select("doc_id", personal_data.spans_text("base").alias("s")).collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), n, m.end()) for n, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text if text and len(text) < 10000 else "") if passes(kind, m[0]))
        assert found[i] == ",".join(f"{personal_data.KINDS[n]}:{a}:{b}" for a, n, b in spans), text


def test_redaction(spark):
    secret = "ffc3105535f423f352535e4ac53b5fefe076ac6d"
    rows = [(i, f'note {i} token = "{secret[i:]}{secret[:i]}" end', 1, 2) for i in range(30)]
    rows += [(100, "mail é a@b.co and 1.2.3.4!", 1, 2), (101, None, 1, 2), (102, "", 1, 2), (103, "nothing to hide", 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, base int, spans int")
    clean = personal_data.redact(docs)
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == docs.columns
    assert texts == {i: f'note {i} token = "<secret>" end' for i in range(30)} | {100: "mail é <email> and <ip>!", 101: None, 102: "", 103: "nothing to hide"}
    assert personal_data.redact(docs.where("false")).count() == 0


def test_names_of_places_stay_and_names_of_persons_go(spark):
    # All texts are made up for the test.
    texts = ["We walked along the Charles River.", "He wrote about Martin Luther today.", "It is in Paul Street now.", "She studied at San Jose State then.", "Dear Anna Smith, hello"]
    clean = {r.id: r.text for r in personal_data.redact(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).collect()}
    assert clean == dict(enumerate([*texts[:4], "Dear <name>, hello"]))


def test_a_text_of_very_many_addresses_and_a_late_letter(spark):
    # Addresses and keys are made up for the test.
    many = [f"10.{i // 62500}.{i // 250 % 250}.{i % 250}" for i in range(20000)]
    key = "7" * 90 + "ab1C" * 9
    docs = spark.createDataFrame([(1, "é " + " ".join(many) + " end"), (2, f"token = {key} end")], "id int, text string")
    assert {r.id: r.text for r in personal_data.redact(docs).collect()} == {1: "é " + "<ip> " * 20000 + "end", 2: "token = <secret> end"}


def test_labelers_that_agree_are_trusted():
    share, chance = personal_data.estimate_labelers([((1, 0, 1), 40), ((-1, 0, 0), 60), ((1, 0, 0), 5)])
    assert personal_data.posterior((1, 0, 1), share, chance) > 0.9 > 0.2 > personal_data.posterior((-1, 0, 0), share, chance)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.default_vocabulary()


def test_tokens_equal_the_tokenizers_library(spark, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    rng = random.Random(1)
    parts = ["a", "b ", "  ", "\n", "é", "'s", "don't ", "1", "23 ", "!", "?? ", " x", "<|endoftext|>", " ", "日本", "😀", " the", " and"]
    shared = " ".join(rng.choice(["some", "words", "that", "documents", "share"]) for _ in range(3000))
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(3000))) + shared * (i % 2) for i in range(40)] + [None, "", "x" * 5000, " " * 5000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, decoded int")
    coded = bpe.encode_texts(docs, vocabulary)
    found = {r.doc_id: (r.token_ids, r.decoded) for r in bpe.decode_tokens(coded, vocabulary).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (ids, library.decode(ids, skip_special_tokens=False)), i
    assert bpe.encode_texts(docs.where("false"), vocabulary).count() == 0


@pytest.mark.parametrize("text", ["{}", "a{}", "a{}b", "{}<|endoftext|>b", "a b{}\n{}x", "a{}\x1c{} 1"])
@pytest.mark.parametrize("blank", [" ", "\n"])
def test_very_long_white_space(vocabulary, text, blank):
    library, encoder = Tokenizer.from_file(vocabulary), bpe.ChunkEncoder(bpe.read_vocabulary(vocabulary))
    whole = text.replace("{}", blank * 300_000)
    wanted = library.encode(whole, add_special_tokens=False).ids
    assert encoder.encode([whole]).tolist() == wanted
    assert encoder.encode([whole[:1500], whole[1500:200_000], whole[200_000:]]).tolist() == wanted


def test_any_cut_gives_the_same_tokens(vocabulary):
    library, encoder, rng = Tokenizer.from_file(vocabulary), bpe.ChunkEncoder(bpe.read_vocabulary(vocabulary)), random.Random(3)
    for _ in range(500):
        text = "".join(rng.choice(["a", "b ", "  ", "\n", "é", "'s", " x", "<|endoftext|>", " the", " and", "1"]) for _ in range(rng.randrange(60)))
        cuts = sorted(rng.randrange(len(text) + 1) for _ in range(4))
        chunks = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]
        assert encoder.encode(chunks).tolist() == library.encode(text, add_special_tokens=False).ids


def test_pipeline_stages_keep_the_columns(spark, tmp_path):
    import corpus_pipeline

    words = "the quick brown fox jumps over lazy dogs while seven wise owls watch from tall trees beside still water".split()
    rng = random.Random(4)
    texts = [" ".join(rng.choice(words) for _ in range(80)) for _ in range(12)]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate([*texts, texts[0], texts[1] + " more", "123 !?", texts[2] + " a passage that only the benchmark should hold as its answer here"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "a passage that only the benchmark should hold as its answer")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "token_ids", "lossless"]
    assert sorted((r.doc_id, r.lossless) for r in out.collect()) == [(i, True) for i in range(12)]
    assert all(os.path.isdir(p) for p in (tmp_path / "documents.parquet", tmp_path / "benchmark.parquet"))


def test_pipeline_stages_pass_long_texts_in_small_batches(spark):
    import corpus_pipeline

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["n", "bytes"])

    for name, stage in corpus_pipeline.STAGES[1:2] + corpus_pipeline.STAGES[3:]:
        session = spark.newSession()
        docs = session.range(0, 3000, 1, 1).selectExpr("id AS doc_id", "repeat('word ', 1000) AS text")
        stage(session, docs.limit(1), "")
        found = docs.mapInArrow(sizes, "n long, bytes long").collect()
        assert sum(r.n for r in found) == 3000, name
        assert max(r.bytes for r in found) < 4_000_000, name


def test_a_batch_limit_of_the_session_stays(spark):
    session = spark.newSession()
    session.conf.set(tables.BATCH_LIMIT, "1m")
    tables.limit_batches(session)
    assert session.conf.get(tables.BATCH_LIMIT) == "1m"
