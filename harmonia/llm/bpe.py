"""Byte-pair encoding and decoding that encodes shared passages once.

Texts are cut into chunks where a rolling hash of the last eight bytes has a
certain form, so the same passage is cut the same way in every document.
Spark first brings texts that begin alike together; each task then encodes a
distinct chunk once and reuses its tokens.  Tokens next to a cut may differ
from those of the whole text, so each join is re-encoded from the last place
before the cut to the first place after it where tokens certainly meet.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.llm.tables import corpus_table
from harmonia.llm.texts import flat, pieces

# How byte-level vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# One space between two word characters: a token always begins at that space, whatever surrounds it.
_MEET = re.compile(r"\w(?= \w)")
# White space too long for the splitting pattern, which steps back through all of it.  The pattern does not count U+001C to U+001F.
_LONG_GAP = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{1000,}")
CHUNK_BITS = 10  # a cut about every 1024 bytes
PIECE = {"max_bytes": 4_000_000, "max_rows": 4096}
CACHE_BYTES = 64_000_000
ENTRY_BYTES = 500  # of a known chunk besides its tokens


def read_vocabulary(path: str) -> dict:
    """Tokens and special tokens of a byte-level BPE vocabulary file (JSON), as bytes to id.

    The file writes each byte as one printable character: printable Latin-1
    bytes as themselves, the others as the characters from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = {bytes(byte_of[c] for c in word): n for word, n in spec["model"]["vocab"].items() if word not in special}
    return {"tokens": tokens, "special": special}


class ChunkEncoder:
    """Encodes whole texts, keeping the tokens of chunks it has seen."""

    def __init__(self, vocabulary: dict):
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=vocabulary["tokens"], special_tokens=vocabulary["special"])
        self.unsplit = tiktoken.Encoding("unsplit", pat_str=r"(?s:.+)", mergeable_ranks=vocabulary["tokens"], special_tokens={})
        self.special = "all" if vocabulary["special"] else set()
        self.special_texts = tuple(vocabulary["special"])
        self.chunks: OrderedDict[bytes, tuple[int, int, np.ndarray]] = OrderedDict()
        self.held = 0
        # A special token with a space inside could be cut in two; then texts are encoded whole.
        self.cuts = not any(" " in s for s in vocabulary["special"])

    def _tokens(self, text: str) -> np.ndarray:
        out, at = [], 0
        for gap in _LONG_GAP.finditer(text) if self.cuts else ():
            # The last blank goes with the word after it; at the end and before a special token there is none.
            end = gap.end() - (gap.end() < len(text) and not text.startswith(self.special_texts, gap.end()))
            out += [self._split_tokens(text[at : gap.start()]), self.unsplit.encode_to_numpy(text[gap.start() : end], disallowed_special=()).astype(np.int32)]
            at = end
        rest = self._split_tokens(text[at:])
        return np.concatenate([*out, rest]) if out else rest

    def _split_tokens(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special=self.special, disallowed_special=()).astype(np.int32)

    def _chunk(self, text: str) -> tuple[int, int, np.ndarray]:
        """First and last certain token start of a chunk, and the tokens between them (the same start if there is one or none)."""
        # A digest is far shorter than the chunk itself.
        key = hashlib.blake2b(text.encode(), digest_size=16).digest()
        known = self.chunks.get(key)
        if known is not None:
            self.chunks.move_to_end(key)
            return known
        first = _MEET.search(text)
        if first is None:
            return -1, -1, np.zeros(0, np.int32)
        start = first.end()
        end = text.rfind(" ")
        while end > start and not (end + 1 < len(text) and _MEET.match(text, end - 1)):
            end = text.rfind(" ", 0, end)
        end = max(end, start)
        known = start, end, self._tokens(text[start:end])
        self.chunks[key] = known
        self.held += ENTRY_BYTES + known[2].nbytes
        while self.held > CACHE_BYTES:
            _, (_, _, tokens) = self.chunks.popitem(last=False)
            self.held -= ENTRY_BYTES + tokens.nbytes
        return known

    def encode(self, chunks: list[str]) -> np.ndarray:
        """Tokens of the text that the chunks make up."""
        if len(chunks) == 1 or not self.cuts:
            return self._tokens("".join(chunks))
        out, open_join = [], ""
        for chunk in chunks:
            start, end, tokens = self._chunk(chunk)
            if start < 0:  # no certain start: the join goes on into the next chunk
                open_join += chunk
                continue
            out += [self._tokens(open_join + chunk[:start]), tokens]
            open_join = chunk[end:]
        return np.concatenate([*out, self._tokens(open_join)])


def cut_chunks(data: np.ndarray, offsets: np.ndarray) -> list[list[str]]:
    """Cut every text at content-defined places, never inside a character."""
    cuts = np.zeros(0, np.int64)
    if len(data) > 8:
        window = np.ndarray((len(data) - 8,), "<u8", np.ascontiguousarray(data), strides=(1,))
        hit = (window * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CHUNK_BITS) == 0
        cuts = np.flatnonzero(hit & (data[8:] & 0xC0 != 0x80)) + 8
    raw, out = data.tobytes(), []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        # The first eight bytes of a text have no full window of its own.
        own = cuts[np.searchsorted(cuts, start + 8) : np.searchsorted(cuts, end)].tolist()
        out.append([raw[a:b].decode() for a, b in zip([start, *own], [*own, end], strict=True)])
    return out


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *values])))


def encode_texts(docs: DataFrame, vocabulary_path: str, text: str = "text", order: str = "doc_id") -> DataFrame:
    """Add ``token_ids``, the tokens of each whole text, as encoding it in one go gives them.

    A NULL or empty text has no tokens.  The strings of special tokens become
    special tokens.  An existing column ``token_ids`` is replaced.  Rows keep
    no order.
    """
    kept = [c for c in docs.columns if c.lower() != "token_ids"]
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    out = T.StructType([*(docs.schema[c] for c in kept), T.StructField("token_ids", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(vocabulary.value)
        for piece in pieces(batches, text, **PIECE):
            tokens = [encoder.encode(chunks) for chunks in cut_chunks(*flat(piece.column(text)))]
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in kept), _lists(tokens)], names=[*kept, "token_ids"])

    # Copies mostly begin alike; ordering by id within equal beginnings lets Spark split a large group of them.
    near = docs.select(kept).repartitionByRange(F.substring(text, 1, 40), F.col(order))
    return near.mapInArrow(run, out)


def decode_tokens(encoded: DataFrame, vocabulary_path: str, tokens: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text that each row's tokens stand for; bytes that are no UTF-8 become U+FFFD."""
    kept = [c for c in encoded.columns if c.lower() != "decoded"]
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    out = T.StructType([*(encoded.schema[c] for c in kept), T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = {n: w for w, n in vocabulary.value["tokens"].items()} | {n: s.encode() for s, n in vocabulary.value["special"].items()}
        words = np.array([words.get(i, b"") for i in range(max(words) + 1)], object)
        for batch in batches:
            texts = [b"".join(words[x.values.to_numpy()].tolist()).decode(errors="replace") if x.is_valid else None for x in batch.column(tokens)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], names=[*kept, "decoded"])

    return encoded.select(kept).mapInArrow(run, out)


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count of every document, with checksums of its token ids and of the text they decode to."""
    path = vocabulary_path or default_vocabulary()
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    coded = decode_tokens(encode_texts(docs, path).drop("text"), path)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
