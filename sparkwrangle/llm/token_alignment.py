"""Alignment of two tokenizers over a corpus, with counts of the tokens that stand for each other.

Both tokenizers cut the same bytes, so tokens that share a byte are linked. A first pass
encodes the documents and counts the links under every distinct pair of ids. The pairs get
a minimal perfect hash, their counts are added up in dense vectors that it indexes, and a
second pass aligns the documents again and looks the counts up.

The number of pairs is bounded by the vocabularies, not by the corpus: two tokens can share
a byte only if they agree wherever they overlap. For the two default vocabularies 31.6
million pairs can, which would take about 600 MB; text in use shows far fewer. Only the
hash and the vectors pass through the driver.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.llm.arrays import blocks, sums
from sparkwrangle.llm.perfect_hash import perfect_hash, summed_vector
from sparkwrangle.llm.storage import stored
from sparkwrangle.llm.workers import model_for
from sparkwrangle.session import ship_package
from sparkwrangle.sources.tables import read_table

#: How byte-level vocabularies cut a text into pieces before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: How ids are stored between the passes.
_ID = np.uint16
BLOCK_TOKENS = 1 << 18
PENDING_PAIRS = 1 << 20


class ByteTokens:
    """A byte-level BPE vocabulary given as ranks. Special strings are ordinary text."""

    def __init__(self, content: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
        self.labels = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.labels[rank] = token
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self._encoding.encode_ordinary(" " + t), np.uint32) for t in texts]


class PieceTokens:
    """A SentencePiece model, which puts a blank before each text by itself."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        names = [self._model.id_to_piece(i) for i in range(len(self._model))]
        self.labels = [bytes([int(name[3:5], 16)]) if self._model.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self._model.encode(texts, num_threads=1)]


class Labels:
    """Byte strings that are joined in the order of some ids."""

    def __init__(self, labels: list[bytes]):
        self.size = np.array([len(label) for label in labels], np.int64)
        self._labels = pa.array(labels, pa.binary())

    def spell(self, ids: np.ndarray) -> bytes:
        joined = self._labels.take(pa.array(ids))
        ends = np.frombuffer(joined.buffers()[1], np.int32)
        return joined.buffers()[2].to_pybytes()[:ends[len(ids)]] if len(ids) else b""


class Tokenizers:
    """The two tokenizers, A and B, and the bytes of their tokens."""

    def __init__(self, a: bytes, b: bytes):
        self.a, self.b = ByteTokens(a), PieceTokens(b)
        self.bytes_a, self.bytes_b = Labels(self.a.labels), Labels(self.b.labels)

    def encode(self, texts: list) -> tuple[list[bytes], list[bytes]]:
        """Ids of both tokenizers as packed numbers; none for texts that either doesn't reproduce."""
        texts = [t or "" for t in texts]
        ids_a, ids_b = self.a.encode(texts), self.b.encode(texts)
        for i, text in enumerate(texts):
            wanted = (" " + text).encode()
            if not text or self.bytes_a.spell(ids_a[i]) != wanted or self.bytes_b.spell(ids_b[i]) != wanted:
                ids_a[i] = ids_b[i] = np.zeros(0, np.uint32)
        return [x.astype(_ID).tobytes() for x in ids_a], [x.astype(_ID).tobytes() for x in ids_b]


def _tokenizers(files: list[bytes]) -> Tokenizers:
    return Tokenizers(*files)


@dataclass
class Alignment:
    """Tokens of some documents side by side. Links are in text order, one for each stretch of
    bytes that no token of either side cuts; ``common`` marks links where both tokens end."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    common: np.ndarray
    first: np.ndarray


def align(ids_a: np.ndarray, ids_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, size_a: np.ndarray,
          size_b: np.ndarray) -> Alignment:
    """Link the tokens of documents that lie one after another; ``size_a`` and ``size_b`` are the tokens' bytes."""
    ends_a, ends_b = np.cumsum(size_a[ids_a]), np.cumsum(size_b[ids_b])
    marks = np.zeros(int(ends_a[-1]) + 1 if len(ends_a) else 0, np.uint8)
    marks[ends_a] = 1
    marks[ends_b] += 2
    at = np.flatnonzero(marks)
    marks = marks[at]
    is_a, is_b = marks & 1, marks >> 1
    bounds = np.append(0, ends_a)[np.append(0, np.cumsum(n_a))]
    return Alignment(ids_a, ids_b, n_a, n_b, np.cumsum(is_a, dtype=np.int64) - is_a, np.cumsum(is_b, dtype=np.int64) - is_b,
                     marks == 3, np.searchsorted(at, bounds, side="right"))


@lru_cache(1)
def _decimals(n: int) -> Labels:
    return Labels([b"%d," % i for i in range(n)])


def group_digests(found: Alignment) -> list[str]:
    """SHA-256 of each document's groups, written ``a1,a2|b1;a3|b2``; an empty string without tokens."""
    last_a, last_b = found.link_a[found.common] + 1, found.link_b[found.common] + 1
    in_a, in_b = np.diff(last_a, prepend=0), np.diff(last_b, prepend=0)
    ids = np.empty(len(found.ids_a) + len(found.ids_b), np.int64)
    ids[np.arange(len(found.ids_a)) + np.repeat(last_b - in_b, in_a)] = found.ids_a
    ids[np.arange(len(found.ids_b)) + np.repeat(last_a, in_b)] = found.ids_b
    numbers = _decimals(1 << 16)
    ends = np.cumsum(numbers.size[ids])
    text = np.frombuffer(bytearray(numbers.spell(ids)), np.uint8)
    text[ends[last_a + last_b - in_b - 1] - 1] = ord("|")
    text[ends[last_a + last_b - 1] - 1] = ord(";")
    bounds = np.append(0, ends)[np.append(0, np.cumsum(found.n_a + found.n_b))].tolist()
    return [hashlib.sha256(text[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(bounds[:-1], bounds[1:])]


def _packed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of packed numbers, and how many each row has."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] // _ID().itemsize
    data = column.buffers()[2]
    return (np.frombuffer(data, _ID, ends[-1]) if data else np.zeros(0, _ID))[ends[0]:ends[-1]], np.diff(ends).astype(np.int64)


def _aligned(batch: pa.RecordBatch, size_a: np.ndarray, size_b: np.ndarray) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    """Align the documents of a batch, as many at a time as hold about ``BLOCK_TOKENS`` tokens."""
    n = np.cumsum(_packed(batch.column("a"))[1])
    start = 0
    while start < batch.num_rows:
        before = n[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(n, before + BLOCK_TOKENS)))
        part = batch.slice(start, end - start)
        (ids_a, n_a), (ids_b, n_b) = _packed(part.column("a")), _packed(part.column("b"))
        yield part, align(ids_a, ids_b, n_a, n_b, size_a, size_b)
        start = end


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, back = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(every), np.int64)
    np.add.at(total, back, np.concatenate(counts))
    return every, total


def token_links(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """One row per document: how its tokens under both vocabularies align.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the smallest stretches that both sides cut
    alike, ``n_links`` the pairs of tokens that share a byte. A pair's count is the number of
    links of the whole corpus that join its two ids: ``count_sum`` adds it over the document's
    links, and ``n_best`` counts the links for which no other A id is linked with the B id
    more often. ``groups_sha256`` is a digest of the groups.

    Each text is read with a blank before it; special strings are ordinary text. Null and
    empty texts, and texts that a tokenizer changes, have no tokens: their numbers are 0 and
    the digest is empty. Repeated rows and null ids stay, and each row counts. Files default to
    ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``;
    vocabularies may have up to 65,536 ids.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files = []
    for path, name in ((byte_file, "byte_bpe_50k.tiktoken"), (piece_file, "piece_bpe_32k.model")):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            files.append(f.read())
    here = Tokenizers(*files)
    size_a, size_b = here.bytes_a.size, here.bytes_b.size
    shared = spark.sparkContext.broadcast(files)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = model_for(shared.value, _tokenizers)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in blocks(texts):
                a, b = tokenizers.encode(texts[start:end])
                yield pa.record_batch({"id": batch.column(0)[start:end], "a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})

    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    tokens = stored(docs.mapInArrow(encode, f"id {docs.schema['id'].dataType.simpleString()}, a binary, b binary"), "tokens")
    width = len(size_b)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, pending = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for batch in batches:
            for _, found in _aligned(batch, size_a, size_b):
                pair = found.ids_a[found.link_a].astype(np.int64) * width + found.ids_b[found.link_b]
                for values, into in zip(np.unique(pair, return_counts=True), (keys, counts)):
                    into.append(values)
                pending += len(keys[-1])
                if pending > PENDING_PAIRS:
                    keys, counts = ([x] for x in _merged(keys, counts))
                    pending = 0
        yield pa.record_batch(dict(zip(("pair", "n"), _merged(keys, counts))))

    pairs = stored(tokens.select("a", "b").mapInArrow(count_pairs, "pair long, n long"), "token_pairs")
    hashed = perfect_hash(pairs, "pair")
    index = spark.sparkContext.broadcast(hashed)
    total = summed_vector(pairs, index, "pair", "n")
    most = np.zeros(width, np.int64)
    np.maximum.at(most, hashed.keys % width, total)
    vectors = spark.sparkContext.broadcast((total, total == most[hashed.keys % width]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, best = vectors.value
        for batch in batches:
            for part, found in _aligned(batch, size_a, size_b):
                at = index.value.get(found.ids_a[found.link_a].astype(np.int64) * width + found.ids_b[found.link_b])
                yield pa.record_batch({
                    "id": part.column("id"), "n_a": found.n_a, "n_b": found.n_b, "n_groups": sums(found.common, found.first),
                    "n_links": np.diff(found.first), "n_best": sums(best[at], found.first),
                    "count_sum": sums(count[at], found.first), "groups_sha256": group_digests(found)})

    result = ", ".join(f"{name} long" for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"))
    form = f"id {docs.schema['id'].dataType.simpleString()}, {result}, groups_sha256 string"
    return tokens.mapInArrow(look_up, form).withColumnRenamed("id", doc_id)


def document_token_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document."""
    return token_links(read_table(spark, data_dir, "documents"))
