"""Token counts of whole texts under a byte-level BPE vocabulary.

Each piece of a text starts as one symbol a byte. Many pieces lie in one flat array, and
every round joins, in all pieces at once, each piece's pair of lowest rank. What is left
when no piece has a known pair are the tokens.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.llm.arrays import blocks, gather, sums
from sparkwrangle.llm.vocabulary import NONE, Memo, PairTable, Vocabulary, default_vocabulary
from sparkwrangle.llm.workers import model_for
from sparkwrangle.session import ship_package
from sparkwrangle.sources.tables import read_table

TOKEN_LIMIT = 1024


class PairMerger:
    """Counts tokens by joining the lowest-ranked pair of every piece in step."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.ranks = PairTable(vocabulary.left, vocabulary.right, np.arange(len(vocabulary.merged)))
        self.memo = Memo()

    def symbols(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Number of symbols that survive in each piece."""
        left = size.astype(np.int64).copy()
        active = np.flatnonzero(size > 1)
        symbol = self.vocabulary.byte_ids[gather(data, start[active], size[active])]
        size = size[active].astype(np.int64)
        while len(active):
            first = np.cumsum(size) - size
            rank = np.append(self.ranks.get(symbol[:-1], symbol[1:]), NONE)
            rank[first[1:] - 1] = NONE  # no pair across two pieces
            best = np.minimum.reduceat(rank, first)
            join = (rank == np.repeat(best, size)) & (rank != NONE)
            join = _every_other(join)
            at = np.flatnonzero(join)
            symbol[at] = self.vocabulary.merged[rank[at]]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            size = np.add.reduceat(keep, first, dtype=np.int64)
            left[active] = size
            going = (best != NONE) & (size > 1)
            symbol = symbol[keep][np.repeat(going, size)]
            active, size = active[going], size[going]
        return left

    def count(self, texts: list) -> np.ndarray:
        """Tokens of each text; a missing or empty text has none."""
        out = np.zeros(len(texts), np.int64)
        for a, b in blocks(texts):
            pieces = self.vocabulary.split(texts[a:b])
            known, slot = self.memo.get(pieces.key)
            n = np.where(known, self.memo.size[slot], 1)
            new = np.flatnonzero(~known & (pieces.special < 0))
            key, which, back = np.unique(pieces.key[new], return_index=True, return_inverse=True)
            counted = self.symbols(pieces.data, pieces.start[new[which]], pieces.size[new[which]])
            n[new] = counted[back]
            n[pieces.special >= 0] = 1
            self.memo.put(key, counted)
            out[a:b] = sums(n, pieces.first)
        return out


def _every_other(join: np.ndarray) -> np.ndarray:
    """In runs of neighbouring joins (one symbol repeated) keep the first, third and so on."""
    if not (join[1:] & join[:-1]).any():
        return join
    index = np.arange(len(join))
    run = np.maximum.accumulate(np.where(join & ~np.append(False, join[:-1]), index, 0))
    return join & ((index - run) % 2 == 0)


def _merger(content: bytes) -> PairMerger:
    return PairMerger(Vocabulary(content))


def with_token_counts(df: DataFrame, vocabulary_file: str | None = None, text: str = "text",
                      to: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text, without begin or end tokens.

    A special string of the vocabulary inside a text is one token. Null and empty texts
    have 0 tokens. A column named as ``to`` is replaced; all others and repeated rows stay.
    """
    ship_package(df.sparkSession)
    with open(vocabulary_file or default_vocabulary(), "rb") as f:
        content = df.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(model_for(content.value, _merger).count(texts.to_pylist()))

    return df.withColumn(to, count(F.col(text)))


def document_token_counts_job(spark: SparkSession, data_dir: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than ``limit`` tokens."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_counts(documents).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
