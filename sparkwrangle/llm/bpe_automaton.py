"""BPE encoding and decoding with an automaton compiled from the merges.

The automaton reads tokens. It begins as one state with an arc for each byte. Every merge
``a b -> ab``, in rank order, adds one gadget:

* the state behind ``a`` loses its arc ``b``, since that pair is now written ``ab``;
* an arc ``ab`` appears wherever ``a`` could be followed by ``b``;
* ``ab`` leads to a new state, a copy of the one behind ``b`` as it is at this moment.

Exactly one path then spells any piece of text, and its arcs are the tokens BPE gives. A
state is named by the token that leads to it. Copies are not written out: a state keeps
the arcs it lost itself, whose copy it is, and since when; an arc keeps the arc it grew
from. ``allows`` reads an arc back from these tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwrangle.llm.arrays import BLOCK_BYTES, blocks, gather, sums
from sparkwrangle.llm.vocabulary import NONE, Memo, PairTable, Vocabulary, default_vocabulary
from sparkwrangle.llm.workers import model_for
from sparkwrangle.session import ship_package
from sparkwrangle.sources.tables import read_table

_START = -1
ROWS_AT_ONCE = 250


class Automaton:
    """Arcs of the token automaton, and a trie of their labels."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        n = len(vocabulary.labels)
        self.copied_from = np.full(n, _START, np.int32)
        self.grown_from = np.full(n, _START, np.int32)
        self.made_at = np.full(n, -1, np.int32)
        merges = zip(vocabulary.left.tolist(), vocabulary.right.tolist(), vocabulary.merged.tolist())
        lost: dict[tuple[int, int], int] = {}
        for step, (a, b, ab) in enumerate(merges):
            lost.setdefault((a, b), step)
            if self.made_at[ab] < 0:
                self.copied_from[ab], self.grown_from[ab], self.made_at[ab] = b, a, step
        self.lost = PairTable([a for a, _ in lost], [b for _, b in lost], list(lost.values()))
        self._build_trie()
        self.label_size = np.array(list(map(len, vocabulary.labels)), np.int64)
        self.label_start = np.cumsum(self.label_size) - self.label_size
        self.label_data = np.frombuffer(b"".join(vocabulary.labels), np.uint8)
        self.memo = Memo(width=8)

    def _build_trie(self) -> None:
        nodes: dict[tuple[int, int], int] = {}
        tokens = [NONE]
        plain = set(range(len(self.vocabulary.labels))) - set(self.vocabulary.special.values())
        for token in plain:
            node = 0
            for byte in self.vocabulary.labels[token]:
                if (node, byte) not in nodes:
                    nodes[node, byte] = len(tokens)
                    tokens.append(NONE)
                node = nodes[node, byte]
            tokens[node] = token
        self.trie = PairTable([a for a, _ in nodes], [b for _, b in nodes], list(nodes.values()))
        self.trie_token = np.array(tokens, np.int32)

    def allows(self, state: np.ndarray, arc: np.ndarray) -> np.ndarray:
        """Whether each state has the arc. Goes back in time from the finished automaton: the
        younger of state and arc is undone in each turn, until a lost arc or two bytes are left."""
        out = np.ones(len(state), bool)
        at = np.flatnonzero(state != _START)
        s, t = state[at], arc[at]
        s_until, t_until = np.full(len(at), NONE), np.full(len(at), NONE)
        while len(at):
            step = self.lost.get(s, t)
            gone = (step < s_until) & (step <= t_until)
            out[at[gone]] = False
            s_made, t_made = self.made_at[s], self.made_at[t]
            go = ~gone & ((s_made >= 0) | (t_made >= 0))
            older = s_made > t_made
            s_until, t_until = np.where(older, s_made, s_until)[go], np.where(older, t_until, t_made)[go]
            s, t = np.where(older, self.copied_from[s], s)[go], np.where(older, t, self.grown_from[t])[go]
            at = at[go]
        return out

    def paths(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens along each piece's path, one piece after another, and their numbers.

        All pieces advance together by one byte a step. The path to every byte of a piece is
        unique, so each place is reached by one arc.
        """
        base = np.cumsum(size + 1) - size - 1
        places = int(base[-1] + size[-1] + 1) if len(size) else 0
        state = np.full(places, _START, np.int32)
        back = np.zeros(places, np.int32)
        at, to, token, depth = self._labels_in(data, start, size, base)
        order = np.argsort(depth.astype(np.uint16) if depth.max(initial=0) < 1 << 16 else depth, kind="stable")
        at, to, token = at[order], to[order], token[order]
        cuts = np.searchsorted(depth[order], np.arange(int(size.max(initial=0)) + 1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            ok = a + np.flatnonzero(self.allows(state[at[a:b]], token[a:b]))
            state[to[ok]] = token[ok]
            back[to[ok]] = to[ok] - at[ok]
        on_path = np.zeros(places, bool)
        place = base + size
        while len(place):
            on_path[place] = True
            place = place - back[place]
            place = place[back[place] > 0]
        return state[on_path], np.add.reduceat(on_path, base, dtype=np.int64) if places else size

    def _labels_in(self, data, start, size, base):
        """Every place where a token's label begins: place, place behind it, token, bytes before it."""
        depth = gather(np.arange(int(size.max(initial=0))), np.zeros(len(size), np.int64), size)
        begin = np.repeat(base, size) + depth
        left = np.repeat(size, size) - depth
        source = np.repeat(start, size) + depth
        node = np.zeros(len(begin), np.int32)
        which, length, found = np.arange(len(begin)), 0, []
        while len(which):
            node = self.trie.get(node, data[source[which] + length])
            length += 1
            inside = node != NONE
            node, which = node[inside], which[inside]
            token = self.trie_token[node]
            hit = token != NONE
            found.append((which[hit], np.full(int(hit.sum()), length), token[hit]))
            more = left[which] > length
            node, which = node[more], which[more]
        which, length, token = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        return begin[which], begin[which] + length, token.astype(np.int32), depth[which]

    def encode(self, texts: list) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after another, and the number of each text's."""
        ids, counts = [], []
        for a, b in blocks(texts):
            pieces = self.vocabulary.split(texts[a:b])
            key, which, back = np.unique(pieces.key, return_index=True, return_inverse=True)
            known, slot = self.memo.get(key)
            size = np.where(known, self.memo.size[slot], 1)
            special = pieces.special[which]
            new = np.flatnonzero(~known & (special < 0))
            tokens, n = self.paths(pieces.data, pieces.start[which[new]], pieces.size[which[new]])
            size[new] = n
            begin = np.cumsum(size) - size
            flat = np.empty(int(size.sum()), np.int32)
            flat[begin[special >= 0]] = special[special >= 0]
            flat[np.repeat(begin[new] - np.cumsum(n) + n, n) + np.arange(len(tokens))] = tokens
            for k in range(self.memo.width):
                has = known & (size > k)
                flat[begin[has] + k] = self.memo.ids[slot[has], k]
            short = new[n <= self.memo.width]
            rows = np.minimum(begin[short, None] + np.arange(self.memo.width), max(len(flat) - 1, 0))
            self.memo.put(key[short], size[short], flat[rows] if len(flat) else None)
            ids.append(gather(flat, begin[back], size[back]))
            counts.append(sums(size[back], pieces.first))
        none = np.zeros(0, np.int32)
        return np.concatenate([none, *ids]), np.concatenate([none, *counts]).astype(np.int64)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Emit the label of every arc; bytes that are no UTF-8 become U+FFFD."""
        texts: list[str] = []
        bounds = np.concatenate([[0], np.cumsum(counts)])
        while len(texts) < len(counts):  # some texts at a time, a long one alone
            a = len(texts)
            b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + BLOCK_BYTES // 4, side="right")) - 1)
            some = ids[bounds[a]:bounds[b]]
            size = self.label_size[some]
            data = gather(self.label_data, self.label_start[some], size).tobytes()
            ends = np.cumsum(sums(size, bounds[a:b + 1] - bounds[a])).tolist()
            texts += [data[i:j].decode("utf-8", "replace") for i, j in zip([0, *ends], ends)]
        return texts


def _automaton(content: bytes) -> Automaton:
    return Automaton(Vocabulary(content))


def _shared_file(spark: SparkSession, path: str | None):
    ship_package(spark)
    with open(path or default_vocabulary(), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def with_token_ids(df: DataFrame, vocabulary_file: str | None = None, text: str = "text",
                   to: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Add the token ids of each whole text, without begin or end tokens.

    A special string inside a text gets its own id. Null and empty texts have an empty list.
    ``decoded`` names a column for the text that the ids spell, as proof that nothing was lost.
    Columns of these names are replaced; all others and repeated rows stay.
    """
    content = _shared_file(df.sparkSession, vocabulary_file)
    kept, at = [c for c in df.columns if c not in (to, decoded)], df.columns.index(text)
    fields = [*[df.schema[c] for c in kept], T.StructField(to, T.ArrayType(T.IntegerType()))]
    fields += [T.StructField(decoded, T.StringType())] if decoded else []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model_for(content.value, _automaton)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):  # ids take more room than texts
                part = batch.slice(start, ROWS_AT_ONCE)
                ids, counts = automaton.encode(part.column(at).to_pylist())
                new = [pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), ids)]
                new += [pa.array(automaton.decode(ids, counts), pa.string())] if decoded else []
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), *new], [f.name for f in fields])

    return df.mapInArrow(encode, T.StructType(fields))


def with_decoded_text(df: DataFrame, vocabulary_file: str | None = None, ids: str = "token_ids",
                      to: str = "decoded") -> DataFrame:
    """Add the text that each list of token ids spells; an empty or null list spells an empty text."""
    content = _shared_file(df.sparkSession, vocabulary_file)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        return pa.array(model_for(content.value, _automaton).decode(lists.flatten().to_numpy(), counts), pa.string())

    return df.withColumn(to, decode(F.col(ids)))


def document_token_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of ids and text to compare runs by."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ids = with_token_ids(documents, decoded="decoded")
    return ids.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
