"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each word forwards and backwards and gives every byte position language
probabilities. A document's probabilities are their mean over all positions of all its
words. Since a word is read on its own, a worker runs the network once for a word that
occurs again and again. Training is backpropagation through time on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.llm.arrays import blocks, split_words, sums
from sparkwrangle.llm.vocabulary import Memo
from sparkwrangle.llm.workers import model_for
from sparkwrangle.session import ship_package
from sparkwrangle.sources.tables import read_table

UNKNOWN = "und"
HIDDEN = 16
#: Longer words are read in parts of so many bytes.
PART = 20
SAMPLE_DOCUMENTS = 4000
SAMPLE_WORDS = 60
_NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass(eq=False)
class Network:
    """Weights: for each direction the input rows of a byte and the recurrent matrix of
    update gate, reset gate and candidate; then the output layer."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @staticmethod
    def fresh(languages: list[str], seed: int = 5) -> Network:
        rng = np.random.default_rng(seed)
        h, shapes = HIDDEN, {}
        for way in "fb":
            shapes |= {f"{way}_in": (256, 3 * h), f"{way}_rec": (h, 3 * h), f"{way}_out": (h, len(languages))}
        weights = {k: (rng.normal(size=s) / np.sqrt(h)).astype(np.float32) for k, s in shapes.items()}
        return Network(languages, weights | {"bias": np.zeros(len(languages), np.float32)})

    def _read(self, way: str, codes: np.ndarray, size: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte, rows sorted by falling size; ``keep`` gets what the way back needs."""
        h, given, rec = HIDDEN, self.weights[f"{way}_in"], self.weights[f"{way}_rec"]
        states = np.zeros((codes.shape[1] + 1, len(codes), h), np.float32)
        for t in range(codes.shape[1]):
            m = int(np.searchsorted(-size, -t, side="left"))  # rows with more than t bytes
            old, x = states[t, :m], given[codes[:m, t]]
            gates = _sigmoid(x[:, :2 * h] + old @ rec[:, :2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            candidate = np.tanh(x[:, 2 * h:] + (reset * old) @ rec[:, 2 * h:])
            states[t + 1, :m] = old + update * (candidate - old)
            if keep is not None:
                keep.append((m, update, reset, candidate))
        return states

    def _positions(self, codes: np.ndarray, size: np.ndarray, kept: dict | None = None):
        """Language probabilities of each byte: (row, byte, language), with the states of both ways."""
        place = size[:, None] - 1 - np.arange(codes.shape[1])
        back = np.take_along_axis(codes, np.maximum(place, 0), 1)
        ahead = self._read("f", codes, size, None if kept is None else kept.setdefault("f", []))[1:]
        behind = self._read("b", back, size, None if kept is None else kept.setdefault("b", []))[1:]
        mirrored = behind[np.maximum(place, 0).T, np.arange(len(codes))]
        logits = ahead @ self.weights["f_out"] + mirrored @ self.weights["b_out"] + self.weights["bias"]
        p = np.exp(logits - logits.max(axis=2, keepdims=True))
        p /= p.sum(axis=2, keepdims=True)
        if kept is not None:
            kept |= {"codes": {"f": codes, "b": back}, "ahead": ahead, "behind": behind, "mirrored": mirrored, "place": place}
        return p * (place >= 0).T[:, :, None]

    def word_probabilities(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Each word's probabilities summed over its bytes."""
        parts = -(-size // PART)
        word = np.repeat(np.arange(len(size)), parts)
        nth = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin, length = start[word] + nth * PART, np.minimum(size[word] - nth * PART, PART)
        out = np.zeros((len(size), len(self.languages)), np.float32)
        order = np.argsort(-length, kind="stable")
        for rows in np.array_split(order, max(1, len(order) // 4096)):
            codes = _padded(data, begin[rows], length[rows])
            np.add.at(out, word[rows], self._positions(codes, length[rows]).sum(axis=0))
        return out

    def step(self, codes: np.ndarray, size: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over all positions, by backpropagation through time."""
        kept: dict = {}
        p = self._positions(codes, size, kept)
        inside = (kept["place"] >= 0).T
        p[:, np.arange(len(codes)), label] -= inside
        p /= inside.sum()
        steps, rows = inside.shape
        grads = {"bias": p.sum(axis=(0, 1))}
        flat = p.reshape(steps * rows, -1)
        grads["f_out"] = kept["ahead"].reshape(steps * rows, -1).T @ flat
        grads["b_out"] = kept["mirrored"].reshape(steps * rows, -1).T @ flat
        from_behind = np.zeros_like(kept["behind"])
        t, row = np.nonzero(inside)
        from_behind[kept["place"].T[t, row], row] = p[t, row] @ self.weights["b_out"].T
        self._back("f", kept, kept["ahead"], p @ self.weights["f_out"].T, grads)
        self._back("b", kept, kept["behind"], from_behind, grads)
        return grads

    def _back(self, way: str, kept: dict, states: np.ndarray, out: np.ndarray, grads: dict) -> None:
        h, rec, codes = HIDDEN, self.weights[f"{way}_rec"], kept["codes"][way]
        d_in, d_rec = np.zeros_like(self.weights[f"{way}_in"]), np.zeros_like(rec)
        later = np.zeros_like(states[0])
        for t in range(len(states) - 1, -1, -1):
            m, update, reset, candidate = kept[way][t]
            old = states[t - 1, :m] if t else np.zeros((m, h), np.float32)
            d = later[:m] + out[t, :m]
            d_candidate = d * update * (1 - candidate**2)
            d_gated = d_candidate @ rec[:, 2 * h:].T
            d_gates = np.hstack([d * (candidate - old) * update * (1 - update), d_gated * old * reset * (1 - reset)])
            later[:m] = d * (1 - update) + d_gated * reset + d_gates @ rec[:, :2 * h].T
            d_rec[:, :2 * h] += old.T @ d_gates
            d_rec[:, 2 * h:] += (reset * old).T @ d_candidate
            np.add.at(d_in, codes[:m, t], np.hstack([d_gates, d_candidate]))
        grads |= {f"{way}_in": d_in, f"{way}_rec": d_rec}


def _padded(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    at = start[:, None] + np.arange(int(size.max(initial=1)))
    return data[np.minimum(at, len(data) - 1)] * (np.arange(at.shape[1]) < size[:, None])


def _words(texts: list):
    return split_words(texts, lower=True, blank=_NO_LETTERS)


def train(texts: list[str], labels: list[str], epochs: int = 4, batch: int = 512, rate: float = 0.01) -> Network | None:
    """Fit a network to texts of known language with Adam; ``None`` without any text."""
    words = _words(texts)
    if not len(words.key):
        return None
    languages = sorted(set(labels))
    label = np.array([languages.index(x) for x in labels])[words.owner()]
    net, rng, mean, square, turn = Network.fresh(languages), np.random.default_rng(3), {}, {}, 0
    size = np.minimum(words.size, PART)
    for _ in range(epochs):
        order = rng.permutation(len(size))
        for rows in np.array_split(order, max(1, len(order) // batch)):
            rows = rows[np.argsort(-size[rows], kind="stable")]
            turn += 1
            for k, g in net.step(_padded(words.data, words.start[rows], size[rows]), size[rows], label[rows]).items():
                mean[k] = 0.9 * mean.get(k, 0) + 0.1 * g
                square[k] = 0.99 * square.get(k, 0) + 0.01 * g * g
                net.weights[k] -= (rate * mean[k] / (1 - 0.9**turn) / (np.sqrt(square[k] / (1 - 0.99**turn)) + 1e-7)).astype(np.float32)
        rate /= 3
    return net


class Reader:
    """Document probabilities; words seen before come from a memo of fixed size."""

    def __init__(self, net: Network):
        self.net = net
        self.memo = Memo(len(net.languages), dtype=np.float32)

    def read(self, texts: list) -> np.ndarray:
        out = np.zeros((len(texts), len(self.net.languages)))
        for a, b in blocks(texts):
            words = _words(texts[a:b])
            key, which, back = np.unique(words.key, return_index=True, return_inverse=True)
            known, slot = self.memo.get(key)
            p = self.memo.ids[slot]
            new = np.flatnonzero(~known)
            if len(new):
                p[new] = self.net.word_probabilities(words.data, words.start[which[new]], words.size[which[new]])
                self.memo.put(key[new], words.size[which[new]], p[new])
            size = np.maximum(sums(words.size, words.first), 1)
            out[a:b] = np.stack([sums(column[back], words.first) for column in p.T.astype(np.float64)], axis=1) / size[:, None]
        return out


def train_on(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
             documents: int = SAMPLE_DOCUMENTS, words: int = SAMPLE_WORDS) -> Network | None:
    """Fit on about ``documents`` labelled rows, chosen by a hash of ``key``, and ``words`` random words of each."""
    labelled = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    total = labelled.count()
    chosen = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < int(1e6 * min(1, documents / max(total, 1)) + 1)
    some = F.array_join(F.slice(F.shuffle(F.split(text, r"\s+"), F.lit(1)), 1, words), " ")
    rows = labelled.where(chosen).select(some.alias("text"), F.col(label).alias("label")).collect()
    return train([r.text for r in rows], [r.label for r in rows])


def with_language(df: DataFrame, net: Network | None, text: str = "text", to: str = "lang_pred",
                  score: str = "score") -> DataFrame:
    """Add the most probable language of each whole text and its mean probability.

    Null texts and those without a letter are ``und`` with score 0, and so is everything if
    there was nothing to learn from. Columns of the same names are replaced.
    """
    if net is None:
        return df.withColumns({to: F.lit(UNKNOWN), score: F.lit(0.0)})
    ship_package(df.sparkSession)
    model = df.sparkSession.sparkContext.broadcast(net)

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        net = model.value
        parts = [model_for(net, Reader).read(texts.slice(i, 1000).to_pylist()) for i in range(0, len(texts), 1000)]
        p = np.concatenate([np.zeros((0, len(net.languages))), *parts])
        best = p.argmax(axis=1)
        names = pa.array(net.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(np.clip(p.max(axis=1), 0, 1))], ["language", "score"])

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = df.withColumn("__language", predict(F.col(text)))
    return found.withColumns({to: F.when(lettered, F.col("__language.language")).otherwise(UNKNOWN),
                              score: F.when(lettered, F.col("__language.score")).otherwise(0.0)}).drop("__language")


def held_out(key: str) -> Column:
    """A fifth of the rows, by a checksum of their key, that training never sees."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the labelled ones that aren't held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    net = train_on(documents.where(~held_out("doc_id")))
    return with_language(documents.select("doc_id", held_out("doc_id").alias("held_out"), "text"), net).drop("text")
