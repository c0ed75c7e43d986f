"""Token links against a byte-by-byte recount, and the perfect hash against a dictionary."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkwrangle.llm import perfect_hash, token_alignment
from tests.llm.test_operators import ODD, docs


def recount(texts):
    """Owner of every byte under both tokenizers, read side by side."""
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        known = token_alignment.Tokenizers(a.read(), b.read())
    rows = []
    for text in texts:
        wanted = (" " + (text or "")).encode()
        a = library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = known.b._model.encode(text) if text else []
        at_a = [k for k, i in enumerate(a) for _ in known.a.labels[i]]
        at_b = [k for k, i in enumerate(b) for _ in known.b.labels[i]]
        if b"".join(known.a.labels[i] for i in a) != wanted or b"".join(known.b.labels[i] for i in b) != wanted:
            a, b, at_a, at_b = [], [], [], []
        links = sorted(set(zip(at_a, at_b)))
        groups, now = [], ([], [])
        for k, (i, j) in enumerate(zip(at_a, at_b)):
            for side, token in zip(now, (i, j)):
                if token not in side:
                    side.append(token)
            if k + 1 == len(at_a) or (at_a[k + 1] > i and at_b[k + 1] > j):
                groups.append("|".join(",".join(str(ids[t]) for t in side) for ids, side in zip((a, b), now)))
                now = ([], [])
        rows.append((len(a), len(b), groups, [(a[i], b[j]) for i, j in links]))
    count = Counter(pair for *_, links in rows for pair in links)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(best.get(b, 0), n)
    return [(a, b, len(groups), len(links), sum(count[p] == best[p[1]] for p in links), sum(count[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for a, b, groups, links in rows]


def test_links_equal_a_recount(spark):
    rng = random.Random(8)
    signs = [*"etaoin srhld", "the ", "tion", "\n", "  ", "é", "漢", "🙂", "<|endoftext|>", "</s>", "<0x41>", "'s", "12"]
    texts = ODD + ["a▁b", "same text"] * 2 + ["".join(rng.choices(signs, k=rng.randint(1, 80))) for _ in range(300)]
    df = docs(spark, texts, n_a="clash", id="clash").repartition(7)
    got = sorted(token_alignment.token_links(df).collect(), key=lambda r: r.doc_id)
    assert [tuple(r)[1:] for r in got] == recount(texts)


def test_no_documents(spark):
    empty = token_alignment.token_links(docs(spark, ["x"]).where("false"))
    assert empty.collect() == [] and empty.columns[0] == "doc_id"
    assert [r.n_links for r in token_alignment.token_links(docs(spark, [None, ""])).collect()] == [0, 0]


def test_long_texts_equal_a_recount(spark):
    texts = ["word " * 30000, "b" * 20000, *(f"short {i}" for i in range(50))]
    want = token_alignment.token_links(docs(spark, texts)).collect()
    assert [tuple(r)[1:] for r in sorted(want)] == recount(texts)


def test_every_key_gets_its_own_index(spark, monkeypatch):
    monkeypatch.setattr(perfect_hash, "BUCKET_KEYS", 700)
    values = np.random.default_rng(3).integers(0, 2**31, 5000)
    rows = spark.createDataFrame([(int(v), int(v) % 11) for v in values] * 2 + [(None, 1)], "k long, n long").repartition(40)
    found = perfect_hash.perfect_hash(rows, "k")
    distinct = np.unique(values)
    assert sorted(found.get(distinct)) == list(range(len(distinct)))
    others = np.setdiff1d(np.arange(1, 4000), values)
    assert set(found.get(others)) == {-1}
    total = perfect_hash.summed_vector(rows.where("k IS NOT NULL"), spark.sparkContext.broadcast(found), "k", "n")
    want = Counter()
    for v in values:
        want[int(v)] += 2 * (int(v) % 11)
    assert {int(k): int(total[i]) for k, i in zip(distinct, found.get(distinct))} == want
    assert rows.select(F.countDistinct("k")).first()[0] == len(found)
