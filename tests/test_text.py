"""Pre-tokens, vocabulary, subword encoding and decoding, phone matches and sampling."""

import collections
import re

import regex
from pyspark.sql import functions as F

from sparkwrangle.operators import text
from sparkwrangle.plans import reviews

# Made-up review texts for the test: punctuation, digits, Hangul, a phone-like number,
# a literal backslash-n and repeated words.
DOCS = [
    (1, "train", 0, "Lobaka lobaka! tanha? 42x"),
    (2, "train", 1, "맛있다 lobaka\\nnext 010-1234-5678 and 0101-234-5678"),
    (3, "test", 2, "  tanha lobakas... (ok) 02-123-4567"),
    (4, "test", 3, "x" * 30 + " zzz"),
    (5, "train", 4, ""),
]

PRE = regex.compile(r"[\p{L}\p{Nd}]+|[^\s\p{L}\p{Nd}]")


def _docs(spark):
    return spark.createDataFrame(DOCS, "review_id long, split string, label int, text string")


def _python_vocab(size):
    toks = [t for _, _, _, s in DOCS for t in PRE.findall(s)]
    counts = collections.Counter(toks)
    words = [t for t in counts if regex.fullmatch(r"[\p{L}\p{Nd}]+", t)]
    words.sort(key=lambda t: (-counts[t], t))
    vocab = ["[PAD]", "[UNK]", "[CLS]", "[SEP]"] + words[:size]
    for c in sorted({c for t in toks for c in t}):
        for piece in (c, "##" + c):
            if piece not in vocab:
                vocab.append(piece)
    return {t: i for i, t in enumerate(vocab)}


def test_pre_tokens_follow_the_rule(spark):
    got = {r.review_id: r.t for r in _docs(spark).select(
        "review_id", text.pre_tokens(F.col("text")).alias("t")).collect()}
    for i, _, _, s in DOCS:
        assert got[i] == PRE.findall(s)


def test_vocabulary_matches_brute_force(spark):
    for size in (2, 50):
        got = {r.token: r.id for r in text.build_vocabulary(_docs(spark), "text", size).collect()}
        assert got == _python_vocab(size)


def test_wordpiece_greedy_longest_match():
    vocab = {"[UNK]": 1, "lo": 5, "lob": 6, "##a": 7, "##ka": 8, "##k": 9, "b": 10}
    assert text.wordpiece("loba", vocab) == [6, 7]
    assert text.wordpiece("lobaka", vocab) == [6, 7, 8]
    assert text.wordpiece("lox", vocab) == [1]


def test_encode_truncate_pad_and_decode(spark):
    docs = _docs(spark)
    vocab = text.build_vocabulary(docs, "text", 2)
    enc = {r.review_id: r for r in text.encode(docs, vocab, "review_id", "text", 8).collect()}
    table = _python_vocab(2)
    for i, _, _, s in DOCS:
        ids = [2] + [x for t in PRE.findall(s) for x in text.wordpiece(t, table)] + [3]
        r = enc[i]
        assert r.n_tokens == len(ids)
        kept = ids if len(ids) <= 8 else ids[:7] + [3]
        assert r.input_ids == kept + [0] * (8 - len(kept))
        assert r.attention_mask == [1] * len(kept) + [0] * (8 - len(kept))
    full = text.encode(docs, vocab, "review_id", "text", 512)
    dec = {r.review_id: r.decoded for r in text.decode(full, vocab, "review_id").collect()}
    for i, _, _, s in DOCS:
        assert dec[i] == " ".join(PRE.findall(s))  # no [UNK], no truncation


def test_phone_numbers_match_python(spark):
    got = [(r.review_id, r.match_no, r.phone) for r in
           reviews.phone_numbers(_docs(spark)).orderBy("review_id", "match_no").collect()]
    pat = re.compile(r"(?<![0-9])(0[0-9]{1,2}-[0-9]{3,4}-[0-9]{4})(?![0-9])")
    want = [(i, k, m) for i, _, _, s in DOCS for k, m in enumerate(pat.findall(s))]
    assert got == want


def test_sample_is_deterministic_and_exact(spark):
    docs = _docs(spark)
    a = {r.review_id for r in reviews.shuffle_sample(docs, k=2, seed=42).collect()}
    b = {r.review_id for r in reviews.shuffle_sample(docs.repartition(3), k=2, seed=42).collect()}
    assert a == b
    by_split = collections.Counter(s for i, s, _, _ in DOCS if i in a)
    assert by_split == {"train": 2, "test": 2}


def test_split_store_prunes_partitions(spark, tmp_path):
    folder = str(tmp_path / "splits")
    reviews.store_by_split(_docs(spark), folder)
    one = reviews.read_split_store(spark, folder).where(F.col("split") == "test")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(split" in plan
    assert one.count() == 2


def test_long_words_and_no_break_spaces(spark):
    docs = spark.createDataFrame([(1, "ab\u00a0ab " + "ab" * 50_000), (2, None)], "id long, text string")
    vocab = text.build_vocabulary(docs.limit(1).selectExpr("'ab ab ba' AS text"), size=2)
    encoded = text.encode(docs, vocab, "id", max_len=5)
    got = {r.id: r.n_tokens for r in encoded.collect()}
    assert got == {1: 2 + 2 + 1 + 2 * 49_999, 2: 2}
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString().replace("Exchange SinglePartition", "")
