"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from sparkwrangle.llm import phrase_mining


def plain(rows, min_count, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(i + 4, len(words)) + 1):
                    counts[lang, tuple(words[i:j])] += 1
    found = {p: n for p, n in counts.items() if n >= min_count and len(p[1]) > 1}
    out = []
    for (lang, words), a in found.items():
        size = len(words)
        if any(other == lang and len(long) > size and 100 * n >= 80 * a and
               any(long[i:i + size] == words for i in range(len(long) - size + 1)) for (other, long), n in found.items()):
            continue
        cuts = [(2000000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, size)]
        score, k = min(cuts)
        out.append((lang, -score, -a, " ".join(words).encode(), a, counts[lang, words[:k]], counts[lang, words[k:]], total[lang]))
    ranked = []
    for lang in {r[0] for r in out}:
        for rank, r in enumerate(sorted(r for r in out if r[0] == lang)[:top], 1):
            ranked.append((lang, rank, r[3].decode(), *r[4:], -r[1]))
    return sorted(ranked)


def invented(seed, n):
    rng = random.Random(seed)
    chunks = ["new york city", "New  York", "of the", "red Äpfel über alles", "a", "b", "c c", "c", "d.e", "x\ty", "one two three four five", "é"]
    ends = [" ", " ", " ", ", ", ". ", "\n", "\x0b", " \t ", "\x85", "\xa0"]
    return [(rng.choice(["en", "en", "de", None]), "".join(rng.choice(chunks) + rng.choice(ends) for _ in range(rng.randint(0, 40))))
            for _ in range(n)]


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_equal_a_plain_count(spark, top):
    rows = invented(3, 400) + [("en", None), ("en", ""), (None, "...\n"), ("fr", "rare words only"), ("", "in no language " * 30)]
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, score int").repartition(5)
    got = phrase_mining.collocations(df, top=top).collect()
    assert sorted(map(tuple, got)) == plain(rows, 30, top)


def test_words_that_become_frequent_late_are_counted_in_full(spark, monkeypatch):
    monkeypatch.setattr(phrase_mining, "SLOT_BITS", 17)  # crowded slots must not change the result
    rows = [("en", "alpha beta gamma delta")] * 11 + invented(5, 150) + [("en", "x " * 3000 + "alpha beta gamma delta")] * 20
    df = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    assert sorted(map(tuple, phrase_mining.collocations(df).collect())) == plain(rows, 30, 2000)


def test_phrases_count_from_when_all_their_parts_are_known():
    since, begins = np.full(1 << 16, 255, np.uint8), []
    for length, _, _, slot, begin in phrase_mining.phrases(np.array([11, 12, 13, 0], np.uint64), "en", since, step=3, longest=3, shards=4):
        begins.append(set(begin.tolist()))
        since[slot] = {1: 3, 2: 1}.get(length, 255)  # other phrases have filled the pairs' slots before the words were frequent
    assert begins == [{0}, {3}, {3}]


def test_phrases_sent_on_in_many_small_messages_are_added_up(spark, monkeypatch):
    monkeypatch.setattr(phrase_mining, "HELD_PHRASES", 40)
    monkeypatch.setattr(phrase_mining, "PART_WORDS", 500)
    monkeypatch.setattr(phrase_mining, "BLOCK_CHARS", 2000)
    rows = invented(7, 300)
    df = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    assert sorted(map(tuple, phrase_mining.collocations(df).collect())) == plain(rows, 30, 2000)


def test_a_phrase_takes_few_bytes_on_its_way():
    rng = np.random.default_rng(1)
    words = np.unique((rng.pareto(1, (50_000, 4)) * 20).astype(np.uint32) % 60_000 + 1, axis=0)
    table = np.append(words, np.ones((len(words), 1), np.uint32), axis=1)
    data = phrase_mining.pack(table)
    assert (phrase_mining.unpack(data, len(table), 5) == table).all()
    assert len(data) < 8 * len(table)  # less than the hash of a single word


def test_only_phrases_that_may_be_among_the_best_are_cut(spark):
    words = [("en", [i], 1000) for i in range(1, 401)]
    pairs = [("en", [2 * i - 1, 2 * i], 5 * i) for i in range(1, 201)]
    few = [("de", [1], 50), ("de", [2], 900), ("de", [1, 2], 30)]
    found = spark.createDataFrame(words + pairs + few, "lang string, words array<int>, n long")
    kept = {(r.lang, r.a) for r in phrase_mining._contenders(found, 5).collect()}
    assert {("en", a) for a in range(980, 1001, 5)} | {("de", 30)} <= kept and len(kept) < 20


def test_no_documents(spark):
    assert phrase_mining.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
