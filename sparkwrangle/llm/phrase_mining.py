"""Collocations: phrases whose words occur together far more often than apart.

Phrases of all lengths are counted in the same scans (dynamic itemset counting). The corpus
lies in shards that are scanned in turn, again and again. After each shard, a phrase whose
first and last words have both been seen often enough as phrases of their own begins to be
counted, wherever the scan is; it is done after one full cycle. Long phrases so start while
short ones are still being counted, and the scans end when every phrase has had its cycle:
a frequent phrase is known as such after as many cycles as it has words, at the latest.

During the scans counts are kept by hash in a table of fixed size, which can only be too
high. What may be frequent by that table is then counted exactly, first the words and then
the longer phrases. Frequent words get numbers, so that a phrase takes few bytes on its way
to where its counts are added up, even if the table is full and lets most phrases through.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwrangle.llm.arrays import blocks, gather, mix, span_keys
from sparkwrangle.llm.storage import stored
from sparkwrangle.llm.workers import release_memory
from sparkwrangle.session import run_dir, ship_package
from sparkwrangle.sources.tables import read_table

SHARDS = 4
SLOT_BITS = 24
SLICE_BITS = 16
BLOCK_CHARS = 1 << 21
#: Words in a stored row, about. Workers get some thousand rows at once.
ROW_WORDS = 1 << 7
#: Words that are worth a task of their own, and the most that a task adds up.
TASK_WORDS = 1 << 22
MOST_WORDS = 1 << 26
#: Phrases that a task holds before it sends them on, and words in the corpus for each part in which they are added up.
HELD_PHRASES = 1 << 22
PART_WORDS = 1 << 21
NEVER = np.uint8(255)
#: Counts by slot stop here. A greater limit only lets more phrases through to the exact count.
MOST = 127
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Capitals become small, signs that end a piece become line ends, and tabs blanks.
_PLAIN = bytes.maketrans(_CAPITALS + b".,;:!?\x0b\x0c\r\t", _CAPITALS.lower() + b"\n" * 9 + b" ")


def split_pieces(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts as bytes, start and size of every word, and the number of the piece it stands in."""
    data = np.frombuffer("\n".join(t or "" for t in texts).encode().translate(_PLAIN) + b"\n", np.uint8)
    apart = (data == 32) | (data == 10)
    start = np.flatnonzero(~apart & np.append(True, apart[:-1]))
    end = np.flatnonzero(apart & np.append(False, ~apart[:-1]))
    return data, start, end - start, np.cumsum(data == 10)[start]


def word_keys(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A hash of each word, never zero."""
    codes = np.where((data == 32) | (data == 10), 0, data.astype(np.uint64) + np.uint64(1))
    return np.maximum(span_keys(codes, start), np.uint64(1))


def _with_breaks(keys: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """Word hashes with a zero between pieces."""
    new = np.append(False, piece[1:] != piece[:-1])
    out = np.zeros(len(keys) + int(new.sum()), np.uint64)
    out[np.arange(len(keys)) + np.cumsum(new)] = keys
    return out


def _sequences(docs: DataFrame, shards: int) -> DataFrame:
    """``shard, lang, words, size``: word hashes in short rows, each of whole pieces, and their number."""
    path = run_dir(docs.sparkSession, "word_sequences")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[tuple[str, int], list] = {}
            for i, (text, lang) in enumerate(zip(*(c.to_pylist() for c in batch.columns))):
                groups.setdefault((lang, i % shards), []).append(text)
            for (lang, shard), texts in groups.items():
                for a, b in blocks(texts, BLOCK_CHARS):
                    data, start, _, piece = split_pieces(texts[a:b])
                    words = np.append(_with_breaks(word_keys(data, start), piece), np.uint64(0))
                    ends = np.flatnonzero(words == 0) + 1
                    cuts = np.unique(np.append(ends[np.searchsorted(ends, np.arange(ROW_WORDS, len(words), ROW_WORDS))], [0, len(words)]))
                    rows = [words[i:j].tobytes() for i, j in pairwise(cuts)]
                    yield pa.record_batch({"shard": pa.array([shard] * len(rows), pa.int32()), "lang": [lang] * len(rows),
                                           "words": rows, "size": np.add.reduceat(words > 0, cuts[:-1], dtype=np.int64)})

    found = docs.mapInArrow(read, "shard int, lang string, words binary, size long")
    found.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema("lang string, words binary, size long, shard int").parquet(path)


def _tasks(sequences: DataFrame, words: int) -> DataFrame:
    """Rows for counting, dealt to few tasks: each sends on all phrases it has found, however often they occur in it."""
    cores = sequences.sparkSession.sparkContext.defaultParallelism
    return sequences.select("lang", "words").coalesce(max(1, min(words // TASK_WORDS, cores), words // MOST_WORDS))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """Languages and word hashes, many rows of one language at a time."""
    for batch in batches:
        langs, words = batch.columns
        for lang in langs.unique():
            rows = words.filter(pc.equal(langs, lang)).to_pylist()
            for a, b in blocks(rows, BLOCK_CHARS):
                yield lang.as_py(), np.frombuffer(b"".join(rows[a:b]), np.uint64)


def phrases(words: np.ndarray, lang: str, since: np.ndarray, step: int, longest: int, shards: int
            ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: where phrases begin whose shorter parts were all frequent by ``step``,
    their hashes and slots, and the step from which they count."""
    shift = np.uint64(65 - len(since).bit_length())
    at = np.flatnonzero(words)
    name = span_keys(np.frombuffer(lang.encode() + b".", np.uint8).astype(np.uint64) + np.uint64(1), np.zeros(1, np.int64))
    hashed, slot, begin = mix(words ^ name), np.zeros(len(words), np.int64), np.zeros(len(words), np.uint8)
    for length in range(1, longest + 1):
        slot[at] = (hashed[at] >> shift).astype(np.int64)
        yield length, at, hashed[at], slot[at], begin[at]
        if length == longest:
            break
        begin[at] = np.maximum(begin[at], since[slot[at]])  # a shared slot may be full before the phrase's own parts are known
        frequent = np.zeros(len(words) + 1, bool)
        frequent[at[begin[at] <= min(step, shards * length)]] = True
        at = np.flatnonzero(frequent[:-1] & frequent[1:])
        begin[at] = np.maximum(begin[at], begin[at + 1])
        hashed[at] = mix(hashed[at] * np.uint64(0x9E3779B97F4A7C15) + words[at + length])


def _scan(rows: DataFrame, since, step: int, shards: int, longest: int, enough: int) -> np.ndarray:
    """Occurrences of the phrases that count at this step by slot, in one shard; numbers stop growing at ``enough``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.uint8)
        for lang, words in _rows(batches):
            found = [slot[(begin.astype(np.int64) + shards > step) & (since.value[slot] == NEVER)] for *_, slot, begin in
                     phrases(words, lang, since.value, step, longest, shards)]
            slot, n = np.unique(np.concatenate(found), return_counts=True)
            total[slot] = np.minimum(total[slot] + n, enough)
        for part in range(0, len(total), 1 << SLICE_BITS):
            if total[part:part + (1 << SLICE_BITS)].any():
                yield pa.record_batch({"slice": pa.array([part >> SLICE_BITS], pa.int32()),
                                       "total": [pa.compress(total[part:part + (1 << SLICE_BITS)].tobytes(), "zstd", asbytes=True)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLICE_BITS, np.uint8)
        for batch in batches:
            for some in batch.column("total"):
                total = np.minimum(total + np.frombuffer(pa.decompress(some.as_buffer(), len(total), "zstd"), np.uint8), enough)
            part = batch.column("slice")[:1]
        yield pa.record_batch({"slice": part, "total": [total.tobytes()]})

    counted = rows.mapInArrow(count, "slice int, total binary").groupBy("slice").applyInArrow(add, "slice int, total binary").toArrow()
    out = np.zeros(1 << SLOT_BITS, np.uint8)
    for part, total in zip(counted["slice"].to_pylist(), counted["total"]):
        out[part << SLICE_BITS:(part + 1) << SLICE_BITS] = np.frombuffer(total.as_buffer(), np.uint8)
    return out


def _frequent_slots(sequences: DataFrame, words: int, min_count: int, longest: int, shards: int) -> np.ndarray:
    """Scan the shards in turn until every phrase has had its cycle; for each slot the step at which it reached ``min_count``."""
    spark = sequences.sparkSession
    enough = min(min_count, MOST)
    total = np.zeros(1 << SLOT_BITS, np.uint8)
    since = np.full(1 << SLOT_BITS, NEVER)
    step = last = 0
    while step < min(last + shards, longest * shards):
        shared = spark.sparkContext.broadcast(since)
        total += _scan(_tasks(sequences.where(F.col("shard") == step % shards), words // shards), shared, step, shards, longest, enough)
        np.minimum(total, enough, out=total)
        shared.destroy()
        release_memory()
        step += 1
        new = (total >= enough) & (since == NEVER)
        if new.any():
            since[new], last = step, step
    return since


def _counted_words(rows: DataFrame, since, min_count: int, shards: int) -> DataFrame:
    """``lang, word, n``: hashes of the frequent words of each language; word 0 stands for all its words together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _rows(batches):
            _, at, _, slot, _ = next(phrases(words, lang, since.value, 0, 1, shards))
            word, n = np.unique(words[at[since.value[slot] <= shards]], return_counts=True)
            yield pa.record_batch({"lang": pa.array([lang] * (len(word) + 1), pa.string()), "word": np.append(word, np.uint64(0)).view(np.int64),
                                   "n": np.append(n, len(at)).astype(np.int64)})

    return (rows.mapInArrow(count, "lang string, word long, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) | (F.col("word") == 0)))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases by hash, each once; a row has the numbers of the phrase's words and, last, the sum of its counts."""
    key, rows = (np.concatenate(x) for x in zip(*parts))
    key, first, which = np.unique(key, return_index=True, return_inverse=True)
    n = np.bincount(which, rows[:, -1])
    rows = rows[first]
    rows[:, -1] = n
    return key, rows


def pack(rows: np.ndarray) -> bytes:
    """A table of 32-bit numbers, compressed column by column and byte by byte."""
    return pa.compress(rows.view(np.uint8).reshape(len(rows), -1).T.tobytes(), "zstd", asbytes=True)


def unpack(data: pa.Buffer, size: int, width: int) -> np.ndarray:
    columns = np.frombuffer(pa.decompress(data, 4 * size * width, "zstd"), np.uint8).reshape(-1, size)
    return np.ascontiguousarray(columns.T).view(np.uint32)


def _counted_phrases(rows: DataFrame, known, since, min_count: int, longest: int, shards: int, parts: int) -> DataFrame:
    """``lang, words, n``: the frequent phrases of two words or more, as lists of word numbers."""

    def send(lang: str, key: np.ndarray, table: np.ndarray) -> Iterator[pa.RecordBatch]:
        part = (key % np.uint64(parts)).astype(np.int32)
        order = np.lexsort((*table.T[-2::-1], part))
        part, table = part[order], table[order]
        cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        for a, b in pairwise(cuts.tolist()):
            yield pa.record_batch({"lang": pa.array([lang]), "part": part[a:a + 1], "size": pa.array([b - a], pa.int32()), "data": [pack(table[a:b])]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        waiting = 0
        for lang, words in _rows(batches):
            number = np.searchsorted(known.value[:-1], words)
            words = np.where(known.value[number] == words, words, np.uint64(0))  # no frequent phrase has a rare word
            for length, at, hashed, slot, begin in phrases(words, lang, since.value, longest * shards, longest, shards):
                kept = np.maximum(begin, since.value[slot]) <= length * shards
                if length > 1 and kept.any():
                    key, which, n = np.unique(hashed[kept], return_index=True, return_counts=True)
                    table = np.zeros((len(key), longest + 1), np.uint32)
                    table[:, :length] = number[at[kept][which][:, None] + np.arange(length)] + 1
                    table[:, -1] = n
                    held.setdefault(lang, []).append((key, table))
                    waiting += len(key)
            if waiting > HELD_PHRASES:
                for name in held:
                    held[name] = [_merged(held[name])]
                waiting = sum(len(key) for [(key, _)] in held.values())
                if waiting > HELD_PHRASES // 2:
                    for name, [found] in held.items():
                        yield from send(name, *found)
                    held, waiting = {}, 0
        for name in list(held):
            yield from send(name, *_merged(held.pop(name)))
        release_memory()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = []
        for batch in batches:
            lang = batch.column("lang")[0].as_py()
            tables += [unpack(data.as_buffer(), size.as_py(), longest + 1) for size, data in zip(batch.column("size"), batch.column("data"))]
        table = np.concatenate(tables)
        table = table[np.lexsort(table.T[-2::-1])]
        first = np.flatnonzero(np.append(True, (table[1:, :-1] != table[:-1, :-1]).any(axis=1)))
        n = np.add.reduceat(table[:, -1], first, dtype=np.int64)
        words, n = table[first[n >= min_count], :-1], n[n >= min_count]
        ends = np.append(0, np.cumsum((words > 0).sum(axis=1))).astype(np.int32)
        yield pa.record_batch({"lang": pa.array([lang] * len(n), pa.string()),
                               "words": pa.ListArray.from_arrays(ends, words[words > 0].astype(np.int32)), "n": n})

    return (rows.mapInArrow(count, "lang string, part int, size int, data binary").groupBy("lang", "part")
            .applyInArrow(add, "lang string, words array<int>, n long"))


def phrase_counts(docs: DataFrame, min_count: int = 30, longest: int = 4, text: str = "text", lang: str = "lang",
                  shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """``lang, words, n``: every phrase that occurs at least ``min_count`` times in a language; and ``id, word``.

    ``words`` lists the ids of the phrase's words, and the second table has the 64-bit hash of
    the word behind each id. An empty list stands for all words of the language together. Null
    languages are ``und``, null texts are empty.
    """
    if longest * shards >= NEVER:
        raise ValueError(f"longest * shards must be less than {NEVER}")
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    sequences = _sequences(docs, shards)
    total = sequences.agg(F.sum("size")).first()[0] or 0
    since = spark.sparkContext.broadcast(_frequent_slots(sequences, total, min_count, longest, shards))
    rows = _tasks(sequences, total)
    words = stored(_counted_words(rows, since, min_count, shards), "frequent_words")
    hashes = words.where("word != 0").select("word").distinct().toArrow()["word"].to_numpy().view(np.uint64)
    known = spark.sparkContext.broadcast(np.append(np.sort(hashes), np.uint64(0)))  # the zero is for words beyond the last

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word = batch.column("word").to_numpy().view(np.uint64)
            ids = np.where(word > 0, np.searchsorted(known.value[:-1], word) + 1, 0)
            yield pa.record_batch({"lang": batch.column("lang"), "id": ids.astype(np.int32), "word": batch.column("word"), "n": batch.column("n")})

    words = words.mapInArrow(number, "lang string, id int, word long, n long")
    single = words.select("lang", F.expr("filter(array(id), x -> x > 0)").alias("words"), "n")
    longer = _counted_phrases(rows, known, since, min_count, longest, shards, total // PART_WORDS + 1)
    return single.unionByName(longer), words.where("id > 0").select("id", "word").distinct()


def _word_texts(docs: DataFrame, text: str, words: DataFrame) -> DataFrame:
    """``word, name``: the text behind each hash of a small table of words."""
    top = 64 - SLOT_BITS
    slots = words.select(F.shiftrightunsigned("word", top).alias("slot")).distinct().toArrow()["slot"]
    wanted = np.zeros(1 << SLOT_BITS, bool)
    wanted[slots.to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in blocks(texts, BLOCK_CHARS):
                data, start, size, _ = split_pieces(texts[a:b])
                keys, which = np.unique(word_keys(data, start), return_index=True)
                slot = (keys >> np.uint64(top)).astype(np.int64)
                hit = (shared.value[slot >> 3] >> (7 - (slot & 7))) & 1 == 1
                start, size = start[which[hit]], size[which[hit]]
                names = pa.StringArray.from_buffers(len(size), pa.py_buffer(np.append(0, np.cumsum(size)).astype(np.int32)),
                                                    pa.py_buffer(gather(data, start, size)))
                yield pa.record_batch({"word": keys[hit].view(np.int64), "name": names})

    return docs.select(text).mapInArrow(read, "word long, name string").groupBy("word").agg(F.min("name").alias("name"))


def _score(a: str, left: str, right: str) -> Column:
    return F.expr(f"(2000000 * cast({a} AS decimal(20, 0))) div (cast({left} AS decimal(20, 0)) + {right})")


def _contenders(found: DataFrame, top: int) -> DataFrame:
    """``lang, words, a``: whole phrases, less those that ``top`` others of their language surely beat.

    No part of a phrase is rarer than the phrase or more common than its own first and last word.
    So the counts of these two words tell between which limits the score lies.
    """
    many = found.where("size(words) > 1")
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), "
                   "m -> transform(sequence(1, size(words) - m + 1), i -> slice(words, i, m))))")
    longer = (many.where("size(words) > 2").select("lang", F.explode(inner).alias("words"), "n")
              .groupBy("lang", "words").agg(F.max("n").alias("longer")))
    whole = (many.join(longer, ["lang", "words"], "left").where("longer IS NULL OR 5 * longer < 4 * n")
             .select("lang", "words", F.col("n").alias("a"), F.col("words")[0].alias("first"), F.element_at("words", -1).alias("last")))
    single = found.where("size(words) = 1").select("lang", F.col("words")[0].alias("word"), "n")
    for end in ("first", "last"):
        whole = whole.join(single.select("lang", F.col("word").alias(end), F.col("n").alias("n_" + end)), ["lang", end]).drop(end)
    whole = stored(whole.select("lang", "words", "a", _score("a", "n_first", "n_last").alias("least"),
                                _score("a", "a", "greatest(n_first, n_last)").alias("most")), "whole_phrases")
    as_good = F.sum("phrases").over(Window.partitionBy("lang").orderBy(F.desc("least")))  # a row per score, a million at most
    limit = (whole.groupBy("lang", "least").agg(F.count("*").alias("phrases")).withColumn("as_good", as_good)
             .where(F.col("as_good") >= top).groupBy("lang").agg(F.max("least").alias("limit")))
    return whole.join(F.broadcast(limit), "lang", "left").where("limit IS NULL OR most >= limit").select("lang", "words", "a")


def _scored(phrases: DataFrame, found: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut: ``lang, words, a, l, r, score``."""
    cuts = phrases.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    one, two = (found.select(F.col("lang").alias(f"lang_{x}"), F.col("words").alias(f"words_{x}"), F.col("n").alias(x)) for x in "lr")
    cuts = (cuts.join(one, (F.col("lang") == F.col("lang_l")) & (F.expr("slice(words, 1, k)") == F.col("words_l")))
            .join(two, (F.col("lang") == F.col("lang_r")) & (F.expr("slice(words, k + 1, size(words))") == F.col("words_r"))))
    return (cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(_score("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "words", "a", "cut.l", "cut.r", "cut.score"))


def collocations(docs: DataFrame, min_count: int = 30, longest: int = 4, top: int = 2000, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A to Z), cut into pieces at ``. , ; : ! ?`` and line ends, and into
    words at blanks and tabs. A phrase of 2 to ``longest`` words occurs ``a`` times within
    pieces. Cutting it in two parts, which occur ``l`` and ``r`` times, gives the score
    ``floor(2000000 a / (l + r))``, and the lowest of its cuts counts, the first of equal ones.
    A phrase is dropped if a longer one holds it and has at least 80 % of its occurrences.
    Equal scores are ordered by ``a`` and then by the phrase. ``n`` counts all words of the language.

    Null languages are ``und``; null and empty texts have no words; repeated rows count each time.
    """
    found, ids = phrase_counts(docs, min_count, longest, text, lang)
    found = stored(found, "phrases")
    order = F.col("score").desc(), F.col("a").desc()
    best = _scored(_contenders(found, top), found)
    for keys in (["lang", F.pmod(F.hash("words"), F.lit(64))], ["lang"]):  # a large language is first cut down in parts
        best = best.withColumn("place", F.rank().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("place") <= top)
    best = stored(best.drop("place"), "collocations")
    spelled = best.select("lang", "words", F.posexplode("words").alias("at", "id")).join(ids, "id")
    names = _word_texts(docs, text, spelled)
    phrase = (spelled.join(names, "word").groupBy("lang", "words")
              .agg(F.array_sort(F.collect_list(F.struct("at", "name"))).alias("parts"))
              .select("lang", "words", F.array_join("parts.name", " ").alias("phrase")))
    totals = found.where("size(words) = 0").select("lang", "n")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return (best.join(phrase, ["lang", "words"]).join(totals, "lang").withColumn("rank", place.cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
