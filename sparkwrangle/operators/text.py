"""Text corpus preparation: pre-tokens, subword vocabulary, encoding and decoding.

Texts are split into pre-tokens with one regular expression (Spark-side). Subword
segmentation takes whole texts in Arrow batches, each distinct word of a batch once,
against the broadcast vocabulary, whose size is bounded by its parameter plus the alphabet.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Special tokens and their fixed ids, in id order.
SPECIALS = ["[PAD]", "[UNK]", "[CLS]", "[SEP]"]
PAD, UNK, CLS, SEP = 0, 1, 2, 3
# A run of letters and digits, or any other single character but white space (no-break space too).
PRE_TOKEN = r"[\p{L}\p{Nd}]+|[^\p{IsWhite_Space}\p{L}\p{Nd}]"
WORD = r"^[\p{L}\p{Nd}]+$"
CONTINUATION = "##"


def pre_tokens(text: Column) -> Column:
    """Array of pre-tokens in text order."""
    return F.regexp_extract_all(text, F.lit(f"({PRE_TOKEN})"), 1)


def token_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """(token, n) for every distinct pre-token of the corpus, counted once and kept.

    The vocabulary uses this table several times.
    """
    from sparkwrangle.operators.ordering import materialize
    toks = texts.select(F.explode(pre_tokens(F.col(text_col))).alias("token"))
    return materialize(toks.groupBy("token").agg(F.count(F.lit(1)).alias("n")))


def build_vocabulary(texts: DataFrame, text_col: str = "text", size: int = 8000,
                     counts: DataFrame | None = None) -> DataFrame:
    """(token, id): specials, the ``size`` most frequent words, then characters and
    their continuation forms in code point order, skipping tokens already listed."""
    spark = texts.sparkSession
    counts = counts if counts is not None else token_counts(texts, text_col)
    words = counts.where(F.col("token").rlike(WORD)).orderBy(
        F.col("n").desc(), F.col("token").asc()).limit(size)  # a top-k: distributed, bounded
    words = words.withColumn("_rank", F.row_number().over(
        Window.orderBy(F.col("n").desc(), F.col("token").asc())))  # at most ``size`` rows
    chars = counts.select(F.explode(F.regexp_extract_all("token", F.lit("((?s).)"), 1)).alias("c")) \
        .distinct()
    listed = words.select(F.col("token").alias("c"), F.lit(True).alias("_listed"))
    chars = chars.join(listed, "c", "left").withColumn(
        "_new", F.when(F.col("_listed").isNull(), F.array(F.col("c"), F.concat(F.lit(CONTINUATION), F.col("c"))))
        .otherwise(F.array(F.concat(F.lit(CONTINUATION), F.col("c")))))
    # One row per distinct character: bounded by the alphabet.
    chars = chars.withColumn("_before", F.coalesce(F.sum(F.size("_new")).over(
        Window.orderBy("c").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    n_words = words.select(F.count(F.lit(1))).scalar()
    char_rows = chars.select(F.posexplode("_new").alias("_k", "token"), "_before").select(
        "token", (F.lit(len(SPECIALS)) + n_words + F.col("_before") + F.col("_k")).alias("id"))
    specials = spark.createDataFrame([(t, i) for i, t in enumerate(SPECIALS)], "token string, id long")
    word_rows = words.select("token", (F.col("_rank") - 1 + len(SPECIALS)).alias("id"))
    from sparkwrangle.operators.ordering import materialize
    # Small and used several times (size check, broadcast, decoding): computed once.
    return materialize(specials.unionByName(word_rows).unionByName(char_rows).select(
        "token", F.col("id").cast("int")))


def wordpiece(word: str, vocab: dict[str, int], longest: int | None = None) -> list[int]:
    """Greedy longest-match subword ids of one pre-token; [UNK] if some rest matches nothing.

    No piece longer than ``longest``, the longest vocabulary entry, is tried, so the work
    grows with the word's length.
    """
    if word in vocab:
        return [vocab[word]]
    longest = longest or max(map(len, vocab), default=1)
    out, start = [], 0
    while start < len(word):
        for end in range(min(len(word), start + longest), start, -1):
            found = vocab.get(word[start:end] if start == 0 else CONTINUATION + word[start:end])
            if found is not None:
                break
        else:
            return [UNK]
        out.append(found)
        start = end
    return out


MAX_VOCABULARY = 2_000_000


def _entries(vocab: DataFrame, max_entries: int = MAX_VOCABULARY) -> dict[str, int]:
    """The vocabulary as token and id, once its size is known to fit every worker."""
    n = vocab.count()
    if n > max_entries:
        raise ValueError(f"vocabulary of {n} entries exceeds {max_entries}")
    return {r.token: r.id for r in vocab.select("token", "id").collect()}


def _segmenter(spark, vocab: DataFrame, max_entries: int = MAX_VOCABULARY):
    """A column function from pre-token arrays to subword ids.

    The vocabulary is bounded by its size parameter and the alphabet. Its size is checked
    before it goes to every worker.
    """
    from sparkwrangle.session import ship_package
    ship_package(spark)
    table = _entries(vocab, max_entries)
    shared = spark.sparkContext.broadcast((table, max(map(len, table), default=1)))

    @F.arrow_udf("array<int>")
    def segment(lists: pa.Array) -> pa.Array:
        known: dict[str, list[int]] = {}  # each distinct word of a batch is segmented once
        out = []
        for tokens in lists.to_pylist():
            ids: list[int] = []
            for token in tokens or ():
                if token not in known:
                    known[token] = wordpiece(token, *shared.value)
                ids += known[token]
            out.append(ids)
        return pa.array(out, pa.list_(pa.int32()))

    return segment


def encode(docs: DataFrame, vocab: DataFrame, id_col: str, text_col: str = "text",
           max_len: int = 512) -> DataFrame:
    """[CLS] ids [SEP], truncated to ``max_len`` (keeping [SEP]) and padded, with a mask.

    Each text is segmented where it lies; nothing is shuffled.
    """
    segment = _segmenter(docs.sparkSession, vocab).asNondeterministic()  # else repeated for each use
    docs_ids = docs.select(id_col, segment(pre_tokens(F.col(text_col))).alias("_body"))
    full = F.concat(F.array(F.lit(CLS)), F.col("_body"), F.array(F.lit(SEP)))
    n = F.size("_full")
    cut = F.when(n > max_len, F.concat(F.slice("_full", 1, max_len - 1), F.array(F.lit(SEP)))) \
           .otherwise(F.col("_full"))
    kept = F.size("_cut")
    pad = F.array_repeat(F.lit(PAD), F.lit(max_len) - kept)
    mask = F.concat(F.array_repeat(F.lit(1), kept), F.array_repeat(F.lit(0), F.lit(max_len) - kept))
    return (docs_ids.withColumn("_full", full).withColumn("_cut", cut)
            .select(id_col, F.concat("_cut", pad).alias("input_ids"),
                    mask.alias("attention_mask"), n.cast("int").alias("n_tokens")))


def decode(encoded: DataFrame, vocab: DataFrame, id_col: str, ids_col: str = "input_ids") -> DataFrame:
    """Ids back to text: drop [PAD]/[CLS]/[SEP], join tokens by spaces, glue '##' pieces.

    Each id list is decoded where it lies; nothing is shuffled. Ids that the vocabulary lacks
    are passed over, and a missing list gives an empty text.
    """
    spark = encoded.sparkSession
    tokens = {i: t for t, i in _entries(vocab).items() if i not in (PAD, CLS, SEP)}
    shared = spark.sparkContext.broadcast(tokens)

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        known = shared.value
        return pa.array([" ".join(known[i] for i in ids or () if i in known).replace(" " + CONTINUATION, "")
                         for ids in lists.to_pylist()], pa.string())

    return encoded.select(id_col, text_of(ids_col).alias("decoded"))
