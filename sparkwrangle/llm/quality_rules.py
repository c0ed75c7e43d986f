"""Quality rules whose limits follow from the data of each language and source.

Each text is measured once. Quantile sketches of the measures are built per language and
source and merged per language, and a text fails where a measure lies far outside the
middle half of its group. Small groups use their language's limits.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.llm.arrays import blocks, split_words, sums
from sparkwrangle.llm.storage import stored
from sparkwrangle.session import ship_package
from sparkwrangle.sources.tables import read_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_WHITE = " \t\n\r\x0b\x0c"

#: Measure: (least distance between quartiles to reckon with, whether low values fail too).
MEASURES = {"symbols": (0.05, False), "dup_lines": (0.1, False), "repeats": (0.05, False), "word_length": (0.5, True)}


def text_counts(texts: list) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and words in repeated three-word windows."""
    out = {name: np.zeros(len(texts), np.int64) for name in COUNTS}
    for a, b in blocks(texts):
        words = split_words(texts[a:b])
        out["n_words"][a:b] = np.diff(words.first)
        visible = (words.data > 32) | (words.data < 9) | (words.data > 13) & (words.data < 32)
        out["word_chars"][a:b] = sums(visible & ((words.data & 0xC0) != 0x80), words.offset)
        out["n_symbols"][a:b] = sums(_SYMBOLS[words.data], words.offset)
        keys, bounds = words.windows(3)
        owner = np.repeat(np.arange(b - a), np.diff(bounds))
        _, back, n = np.unique(keys + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15),
                               return_inverse=True, return_counts=True)
        repeated = np.flatnonzero(n[back] > 1)
        at = words.first[owner[repeated]] + repeated - bounds[owner[repeated]]
        inside = np.zeros(len(words.key), bool)
        for k in range(3):
            inside[at + k] = True
        out["n_repeat_words"][a:b] = sums(inside, words.first)
    for i, text in enumerate(texts):
        lines = [x for x in (text or "").split("\n") if x.strip(_WHITE)]
        out["n_dup_lines"][i] = len(lines) - len(set(lines))
    return out


def with_text_counts(df: DataFrame, text: str = "text", to: str = "counts") -> DataFrame:
    """Add a struct of the counts of each whole text; a null text has none of anything."""
    ship_package(df.sparkSession)

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS))
    def measure(texts: pa.Array) -> pa.Array:
        counts = text_counts(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(counts[c]) for c in COUNTS], COUNTS)

    return df.withColumn(to, measure(F.col(text)))


def _measures(counts: str) -> dict[str, Column]:
    words = F.greatest(F.col(f"{counts}.n_words"), F.lit(1))
    return {"symbols": F.col(f"{counts}.n_symbols") / words, "dup_lines": F.col(f"{counts}.n_dup_lines") / words * 10,
            "repeats": F.col(f"{counts}.n_repeat_words") / words, "word_length": F.col(f"{counts}.word_chars") / words}


def adaptive_limits(measured: DataFrame, groups: list[str], spread: float = 3.0, min_rows: int = 200) -> DataFrame:
    """Lowest and highest value allowed of each measure, per group of rows.

    ``measured`` has the columns of ``groups``, most general first, and one for each measure.
    Sketches of a group with fewer than ``min_rows`` rows give way to those merged over its
    first group column. The limits are the quartiles moved out by ``spread`` times their
    distance.
    """
    sketches = measured.groupBy(*groups).agg(
        F.count("*").alias("rows"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    sketches = stored(sketches, "quality_sketches")
    broad = sketches.groupBy(F.col(groups[0]).alias("__broad")).agg(
        *[F.kll_merge_agg_double(m).alias(f"__{m}") for m in MEASURES])
    both = sketches.join(broad, F.col(groups[0]).eqNullSafe(F.col("__broad")))
    limits = []
    for m, (least, two_sided) in MEASURES.items():
        sketch = F.when(F.col("rows") >= min_rows, F.col(m)).otherwise(F.col(f"__{m}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = spread * F.greatest(high - low, F.lit(least))
        limits.append(F.struct((low - reach if two_sided else F.lit(float("-inf"))).alias("low"),
                               (high + reach).alias("high")).alias(m))
    return both.select(*groups, *limits)


def judged(df: DataFrame, groups: tuple[str, ...] = ("lang", "source"), text: str = "text",
           spread: float = 3.0, min_rows: int = 200, keep: list[str] | None = None) -> DataFrame:
    """Measure every text and say whether it passes: adds ``counts``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under 50 words and those where over half of the words lie in
    repeated three-word windows; the limits are learnt from the others. Null languages and
    sources are groups of their own. ``keep`` lists the columns to carry along (default: all but the text).
    """
    keep = keep or [c for c in df.columns if c != text]
    counted = with_text_counts(df.select(*{*keep, *groups, text}), text, "counts")
    names = [f"__group{i}" for i in range(len(groups))]
    counted = stored(counted.select(*[c for c in keep if c != "counts"], "counts",
                                    *[F.col(g).alias(n) for g, n in zip(groups, names)]), "quality_counts")
    n_words, repeats = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    failed = (n_words < 50) | (100 * repeats > 50 * n_words)
    measures = _measures("counts")
    learnt = counted.where(~failed).select(*names, *[c.alias(m) for m, c in measures.items()])
    limits = stored(adaptive_limits(learnt, names, spread, min_rows), "quality_limits")
    limits = limits.select(F.struct(*limits.columns).alias("__limits"))
    same = [counted[n].eqNullSafe(F.col(f"__limits.{n}")) for n in names]
    inside = [c.between(F.col(f"__limits.{m}.low"), F.col(f"__limits.{m}.high")) for m, c in measures.items()]
    passes = ~failed & F.coalesce(reduce(and_, inside), F.lit(True))
    return (counted.join(limits, reduce(and_, same), "left")
            .withColumns({"base_failed": failed, "kept": passes})
            .drop("__limits", *names))


def document_quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it passes the rules of its language and source."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    return judged(documents, keep=["doc_id"]).select("doc_id", *[f"counts.{c}" for c in COUNTS], "base_failed", "kept")
