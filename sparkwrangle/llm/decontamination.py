"""Finds documents that hold benchmark passages, also with other numbers, names or units.

Texts are put into a template form first: numbers, names and units of measure become
typed slots, all else is lower-case words without punctuation. Windows of the template
are hash-joined with those of the benchmark. Where a passage was taken over with new
values, each old value must have become the same new one; windows where it became another
one don't count. A copy in other letter case is found by a second form without name slots.
Windows of few plain words are compared with their values, and items shorter than a window
as whole sentences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.llm.arrays import blocks, gather, key_windows, span_keys
from sparkwrangle.llm.storage import stored
from sparkwrangle.session import ship_package
from sparkwrangle.sources.tables import read_table

WINDOW = 8
#: A window with fewer plain words than this says too little without its values.
PLAIN_WORDS = 5
#: Lengths of items that are compared whole. One or two words are no passage.
SHORT = range(3, WINDOW)
UNITS = ("mm cm m km in ft yd mi mile miles inch inches foot feet yard yards meter meters metre metres kilometer "
         "kilometers kilometre kilometres g kg mg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces "
         "ton tons s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
         "l ml liter liters litre litres gallon gallons cent cents dollar dollars euro euros usd eur percent degree "
         "degrees celsius fahrenheit mph kmh volt volts watt watts").split()

_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_WORD = _DIGIT | _UPPER | np.isin(np.arange(256), np.arange(97, 123)) | (np.arange(256) >= 128)
_STOP = np.isin(np.arange(256), [ord(c) for c in ".!?:;\n\"|"])
_SLOTS = {"number": np.uint64(11), "name": np.uint64(13), "unit": np.uint64(17)}
#: Bits of the filter that spares most document windows the join, a power of two. Its size is fixed.
FILTER_BITS = 1 << 24


def _folded(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case codes of the bytes (ASCII and Latin-1 letters), and which bytes were capitals."""
    accented = np.append(False, data[:-1] == 0xC3) & (data >= 0x80) & (data <= 0x9E) & (data != 0x97)
    capital = _UPPER[data] | accented
    return data.astype(np.uint64) + capital * np.uint64(32) + np.uint64(1), capital


def _unit_keys() -> np.ndarray:
    text = " ".join(UNITS).encode()
    data = np.frombuffer(text, np.uint8)
    codes, _ = _folded(data)
    inside = _WORD[data]
    return span_keys(codes * inside, np.flatnonzero(inside & ~np.append(False, inside[:-1])))


def templates(texts: list) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Template keys of all texts in a row, the keys of what fills the slots (0: a plain word), each text's bounds,
    and which words open a sentence.

    There are two forms: one with slots for names, and one where names are words like all
    others, which is the same for every letter case.

    Words are runs of letters and digits. Neighbouring numbers are one slot, and so are
    neighbouring names. A capital makes a name only inside a sentence and before small letters.
    """
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    offset = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])]).astype(np.int64)
    codes, capital = _folded(data)
    inside = _WORD[data]
    start = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    key = span_keys(codes * inside, start)
    if not len(key):
        yield from [(key, key, np.zeros(len(offset), np.int64), np.zeros(0, bool))] * 2
        return
    stops = np.cumsum(_STOP[data])[start]
    opens = np.append(True, stops[1:] != stops[:-1])
    number = _DIGIT[data[start]]
    first = capital[start] | ((data[start] == 0xC3) & capital[np.minimum(start + 1, len(data) - 1)])
    second = start + np.where(data[start] == 0xC3, 2, 1)
    unit = np.append(False, number[:-1]) & ~number & np.isin(key, _UNIT_KEYS)
    capitalised = first & ~number & ~opens & ~capital[np.minimum(second, len(data) - 1)] & ~unit
    for name in (capitalised, np.zeros_like(capitalised)):
        inner = np.append(False, (number[1:] & number[:-1]) | (name[1:] & name[:-1])) & ~opens
        heads = np.flatnonzero(~inner)
        filling = np.add.reduceat(np.where(number | name | unit, key, np.uint64(0)), heads)
        keys = np.where(number, _SLOTS["number"], np.where(name, _SLOTS["name"], np.where(unit, _SLOTS["unit"], key)))
        yield keys[heads], filling, np.searchsorted(start[heads], offset), opens[heads]


_UNIT_KEYS = _unit_keys()


def _sentences(words: np.ndarray, first: np.ndarray, opens: np.ndarray, whole: bool) -> Iterator[tuple]:
    """Text, first word and hash of the runs of whole sentences shorter than a window, or of texts as short."""
    opens = np.append(opens, True)
    begins = np.flatnonzero(opens[:-1])
    owner = np.searchsorted(first, begins, "right") - 1
    for length in SHORT:
        end = begins + length
        fits = end <= first[owner + 1]
        fits[fits] = opens[end[fits]]
        if whole:
            fits &= (begins == first[owner]) & (end == first[owner + 1])
        at = begins[fits]
        yield owner[fits], at - first[owner[fits]], key_windows(
            words[(at[:, None] + np.arange(length)).ravel()], np.arange(len(at) + 1) * length, length)[0] ^ np.uint64(length)


def template_windows(texts: list, whole: bool = False) -> Iterator[tuple]:
    """Blocks of (form, text number, place, hash, place of the slot fillings, fillings); without fillings none count.

    Forms 0 and 1 are windows with and without name slots that have enough plain words. The
    other windows are form 2 and hashed with their values. Form 3 are short runs of whole
    sentences; with ``whole``, only those that are all of a text.
    """
    for a, b in blocks(texts):
        for form, (keys, filling, first, opens) in enumerate(templates(texts[a:b])):
            hashes, bounds = key_windows(keys, first, WINDOW)
            owner = np.repeat(np.arange(b - a), np.diff(bounds))
            place = np.arange(len(hashes)) - bounds[owner]
            at = first[owner] + place
            slots = np.append(0, np.cumsum(filling != 0))
            plain = slots[at + WINDOW] - slots[at] <= WINDOW - PLAIN_WORDS
            telling = np.flatnonzero(plain)
            yield form, owner[telling] + a, place[telling], hashes[telling], at[telling], filling
            if form == 1:
                words = np.where(filling != 0, filling, keys)
                if len(telling) < len(plain):
                    rest = np.flatnonzero(~plain)
                    exact = key_windows(words[(at[rest, None] + np.arange(WINDOW)).ravel()],
                                        np.arange(len(rest) + 1) * WINDOW, WINDOW)[0]
                    yield 2, owner[rest] + a, place[rest], exact, at[rest], None
                for texts_of, begin, exact in _sentences(words, first, opens, whole):
                    yield 3, texts_of + a, begin, exact, begin, None


_WINDOW_TYPE = "form int, place int, window long, slots array<long>"


def _rows(form, place, hashes, at, filling) -> tuple[pa.Array, ...]:
    """Windows as columns; slots are the fillings, 0 for plain words, and empty where there is none."""
    if filling is None:
        span = np.zeros((len(at), WINDOW), np.uint64)
    else:
        span = gather(filling, at, np.full(len(at), WINDOW)).reshape(-1, WINDOW)
    has = (span != 0).any(axis=1)
    ends = np.concatenate([[0], np.cumsum(np.where(has, WINDOW, 0))]).astype(np.int32)
    return (pa.array(np.full(len(at), form, np.int32)), pa.array(place.astype(np.int32)), pa.array(hashes.view(np.int64)),
            pa.ListArray.from_arrays(ends, span[has].ravel().view(np.int64)))


def windows_of(df: DataFrame, id_column: str, text: str = "text", only: bytes | None = None,
               whole: bool = False) -> DataFrame:
    """Template windows of whole texts: id, form, place, window, slots. ``only`` is a bit filter of wanted hashes.

    Of short runs of sentences, ``whole`` takes those that are all of a text.
    """
    ship_package(df.sparkSession)
    wanted = df.sparkSession.sparkContext.broadcast(only)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(wanted.value, np.uint8) if wanted.value is not None else None
        for batch in batches:
            ids = batch.column(0)
            for form, owner, place, hashes, at, filling in template_windows(batch.column(1).to_pylist(), whole):
                if bits is not None:
                    bit = (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                    hit = np.flatnonzero(bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
                    owner, place, hashes, at = owner[hit], place[hit], hashes[hit], at[hit]
                columns = _rows(form, place, hashes, at, filling)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(owner)), *columns],
                                                 ["id", "form", "place", "window", "slots"])

    kind = df.schema[id_column].dataType.simpleString()
    return df.select(id_column, text).mapInArrow(cut, f"id {kind}, {_WINDOW_TYPE}")


def _filter_of(windows: DataFrame) -> bytes:
    """A bit for each window hash. At most ``FILTER_BITS`` bits reach the driver, whatever the benchmark's size."""
    bit = F.col("window").bitwiseAND(F.lit(FILTER_BITS - 1))
    parts = (windows.select(bit.alias("bit")).groupBy(F.expr("bit div 32768").alias("part"))
             .agg(F.bitmap_construct_agg(F.col("bit") % 32768).alias("bits")).collect())
    out = bytearray(FILTER_BITS // 8)
    for part in parts:
        out[part.part * 4096:part.part * 4096 + len(part.bits)] = part.bits
    return bytes(out)


def _consistent(copies: DataFrame) -> DataFrame:
    """Keep the windows whose old values all became what the same old value became most often."""
    copies = copies.withColumn("pairs", F.flatten("windows.values")).withColumn("values", F.array_distinct("pairs"))
    # For each pair, how often it stands in the windows; unchanged values win a tie.
    ranked = F.transform("values", lambda p: F.struct(
        p.old.alias("old"), F.size(F.filter("pairs", lambda q: q == p)).alias("n"), (p.old == p.new).alias("same"), p.new.alias("new")))
    usual = F.filter("ranked", lambda p: ~F.exists("ranked", lambda q: (q.old == p.old) & (q > p)))
    kept = F.filter("windows", lambda w: F.forall(w["values"], lambda p: F.array_contains("usual", p)))
    return (copies.withColumn("ranked", F.when(F.size("values") > F.size(F.array_distinct("values.old")), ranked))
            .withColumn("usual", F.transform(usual, lambda p: F.struct(p.old.alias("old"), p.new.alias("new"))))
            .withColumn("windows", F.when(F.col("usual").isNull(), F.col("windows")).otherwise(kept))
            .drop("pairs", "values", "ranked", "usual"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                    text: str = "text", min_share: float = 0.5, min_run: int = 13) -> DataFrame:
    """Pairs of document and benchmark item where the document holds the item's passage or a long part of it.

    Returns ``doc_id, item_id, share, verbatim``: the share of the item's windows found with
    consistent slot values, and whether all those values are the benchmark's own. A pair needs
    at least ``min_share`` of the windows, or ``min_run`` template words in a row. Items of three
    to seven words count where they stand word for word as whole sentences. Items of one or two
    words, null or empty texts and empty tables give no pairs. Repeated rows give one pair.
    """
    items = stored(windows_of(benchmark, item_id, text, whole=True).distinct(), "benchmark_windows")
    # Windows compared with their values are part of all windows without name slots.
    part_of = F.when(F.col("form") == 1, F.array(F.lit(1), F.lit(2))).otherwise(F.array("form"))
    sizes = items.select("id", "place", F.explode(part_of).alias("of")).groupBy("id", "of").agg(F.count_distinct("place").alias("n"))
    found = windows_of(docs, doc_id, text, _filter_of(items)).alias("d").join(
        items.alias("b"), (F.col("d.window") == F.col("b.window")) & (F.col("d.form") == F.col("b.form")))
    values = F.filter(F.arrays_zip(F.col("b.slots").alias("old"), F.col("d.slots").alias("new")), lambda x: x.old != 0)
    # Windows of one copy of a passage lie at the same distance from the benchmark's windows.
    copies = _consistent(found.select(
        F.col("d.id").alias("doc"), F.col("b.id").alias("item"), "b.form", (F.col("d.place") - F.col("b.place")).alias("shift"),
        F.struct(F.col("b.place").alias("place"), values.alias("values")).alias("window"))
        .groupBy("doc", "item", "form", "shift").agg(F.collect_set("window").alias("windows")))
    copies = copies.withColumn("places", F.sort_array(F.array_distinct("windows.place")))
    more = max(min_run - WINDOW, 0)
    in_a_row = F.transform("places", lambda p, i: F.coalesce(F.get("places", i + more) == p + more, F.lit(False)))
    own = F.forall(F.flatten("windows.values"), lambda x: x.old == x.new)
    return (copies.withColumns({"own": own, "in_a_row": F.array_contains(in_a_row, True)})
            .groupBy("doc", "item", "form")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
                 F.min("own").alias("verbatim"), F.max("in_a_row").alias("run"))
            .join(sizes, (F.col("item") == F.col("id")) & (F.col("form") == F.col("of")))
            .withColumn("share", F.col("found") / F.col("n"))
            .where((F.col("share") >= min_share) | F.col("run"))
            .groupBy("doc", "item").agg(F.max(F.struct("share", "verbatim")).alias("best"))
            .select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), "best.share", "best.verbatim"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop every document that holds a benchmark passage; all others stay as they are."""
    leaks = benchmark_leaks(docs, benchmark, doc_id, text=text).select(F.col(doc_id).alias("__leak")).distinct()
    leaks = stored(leaks, "benchmark_leaks")
    return docs.join(leaks, F.col(doc_id) == F.col("__leak"), "left_anti")


def document_benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage's item."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
