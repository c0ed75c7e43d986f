"""Near-duplicate documents: Jaccard similarity of five-word shingles, found with MinHash bands.

Exact copies are put together first, and one of each group goes on. Its MinHash signature
is cut into bands. A band is as long as it can be while a pair at the wanted similarity
still shares one with the target probability. Documents that share a band anywhere form a
neighbourhood, inside which every pair is compared exactly, in blocks, so that a
neighbourhood of any size spreads over tasks and only links per document leave a task,
never pairs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.llm.arrays import blocks, key_windows, mix, split_words
from sparkwrangle.llm.components import connected_components
from sparkwrangle.llm.storage import stored
from sparkwrangle.session import ship_package
from sparkwrangle.sources.tables import read_table

SHINGLE_WORDS = 5
TREES = 16
LABEL_LENGTH = 10
BLOCK_ROWS = 400


def match_depth(similarity: float, recall: float, trees: int = TREES, longest: int = LABEL_LENGTH) -> int:
    """The longest prefix at which pairs of that similarity share a node in some tree often enough."""
    depth = longest
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def shingles(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's shingles, their bounds, and a hash of its words.

    Letter case doesn't count. A text of one to four words is one shingle.
    """
    words = split_words(texts, lower=True)
    n = np.diff(words.first)
    keys, bounds = key_windows(words.key, words.first, SHINGLE_WORDS)
    owner = words.owner()
    place = np.arange(len(words.key)) - words.first[owner]
    part = mix(words.key + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    total = np.concatenate([[np.uint64(0)], np.cumsum(part, dtype=np.uint64)])
    content = mix(total[words.first[1:]] - total[words.first[:-1]])
    short = np.flatnonzero((n > 0) & (n < SHINGLE_WORDS))
    if len(short):
        keys = np.insert(keys, bounds[short], content[short])
        size = np.diff(bounds)
        size[short] = 1
        bounds = np.concatenate([[0], np.cumsum(size)])
    return keys, bounds, content


@lru_cache(4)
def _multipliers(n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    return rng.integers(1, 2**32, n, np.uint32) | np.uint32(1), rng.integers(0, 2**32, n, np.uint32)


def tree_nodes(keys: np.ndarray, bounds: np.ndarray, depth: int) -> np.ndarray:
    """The node of each non-empty text in every tree: a hash of the first ``depth`` MinHash values of its label."""
    start = bounds[:-1][np.diff(bounds) > 0]
    nodes = np.zeros((len(start), TREES), np.uint64)
    if not len(start):
        return nodes
    low, high = keys.astype(np.uint32), (keys >> np.uint64(32)).astype(np.uint32)
    times, plus = _multipliers(TREES * LABEL_LENGTH)
    for tree in range(TREES):
        for level in range(depth):
            k = tree * LABEL_LENGTH + level
            least = np.minimum.reduceat((low ^ plus[k]) * times[k] + high, start)
            nodes[:, tree] = mix(nodes[:, tree] + least + np.uint64(level + 1))
    return nodes


def _signatures(docs: DataFrame, text: str, depth: int) -> DataFrame:
    """``id, content, nodes`` of every text with a word."""

    @F.arrow_udf("content long, nodes array<long>")
    def sign(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        contents, nodes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for a, b in blocks(texts):
            keys, bounds, content = shingles(texts[a:b])
            contents.append(content)
            nodes.append(tree_nodes(keys, bounds, depth).ravel())
            counts.append(np.where(np.diff(bounds) > 0, TREES, 0))
        ends = np.append(0, np.cumsum(np.concatenate(counts))).astype(np.int32)
        lists = pa.ListArray.from_arrays(ends, np.concatenate(nodes).view(np.int64))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(contents).view(np.int64)), lists], ["content", "nodes"])

    return docs.select("id", sign(text).alias("s")).select("id", "s.*")


def _common(rows: list[np.ndarray], first: int) -> np.ndarray:
    """How many shingles each of the first rows shares with each row (all rows are sets)."""
    sizes = np.array(list(map(len, rows)))
    owner = np.repeat(np.arange(len(rows)), sizes)
    _, column, n = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    shared = n[column] > 1
    owner, column = owner[shared], (np.cumsum(n > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((first, len(rows)), np.float32)
    width = 4096
    total = int(column[-1]) + 1 if len(column) else 0
    cuts = np.searchsorted(column, np.arange(0, total + width, width))
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        part = np.zeros((len(rows), width), np.float32)
        part[owner[a:b], column[a:b] - k * width] = 1
        out += part[:first] @ part.T
    return out


def linked(sets: list[np.ndarray], first: int, similarity: float) -> np.ndarray:
    """Whether each of the first sets is at least so similar to each set."""
    size = np.array(list(map(len, sets)), np.float64)
    both = _common(sets, first).astype(np.float64)
    return both >= similarity * (size[:first, None] + size[None, :] - both) - 1e-9


def _least_reachable(links: np.ndarray, rows: int) -> np.ndarray:
    """For each row the least row number that a chain of links leads to."""
    root = np.arange(rows)
    first = len(links)
    far = np.int64(rows)
    while True:
        new = root.copy()
        new[:first] = np.minimum(new[:first], np.where(links, root[None, :], far).min(axis=1))
        new = np.minimum(new, np.where(links, root[:first, None], far).min(axis=0, initial=far))
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare_blocks(similarity: float):
    def compare(table: pa.Table) -> pa.Table:
        ids, at = np.unique(table["id"].to_numpy(), return_index=True)
        table = table.take(pa.array(at))
        side = table["block"].to_numpy()
        order = np.argsort(side, kind="stable")  # the lower block first; ids stay in order within it
        ids, side, copies = ids[order], side[order], table["copies"].to_numpy()[order]
        texts = table["text"].take(pa.array(order)).to_pylist()
        sets = []
        for a, b in blocks(texts):
            keys, bounds, _ = shingles(texts[a:b])
            sets += [np.unique(keys[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]
        pair = table["pair"][0].as_py()
        alone = pair["i"] == pair["j"]
        first = len(ids) if alone else int(np.searchsorted(side, pair["j"]))
        links = linked(sets, first, similarity)
        if alone:
            np.fill_diagonal(links, False)
        else:
            links[:, :first] = False  # compared in the block's own task
        count = np.zeros(len(ids), np.int64)
        count[:first] += links @ copies
        if not alone:
            count += copies[:first] @ links
        root = _least_reachable(links, len(ids))
        return pa.table({"id": ids, "root": ids[root], "links": count})

    return compare


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.99, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: its class of near duplicates and its number of links.

    Two documents are linked if their shingle sets have at least the given Jaccard similarity;
    ``n_links`` counts the other documents linked to this one, exact copies too. Documents
    joined by a chain of links share a class, named ``class_id`` after its least document id.
    Documents without a word have no links and a class of their own. Rows with the same
    (integer) id and text are copies; rows with a null id have a null class.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(_signatures(docs, "text", match_depth(similarity, recall)), "signatures")
    some = signed.where((F.size("nodes") > 0) & F.col("id").isNotNull())
    copies = stored(some.groupBy("content").agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                                                F.any_value("nodes").alias("nodes")), "distinct_texts")
    members = copies.select("id", F.posexplode("nodes").alias("tree", "node"))
    meeting = members.groupBy("tree", "node").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    near = connected_components(members.join(meeting, ["tree", "node"])
                                .select(F.col("id").alias("a"), F.col("least").alias("b")))
    near = stored(near.join(copies.select(F.col("id").alias("node"), "copies"), "node"), "neighbourhoods")
    links = stored(_verified(docs, near, similarity), "links")
    classes = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = (copies.select("content", "id", "copies").join(counts, "id", "left")
             .join(classes, F.col("id") == F.col("node"), "left")
             .select(F.col("content").alias("same"), F.coalesce("component", "id").alias("class_id"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    worded = F.when((F.size("nodes") > 0) & F.col("id").isNotNull(), F.col("content"))
    return (signed.select("id", worded.alias("content")).join(known, F.col("content") == F.col("same"), "left")
            .select(F.col("id").alias(doc_id), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def _verified(docs: DataFrame, near: DataFrame, similarity: float) -> DataFrame:
    """Exact links inside each neighbourhood, block against block: ``id, root, links``."""
    sizes = near.groupBy(F.col("component").alias("hood")).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = stored(near.join(sizes, F.col("component") == F.col("hood"))
                    .select("node", "hood", "blocks", "copies", block.alias("block")), "blocks")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                         lambda k: F.struct(F.least(k, "block").alias("i"), F.greatest(k, "block").alias("j")))
    return (docs.join(placed, F.col("id") == F.col("node"))
            .select("id", "text", "copies", "hood", "block", F.explode(others).alias("pair"))
            .groupBy("hood", "pair").applyInArrow(_compare_blocks(similarity), "id long, root long, links long"))


def without_near_duplicates(docs: DataFrame, similarity: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the document with the least id of each class of near duplicates.

    Of rows that share id and text one stays; rows without an id all stay.
    """
    found = near_duplicates(docs, similarity, doc_id=doc_id, text=text)
    rows = found.groupBy(doc_id).count().where("count > 1").select(F.col(doc_id).alias("__again"))
    extra = stored(found.where(F.col(doc_id) != F.col("class_id")).select(F.col(doc_id).alias("__extra")).distinct(), "extra_copies")
    once = docs.join(extra, F.col(doc_id) == F.col("__extra"), "left_anti")
    again = stored(rows, "repeated_ids")
    if again.isEmpty():
        return once
    same = F.col(doc_id) == F.col("__again")
    return once.join(again, same, "left_anti").union(once.join(again, same, "left_semi").dropDuplicates([doc_id, text]))


def document_near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates and the number of links of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
