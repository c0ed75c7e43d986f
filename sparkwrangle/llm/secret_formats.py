"""Secrets in texts: known patterns, and strings that look like the credentials found by them.

Strings that a keyword or a fixed form gives away are labelled credentials. Their prefix
tree, with a count at each state, is reduced by joining states whose futures don't differ
more than chance allows. What is left is a probabilistic automaton for each kind of
credential, and one for ordinary long strings of the corpus. Every other long string is
then scored by how much likelier it is as a credential than as an ordinary string.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.llm.storage import stored
from sparkwrangle.session import ship_package
from sparkwrangle.sources.tables import read_table

KINDS = ("assign", "access", "hex")
#: Kind of the strings that the automata add, and of those that teach what ordinary strings look like.
FORMAT, ORDINARY = "format", "ordinary"
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
_LONG = re.compile("[A-Za-z0-9+/_.=-]{16,}")
_SIGNS = 67
EXAMPLES = 1000
EXAMPLE_CHARS = 200


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Start, place of the kind in ``KINDS``, end and credential of every match, in order."""
    found = [(m.start(), 0, m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    for kind, pattern in ((1, _ACCESS), (2, _HEX)):
        found += [(m.start(), kind, m.end(), m[0]) for m in pattern.finditer(text)]
    return sorted(found)


def other_strings(text: str, found: list[tuple[int, int, int, str]]) -> list[tuple[int, int, str]]:
    """Start, end and content of the long strings that touch no match."""
    out, k, reach = [], 0, 0
    for m in _LONG.finditer(text):
        while k < len(found) and found[k][0] < m.end():
            reach = max(reach, found[k][2])
            k += 1
        if reach <= m.start():
            out.append((*m.span(), m[0]))
    return out


class Automaton:
    """States with counted arcs, learnt from example strings."""

    def __init__(self, examples: list[str], confidence: float = 0.05, enough: int = 12):
        self.visits, self.ends, self.arcs = [0], [0], [{}]
        self.lengths = Counter(map(len, examples))
        self._slack = math.sqrt(0.5 * math.log(2 / confidence))
        self._enough = enough
        for example in examples:
            self._add(example)
        self._join_states()

    def _add(self, example: str) -> None:
        state = 0
        self.visits[0] += 1
        for sign in example:
            arc = self.arcs[state].get(sign)
            if arc is None:
                arc = self.arcs[state][sign] = [len(self.visits), 0]
                self.visits.append(0)
                self.ends.append(0)
                self.arcs.append({})
            arc[1] += 1
            state = arc[0]
            self.visits[state] += 1
        self.ends[state] += 1

    def _differ(self, n: int, of: int, m: int, out_of: int) -> bool:
        return abs(n / of - m / out_of) > self._slack * (of**-0.5 + out_of**-0.5)

    def _alike(self, one: int, two: int) -> bool:
        """Whether the futures of two states agree; states seen too rarely agree with all."""
        pairs = [(one, two)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            if n < self._enough or m < self._enough:
                continue
            if self._differ(self.ends[a], n, self.ends[b], m):
                return False
            for sign in self.arcs[a].keys() | self.arcs[b].keys():
                to_a, to_b = self.arcs[a].get(sign, (0, 0)), self.arcs[b].get(sign, (0, 0))
                if self._differ(to_a[1], n, to_b[1], m):
                    return False
                if to_a[1] and to_b[1]:
                    pairs.append((to_a[0], to_b[0]))
        return True

    def _join(self, keep: int, gone: int) -> None:
        pairs = [(keep, gone)]
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for sign, (to, n) in self.arcs[b].items():
                if sign in self.arcs[a]:
                    self.arcs[a][sign][1] += n
                    pairs.append((self.arcs[a][sign][0], to))
                else:
                    self.arcs[a][sign] = [to, n]

    def _join_states(self) -> None:
        kept = [0]
        while True:
            ahead = [(-self.visits[arc[0]], state, sign) for state in kept for sign, arc in self.arcs[state].items() if arc[0] not in kept]
            if not ahead:
                break
            _, state, sign = min(ahead)
            new = self.arcs[state][sign][0]
            same = next((k for k in kept if self._alike(k, new)), None)
            if same is None:
                kept.append(new)
            else:
                self.arcs[state][sign][0] = same
                self._join(same, new)
        self.kept = kept

    def weights(self) -> Iterator[tuple[int, str, int, float]]:
        """State, sign, next state and log probability of each arc. State -1 holds the lengths, which
        joined states forget although most formats have a fixed one."""
        for length, n in {**self.lengths, "other": 0.5 / EXAMPLE_CHARS}.items():
            yield -1, str(length), -1, math.log(n) - math.log(self.lengths.total() + 1)
        for k, state in enumerate(self.kept):
            total = math.log(self.visits[state] + 1)
            yield k, "other", 0, math.log(0.5 / _SIGNS) - total
            for sign, (to, n) in self.arcs[state].items():
                yield k, sign, self.kept.index(to), math.log(n) - total


def log_probability(arcs: dict[tuple[int, str], tuple[int, float]], string: str, strict: bool = False) -> float:
    """``strict``: a string of another length, or one that leaves the automaton, has no chance instead of a small one."""
    total, state = 0.0, 0
    for at, sign in [(-1, str(len(string))), *((None, sign) for sign in string)]:
        arc = arcs.get((state if at is None else at, sign))
        if arc is None:
            if strict:
                return -math.inf
            arc = arcs[state if at is None else at, "other"]
        state = max(arc[0], 0)
        total += arc[1]
    return total


class Formats:
    """Automata of all kinds, and how many credentials there are for each ordinary string."""

    def __init__(self, rows: list, counts: dict[str, int]):
        self.arcs: dict[str, dict] = defaultdict(dict)
        for kind, state, sign, to, weight in rows:
            self.arcs[kind][state, sign] = to, weight
        known = sum(counts.get(kind, 0) for kind in KINDS)
        self.prior = math.log((known + 1) / (counts.get(ORDINARY, 0) + 1))

    def odds(self, string: str) -> float:
        """Logarithm of the odds that a string is a credential."""
        best = max([log_probability(arcs, string, strict=True) for kind, arcs in self.arcs.items() if kind != ORDINARY], default=-math.inf)
        if best == -math.inf:
            return best
        plain = log_probability(self.arcs[ORDINARY], string) if ORDINARY in self.arcs else -len(string) * math.log(_SIGNS)
        return best - plain + min(self.prior, 0)


def learn_formats(docs: DataFrame, text: str = "text", examples: int = EXAMPLES) -> Formats:
    """Infer the automata. All strings are counted; up to ``examples`` different ones of each kind,
    chosen by a hash and of at most 200 characters, teach its automaton."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(0).to_pylist():
                found = pattern_spans(value or "")
                rows += [(KINDS[kind], credential) for _, kind, _, credential in found]
                rows += [(ORDINARY, string) for *_, string in other_strings(value or "", found)]
            yield pa.record_batch({"kind": pa.array([k for k, _ in rows], pa.string()), "string": pa.array([s for _, s in rows], pa.string())})

    def infer(table: pa.Table) -> pa.Table:
        kind = table["kind"][0].as_py()
        rows = [(kind, *arc) for arc in Automaton(sorted(table["string"].to_pylist())).weights()]
        return pa.table(dict(zip(("kind", "state", "sign", "next", "weight"), map(pa.array, zip(*rows)))))

    strings = docs.select(text).mapInArrow(read, "kind string, string string")
    strings = stored(strings.groupBy("kind", "string").agg(F.count("*").alias("n")), "credentials")
    counts = {r.kind: r.n for r in strings.groupBy("kind").agg(F.sum("n").alias("n")).collect()}
    chosen = None
    for kind in counts:
        some = (strings.where((F.col("kind") == kind) & (F.length("string") <= EXAMPLE_CHARS))
                .orderBy(F.xxhash64("string"), "string").limit(examples))
        chosen = some if chosen is None else chosen.union(some)
    if chosen is None:
        return Formats([], counts)
    arcs = chosen.groupBy("kind").applyInArrow(infer, "kind string, state long, sign string, next long, weight double")
    return Formats(arcs.collect(), counts)


def secrets(docs: DataFrame, least_odds: float = 1000.0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, found``: the secrets of every text as a list of ``kind, start, end``, in order.

    ``assign`` is a value of six or more characters after a word like password or token and a
    sign of assignment; ``access`` an access key, ``hex`` 24 or more hexadecimal digits.
    ``format`` marks other strings of 16 or more characters for which the odds of being a
    credential are at least ``least_odds`` to one. Places count code points; the end is exclusive.

    Null and empty texts have no secrets. Repeated rows and null ids stay. Without any labelled
    credential nothing is learnt, and only patterns count.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    formats = spark.sparkContext.broadcast(learn_formats(docs))
    least = math.log(least_odds)

    @F.arrow_udf("array<struct<kind string, start int, end int>>")
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts.to_pylist():
            found = pattern_spans(value or "")
            more = [(start, len(KINDS), end, "") for start, end, string in other_strings(value or "", found)
                    if formats.value.odds(string) >= least]
            names = (*KINDS, FORMAT)
            out.append([{"kind": names[kind], "start": start, "end": end} for start, kind, end, _ in sorted(found + more)])
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return docs.select(F.col("id").alias(doc_id), scan("text").alias("found"))


def document_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern matches, and all spans as text."""
    def joined(found):
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *map(count, KINDS),
                        F.sha2(joined(F.filter("found", lambda s: s["kind"] != FORMAT)), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))
