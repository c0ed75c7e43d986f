"""Allows or blocks web addresses: by rules, else by the words in host and path.

Host names often join words without a mark. A Viterbi search splits them into the most
probable words under unigram frequencies counted over all addresses. Multinomial naive
Bayes then scores the words. It learns from the addresses themselves: sites whose words
include one from a list of unwanted topics are its examples of bad sites. Counts live in
tables of fixed size under hashes of the words, so models stay small at any scale.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.llm.storage import stored
from sparkwrangle.session import ship_package
from sparkwrangle.sources.tables import read_table

#: Host and path prefix, and what happens to addresses below it; the longest fitting rule counts.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
UNWANTED = ("adult bets betting casino escort gambling jackpot malware phishing pills poker porn sex slots spam torrent "
            "viagra warez xxx ads").split()
#: Words of site names to start the frequencies from.
COMMON = ("about art best blog book buy car cheap city club data day deals design fan farm food forum free game games girls "
          "guide health help home hot house info job life live media money music net new news now online page phone photo "
          "play pro review school science shop site sport star store team tech the time tips top track travel video web "
          "win wiki world").split()
TABLE = 1 << 18
LONGEST_WORD = 24
SMOOTHING = 20


def split_url(url: str) -> tuple[Column, Column]:
    """Lower-case host and path; both empty without ``://``."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(after, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is this one or a parent domain and whose path begins this path, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def _slot(word: str) -> int:
    return zlib.crc32(word.encode()) % TABLE


@lru_cache(1 << 17)
def _segment(word: str, costs: Costs) -> tuple[str, ...]:
    """The cheapest split of a run of letters."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        best.append(min((best[start][0] + costs.of(word[start:end]), start)
                        for start in range(max(0, end - LONGEST_WORD), end)))
    out, end = [], len(word)
    while end:
        start = best[end][1]
        out.append(word[start:end])
        end = start
    return tuple(reversed(out))


class Costs:
    """Minus log frequency of words; an unseen word costs more with every letter."""

    def __init__(self, counts: np.ndarray):
        self.total = float(counts.sum()) + 1
        self.counts = counts

    def of(self, word: str) -> float:
        n = self.counts[_slot(word)] if len(word) > 1 else 0
        return float(np.log(self.total / n)) if n else float(np.log(self.total)) + 2.5 * len(word)


def _table(words: DataFrame, weight: str) -> np.ndarray:
    """Sum a weight by word slot. At most ``TABLE`` rows reach the driver."""
    slots = words.groupBy((F.crc32(F.col("word").cast("binary")) % TABLE).alias("slot")).agg(F.sum(weight).alias("n"))
    rows = slots.toArrow()
    out = np.zeros(TABLE)
    out[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return out


def word_costs(sites: DataFrame) -> Costs:
    """Frequencies of the words that marks set apart in ``host`` and ``path``, each once a site.

    A run of letters that fewer than three sites use may be a joined name, and is no word.
    """
    words = sites.select("host", F.explode(F.split(F.lower(F.concat_ws("/", "host", "path")), "[^a-z]+")).alias("word"))
    words = words.where(F.length("word").between(2, LONGEST_WORD)).distinct()
    counts = _table(words.groupBy("word").agg(F.count("*").alias("n")).where("n >= 3"), "n")
    for word in [*UNWANTED, *COMMON]:
        counts[_slot(word)] += 5
    return Costs(counts)


def with_words(df: DataFrame, costs: Costs, to: str = "words") -> DataFrame:
    """Add the words of ``host`` and ``path``."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(costs)

    @F.arrow_udf("array<string>")
    def segment(addresses: pa.Array) -> pa.Array:
        return pa.array([[w for run in re.findall("[a-z]+", a.lower()) for w in _segment(run, shared.value)]
                         for a in addresses.to_pylist()], pa.list_(pa.string()))

    return df.withColumn(to, segment(F.concat_ws("/", "host", "path")))


def bad_word_scores(sites: DataFrame) -> np.ndarray:
    """Naive Bayes log odds of a bad site for each word slot, from the words of each site.

    A site is an example of a bad one if an unwanted word is among its words. Either kind
    counts as equally likely beforehand, however few bad sites there are.
    """
    bad = F.max(F.arrays_overlap("words", F.array(*map(F.lit, UNWANTED))).cast("int"))
    hosts = sites.groupBy("host").agg(bad.alias("bad"))
    words = (sites.select(F.col("host").alias("site"), F.explode("words").alias("word")).distinct()
             .join(hosts, F.col("site") == F.col("host")).withColumn("good", 1 - F.col("bad")))
    words = stored(words.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")), "url_words")
    counts = {k: _table(words, k) for k in ("bad", "good")}
    both = counts["bad"] + counts["good"] + 0.5
    usual, totals = both / both.sum(), {k: c.sum() for k, c in counts.items()}
    for word in UNWANTED:  # known to be bad before any site shows it
        counts["bad"][_slot(word)] += 3
    # With few bad sites, words lean on how common they are everywhere.
    share = {k: np.log((c + SMOOTHING * usual) / (totals[k] + SMOOTHING)) for k, c in counts.items()}
    return share["bad"] - share["good"]


def judged_urls(df: DataFrame, rules: dict[str, str] | None = None, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``bad_odds`` and ``verdict``: allow or block.

    An address without ``://``, or a null one, has empty host and path, no rule and no words;
    it is allowed. Columns of these names are replaced; repeated rows and all others stay.
    """
    rules = RULES if rules is None else rules
    host, path = split_url(url)
    df = df.withColumns({"host": host, "path": path})
    df = df.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    sites = df.select("host", "path").where("host != ''").distinct()
    costs = word_costs(sites)
    scores = bad_word_scores(stored(with_words(sites, costs), "segmented_urls"))
    shared = df.sparkSession.sparkContext.broadcast(scores)

    @F.arrow_udf("double")
    def odds(lists: pa.Array) -> pa.Array:
        return pa.array([sum(shared.value[_slot(w)] for w in set(words)) if words else -np.inf
                         for words in lists.to_pylist()], pa.float64())

    scored = with_words(df, costs, "__words").withColumn("bad_odds", odds("__words")).drop("__words")
    by_rule = F.element_at(F.create_map(*[F.lit(x) for item in rules.items() for x in item]), F.col("rule")) if rules else F.lit(None)
    return scored.withColumn("verdict", F.coalesce(by_rule, F.when(F.col("bad_odds") > 0, "block").otherwise("allow")))


def page_url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the address of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judged_urls(pages).select("page_id", "host", "path", "rule", "verdict", "bad_odds")
