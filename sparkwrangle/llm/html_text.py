"""Main text of web pages, without the parts that a site repeats on its pages.

Every page is cut into elements, and their subtrees are hashed, each from the hashes of its
parts. Spark counts the hashes per host, and subtrees that recur across many different pages
of a host are deleted as its template. Articles may share recipe steps or a standard text, so
a block inside an article must recur on far more pages than one outside, unless it is made of
links. Sites of a few pages show no template, so elements whose tag, role or class says that
they are no content are left out too.
"""

from __future__ import annotations

import html as entities
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable
from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.llm.page_copies import copy_groups, with_marks, with_page
from sparkwrangle.llm.storage import stored
from sparkwrangle.session import ship_package
from sparkwrangle.sources.tables import read_table

_RAW = "script|style|title|textarea|noscript|template|iframe|xmp"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?>\"[^\"]*\"|'[^']*'|[^\"'>])*+)>"
    r"|</?[a-z][^>]*(?:>|\Z)|<[!?/][^>]*>", re.S | re.I)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark picture q ruby s samp small span "
              "strike strong sub sup time tt u var wbr".split())
#: An opening tag ends an open element of these kinds.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_ENDS_P = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
              "main menu nav ol p pre section table ul".split())
_NO_CONTENT = set("nav footer aside form button select menu dialog svg canvas object video audio head".split())
_NO_CONTENT_ROLES = set("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar".split())
_NO_CONTENT_NAMES = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                        "cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice pager "
                        "pagination popup promo promotion recommended related replies share sharing sidebar signup social "
                        "sponsor sponsored subscribe toolbar widget".split())
#: Words that may stand beside those in a name: "comment-list" holds comments, "comment-on-method" is a heading's anchor.
_BOX_NAMES = set("area article articles bar block body bottom box btn button buttons center column container content desktop "
                 "form global group holder icons inner item items left link links list main message mobile module outer page "
                 "panel post posts primary right row secondary section site slot sticky text thread top unit wrap "
                 "wrapper".split()) | _NO_CONTENT_NAMES
#: Elements that a site may insert into its articles.
_INSERTS = set("details div dl figure ol p section table ul".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
#: An article holds at least this share of the page's text, else it is a teaser or a comment.
_ARTICLE_SHARE = 0.2


class Element:
    __slots__ = ("name", "no_content", "is_main", "in_article", "start", "end", "parts", "key")

    def __init__(self, name: str, attributes: str, parent: Element | None, start: int):
        marks = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
        self.name, self.start, self.end = name, start, start
        self.is_main = name == "main" or marks.get("role") == "main"
        self.in_article = parent is not None and (parent.in_article or parent.name == "article" or parent.is_main)
        self.no_content = _no_content(self, marks)
        self.parts: list[str] = []  # texts and hashes of what it holds
        self.key = 0


class Page:
    """A page's text runs in order, and the run range of every element."""

    def __init__(self, html: str):
        self.runs: list[str] = []
        self.elements: list[Element] = []
        stack: list[Element] = []
        names: Counter[str] = Counter()

        def close(name: str | None) -> None:
            while stack:
                last = stack.pop()
                names[last.name] -= 1
                last.end = len(self.runs)
                if last.parts:
                    digest = blake2b("\n".join([last.name, *last.parts]).encode("utf-8", "replace"), digest_size=8).digest()
                    last.key, last.parts = int.from_bytes(digest, "little", signed=True), []
                    if stack:
                        stack[-1].parts.append(f"<{last.key}")
                if last.name == name:
                    return

        def add(text: str) -> None:
            self.runs.append(entities.unescape(text))
            words = self.runs[-1].split()
            if words and stack:
                stack[-1].parts.append(" ".join(words))

        at = 0
        for m in _MARKUP.finditer(html):
            if m.start() > at:
                add(html[at:m.start()])
            at = m.end()
            if not m[3]:
                continue
            name = m[3].lower()
            if name not in _INLINE:
                self.runs.append(" ")
            if m[2]:
                if names[name]:
                    close(name)
            elif name not in _VOID:
                if name in _ENDS_P and names["p"]:
                    close("p")
                elif name in _ENDS and stack and stack[-1].name in _ENDS[name]:
                    close(stack[-1].name)
                stack.append(Element(name, m[4], stack[-1] if stack else None, len(self.runs)))
                names[name] += 1
                self.elements.append(stack[-1])
        if at < len(html):
            add(html[at:])
        close(None)
        self.sizes = [len(run.strip()) for run in self.runs]
        self.gone = self._cover(self._without_content())
        self.roots = self._roots()
        self.inside = self._cover(self.roots)

    def _cover(self, elements: Iterable[Element]) -> list[bool]:
        """Which runs lie in any of the elements."""
        steps = [0] * (len(self.runs) + 1)
        for e in elements:
            steps[e.start] += 1
            steps[e.end] -= 1
        return [n > 0 for n in accumulate(steps)]

    def _without_content(self) -> list[Element]:
        size = list(accumulate(self.sizes, initial=0))
        mains, titles, articles = ([e.start for e in self.elements if wanted(e)] for wanted in (
            lambda e: e.is_main, lambda e: e.name == "h1", lambda e: e.name == "article"))

        def wraps_page(e: Element) -> bool:
            """A wrapper named after its menu or adverts may hold the whole page."""
            def holds(starts):
                return bisect_right(starts, e.start) < bisect_left(starts, e.end)

            most = 2 * (size[e.end] - size[e.start]) >= size[-1]
            return e.name not in _NO_CONTENT and (
                e.name in ("html", "body") or holds(mains) or most and (holds(titles) or not (mains or titles or articles)))

        return [e for e in self.elements if e.no_content and not wraps_page(e)]

    def _roots(self) -> list[Element]:
        """The articles, else the main part, if they hold enough of the text; titles above an article belong to it."""
        size = list(accumulate((0 if gone else n for n, gone in zip(self.sizes, self.gone)), initial=0))

        def outermost(wanted) -> list[Element]:
            found: list[Element] = []
            for e in self.elements:
                if wanted(e) and not self.gone[e.start] and (not found or e.start >= found[-1].end):
                    found.append(e)
            return found

        for wanted in (lambda e: e.name == "article", lambda e: e.is_main):
            found = outermost(wanted)
            if found and sum(size[e.end] - size[e.start] for e in found) >= _ARTICLE_SHARE * size[-1]:
                return outermost(lambda e: wanted(e) or e.name == "h1" and e.in_article)
        return []

    def article(self) -> str:
        """Text of the article, or of the whole page if none is marked."""
        return " ".join("".join(run for run, on in zip(self.runs, self.inside) if on or not self.roots).split())

    def subtrees(self) -> list[tuple[Element, int]]:
        """Hashes of the elements with text that a site may repeat: all outside the article, and insertable blocks in it.

        Hashes of blocks inside an article are odd, all others even.
        """
        linked = self._cover(e for e in self.elements if e.name == "a")
        size = list(accumulate(self.sizes, initial=0))
        links = list(accumulate((n * on for n, on in zip(self.sizes, linked)), initial=0))
        covered = list(accumulate(self.inside, initial=0))
        roots = set(map(id, self.roots))
        out = []
        for e in self.elements:
            if not e.key or e.name in ("html", "body"):
                continue
            of_links = 2 * (links[e.end] - links[e.start]) > size[e.end] - size[e.start]
            within = covered[e.end] - covered[e.start]
            if not within:
                out.append((e, e.key & ~1))
            elif within == e.end - e.start and id(e) not in roots and e.name in _INSERTS and (of_links or e.name != "p"):
                out.append((e, e.key & ~1 if of_links else e.key | 1))
        return out

    def main_text(self, template: set[int]) -> str:
        """Text of the article, or of all that is left, without the site's template and elements of no content."""
        repeated = self._cover(e for e, key in self.subtrees() if key in template) if template else self.gone
        return " ".join("".join(run for run, on, gone, again in zip(self.runs, self.inside, self.gone, repeated)
                                if (on or not self.roots) and not gone and not again).split())


def _no_content(e: Element, marks: dict[str, str]) -> bool:
    if e.name in _NO_CONTENT or e.name == "header" and not e.in_article:  # an article's own header holds its title
        return True
    if not marks:
        return False
    names = marks.get("class", "").split() + ([] if e.name in _HEADINGS else marks.get("id", "").split())
    for name in names:
        words = set(re.findall("[a-z]+", name))
        if words & _NO_CONTENT_NAMES and words <= _BOX_NAMES:
            return True
    return (marks.get("role") in _NO_CONTENT_ROLES or "hidden" in marks
            or "display:none" in marks.get("style", "").replace(" ", ""))


def _host(url: str):
    return F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1))


def site_templates(pages: DataFrame, min_pages: int = 5, min_share: float = 0.05, min_share_inside: float = 0.25,
                   html: str = "html", url: str = "url") -> DataFrame:
    """``host, template``: hashes of the subtrees that recur on a host.

    A subtree counts once for each different article, or page without one. Copies, also with
    small edits, make no template. Blocks inside articles, other than link lists, need
    ``min_share_inside`` of the pages, all others ``min_share``.
    With at least ``min_share`` of the pages each, a host has a bounded number of them.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("content long, article string, subtrees array<long>")
    def hashed(texts: pa.Array) -> pa.Array:
        contents, articles, subtrees = [], [], []
        for text in texts.to_pylist():
            page = Page(text or "")
            articles.append(page.article())
            digest = blake2b(articles[-1].encode("utf-8", "replace"), digest_size=8).digest()
            contents.append(int.from_bytes(digest, "little", signed=True))
            subtrees.append(sorted({key for _, key in page.subtrees()}))
        return pa.StructArray.from_arrays([pa.array(contents, pa.int64()), pa.array(articles, pa.string()),
                                           pa.array(subtrees, pa.list_(pa.int64()))], ["content", "article", "subtrees"])

    found = pages.select(_host(url).alias("site"), hashed(html).alias("h")).select("site", "h.*")
    found = stored(with_marks(found, "article").drop("article"), "subtrees")
    different = found.groupBy("site", "content").agg(F.any_value("marks").alias("marks"))
    found = with_page(found, stored(copy_groups(different), "article_copies")).withColumnRenamed("site", "host")
    total = found.select("host", "page").distinct().groupBy(F.col("host").alias("site")).agg(F.count("*").alias("pages"))
    return (found.select("host", "page", F.explode("subtrees").alias("subtree")).distinct()
            .groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
            .join(total, F.col("host").eqNullSafe(F.col("site")))
            .where(F.col("n") >= F.when(F.col("subtree") % 2 == 0, min_share).otherwise(min_share_inside) * F.col("pages"))
            .groupBy("host").agg(F.collect_list("subtree").alias("template")))


def with_main_text(pages: DataFrame, html: str = "html", url: str = "url", to: str = "text") -> DataFrame:
    """Add the main text of each whole page: white space is one blank, and so is a break between blocks.

    Null and empty pages have an empty text. Time grows evenly with a page's length, however
    deeply its elements are nested. Pages without a host share one template. A column
    named as ``to`` is replaced; repeated rows and all other columns stay.
    """
    templates = stored(site_templates(pages, html=html, url=url), "site_templates")
    templates = templates.select(F.struct("host", "template").alias("__site"))

    @F.arrow_udf("string")
    def extract(texts: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([Page(text).main_text(set(template or ())) if text else ""
                         for text, template in zip(texts.to_pylist(), templates.to_pylist())], pa.string())

    joined = pages.join(templates, _host(url).eqNullSafe(F.col("__site.host")), "left")
    return joined.withColumn(to, extract(F.col(html), F.col("__site.template"))).drop("__site")


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = with_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
