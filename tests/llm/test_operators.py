"""Each operator against brute force, round trips or held-out rows, on small invented rows with odd ones among them."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkwrangle.llm import (bpe_automaton, decontamination, html_text, language_id, line_dedup, near_duplicates,
                              quality_model, quality_rules, token_counts, url_filter)

ODD = [None, "", " ", "\n\n", "a", "a" * 3000, "it's we'll 's !'s 'S", "x<|endoftext|>y", "½ ٣ 漢字 é　x \x00\x00a", "🙂🙂 ok"]


def docs(spark, texts, **more):
    """Rows of text with ids, plus a column whose name an operator might use itself."""
    rows = [(i, t, "mine") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, site string")
    return df.withColumns({k: F.lit(v) for k, v in more.items()})


def words(seed, n, letters="abcdefgh"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def mixed():
    rng = random.Random(4)
    signs = " \n\t'strevlmdaz!,.1²é漢🙂  <|"
    return ODD + ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(500)]


def test_token_counts_equal_the_library(spark, library, mixed):
    got = token_counts.with_token_counts(docs(spark, mixed, n_tokens=7)).collect()
    expected = [len(e.ids) for e in library.encode_batch([t or "" for t in mixed], add_special_tokens=False)]
    assert [r.n_tokens for r in sorted(got, key=lambda r: r.doc_id)] == expected


def test_ids_equal_the_library_and_decode_to_the_text(spark, library, mixed):
    df = bpe_automaton.with_token_ids(docs(spark, mixed, token_ids=7), decoded="decoded")
    got = sorted(bpe_automaton.with_decoded_text(df, to="again").collect(), key=lambda r: r.doc_id)
    assert [r.token_ids for r in got] == [e.ids for e in library.encode_batch([t or "" for t in mixed], add_special_tokens=False)]
    assert [r.decoded for r in got] == [t or "" for t in mixed] == [r.again for r in got]


def test_near_duplicates_equal_brute_force(spark):
    base, rng, texts = words(1, 120), random.Random(2), [None, "", "one two", "One  two", "one three"]
    for _ in range(60):  # edited copies on both sides of the limit
        text = list(base)
        for _ in range(rng.randint(0, 5)):
            text[rng.randrange(120)] = "edit" + str(rng.randrange(9))
        texts.append(" ".join(text))
    texts += [" ".join(words(s, 80)) for s in range(10, 20)] + [texts[-1]] * 5
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    near = [[i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    root = list(range(len(sets)))
    for _ in sets:
        root = [min([root[i], *(root[j] for j in range(len(sets)) if near[i][j])]) for i in range(len(sets))]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs(spark, texts, class_id=1), recall=0.9999).collect()}
    assert [got[i].class_id for i in range(len(sets))] == root
    assert [got[i].n_links for i in range(len(sets))] == [sum(row) for row in near]
    kept = near_duplicates.without_near_duplicates(docs(spark, texts))
    assert kept.count() == len(set(root)) and kept.columns == ["doc_id", "text", "site"]


def test_large_neighbourhoods_are_compared_in_blocks(spark, monkeypatch):
    texts = [" ".join(words(1, 60) + [f"end{i}"]) for i in range(40)]
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 7)
    got = near_duplicates.near_duplicates(docs(spark, texts)).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 39)}


def test_match_depth_shortens_until_the_recall_is_met():
    depth = near_duplicates.match_depth(0.8, 0.99)
    assert 1 - (1 - 0.8**depth) ** near_duplicates.TREES >= 0.99 > 1 - (1 - 0.8 ** (depth + 1)) ** near_duplicates.TREES


def test_boilerplate_lines_go_and_copied_pages_stay(spark):
    page = [f"menu\nline {i}\n own {i}" for i in range(20)]
    rows = [(i, t, "s1") for i, t in enumerate(page)] + [(100 + i, "copied\npage", "s1") for i in range(30)]
    rows += [(200, None, None), (201, "", None), (202, "menu", "s2"), (203, "menu\r\n\nx", "s1")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("dropped", F.lit(1))
    out = line_dedup.without_boilerplate_lines(df, count="n")
    got = {r.doc_id: (r.text, r.n) for r in out.collect()}
    assert got[3] == ("line 3\n own 3", 1) and got[203] == ("\nx", 1)
    assert got[100] == ("copied\npage", 0) and got[202] == ("menu", 0) and got[200] == (None, 0) and got[201] == ("", 0)
    assert out.columns == ["doc_id", "text", "source", "dropped", "n"]
    assert not re.search("Python|Arrow|Pandas", out._jdf.queryExecution().toString())


def test_a_line_on_few_pages_of_a_site_goes_too(spark):
    texts = [f"page {i}\n{'Follow us' if i < 8 else 'own'} {'' if i < 8 else i}\nend {i}" for i in range(100)]
    got = line_dedup.without_boilerplate_lines(docs(spark, texts), site="site", count="n").collect()
    assert {r.doc_id: r.n for r in got} == {i: int(i < 8) for i in range(100)}


def test_near_copies_of_a_page_keep_their_lines(spark):
    base, rng, texts = words(11, 150), random.Random(12), []
    for i in range(100):  # a third of the site is one article, each copy with up to three other words
        text = list(base)
        for _ in range(rng.randint(1, 3)):
            text[rng.randrange(150)] = f"edit{i}"
        texts.append("\n".join(" ".join(text[k:k + 10]) for k in range(0, 150, 10)))
    for i in range(200):
        own = words(100 + i, 60)
        texts.append(" ".join(own[:30]) + ("\nFollow us on all the usual networks\n" if i < 30 else "\n") + " ".join(own[30:]))
    got = {r.doc_id: r for r in line_dedup.without_boilerplate_lines(docs(spark, texts), site="site", count="n").collect()}
    assert all(got[i].text == texts[i] for i in range(100))
    assert [got[100 + i].n for i in range(200)] == [int(i < 30) for i in range(200)]


def test_text_counts_equal_brute_force():
    texts = [*ODD, "a b c a b c", "x y\nx y\n\n \nx y", "p q r s " * 30, "é# é$ <b>&"]
    got = quality_rules.text_counts(texts)
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        inside = {k + d for k, x in enumerate(windows) if windows.count(x) > 1 for d in range(3)}
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = [len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t or ""),
                    sum(x in lines[:k] for k, x in enumerate(lines)), len(inside)]
        assert [got[c][i] for c in quality_rules.COUNTS] == expected, repr(t)


def test_limits_follow_the_group(spark):
    plain = [" ".join(words(s, 100)) for s in range(60)]
    signs = [" ".join(w + "#" for w in words(s, 100)) for s in range(60)]
    rows = [(i, t, "aa", "plain") for i, t in enumerate([*plain, signs[0], "short", None])]
    rows += [(100 + i, t, None, "signs") for i, t in enumerate(signs)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in quality_rules.judged(df, min_rows=20).collect()}
    assert all(got[i].kept for i in range(60)) and all(got[100 + i].kept for i in range(60))
    assert not got[60].kept and not got[60].base_failed and got[61].base_failed and got[62].base_failed


def test_language_of_unseen_texts(spark):
    letters = {"xx": "abcdeé", "yy": "rstuvw"}
    rows = [(i, " ".join(words(i, 30, letters[c])), c) for i, c in enumerate(["xx", "yy"] * 60)]
    rows += [(200, None, "xx"), (201, "12 !", "yy"), (202, "RSTUV " + "rst" * 500, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = language_id.train_on(df.where("doc_id < 80 or doc_id >= 200"))
    got = {r.doc_id: r for r in language_id.with_language(df.withColumn("score", F.lit("old")), net).collect()}
    assert all(got[i].lang_pred == rows[i][2] and 0.5 < got[i].score <= 1 for i in range(80, 120))
    assert [got[i].lang_pred for i in (200, 201, 202)] == ["und", "und", "yy"]
    assert language_id.train_on(df.limit(0)) is None
    assert {r.lang_pred for r in language_id.with_language(df, None).collect()} == {"und"}


def test_grades_of_unseen_texts(spark):
    # Invented texts; a made-up insult marks the worst grade, capitals the middle one.
    vocabulary = words(1, 150)

    def text(i):
        w = random.Random(i).choices(vocabulary, k=60)
        return " ".join([*w[:30], "vilewort", *w[30:]] if i % 3 == 0 else [x.upper() for x in w] if i % 3 == 1 else w)

    df = spark.createDataFrame([(i, text(i), i % 3) for i in range(600)], "doc_id long, text string, grade int")
    model = quality_model.train_on(df.where("doc_id < 450"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None)], df.schema)
    got = quality_model.graded(df.where("doc_id >= 450").union(odd), model, wanted=2).collect()
    seen = [r for r in got if r.grade is not None]
    assert sum(r.kept == (r.grade == 2) for r in seen) > 0.97 * len(seen)
    assert all(0 <= r.tail_probability <= 1 and 0 <= r.expected_grade <= 2 for r in got)
    assert quality_model.train_on(df.limit(0)) is None


def test_benchmark_passages_also_with_new_values(spark):
    item = "A train leaves the old station at 45 miles per hour while Peter walks 3 km to the station. When does Peter arrive there?"
    other = " ".join(words(5, 40))
    new = item.replace("45", "70").replace("Peter", "Maria").replace("3 km", "5 miles")
    mixed_up = item.replace("Peter", "Maria", 1)  # one name became two
    texts = [item, f"{other} {item.lower().replace('peter', 'Peter')}\n{other}", f"{other}. {new} {other}", mixed_up, other, None, ""]
    bench = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.benchmark_leaks(docs(spark, texts, item_id=3), bench).collect()}
    assert {0, 1, 2} <= set(got) and got[0].share == 1 and got[0].verbatim and not got[2].verbatim
    assert 4 not in got and 5 not in got and 6 not in got
    assert 0.5 <= got[3].share < 1
    assert decontamination.without_leaks(docs(spark, texts), bench.limit(0)).count() == len(texts)


def test_passages_with_one_value_changed_in_one_place(spark):
    item = "Anna buys 5 red apples at the old market and then walks home for 5 long hours before she eats one of them in the garden."
    texts = [item.replace("5 long", "6 long"), item.replace("5 red", "7 red").replace("5 long", "9 long")]
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = {r.doc_id: r.share for r in decontamination.benchmark_leaks(docs(spark, texts), bench, min_run=99).collect()}
    assert set(got) == {0, 1} and max(got.values()) < 1


def test_long_parts_of_passages_in_any_letter_case(spark):
    part = "the keeper Peter told Maria that John and Laura had seen Oscar near the river with Emma"
    item = f"{' '.join(words(21, 30))} {part} {' '.join(words(22, 30))}"
    texts = [f"{' '.join(words(23, 9))} {t} {' '.join(words(24, 9))}" for t in (part, part.lower(), part.upper(), part.title())]
    texts += [item.lower(), item.title(), " ".join(part.split()[:9])]
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.benchmark_leaks(docs(spark, texts), bench).collect()}
    assert set(got) == set(range(6)) and got[0].share < 0.5 and got[4].share == got[5].share == 1 and got[4].verbatim


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice">We use cookies</div>
{main}<div class="x1">Same on every page</div><footer>&copy; us</footer></body></html>"""


def test_main_text_of_pages(spark):
    article = ("<article><header><h1>A &amp; B</h1></header><p>One <b>bo</b>ld\n  word<br>next<p>Two<form>mail</form>"
               "<section id='comments'>Nice!</section></article>")
    rows = [(0, "http://a.b/1", PAGE.format(main=article)), (1, None, None), (2, "x", ""), (3, "http://a.b/2", "<p>no article")]
    rows += [(10 + i, "http://c.d/x", PAGE.format(main=f"<div><p>Story {i}</p></div>")) for i in range(8)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.with_main_text(df).collect()}
    assert got[0] == "A & B One bold word next Two"
    assert (got[1], got[2], got[3]) == ("", "", "no article")
    assert [got[10 + i] for i in range(8)] == [f"Story {i}" for i in range(8)]  # the repeated block is the site's template


def test_blocks_that_a_site_repeats_inside_its_articles(spark):
    notice, links = "<div>Get our best stories by mail every week</div>", "<ul><li><a href=/a>Home</a><li><a href=/b>Top</a></ul>"
    shared, base = " ".join(words(31, 80)), words(32, 200)
    bodies = [f"<p>{' '.join(words(200 + i, 50))}</p>{notice}<h2>Method</h2><p>We all said yes to that.</p><p>{shared}</p>" for i in range(20)]
    for i in range(20):  # one article, each copy with another word
        text = base[:i * 9] + [f"edit{i}"] + base[i * 9 + 1:]
        bodies.append("".join(f"<p>{' '.join(text[k:k + 20])}</p>" for k in range(0, 200, 20)))
    rows = [(i, f"http://e.f/{i}", f"<body><article>{b}{links}</article></body>") for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.with_main_text(df).collect()}
    for i, body in enumerate(bodies):
        assert got[i] == " ".join(re.sub("<[^>]*>", " ", body.replace(notice, "")).split())


def test_rules_and_words_of_addresses(spark):
    urls = ["http://A.com/x?y", "https://example.com/en/1", "https://www.example.com/en/1", "http://notexample.com/en/", "ftp://b.net/es/#a",
            "http://b.com", None, "no address", "http://casinoparadise.org/", "http://quietgarden.org/a"]
    urls += [f"http://site{w}.org/page/{w}" for w in words(3, 30)] + ["http://best-casino.org/", "http://quiet-garden.org/"] * 2
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judged_urls(df).collect()}
    assert [got[i].rule for i in range(8)] == ["com/", "example.com/en/", "www.example.com/en/", "com/", "net/es/", None, None, None]
    assert [got[i].verdict for i in range(10)] == ["allow", "block", "allow", "allow", "block", "allow", "allow", "allow", "block", "allow"]
    assert (got[0].host, got[0].path, got[6].host, got[7].path) == ("a.com", "/x", "", "")


def test_empty_tables(spark):
    none = docs(spark, []).withColumns({"lang": F.lit("x"), "source": F.lit("y")})
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    bench = spark.createDataFrame([], "item_id long, text string")
    results = [token_counts.with_token_counts(none), bpe_automaton.with_token_ids(none), near_duplicates.near_duplicates(none),
               line_dedup.without_boilerplate_lines(none), quality_rules.judged(none), html_text.with_main_text(pages),
               decontamination.benchmark_leaks(none, bench), url_filter.judged_urls(pages)]
    assert [r.count() for r in results] == [0] * len(results)


def test_repeated_rows_of_one_document_count_as_copies(spark):
    rows = docs(spark, [" ".join(words(1, 30)), " ".join(words(2, 30)), "short"])
    without_id = rows.withColumn("doc_id", F.lit(None).cast("long"))
    kept = near_duplicates.without_near_duplicates(rows.union(rows).union(without_id)).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == [0, 1, 2]
    assert sum(r.doc_id is None for r in kept) == 3


def test_short_and_number_heavy_benchmark_items(spark):
    items = ["What is the capital of France?", "Who wrote it? Nobody knows.", "Add 3 km, 5 km, 8 miles, 9 km, 12 miles and 40 km.", "Yes."]
    other = " ".join(words(41, 30))
    texts = [f"{other}. {items[0].lower()} {other}", f"{other}\n{items[1]}\n{other}", f"{other} {items[2]} {other}",
             f"{other}. We ask what is the capital of France. {other}", f"Yes. {other}", items[2].replace("5", "6").replace("9", "7"), "What is the capital"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs(spark, texts), bench).collect()}
    assert got == {(0, 0), (1, 1), (2, 2)}


def main_texts(spark, bodies):
    df = spark.createDataFrame([(i, f"http://g.h/{i}", b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    return [r.text for r in html_text.with_main_text(df).orderBy("page_id").collect()]


def test_articles_stay_whole(spark):
    long = " ".join(words(51, 80))
    assert main_texts(spark, [
        '<article><h2 id="related-work">Work</h2><section id="comment-on-method">Method</section><p title="the hidden cost">Cost</p></article>',
        f"<p>{long}</p><article>teaser</article>",
        "<main><header><h1>Title</h1></header><article>Text foo<img src=x>bar</article><section class=comments><article>Nice</article></section></main>",
        '<article>Text<div class="comment-list">Nice</div><div class="x related-posts">More</div><p style="display: none">x</p></article>',
        '<div class="modal"><h1>Title</h1><p>Text of the page</p></div>',
    ]) == ["Work Method Cost", f"{long} teaser", "Title Text foobar", "Text", "Title Text of the page"]


def test_steps_that_some_articles_share_stay(spark):
    steps = "<ol><li>Heat the oven well<li>Mix the flour with water</ol>"
    bodies = [f"<article><p>{' '.join(words(300 + i, 40))}</p>{steps if i < 6 else ''}</article>" for i in range(60)]
    assert main_texts(spark, bodies) == [" ".join(re.sub("<[^>]*>", " ", b).split()) for b in bodies]


def test_deeply_nested_page():
    # Time that grows with the square of the depth would take hours here.
    page = html_text.Page("<div class=a>" * 100_000 + "deep" + "</div>" * 100_000)
    assert page.main_text({1}) == "deep" and len(page.subtrees()) == 100_000
