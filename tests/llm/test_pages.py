"""Page and archive operators on small made-up urls, pages and records."""

import datetime as dt
import re

from pairsmith.llm import main_text, revisits, url_cascade
from pairsmith.llm.lexicon import Lexicon, Term
from pairsmith.llm.page_samples import labelled_pages

RULES = [("com", "/", "allow"), ("shop.com", "/en/", "block"), ("www.shop.com", "/en/", "allow"), ("net", "/x", "block"), (None, "/", "block"), ("org", None, "block")]
URLS = [
    None, "", "no scheme", "http://Shop.COM/en/1", "https://www.shop.com/en/?q=/x", "http://a.shop.com/EN/", "http://notshop.com/en/", "http://com/",
    "http://a.net/xyz#/y", "http://a.net?/x", "http://a.b.org", "http:///path", "x://y://shop.com/en/", "http://shop.com/en/1", "http://" + "a." * 300 + "net/x",
]


def judged(url: str | None) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
    fits = [(len(h + (p or "")), h + (p or ""), a) for h, p, a in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p or "")]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_url_verdicts_equal_the_rules(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS * 3)], "page_id int, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_cascade.judge_urls(pages, rules).collect()}
    assert found == {i: judged(u) for i, u in enumerate(URLS * 3)}
    assert url_cascade.judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_cascade.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20000).selectExpr("CAST(id AS STRING) AS key")
    cascade = url_cascade.build_cascade(universe, universe.filter("CAST(key AS INT) % 9 = 0"))
    assert len(cascade.levels) > 2
    wrong = universe.filter(cascade.contains(universe["key"]) != (universe["key"].cast("int") % 9 == 0))
    assert wrong.count() == 0


def test_main_text_of_unseen_pages():
    model, right = main_text.train(), 0
    samples = labelled_pages(copies=4, seed=99)
    for page in map(main_text.parse, samples):
        want = [text for text, label in zip(page.texts, page.labels) if text and label]
        right += want == [text for text, odds in zip(page.texts, model.marginals(page)) if text and odds > 1]
    assert right >= 0.9 * len(samples)


def test_ordinary_pages_keep_their_text():
    model, text = main_text.train(), "Some words make a sentence of text here. "
    heading, paragraph = "<h1>A heading</h1>", f"<p>{text * 7}</p>"
    for page in (
        text * 100, f"<pre>{text * 100}</pre>", f"<body>{heading}{paragraph}</body>", f"<div class='zq1'>{heading}{paragraph}</div>",
        f"<div class='zq1'>{heading}{paragraph}{paragraph}</div>",
        f"<article>{heading}<section id='search-results-explained'>{paragraph}</section><div class='related-work'>{paragraph}</div></article>",
    ):
        assert model.text(page).split() == re.sub("<[^>]*>", " ", page).split()


def test_blocks_references_and_broken_markup(spark):
    article = '<nav><a href="/">Home</a></nav><!-- x --><article><h1>A &amp; B</h1><p>One\n <b>two&nbsp;three<br>four<p>Five<script>"</p>"</script></article><footer>End</footer>'
    rows = spark.createDataFrame([(article,), (None,), ("",), ("<p",), ("<div>" * 2000 + "<" * 5000,)], "html string")
    found = [r["t"] for r in rows.select(main_text.train().extract(rows["html"]).alias("t")).collect()]
    assert found[0] == "A & B\nOne two three four\nFive" and found[1:4] == ["", "", ""]


def test_unclosed_elements_and_markup_in_attributes_hide_no_text():
    def seen(source: str) -> str:
        return " ".join(text for text in main_text.parse(source).texts if text)

    for opening in (
        '<svg class="x"/>', "<math/>", "<button>", "<select>", "<video src=a />", "<iframe src='a'/>", "<noscript>", "<video-player>", "<svg-icon></svg-icon>",
        f"<div data-html=\"{'<p class=nav>no</p>' * 30}\">", "<div title='a' b\">", '<div title="a>',
    ):
        for after in ("", "<svg><text>no</text></svg><select><option>no</select><button>no</button><iframe>no</iframe><noscript>no</noscript><video>no</video>"):
            assert seen(f"<div>{opening}</div><p>One</p>{after}<p>Two</p>") == "One Two", opening
            assert seen(f"{opening}<p>One</p>{after}<p>Two</p>") == "One Two", opening
    assert seen("One<svg><svg>no</svg>no</svg><template><p>no</template> two<script>'<script>'</script> three<style>no<p>no") == "One two three"
    assert main_text.parse("<div data-html=\"<p class='menu'>\" class='article'>").looks[2] == ("tag:div", "hint:content")
    for piece in ('<a ="<a " ', "<iframe>", "<!", "<svg>", "</svg>", "<a '", "<a"):
        main_text.parse(piece * 100_000)


def test_messages_give_exact_marginals():
    model = main_text.train()
    page = main_text.parse('<body><div class="text"><p>Some words of text here.</p></div><div><a href="/">More</a></div></body>')
    nodes = range(1, len(page.parents))
    totals = [[0.0, 0.0] for _ in page.parents]
    for labels in range(1 << len(page.parents)):
        on = [labels >> i & 1 for i in range(len(page.parents))]
        chance = main_text.ROOT_ODDS if on[0] else 1.0
        for i in nodes:
            is_run = page.texts[i] is not None
            inside = (main_text.RUN_ENTRY if is_run else model.entry[page.looks[i]])[on[page.parents[i]]]
            look = 2.718281828459045 ** sum(model.run_odds.get(f, 0.0) for f in page.looks[i]) if is_run else 1.0
            chance *= inside * look if on[i] else 1 - inside
        for i, label in enumerate(on):
            totals[i][label] += chance
    for (off, on), odds in zip(totals, model.marginals(page)):
        assert abs(on / off / odds - 1) < 1e-6


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i] + [0] * len(b) if (last := row) else row
        for j, y in enumerate(b, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y))
    return row[-1]


def test_lexicon_finds_all_words_within_its_edits():
    words = ["grobnik", "skurzel", "flim", "grobnak"]
    lexicon = Lexicon([Term(w, 1.0, edits=2) for w in words] + [Term("zzap", 2.0, stem=True)])
    for word in ["grobnik", "robnik", "grobnikk", "gorbnik", "skrzl", "fim", "flimmer", "", "x", "grobn", "grob", "skurzelxx", "skurzelxxx"]:
        least = min(edits(word, w) for w in words)
        assert (lexicon[word][1] if lexicon[word] else 9) == (least if least <= 2 else 9), word
    assert lexicon["zzapping"][0].stem and lexicon["zapping"] is None


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda hour: dt.datetime(2026, 3, 1) + dt.timedelta(hours=hour)
    tag = lambda value: [("ETag", value), ("Content-Length", "9")] if value else None
    rows = [
        ("a", "response", "http://x.org/p", at(0), tag('"1"'), "old"), ("b", "response", "https://www.X.org:443/p#f", at(5), tag('W/"2"'), "new"),
        ("b", "response", "https://www.X.org:443/p#f", at(5), tag('W/"2"'), "new"), ("c", "revisit", "http://x.org/p", at(5), tag('"1"'), None),
        ("d", "revisit", "http://x.org/p", at(40), [("ETAG", '"2"'), ("Date", "today"), ("Server", "s")], None), ("e", "revisit", "http://x.org/p", at(6), tag('"3"'), None),
        ("f", "revisit", "http://x.org/q", at(6), None, None), ("g", "revisit", None, at(6), tag('"1"'), None), ("h", "revisit", "http://x.org/p", None, None, None),
        ("i", "revisit", "http://x.org/p", at(7), None, None), ("j", "request", "http://x.org/p", at(6), None, None),
    ]
    schema = "record_id string, record_type string, url string, captured_at timestamp, headers array<struct<name: string, value: string>>, body string"
    records = spark.createDataFrame(rows, schema)
    found = {r["record_id"]: r for r in revisits.resolve_revisits(records).collect()}
    assert {k: (r["outcome"], r["response_id"], r["body"]) for k, r in found.items()} == {
        "c": ("resolved", "a", "old"), "d": ("resolved", "b", "new"), "e": ("changed", "b", None), "f": ("no response", None, None),
        "g": ("no response", None, None), "h": ("no response", None, None), "i": ("resolved", "b", "new"),
    }
    assert [(h["name"], h["value"]) for h in found["d"]["headers"]] == [("content-length", "9"), ("etag", '"2"'), ("date", "today")]
    assert revisits.resolve_revisits(records.limit(0)).count() == 0
