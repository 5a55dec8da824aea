"""Contamination, toxicity, address and page filters on small made-up rows."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewatch.llm import decontaminate, html_extract, toxicity, url_filter
from platewatch.llm.jobs import SITE_RULES
from tests.llm.corpus import documents, random_texts, sentence


def words_of(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.mark.parametrize("block_words, shard_words", [(10**6, 10**6), (30, 50)])
def test_contamination(spark, block_words, shard_words, monkeypatch):
    monkeypatch.setattr(decontaminate, "SHARD_WORDS", shard_words)
    rng = random.Random(8)
    items = [sentence(rng, n) for n in (40, 25, 10, 9, 4)] + [None, "", "?!"]
    texts = random_texts(9, 60) + [sentence(rng, 5) + " " + i[:150].replace("k", "K") + "-" + sentence(rng, 5) for i in items if i]
    texts += [items[3] + items[3], items[4], "kara " * 300, None]
    items.append("kara " * 40)
    expected = {}
    for doc_id, text in enumerate(texts):
        words, hit, found = words_of(text), set(), {}
        for item, item_text in enumerate(items):
            known = words_of(item_text)
            size = min(10, len(known))
            windows = {tuple(known[i:i + size]) for i in range(len(known) - size + 1)} if known else set()
            for start in range(len(words) - size + 1):
                if tuple(words[start:start + size]) in windows:
                    hit.update(range(start, start + size))
                    for place in range(len(known) - size + 1):
                        same = 0
                        while known[place + same:place + same + 1] == words[start + same:start + same + 1] != []:
                            same += 1
                        found[item] = max(found.get(item, 0), same)
        expected[doc_id] = (len(words), len(hit), found)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    # A document delivered twice stays two rows, however many blocks there are.
    docs = documents(spark, texts)
    rows = decontaminate.contamination(docs.union(docs.where("doc_id % 2 = 0")), benchmark, block_words=block_words).collect()
    assert len(rows) == len(texts) + (len(texts) + 1) // 2
    assert {r.doc_id: (r.n_words, r.n_hit, {m.item_id: m.words for m in r.matches}) for r in rows} == expected
    for row in rows:
        for match in row.matches:
            known, words = words_of(items[match.item_id]), words_of(texts[row.doc_id])
            assert (known[match.item_place:match.item_place + match.words]
                    == words[match.doc_place:match.doc_place + match.words])
    assert sum(bool(e[1]) for e in expected.values()) >= 5
    kept = decontaminate.remove_contaminated(documents(spark, texts), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [d for d, e in expected.items() if not e[1]]
    assert decontaminate.contamination(documents(spark, texts), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(10)
    texts, labels = [None, "", "  "], []
    for doc_id in range(3, 1200):
        words, toxic = sentence(rng, rng.randint(20, 150)).split(), rng.random() < 0.2
        for _ in range(4 * toxic):
            words[rng.randrange(len(words))] = rng.choice(["blockhead", "nitwit", "dunce"])  # invented insults
        texts.append(" ".join(words))
        labels.append((doc_id, int(toxic)))
    table = spark.createDataFrame(labels + [(5000, None)], "doc_id long, toxic int")
    docs = documents(spark, texts).withColumn("score", F.lit("old"))
    rows = {r.doc_id: r for r in toxicity.score_documents(docs, table).collect()}
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows.values())
    held_out = [(label, rows[doc_id].predicted) for doc_id, label in labels if rows[doc_id].held_out]
    assert len(held_out) > 150
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    nothing = toxicity.score_documents(docs, table.limit(0)).select("predicted").distinct().collect()
    assert [r.predicted for r in nothing] == [0]


def test_log_count_ratios_equal_plain_counts():
    rng = random.Random(12)
    toxic = np.array([i % 4 == 0 for i in range(400)], float)
    # Words of four letters between spaces are one n-gram each; "żółć" stands for an insult.
    texts = [" ".join(rng.choices(["kara", "lovi", "żółć", "mira"], [5, 3, 0.2 + 2 * t, 0.1], k=4)) for t in toxic]
    scratch = np.zeros(1 << toxicity.HASH_BITS, np.int32)
    ratios = toxicity.log_count_ratios([toxicity.ngram_ids(t.encode(), scratch) for t in texts], toxic)
    for word in ("kara", "żółć", "mira"):
        inside, outside = (1 + sum(word in t for t, label in zip(texts, toxic) if label == side) for side in (1, 0))
        expected = np.log(inside / 102) - np.log(outside / 302)
        by_chance = abs(expected) < toxicity.LEAST_ERRORS * np.sqrt(1 / inside + 1 / outside)
        (gram,) = toxicity.ngram_ids(word.encode(), scratch)
        assert ratios[gram] == pytest.approx(0 if by_chance else expected)
        assert by_chance == (word != "żółć")


def test_addresses(spark):
    expected = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
        "http://A.Org/x": ("a.org", "/x", "org/", "allow"), "http://a.org": ("a.org", "", None, "allow"),
        "https://www.example.org/es/1?q=/en/1": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/17#top": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://notexample.org/es/2": ("notexample.org", "/es/2", "org/", "allow"),
        "http://x.com/fr/casino": ("x.com", "/fr/casino", "com/fr/", "allow"),
        "http://x.com/FR/1": ("x.com", "/FR/1", None, "allow"), "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://m.casino-win.example.net/fr/1": ("m.casino-win.example.net", "/fr/1", None, "block"),
        "http://casinova.net/a?b://c/d": ("casinova.net", "/a", None, "allow"),
        "a://b\nc.org/d": ("b\nc.org", "/d", "org/", "allow"), "://free-bets.net#x": ("free-bets.net", "", None, "block"),
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(expected)], "page_id long, url string, host string")
    rows = url_filter.filter_urls(pages, SITE_RULES).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == expected
    assert url_filter.filter_urls(pages.limit(0), SITE_RULES).count() == 0


ARTICLE = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/a">Home</a></li></ul></nav>
<div class="ad">Buy now</div><article><h1>Head &amp; line</h1><p>First  <b>bold</b><br>part.<p>Second&nbsp;part, long
enough to be text.</p><div class="comments"><p>Nice one, thanks!</p></div></article><footer>&copy; us</footer></body></html>"""


def test_main_text(spark):
    rng = random.Random(11)
    pages = [ARTICLE] + [f"""<body><nav><a href="/">Home</a></nav><div class="ad">{sentence(rng, 6)}</div><article><h1>
        {sentence(rng, 5)}</h1>{''.join(f'<p>{sentence(rng, 30)}</p>' for _ in range(4))}<div class="comments"><p>{sentence(rng, 12)}</p>
        </div></article><footer>{sentence(rng, 5)}</footer></body>""" for _ in range(80)]
    # The last page names no main part; the model has to tell it by text and structure.
    plain = pages[5].replace("<article>", "<div>").replace("</article>", "</div>")
    odd = [None, "", "no markup at all", "<p>", "<" * 50, "<!-- open", "<script>x"]
    table = spark.createDataFrame(list(enumerate(pages + [plain] + odd)), "page_id long, html string")
    rows = {r.page_id: r for r in html_extract.extract_pages(table).collect()}
    assert rows[0].text == "Head & line\nFirst bold part.\nSecond part, long enough to be text."
    assert rows[len(pages)].text == rows[5].text and rows[5].text.count("\n") == 4
    assert len(rows) == len(pages) + 1 + len(odd) and rows[len(pages) + 1].text == ""
    assert all(r.n_chars == len(r.text) for r in rows.values())


def test_marginals_match_enumeration():
    page = html_extract.read_page("<div>a<p>bb<p class=ad>c</div><section><p>dddd</section>")
    model = html_extract.ContentModel({"tag p": 0.7, "name ad": -2.0, "tag div": 0.3}, (-0.2, -1.5), ((-0.1, -2.3), (-1.2, -0.4)))
    count, weight, total = len(page.nodes), [0.0] * len(page.nodes), 0.0
    for states in range(1 << count):
        on = [states >> i & 1 for i in range(count)]
        energy = model.root[on[0]] + sum(model.edge[on[n.parent]][on[i]] for i, n in enumerate(page.nodes) if n.parent >= 0)
        energy += sum(model.weights.get(f, 0) for i, n in enumerate(page.nodes) if on[i] for f in html_extract.features(n))
        total += 2.718281828459045**energy
        weight = [w + on[i] * 2.718281828459045**energy for i, w in enumerate(weight)]
    assert model.marginals(page) == pytest.approx([w / total for w in weight])


def test_host_goes_on_after_a_nul_character(spark):
    # A made-up, damaged address.
    pages = spark.createDataFrame([(1, "https://Shop\0.Example.org/es/1?q"), (2, "https://\0/x")], "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.filter_urls(pages, SITE_RULES).collect()}
    assert (rows[1].host, rows[1].path, rows[1].rule, rows[1].verdict) == ("shop\0.example.org", "/es/1", "example.org/es/", "block")
    assert rows[2].host == "\0"


@pytest.mark.parametrize("source, text", [
    ('<p>One <svg class="i"/> two</p><p>three</p>', ["One two", "three"]),
    ("<p>One <svg><title>icon</title></svg> two</p>", ["One two"]),
    ("<p>As <math><mi>a</mi><mo>=</mo><mn>2</mn><annotation>a=2</annotation></math> holds <math/> here</p>", ["As a=2 holds here"]),
    ("<article><object data='x'><p>In its place</p></object></article>", ["In its place"]),
])
def test_text_in_and_after_embedded_elements(source, text):
    assert [run for _, run in html_extract.read_page(source).runs] == text


def test_damaged_pages_are_read_in_linear_time():
    start = time.monotonic()
    for page in ("<b " * 350_000, "<div>" * 50_000 + "</i></x>" * 100_000, "<p class=\"a' " * 80_000, "<svg>" * 200_000):
        assert html_extract.read_page("<p>seen</p>" + page).runs == [(1, "seen")]
    assert time.monotonic() - start < 30
    assert [text for _, text in html_extract.read_page("<button-group>a</button-group><button>b</button><svg/>c").runs] == ["a", "c"]


def test_a_rule_list_judges_as_if_every_rule_ran(spark):
    # Rules and addresses made up for the test.
    rules = url_filter.read_rule_list([
        "! a comment", "[Adblock Plus 2.0]", "", "##.banner", "example.org#@#.ad", "||all.example^$third-party", "||ads.example^",
        "/banner/*/img^", "@@||ads.example/news|", "|https://start.example/a", "track*er", "-ad-", r"/pix[0-9]+\.gif/"])
    assert len(rules) == 7 and rules[0].verdict == "allow"
    expected = {"http://ads.example/x": "block", "http://www.ads.example": "block", "http://ads.example.org/": "allow", "http://badads.example/": "allow",
                "http://ads.example/news": "allow", "http://ads.example/news/1": "block", "http://a.b/banner/x/img": "block",
                "http://a.b/banner/x/img2": "allow", "http://start.example/abc": "block", "http://x.start.example/abc": "allow",
                "http://a.b/my-AD-1": "block", "http://a.b/TRACK-my-users/er": "block", "http://a.b/pix12.gif": "block", "http://a.b/pix.gif": "allow",
                "http://a.b/" + "track" * 20_000: "allow"}
    draw = random.Random(3)
    parts = ["ads", "example", "news", "banner", "img", "track", "er", "ad", "pix1", "gif", ".", "/", "-", "_", "."]
    urls = [*expected, *("http://" + "".join(draw.choices(parts, k=9)) for _ in range(600))] * 2
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {"allow": 0, "block": 0}
    for row in url_filter.filter_urls(pages, [], rules).collect():
        first = next((rule.verdict for rule in rules if re.match(rule.pattern, row.host + row.path, re.S)), "allow")
        assert row.verdict == first == expected.get(row.url, first), row.url[:80]
        verdicts[first] += 1
    assert sum(verdicts.values()) == len(urls) and min(verdicts.values()) > 100
