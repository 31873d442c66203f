"""Page operators and the language model on rows built here."""

import time

import numpy as np
import pyarrow as pa
import pytest

from revspark.llm import html_text, language_model, url_rules
from revspark.llm.components import connected_components


def test_main_text(spark):
    page = (
        "<html><head><title>T</title><script>var x='<p>';</script></head><body><nav><ul><li><a href='/a'>home</a></li></ul></nav>"
        "<div class='ad'>Buy this now.</div><article><h1>A  title &amp; more</h1><p>First line<br>goes\n on here, with words.</p>"
        "<p>Second <b>part</b> of the text is longer.</article><div class='comments'><p>I disagree.</p></div><footer>&copy; site</footer>"
    )
    table = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_main_text(table).collect()}
    assert found == {1: "A title & more\n\nFirst line goes on here, with words.\n\nSecond part of the text is longer.", 2: "", 3: ""}


def test_text_after_empty_icons_stays():
    page = "<p>One</p><svg class='i' /><p>Two</p><math/><p>Three</p><svg><text>drawn</text></svg><p>Four</p>"
    assert [text for text, *_ in html_text.blocks(page)] == ["One", "Two", "Three", "Four"]


def test_words_late_in_a_block_tell_what_it_is():
    """Advert and comment are made up; both begin like any sentence of the article."""
    start = "The town was founded in the year 1200 and it grew along the river for many years, " * 3
    article = ["The old town", start + "until its walls were taken down.", "Bread is baked there with flour, water and salt in a large oven of stone."]
    advert = start + "advertisement sponsored: buy, free shipping, discount offer, sale, deal, shop, rabatt, angebot, kaufen, promotion."
    comment = start + "reply: thanks, I disagree with the comment posted, author says lol, replies, danke, merci, gracias, accord."
    page = "<html><body><div><h1>{}</h1><p>{}</p><p>{}</p>{}</div></body></html>"
    for told in (advert, comment):
        assert html_text.article_blocks(html_text.trained_labeller(), [page.format(*article, f"<p>{told}</p>")]) == [article]


def test_labeller_on_unseen_layouts():
    right = total = 0
    for page, flags in html_text.page_layouts(77):
        x, real = html_text._padded([html_text.features(html_text.blocks(page))])
        right += ((html_text.trained_labeller().scores(x, real)[0] > 0) == flags).sum()
        total += len(flags)
    assert right / total > 0.97


def test_url_rules_and_aliases(spark):
    pages = [
        (1, "http://a.example.com/en/x", "<link rel='canonical' href='https://q.org/1'>"), (2, "https://q.org/1#z", None),
        (3, "https://r.org/2", '<META http-equiv="refresh" content="0; url=https://q.org/1">'), (4, None, None), (5, "x", ""),
        (6, "https://www.example.com/en/", None), (7, "http://N.net/fr/a?x", ""), (8, "http://N.net", ""), (8, "http://N.net", ""),
    ]
    rules = spark.createDataFrame(url_rules.CRAWL_RULES, "host string, path string, verdict string")
    found = url_rules.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert sorted((r.page_id, r.host, r.rule, r.verdict) for r in found if r.rule) == [
        (1, "a.example.com", "example.com/en/", "block"), (6, "www.example.com", "www.example.com/en/", "allow"), (7, "n.net", "net/fr/", "block"),
    ]
    assert sorted((r.page_id, r.verdict) for r in found if not r.rule) == [(2, "block"), (3, "block"), (4, "allow"), (5, "allow"), (8, "allow"), (8, "allow")]


def test_components_of_a_long_path(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{k: 0 for k in range(41)}, 100: 100, 101: 100}


def test_word_order_matters_to_the_model(spark):
    rng = np.random.default_rng(1)
    text = lambda: " ".join("red green blue black white".split()[k % 5] for k in range(rng.integers(5), 200))
    model = language_model.train_model(spark.createDataFrame([(k, text()) for k in range(2000)], "doc_id long, text string"))
    ordered = text()
    mixed = " ".join(rng.permutation(ordered.split()))
    found = language_model.score_documents(spark.createDataFrame([(1, ordered), (2, mixed), (3, None)], "doc_id long, text string"), model)
    scores = {r.doc_id: (r.log_likelihood, r.mean_log_likelihood) for r in found.collect()}
    assert scores[1][1] > scores[2][1] + 0.5 and scores[3] == (0.0, None)


@pytest.mark.parametrize("common", [0, 1 << 16])
def test_rare_words_score_lower_than_frequent_ones_of_their_bucket(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    names = [f"w{k}" for k in range(20_000)]
    buckets = language_model.numbered_words(pa.array(names))[0][2::3]
    frequent, rare = (names[k] for k in np.flatnonzero(buckets[:20_000] == buckets[0])[:2])
    table = spark.createDataFrame([(k, f"{frequent} " * 99 + (rare if k == 0 else frequent)) for k in range(5)], "doc_id long, text string")
    model = language_model.train_model(table)
    found = language_model.score_documents(spark.createDataFrame([(1, frequent), (2, rare), (2, rare)], "doc_id long, text string"), model)
    scores = sorted((r.doc_id, r.log_likelihood) for r in found.collect())
    assert len(scores) == 3 and scores[1] == scores[2]
    assert scores[0][1] - scores[1][1] == pytest.approx(np.log(499))


def test_unclosed_tags_and_elements():
    """Long rests without a closing bracket take linear time, and text after an unclosed element stays."""
    start = time.perf_counter()
    ((text, *_),) = html_text.blocks("<p>Start " + "<a " * 350_000)
    assert text == ("Start " + "<a " * 350_000).strip() and time.perf_counter() - start < 5
    for name in ("select", "canvas", "object", "audio", "video"):
        assert [b[0] for b in html_text.blocks(f"<p>One</p><{name}><p>Two</p>" + f"<{name}>" * 3)] == ["One", "Two"]
        assert [b[0] for b in html_text.blocks(f"<p>One</p><{name}>no</{name}><p>Two</p>")] == ["One", "Two"]
    assert [b[0] for b in html_text.blocks("<p>One</p><script>var a = 1 <p>Two</p>")] == ["One"]
    assert [b[0] for b in html_text.blocks("<p>One</p> two <!-- three")] == ["One", "two"]
