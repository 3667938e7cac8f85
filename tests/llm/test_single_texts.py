"""Operators that judge one text or page at a time, and the mix of sources."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanlens.llm.compression_quality import dictionary, fit_compression
from loanlens.llm.labelled import labelled_texts
from loanlens.llm.mixing import mix_documents, mixed_sources, word_count
from loanlens.llm.page_text import element_weights, main_text
from loanlens.llm.personal_data import mask_personal_data, with_personal_data
from loanlens.llm.rule_statistics import counted_texts, fit_rules, learned_rules, rule_statistics, statistics
from loanlens.llm.toxicity import fit_toxicity, toxicity_model
from loanlens.llm.url_filter import judged_urls, page_labels
from tests.llm.rows import ODD, documents, sentence


def test_mix_meets_its_targets(spark):
    table = documents(spark, [*ODD, *(sentence(i, 5 + 40 * (i % 3 == 0)) for i in range(60))])
    rows = mixed_sources(table).collect()
    assert len(rows) == table.count() and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    for name in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == name]
        assert sum(r["taken"] for r in own) == int(own[0]["target"]) and own[0]["target"] <= 2 * own[0]["source_size"]
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert sorted(map(str, rows)) == sorted(map(str, mixed_sources(table.repartition(5)).collect()))
    mixed = mix_documents(table)
    assert mixed.agg(F.sum(word_count(F.col("text")))).first()[0] == sum(r["taken"] for r in rows)
    assert mixed_sources(table.limit(0)).count() == 0


def test_personal_data_is_found_and_masked(spark):
    # The persons, accounts and numbers are made up for the test.
    texts = [*ODD, "ñ a@b.example, 10.0.0.1 and 10.0.0.256", "card 4111 1111 1111 1111 or 4111 1111 1111 1112", "+1 (555) 010-9999", "call 555-010-9999", "pay to GB82 WEST 1234 5698 7654 32 now", "a@b" + ".c" * 20_000, "1 " * 20_000]
    table = documents(spark, texts)
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in (*r["base_spans"], *r["further_spans"])] for r in with_personal_data(table).collect()}
    n = len(ODD)
    assert not any(spans[i] for i in range(n))
    assert spans[n] == [("email", 2, 13), ("ip", 15, 23)] and spans[n + 1] == [("card", 5, 24)] and spans[n + 2] == [("phone", 0, 17)]
    assert spans[n + 3] == [("local_phone", 5, 17)] and spans[n + 4] == [("iban", 7, 34)] and spans[n + 5] == [("email", 0, 40_003)] and not spans[n + 6]
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(table).collect()}
    assert masked[n] == "ñ <EMAIL>, <IP> and 10.0.0.256" and [masked[i] for i in range(n)] == ODD


def test_urls_follow_the_longest_rule_then_the_labels(spark):
    urls = [None, "none", "http://A.net/x", "http://a.example.net/en/1?q", "https://b.org/fr/2", "http://net?x"] + [f"http://bad.example.edu/p/{i}" for i in range(20)]
    urls += [f"http://good.example.edu/p/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([(i, 0.0) for i in range(6, 20)] + [(i, 1.0) for i in (*range(6), *range(26, 66))], "page_id long, label double")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged_urls(pages, labelled).collect()}
    assert got[0] == got[1] == ("", "", None, "allow")
    assert got[2] == ("a.net", "/x", "net/", "block") and got[3][2:] == ("example.net/en/", "allow") and got[4][2:] == ("org/fr/", "allow")
    assert got[5] == ("net", "", None, "allow") and all(got[i][3] == "block" for i in range(6, 26)) and all(got[i][3] == "allow" for i in range(26, 66))


def test_short_titles_label_their_pages(spark):
    texts = ["Good day.\nA text that goes on for more than forty characters.", "Good day.\nAnother text that goes on for quite some time.", "x" * 50, "y", None, ""]
    titles = ["Good day.", "Good day. A", "x" * 60, "x" * 39 + "y", "y", "", "Good night."]
    pages = spark.createDataFrame([(i, f"<title>{t}</title>") for i, t in enumerate(titles)], "page_id long, html string")
    labels = spark.createDataFrame([(i, int(i in (0, 3))) for i in range(6)], "doc_id long, quality int")
    got = {r["page_id"]: r["label"] for r in page_labels(pages, documents(spark, texts), labels).collect()}
    assert got == {0: 0.5, 1: 0.5, 2: 0.0, 4: 1.0}


def test_main_text_leaves_out_what_stands_beside_it():
    page = """<title>t</title><nav><a href="/">Home</a></nav><article><h1>A &amp; b</h1><p>First <b>par</b>t<p>next<br>line</p>
    <div class="ad">Buy now</div><p>End.</article><section class="comments"><p>I think so too</p></section><footer>(c)</footer>"""
    assert main_text(page, {}) == "A & b First part next line End."
    assert main_text(None, {}) == main_text("<!-- open", {}) == main_text("<script>x", {}) == ""
    assert main_text('<a href="' * 20_000, {}) and main_text("<p>unclosed", {}) == "unclosed"


def test_lists_inside_an_article_stay_where_other_lists_are_menus():
    story = "<p>The first part of the story.</p>"
    for menu in ("<nav><ul><li>All our older news</li></ul></nav>", "<div><ul><li>All our older news</li></ul></div>"):
        weights = element_weights([(f"{menu}<article>{story}</article>", "The first part of the story.")] * 9)
        page = f"{menu}<article>{story}<ul><li>one red apple</li></ul><p>The end of it.</p></article>"
        assert main_text(page, weights) == "The first part of the story. one red apple The end of it."


STORY = "<h1>A title</h1><p>The story begins on a rainy day.</p><p>It ends in the sun.</p>"
STORY_TEXT = "A title The story begins on a rainy day. It ends in the sun."


@pytest.mark.parametrize("name", ["site has-sidebar", "site no-sidebar", "post comments-open", "sidebar-right", "header-frame"])
def test_names_of_frames_hide_no_article(name):
    comments = "<p>I think so too and have more to say than the story itself has.</p>" * 3
    for inner in (f"<article>{STORY}</article>", f"<div>{STORY}</div>", STORY):
        page = f'<body><div class="{name}"><nav>Home</nav>{inner}</div><div class="comments">{comments}</div></body>'
        assert main_text(page, {}) == STORY_TEXT


def test_links_are_text_in_articles_and_do_not_cut_a_text_in_two():
    links = [f"Headline number {i}" for i in range(12)]
    items = "".join(f"<li><a href='/'>{link}</a></li>" for link in links)
    assert main_text(f"<div><a>Home</a></div><article><ul>{items}</ul></article>", {}) == " ".join(links)
    page = f"<body><p>The first block.</p><ul>{items}</ul><p>The second block is longer than that.</p><div><a>Top</a></div></body>"
    assert main_text(page, {}) == " ".join(["The first block.", *links, "The second block is longer than that."])


def test_attributes_may_hold_brackets():
    assert main_text("""<p>One <img alt="a < b"> two <i title='<b>x</b>'>three</i> <a title="5" wide">four</a></p>""", {}) == "One two three four"
    for part in ('<a x="', ' x="<a"', '<a ="', "<a"):
        assert main_text("<a" + part * 20_000, {})


def test_known_main_texts_decide_between_texts():
    def page(teaser, story):
        return f'<body><div class="box"><p>{teaser}</p></div><div class="links"><a>one</a> <a>two</a> <a>three</a></div><div class="body"><p>{story}</p></div></body>'

    weights = element_weights([(page("Read our other great pages", "A story about a dog."), "A story about a dog.")] * 9)
    other = page("Read these many other pages that we wrote for you this year", "A cat sat there.")
    assert main_text(other, weights) == "A cat sat there." != main_text(other, {})


def test_links_at_the_edges_of_an_article_stay():
    menu = "<nav><a>Home</a></nav><div><a>Older news</a> <a>Newer news</a></div>"
    story = "<p>The story goes on and on, as told by <a>another paper</a></p>"
    page = f"{menu}<article><h1><a>A linked headline</a></h1>{story}<ul><li><a>First source</a><li><a>Second source</a></ul></article><div><a>Go to top</a></div>"
    assert main_text(page, {}) == "A linked headline The story goes on and on, as told by another paper First source Second source"
    assert main_text(f"{menu}<div>{story}</div><div><a>Go to top</a></div>", {}) == "The story goes on and on, as told by another paper"
    known = [(f"<div><h1><a>A linked headline</a></h1>{story}</div>", "A linked headline The story goes on and on, as told by another paper")]
    assert main_text(f"<div><h1><a>Some other headline</a></h1>{story}</div>", element_weights(known)).startswith("Some other headline The story")


def test_statistics_equal_plain_counts():
    texts = [*ODD, "a b c a b c d\nx $ #1\nx $ #1\n\n", "a b a b a b"]
    got = statistics(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        twice = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 99 else set(range(len(words)))
        lines = [x for x in (text or "").split("\n") if x.split()]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice))
        assert tuple(int(got[k][i]) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want


def test_models_learn_from_whole_texts(spark):
    # The texts and the marked word are made up for the test.
    plain = [sentence(i, 5000) for i in range(40)]
    texts = [t + " vile vile vile" if i % 2 else t for i, t in enumerate(plain)]
    table = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    sample, toxic = labelled_texts(table, labels, "toxic", F.lit(True), 40)
    assert sample == texts and toxic.tolist() == [0, 1] * 20
    few, _ = labelled_texts(table, labels, "toxic", F.lit(True), 40, most_chars=100_000)
    assert 4 <= len(few) < 10 and set(few) <= set(texts)
    scores = toxicity_model(table, labels).score(pa.array([sentence(90, 60), sentence(91, 60) + " vile vile vile"]))
    assert scores[0] < scores[1]
    assert b"the last words" in dictionary([b"x" * 30_000 + b"the last words"])


def test_models_tell_held_out_texts_apart():
    good = [sentence(i, 120) for i in range(160)]
    marked = [t.replace(" ", " vile ", 3) for t in good]
    y = np.array([0, 1] * 60)
    scores = fit_toxicity([t for pair in zip(good[:60], marked[60:120]) for t in pair], y).score(pa.array([*good[120:], *marked[120:], *ODD]))
    assert (scores[:40] < 0.5).mean() > 0.9 and (scores[40:80] >= 0.5).mean() > 0.9 and np.isfinite(scores).all()
    loud = [t.upper().replace(" ", "!! ") for t in good]
    texts = [t for pair in zip(good[:60], loud[60:120]) for t in pair]
    model = fit_compression(texts, 1 - y)
    assert model.score([t.encode() for t in good[120:]]).min() > model.score([t.encode() for t in loud[120:]]).max()
    rules = fit_rules(texts, 1 - y)
    assert rules.anomaly(statistics(pa.array(loud[120:]))).min() > rules.anomaly(statistics(pa.array(good[120:]))).mean()
    assert fit_toxicity([], np.zeros(0, int)).score(pa.array(["x"]))[0] == pytest.approx(0.5)




def test_all_labelled_texts_teach_the_rules(spark):
    # Made up: 6,500 plain texts and 40 loud ones with the last ids.
    words = [f"{chr(97 + k % 26)}{k}x" for k in range(60)]
    plain, loud = (F.concat_ws(" ", *[F.concat(F.lit(w), F.col("id"), F.lit(end)) for w in words]) for end in ("lorem", "#$%&"))
    table = spark.range(6540).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 6500, plain).otherwise(F.upper(loud)).alias("text"))
    labels = table.select("doc_id", (F.col("doc_id") < 6500).cast("int").alias("quality"))
    counted = counted_texts(table)
    model = learned_rules(counted, labels)
    assert model.forest.rows == 256
    judged = rule_statistics(counted, model).select("doc_id", "kept").collect()
    assert sum(r.kept for r in judged if r.doc_id < 6500) >= 0.995 * 6500 and not any(r.kept for r in judged if r.doc_id >= 6500)
    none = learned_rules(counted, labels.where("quality = 0"))
    assert none.forest is None
