"""Learnt operators on input that once misled them. Secrets, URLs and pages are made up for these tests."""

from __future__ import annotations

import random

from logis.llm import language_id, pii, url_rules


def test_ordinary_words_and_dates_are_no_secrets(spark):
    rng = random.Random(1)
    plain = ["hockey: 20211105", "turkey: 2021-11-05", "monkey=ABCD12345", "spin: 12345678", "the key: honesty matters"]
    secret = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(32))
    texts = [*plain, "pin: 4821", *(f"token = {secret()} was sent" for _ in range(60)), *("a plain line with year2021x in it" for _ in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert [masked[i] for i in range(len(plain))] == plain
    assert masked[len(plain)] == "pin: <secret>"
    assert all(masked[i] == "token = <secret> was sent" for i in range(6, 66))


def test_long_url_templates_are_mined_at_once(spark):
    template = "/".join(f"part{c}" for c in "abcdefghijklmnopqrstuvwxyzäöüß")
    rows = [(f"http://x.org/{template}/{i}?bad=1", "block") for i in range(150)] + [(f"http://x.org/{template}/{i}", "allow") for i in range(150)]
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "url string, verdict string")).collect()
    assert [(r.antecedent, r.token) for r in mined] == [(["query:bad"], "query:bad")]


def test_tokens_that_only_occur_together_make_one_rule(spark):
    rows = [(f"http://a.org/spam/offer/{i}", "block") for i in range(50)] + [(f"http://a.org/news/{i}", "allow") for i in range(50)]
    pages = spark.createDataFrame([(1, "http://b.org/spam/offer/7"), (2, "http://b.org/spam/7"), (3, None)], "page_id long, url string")
    found = url_rules.judge_pages(pages, (), spark.createDataFrame(rows, "url string, verdict string"))
    assert {r.page_id: r.verdict for r in found.collect()} == {1: "block", 2: "allow", 3: "allow"}


def test_pages_without_training_documents_have_no_language(spark):
    model = language_id.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    pages = spark.createDataFrame([(1, "http://a.org/x", '<html lang="EN">text</html>'), (2, None, None)], "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.declared, r.lang) for r in language_id.identify_languages(pages, model).collect()}
    assert found == {1: ("a.org", "en", None), 2: ("", "", None)}
