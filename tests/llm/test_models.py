"""Learnt operators: accuracy on data they have not seen, and odd input made up for these tests."""

from __future__ import annotations

import pytest

from logis.llm import language_id, queries, toxicity, url_rules
from logis.sources.tables import read_table


def test_toxicity_on_unseen_documents(spark, mid_dir):
    big = mid_dir.replace("sf0.01", "sf0.1")
    docs, labels = read_table(spark, big, "documents"), read_table(spark, big, "labels")
    machine = toxicity.train(docs, labels.where("doc_id % 4 != 0"))
    found = toxicity.score_toxicity(docs, machine).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    bad = [r for r in found if r.toxic == 1]
    assert sum(r.predicted for r in bad) >= 0.85 * len(bad)
    assert sum(r.predicted for r in found if r.toxic == 0) <= 0.02 * len(found)


def test_toxicity_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words")], "doc_id long, text string")
    machine = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, machine, 0.9).collect()} == {1: 0, 2: 0, 3: 0}


def test_pairs_of_terms_can_tell_more_than_each_alone():
    import numpy as np
    import pyarrow as pa

    # toxic only when both words meet
    texts = ["alpha beta", "alpha gamma", "beta gamma", "gamma delta"] * 60
    toxic = np.array([1.0, 0, 0, 0] * 60)
    terms = toxicity.terms_of(pa.array(texts))
    scores = toxicity.fit(terms, toxic, epochs=300).score(terms, len(texts))
    assert scores[0] > 0.5 > max(scores[1:4])


def test_a_term_neutral_alone_can_tell_with_another():
    import numpy as np
    import pyarrow as pa

    # alpha is toxic only with beta; beta is as often toxic as any text
    texts = ["alpha beta", "alpha gamma", "beta delta", "beta delta", "beta delta", "gamma delta", "gamma", "delta"] * 60
    toxic = np.array([1.0, 0, 0, 0, 0, 0, 1, 0] * 60)
    terms = toxicity.terms_of(pa.array(texts))
    beta = toxicity.terms_of(pa.array(["beta"])).term
    assert np.isin(beta, toxicity._telling(terms, toxic)).all()
    scores = toxicity.fit(terms, toxic, epochs=300).score(terms, len(texts))
    assert scores[0] > 0.5 > max(scores[1:6])


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://a.ORG/x", "a.org", "/x", "org/", "allow"),
    ("https://www.example.org/en/12?q#f", "www.example.org", "/en/12", "example.org/en/1", "block"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://x.com/de/1", "x.com", "/de/1", "com/de/", "block"),
    ("http://x.org?u=http://y.com/de/", "x.org", "", None, "allow"),
    ("no scheme", "", "", None, "allow"),
    (None, "", "", None, "allow"),
])
def test_url_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "html")], "page_id long, url string, html string")
    row = url_rules.judge_pages(pages, labelled=pages.limit(0).selectExpr("url", "'allow' as verdict")).first()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_mined_rules_block_similar_urls(spark):
    rows = [(f"http://h{i}.net/{'pills/buy' if i % 4 == 0 else 'news'}/{i}", "block" if i % 4 == 0 else "allow") for i in range(200)]
    labelled = spark.createDataFrame(rows, "url string, verdict string")
    pages = spark.createDataFrame([(1, "http://new.net/pills/buy/7"), (2, "http://new.net/news/7")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_rules.judge_pages(pages, (), labelled).collect()} == {1: "block", 2: "allow"}


def test_url_verdicts_follow_the_labels_of_documents(spark, tmp_path):
    # made-up pages: all labelled documents of one host are bad, those of Spanish pages are good
    urls = [f"http://{('example.org/es', 'a.net/es', 'bets.net/en')[i % 3]}/{i}{('', '.html', '?page=2')[i % 5 % 3]}" for i in range(300)]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    labels = [(i, int(i % 3 < 2 or i % 2), int(i % 3 == 2 and i % 2)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.page_id: r.verdict for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    assert found == {i: ("block", "allow", "block")[i % 3] for i in range(300)}


def test_page_languages(spark, mid_dir, odd_dir):
    model = language_id.train(read_table(spark, mid_dir, "documents"))
    pages = read_table(spark, mid_dir, "pages")
    found = language_id.identify_languages(pages, model)
    right = found.join(pages.selectExpr("page_id", "regexp_extract(html, 'lang=\"(..)', 1) as truth"), "page_id")
    assert right.where("lang = truth").count() >= 0.97 * pages.count()
    odd = read_table(spark, odd_dir, "pages")
    assert language_id.identify_languages(odd, model).count() == odd.count()
    assert language_id.identify_languages(pages.limit(0), model).count() == 0
