"""Language of web pages by Bayesian fusion of four kinds of evidence.

A byte-trigram model per language gives the likelihood of the visible text. The language that the
markup declares, the last label of the address and the host add what pages in each language are
like: their tables are counted over all pages, by the language the text alone suggests. Host
priors are smoothed step by step: a host leans on its parent domain and that on all pages, so a
rare host hardly differs from its domain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logis.llm.columns import let
from logis.llm.hashing import blocks, text_bytes
from logis.llm.storage import stored
from logis.llm.url_rules import host_of

GRAM_BITS = 16
#: Documents of known language the text model is fitted on, at most.
TRAINING_SAMPLE = 4_000
#: Neighbouring trigrams repeat each other's evidence; their sum counts by this share.
TEXT_WEIGHT = 0.1
#: Pages that a parent's distribution counts for when smoothing.
SMOOTHING = 5.0

_HIDDEN = "|".join(rf"<{tag}\b[^>]*>.*?</{tag}\s*>" for tag in ("script", "style", "nav", "footer", "head", "aside"))


@dataclass
class TextModel:
    languages: list[str]
    log_likelihood: np.ndarray


def visible_text(html: pa.Array) -> pa.Array:
    """Main text of pages: no scripts, styles, menus, footers, comments or tags."""
    html = html.cast(pa.large_string()).fill_null("")
    html = pc.replace_substring_regex(html, rf"(?is)<!--.*?-->|{_HIDDEN}", " ")
    return pc.replace_substring_regex(html, r"(?s)<[^>]*>|&[a-zA-Z#0-9]+;", " ")


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every byte trigram of the letters."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL]+", " ")
    data, offsets = text_bytes(texts)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = data.astype(np.uint32)
    code = (code[:-2] << 16 | code[1:-1] << 8 | code[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - GRAM_BITS)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    inside = text[:-2] == text[2:]
    return text[:-2][inside], code[inside].astype(np.int64)


def train(docs: DataFrame, sample: int = TRAINING_SAMPLE) -> TextModel:
    """Trigram likelihoods per value of ``lang``, from at most ``sample`` documents picked by a
    hash of the id."""
    found = (docs.where("lang is not null and text is not null").select("doc_id", "lang")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(found), "doc_id").select("lang", "text").toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    counts = np.ones((len(languages), 1 << GRAM_BITS))
    for batch in rows.to_batches():
        text, gram = _grams(batch.column("text").cast(pa.large_string()))
        language = np.searchsorted(languages, batch.column("lang").to_pylist())
        np.add.at(counts, (language[text], gram), 1)
    return TextModel(languages, np.log(counts / counts.sum(1, keepdims=True)))


def declared_language() -> Column:
    """The language that the html tag of a page names, else an empty text."""
    return F.coalesce(F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1)), F.lit(""))


def text_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """page_id, url, declared (language of the html tag) and text, the weighted log-likelihood of
    the page's text in each language; zeros for a page without text."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "html"):
            text, gram = _grams(visible_text(batch.column("html")))
            found = np.stack([np.bincount(text, row[gram], minlength=len(batch)) for row in shared.value.log_likelihood], 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), batch.column("declared"), pa.array(list(found * TEXT_WEIGHT), pa.list_(pa.float64()))],
                ["page_id", "url", "declared", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", declared_language().alias("declared"), "html").mapInArrow(
        score, "page_id long, url string, declared string, text array<double>")


def _add(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """One row per page: page_id, host, declared, text_lang (by text alone), lang and probability.

    A page without text, address or declaration gets the most frequent language. A model that was
    trained without documents knows no language, so every page gets null. ``pages`` has
    page_id, url and html; null url and html count as empty.
    """
    n = len(model.languages)
    if not n:
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("text_lang", "string"), ("lang", "string"), ("probability", "double"))]
        return pages.select(F.col("page_id").cast("long"), host_of(F.col("url")).alias("host"), declared_language().alias("declared"), *nothing)
    host = host_of(F.col("url"))
    best = lambda values: F.array_position(values, F.array_max(values)).cast("int")
    found = stored(text_evidence(pages, model).select(
        "page_id", "declared", "text", best(F.col("text")).alias("guess"), host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"), F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix")))
    has_text = F.array_min("text") < 0
    tally = F.array(*[F.count_if(has_text & (F.col("guess") == k + 1)).cast("double") for k in range(n)])

    everywhere = found.agg(tally.alias("n")).first()["n"]
    total = sum(everywhere) + n
    overall = [(c + 1) / total for c in everywhere]
    smoothed = lambda counts, prior: let(F.aggregate(counts, F.lit(SMOOTHING), lambda a, x: a + x), lambda all_: F.zip_with(
        counts, prior, lambda c, p: (c + SMOOTHING * p) / all_))
    by_domain = found.groupBy("domain").agg(tally.alias("n")).select(
        "domain", smoothed(F.col("n"), F.array(*map(F.lit, overall))).alias("domain_prior"))
    by_host = (found.groupBy("host", "domain").agg(tally.alias("n")).join(by_domain, "domain")
               .select("host", smoothed(F.col("n"), F.col("domain_prior")).alias("prior")))

    def likelihood(column: str) -> DataFrame:
        """log P(value | language) of each value of a column, with one page more for each."""
        return found.groupBy(column).agg(tally.alias("n")).select(column, F.array(*[
            F.log((F.col("n")[k] + 0.5) / (everywhere[k] + 1)) for k in range(n)]).alias(f"{column}_says"))

    joined = (found.join(by_host, "host").join(likelihood("declared"), "declared").join(likelihood("suffix"), "suffix"))
    evidence = _add(_add(F.col("text"), F.transform("prior", lambda p: F.log(p))), _add(F.col("declared_says"), F.col("suffix_says")))
    scored = joined.withColumn("evidence", evidence)
    names = F.array(*map(F.lit, model.languages))
    probability = let(F.array_max("evidence"), lambda top: 1 / F.aggregate(
        "evidence", F.lit(0.0), lambda a, x: a + F.exp(x - top)))
    return scored.select("page_id", "host", "declared", F.when(has_text, F.element_at(names, F.col("guess"))).alias("text_lang"),
                         F.element_at(names, best(F.col("evidence"))).alias("lang"), probability.alias("probability"))
