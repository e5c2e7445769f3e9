"""Quality rules: hashed n-gram log-likelihood ratio between trusted text and the raw corpus.

Words and word pairs are hashed into a fixed number of buckets. Two multinomials over the
buckets are estimated, one from trusted documents and one from every document of the corpus. A
document's score is the mean over its n-grams of log(p_trusted / p_raw); text built from
n-grams that trusted documents avoid scores well below zero. Together with two plain rules (too
few words, too many repeated passages) the score decides every document by fixed thresholds.

Everything runs as DataFrame expressions. Only the bucket counts, whose number is a parameter,
pass through the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logis.llm.columns import SPACE_RUN, let, number_array, words

BUCKETS = 1 << 16
#: Trusted documents that the target distribution is estimated from, at most.
TRUSTED_SAMPLE = 20_000
#: Documents whose mean log ratio is lower are rejected.
MIN_SCORE = -0.15
PSEUDO_COUNT = 5
MIN_WORDS = 20
#: Rejected when more than this percentage of the words lies in repeated passages.
MAX_REPEATED_PERCENT = 30
WINDOW = 8
SYMBOLS = "#*$%&|<>"


def _word_hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def _ngram_buckets(hashes: Column, buckets: int) -> Column:
    """Buckets of all words, followed by those of all neighbouring pairs."""
    pairs = F.filter(
        F.transform(hashes, lambda h, i: F.pmod(F.xxhash64(h, F.get(hashes, i + 1)), F.lit(buckets)).cast("int")),
        lambda b, i: i < F.size(hashes) - 1)
    return F.concat(F.transform(hashes, lambda h: F.pmod(h, F.lit(buckets)).cast("int")), pairs)


def ngram_weights(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS,
                  trusted_sample: int = TRUSTED_SAMPLE) -> list[float]:
    """log(p_trusted / p_raw) of every bucket. ``PSEUDO_COUNT`` n-grams shared out as in the raw corpus
    are added to the trusted ones, so rare n-grams weigh next to nothing.

    ``trusted`` lists doc_ids. At most ``trusted_sample`` of them, picked by a hash of the id,
    define the target; raw counts cover all of ``docs``. Without trusted text every weight is 0.
    """
    picked = (trusted.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_sample)
              .withColumn("_trusted", F.lit(1)))
    grams = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id", "left")
             .select("_trusted", F.explode(let(_word_hashes(F.col("text")),
                                               lambda h: _ngram_buckets(h, buckets))).alias("bucket")))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("_trusted").alias("target")).collect()
    raw, target = sum(r["raw"] for r in counts), sum(r["target"] for r in counts)
    weights = [0.0] * buckets
    for r in counts if target else []:
        expected = r["raw"] * target / raw
        weights[r["bucket"]] = math.log((r["target"] + PSEUDO_COUNT) / (expected + PSEUDO_COUNT))
    return weights


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows of ``WINDOW`` words that occur at least twice in the text."""
    def doubled(h: Column, step: int) -> Column:
        return F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step)))

    def covered(windows: Column) -> Column:
        # sorted by content, equal windows are neighbours; then back to text order
        ordered = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        starts = let(ordered, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, k: (x["w"] == F.get(s, k + 1)["w"]) | ((k > 0) & (x["w"] == F.get(s, k - 1)["w"]))),
            lambda x: x["i"])))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, k: F.least(F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda a, n: a + n))

    def of_text(h: Column) -> Column:
        mixed = let(let(doubled(h, 1), lambda x: doubled(x, 2)), lambda x: doubled(x, 4))
        whole = let(mixed, lambda x: F.slice(x, 1, F.greatest(F.size(x) - (WINDOW - 1), F.lit(0))))
        return let(whole, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    return of_text(hashes).cast("long")


def score_quality(docs: DataFrame, weights: list[float], min_score: float = MIN_SCORE) -> DataFrame:
    """All columns of ``docs`` plus the measures of its ``text`` and the verdict ``kept``.

    Added: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long), base_failed,
    llr (double, mean log ratio per n-gram; 0 without words) and kept. A null text counts as
    empty; it has no words and so fails. Columns of these names in ``docs`` are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    weight = number_array(weights)
    measures = let(_word_hashes(text), lambda h: F.struct(
        F.size(h).cast("long").alias("n_words"),
        _repeated_words(h).alias("n_repeat_words"),
        let(_ngram_buckets(h, len(weights)), lambda g: F.aggregate(
            g, F.lit(0.0), lambda a, b: a + F.get(weight, b)) / F.greatest(F.size(g), F.lit(1))).alias("llr")))
    lines = F.filter(F.split(text, "\n"), lambda s: F.btrim(s, F.lit(" \t\x0b\f\r")) != "")
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "llr", "kept"]
    measured = docs.select(
        *[c for c in docs.columns if c not in added], measures.alias("_m"),
        F.length(F.regexp_replace(text, SPACE_RUN, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("long").alias("n_dup_lines"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (measured.select(*[c for c in measured.columns if c != "_m"], "_m.*")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("llr") >= min_score)))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """The doc_ids that ``labels`` marks as good quality."""
    return labels.where(F.col("quality") == 1).select("doc_id")
