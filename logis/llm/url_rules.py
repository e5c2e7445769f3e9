"""Allow or block pages by their URL: fixed rules first, then mined token combinations.

Fixed rules name a host and the start of a path. For URLs that no rule fits, FP-growth mines
labelled URLs for combinations of tokens (host labels, path parts, query keys) that go with being
blocked. Rules of enough support and confidence stay, unless a shorter one is as good. They are
matched through an inverted index: a rule is looked up by its rarest token only, and then its
other tokens are checked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logis.llm.storage import stored

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9
BLOCKED = "verdict=block"


@dataclass(frozen=True)
class Rule:
    """``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Host of a URL in lower case (A to Z only); empty without ``://`` or for null."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), upper, upper.lower())


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def apply_rules(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``pages`` with host, path, rule (the longest that fits, as text, else null) and its verdict."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path))
        rule, verdict = F.when(fits, r.text).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return (pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
            .withColumns({"rule": rule, "verdict": verdict}))


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: labels of the host, parts of the path with numbers reduced to 0,
    and names of query parameters."""
    tagged = lambda tag, parts: F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(tag), p))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return F.array_distinct(F.concat(
        tagged("host:", F.split(host_of(url), r"\.")),
        tagged("path:", F.split(F.regexp_replace(F.lower(path_of(url)), "[0-9]+", "0"), r"[/._-]")),
        tagged("query:", F.transform(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1)))))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that go with blocked URLs: antecedent, confidence and the token it is
    indexed by. ``labelled`` has url and verdict (allow or block); each distinct URL counts once.

    Tokens that only occur together are mined as one item. Otherwise a long template shared by many URLs
    would be mined in all its subsets, whose number doubles with every token.
    """
    spark = labelled.sparkSession
    urls = stored(labelled.where("url is not null and verdict is not null").groupBy("url").agg(
        F.max("verdict").alias("verdict")).withColumn("token", F.explode(url_tokens(F.col("url")))))
    schema = "antecedent array<string>, confidence double, token string"
    if urls.limit(1).count() == 0:
        return spark.createDataFrame([], schema)
    # tokens of the same URLs have the same number of them and the same combined hashes
    together = urls.groupBy("token").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("url")).alias("x"),
                                         F.bit_xor(F.xxhash64(F.lit("again"), "url")).alias("y"))
    items = stored(together.groupBy("n", "x", "y").agg(F.min("token").alias("item"), F.collect_list("token").alias("tokens"))
                   .select("item", "tokens", F.col("n").alias("freq")))
    baskets = stored(urls.join(items.select(F.col("item").alias("token")), "token").groupBy("url").agg(
        F.collect_list("token").alias("items"), F.first("verdict").alias("verdict")).select(
            F.when(F.col("verdict") == "block", F.array_append("items", BLOCKED)).otherwise(F.col("items")).alias("items")))
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    mined = stored(model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED)))
                   .select(F.array_sort("antecedent").alias("antecedent"), "confidence"))
    # a rule says nothing new when one of its items can go without loss of confidence
    shorter = mined.select("antecedent", "confidence", F.explode("antecedent").alias("left_out")).select(
        "antecedent", "confidence", F.array_remove("antecedent", F.col("left_out")).alias("part"))
    known = mined.select(F.col("antecedent").alias("part"), F.col("confidence").alias("part_confidence"))
    needless = shorter.join(known, "part").where("part_confidence >= confidence").select("antecedent").distinct()
    return (mined.join(needless, "antecedent", "left_anti").withColumn("item", F.explode("antecedent")).join(items, "item")
            .groupBy("antecedent", "confidence").agg(F.array_sort(F.flatten(F.collect_list("tokens"))).alias("tokens"),
                                                     F.min_by("item", F.struct("freq", "item")).alias("token"))
            .select(F.col("tokens").alias("antecedent"), "confidence", "token"))


def match_rules(urls: DataFrame, mined: DataFrame) -> DataFrame:
    """The distinct URLs of ``urls`` that hold every token of at least one mined rule."""
    tokens = urls.select("url").distinct().withColumn("tokens", url_tokens(F.col("url")))
    return (tokens.withColumn("token", F.explode("tokens")).join(mined, "token")
            .where(F.size(F.array_except("antecedent", "tokens")) == 0).select("url").distinct())


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """url and verdict of the pages whose document is labelled (``labels``: doc_id, quality, toxic):
    block for bad quality or toxic ones. Paths name the document after the language: ``/en/123``."""
    doc_id = F.regexp_extract(path_of(F.col("url")), r"^/[a-z]{2}/([0-9]+)(?:[/.]|$)", 1).try_cast("long")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    return pages.select("url", doc_id.alias("doc_id")).join(labels, "doc_id").select(
        "url", F.when(bad, "block").when(~bad, "allow").alias("verdict"))


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict (allow or block).

    Without ``labelled`` URLs only the fixed rules decide. A URL that nothing speaks against is
    allowed, null and malformed ones too.
    """
    ruled = apply_rules(pages.select("page_id", "url"), rules)
    if labelled is None:
        return ruled.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    mined = stored(mine_rules(labelled))
    blocked = match_rules(ruled.where("rule is null and url is not null"), mined).withColumn("blocked", F.lit("block"))
    return ruled.join(blocked, "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "blocked", F.lit("allow")).alias("verdict"))
