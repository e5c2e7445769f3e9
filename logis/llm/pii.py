"""Personal data in texts: fixed patterns plus a classifier trained by weak supervision.

E-mail addresses, IP addresses, payment cards and international phone numbers are found by
pattern and check, and always reported. Long tokens with digits, and whatever follows a word such as
"password", may be secrets (passwords, keys, account numbers). No labels exist for them, so simple
labelers vote on every such token: patterns
of its shape, a gazetteer of words before it, and the signs around it. Expectation-maximisation
estimates how reliable each labeler is, and with that how likely each combination of votes is a
secret. A logistic classifier over the features of a span learns these likelihoods and decides.

Texts are handled by Spark expressions only. The driver sees counts of vote and feature
combinations, whose number is fixed by the labelers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logis.llm.columns import let
from logis.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
#: Words that announce a secret, in the languages of the corpus.
GAZETTEER = ("password", "passwd", "pwd", "token", "secret", "api_key", "apikey", "key", "pin", "ssn", "iban",
             "account", "passwort", "kennwort", "konto", "mot de passe", "compte", "contraseña", "clave", "cuenta")
#: Those of them that announce nothing but secrets; after the others, an ordinary word is just that.
ONLY_SECRETS = ("password", "passwd", "pwd", "api_key", "apikey", "passwort", "kennwort", "mot de passe", "contraseña")
#: Where a token starts right after one of these words.
_ANNOUNCED = r"(?<![\pL\pN])(?=[^\s\"',;<>().:=?])(?<=(?<![\pL\pN])(?iu:" + "|".join(GAZETTEER) + r")[^\pL\pN]{1,6})"
#: Spans of each kind. Runs are matched whole and never given back, so long texts stay linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # announced groups of digits (account numbers), long tokens with a digit, other announced tokens
    "secret": _ANNOUNCED + r"[A-Z]{0,4}[0-9]++(?:\x20(?:[A-Z]{4}\x20)?[A-Z]?[0-9]++)*+(?![\pL\pN_+/-])"
              r"|(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{8,}+"
              "|" + _ANNOUNCED + r"[^\s\"',;<>()]*[^\s\"',;<>().:=?]",
}
_IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"

#: Characters before and after a span that labelers may look at.
CONTEXT = 24

EM_ROUNDS = 50
FIT_ROUNDS = 400
MIN_PROBABILITY = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(_IP_PARTS)
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & F.expr("luhn_check(regexp_replace(value, '[^0-9]', ''))")
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def find_spans(docs: DataFrame, kind: str) -> DataFrame:
    """Leftmost non-overlapping matches of one kind that pass its check: doc_id, kind, start, end
    (code points, end exclusive), value, and the text right before and after it."""
    pattern = PATTERNS[kind]

    def matches(found: Column) -> Column:
        # the text between matches gives their positions
        return let(F.split("text", pattern, -1), lambda between: F.transform(found, lambda value, i: F.struct(
            value.alias("value"), F.length(F.get(between, i)).alias("gap"),
            F.right(F.get(between, i), F.lit(CONTEXT)).alias("before"),
            F.left(F.get(between, i + 1), F.lit(CONTEXT)).alias("after"))))

    found = let(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), lambda m: F.when(F.size(m) > 0, matches(m)))
    rows = docs.select("doc_id", F.posexplode(found).alias("i", "m")).select("doc_id", "i", "m.*")
    upto = Window.partitionBy("doc_id").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(upto)
    return (rows.withColumn("end", end.cast("long")).where(_valid(kind, F.col("value")))
            .select("doc_id", F.lit(kind).alias("kind"), (F.col("end") - F.length("value")).alias("start"), "end",
                    "value", "before", "after"))


def _features() -> dict[str, Column]:
    """What the classifier sees of a candidate."""
    value, before, after = F.col("value"), F.lower("before"), F.col("after")
    follows = lambda words: before.rlike(r"(?<![\pL\pN])(?:" + "|".join(words) + r")[^\pL\pN]{0,6}$")
    return {
        "announced": follows(GAZETTEER),
        "assigned": before.rlike(r"[=:]\s*[\"']?$"),
        "quoted": before.rlike("[\"']$") & after.rlike("^[\"']"),
        "hexadecimal": value.rlike("^[0-9a-f]{12,}$|^[0-9A-F]{12,}$"),
        "mixed": value.rlike("[A-Za-z]") & (F.length(_digits(value)) >= 4),
        "long": F.length("value") >= 16,
        "remark": value.rlike(r"^\pL+$") & ~before.rlike("[=\"']\\s*$") & ~follows(ONLY_SECRETS),  # "the key: patience"
    }


def _votes() -> dict[str, Column]:
    """Labelers: 1 for a secret, 0 against, null for no opinion."""
    f = _features()
    named = f["announced"] & f["assigned"]  # PINs and passwords may be short and plain
    return {
        "gazetteer": F.when(f["announced"], 1).when(F.col("before").rlike(r"[\pL],?\s$"), 0),
        "context": F.when(f["assigned"], 1).otherwise(0),
        "shape": F.when(f["hexadecimal"], 1).when(f["remark"] | ~f["mixed"] & ~named, 0),
        "length": F.when(f["long"] & f["mixed"], 1).when((F.length("value") < 10) & (f["remark"] | ~named), 0),
    }


def estimate_reliability(patterns: list[tuple[tuple[int | None, ...], int]]) -> list[float]:
    """Probability of a secret for each combination of votes, given how often each occurs.

    Expectation-maximisation with independent labelers, each with its own rate of 1-votes among
    secrets and among other tokens. It starts from the share of 1-votes in the combination.
    """
    said = [[v for v in votes if v is not None] for votes, _ in patterns]
    belief = [(sum(s) + 0.5) / (len(s) + 1) for s in said]
    for _ in range(EM_ROUNDS):
        total = sum(n for _, n in patterns)
        prior = (sum(b * n for b, (_, n) in zip(belief, patterns)) + 1) / (total + 2)
        odds = [math.log(prior / (1 - prior))] * len(patterns)
        for k in range(len(patterns[0][0]) if patterns else 0):
            voted = [(b, n, votes[k]) for b, (votes, n) in zip(belief, patterns) if votes[k] is not None]
            yes = (sum(b * n * v for b, n, v in voted) + 1) / (sum(b * n for b, n, _ in voted) + 2)
            no = (sum((1 - b) * n * v for b, n, v in voted) + 1) / (sum((1 - b) * n for b, n, _ in voted) + 2)
            for i, (votes, _) in enumerate(patterns):
                if votes[k] is not None:
                    odds[i] += math.log(yes / no) if votes[k] else math.log((1 - yes) / (1 - no))
        belief = [1 / (1 + math.exp(-max(-30, min(30, o)))) for o in odds]
    return belief


def fit_classifier(rows: list[tuple[tuple[bool, ...], float, int]]) -> list[float]:
    """Logistic weights, the constant first, for (features, probability, count) rows."""
    weights = [0.0] * (1 + len(rows[0][0]))
    total = sum(n for _, _, n in rows)
    for _ in range(FIT_ROUNDS):
        slope = [0.001 * w for w in weights]
        for features, goal, n in rows:
            x = (1, *features)
            p = 1 / (1 + math.exp(-sum(w for w, on in zip(weights, x) if on)))
            for k, on in enumerate(x):
                slope[k] += (p - goal) * n / total * on
        weights = [w - 2 * s for w, s in zip(weights, slope)]
    return weights


def find_secrets(docs: DataFrame) -> DataFrame:
    """Candidate tokens that the weakly supervised classifier takes for secrets, as spans."""
    candidates = stored(find_spans(docs, "secret"))
    votes, features = _votes(), _features()
    counts = candidates.groupBy(*[v.alias(f"v_{k}") for k, v in votes.items()],
                                *[f.alias(f"f_{k}") for k, f in features.items()]).count().collect()
    if not counts:
        return candidates
    patterns = [(tuple(r[f"v_{k}"] for k in votes), r["count"]) for r in counts]
    belief = estimate_reliability(patterns)
    weights = fit_classifier([(tuple(r[f"f_{k}"] for k in features), b, r["count"]) for r, b in zip(counts, belief)])
    score = F.lit(weights[0])
    for weight, feature in zip(weights[1:], features.values()):
        score = score + F.when(feature, weight).otherwise(0.0)
    return candidates.where(score >= math.log(MIN_PROBABILITY / (1 - MIN_PROBABILITY)))


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, base_spans and spans, arrays of (rank, start, end, kind).

    ``base_spans`` holds the matches of the fixed patterns, ordered by kind and start; ``spans``
    also the secrets that do not overlap them. A null or empty text has none. Documents are told
    apart by doc_id; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = None
    for kind in KINDS:
        part = find_spans(texts, kind)
        found = part if found is None else found.union(part)
    found = found.union(find_secrets(texts))
    rank = F.array_position(F.array(*map(F.lit, (*KINDS, "secret"))), F.col("kind")).cast("int")
    # a secret is dropped where a fixed pattern reaches into it
    order = Window.partitionBy("doc_id").orderBy("start", "end", "kind")
    base_end = F.when(F.col("kind") != "secret", F.col("end"))
    base_start = F.when(F.col("kind") != "secret", F.col("start"))
    covered = (F.coalesce(F.max(base_end).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0)) > F.col("start")) | (
        F.coalesce(F.min(base_start).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)), F.lit(2**62)) < F.col("end"))
    kept = found.withColumn("covered", covered).where((F.col("kind") != "secret") | ~F.col("covered"))
    per_doc = kept.groupBy("doc_id").agg(F.array_sort(F.collect_list(
        F.struct(rank.alias("rank"), "start", "end", "kind"))).alias("spans"))
    none = F.array().cast("array<struct<rank:int,start:bigint,end:bigint,kind:string>>")
    joined = docs.select("doc_id").join(per_doc, "doc_id", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))
    return joined.select("doc_id", F.filter("spans", lambda s: s["kind"] != "secret").alias("base_spans"), "spans")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets.

    Overlapping spans are replaced as one, named for the first. Null texts stay null.
    """
    def masked(text: Column, spans: Column) -> Column:
        by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
        start = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"))
        return let(F.aggregate(by_place, start, lambda a, s: F.struct(
            F.when(s["start"] >= a["at"], F.concat(
                a["done"], F.substring(text, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int")),
                F.lit("<"), s["kind"], F.lit(">"))).otherwise(a["done"]).alias("done"),
            F.greatest(a["at"], s["end"]).alias("at"))),
            lambda a: F.concat(a["done"], F.substring(text, (a["at"] + 1).cast("int"), F.length(text))))

    held = max(docs.columns, key=len) + "_spans"  # no column of docs
    spans = personal_data(docs).where(F.size("spans") > 0).select("doc_id", F.col("spans").alias(held))
    return docs.join(spans, "doc_id", "left").select(
        *[F.when(F.col(held).isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col(held))).alias("text")
          if c == "text" else c for c in docs.columns])
