"""Mix documents so that domains hold target shares of the tokens.

A classifier learned from labelled documents gives every document a
probability for each domain, so unlabelled and mixed texts count in part for
several. Then each document gets a nonnegative rate, how often it is to be
taken, such that the expected tokens of every domain meet its target. The
rates solve a least-squares problem by projected gradient steps: a step sums
up one number per domain over all documents and moves every rate by them.

All of it is DataFrame and SQL expressions; only sums per domain and the
classifier's bounded table reach the driver.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.sources.paths import fresh_folder
from hirelake.sources.staging import materialize

#: Words are hashed to so many features of the classifier.
FEATURES = 2048
#: Labelled documents, about, of each domain that the classifier learns from.
SAMPLE = 1500
#: Gradient steps at most, and the share of all tokens by which targets may be missed.
STEPS = 40
TOLERANCE = 1e-4


def _features(text: Column) -> Column:
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.pmod(F.hash(w), F.lit(FEATURES)))


def _table(values: list[list[float]]) -> Column:
    """Rows of numbers as one constant."""
    return F.from_json(F.lit(json.dumps(values)), "array<array<double>>")


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def classifier(documents: DataFrame, labelled: DataFrame) -> tuple[list[str], list[list[float]]]:
    """Domains, and for each the log-probability of every feature, and last its prior's.

    About ``SAMPLE`` labelled documents of each domain are learned from, chosen
    by a hash of doc_id; the priors count all labels.
    """
    known = labelled.where("domain is not null and doc_id is not null").select("doc_id", F.col("domain").cast("string"))
    priors = {r.domain: r["count"] for r in known.groupBy("domain").count().orderBy("domain").collect()}
    if not priors:
        return [], []
    share = F.create_map(*[F.lit(v) for d, n in priors.items() for v in (d, min(1.0, SAMPLE / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("domain sample")), F.lit(1_000_000)) / 1_000_000
    sample = known.where(draw < share[F.col("domain")])
    words = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("domain", F.explode(_features(F.col("text"))).alias("f"))
    found = {(r.domain, r.f): r["count"] for r in words.groupBy("domain", "f").count().collect()}
    table = []
    for domain, n in priors.items():
        counts = [found.get((domain, f), 0) + 0.5 for f in range(FEATURES)]
        table.append([math.log(c / sum(counts)) for c in counts] + [math.log(n / sum(priors.values()))])
    return list(priors), table


def memberships(documents: DataFrame, table: list[list[float]]) -> DataFrame:
    """Add n_tokens and p, the probability of each domain of ``table``.

    Words of a text aren't independent, so a long text's evidence counts as
    that of 30 words; that keeps mixed texts in several domains.
    """
    held = documents.withColumn("_f", _features(F.col("text"))).withColumn("n_tokens", F.size("_f").cast("long"))
    weight = F.least(F.lit(1.0), 30 / F.greatest(F.col("n_tokens"), F.lit(1)))
    evidence = lambda logs: F.aggregate("_f", F.lit(0.0), lambda total, f: total + F.get(logs, f)) * weight + F.get(logs, F.lit(FEATURES))
    held = held.withColumn("_e", F.transform(_table(table), evidence)).withColumn("_e", F.transform("_e", lambda e: F.exp(e - F.array_max("_e"))))
    held = held.withColumn("_sum", F.aggregate("_e", F.lit(0.0), lambda total, e: total + e))
    return held.withColumn("p", F.transform("_e", lambda e: e / F.col("_sum"))).drop("_f", "_e", "_sum")


def _rate(steps: list[list[float]]) -> Column:
    """A document's rate after all steps: each moves it, and none below 0."""
    if not steps:
        return F.lit(1.0)
    return F.aggregate(_table(steps), F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - _dot(F.col("p"), step)))


def fit_rates(members: DataFrame, weights: list[float], keep_all: bool = False) -> list[list[float]]:
    """Gradient steps after which the rates of ``members`` (n_tokens, p) meet the target weights.

    With ``keep_all`` every rate is 1 or more: the total follows the domain that
    is furthest above its target, so that the others only ever gain, until a
    step no longer brings the shares closer to their targets.

    The slope of a domain is divided by the domain's own tokens, so that small
    domains are met as soon as large ones.
    """
    sums = [F.sum(F.col("rate") * F.col("n_tokens") * F.col("p")[d]) for d in range(len(weights))]
    steps: list[list[float]] = []
    own: list[float] = []
    closest = math.inf
    while len(steps) < STEPS:
        now = [x or 0.0 for x in members.select("n_tokens", "p", _rate(steps).alias("rate")).agg(*sums).first()]
        own = own or now
        total = sum(own)
        if keep_all:
            total = max(x * sum(weights) / w for x, w in zip(now, weights, strict=True) if w)
        missed = [x - total * w / sum(weights) for x, w in zip(now, weights, strict=True)]
        if keep_all:
            missed = [min(0.0, m) for m in missed]
            if -sum(missed) > 0.99 * closest * total:
                steps.pop()
                break
            closest = -sum(missed) / total if total else 0.0
        if max(map(abs, missed)) <= TOLERANCE * total:
            break
        steps.append([m / o if o else 0.0 for m, o in zip(missed, own, strict=True)])
    return steps


def mix(
    documents: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float] | None = None,
    carry: list[str] | None = None,
    keep_all: bool = False,
) -> DataFrame:
    """Find how often to take each document so that domains get their target shares.

    ``labelled`` (doc_id, domain) is what the classifier learns from;
    ``targets`` maps domains to weights (default: equal ones; a domain without
    a weight gets 0). The total number of tokens stays, or with ``keep_all``
    grows so that scarce domains are repeated and every document is taken at
    least once, also those of domains without a weight. Returns one row per
    input row: the columns ``carry`` (default: all), n_tokens, domains (the
    probability of each), rate (0 or more) and copies, a whole number that is
    the rate on average. Columns of these names are replaced.

    A text that is null or has no words has no tokens and the domains' priors.
    Without labels, or with no target among the domains, every rate is 1.
    """
    spark = documents.sparkSession
    names, table = classifier(documents, labelled)
    weights = [1.0 if targets is None else float(targets.get(name, 0.0)) for name in names]
    carry = [c for c in carry or documents.columns if c not in ("n_tokens", "domains", "rate", "copies")]
    held = documents.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), "text")
    members = materialize(memberships(held, table or [[0.0] * (FEATURES + 1)]).drop("text"), fresh_folder(spark, "members"))
    steps = fit_rates(members, weights, keep_all) if sum(weights) > 0 else []
    rated = members.withColumn("rate", _rate(steps))
    draw = F.pmod(F.xxhash64("row"), F.lit(1_000_000)) / 1_000_000
    keys = F.array(*[F.lit(name) for name in names]).cast("array<string>")
    return rated.select(
        "row.*",
        "n_tokens",
        F.map_from_arrays(keys, F.slice("p", 1, len(names)) if names else F.array().cast("array<double>")).alias("domains"),
        "rate",
        (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")).alias("copies"),
    )


def mix_languages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates that give every language of the whole ``documents`` table an equal share of the tokens.

    Documents with a ``lang`` are the labelled ones.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labelled = documents.select("doc_id", F.col("lang").alias("domain"))
    return mix(documents, labelled, carry=["doc_id", "lang", "source"])
