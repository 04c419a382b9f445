"""Mix documents so that the tokens of each domain come as near as possible to a target.

Documents have no domain of their own. A classifier fitted on a table of labels
gives each document a probability for every domain, and a rate for every document
is found such that the expected tokens of each domain, the sum of rate x tokens x
probability, match the targets with least squared error. A gradient step takes from
each rate the document's probabilities times one number per domain. The steps are
added up, and the sum is projected to the allowed rates, so the rates follow from one
number per domain, whatever the number of documents. Each step is scaled by the
curvature of the documents whose rate can still move, and cut short where that gains more;
a step that gains nothing ends the search. Targets that can't be met are approached. A step needs a few sums
over documents, which are first added up by their probabilities. Everything runs as
Spark expressions.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import read_documents
from tillroll.session import materialize

LABELLED_ROWS = 4000  # most labelled documents that the classifier is fitted on, chosen by the hash of their key
LEAST_TELLING = 0.25  # what a word must tell of a domain: its share of the domain's texts, times the log of how much that exceeds its share of all
TARGET_WEIGHTS = {"good": 0.92, "poor": 0.075, "toxic": 0.005}
GROWN = "good"  # the domain whose tokens set the total
SURE = 3.0  # standard errors by which a word's share of the domain's texts must exceed its share of all
_PULL = 1e-6  # weight of the rates' distance from 1 against the squared error, both in shares of all tokens
_TRIED = [4.0**-k for k in range(8)]  # parts of a step, of which the best is taken


@dataclass(frozen=True)
class DomainModel:
    """Bernoulli naive Bayes: per domain a base score, and what each word adds to it if it occurs."""

    domains: list[str]
    base: list[float]
    words: list[str]
    added: list[list[float]]  # word x domain


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from quality and toxicity labels; rows without either label have no domain."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain")).dropna()


def _words(text: str) -> Column:
    """Lower-cased words, with the marks that follow a word as a word of their own."""
    marks = re.escape("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
    return F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), rf"[ \t\n\x0B\f\r]+|(?<=[^{marks}])(?=[{marks}])")


def fit(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DomainModel:
    """Fit on at most ``LABELLED_ROWS`` documents of ``labels`` (``key``, domain).

    Without labelled documents the model has no domains.
    """
    sample = labels.orderBy(F.xxhash64(key), "domain").limit(LABELLED_ROWS)
    texts = df.select(key, text).join(F.broadcast(sample), key)
    counts = (
        texts.select("domain", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), _words(text)))).alias("word"))
        .groupBy("word")
        .pivot("domain", domains := sorted(r[0] for r in sample.select("domain").distinct().collect()))
        .count()
        .na.fill(0)
    )
    if not domains:
        return DomainModel([], [], [], [])
    counts = materialize(counts, "mixing")
    every = counts.where("word = ''").first()  # each text counts once under the empty word
    if every is None:
        return DomainModel([], [], [], [])
    total = {d: every[d] for d in domains}
    share = {d: (F.col(f"`{d}`") + 0.5) / (total[d] + 1.0) for d in domains}
    # words that mark a domain, rather than those that only its usual language has
    overall = (sum(F.col(f"`{d}`") for d in domains) + 0.5) / (sum(total.values()) + 1.0)
    sure = {d: p - SURE * F.sqrt(p * (1 - p) / (total[d] + 1.0)) > overall for d, p in share.items()}
    telling = F.greatest(*[F.when(sure[d], p * F.log(p / overall)) for d, p in share.items()], F.lit(0.0))
    found = counts.where("word != ''").where(telling >= LEAST_TELLING).orderBy(telling.desc(), "word").select("word", *[share[d].alias(d) for d in domains]).collect()
    base = [math.log((total[d] + 1) / (sum(total.values()) + len(domains))) + sum(math.log(1 - r[d]) for r in found) for d in domains]
    return DomainModel(domains, base, [r["word"] for r in found], [[math.log(r[d] / (1 - r[d])) for d in domains] for r in found])


def add_posteriors(df: DataFrame, model: DomainModel, text: str = "text") -> DataFrame:
    """``df``'s columns in the struct ``row``, with ``n_tokens`` (words and runs of marks) and ``posterior`` (an array, by domain)."""
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.array_remove(_words(text), "").alias("words"))
    # one text each, which Spark turns into constants: thousands of single values take minutes to plan
    telling = F.split(F.lit("\n".join(model.words)), "\n")
    weights = F.split(F.lit(" ".join(repr(x) for row in model.added for x in row) or "0"), " ").cast("array<double>")
    seen = rows.select("row", F.size("words").cast("long").alias("n_tokens"), F.array_intersect(telling, "words").alias("seen"))
    seen = seen.withColumn("seen", F.transform("seen", lambda w: (F.array_position(telling, w).cast("int") - 1) * len(model.domains)))
    scores = [F.aggregate("seen", F.lit(b), lambda total, at: total + F.get(weights, at + k)) for k, b in enumerate(model.base)]
    scored = seen.select("row", "n_tokens", F.array(*scores).alias("scores")).withColumn("scores", F.transform("scores", lambda x: F.exp(x - F.array_max("scores"))))
    return scored.select("row", "n_tokens", F.transform("scores", lambda x: x / F.aggregate("scores", F.lit(0.0), lambda t, y: t + y)).alias("posterior"))


def _free(moved: np.ndarray) -> Column:
    """1 less the posterior-weighted sum ``moved`` of all steps: a document's rate before it is projected."""
    return 1 - sum((F.get("posterior", F.lit(k)) * float(m) for k, m in enumerate(moved)), F.lit(0.0))


def _rate(moved: np.ndarray, most: float | None) -> Column:
    """A document's rate, from 0 to ``most``."""
    rate = F.greatest(F.lit(0.0), _free(moved))
    return rate if most is None else F.least(F.lit(float(most)), rate)


def solve_rates(scored: DataFrame, domains: list[str], weights: dict[str, float], grown: str | None = GROWN, growth: float = 1.02, most: float | None = None) -> Column:
    """The expression of the rates at which the expected tokens of the domains are nearest to their targets.

    Targets are ``weights`` of a total, chosen so that domain ``grown`` has ``growth``
    times the tokens that it has now (without ``grown``: of the present total). Domains
    without tokens can't be raised and are left out. Rates are at least 0 and at most
    ``most``. If several solutions are equally near, the one whose rates are nearest to 1 is taken.
    """
    n, at = len(domains), lambda k: F.get("posterior", F.lit(k))
    if not n:
        return F.lit(1.0)
    alike = materialize(scored.groupBy("posterior").agg(F.sum("n_tokens").alias("tokens")), "mixing")
    have = np.array([x or 0.0 for x in alike.agg(*[F.sum(F.col("tokens") * at(k)) for k in range(n)]).first()])
    total = have.sum()
    if not total:
        return F.lit(1.0)
    wanted = have[domains.index(grown)] * growth / weights[grown] if grown in domains and weights.get(grown) else total
    target = np.where(have > 0, np.array([weights.get(d, 0.0) for d in domains]) * wanted, 0)

    def gain(free: Column, rate: Column, moved: np.ndarray) -> Column:
        """What steps that add up to ``moved`` have gained; the solution has the greatest gain."""
        gained = F.sum(F.col("tokens") * (rate * (1 - free) + 0.5 * (rate - 1) ** 2))
        return gained - float(moved @ target + pull / 2 * moved @ moved)

    def look(moved: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """The gradient and the curvature of the gain, and the gain."""
        rated = alike.select("tokens", "posterior", _free(moved).alias("free"), _rate(moved, most).alias("solved"))
        moving = F.when(F.col("free") == F.col("solved"), F.col("tokens")).otherwise(0)
        products = [F.sum(moving * at(j) * at(k)) for j in range(n) for k in range(n)]
        sums = [F.sum(F.col("tokens") * F.col("solved") * at(k)) for k in range(n)]
        found = np.array(rated.agg(*sums, *products, gain(F.col("free"), F.col("solved"), moved)).first(), dtype=float)
        return found[:n] - target - pull * moved, found[n:-1].reshape(n, n) + pull * np.eye(n), found[-1]

    pull, moved = _PULL * total, np.zeros(n)
    gradient, curvature, gained = look(moved)
    while abs(gradient).max() > _PULL * total:
        step = np.linalg.solve(curvature, gradient)
        gains = alike.agg(*[gain(_free(m), _rate(m, most), m) for m in (moved + part * step for part in _TRIED)]).first()
        if max(gains) <= gained + 1e-6 * abs(gained):
            break  # further steps would hardly bring the totals nearer
        moved = moved + _TRIED[int(np.argmax(gains))] * step
        gradient, curvature, gained = look(moved)
    return _rate(moved, most)


def mix(
    df: DataFrame, labels: DataFrame, weights: dict[str, float] | None = None, key: str = "doc_id", text: str = "text", growth: float = 1.02, most: float | None = None
) -> tuple[DataFrame, list[str]]:
    """(row, n_tokens, posterior, rate) for every row of ``df``, and the domains in the order of ``posterior``.

    See :func:`solve_rates` for ``growth`` and ``most``. Without labelled documents
    every rate is 1. A text without words has no tokens and gets the rate of its
    posterior. A document whose label is repeated or contradicted counts once for
    each of its labels.
    """
    model = fit(df, labels, key, text)
    if not model.domains:
        row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")
        return df.select(row, F.size(F.array_remove(_words(text), "")).cast("long").alias("n_tokens"), F.array().cast("array<double>").alias("posterior"), F.lit(1.0).alias("rate")), []
    scored = materialize(add_posteriors(df, model, text), "mixing")
    return scored.withColumn("rate", solve_rates(scored, model.domains, weights or TARGET_WEIGHTS, growth=growth, most=most)), model.domains


def report(mixed: DataFrame, domains: list[str]) -> DataFrame:
    """(domain, before, after): each domain's expected tokens without and with the rates of :func:`mix`."""
    rows = mixed.select("n_tokens", "rate", F.posexplode("posterior").alias("at", "p"))
    named = F.get(F.array(*map(F.lit, domains)).cast("array<string>"), F.col("at"))
    expected = F.col("n_tokens") * F.col("p")
    return rows.groupBy(named.alias("domain")).agg(F.sum(expected).alias("before"), F.sum(expected * F.col("rate")).alias("after"))


def thin_to_targets(df: DataFrame, labels: DataFrame, weights: dict[str, float] | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` drawn at rates up to 1, so that the domains come as near to their weights as leaving rows out can bring them.

    The domain that sets the total keeps about 99 of 100 tokens. The draw depends on the key alone, so it
    repeats. A NULL key is drawn like any other value.
    """
    mixed, _ = mix(df, labels, weights, key, text, growth=0.99, most=1.0)
    draw = F.pmod(F.xxhash64(F.lit("mix"), F.col(f"row.`{key}`")), F.lit(1 << 30)) / float(1 << 30)
    return mixed.where(draw < F.col("rate")).select("row.*")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The rate of every document at which good, poor and toxic text come nearest to the target weights."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    labels = label_domains(spark.read.parquet(f"{folder}/labels.parquet"))
    model = fit(documents, labels)
    scored = materialize(add_posteriors(documents, model).withColumn("row", F.struct("row.doc_id")), "mixing")
    rate = solve_rates(scored, model.domains, TARGET_WEIGHTS)
    shares = [F.get("posterior", F.lit(k)).alias(f"p_{d}") for k, d in enumerate(model.domains)]
    return scored.select("row.doc_id", "n_tokens", *shares, rate.alias("rate"))
