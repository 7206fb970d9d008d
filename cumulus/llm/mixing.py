"""Mix documents so that the expected tokens of each domain meet a target.

Documents seldom belong to one domain.  A classifier fitted on a labelled table
gives each document a probability for every domain (soft membership), from
coarse features of its text.  Non-negative rates then say how much of each
document to take: a projected gradient fits them by least squares, so that the
expected tokens per domain, summed over all documents, match the targets.

All of it is DataFrame expressions.  Documents with the same features share
their probabilities and therefore their rate, so the gradient runs over a small
table of feature combinations instead of all documents; each step sends one
number per domain to the driver.  The steps are the fitted model: replaying
them on a document's probabilities gives its rate without any join.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.session import shared_root

_BINS = 16


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` names it often."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_features(text: Column) -> dict[str, Column]:
    """Coarse features (0 to 15 each) of a text: make-up of its characters, repetition and length."""
    size = F.greatest(F.length(text), F.lit(1))
    distinct = _once(F.split(text, r"\s+"), lambda words: F.size(F.array_distinct(words)) / F.size(words))

    def binned(share: Column) -> Column:
        return F.least(F.floor(share * _BINS), F.lit(_BINS - 1)).cast("int")

    return {
        "marks": binned(2 * F.regexp_count(text, F.lit(r"[^\p{L}\s]")) / size),
        "capitals": binned(F.regexp_count(text, F.lit(r"\p{Lu}")) / size),
        "distinct": binned(distinct),
        "length": F.least(F.floor(F.log2(size)), F.lit(_BINS - 1)).cast("int"),
    }


def token_count(text: Column) -> Column:
    """Words of a text; the unit in which totals are mixed."""
    return F.regexp_count(text, F.lit(r"\S+")).cast("long")


def described(docs: DataFrame) -> DataFrame:
    """``doc_id, tokens`` and the features of every document, null texts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", token_count(text).alias("tokens"), F.struct(
        *(f.alias(name) for name, f in text_features(text).items())).alias("features"))


@dataclass(frozen=True)
class Mix:
    """Domain names, log-probabilities per feature value, and the gradient steps."""

    domains: list[str]
    prior: list[float]
    tables: dict[str, list[list[float]]]
    steps: list[list[float]]

    def posteriors(self, features: Column) -> Column:
        """Probability of each domain, in the order of ``domains``."""
        def logs(own: Column) -> Column:
            return F.array(*(sum((F.get(F.array(*map(F.lit, table[k])), own[name]) for name, table in self.tables.items()),
                                 F.lit(prior)) for k, prior in enumerate(self.prior)))

        def shares(log: Column) -> Column:
            places = [F.get(log, F.lit(k)) for k in range(len(self.prior))]
            return F.array(*(1 / sum((F.exp(F.least(other - own, F.lit(50.0))) for other in places), F.lit(0.0))
                             for own in places))

        return _once(features, lambda own: _once(logs(own), shares))

    def rate(self, posteriors: Column) -> Column:
        """How much to take of a document with these probabilities (1: all of it once)."""
        if not self.steps:
            return F.lit(1.0)
        steps = F.array(*(F.array(*map(F.lit, step)) for step in self.steps))

        def descend(p: Column) -> Column:
            return F.aggregate(steps, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - sum(
                (F.get(p, F.lit(k)) * F.get(step, F.lit(k)) for k in range(len(self.domains))), F.lit(0.0))))

        return _once(posteriors, descend)


def fit(documents: DataFrame, labelled: DataFrame, shares: dict[str, float], whole: str,
        tolerance: float = 1e-4) -> Mix:
    """Fit the classifier on ``labelled`` (``doc_id, domain``) and the rates to the target ``shares``.

    ``documents`` comes from :func:`described`.  Domain ``whole`` keeps its
    tokens and the others are measured against it, so that it sets the size of
    the mix.  Steps end when all totals are within ``tolerance`` of their targets or no
    longer move; targets that no rates can reach are met as closely as possible.
    """
    shared_root(documents.sparkSession)
    domains = sorted(shares)
    names = documents.select("features.*").columns
    known = labelled.where(F.col("domain").isin(domains)).select("doc_id", "domain").distinct()
    seen = (documents.join(known, "doc_id")
            .select("domain", F.inline(F.array(*(F.struct(F.lit(n).alias("name"), F.col("features")[n].alias("value"))
                                                 for n in names))))
            .groupBy("domain", "name", "value").count().collect())  # at most domains x features x 16 rows
    count = {(r["domain"], r["name"], r["value"]): r["count"] for r in seen}
    total = {d: sum(n for (domain, name, _), n in count.items() if domain == d and name == names[0]) for d in domains}

    mix = Mix(domains, [math.log((total[d] + 1) / (sum(total.values()) + len(domains))) for d in domains],
              {name: [[math.log((count.get((d, name, v), 0) + 0.5) / (total[d] + 0.5 * _BINS)) for v in range(_BINS)]
                      for d in domains] for name in names}, [])
    cells = (documents.groupBy("features").agg(F.sum("tokens").alias("tokens"))
             .select("tokens", mix.posteriors(F.col("features")).alias("p"), F.lit(1.0).alias("rate")).checkpoint())

    def totals() -> list[float]:
        return [x or 0.0 for x in cells.agg(
            *(F.sum(F.col("tokens") * F.col("rate") * F.col("p")[k]) for k in range(len(domains)))).first()]

    now = start = totals()
    size = start[domains.index(whole)] / shares[whole]
    targets = [size * shares[d] for d in domains]
    while any(abs(a - t) > tolerance * max(t, tolerance * size) for a, t in zip(now, targets)):
        step = [(a - t) / s if s else 0.0 for a, t, s in zip(now, targets, start)]
        mix.steps.append(step)
        slope = sum((F.col("p")[k] * x for k, x in enumerate(step)), F.lit(0.0))
        cells = cells.withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") - slope))
        if len(mix.steps) % 10 == 0:
            cells = cells.checkpoint()
        before, now = now, totals()
        if all(abs(a - b) <= 0.01 * tolerance * max(size, 1.0) for a, b in zip(now, before)):
            break
    return mix


def share_drawn(*columns: str) -> Column:
    """A repeatable number from 0 to 1 for a row, to turn rates into a choice."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)
