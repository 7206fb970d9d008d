"""Tier ladders: a value is placed in the first tier whose cut it exceeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scoring tiers by points per game: above 20, above 15, above 10, else bad.
SCORING_CUTS = (20.0, 15.0, 10.0)
SCORING_LABELS = ("star", "good", "average", "bad")

# Quality tiers by mean film rating: above 8, above 7, above 6, else bad.
QUALITY_CUTS = (8.0, 7.0, 6.0)
QUALITY_LABELS = ("star", "good", "average", "bad")


def classify(value: Column, cuts: Sequence[float], labels: Sequence[str],
             null_label: str | None = None) -> Column:
    """Strict ``>`` ladder over ``cuts`` (descending).

    ``labels`` has one more entry than ``cuts``; the last is the floor tier.
    A NULL value gets ``null_label`` (which may itself be NULL).
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("labels must have one entry more than cuts")
    expr = None
    for cut, label in zip(cuts, labels):
        cond = value > F.lit(cut)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.when(value.isNotNull(), labels[-1])
    return expr.otherwise(F.lit(null_label).cast("string"))


def scoring_class(pts: Column) -> Column:
    """Player tier for one season; a season without points counts as bad."""
    return classify(pts, SCORING_CUTS, SCORING_LABELS, null_label=SCORING_LABELS[-1])


def quality_class(avg_rating: Column) -> Column:
    """Actor tier for one year's mean rating; NULL when no film was rated."""
    return classify(avg_rating, QUALITY_CUTS, QUALITY_LABELS, null_label=None)
