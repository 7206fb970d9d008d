"""Personal data in documents: fixed formats plus identifiers found by their context.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their format.  They also serve as seeds for a bootstrapped search: the word
before an entity and its rough shape form a lexical pattern ("call" + number).
Spark links patterns with the instances they precede and scores both in turns: a
pattern is as trustworthy as its instances, an unproven instance as its
patterns.  Patterns that many seeds support and that hardly ever precede
anything else then point at identifiers whose format no rule knows.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.session import shared_root

KINDS = ("email", "ip", "card", "phone", "identifier")
SPANS = "array<struct<kind: string, start: long, end: long>>"
Span = tuple[str, int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"\(?[0-9][\x20().0-9-]*[0-9]")
_NAME = re.compile(r"[^\s@<>\"']*")
_HOST = re.compile(r"[^\s@<>\"',;]+")
_WORD_BEFORE = re.compile(r"([^\W\d_]+)[\W_]*\Z")
_REACH = 32  # characters in which the word before an entity must lie


def _around_at(text: str, before: re.Pattern, after: re.Pattern) -> Iterator[tuple[int, int]]:
    """Leftmost matches of ``before``, @ and ``after``, found outwards from each @ (linear in the text)."""
    at, free = text.find("@"), 0
    while at >= 0:
        reach, start = 64, at
        while start > free and at - start < reach:
            window = text[max(free, at - reach):at][::-1]
            start = at - before.match(window).end()
            if at - start < len(window):
                break
            reach *= 4
        found = after.match(text, at + 1) if start < at else None
        if found:
            free = found.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _ips(text: str) -> Iterator[tuple[int, int]]:
    """Every four numbers in a row with dots between them, if none is above 255."""
    for run in _DOTTED.finditer(text):
        parts, start = run[0].split("."), run.start()
        for first in range(0, len(parts) - 3, 4):
            four = parts[first:first + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in four):
                yield start, end
            start = end + 1


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Entities found by format, by start and then kind."""
    found = [("email", *span) for span in _around_at(text, _LOCAL, _DOMAIN)]
    found += [("ip", *span) for span in _ips(text)]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def contexts(text: str, base: list[Span]) -> Iterator[tuple[str, int, int, bool]]:
    """(pattern, start, end, seed) of each entity and of each number or address that might be one."""
    starts, ends = [], []  # of what the entities cover, without overlaps
    for _, start, end in base:
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    spans = [(start, end, "address" if kind == "email" else "number", True) for kind, start, end in base]
    spans += [(*m.span(), "number", False) for m in _NUMBER.finditer(text) if sum(c.isdigit() for c in m[0]) >= 7]
    spans += [(*span, "address", False) for span in _around_at(text, _NAME, _HOST)]
    for start, end, shape, seed in spans:
        covered = bisect_left(starts, end)  # the last one that starts before the end
        if seed or not covered or ends[covered - 1] <= start:
            word = _WORD_BEFORE.search(text[max(0, start - _REACH):start])
            if word:
                yield f"{word[1].lower()} {shape}", start, end, seed


def learn_patterns(docs: DataFrame, confidence: float = 0.9, seeds: int = 8, rounds: int = 4,
                   most: int = 100_000) -> frozenset[str]:
    """Patterns that at least ``seeds`` different known entities support with ``confidence``.

    All documents are read.  Scores pass between patterns and instances for
    ``rounds`` rounds.  The result is a model of bounded size: should more than
    ``most`` patterns qualify, the best supported ones are kept.
    """
    shared_root(docs.sparkSession)

    @F.pandas_udf("array<struct<pattern: string, instance: string, seed: int>>")
    def seen(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [(pattern, t[start:end], int(seed))
                                    for pattern, start, end, seed in contexts(t, base_spans(t))] if t else [])

    graph = (docs.select(F.inline(seen("text"))).select("pattern", F.xxhash64("instance").alias("instance"), "seed")
             .groupBy("pattern", "instance").agg(F.max("seed").alias("seed")).checkpoint())
    belief = graph.withColumn("belief", F.col("seed").cast("double"))
    for _ in range(rounds):
        patterns = belief.groupBy("pattern").agg(
            (F.sum("belief") / (F.count(F.lit(1)) + 0.5)).alias("trust"), F.sum("seed").alias("seeds")).checkpoint()
        instances = graph.join(patterns, "pattern").groupBy("instance").agg(
            F.greatest(F.max("seed").cast("double"), F.avg("trust")).alias("belief"))
        belief = graph.join(instances, "instance")
    chosen = (patterns.where((F.col("trust") >= confidence) & (F.col("seeds") >= seeds))
              .orderBy(F.desc("seeds"), "pattern").limit(most).select("pattern").collect())
    return frozenset(row.pattern for row in chosen)


def all_spans(text: str | None, patterns: frozenset[str]) -> list[Span]:
    """Entities by format and, after a learned pattern, ``identifier`` spans, by start and then kind."""
    base = base_spans(text or "")
    found = {("identifier", start, end) for pattern, start, end, seed in contexts(text or "", base)
             if not seed and pattern in patterns}
    return sorted([*base, *found], key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def personal_data(text: Column, patterns: frozenset[str]) -> Column:
    """All spans of a whole text (code points, end exclusive); none for a null text."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: all_spans(t, patterns))

    return spans(text)


def redacted_text(text: str | None, patterns: frozenset[str]) -> str | None:
    """The text with each span, or run of overlapping spans, replaced by its first kind in brackets."""
    spans = all_spans(text, patterns)
    if not spans:
        return text
    out, free = [], 0
    for kind, start, end in spans:
        if start >= free:
            out += [text[free:start], f"[{kind.upper()}]"]
        free = max(free, end)
    return "".join([*out, text[free:]])


def redacted(text: Column, patterns: frozenset[str]) -> Column:
    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redacted_text(t, patterns))

    return redact(text)
