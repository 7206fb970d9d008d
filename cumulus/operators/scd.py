"""Type 2 slowly changing dimensions.

A dimension row is a run of periods in which the tracked columns did not
change; start and end are both inclusive, and the run that reaches the
snapshot period is the open one.  Changes are compared null-safely, so a
change to or from NULL opens a new run, and a key's first period is never a
change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _same(a: str, b: str, tracked: Sequence[str]):
    """Null-safe equality of the tracked columns under two prefixes."""
    cond = None
    for c in tracked:
        eq = F.col(a + c).eqNullSafe(F.col(b + c))
        cond = eq if cond is None else cond & eq
    return cond


def scd2_backfill(snapshots: DataFrame, key: Sequence[str], period: str, tracked: Sequence[str],
                  through: int, stamp: int | None = None, start: str = "start", end: str = "end",
                  current: str = "current", carry: Sequence[str] = ()) -> DataFrame:
    """Collapse per-period snapshots up to ``through`` into change runs.

    The lag, the running sum of change flags and the final grouping all
    partition by ``key``, so the plan has a single exchange.  ``carry``
    columns are taken from the key's latest snapshot (e.g. a display name).
    """
    key = list(key)
    rows = snapshots.where(F.col(period) <= through)
    w = Window.partitionBy(*key).orderBy(period)
    state = F.struct(*tracked)
    prev = F.lag(state).over(w)
    changed = F.when(prev.isNull() | state.eqNullSafe(prev), 0).otherwise(1)
    latest = Window.partitionBy(*key).orderBy(F.col(period).desc())
    carried = [F.first(c).over(latest).alias(c) for c in carry]
    flagged = rows.select(*key, period, *tracked, *carried, changed.alias("_changed"))
    flagged = flagged.withColumn("streak_identifier", F.sum("_changed").over(w).cast("bigint"))
    out = (flagged.groupBy(*key, "streak_identifier")
           .agg(*[F.first(c).alias(c) for c in tracked], *[F.first(c).alias(c) for c in carry],
                F.min(period).alias(start), F.max(period).alias(end)))
    return out.withColumn(current, F.lit(stamp if stamp is not None else through))


def scd2_increment(dimension: DataFrame, snapshot: DataFrame, key: Sequence[str], tracked: Sequence[str],
                   period, start: str = "start", end: str = "end", current: str = "current",
                   carry: Sequence[str] = ()) -> DataFrame:
    """Merge the snapshot of ``period`` into a dimension built through an earlier one.

    Each key's latest run meets the key's snapshot in one full outer join: an
    unchanged run extends to ``period``, also over periods that left the key out; a
    changed one is kept and followed by a one-period run.  Keys without a snapshot
    keep their runs and new keys open run 0.  ``carry`` columns take the snapshot's
    value on all runs when there is one.
    """
    key = list(key)
    latest = Window.partitionBy(*key).orderBy(F.col(start).desc())
    old_columns = [*tracked, *carry, "streak_identifier", start, end]
    o = dimension.select(*key, *[F.col(c).alias("o_" + c) for c in old_columns],
                         (F.row_number().over(latest) == 1).alias("_latest"))
    s = snapshot.select(*key, *[F.col(c).alias("s_" + c) for c in [*tracked, *carry]],
                        F.lit(True).alias("_seen"))
    j = o.join(s, key, "full")
    has_snap = F.col("_seen").isNotNull()
    same = F.col("_latest") & has_snap & _same("o_", "s_", tracked)

    def run(prefix: str, streak, first, last):
        fields = [F.col(prefix + c).alias(c) for c in tracked]
        fields += [(F.when(has_snap, F.col("s_" + c)).otherwise(F.col("o_" + c))).alias(c) for c in carry]
        return F.struct(*fields, streak.cast("bigint").alias("streak_identifier"),
                        first.alias(start), last.alias(end))

    p = F.lit(period)
    old = run("o_", F.col("o_streak_identifier"), F.col("o_" + start),
              F.when(same, p).otherwise(F.col("o_" + end)))
    new = run("s_", F.coalesce(F.col("o_streak_identifier") + 1, F.lit(0)), p, p)
    runs = (F.when(F.col("_latest").isNull(), F.array(new))
            .when(~F.col("_latest") | ~has_snap | same, F.array(old))
            .otherwise(F.array(old, new)))
    return j.select(*key, F.inline(runs)).withColumn(current, p)


def range_audit(dimension: DataFrame, key: Sequence[str], start: str, end: str, current: str) -> DataFrame:
    """Rows of a dimension whose ranges overlap, leave gaps, reverse, repeat or stay open wrongly."""
    key = list(key)
    w = Window.partitionBy(*key).orderBy(start, end)
    last = Window.partitionBy(*key).orderBy(F.col(start).desc(), F.col(end).desc())
    dup = Window.partitionBy(*key, start)
    checked = dimension.select(
        *key, start, end, current,
        F.lag(end).over(w).alias("_prev_end"),
        F.row_number().over(last).alias("_from_last"),
        F.count(F.lit(1)).over(dup).alias("_dups"))
    problems = F.array_compact(F.array(
        F.when(F.col("_dups") > 1, F.lit("duplicate_key")),
        F.when(F.col(start) > F.col(end), F.lit("reversed")),
        F.when(F.col(start) <= F.col("_prev_end"), F.lit("overlap")),
        F.when(F.col(start) > F.col("_prev_end") + 1, F.lit("gap")),
        F.when((F.col("_from_last") == 1) & (F.col(end) != F.col(current)), F.lit("open_end"))))
    return checked.select(*key, start, F.explode(problems).alias("problem")).distinct()
